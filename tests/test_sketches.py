"""Tests comparing sketch-based approximate aggregates with exact results."""

import numpy as np
import pytest

from tests.support import append_rows, goal, collect_sorted_rows, run_sql, write_tables
from touchline.queries import estimates
from touchline.queries.staging_sql import parse_minute_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write more distinct scorers than any sketch can hold, some near the reporting threshold."""
    names = [f"rare {i}" for i in range(40_000)]
    names += [f"common {count}" for count in range(30, 130, 5) for _ in range(count)]
    rows = [goal(name, minute_raw=str(i * i % 977)) for i, name in enumerate(names)]
    dataset_dir = tmp_path_factory.mktemp("crowded")
    append_rows(dataset_dir, "goal_rows", rows[::2])
    return write_tables(dataset_dir, goal_rows=rows[1::2][::-1])


@pytest.fixture(params=["sample", "awkward", "crowded"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_distinct_scorers_within_tolerance(spark, data_dir):
    reference_sql = """
        SELECT year // 10 * 10, year, count(*), count(DISTINCT (scorer, team)) FROM goal_rows
        WHERE scorer IS NOT NULL AND team IS NOT NULL AND is_owngoal IS NOT TRUE
        GROUP BY ROLLUP (1, 2)"""
    assert collect_sorted_rows(estimates.approx_distinct_scorers(spark, data_dir)) == [
        (*row, pytest.approx(distinct_count, rel=0.05, abs=2))
        for *row, distinct_count in collect_sorted_rows(
            run_sql(data_dir, reference_sql)
        )
    ]


def test_first_goal_minute_quartiles_within_rank_error(spark, data_dir):
    reference_sql = f"""
        SELECT year, list(opening) FROM (
            SELECT year, min({parse_minute_sql("minute_raw")}) AS opening FROM goal_rows
            WHERE match_id IS NOT NULL GROUP BY competition_id, year, match_id
        ) WHERE opening IS NOT NULL GROUP BY year"""
    minutes_by_year = {
        year: np.array(minutes)
        for year, minutes in collect_sorted_rows(run_sql(data_dir, reference_sql))
    }
    actual = collect_sorted_rows(estimates.approx_minute_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (year, len(minutes_by_year[year])) for year in minutes_by_year
    ]
    for year, num_matches, *quartiles in actual:
        assert quartiles == sorted(quartiles)
        for probability, minute in zip((0.25, 0.5, 0.75), quartiles):
            assert minute in minutes_by_year[year]
            assert (minutes_by_year[year] < minute).sum() <= (
                probability + 0.01
            ) * num_matches + 1
            assert (minutes_by_year[year] <= minute).sum() >= (
                probability - 0.01
            ) * num_matches - 1


def test_approx_frequent_scorers_within_error_bounds(spark, data_dir):
    reference_sql = "SELECT scorer, count(*) FROM goal_rows WHERE scorer IS NOT NULL GROUP BY scorer"
    counts = dict(collect_sorted_rows(run_sql(data_dir, reference_sql)))
    total = sum(counts.values())
    actual = collect_sorted_rows(estimates.approx_frequent_scorers(spark, data_dir))
    assert {name for name in counts if counts[name] >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for name, estimate, reported_total in actual:
        assert counts[name] >= 0.001 * total
        assert abs(estimate - counts[name]) <= 0.001 * total
        assert reported_total == total
