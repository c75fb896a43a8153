"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from tests.support import append_rows, goal, match
from touchline.queries.catalogue import QUERIES
from touchline.session import temporary_settings


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(name: str, mode: str = "simple") -> str:
        QUERIES[name](spark, sample_dir).explain(mode)
        return capsys.readouterr().out

    return explain_query


@pytest.fixture
def executed_plan(capsys):
    def get_final_plan(df) -> str:
        assert df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("match_outcomes", 0),
        ("team_match_results", 0),
        ("scoring_trends", 1),
        ("team_records", 2),
        ("head_to_head", 2),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("standings", 4), ("top_scorers", 4), ("team_form", 3), ("score_progression", 4)],
)
def test_sliced_windows_are_lazy_and_scan_once(
    spark, sample_dir, as_if_large, executed_plan, name, shuffles
):
    tracker = spark.sparkContext.statusTracker()
    jobs_before = set(tracker.getJobIdsForGroup())
    result_df = QUERIES[name](spark, sample_dir)
    assert set(tracker.getJobIdsForGroup()) <= jobs_before
    plan = executed_plan(result_df)
    assert "ReusedExchange" in plan and "hashpartitioning(_slice_hash" in plan
    assert (plan.count("FileScan"), plan.count("- Exchange")) == (1, shuffles)


@pytest.mark.parametrize(
    "name", ["standings_for_year", "scorers_for_year", "year_summary"]
)
def test_year_predicate_is_pushed_down(plan_of, name):
    assert "EqualTo(year,2026)" in plan_of(name, "formatted")


def test_unused_columns_are_pruned(plan_of):
    assert "payload:string" not in plan_of("missing_editions", "formatted")
    assert "reported_at" not in plan_of("head_to_head", "formatted")


@pytest.mark.parametrize(
    "name",
    [
        "stg_tournaments",
        "stg_matches",
        "stg_goals",
        "edition_versions",
        "payload_schema_drift",
    ],
)
def test_documents_are_parsed_once(spark, sample_dir, executed_plan, name):
    assert executed_plan(QUERIES[name](spark, sample_dir)).count("parseJson") == 1


@pytest.mark.parametrize(
    "name", ["scorers_for_year", "head_to_head", "score_progression"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "knockout_upsets",
        "team_name_variants",
        "qualification_outlook",
        "standings_by_date",
    ],
)
def test_plan_uses_equi_joins_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "Python")
    )


@pytest.fixture(scope="module")
def hot_key_dir(tmp_path_factory):
    """Write multi-file tables skewed towards one match, one winner and one placeholder."""
    data_dir = tmp_path_factory.mktemp("hot")
    row_indices = range(300)
    for _ in range(4):
        append_rows(
            data_dir, "goal_rows", [goal("Ana", match_id=-1) for _ in row_indices]
        )
        rows = [match("Avon", f"team{n}", stage="knockout") for n in row_indices]
        rows += [match("W0", "Bree", played=False) for _ in row_indices]
        append_rows(data_dir, "match_rows", [*rows, match("team0", "Avon", match_id=0)])
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["check_relationships", "knockout_upsets", "upset_rates", "resolve_fixtures"],
)
def test_aqe_splits_skewed_join_partitions(
    spark, hot_key_dir, as_if_large, capsys, name
):
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with temporary_settings(spark, skew_join_conf):
        result_df = QUERIES[name](spark, hot_key_dir)
        assert result_df.collect()
        result_df.explain()
    assert "skew=true" in capsys.readouterr().out
