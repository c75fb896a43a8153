"""Streaming jobs end in the same state whatever the order, batching and stops on the way."""

from datetime import timedelta
from operator import itemgetter
from random import Random

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    START,
    assert_same_rows,
    append_rows,
    goal,
    match,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from touchline.operators.snapshots import describe_payloads
from touchline.plans import update
from touchline.queries import streams_sql
from touchline.schemas import MART_SCHEMAS
from touchline.sources.tables import read_table, stream_table
from touchline.streaming import downloads, feeds, goal_matching


def raw_table(stream, warehouse):
    downloads.sync_raw_table(stream("source_snapshots"), warehouse)
    return describe_payloads(warehouse.raw.read())


def scoring_trends(stream, warehouse):
    downloads.sync_marts(stream("source_snapshots"), warehouse)
    return warehouse.mart("scoring_trends")


def source_health(stream, warehouse):
    return downloads.sync_source_health(
        stream("source_snapshots"), warehouse.root
    ).read()


def current_matches(stream, warehouse):
    return feeds.sync_current_matches(stream("match_rows"), warehouse.root).read()


def standings(stream, warehouse):
    return feeds.sync_standings(stream("match_rows"), warehouse.root).read()


def top_scorers(stream, warehouse):
    return feeds.sync_top_scorers(stream("goal_rows"), warehouse.root).read()


def goal_pairs(stream, warehouse):
    streams = stream("goal_rows"), stream("match_rows")
    return goal_matching.sync_goal_pairs(*streams, warehouse.root).read()


# Each job with its final state in SQL and all the tables that a batch writes, in their order.
JOBS = {
    raw_table: (streams_sql.STREAM_REFRESH, ["rejected_downloads", "raw_payloads"]),
    scoring_trends: (
        streams_sql.STREAM_MART_REFRESH,
        ["rejected_downloads", "team_editions", *MART_SCHEMAS, "raw_payloads"],
    ),
    source_health: (
        streams_sql.STREAM_SOURCE_HEALTH,
        ["source_verdicts", "source_health"],
    ),
    current_matches: (streams_sql.STREAM_CURRENT_MATCHES, ["current_matches"]),
    standings: (
        streams_sql.STREAM_STANDINGS,
        ["live_standings", "live_standings_records"],
    ),
    top_scorers: (
        streams_sql.STREAM_TOP_SCORERS,
        ["live_top_scorers_tallies", "live_top_scorers", "live_top_scorers_records"],
    ),
    goal_pairs: (
        streams_sql.STREAM_GOAL_MATCHING,
        ["goal_pairs_goals", "goal_pairs_reports", "goal_pairs"],
    ),
}
EVENT_TIME_COLUMNS = {
    "source_snapshots": "fetched_at",
    "match_rows": "reported_at",
    "goal_rows": "reported_at",
}


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def stream(spark, inbox):
    return lambda name: stream_table(spark, str(inbox), name, files_per_batch=1)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_batches_and_a_stop_do_not_change_the_result(
    spark, inbox, stream, warehouse, stop_before, tmp_path, job
):
    sql, (*_, last_table) = JOBS[job]
    tables = generate_edge_case_tables(seed=2)
    random = Random(0)
    write_tables(inbox, raw_payloads=tables.pop("raw_payloads"))
    if job is scoring_trends:
        update.initialise(warehouse, read_table(spark, str(inbox), "raw_payloads"))

    def deliver_third(part: int) -> None:
        for name in ("source_snapshots", "match_rows", "goal_rows"):
            append_rows(
                inbox, name, tables[name][part::3] + random.sample(tables[name], 5)
            )

    deliver_third(0)
    job(stream, warehouse)
    deliver_third(1)
    with stop_before(last_table):
        job(stream, warehouse)
    deliver_third(2)
    expected = run_sql(str(inbox), sql)
    assert_same_rows(job(stream, warehouse).select(expected.column_names), expected)

    files = sorted(tmp_path.rglob("*.parquet"))
    job(stream, warehouse)
    assert sorted(tmp_path.rglob("*.parquet")) == files


@pytest.mark.parametrize("backwards", [False, True], ids=["forwards", "backwards"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_batches_narrow_in_time_with_a_stop_before_each_write(
    spark, inbox, stream, warehouse, stop_before, job, backwards
):
    sql, written = JOBS[job]
    tables = generate_edge_case_tables(seed=3)
    write_tables(inbox, raw_payloads=tables.pop("raw_payloads"))
    if job is scoring_trends:
        update.initialise(warehouse, read_table(spark, str(inbox), "raw_payloads"))

    for part in range(3):
        for name, time in EVENT_TIME_COLUMNS.items():
            rows = sorted(tables[name], key=itemgetter(time), reverse=backwards)
            append_rows(
                inbox, name, rows[part * len(rows) // 3 : (part + 1) * len(rows) // 3]
            )
        # Going backwards, later batches bring nothing newer, so there may be no write to stop.
        for table in written if part == 1 and not backwards else []:
            with stop_before(table):
                job(stream, warehouse)
        result = job(stream, warehouse)
    expected = run_sql(str(inbox), sql)
    assert_same_rows(result.select(expected.column_names), expected)


def test_a_second_report_leaves_the_first_pair_standing(inbox, stream, warehouse):
    # The first report lies on the day before the goal, beyond the reach of the second.
    first, scored, second = (
        START + timedelta(minutes=minute - 10) for minute in (0, 50, 100)
    )
    report = match("Avon", "Bree", match_id=1, reported_at=first)
    goals = [goal("Ana", match_id=1, reported_at=scored)]
    write_tables(inbox, goal_rows=goals, match_rows=[report])
    assert collect_sorted_rows(goal_pairs(stream, warehouse), "lag_seconds") == [
        (3000,)
    ]
    append_rows(
        inbox, "match_rows", [match("Avon", "Bree", match_id=1, reported_at=second)]
    )
    assert collect_sorted_rows(goal_pairs(stream, warehouse), "lag_seconds") == [
        (-3000,),
        (3000,),
    ]


def test_a_corrected_goal_moves_to_its_new_scorer(inbox, stream, warehouse):
    versions = [("Ana", False, ["Ana"]), ("Bo", False, ["Bo"]), ("Bo", True, [])]
    for scorer, own_goal, leaders in versions:
        append_rows(inbox, "goal_rows", [goal(scorer, match_id=1, is_owngoal=own_goal)])
        found = collect_sorted_rows(top_scorers(stream, warehouse), "player", "goals")
        assert found == [(player, 1) for player in leaders]


def test_a_withdrawn_result_leaves_no_trace(inbox, stream, warehouse):
    first, stale, withdrawn = (match("Avon", "Bree", match_id=1) for _ in range(3))
    append_rows(inbox, "match_rows", [first])
    assert collect_sorted_rows(standings(stream, warehouse), "team", "points") == [
        ("Avon", 3),
        ("Bree", 0),
    ]
    append_rows(inbox, "match_rows", [{**withdrawn, "played": False}])
    assert standings(stream, warehouse).isEmpty()
    append_rows(inbox, "match_rows", [stale])
    assert standings(stream, warehouse).isEmpty()


def test_a_late_report_confirms_an_earlier_goal(inbox, stream, warehouse):
    write_tables(inbox, goal_rows=[goal("Ana", match_id=1)])
    assert collect_sorted_rows(goal_pairs(stream, warehouse), "opponent") == [(None,)]
    append_rows(inbox, "match_rows", [match("Avon", "Bree", match_id=1)])
    assert collect_sorted_rows(goal_pairs(stream, warehouse), "opponent") == [("Bree",)]
