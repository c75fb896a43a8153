"""Test data builders and result comparison helpers."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import INPUT_SCHEMAS

START = datetime(2026, 6, 1)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ids = count(1)


def match(
    team1: str | None, team2: str | None, ft=(1, 0), et=None, p=None, **overrides
) -> dict:
    """Build a record for a new, played group match. ``overrides`` replace the defaults."""
    record_id = next(_ids)
    scores = {
        f"score{side}_{period}": score[side - 1]
        for period, score in (("ft", ft), ("et", et), ("p", p))
        for side in (1, 2)
        if score
    }
    defaults = {
        "record_id": record_id,
        "competition_id": 1,
        "year": 2026,
        "match_id": record_id,
        "stage": "group",
        "match_group": "Group A",
        "match_date": date(2026, 6, 1),
        "played": True,
        "reported_at": START,
    }
    return {**defaults, "team1": team1, "team2": team2, **scores, **overrides}


def goal(scorer: str | None, team: str | None = "Avon", **overrides) -> dict:
    """Build a record for the first goal of a new match. ``overrides`` replace the defaults."""
    record_id = next(_ids)
    defaults = {
        "record_id": record_id,
        "competition_id": 1,
        "year": 2026,
        "match_id": record_id,
        "side": 1,
        "goal_index": 1,
        "minute_raw": "10",
        "reported_at": START,
    }
    return {**defaults, "scorer": scorer, "team": team, **overrides}


def make_match(team1: str | None, team2: str | None, ft=(1, 0), **overrides) -> dict:
    """Build a group match in the source JSON document format."""
    return {
        "group": "Group A",
        "team1": team1,
        "team2": team2,
        "score": {"ft": ft},
        **overrides,
    }


def document(*matches: object, **fields) -> str:
    return json.dumps({**fields, "matches": matches})


def make_snapshot(
    body: str | None, day_offset: float = 0, competition_id=1, year=2026, **overrides
) -> dict:
    """Build a new source snapshot fetched ``day_offset`` days after ``START``."""
    edition_key = {"competition_id": competition_id, "year": year}
    fetched_at = START + timedelta(days=day_offset)
    return {
        "snapshot_id": next(_ids),
        **edition_key,
        "fetched_at": fetched_at,
        "body": body,
        **overrides,
    }


def payload(text: str, day_offset: float = 0, competition_id=1, year=2026) -> dict:
    """Build a row for the ``raw_payloads`` table."""
    return {**make_snapshot(None, day_offset, competition_id, year), "payload": text}


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    fields = (field.split() for field in INPUT_SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def append_rows(folder: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Append ``rows`` to an input table as a new Parquet file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), table_dir / f"part-{next(_ids):06d}.parquet"
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all five input tables. Any table not provided is written empty."""
    for table_name in INPUT_SCHEMAS:
        append_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = INPUT_SCHEMAS) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in tables:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as row tuples, sorted ascending with nulls last."""
    if columns:
        result = result.select(list(columns))
    return in_order(
        zip(*(column.to_pylist() for column in _to_arrow_table(result).columns))
    )


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows, key=lambda row: [(1,) if value is None else (0, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
