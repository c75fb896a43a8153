"""Downloadable reports: one JSON or CSV file per competition and report."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.combine import union_all
from touchline.operators.ordered import (
    Order,
    with_running_aggregates,
    with_row_number,
    running_count,
    running_sum,
)
from touchline.sources.folders import Folder
from touchline.sources.scratch import materialize
from touchline.sources.text_files import list_files, read_text_files, write_text_files

FILE_KEY = ["competition_id", "file_name"]


class Report(NamedTuple):
    """Rows to export, their per-competition row number column, and the fields to write."""

    rows: DataFrame
    order: str
    fields: Sequence[str]


class FileLayout(NamedTuple):
    """A file format's header, record serialization expression, record separator and footer."""

    opening: str
    record: Column
    separator: str
    closing: str


def _build_json_layout(fields: Sequence[str]) -> FileLayout:
    """Build the layout for a JSON array with one object per line, including null fields."""
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return FileLayout("[\n", record, ",\n", "\n]\n")


def _build_csv_layout(fields: Sequence[str]) -> FileLayout:
    """Build the CSV layout: unquoted header, quoted values, doubled quotes, nulls as ``null``."""

    def quote_field(field: str) -> Column:
        text = F.coalesce(F.col(field).cast("string"), F.lit("null"))
        return F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )

    return FileLayout(
        ",".join(fields) + "\n", F.concat_ws(",", *map(quote_field, fields)), "\n", "\n"
    )


LAYOUT_BUILDERS = {"json": _build_json_layout, "csv": _build_csv_layout}


def write_export(reports: Mapping[str, Report], root: str, file_format: str) -> None:
    """Write ``<root>/<competition_id>/<report name>.<format>`` files, overwriting existing ones.

    Each file is replaced only once fully written. A competition without rows gets no file.
    If it already has one, that file is truncated to avoid stale data, since the library never
    deletes the output of a previous run. Files with other names are not modified.
    """
    chunks = []
    for name, (df, order_col, fields) in reports.items():
        layout = LAYOUT_BUILDERS[file_format](fields)
        prefix = F.when(F.col(order_col) == 1, layout.opening).otherwise(
            layout.separator
        )
        path = F.concat(
            F.col("competition_id").cast("string"), F.lit(f"/{name}.{file_format}")
        )
        text = F.concat(prefix, layout.record)
        chunks.append(df.select(path, order_col, text).toDF("path", "piece_no", "text"))

    spark = chunks[0].sparkSession
    if Folder(spark, root).names():
        existing_files = list_files(
            spark, root, f"{{{','.join(reports)}}}.{file_format}"
        )
        existing_exports = existing_files.filter(
            F.col("path").rlike(r"\A-?[0-9]+/[^/]+\z")
        )
        chunks.append(
            existing_exports.withColumns({"piece_no": F.lit(0), "text": F.lit("")})
        )
    write_text_files(union_all(chunks), root, layout.closing)


def read_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Read the current JSON export as one row per file, object and key."""
    text = F.col("text")
    objects = _read_export_lines(spark, root, "json").filter(text.startswith("{"))
    fields = F.from_json(
        F.rtrim(text, F.lit(",")), "map<string, string>", {"mode": "FAILFAST"}
    )
    return with_row_number(objects, FILE_KEY, _file_order(), "record_no").select(
        *FILE_KEY, "record_no", F.explode(fields).alias("field", "value")
    )


def read_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Read the current CSV export as one row per record; the header is line 0."""
    # A line starts a record unless an odd number of preceding quotes puts it inside a quoted value.
    quote_count = F.length("text") - F.length(F.replace("text", F.lit('"')))
    starts_record = (F.col("quotes") - quote_count).bitwiseAND(1) == 0
    lines = materialize(_read_export_lines(spark, root, "csv"))
    lines = with_running_aggregates(
        lines, FILE_KEY, _file_order(), quotes=running_sum(quote_count)
    )
    lines = with_running_aggregates(
        lines, FILE_KEY, _file_order(), records=running_count(starts_record)
    )
    record_lines = F.sort_array(F.collect_list(F.struct("position", "text")))["text"]
    return lines.groupBy(*FILE_KEY, (F.col("records") - 1).alias("line_no")).agg(
        F.array_join(record_lines, "\n").alias("line")
    )


def _file_order() -> Order:
    return Order(["position"], slices=["position.split"])


def _read_export_lines(spark: SparkSession, root: str, file_format: str) -> DataFrame:
    """Read export files line by line, so that large files can be split across tasks."""
    lines = read_text_files(spark, root, f"*.{file_format}", lineSep="\n")
    return lines.withColumns(
        {
            "competition_id": F.get("path", 0).cast("bigint"),
            "file_name": F.get("path", 1),
        }
    ).drop("path")
