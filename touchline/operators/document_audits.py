"""Audits of the source documents: schema drift and values that staging cannot parse."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import parsing
from touchline.functions.documents import allow_duplicate_keys, json_type, read_document
from touchline.operators.staging import explode_matches
from touchline.schemas import DOCUMENT_MATCHES_SCHEMA, EDITION_KEY, PERIODS, SIDES

_JSON_OBJECT_TYPE = "map<string, variant>"


def unreadable_values(raw: DataFrame) -> DataFrame:
    """Count the raw values that fail to parse and become null or false in staging."""

    def parse_failure(
        field: str, raw_value: Column, parse: Callable[[Column], Column]
    ) -> Column:
        failure = F.struct(F.lit(field).alias("field"), raw_value.alias("raw_value"))
        return F.when(raw_value.isNotNull() & parse(raw_value).isNull(), failure)

    def validate_goal(goal: Column) -> Column:
        return F.array(
            parse_failure("minute", goal["minute"], parsing.parse_minute),
            parse_failure("penalty", goal["penalty"], parsing.parse_flag),
            parse_failure("owngoal", goal["owngoal"], parsing.parse_flag),
        )

    scores = [
        F.get(f"score.{period}", side - 1) for period in PERIODS for side in SIDES
    ]
    match_failures = F.array(
        parse_failure("num", F.col("num"), parsing.parse_int),
        parse_failure("date", F.col("date"), parsing.parse_date),
        *[parse_failure("score", score, parsing.parse_int) for score in scores],
    )
    goal_failures = F.flatten(
        F.transform(_concat_arrays(F.col("goals1"), F.col("goals2")), validate_goal)
    )
    return (
        explode_matches(raw, DOCUMENT_MATCHES_SCHEMA)
        .select(
            *EDITION_KEY,
            F.inline(F.array_compact(F.concat(match_failures, goal_failures))),
        )
        .groupBy("field", "raw_value")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct(*EDITION_KEY).alias("editions"),
        )
    )


def schema_drift(snapshots: DataFrame) -> DataFrame:
    """Count the keys of accepted documents by year, level, name and JSON type.

    Each snapshot's counts are divided by its number of copies. This is cheaper than shuffling
    every document body to drop a few duplicates.
    """
    group_columns = ["level", "key_name", "json_type"]
    key_counts = (
        _extract_json_objects(snapshots)
        .select("*", F.explode("members").alias("key_name", "value"))
        .withColumn("json_type", json_type(F.col("value")))
        .groupBy("snapshot_id", *EDITION_KEY, *group_columns)
        .agg(F.count("*").alias("seen"))
    )
    copy_counts = snapshots.groupBy("snapshot_id").agg(F.count("*").alias("copies"))
    return (
        key_counts.join(copy_counts, "snapshot_id")
        .groupBy("year", *group_columns)
        .agg(
            F.sum(F.expr("seen div copies")).alias("occurrences"),
            F.count_distinct("competition_id").alias("editions"),
        )
    )


def _extract_json_objects(snapshots: DataFrame) -> DataFrame:
    """Extract the document, match, score and goal objects of accepted snapshots in one parse."""

    def tag_object(level: str, members: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), members.alias("members"))

    def tag_elements(level: str, array: Column) -> Column:
        elements = F.try_variant_get(array, "$", f"array<{_JSON_OBJECT_TYPE}>")
        return F.transform(elements, lambda members: tag_object(level, members))

    def explode_objects(df: DataFrame, objects: Column) -> DataFrame:
        return df.select("snapshot_id", *EDITION_KEY, F.inline(objects))

    members = F.col("members")
    current_object = F.array(F.struct("level", "members"))
    root = F.array(
        tag_object("document", read_document(F.col("body"), _JSON_OBJECT_TYPE))
    )
    documents = explode_objects(allow_duplicate_keys(snapshots), root).filter(
        F.try_variant_get(members["matches"], "$[0]", "variant").isNotNull()
    )
    with_matches = explode_objects(
        documents,
        _concat_arrays(current_object, tag_elements("match", members["matches"])),
    )
    score = F.array(
        tag_object("score", F.try_variant_get(members["score"], "$", _JSON_OBJECT_TYPE))
    )
    goals = [tag_elements("goal", members[f"goals{side}"]) for side in SIDES]
    with_children = F.when(
        F.col("level") == "match", _concat_arrays(current_object, score, *goals)
    )
    return explode_objects(with_matches, with_children.otherwise(current_object))


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays, treating null as empty."""
    return F.concat(*[F.coalesce(array, F.array()) for array in arrays])
