"""Fuzzy matching to detect likely spelling variants of the same name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import checks
from touchline.operators.results import explode_sides
from touchline.schemas import COMPETITION_KEY
from touchline.sources.scratch import materialize


def team_name_variants(matches: DataFrame) -> DataFrame:
    """Find near-duplicate team names per competition, counting the sides that use each spelling."""
    sides = explode_sides(matches.filter("played")).filter(F.col("team").isNotNull())
    name_counts = sides.groupBy(*COMPETITION_KEY, F.col("team").alias("name")).agg(
        F.count("*").alias("uses")
    )
    return find_similar_names(name_counts, COMPETITION_KEY)


def find_similar_names(names: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Find name pairs within edit distance 1, ignoring case and leading or trailing spaces.

    ``names`` has one row per ``group_keys`` and ``name``, with its occurrence count in ``uses``.

    Uses symmetric-delete blocking: two names are within one edit only if they are equal after
    deleting at most one character from each. Only names that share such a *deletion variant* are
    compared, regardless of how many names there are or how much they overlap. Nearly all variants
    belong to a single name and are filtered out by hash before any strings are shuffled.
    """
    normalised = F.col("plain")
    delete_index = F.col("cut")
    names = materialize(names.withColumn("plain", F.lower(F.trim("name"))))
    deletion_variant = F.concat(
        F.left(normalised, delete_index), F.substr(normalised, delete_index + 2)
    )
    exploded = names.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length(normalised)))
    )
    hashed_variants = exploded.withColumn(
        "remnant", F.xxhash64(*group_keys, deletion_variant)
    )
    shared_hashes = materialize(
        checks.find_duplicate_values(hashed_variants, "remnant").select("remnant")
    )
    join_keys = [*group_keys, "remnant"]
    candidates = materialize(
        hashed_variants.join(shared_hashes, "remnant", "left_semi").select(
            *join_keys, F.struct("name", "uses", "plain").alias("a")
        )
    )
    # levenshtein returns -1 when the distance exceeds the threshold of 1.
    distance = F.levenshtein("a.plain", "b.plain", 1)
    return (
        candidates.join(candidates.withColumnRenamed("a", "b"), join_keys)
        .filter((F.col("a.name") < F.col("b.name")) & (distance >= 0))
        .select(
            *group_keys,
            F.col("a.name").alias("name_a"),
            F.col("b.name").alias("name_b"),
            distance.alias("distance"),
            F.col("a.uses").alias("uses_a"),
            F.col("b.uses").alias("uses_b"),
        )
        .distinct()
    )
