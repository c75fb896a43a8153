"""Single-pass approximate aggregations over the goal feed, using fixed-size sketches."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.parsing import parse_minute
from touchline.functions.times import decade
from touchline.operators.feeds import exclude_own_goals
from touchline.schemas import MATCH_KEY

# 2**14 registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
_MERGE_GROUPS = 1000
_QUANTILE_ACCURACY = 1000
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

PLAYER_SKETCH_SCHEMA = "year int, goals bigint, sketch binary"


def build_player_sketches(goals: DataFrame) -> DataFrame:
    """Return yearly goal counts and HyperLogLog sketches of (scorer, team), excluding own goals."""
    sketch = F.hll_sketch_agg(F.xxhash64("scorer", "team"), _HLL_LG_CONFIG_K)
    credited_goals = exclude_own_goals(goals).dropna(subset=["scorer", "team"])
    return credited_goals.groupBy("year").agg(
        F.count("*").alias("goals"), sketch.alias("sketch")
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Merge yearly sketches to estimate distinct players per year, per decade and overall."""
    return (
        sketches.withColumn("decade", decade(F.col("year")))
        .rollup("decade", "year")
        .agg(
            F.sum("goals").alias("goals"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
        )
    )


def opening_minute_quartiles(goals: DataFrame) -> DataFrame:
    """Estimate yearly quartiles of each match's first-goal minute, with at most 0.1% rank error."""
    first_goals = (
        goals.groupBy(MATCH_KEY)
        .agg(F.min(parse_minute(F.col("minute_raw"))).alias("minute"))
        .dropna()
    )
    estimates = F.percentile_approx(
        "minute", list(_QUARTILES.values()), _QUANTILE_ACCURACY
    )
    return first_goals.groupBy("year").agg(
        F.count("*").alias("matches"),
        *[estimates[index].alias(name) for index, name in enumerate(_QUARTILES)],
    )


def frequent_scorers(goals: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all scorer names with at least ``share`` of the goals, and none below half that share.

    A frequent-items sketch with m counters has a maximum error of 3.5 N / m. It is sized to keep
    the error below ``share / 4`` of all goals, and the reporting threshold is ``0.75 * share``.
    """
    num_counters = F.lit(ceil(14 / share))
    top_k = F.lit(ceil(2 / share))
    sketch = F.call_function("approx_top_k_accumulate", F.col("scorer"), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    heavy_hitters = F.call_function("approx_top_k_estimate", merged_sketch, top_k)
    # Each input split produces a sketch. Merge in two stages so no single task receives them all.
    sketches = (
        goals.filter(F.col("scorer").isNotNull())
        .select("scorer", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("goals"))
    )
    # Group by a constant: without a grouping key, Spark's sketch merge fails on an empty partition.
    return (
        sketches.groupBy(F.lit("all"))
        .agg(heavy_hitters.alias("heaviest"), F.sum("goals").alias("total_goals"))
        .select(F.inline("heaviest").alias("scorer", "estimated_goals"), "total_goals")
        .filter(F.col("estimated_goals") >= 0.75 * share * F.col("total_goals"))
    )
