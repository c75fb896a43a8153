"""Entity resolution for players in a feed that identifies them only by name.

The rules are conservative, because a false merge is harder to detect than a missed one:

* Spellings that differ only in case, accents or spacing are treated as the same name.
* Two team spellings are merged if they are one edit apart and both scored for the same side of
  one match. Similarity alone is not enough: Iran and Iraq are also one edit apart.
* The same name on two teams is treated as two players. A name on one team is also split at a gap
  in activity if the combined span is too long for one career. A continuous spell is never split.
* An abbreviation such as "A. Bell" resolves to a full name on the same team in the same period,
  if exactly one matches.
* Goals with a missing or placeholder scorer (e.g. "Unknown") or no known team stay unidentified.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.combine import with_group_totals
from touchline.operators.feeds import exclude_own_goals
from touchline.schemas import COMPETITION_KEY, MATCH_KEY
from touchline.sources.scratch import materialize

PLACEHOLDER_NAMES = ("", "unknown", "n/a", "?")
MAX_ABSENCE_YEARS = 8
MAX_CAREER_YEARS = 24

_ABBREVIATED_NAME_PATTERN = r"\A\p{L}\. "
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)
_COMBINING_MARK = r"\p{InCombiningDiacriticalMarks}"
# All candidate spellings of a player share these keys. Goals are pre-aggregated, so each block
# has one row per spelling and year, regardless of the number of goals.
_BLOCKING_KEYS = ["club", "short_name"]


def resolve_players(goals: DataFrame) -> DataFrame:
    """Attribute current goals to players, with one row per player and name and team spelling.

    ``scorer`` and ``team`` hold the spelling in the feed, with its ``goals`` between
    ``first_year`` and ``last_year``. ``player_id``, ``player`` (the canonical spelling) and
    ``career_goals`` describe the resolved player, and are null for unidentified goals. Own goals
    are excluded; every other goal is counted in exactly one row.
    """
    goal_counts = materialize(
        exclude_own_goals(goals)
        .groupBy(*COMPETITION_KEY, "team", "scorer", "year")
        .agg(F.count("*").alias("goals"))
    )
    scorer_years = (
        goal_counts.join(
            _find_team_misspellings(goals, goal_counts),
            [*COMPETITION_KEY, "team"],
            "left",
        )
        .groupBy("scorer", "team", F.coalesce("meant", "team").alias("club"), "year")
        .agg(F.sum("goals").alias("goals"))
        .withColumns(
            {
                "club": _normalise_name(F.col("club")),
                "name": _normalise_name(F.col("scorer")),
            }
        )
        .withColumn("short_name", F.regexp_replace("name", r"\A(\p{L})\S* ", "$1. "))
        .withColumn("in_full", ~F.col("name").rlike(_ABBREVIATED_NAME_PATTERN))
    )
    spellings = (
        _with_player_identity(scorer_years.repartition(*_BLOCKING_KEYS))
        .groupBy(*_BLOCKING_KEYS, "person", "scorer", "team", "in_full")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum("goals").alias("goals"),
        )
    )
    player_window = Window.partitionBy(*_BLOCKING_KEYS, "person")
    is_identified = F.col("person").isNotNull()
    canonical_name = F.max(F.struct("in_full", "goals", "scorer")).over(player_window)[
        "scorer"
    ]
    return spellings.select(
        F.when(is_identified, F.md5(F.concat_ws("\n", "club", "person"))).alias(
            "player_id"
        ),
        F.when(is_identified, canonical_name).alias("player"),
        "scorer",
        "team",
        "first_year",
        "last_year",
        "goals",
        F.when(is_identified, F.sum("goals").over(player_window)).alias("career_goals"),
    )


def _normalise_name(name: Column) -> Column:
    """Lowercase a name, strip accents, add a space after full stops and collapse whitespace."""
    lowercased = F.lower(name)
    unaccented = F.regexp_replace(
        F.translate(lowercased, _ACCENTED, _UNACCENTED), _COMBINING_MARK, ""
    )
    normalised = F.when(F.octet_length(name) == F.length(name), lowercased).otherwise(
        unaccented
    )
    return F.trim(
        F.regexp_replace(
            F.replace(normalised, F.lit("."), F.lit(". ")), r"[\s\h]+", " "
        )
    )


def _find_team_misspellings(goals: DataFrame, goal_counts: DataFrame) -> DataFrame:
    """Map each misspelt ``team`` in a competition to its canonical name, in the ``meant`` column.

    Among the spellings on one side of a match, each is compared only with the most frequent one.
    """
    side_keys = [*MATCH_KEY, "side"]
    team_keys = [*COMPETITION_KEY, "team"]
    spellings = goals.select(*side_keys, "team").dropna().distinct()
    conflicting_sides = materialize(
        spellings.groupBy(side_keys).count().filter("count > 1").select(side_keys)
    )
    spelling_counts = goal_counts.groupBy(team_keys).agg(F.sum("goals").alias("uses"))
    candidates = materialize(
        spellings.join(conflicting_sides, side_keys).join(spelling_counts, team_keys)
    )
    most_frequent = F.max(F.struct("uses", "team"))
    distance = F.levenshtein(
        _normalise_name(F.col("team")), _normalise_name(F.col("usual.team"))
    )
    return materialize(
        with_group_totals(candidates, side_keys, usual=most_frequent)
        .filter((F.col("team") != F.col("usual.team")) & (distance <= 1))
        .groupBy(team_keys)
        .agg(F.max("usual")["team"].alias("meant"))
    )


def _debut_years(spells: Column) -> Column:
    """Greedily merge sorted spells into careers and return the first year of each career."""

    def merge_spell(debuts: Column, spell: Column) -> Column:
        is_same_career = (
            spell["last"] - F.try_element_at(debuts, F.lit(-1)) <= MAX_CAREER_YEARS
        )
        return F.when(is_same_career, debuts).otherwise(
            F.array_append(debuts, spell["first"])
        )

    return F.aggregate(spells, F.array().cast("array<int>"), merge_spell)


def _with_player_identity(scorer_years: DataFrame) -> DataFrame:
    """Add ``person``, a per-club player key made of name and debut year; null if unidentified."""
    year, career = F.col("year"), F.col("career")
    name_window = Window.partitionBy(*_BLOCKING_KEYS, "name")
    running_window = name_window.orderBy(year)
    continues_spell = year - F.lag(year).over(running_window) <= MAX_ABSENCE_YEARS
    spell_start = F.max(F.when(~F.col("carries_on").eqNullSafe(True), year)).over(
        running_window
    )
    spell_end = F.max(year).over(Window.partitionBy(*_BLOCKING_KEYS, "name", "first"))
    spells = F.sort_array(F.collect_set(F.struct("first", "last")).over(name_window))
    debut_year = F.array_max(
        F.filter(_debut_years(F.col("spells")), lambda start_year: start_year <= year)
    )

    candidate_window = Window.partitionBy(_BLOCKING_KEYS).orderBy(year)
    candidate_window = candidate_window.rangeBetween(
        -MAX_ABSENCE_YEARS, MAX_ABSENCE_YEARS
    )
    candidate = F.when(F.col("in_full"), career)
    min_candidate = F.min(candidate).over(candidate_window)
    max_candidate = F.max(candidate).over(candidate_window)
    player_key = F.when(
        ~F.col("in_full") & (min_candidate == max_candidate), min_candidate
    ).otherwise(career)
    is_identifiable = (F.col("club") != "") & ~F.col("name").isin(*PLACEHOLDER_NAMES)
    return (
        scorer_years.withColumn("carries_on", continues_spell)
        .withColumn("first", spell_start)
        .withColumn("last", spell_end)
        .withColumn("spells", spells)
        .withColumn("career", F.concat_ws("\n", "name", debut_year))
        .withColumn("person", F.when(is_identifiable, player_key))
    )
