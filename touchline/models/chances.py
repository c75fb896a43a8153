"""Monte Carlo simulation of each team's outcome probabilities in unfinished tournaments.

The unit of work is one group or one knockout match, never a tournament. Each placeholder, such as
"second of Group A" or "winner of match 25", is a *slot*: its candidate teams and its *picks*, the
index of the selected team in each trial. Group slots are resolved first. Each iteration then
simulates the knockout matches whose two slots are resolved, so the iteration count equals the
number of rounds in the deepest bracket. Trials are aligned across slots, which keeps dependent
outcomes consistent.

Only uncertain outcomes are simulated: finished groups are ranked once, played matches propagate
their slots unchanged, and a slot with a single candidate has no picks to store or count.
"""

import sys
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import rules
from touchline.functions.rules import ERA_POINTS
from touchline.models.ratings import ELO_SCALE, INITIAL_ELO
from touchline.operators.combine import union_all
from touchline.operators.results import (
    explode_full_time_sides,
    filter_group_stage,
    explode_sides,
)
from touchline.schemas import COMPETITION_KEY, SIDES
from touchline.sources.scratch import materialize, release_materialized, scratch_scope

# Bounds the standard error of each probability at 0.005.
TRIALS = 10_000
GOALS_PER_MATCH = 2.6

_TEAM_KEYS = [*COMPETITION_KEY, "team"]
_GROUP_KEYS = [*COMPETITION_KEY, "letter"]
_CELLS_PER_BATCH = 1 << 20
_ROWS_PER_BATCH = 256
_SLOT_TYPE = "struct<teams: array<string>, ratings: array<double>, picks: binary>"
_FILLED_SLOT_SCHEMA = f"competition_id bigint, source string, slot {_SLOT_TYPE}"
_SHARE_SCHEMA = "competition_id bigint, team string, share double"
_ARROW_SLOT_TYPE = pa.struct(
    {
        "teams": pa.list_(pa.string()),
        "ratings": pa.list_(pa.float64()),
        "picks": pa.binary(),
    }
)
_ARROW_SCHEMAS = {
    _FILLED_SLOT_SCHEMA: pa.schema(
        {"competition_id": pa.int64(), "source": pa.string(), "slot": _ARROW_SLOT_TYPE}
    ),
    _SHARE_SCHEMA: pa.schema(
        {"competition_id": pa.int64(), "team": pa.string(), "share": pa.float64()}
    ),
}

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simulate_tournament_probabilities(
    matches: DataFrame, ratings: DataFrame, seed: int = 0
) -> DataFrame:
    """Estimate the probabilities of a top-two group finish, reaching the final and winning it.

    Takes the current matches of one year and an Elo ``rating`` per ``team``. Group matches sample
    Poisson goals with means proportional to the Elo expected scores; knockout matches use the
    expected score as the win probability. Unrated and unnamed teams get the initial rating.
    """
    with scratch_scope() as retain:
        # Materialize before joining so one very large tournament can be split across tasks.
        unfinished_keys = materialize(
            matches.filter(~F.col("played")).select(COMPETITION_KEY).distinct()
        )
        rated = matches.drop("record_id", "match_date", "reported_at").join(
            unfinished_keys, COMPETITION_KEY
        )
        for side in SIDES:
            rated = rated.join(
                ratings.toDF(f"team{side}", f"rating{side}"), f"team{side}", "left"
            )
        rated = materialize(
            _with_source_slots(rated.fillna(INITIAL_ELO, ["rating1", "rating2"]))
        )
        group_slots = materialize(_simulate_group_places(rated, seed))
        all_slots = _simulate_brackets(rated, group_slots, seed)
        final_slots = materialize(
            all_slots.join(_get_final_sources(rated), [*COMPETITION_KEY, "source"])
        )
        metrics = {
            "p_top_two": _compute_slot_probabilities(
                group_slots, F.substr("source", F.lit(2))
            ),
            "p_final": _compute_slot_probabilities(final_slots, F.lit("final")),
            "p_title": _compute_slot_probabilities(
                final_slots.filter(F.col("source").startswith("W")), F.lit("title")
            ),
        }
        sides = explode_sides(
            rated, rating=("rating1", "rating2"), named=("named1", "named2")
        )
        teams = sides.filter("named").select(*_TEAM_KEYS, "rating").distinct()
        for name, probabilities in metrics.items():
            teams = teams.join(
                probabilities.toDF(*_TEAM_KEYS, name), _TEAM_KEYS, "left"
            )
        return retain(teams.fillna(0.0, list(metrics)))


def _with_source_slots(matches: DataFrame) -> DataFrame:
    """Add each side's ``named`` flag and, for placeholders, the ``source`` slot it references."""
    matches = materialize(matches)
    is_knockout = F.col("stage").eqNullSafe("knockout")
    letter = F.regexp_extract("match_group", r"(?s)\AGroup (.+)", 1)
    sources = [
        filter_group_stage(matches)
        .filter(letter != "")
        .select(*COMPETITION_KEY, _explode_sources("12", letter)),
        matches.filter(is_knockout).select(
            *COMPETITION_KEY, _explode_sources("WL", "match_id"), "match_id"
        ),
    ]
    sources = materialize(union_all(sources).distinct())
    # Only knockout matches have placeholders, so other matches skip the lookup and its shuffle.
    knockouts = matches.filter(is_knockout)
    non_knockouts = matches.filter(~is_knockout)
    for side in SIDES:
        team = F.col(f"team{side}")
        source = F.col(f"source{side}")
        is_match_reference = team.rlike(r"\A[WL][0-9]+\z")
        lookup_key = F.regexp_replace(team, r"\A([WL])0+(?=[0-9]+\z)", "$1")
        source_lookup = sources.toDF("owner", f"source{side}", "origin_id")
        is_earlier = F.coalesce(F.col("origin_id") < F.col("match_id"), F.lit(True))
        keys_match = (F.col("owner") == F.col("competition_id")) & (
            source == lookup_key
        )
        knockouts = (
            knockouts.join(source_lookup, keys_match & is_earlier, "left")
            .withColumn(
                f"named{side}", team.isNotNull() & source.isNull() & ~is_match_reference
            )
            .drop("owner", "origin_id")
        )
        non_knockouts = non_knockouts.withColumn(f"named{side}", team.isNotNull())
    return union_all([knockouts, non_knockouts])


def _explode_sources(prefixes: str, suffix: Column | str) -> Column:
    return F.explode(
        F.array(*[F.concat(F.lit(prefix), suffix) for prefix in prefixes])
    ).alias("source")


def _get_final_sources(matches: DataFrame) -> DataFrame:
    """Return the winner, loser and draw source keys of each competition's last final."""
    finals = matches.filter("stage = 'knockout' AND round = 'Final'").groupBy(
        COMPETITION_KEY
    )
    return finals.agg(F.max("match_id").alias("id")).select(
        *COMPETITION_KEY, _explode_sources("WLD", "id")
    )


def _simulate_group_places(matches: DataFrame, seed: int) -> DataFrame:
    """Resolve the first- and second-place slots of every group."""
    group_name = F.col("match_group")
    # Prefix non-standard group names with NUL so no placeholder can reference them.
    fallback_key = F.concat(F.lit("\0"), group_name)
    letter = F.when(
        group_name.startswith("Group "), F.substr(group_name, F.lit(7))
    ).otherwise(fallback_key)
    fixtures = (
        filter_group_stage(matches)
        .filter(group_name.isNotNull())
        .withColumn("letter", letter)
    )
    unfinished_keys = fixtures.filter(~F.col("played")).select(_GROUP_KEYS).distinct()
    simulation_input = fixtures.join(unfinished_keys, _GROUP_KEYS, "semi").select(
        *_GROUP_KEYS,
        "match_id",
        "played",
        *[
            template.format(side)
            for template in ("team{}", "rating{}", "score{}_ft")
            for side in SIDES
        ],
        ERA_POINTS.for_win(F.col("year")).alias("for_win"),
        F.xxhash64(F.lit(seed), *COMPETITION_KEY, group_name).alias("seed"),
    )
    # The input is small but CPU-heavy, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = simulation_input.repartition(num_partitions, "seed").groupBy(
        "seed", *_GROUP_KEYS
    )
    decided_slots = _get_decided_group_slots(
        fixtures.join(unfinished_keys, _GROUP_KEYS, "anti")
    )
    return grouped.applyInArrow(_play_group, _FILLED_SLOT_SCHEMA).unionByName(
        decided_slots
    )


def _get_decided_group_slots(fixtures: DataFrame) -> DataFrame:
    """Return the top-two slots of finished groups, ranking null metrics last."""
    rating = rules.choose_by_side(F.col("side"), F.col("rating1"), F.col("rating2"))
    by_team = explode_full_time_sides(fixtures).groupBy(*_GROUP_KEYS, "team")
    standings = by_team.agg(
        F.sum("points").alias("points"),
        (F.sum("goals_for") - F.sum("goals_against")).alias("difference"),
        F.sum("goals_for").alias("scored"),
        F.max(rating).alias("rating"),
    )
    sort_order = [
        *map(F.desc_nulls_last, ("points", "difference", "scored")),
        F.asc_nulls_last("team"),
    ]
    place = F.row_number().over(Window.partitionBy(_GROUP_KEYS).orderBy(sort_order))
    top_two = standings.withColumn("place", place).filter(F.col("place") <= 2)
    return top_two.select(
        *COMPETITION_KEY,
        F.concat("place", "letter").alias("source"),
        _fixed_slot(F.col("team"), F.col("rating")).alias("slot"),
    )


def _fixed_slot(team: Column, rating: Column) -> Column:
    return F.struct(F.array(team), F.array(rating), F.lit(b"")).cast(_SLOT_TYPE)


def _empty_slot() -> Column:
    return _fixed_slot(F.lit(None), F.lit(INITIAL_ELO))


def _simulate_brackets(
    matches: DataFrame, group_slots: DataFrame, seed: int
) -> DataFrame:
    """Return the group slots plus the winner and loser slots of every knockout match."""

    def initial_slot(side: int) -> Column:
        is_named = F.col(f"named{side}")
        rating = F.when(is_named, F.col(f"rating{side}")).otherwise(INITIAL_ELO)
        slot = _fixed_slot(F.when(is_named, F.col(f"team{side}")), rating)
        return F.when(F.col(f"source{side}").isNull(), slot).alias(f"slot{side}")

    def source_join_key(side: int) -> Column:
        """Replace a null source with a salted key that never matches, avoiding null-key skew."""
        return F.coalesce(f"source{side}", F.concat(F.lit("-"), "match_id")).alias(
            f"source{side}"
        )

    def runner_up_fallback(side: int) -> Column:
        """Default to an empty slot, as a one-team group's runner-up would never resolve."""
        return F.when(F.col(f"source{side}").startswith("2"), _empty_slot())

    pending = matches.filter("stage = 'knockout'").select(
        *COMPETITION_KEY,
        "match_id",
        "played",
        *map(source_join_key, SIDES),
        *map(initial_slot, SIDES),
        rules.winning_side().alias("winning_side"),
        F.xxhash64(F.lit(seed), *COMPETITION_KEY, "match_id").alias("seed"),
    )
    is_ready = F.col("slot1").isNotNull() & F.col("slot2").isNotNull()
    resolved_slots = [group_slots]
    checkpoint = pending
    while not pending.isEmpty():
        for side in SIDES:
            new_slots = resolved_slots[-1].toDF(
                *COMPETITION_KEY, f"source{side}", "slot"
            )
            pending = (
                pending.join(new_slots, [*COMPETITION_KEY, f"source{side}"], "left")
                .withColumn(
                    f"slot{side}",
                    F.coalesce(f"slot{side}", "slot", runner_up_fallback(side)),
                )
                .drop("slot")
            )
        previous_checkpoint = checkpoint
        checkpoint = materialize(pending)
        release_materialized(previous_checkpoint)
        ready = checkpoint.filter(is_ready)
        pending = checkpoint.filter(~is_ready)
        simulated = _flat_map_rows(
            ready.filter(~F.col("played")), _play_match, _FILLED_SLOT_SCHEMA
        )
        resolved_slots.append(
            materialize(
                simulated.union(_get_decided_match_slots(ready.filter("played")))
            )
        )
    return union_all(resolved_slots)


def _get_decided_match_slots(matches: DataFrame) -> DataFrame:
    """Return the winner and loser slots of played matches.

    For a draw, both are empty and the two participants are emitted under the role "D".
    """
    winning_side = F.col("winning_side")
    slot1 = F.col("slot1")
    slot2 = F.col("slot2")
    slots = [
        (
            "W",
            F.coalesce(rules.choose_by_side(winning_side, slot1, slot2), _empty_slot()),
        ),
        (
            "L",
            F.coalesce(rules.choose_by_side(winning_side, slot2, slot1), _empty_slot()),
        ),
        *[("D", F.when(winning_side.isNull(), slot)) for slot in (slot1, slot2)],
    ]
    slot_structs = [
        F.struct(F.concat(F.lit(role), "match_id").alias("source"), slot.alias("slot"))
        for role, slot in slots
    ]
    return matches.select(*COMPETITION_KEY, F.inline(F.array(*slot_structs))).filter(
        "slot IS NOT NULL"
    )


def _compute_slot_probabilities(slots: DataFrame, event: Column) -> DataFrame:
    """Compute each team's probability of filling any slot, treating events as independent."""
    teams = F.col("slot.teams")
    is_fixed = F.size(teams) == 1
    fixed_shares = slots.filter(is_fixed).select(*COMPETITION_KEY, teams[0], F.lit(1.0))
    by_event = slots.filter(~is_fixed).groupBy(*COMPETITION_KEY, event.alias("event"))
    shares = _flat_map_rows(
        by_event.agg(F.collect_list("slot").alias("slots")),
        _compute_trial_shares,
        _SHARE_SCHEMA,
    )
    return (
        shares.union(fixed_shares)
        .groupBy(_TEAM_KEYS)
        .agg(1 - F.product(1 - F.col("share")))
    )


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], list[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, transferring them to and from Python in Arrow batches."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                outputs = map(func, batch.slice(start, _ROWS_PER_BATCH).to_pylist())
                yield pa.RecordBatch.from_pylist(
                    list(chain(*outputs)), _ARROW_SCHEMAS[schema]
                )

    return df.mapInArrow(map_batches, schema)


def _compute_trial_shares(event: dict) -> list[dict]:
    """Compute the fraction of trials in which each team fills at least one of an event's slots."""
    teams = dict.fromkeys(team for slot in event["slots"] for team in slot["teams"])
    team_to_id = {team: team_id for team_id, team in enumerate(teams)}
    counts, seen_ids = np.zeros(len(teams)), np.empty((0, TRIALS), np.intp)
    for slot in event["slots"]:
        team_ids = np.array([team_to_id[team] for team in slot["teams"]])[
            _decode_picks(slot)
        ]
        counts += np.bincount(
            team_ids[(team_ids != seen_ids).all(axis=0)], minlength=len(teams)
        )
        seen_ids = np.vstack([seen_ids, team_ids])
    return [
        {**event, "team": team, "share": share}
        for team, share in zip(teams, counts / TRIALS)
    ]


def _play_group(fixtures: pa.Table) -> pa.Table:
    """Simulate an unfinished group and return its first- and second-place slots."""
    # Sort so each match gets the same random numbers regardless of input row order.
    fixtures = fixtures.sort_by("match_id")

    def get_side_values(template: str) -> list[list]:
        return [fixtures[template.format(side)].to_pylist() for side in SIDES]

    (group,), sides = fixtures.slice(0, 1).to_pylist(), get_side_values("team{}")
    teams = sorted(set(chain(*sides)), key=lambda team: (team is None, team))
    team_to_id = {team: team_id for team_id, team in enumerate(teams)}
    team_ids = np.array([[team_to_id[team] for team in side] for side in sides])
    ratings = np.empty(len(teams))
    ratings[team_ids] = get_side_values("rating{}")
    played = fixtures["played"].to_numpy()
    actual_goals = np.array(get_side_values("score{}_ft"), float)
    expected_score = _expected_score(*ratings[team_ids[:, ~played]])
    means = GOALS_PER_MATCH * np.array([expected_score, 1 - expected_score])

    def compute_team_totals(match_mask: np.ndarray, goals: np.ndarray) -> np.ndarray:
        """Sum points, goals for and goals against per team and trial."""
        wins = goals > goals[::-1]
        filled_goals = np.nan_to_num(goals)
        points = wins * np.int8(group["for_win"]) + (wins == wins[::-1])
        totals = np.zeros((3, len(teams), goals.shape[2]), goals.dtype)
        for total, metric in zip(totals, (points, filled_goals, filled_goals[::-1])):
            for team_id, values in zip(team_ids[:, match_mask].ravel(), chain(*metric)):
                total[team_id] += values
        return totals

    rng = _create_rng(group["seed"])
    actual_totals = compute_team_totals(played, actual_goals[:, played, None])
    has_goals = ~(played & np.isnan(actual_goals))
    for total, is_known in zip(actual_totals[1:], (has_goals, has_goals[::-1])):
        total[np.bincount(team_ids[is_known], minlength=len(teams)) == 0] = np.nan

    top_two_batches = []
    batch_size = max(_CELLS_PER_BATCH // len(fixtures), 1)
    for start in range(0, TRIALS, batch_size):
        goals = rng.poisson(
            means[:, :, None], (*means.shape, min(batch_size, TRIALS - start))
        )
        points, scored, conceded = actual_totals + compute_team_totals(
            ~played, goals.astype(np.int32)
        )
        top_two_batches.append(_select_top_two(points, scored - conceded, scored))

    slots = [
        {
            **group,
            "source": f"{place}{group['letter']}",
            "slot": _encode_slot(teams, ratings, picks),
        }
        for place, picks in enumerate(np.hstack(top_two_batches), 1)
    ]
    return pa.Table.from_pylist(slots, _ARROW_SCHEMAS[_FILLED_SLOT_SCHEMA])


def _select_top_two(*metrics: np.ndarray) -> np.ndarray:
    """Select the top two teams per trial by ``metrics`` in priority order, without a full sort.

    NaN values rank last, and ties go to the lowest team index.
    """
    metrics = [np.fmax(metric, -np.inf) for metric in metrics]
    top_two = []
    remaining = np.ones(metrics[0].shape, bool)
    for _ in range(min(2, len(remaining))):
        candidates = remaining.copy()
        for metric in metrics:
            candidates &= metric == np.where(candidates, metric, -np.inf).max(axis=0)
        top_two.append(candidates.argmax(axis=0))
        remaining &= np.arange(len(remaining))[:, None] != top_two[-1]
    return np.array(top_two)


def _play_match(match: dict) -> list[dict]:
    """Simulate an unplayed match and return its winner and loser slots."""
    slot1, slot2 = match["slot1"], match["slot2"]
    teams = [*slot1["teams"], *slot2["teams"]]
    ratings = np.array([*slot1["ratings"], *slot2["ratings"]])
    team_ids = np.array(
        np.broadcast_arrays(
            _decode_picks(slot1), _decode_picks(slot2) + len(slot1["teams"])
        )
    )
    team1_wins = _create_rng(match["seed"]).random(TRIALS) < _expected_score(
        *ratings[team_ids]
    )
    return [
        {
            **match,
            "source": f"{role}{match['match_id']}",
            "slot": _encode_slot(teams, ratings, picks),
        }
        for role, picks in zip("WL", np.where(team1_wins, team_ids, team_ids[::-1]))
    ]


def _encode_slot(
    teams: list[str | None], ratings: np.ndarray, picks: np.ndarray
) -> dict:
    """Encode a slot, dropping unused teams and bit-packing the picks at the minimum bit width."""
    is_used = np.bincount(picks) > 0
    (used_ids,) = is_used.nonzero()
    picks = (is_used.cumsum() - 1).astype(np.uint16)[picks]
    return {
        "teams": [teams[team_id] for team_id in used_ids],
        "ratings": ratings[used_ids].tolist(),
        "picks": np.packbits((picks & _bit_values(len(used_ids))) > 0).tobytes(),
    }


def _decode_picks(slot: dict) -> np.ndarray:
    """Decode a slot's team index for each trial; a single-team slot returns just one index."""
    if len(slot["teams"]) == 1:
        return np.zeros(1, np.intp)
    bit_values = _bit_values(len(slot["teams"]))
    bits = np.unpackbits(
        np.frombuffer(slot["picks"], np.uint8), count=len(bit_values) * TRIALS
    )
    return (
        (bits.reshape(-1, TRIALS) * bit_values)
        .sum(axis=0, dtype=np.uint16)
        .astype(np.intp)
    )


def _bit_values(num_teams: int) -> np.ndarray:
    return 1 << np.arange((num_teams - 1).bit_length(), dtype=np.uint16)[:, None]


def _expected_score(rating: np.ndarray, opponent_rating: np.ndarray) -> np.ndarray:
    return 1 / (1 + 10 ** ((opponent_rating - rating) / ELO_SCALE))


def _create_rng(seed: int) -> np.random.Generator:
    return np.random.default_rng(int(seed) % 2**64)
