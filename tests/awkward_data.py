"""Random input tables that satisfy their key constraints but are otherwise full of edge cases.

All names, scores and malformed documents are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from touchline.schemas import PERIODS

INT_MAX = 2**31 - 1
COMPETITIONS = [7, 7, 7, -3, 2**62]
EDITION_YEARS = [1934, 1990, 1994, 2014, 2026, 2026, 2026]
TEAMS = [
    *["Avon"] * 6,
    *["Bree", "Cole", "Dale"] * 2,
    *["avon", " Avon ", "Aavon", "Avn", "Bree𝔉", "Bree～", "Šumava", "", "x", None],
    *['x"y,z', "back\\slash", "two\nlines\r", "null"],
]
PLACEHOLDERS = [
    "W1",
    "L2",
    "W003",
    "L9",
    "W999",
    "W1\n",
    "w1",
    "W" + "9" * 19,
    "1A",
    "2B",
    "1Z",
]
SCORERS = [
    *["Ana Bell"] * 4,
    "A. Bell",
    "ana bell",
    "Cy",
    "Unknown",
    "",
    'O"Neil\n',
    "Žan",
    None,
]
MINUTES = [
    "7",
    "45",
    "45+3",
    "45+3'",
    "+3",
    "90+",
    "0",
    "120",
    "121",
    " 12",
    "x",
    "٤٥",
    "45+1\n",
]
MINUTES += ["9" * 12, "90+" + "9" * 12, "", None, *map(str, range(10, 90, 2))]
MALFORMED_BODIES = [
    *[
        None,
        None,
        "",
        " ",
        "<html>Try later</html>",
        '{"matches": [{"num": 1}',
        "[]",
        "{}",
        "7",
    ],
    *[
        '{"matches": []}',
        '{"matches": null}',
        '{"matches": {"0": 1}}',
        '{"Matches": [1]}',
        "null",
    ],
    *[
        '{"matches": [1]} x',
        '{"matches": [1]}]',
        '{"matches": [1]}, 5',
        "{'matches': [1]}",
    ],
    *['[{"matches": [1]}]', '{"matches": "[1]"}'],
]
ABSENT = object()


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    editions = [
        {"competition_id": competition, "year": year}
        for competition in [-3, *range(1, 14), 2**62]
        for year in rng.sample(sorted(set(EDITION_YEARS)), rng.randint(1, 3))
    ]

    def random_body(edition: dict, malformed_rate: float) -> str | None:
        if rng.random() < malformed_rate:
            return rng.choice(MALFORMED_BODIES)
        # A small seed pool produces duplicate bodies. Even competition ids get valid documents.
        body_rng = Random(f"{seed}{edition}{rng.randrange(3)}")
        return _random_document(body_rng, tidy=edition["competition_id"] % 2 == 0)

    polled = editions * 2 + rng.choices(editions, k=30) + editions[:1] * 50
    snapshots = [
        {
            "snapshot_id": snapshot_id,
            **edition,
            "fetched_at": _random_timestamp(rng),
            "body": random_body(edition, 0.25),
        }
        for snapshot_id, edition in zip(
            rng.sample(range(-50, 500), len(polled)), polled
        )
        if edition != editions[-1]
    ]
    return {
        "expected_editions": [*editions[2:], {"competition_id": 99, "year": 2026}],
        "source_snapshots": _add_duplicates(rng, snapshots),
        "raw_payloads": [
            {
                **edition,
                "fetched_at": _random_timestamp(rng),
                "payload": random_body(edition, 0.15) or "",
            }
            for edition in rng.sample(editions, len(editions) - 4)
        ],
        "match_rows": _add_duplicates(
            rng, [_random_match_row(rng, index) for index in range(900)]
        ),
        "goal_rows": _add_duplicates(
            rng, [_random_goal_row(rng, index) for index in range(1500)]
        ),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2026, 7, 5) + timedelta(hours=12 * rng.randrange(16))


def _record(rng: Random, index: int) -> dict:
    jitter = timedelta(
        minutes=30 * rng.randrange(8), microseconds=rng.choice([0, 0, 1, -1])
    )
    return {
        "record_id": 2**40 + index,
        "competition_id": rng.choice(COMPETITIONS),
        "year": rng.choice(EDITION_YEARS),
        "match_id": rng.choice([1] * 8 + list(range(70))),
        "reported_at": datetime(2026, 3, 8, 1) + jitter,
    }


def _random_match_row(rng: Random, index: int) -> dict:
    played = rng.random() < 0.85
    team_names = TEAMS if played else TEAMS + PLACEHOLDERS * 2
    row = {
        **_record(rng, index),
        "round": rng.choice(["Final", "Final", "final", "Matchday 1", None]),
        "stage": rng.choice(
            ["group"] * 8 + ["knockout"] * 5 + ["Group", "knockout ", None]
        ),
        "match_group": rng.choice(["Group A"] * 4 + ["Group B", "Grüppe", "", None]),
        "match_date": rng.choice([None, *(date(2026, 6, day) for day in range(1, 9))]),
        "team1": rng.choice(team_names),
        "team2": rng.choice(team_names),
        "played": played,
    }
    for period, probability in zip(PERIODS, (0.95, 0.2, 0.2)):
        if rng.random() < probability:
            for side in (1, 2):
                row[f"score{side}_{period}"] = rng.choice(
                    [0, 1, 2] * 9 + [-1, INT_MAX, None]
                )
    return row


def _random_goal_row(rng: Random, index: int) -> dict:
    record = _record(rng, index)
    return {
        **record,
        "match_id": rng.choice([record["match_id"]] * 20 + [None, 2**50]),
        "side": rng.choice([1, 2] * 12 + [3]),
        "goal_index": rng.choice([1, 1, 1, 2, 2, rng.randrange(9)]),
        "team": rng.choice(TEAMS),
        "scorer": rng.choice(SCORERS),
        "minute_raw": rng.choice(MINUTES),
        "is_penalty": rng.choice([True, False, None]),
        "is_owngoal": rng.choice([True, False, False, False, None]),
    }


def _random_document(rng: Random, tidy: bool) -> str:
    def pick(valid: list, edge_cases: list) -> object:
        return rng.choice(
            valid if tidy or rng.random() < 0.8 else [*edge_cases, None, ABSENT]
        )

    def drop_absent(**fields: object) -> dict:
        return {key: value for key, value in fields.items() if value is not ABSENT}

    def random_array(factory, count: int) -> list:
        elements = (pick([factory()], [3, "x", []]) for _ in range(count))
        return [None if element is ABSENT else element for element in elements]

    def random_score() -> object:
        edge_cases = [
            [],
            [1],
            ["2", "?"],
            [1, 2, 3],
            [2**31, INT_MAX],
            [None, True],
            "1-0",
            {"0": 1},
        ]
        return pick([[rng.randrange(3), rng.randrange(3)]], edge_cases)

    def random_goal() -> dict:
        return drop_absent(
            name=pick(["Ana Bell", "Cy", "Žan"], SCORERS),
            minute=pick([7, "45+3", 90], [*MINUTES, -4, True]),
            penalty=pick([True, False, ABSENT], ["true", "false", "n/a", 1]),
            owngoal=pick([True, False, ABSENT, ABSENT], ["true", "n/a"]),
        )

    def random_match() -> dict:
        extra_scores = {
            period: random_score() for period in ("et", "p") if rng.random() < 0.25
        }
        return drop_absent(
            num=pick([ABSENT], [1, "2", "007", "tbd", "", 2**31, 73]),
            round=pick(["Final", "Matchday 1"], [5]),
            group=pick(["Group A", "Group A", "Group B", ABSENT, ABSENT], ["", 1]),
            date=pick(
                ["2026-06-11", "1990-06-01"],
                ["2026-02-30", "2026", "n/a", "0000-01-01"],
            ),
            team1=pick(["Avon", "Bree", 'x"y,z'], TEAMS),
            team2=pick(["Cole", "Dale", "Bree𝔉"], TEAMS),
            score=pick(
                [drop_absent(ft=random_score(), **extra_scores)], [{}, [1, 0], "1-0"]
            ),
            goals1=pick(
                [random_array(random_goal, rng.randrange(3))], ["none", {"name": "Cy"}]
            ),
            goals2=pick([random_array(random_goal, rng.randrange(3))], []),
            Team1=pick([ABSENT], ["Decoy"]),
        )

    payload = drop_absent(
        name=pick(["Cup", ABSENT], ["", " Pohár 𝔉 ", 1930]),
        matches=random_array(random_match, rng.randint(1, 14)),
        score=pick([ABSENT], [{"ft": 1}]),
    )
    return json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
