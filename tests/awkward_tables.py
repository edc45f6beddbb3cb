"""A small edge-case dataset full of ties, boundary values, hot keys and unusual inputs.

All data is synthetic, including the malformed messages and the questions.
"""

import hashlib
import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests.builders import (
    ABSENT,
    NOW,
    RawJson,
    ago,
    make_embedding,
    bet,
    make_delivery,
    message,
)

TICK = timedelta(microseconds=1)

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
GAMES = ["hot"] * 5 + ["Hot", "hot ", "", "～", "\U0001f3ae", "a", "b", "c", "d" * 300]
STAKES = [
    "10",
    "10",
    "10",
    "0",
    "-10",
    "0.000000001",
    "33.333333333",
    "123456789012.123456789",
]
QUESTIONS = ["Hot?"] * 6 + [None, "", " ", "hot?", "{{ facts }}", "żółć \U0001f914"]
QUESTIONS += ["\U0001f3ae" * 2000 + suffix for suffix in "ab"] + [
    f"Question {n}?" for n in range(12)
]
SOURCES = [f"docs://rules/topic/doc {n} é.md" for n in range(12)]


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    bets = _generate_bets(rng)
    return {
        "live_bets": bets,
        "bet_messages": _generate_messages(rng, bets),
        "backfill_lines": _generate_backfill_lines(rng, bets),
        "dq_log": _generate_dq_log(rng),
        "help_docs": _generate_documents(rng),
        "docs_index": _generate_passages(rng),
        "ask_requests": _generate_requests(rng),
        "qa_cache": _generate_answer_cache(rng),
        "row_grants": _generate_grants(
            rng, "country", ["PL", "PL", "pl", "", None, "FI"]
        ),
        "column_grants": _generate_grants(
            rng, "column_name", ["payout", "PAYOUT", None, "odds", "user_id"]
        ),
        "saved_explores": _generate_explores(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    minutes = rng.choice(
        [-1500, -1, 0, 1, 10, 11, 15, 59, 120, 200, 360, 361, 1440, 2880, 10080]
    )
    return ago(minutes=minutes) + rng.choice([-1, 0, 0, 1]) * TICK


def _generate_bets(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(500):
        event_ts = _random_timestamp(rng)
        lag_minutes = rng.choice([None, -3000, 0, 0, 1, 10, 11, 1440, 3000])
        rows.append(
            bet(
                event_ts=event_ts,
                bet_id=rng.choice(
                    [None, "", "hot", "hot", *[f"b{rng.randrange(150)}"] * 4]
                ),
                user_id=rng.choice(
                    [None, "", "u1", "u1", "U1", f"u{rng.randrange(200)}"]
                ),
                game_id=rng.choice(GAMES),
                sport=rng.choice(
                    [None, "", "tennis", "café", "cafe\N{COMBINING ACUTE ACCENT}"]
                ),
                country=rng.choice([None, "", "PL", "PL", "pl", " DE", "PL\n", "ÅÅ"]),
                channel=rng.choice([None, "", "web", "Web", "retail"]),
                stake_amount=rng.choice(STAKES),
                odds=rng.choice([2.5] * 40 + [1.0, 0.5, -0.0, 0.0] * 5),
                payout=rng.choice([None, "25", "25.005", "25.005000001", "0"]),
                status=rng.choice(
                    [None, "placed", "placed", "PLACED", "settled", "void"]
                ),
                ingest_id=rng.choice(
                    [None, "", "hot", *[f"k{rng.randrange(300)}"] * 3]
                ),
                load_ts=(
                    None
                    if lag_minutes is None
                    else event_ts + timedelta(minutes=lag_minutes)
                ),
            )
        )
    rows += [
        bet(bet_id="nan", game_id="nan", odds=math.nan, sport="darts"),
        bet(bet_id="nan", game_id="nan", odds=math.nan, sport="darts"),
        bet(bet_id="inf", game_id="a", odds=math.inf, event_ts=ago(hours=9)),
        bet(
            bet_id="old",
            event_ts=datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
            load_ts=NOW,
        ),
    ]
    return rows + rng.choices(rows, k=60) + [rows[0]] * 200


def _generate_bet_payload(rng: random.Random, bets: list[dict]) -> dict:
    base_bet = rng.choice(
        [row for row in bets if row["bet_id"] and math.isfinite(row["odds"])]
    )
    return {
        "event_ts": rng.choice(
            [base_bet["event_ts"].isoformat(), _random_timestamp(rng).timestamp()]
        ),
        "bet_id": rng.choice([base_bet["bet_id"]] * 3 + [rng.randrange(20)]),
        "user_id": base_bet["user_id"] or "u",
        "game_id": base_bet["game_id"],
        "stake_amount": rng.choice([str(base_bet["stake_amount"]), 7.25, " 1e1 "]),
        "odds": base_bet["odds"],
        "country": rng.choice([ABSENT, None, "", "DE"]),
        "status": rng.choice([ABSENT, base_bet["status"]]),
        "payout": rng.choice([ABSENT, ABSENT, None, 1]),
        "ingest_id": rng.choice(
            [ABSENT, None, base_bet["ingest_id"], f"new{rng.randrange(9)}"]
        ),
        "load_ts": rng.choice([ABSENT, ABSENT, None, "2025-08-14"]),
    }


_FAULTS = [
    {"odds": ABSENT},
    {"odds": None},
    {"odds": "2f"},
    {"odds": RawJson("NaN")},
    {"Sport": "darts", "a.b": {"odds": [1]}},
    {"promo": None, "stake_amount": "ten"},
    {"event_ts": "soon"},
    {"event_ts": 1755050400000},
    {"event_ts": ABSENT},
    {"event_ts": True},
]


def _generate_messages(rng: random.Random, bets: list[dict]) -> list[dict]:
    payloads = [
        message(**_generate_bet_payload(rng, bets) | fault)
        for fault in [{}] * 150 + _FAULTS * 3
    ]
    payloads += [
        "",
        "null",
        "[1]",
        message() + "]",
        message()[:-9],
        b'{"bet_id": "\xff"}',
    ]
    rows = []
    for delivery_id, payload in enumerate(payloads):
        received_ts = _random_timestamp(rng)
        latency = timedelta(seconds=rng.choice([-1, 0, 20])) + rng.choice([0, 1]) * TICK
        message_id = rng.choice([0, rng.randrange(120), rng.randrange(120)])
        timestamps = {"received_ts": received_ts, "publish_ts": received_ts - latency}
        rows.append(
            make_delivery(delivery_id, payload, message_id=message_id, **timestamps)
        )
    return rows


def _generate_backfill_lines(rng: random.Random, bets: list[dict]) -> list[dict]:
    def make_valid_lines(count: int) -> list[str]:
        return [message(**_generate_bet_payload(rng, bets)) for _ in range(count)]

    files = {
        "top.json": make_valid_lines(3),
        "backfill/a.json": [
            *make_valid_lines(30),
            "",
            " \t",
            *make_valid_lines(1) * 3,
            message() + "\r",
        ],
        "backfill/_hidden [1]+é%41:.json": make_valid_lines(3),
        "backfill/wrapped.json": [message().replace(", ", ",\n")],
        "backfill/a.json.tmp": ["{"],
        "backfill/A.JSON": ["{"],
        "backfill/2025-08-01/a.json": make_valid_lines(30),
        "backfill/2025-08-02/a.json": make_valid_lines(10),
        "backfill/2025-08-02/b.json": [message(**fault) for fault in _FAULTS]
        + ["[]", "{"],
        "backfill/2025-08-03/notes.txt": ["no bets"],
        "backfill/../../outside/a.json": make_valid_lines(2),
        "backfill/a.json/inside.json": [
            message(bet_id="in a folder named like a file")
        ],
        "backfill/b.json/notes.txt": ["{"],
        f"backfill/long/{'ż' * 300}.json": [message(bet_id="long name")],
        "backfill/long/.json": [message(bet_id="no name")],
        "backfill/marked/a.json": [
            "\N{BYTE ORDER MARK}" + message(),
            message(bet_id="refused"),
        ],
        "/rooted.json": [message(bet_id="rooted")],
        "": [message(bet_id="no path")],
    }
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _generate_dq_log(rng: random.Random) -> list[dict]:
    alert_time = NOW + timedelta(minutes=15)
    timestamps = [None] + [
        alert_time - timedelta(days=days) for days in (0, 1, 2, 5, 9, 300)
    ]
    return [
        {
            "ts": ts and ts + rng.choice([-1, 0, 0, 1]) * TICK,
            "status": rng.choice(["OK", "OK", "WARN", "ok", None]),
            "findings": rng.choice(
                [None, [], ["null_keys"], ["it's", None, "%s", "%s"]]
            ),
        }
        for ts in rng.choices(timestamps, k=40)
    ]


def _generate_documents(rng: random.Random) -> list[dict]:
    bodies = [
        None,
        "",
        " \r\n",
        "Short.",
        "\U0001f3ae" * 801,
        "a" * 800 + " " * 800 + "b\r\n",
    ]
    return [
        {
            "source_uri": uri,
            "updated_ts": ago(days=rng.choice([1, 3, 3, 9])),
            "body": body,
        }
        for uri, body in zip(SOURCES[2:], bodies * 2)
    ]


def _generate_embedding(rng: random.Random) -> list[float | None] | None:
    invalid_embeddings = [
        None,
        [],
        [1.0],
        make_embedding(),
        make_embedding(math.nan),
        make_embedding(-math.inf),
        [None, *make_embedding(1)[1:]],
    ]
    if rng.random() < 0.2:
        return rng.choice(invalid_embeddings)
    scale = rng.choice([1, 1, 1000, 0.001])
    direction = rng.choice(
        [[1, 0, 0], [9, 1, 0], [rng.randint(-3, 3), rng.randint(-3, 3), 1]]
    )
    return make_embedding(*(scale * weight for weight in direction))


def _generate_passages(rng: random.Random) -> list[dict]:
    return [
        {
            "chunk_id": chunk_id,
            "source_uri": rng.choice(SOURCES[:10] + SOURCES[3:4] * 5),
            "content": rng.choice(
                [None, "", "Same.", "{{ question }}", f"Rule {chunk_id}."]
            ),
            "embedding": _generate_embedding(rng),
            "indexed_ts": rng.choice([ago(days=3)] * 30 + [None]),
        }
        for chunk_id in rng.sample(range(-20, 200), 70)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    replies = [
        None,
        "",
        " Odds 2.5... Yes?! ",
        "Go.\n" * 10,
        "Go. " * 10 + "On",
        " No end",
    ]
    return [
        {
            "request_id": request_id,
            "asked_ts": _random_timestamp(rng).replace(microsecond=0),
            "front_end": rng.choice([None, "", "chat"]),
            "question": rng.choice(QUESTIONS),
            "embedding": _generate_embedding(rng),
            "model_reply": rng.choice([*replies, f"Reply {request_id}.\t" * 12]),
        }
        for request_id in rng.sample(range(1000), 120)
    ]


def _generate_answer_cache(rng: random.Random) -> list[dict]:
    corrupt_values = [
        None,
        "",
        "[]",
        "{}",
        "[null]",
        "[1]",
        "[] x",
        '[{"source": "docs',
        "[{}]",
    ]

    def generate_json_array(element: dict) -> str | None:
        valid_json = json.dumps([element, element | {"extra": [1]}])
        mistyped_json = json.dumps([element, {"source": 1, "bets": "1"}])
        return rng.choice(
            [
                valid_json,
                valid_json,
                valid_json,
                mistyped_json,
                rng.choice(corrupt_values),
            ]
        )

    rows = []
    for question in rng.choices([text for text in QUESTIONS[:-7] if text], k=40):
        fact = {
            "game_id": rng.choice([*GAMES, None]),
            "bets": 2,
            "stake": 1.5,
            "avg_odds": 2,
        }
        rows.append(
            {
                "q_hash": hashlib.sha256(question[:2000].encode()).hexdigest(),
                "question": question[:2000],
                "answer": rng.choice([None, "A", "～", "\U0001f3ae"]),
                "context_json": generate_json_array(
                    {"content": None, "source": rng.choice(SOURCES)}
                ),
                "facts_json": generate_json_array(fact),
                "created_ts": rng.choice([None, ago(days=3), ago(days=3), ago(days=5)]),
            }
        )
    return rows + rows[:5]


def _generate_grants(
    rng: random.Random, column: str, grant_values: list[str | None]
) -> list[dict]:
    principals = [
        "analyst_central",
        "analyst_central",
        "Analyst_Central",
        "risk",
        column,
    ]
    return [
        {"principal": rng.choice(principals), column: rng.choice(grant_values)}
        for _ in range(20)
    ]


def _generate_explores(rng: random.Random) -> list[dict]:
    filter_options = [("country", "PL"), ("country", ""), ("sport", None)]
    filter_options += [("status", "void"), ("sport", "'")]
    time_frames = [None, None, None, "raw", "time", "hour", "date", "week", "month"]
    rows = [
        {
            "time_frame": rng.choice(time_frames),
            "dimension_names": rng.choice(
                [None, [], ["sport"], ["game_id", "bet_id", "game_id"]]
            ),
            "measure_names": rng.choice(
                [None, ["avg_odds"], ["bets_count", "total_payout"] * 2]
            ),
            "filters": [
                {"dimension_name": name, "wanted": value}
                for name, value in rng.choices(filter_options, k=rng.randrange(3))
            ],
            "since_ts": rng.choice([None, ago(minutes=10), ago(days=-9)]),
        }
        for _ in range(30)
    ]
    rows += [
        {"time_frame": "Hour"},
        {"time_frame": ""},
        {"dimension_names": [None]},
        {"measure_names": ["profit"]},
        {"filters": [{"dimension_name": "device", "wanted": "phone"}]},
        {"filters": [None]},
    ]
    return [row | {"explore_id": index - 1} for index, row in enumerate(rows)]
