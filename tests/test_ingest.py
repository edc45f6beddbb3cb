"""Tests for message parsing, validation and enrichment. All messages are synthetic."""

import json
import random
from datetime import UTC, datetime
from decimal import Decimal
from itertools import product

import pytest

from stakeline.operators import feed_audit, ingest
from stakeline.schemas import BET_COLUMNS, DELIVERIES
from stakeline.sources import sample_feed
from stakeline.sources.streams import deliveries_from_broker
from tests import plain_ingest
from tests.builders import (
    ABSENT,
    NOW,
    RawJson,
    make_delivery,
    make_df,
    message,
    collect_records,
    values,
)
from tests.comparing import assert_same_rows, get_physical_plan


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


LONG_KEY = "k" * 60_000
DEEPLY_NESTED_JSON = RawJson('[{"a]": ' * 1100 + "1" + "}]" * 1100)
EXPECTED_DEFAULTS = {
    "event_ts": utc(2023, 11, 14, 22, 13, 20),
    "sport": "football",
    "country": "PL",
    "channel": "web",
    "status": "placed",
    "payout": 25,
    "ingest_id": "b:1755223200",
    "load_ts": NOW,
}
CASES = {
    "defaults": (message(), EXPECTED_DEFAULTS),
    "white space around": (f" \n{message()}\r\n", EXPECTED_DEFAULTS),
    "null is not absent": (
        message(sport=None, payout=None),
        {"sport": None, "payout": None},
    ),
    "empty is not absent": (message(country=""), {"country": ""}),
    "a wrong payout is kept": (message(payout=7), {"payout": 7}),
    "payout too large": (message(stake_amount=1e28, odds=100), {"payout": None}),
    "quoted stake": (
        message(stake_amount=" 1.25e1 "),
        {"stake_amount": 12.5, "payout": 31.25},
    ),
    "half up": (
        message(stake_amount=RawJson("0.0000000005")),
        {"stake_amount": Decimal("1e-9")},
    ),
    "vanishing stake": (message(stake_amount="1e-999999999"), {"stake_amount": 0}),
    "numeric id": (
        message(bet_id=7, user_id=10**25),
        {"bet_id": "7", "user_id": str(10**25)},
    ),
    "the last of a repeated key": (
        message()[:-1] + ', "bet_id": "c"}',
        {"bet_id": "c"},
    ),
    "escaped key": (message().replace("odds", r"\u006fdds"), {"odds": 2.5}),
    "no event time": (message(event_ts=ABSENT), {"event_ts": NOW}),
    "milliseconds": (message(event_ts=1700000000000), {"event_ts": NOW}),
    "true": (message(event_ts=True), {"event_ts": utc(1970, 1, 1, 0, 0, 1)}),
    "nearest microsecond": (
        message(event_ts=RawJson("1700000000.1234567")),
        {"event_ts": utc(2023, 11, 14, 22, 13, 20, 123457)},
    ),
    "zone": (
        message(event_ts="2025-08-13T10:00:00+02:00"),
        {"event_ts": utc(2025, 8, 13, 8)},
    ),
    "invalid bytes": (message().encode().replace(b'"u"', b'"\xc3"'), "bad_utf8"),
    "encoded surrogate": (b'"\xed\xa0\x80"', "bad_utf8"),
    "empty": ("", "malformed"),
    "trailing text": (message() + " x", "malformed"),
    "trailing bracket": (message() + "]", "malformed"),
    "forged end": (message() + ",0]", "malformed"),
    "two objects": (f"{message()},{message()}", "malformed"),
    "not a number": (message(odds=RawJson("NaN")), "malformed"),
    "endless nesting": ("[" * 100_000, "malformed"),
    "array": (f"[{message()}]", "not_object"),
    "null": ("null", "not_object"),
    "missing before unknown": (message(odds=ABSENT, Odds=2), "missing_key"),
    "unknown before null": (message(odds=None, promo=None), "unknown_field"),
    "null before bad": (message(event_ts=None, odds="evens"), "null_required"),
    "suffixed number": (message(stake_amount="1.0d"), "bad_value"),
    "bare year": (message(event_ts="2025"), "bad_value"),
    "quoted epoch": (message(event_ts="1e-999999999"), "bad_value"),
    "milliseconds as load time": (message(load_ts=1700000000000), "bad_value"),
    "deep value": (message(sport=RawJson("[" * 900 + "]" * 900)), "bad_value"),
    "very deep value": (message(sport=DEEPLY_NESTED_JSON), "bad_value"),
    "very deep unknown value": (message(promo=DEEPLY_NESTED_JSON), "unknown_field"),
    "very deep array": (DEEPLY_NESTED_JSON, "not_object"),
    "very deep and unbalanced": (
        message(promo=RawJson(DEEPLY_NESTED_JSON[:-1] + "}")),
        "malformed",
    ),
    "very long key": (message(**{LONG_KEY: 1}), "unknown_field"),
    "very long key with a bad escape": (
        message(**{LONG_KEY: 1}).replace("kk", r"\k"),
        "malformed",
    ),
    "broken escapes": (
        message(sport=RawJson(r'{"\ud800": 1, "\ud801": 2}')),
        "bad_value",
    ),
}


def get_ingest_outcomes(payloads: list[str | bytes]) -> list[dict | str]:
    deliveries = make_df(
        DELIVERIES, (make_delivery(*args) for args in enumerate(payloads))
    )
    rows = collect_records(ingest.validate_and_enrich(deliveries), "delivery_id")
    return [row["reason"] or {name: row[name] for name in BET_COLUMNS} for row in rows]


@pytest.fixture(scope="module")
def case_outcomes(spark):
    return dict(
        zip(
            CASES,
            get_ingest_outcomes([payload for payload, _ in CASES.values()]),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_message_yields_expected_values_or_reject_reason(case_outcomes, case):
    outcome = case_outcomes[case]
    expected = CASES[case][1]
    assert outcome == (expected if isinstance(expected, str) else outcome | expected)


NUMBERS = """0 -0 7 5.0 -2.50 1e2 1E-3 1e400 1e29 99999999999999999999999999999.9999999994
    99999999999999999999999999999.9999999995 9223372036854775808 -62135596800 -62135596801
    253402300799.999999 253402300800 1755050421.3483955 -0.0000015 0.00000000049""".split()
TEXTS = """ .5|5.|+1e+2|1e|.|1 2|1_000|١٢|12,50|NaN|Infinity|0x1p4|2f|1\n||é\U0001f3ae|null|true
    |2025-08-13|2025-02-30|2025-8-13|0000-01-01|0001-01-01T00:00:00+01:00|2025-08-13 03:57:09 UTC
    |2025-08-13T03:57:09.5-03:30|2025-08-13T03:57|2025-08-13T24:00:00|2025-08-13T03:57:09.1234567Z
    |1582-10-10|9999-12-31T23:59:59.999999Z| 2025-08-13""".replace(
    "\n    ", ""
).split(
    "|"
)


def assert_matches_reference(payloads: list[bytes]) -> None:
    # A leading space bypasses the parser's fast path without changing the expected result.
    payloads = payloads + [b" " + payload for payload in payloads]
    for payload, outcome in zip(payloads, get_ingest_outcomes(payloads), strict=True):
        assert outcome == plain_ingest.ingest(payload, NOW), payload


def test_edge_case_values_match_reference_in_every_column(spark):
    edge_cases = [
        *map(RawJson, NUMBERS),
        *NUMBERS,
        *TEXTS,
        None,
        True,
        False,
        [],
        {"a": 1},
        ABSENT,
    ]
    payloads = [
        message(**{name: value}).encode()
        for name in BET_COLUMNS
        for value in edge_cases
    ]
    assert_matches_reference(payloads)


def test_duplicate_json_key_uses_last_value_regardless_of_type(spark):
    json_values = '"7"', "8", "9.5", "null", '""', "[]"
    payloads = [
        f'{message()[:-1]}, "{key}": {first}, "{key}": {last}}}'.encode()
        for key in ("sport", "payout")
        for first, last in product(json_values, json_values)
    ]
    assert_matches_reference(
        [*payloads, (message()[:-1] + ', "odds": 3' * 50_000 + "}").encode()]
    )


def test_fuzzed_messages_match_reference(spark):
    rng = random.Random(1)
    valid_payload = message(
        sport="tennis", payout="3.5", load_ts="2025-08-13T03:57:09Z"
    ).encode()
    payloads = []
    for _ in range(5000):
        mutated = bytearray(valid_payload)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(mutated) + 1)
            mutated[start : start + rng.randrange(3)] = rng.choices(
                b'{}[]",:\\ \n\x00\xff019.-e/', k=rng.randrange(3)
            )
        payloads.append(bytes(mutated))
    assert_matches_reference(payloads)


def test_long_keys_and_deeply_nested_values_can_be_profiled_and_dropped(spark):
    payload = message(
        **{LONG_KEY: "a: [b"}, promo=DEEPLY_NESTED_JSON, sport='say "x": {1}, '
    )
    deliveries = make_df(DELIVERIES, [make_delivery(1, f" {payload}\n")])
    (row,) = collect_records(ingest.validate_and_enrich(deliveries, drop_unknown=True))
    assert (row["reason"], row["dropped_keys"]) == (None, [LONG_KEY, "promo"])
    assert (row["sport"], row["odds"]) == ('say "x": {1}, ', 2.5)
    unknown_fields = feed_audit.profile_fields(deliveries).where("NOT in_schema")
    assert [row["json_type"] for row in collect_records(unknown_fields, "field")] == [
        "string",
        "array",
    ]


def test_each_message_is_parsed_once_without_python_udfs(spark):
    plan = get_physical_plan(
        ingest.accepted(
            ingest.validate_and_enrich(sample_feed.sample_deliveries(spark, 100))
        )
    )
    # Two of the three from_json calls are fallbacks, run only if the first cannot parse an object.
    assert plan.count("from_json(") == 3
    assert plan.count('stake_amount": ?') == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_sample_messages_are_all_accepted_and_in_range(spark):
    deliveries = sample_feed.sample_deliveries(spark, 4000, now=NOW, seed=3)
    assert_same_rows(
        deliveries, sample_feed.sample_deliveries(spark, 4000, now=NOW, seed=3)
    )
    assert "payout" not in json.loads(deliveries.first().payload)
    bets = ingest.accepted(ingest.validate_and_enrich(deliveries)).toArrow().to_pandas()
    assert bets.bet_id.nunique() == 4000
    assert bets.event_ts.max() == NOW
    assert set(bets.country) == set(sample_feed.COUNTRIES)
    assert bets.stake_amount.between(*sample_feed.STAKE_RANGE).all()
    assert bets.odds.between(*sample_feed.ODDS_RANGE).all()
    shares = bets.status.value_counts(normalize=True).to_dict()
    assert shares == pytest.approx(sample_feed.STATUS_SHARES, abs=0.02)


def test_converts_broker_records_to_deliveries(spark):
    broker_records = spark.createDataFrame(
        [("bets", 0, 1, NOW, message().encode()), ("bets", 1, 1, NOW, None)],
        "topic string, partition int, offset long, timestamp timestamp, value binary",
    )
    validated_df = ingest.validate_and_enrich(deliveries_from_broker(broker_records))
    assert values(validated_df, "reason") == [None, "malformed"]
    assert len(set(values(validated_df, "delivery_id"))) == 2
