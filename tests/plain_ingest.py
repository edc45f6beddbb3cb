"""Pure-Python reference for the per-message ingest rules, used to verify the Spark expressions."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

from stakeline.schemas import BETS, MONEY

REQUIRED_KEYS = ("bet_id", "user_id", "game_id", "stake_amount", "odds")
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
CONVERSION_ERRORS = (ValueError, OverflowError, InvalidOperation)


def ingest(payload: bytes, now: datetime) -> dict | str:
    """Parse and validate a message, returning its landing table row or the rejection reason."""
    try:
        text = payload.decode()
    except UnicodeDecodeError:
        return "bad_utf8"
    try:
        parsed = json.loads(text, parse_float=Decimal, parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(parsed, dict):
        return "not_object"
    if not parsed.keys() >= set(REQUIRED_KEYS):
        return "missing_key"
    if not parsed.keys() <= BETS.columns.keys():
        return "unknown_field"
    if any(parsed.get(key, 0) is None for key in (*REQUIRED_KEYS, "event_ts")):
        return "null_required"
    try:
        row = {key: _convert(key, value, now) for key, value in parsed.items()}
    except CONVERSION_ERRORS:
        return "bad_value"
    try:
        payout = _parse_money(
            Decimal(repr(float(parsed["stake_amount"]) * row["odds"]))
        )
    except CONVERSION_ERRORS:
        payout = None
    return {
        "event_ts": now,
        "sport": "football",
        "country": "PL",
        "channel": "web",
        "payout": payout,
        "status": "placed",
        "ingest_id": f"{row['bet_id']}:{math.floor(now.timestamp())}",
        "load_ts": now,
    } | row


def _convert(key: str, value, now: datetime):
    if value is None:
        return None
    if key == "event_ts" and isinstance(value, int | Decimal):
        try:
            return _parse_timestamp(Decimal(value))
        except CONVERSION_ERRORS:
            return now
    parsers = {
        "string": _parse_text,
        "double": _parse_double,
        MONEY: _parse_money,
        "timestamp": _parse_timestamp,
    }
    return parsers[BETS.columns[key]](value)


def _parse_text(value) -> str:
    if type(value) not in (str, int):
        raise ValueError(value)
    return str(value)


def _parse_number(value) -> Decimal:
    if type(value) is str and set(value) <= set("0123456789+-.eE "):
        return Decimal(value)
    if type(value) not in (int, Decimal):
        raise ValueError(value)
    return Decimal(value)


def _parse_double(value) -> float:
    number = float(_parse_number(value))
    if math.isinf(number):
        raise ValueError(value)
    return number


def _parse_money(value) -> Decimal:
    return _parse_number(value).quantize(
        Decimal("1e-9"), context=Context(38, ROUND_HALF_UP)
    )


def _parse_timestamp(value) -> datetime:
    if type(value) in (int, Decimal):
        microseconds = (Decimal(value) * 10**6).to_integral_value(ROUND_HALF_UP)
        return EPOCH + timedelta(microseconds=int(microseconds))
    pattern = r"9999-99-99([T ]99:99:99(\.9{1,6})?(Z| UTC|[+-]99:99)?)?"
    if type(value) is not str or not re.fullmatch(pattern, re.sub("[0-9]", "9", value)):
        raise ValueError(value)
    timestamp = datetime.fromisoformat(value.removesuffix(" UTC"))
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
