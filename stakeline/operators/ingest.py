"""Parse raw deliveries from the message feed into valid bets and rejected records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.functions import json_values
from stakeline.operators import validation
from stakeline.operators.relational import with_optimizer_barrier, spread
from stakeline.schemas import BET_COLUMNS, MONEY, REQUIRED_BET_COLUMNS, TableSpec

REJECTS = TableSpec(
    {
        "delivery_id": "bigint",
        "message_id": "bigint",
        "reason": "string",
        "payload": "binary",
        "load_ts": "timestamp",
    },
    partition="load_date",
    day_of="load_ts",
    order=("reason",),
)

# Defaults apply only to missing keys; an explicit JSON null or '' is preserved. Timestamps come
# from the delivery rather than the system clock, so replaying a batch produces the same rows.
DEFAULTS = {
    "event_ts": "received_ts",
    "sport": "'football'",
    "country": "'PL'",
    "channel": "'web'",
    "payout": f"try_cast(try_cast(given_stake_amount AS double) * odds AS {MONEY})",
    "status": "'placed'",
    "ingest_id": "concat(bet_id, ':', CAST(unix_seconds(received_ts) AS string))",
    "load_ts": "received_ts",
}

_REQUIRED_KEYS = tuple(name for name in REQUIRED_BET_COLUMNS if name not in DEFAULTS)

# The feed accepts any number or boolean as an event time. Epoch milliseconds read as seconds fall
# after the year 9999, so those bets fall back to the delivery timestamp.
_EVENT_TIME = f"""coalesce({json_values.as_timestamp("given_event_ts")}, CASE
    WHEN {json_values.is_number("given_event_ts")} THEN received_ts
    ELSE timestamp_seconds(int({json_values.as_boolean("given_event_ts")})) END)"""

# Changes that ingestion makes to a bet without rejecting it, as rule name -> SQL condition.
ENRICHMENT_RULES = {f"{name}_default": f"given_{name} IS NULL" for name in DEFAULTS} | {
    "event_ts_out_of_range": f"""({json_values.is_number("given_event_ts")}
        AND {json_values.as_timestamp("given_event_ts")} IS NULL) IS TRUE"""
}


def validate_and_enrich(
    deliveries: DataFrame, drop_unknown: bool = False, audit: bool = False
) -> DataFrame:
    """Validate and enrich batch or streaming deliveries. Malformed payloads never raise an error.

    Returns every row of ``deliveries`` (``payload``, ``received_ts`` and any other columns) with
    the 13 bet columns and a rejection ``reason``, which is null for valid bets.

    Args:
        drop_unknown: remove unknown keys instead of rejecting the message; add ``dropped_keys``.
        audit: add a flag for each of the ``ENRICHMENT_RULES``, and a reject's ``faulty_keys``.
    """
    extra_exprs = (
        [f"{validation.UNKNOWN_KEY_NAMES} AS dropped_keys"] if drop_unknown else []
    )
    if audit:
        extra_exprs += [
            f"{condition} AS {rule}" for rule, condition in ENRICHMENT_RULES.items()
        ]
        extra_exprs += [f"{validation.faulty_keys(_REQUIRED_KEYS)} AS faulty_keys"]
    typed = validation.conform_to_schema(
        spread(deliveries),
        "payload",
        required_keys=_REQUIRED_KEYS,
        conversions={"event_ts": _EVENT_TIME},
        allow_unknown=drop_unknown,
    )
    bet_exprs = [_with_default(name) for name in BET_COLUMNS]
    return with_optimizer_barrier(
        typed.selectExpr(*deliveries.columns, *bet_exprs, "reason", *extra_exprs)
    )


def drop_valid_payloads(validated: DataFrame) -> DataFrame:
    """Null out the raw payload of valid rows, which halves the data a job has to cache."""
    return validated.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the deliveries that passed validation."""
    return validated.where("reason IS NULL").drop("reason", "payload")


def rejected(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return invalid deliveries in the errors table schema, plus any ``extra_columns``."""
    return validated.where("reason IS NOT NULL").selectExpr(
        "delivery_id",
        "message_id",
        "reason",
        "payload",
        "received_ts AS load_ts",
        *extra_columns,
    )


def _with_default(name: str) -> str:
    if name not in DEFAULTS:
        return name
    return f"if(given_{name} IS NULL, {DEFAULTS[name]}, {name}) AS {name}"
