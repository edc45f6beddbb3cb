"""Derive alerts from the data quality log and format their messages."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.functions import times
from stakeline.functions.times import RunSchedule
from stakeline.operators.relational import SortOrder, first_per_key

ALERT_TIME = time(2, 15)
ALERT_LOOKBACK = timedelta(days=1)

# The alert message template and the static fields of the card payload.
ALERT_FORMAT = "*DQ WARNING*: status=%s, findings=[%s]"
NULL_TEXT = "None"
CARD_FIELDS = {
    "@type": "MessageCard",
    "@context": "http://schema.org/extensions",
    "summary": "DQ Alert",
    "themeColor": "FF0000",
    "title": "DQ Alert",
}


def get_latest_result(log: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return the latest log entry of the past day, if any, with its ``message`` (null if OK).

    Timestamp ties are broken in favour of alerting entries, so a tie cannot hide a warning.
    """
    recent_entries = log.where(
        F.col("ts") >= times.timestamp_literal(now) - ALERT_LOOKBACK
    )
    return _with_message(recent_entries).orderBy(*_newest_first()).limit(1)


def get_current_alert(log: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return the alert to raise now, if any. A later OK suppresses an earlier warning."""
    return get_latest_result(log, now).where("message IS NOT NULL")


def replay_alerts(log: DataFrame, schedule: RunSchedule) -> DataFrame:
    """Return the outcome of each past alert job run: ``alert``, ``quiet`` or ``no_result``."""
    run_times = schedule.between(
        schedule.first_from(F.col("ts")),
        schedule.last_within(F.col("ts"), ALERT_LOOKBACK),
    )
    entries_by_run = _with_message(log.where("ts IS NOT NULL")).withColumn(
        "run_ts", F.explode(run_times)
    )
    latest = first_per_key(entries_by_run, ["run_ts"], _newest_first())
    outcome = (
        F.when(F.col("ts").isNull(), "no_result")
        .when(F.col("message").isNull(), "quiet")
        .otherwise("alert")
    )
    return (
        schedule.rows(log.sparkSession, "run_ts")
        .join(latest, "run_ts", "left")
        .select(
            "run_ts", F.col("ts").alias("log_ts"), outcome.alias("outcome"), "message"
        )
    )


def chat_bodies(alerts: DataFrame) -> DataFrame:
    """Serialize each alert as the JSON ``body`` of a plain chat message."""
    return alerts.selectExpr("ts", "to_json(struct(message AS text)) AS body")


def card_bodies(alerts: DataFrame) -> DataFrame:
    """Serialize each alert as the JSON ``body`` of a titled MessageCard."""
    static_fields = (F.lit(value).alias(name) for name, value in CARD_FIELDS.items())
    card = F.struct(*static_fields, F.col("message").alias("text"))
    return alerts.select("ts", F.to_json(card).alias("body"))


def _newest_first() -> SortOrder:
    return F.desc("ts"), F.asc_nulls_last("message")


def _with_message(log: DataFrame) -> DataFrame:
    entries = log.select(
        "ts", "status", F.coalesce("findings", F.array()).alias("findings")
    )
    quoted = F.transform(
        "findings", lambda name: F.concat(F.lit("'"), name, F.lit("'"))
    )
    message = F.format_string(
        ALERT_FORMAT,
        F.coalesce("status", F.lit(NULL_TEXT)),
        F.array_join(quoted, ", ", NULL_TEXT),
    )
    return entries.withColumn(
        "message", F.when(~F.col("status").eqNullSafe("OK"), message)
    )
