"""The nightly jobs: snapshot, quality checks and alert. Each is safe to retry."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.functions.times import RunSchedule, instant, to_micros
from stakeline.operators import alerts, quality, snapshots
from stakeline.operators.snapshots import SNAPSHOTS
from stakeline.schemas import BETS, QUALITY_LOG, TableSpec
from stakeline.sources.tables import Table, IdempotencyKey, read_table, write_table

log = logging.getLogger(__name__)

OUTBOX = TableSpec({"ts": "timestamp", "body": "string"})


def take_snapshot(bets: DataFrame, target: str, now: datetime | None = None) -> Table:
    """Snapshot the last day of bets, overwriting only the partition for ``now``'s date."""
    now = instant(now)
    table = Table.create(bets.sparkSession, target, SNAPSHOTS)
    table.replace(snapshots.snapshot(bets, now), [now.date()], shuffle=False)
    return table


def rebuild_snapshots(bets: DataFrame, target: str, schedule: RunSchedule) -> Table:
    """Rebuild point-in-time snapshots for past runs, overwriting only their partitions."""
    table = Table.create(bets.sparkSession, target, SNAPSHOTS)
    table.replace(snapshots.build_historical_snapshots(bets, schedule), schedule.days())
    return table


def restore_landing(spark: SparkSession, snapshot_table: str, target: str) -> Table:
    """Restore the landing table from snapshots. Rows not in any snapshot are not recovered."""
    restored = snapshots.restore_rows(read_table(spark, snapshot_table, SNAPSHOTS))
    return write_table(restored, target, BETS)


def log_checks(
    bets: DataFrame, quality_log: str, now: datetime | None = None
) -> DataFrame:
    """Run the nightly checks, log the result once per ``now``, and return it with check details."""
    now = instant(now)
    spark = bets.sparkSession
    result = spark.createDataFrame(quality.run_checks(bets, now).toArrow())
    Table.create(spark, quality_log, QUALITY_LOG).append(result, run_key(now))
    return result


def snapshot_and_check(
    spark: SparkSession,
    landing: str,
    snapshot_table: str,
    quality_log: str,
    now: datetime | None = None,
) -> DataFrame:
    """Take the snapshot and, once that has succeeded, run and log the checks.

    Returns the new log entry with the check details and the snapshot's row count and total stake.
    """
    now = instant(now)
    bets = read_table(spark, landing, BETS)
    snapshot = take_snapshot(bets, snapshot_table, now).read([now.date()])
    totals = snapshot.selectExpr(
        "struct(count(*) AS snapshot_rows, coalesce(sum(stake_amount), 0) AS snapshot_stake)"
    )
    return log_checks(bets, quality_log, now).select(
        "*", F.inline(F.array(totals.scalar()))
    )


def raise_alert(
    spark: SparkSession,
    quality_log: str,
    now: datetime | None = None,
    chat_outbox: str | None = None,
    card_outbox: str | None = None,
) -> DataFrame:
    """Write an alert to the outboxes unless the latest result is OK, and return it.

    This does not deliver the alert. An unconfigured or failing outbox does not block the other.
    """
    now = instant(now)
    alert = alerts.get_current_alert(read_table(spark, quality_log, QUALITY_LOG), now)
    alert = spark.createDataFrame(alert.toArrow())
    if alert.isEmpty():
        return alert
    for outbox, render in (
        (chat_outbox, alerts.chat_bodies),
        (card_outbox, alerts.card_bodies),
    ):
        if outbox:
            try:
                Table.create(spark, outbox, OUTBOX).append(render(alert), run_key(now))
            except Exception:
                log.exception("Could not write the alert to %s", outbox)
    return alert


def run_key(now: datetime) -> IdempotencyKey:
    """Return the idempotency key for the log and outbox appends of the run at ``now``."""
    return IdempotencyKey(f"run-{to_micros(now)}")
