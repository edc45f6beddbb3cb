"""Maintenance commands for the landing table and its derived tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stakeline.commands.choices import resolve_choice
from stakeline.functions.times import RunSchedule
from stakeline.operators.snapshots import SNAPSHOT_TIME, describe_snapshots
from stakeline.plans import derived, full_run, nightly
from stakeline.plans import landing as landing_jobs
from stakeline.plans.backfill import DEFAULT_PATTERNS
from stakeline.schemas import BETS
from stakeline.sources.folder import Folder
from stakeline.sources.tables import read_table

_DEDUP_WRITERS = {
    "ingest-id": derived.write_deduplicated,
    "event": derived.write_distinct_events,
    "bet": derived.write_current_bets,
}


def catch_up_snapshots(
    spark: SparkSession,
    landing: str,
    snapshot_table: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Rebuild the nightly snapshots for a date range."""
    schedule = RunSchedule.daily(first_day, last_day, SNAPSHOT_TIME)
    snapshots = nightly.rebuild_snapshots(
        read_table(spark, landing, BETS), snapshot_table, schedule
    )
    return describe_snapshots(snapshots.read(schedule.days()), schedule)


def compact(
    spark: SparkSession, landing: str, days: tuple[date, ...] | None = None
) -> DataFrame:
    """Compact small files in all or selected date partitions of the landing table."""
    return landing_jobs.describe_days(
        landing_jobs.compact(spark, landing, days).read(days)
    )


def dedupe(
    spark: SparkSession, landing: str, target: str, per: str = "ingest-id"
) -> None:
    """Write a copy of the bets deduplicated by ingest-id, event or bet."""
    resolve_choice(_DEDUP_WRITERS, per)(read_table(spark, landing, BETS), target)


def status_history(spark: SparkSession, landing: str, target: str) -> None:
    """Write each bet's status history with validity intervals (SCD Type 2)."""
    derived.write_status_history(read_table(spark, landing, BETS), target)


def update_totals(spark: SparkSession, landing: str, target: str, state: str) -> None:
    """Update the daily totals with bets ingested since the last run, including backfills."""
    derived.catch_up_daily_totals(spark, landing, target, state)


def pseudonymize(
    spark: SparkSession, landing: str, target: str, salt_file: str
) -> None:
    """Publish a copy of the bets with pseudonymized user ids. The salt is read from a file."""
    salt = Folder(spark, salt_file).read_text().strip()
    derived.write_pseudonymized(read_table(spark, landing, BETS), target, salt)


def run_all(
    spark: SparkSession,
    source: str,
    base: str,
    root: str,
    now: datetime,
    patterns: tuple[str, ...] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Run ingest, backfill, snapshot, checks and alerting on the tables under a root directory."""
    return full_run.run_all(
        spark, source, base, full_run.Locations.under(root), now, patterns
    )
