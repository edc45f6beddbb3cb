"""Build and summarize nightly snapshots, restore their rows, and find the rows they missed."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.functions import times
from stakeline.functions.times import RunSchedule
from stakeline.schemas import BET_COLUMNS, BETS, TableSpec

SNAPSHOTS = TableSpec(
    {"snapshot_ts": "timestamp", **BETS.columns},
    partition="snapshot_date",
    day_of="snapshot_ts",
    order=BETS.order,
)

SNAPSHOT_TIME = time(2, 0)
SNAPSHOT_LOOKBACK = timedelta(days=1)


def snapshot(bets: DataFrame, now: datetime) -> DataFrame:
    """Return the last day of bets, with ``snapshot_ts`` set to ``now``."""
    recent_bets = times.filter_recent(bets, SNAPSHOT_LOOKBACK, now)
    return recent_bets.select(
        times.timestamp_literal(now).alias("snapshot_ts"), *BET_COLUMNS
    )


def get_bets_as_of(bets: DataFrame, as_of: datetime) -> DataFrame:
    """Return the landing table rows that arrived at or before ``as_of``."""
    return bets.where(times.arrival_time() <= times.timestamp_literal(as_of))


def build_historical_snapshots(bets: DataFrame, runs: RunSchedule) -> DataFrame:
    """Reconstruct the point-in-time snapshot of every scheduled run in a single scan."""
    spans = _with_run_span(
        times.filter_recent(bets, SNAPSHOT_LOOKBACK, runs.first), runs
    )
    run_times = runs.between(F.col("first_run"), F.col("last_run"))
    return spans.select(F.explode(run_times).alias("snapshot_ts"), *BET_COLUMNS)


def find_missed_rows(bets: DataFrame, runs: RunSchedule) -> DataFrame:
    """Return late rows that were outside the lookback window by the first run after arrival."""
    first_run = F.col("first_run")
    last_run = F.col("last_run")
    missed = _with_run_span(bets, runs).where(
        (first_run < len(runs)) & (last_run < first_run)
    )
    return missed.select(*BET_COLUMNS, runs.time_of(first_run).alias("first_run_ts"))


def restore_rows(snapshots: DataFrame) -> DataFrame:
    """Restore bets, repeating each distinct row by its maximum count in any single snapshot."""
    snapshot_counts = snapshots.groupBy("snapshot_ts", *BET_COLUMNS).count()
    max_counts = snapshot_counts.groupBy(*BET_COLUMNS).agg(
        F.max("count").alias("copies")
    )
    # Explode in two stages to avoid building one huge array for a heavily duplicated row.
    chunks = max_counts.selectExpr(
        "*", "explode(sequence(copies, 1, -10000)) AS remaining"
    )
    return chunks.selectExpr(
        "*", "explode(sequence(1, least(remaining, 10000)))"
    ).select(*BET_COLUMNS)


def describe_snapshots(snapshots: DataFrame, runs: RunSchedule) -> DataFrame:
    """Return row count, distinct games and total stake per run, with zeros for empty snapshots."""
    stats = snapshots.groupBy("snapshot_ts").agg(
        F.count("*").alias("snapshot_rows"),
        F.count_distinct("game_id").alias("games"),
        F.sum("stake_amount").alias("stake"),
    )
    all_runs = runs.rows(snapshots.sparkSession, "snapshot_ts")
    return all_runs.join(stats, "snapshot_ts", "left").fillna(0)


def _with_run_span(bets: DataFrame, runs: RunSchedule) -> DataFrame:
    """Add the first run in which each row is visible and the last whose lookback includes it."""
    return bets.select(
        "*",
        runs.first_from(times.arrival_time()).alias("first_run"),
        runs.last_within(F.col("event_ts"), SNAPSHOT_LOOKBACK).alias("last_run"),
    )
