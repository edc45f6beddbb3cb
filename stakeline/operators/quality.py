"""Data quality for the landing table: nightly checks, historical replay and diagnostics."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeline.functions import times
from stakeline.functions.times import RunSchedule

FRESHNESS_LIMIT = timedelta(hours=2)
NULL_KEY = "(bet_id IS NULL OR user_id IS NULL)"


@dataclass(frozen=True)
class Check:
    """A table-level check that counts matching rows and reports a finding on failure.

    Attributes:
        finding: the name under which a failure is logged.
        evidence: the result column that holds the count.
        counts: SQL predicate for the rows to count. May reference the check time as ``checked_at``.
        rows_expected: if true, fail when no rows match; otherwise fail when any row matches.
    """

    finding: str
    evidence: str
    counts: str
    rows_expected: bool = False

    def failed(self) -> Column:
        """Return a boolean column that is true when the ``evidence`` count fails the check."""
        return (F.col(self.evidence) > 0) != self.rows_expected


NIGHTLY_CHECKS = (
    Check(
        "no_recent_data",
        "recent_rows",
        f"event_ts >= checked_at - INTERVAL {times.to_micros(FRESHNESS_LIMIT)} MICROSECONDS",
        rows_expected=True,
    ),
    Check("null_keys", "null_key_rows", NULL_KEY),
)

_FINITE_ODDS = "abs(odds) < double('Infinity')"

# Value constraints documented in the schema, as rule name -> (column, SQL predicate).
# The payout difference is rounded to the decimal scale of amounts, so exactly half a cent passes.
SCHEMA_RULES = {
    "country_format": ("country", r"country RLIKE r'\A[A-Z]{2}\z'"),
    "channel_domain": ("channel", "channel IN ('web', 'mobile', 'retail')"),
    "status_domain": ("status", "status IN ('placed', 'settled', 'void')"),
    "odds_range": ("odds", f"odds >= 1 AND {_FINITE_ODDS}"),
    "payout_product": (
        "payout",
        f"{_FINITE_ODDS} AND rint(abs(payout - stake_amount * odds) * 1e9) <= 0.005e9",
    ),
}


def run_checks(
    bets: DataFrame,
    now: datetime | None = None,
    checks: Sequence[Check] = NIGHTLY_CHECKS,
) -> DataFrame:
    """Run all checks in one scan. Return one row of ``ts``, ``status``, ``findings`` and counts."""
    ts = times.timestamp_literal(now)
    counts = bets.withColumn("checked_at", ts).select(
        *(F.count_if(F.expr(check.counts)).alias(check.evidence) for check in checks)
    )
    result = with_check_status(counts, checks)
    return result.select(ts.alias("ts"), "status", "findings", *counts.columns)


def with_check_status(
    counts: DataFrame, checks: Sequence[Check] = NIGHTLY_CHECKS
) -> DataFrame:
    """Add ``status`` and ``findings`` to the check counts, listing findings in check order."""
    failures = F.array(*(F.when(check.failed(), check.finding) for check in checks))
    findings = F.array_compact(failures.cast("array<string>"))
    status = F.when(F.size(findings) == 0, "OK").otherwise("WARN")
    return counts.withColumns({"status": status, "findings": findings})


def replay_checks(bets: DataFrame, schedule: RunSchedule) -> DataFrame:
    """Recompute the nightly check results as of each past run, in a single scan.

    Rows are pre-aggregated by run range, so only those few aggregates are exploded across runs.
    """
    range_counts = bets.groupBy(
        schedule.first_from(times.arrival_time()).alias("first_run"),
        schedule.last_within(F.col("event_ts"), FRESHNESS_LIMIT).alias(
            "last_fresh_run"
        ),
    ).agg(
        F.count("*").alias("landed_rows"),
        F.count_if(F.expr(NULL_KEY)).alias("null_key_rows"),
    )
    later_runs = schedule.between(F.col("first_run"), F.lit(len(schedule) - 1))
    is_fresh = F.col("ts") <= schedule.time_of(F.col("last_fresh_run"))
    counts = (
        range_counts.withColumn("ts", F.explode(later_runs))
        .groupBy("ts")
        .agg(
            F.sum(F.when(is_fresh, F.col("landed_rows"))).alias("recent_rows"),
            F.sum("null_key_rows").alias("null_key_rows"),
        )
    )
    return with_check_status(
        schedule.rows(bets.sparkSession, "ts").join(counts, "ts", "left").fillna(0)
    )


def count_schema_violations(bets: DataFrame) -> DataFrame:
    """Count checked and failed values per event date and rule in ``SCHEMA_RULES``."""
    counts = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.count(column).alias("checked"),
            F.count_if(F.col(column).isNotNull() & ~F.expr(predicate)).alias("failed"),
        )
        for rule, (column, predicate) in SCHEMA_RULES.items()
    )
    bets_by_date = bets.groupBy(F.to_date("event_ts").alias("event_date"))
    return bets_by_date.agg(F.array(*counts).alias("rules")).select(
        "event_date", F.inline("rules")
    )


def null_key_rows(bets: DataFrame) -> DataFrame:
    """Return rows that fail the null-key check, with a ``reason`` that names the missing key."""
    reason = (
        F.when(F.col("user_id").isNotNull(), "null_bet_id")
        .when(F.col("bet_id").isNotNull(), "null_user_id")
        .otherwise("both_null")
    )
    return bets.where(NULL_KEY).withColumn("reason", reason)


def find_event_gaps(
    bets: DataFrame, now: datetime | None = None, threshold: timedelta = FRESHNESS_LIMIT
) -> DataFrame:
    """Find periods without events that are longer than ``threshold``, overall and per country.

    Such a gap cannot fit inside a time bucket of width ``threshold``, so only each bucket's first
    and last events are needed. By default a series has at most 12 rows a day, regardless of volume.
    """
    end_ts = times.timestamp_literal(now)
    bucket = F.floor(F.unix_micros("event_ts") / times.to_micros(threshold)).alias(
        "bucket"
    )
    scopes = F.expr("stack(2, 'all', NULL, 'country', country)").alias(
        "scope", "country"
    )
    buckets = (
        bets.where(F.col("event_ts") <= end_ts)
        .groupBy("country", bucket)
        .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
        .select(scopes, "bucket", "first_ts", "last_ts")
        .where("scope = 'all' OR country IS NOT NULL")
        .groupBy("scope", "country", "bucket")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("gap_start"))
    )
    series_window = Window.partitionBy("scope", "country").orderBy("bucket")
    gap_end = F.coalesce(F.lead("first_ts").over(series_window), end_ts)
    gap_micros = times.micros_between("gap_start", "gap_end")
    return (
        buckets.select("scope", "country", "gap_start", gap_end.alias("gap_end"))
        .where(gap_micros > times.to_micros(threshold))
        .withColumn("gap_seconds", F.call_function("div", gap_micros, F.lit(1_000_000)))
    )
