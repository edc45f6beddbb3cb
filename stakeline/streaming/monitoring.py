"""Monitor feed health and the quality of ingested bets continuously instead of nightly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stakeline.functions.times import MICROSECOND, RunSchedule
from stakeline.operators import feed_audit, quality
from stakeline.schemas import TableSpec
from stakeline.sources.tables import Table, IdempotencyKey
from stakeline.streaming.batches import start_batches

FEED_HEALTH = TableSpec(
    {
        "minute": "timestamp",
        "deliveries": "bigint",
        "accepted": "bigint",
        "rejected": "bigint",
        "reject_rate": "double",
        "overdue": "bigint",
        "max_wait_micros": "bigint",
    },
    partition="received_date",
    day_of="minute",
    order=("minute",),
)

# One row per check time regardless of bet volume, so the log needs no partitioning.
CHECK_LOG = TableSpec(
    {
        "ts": "timestamp",
        "recent_rows": "bigint",
        "null_key_rows": "bigint",
        "status": "string",
        "findings": "array<string>",
    },
    order=("ts",),
)


def start_feed_health(
    deliveries: DataFrame, target: str, state: str, every: str | None = None
) -> StreamingQuery:
    """Maintain delivery counts, reject counts and delivery latency per minute of receipt."""
    table = Table.create(deliveries.sparkSession, target, FEED_HEALTH)

    def upsert(batch: DataFrame, key: IdempotencyKey) -> None:
        table.merge(
            feed_audit.add_up_health(batch), ["minute"], feed_audit.add_up_health, key
        )

    return start_batches(
        feed_audit.health_per_delivery(deliveries), state, upsert, every
    )


def start_quality_monitor(
    bets: DataFrame,
    target: str,
    state: str,
    schedule: RunSchedule,
    every: str | None = None,
) -> StreamingQuery:
    """Log freshness and null-key checks over the two hours before each scheduled check time.

    An idle stream produces no rows to trigger a check, so every entry is initialized as a no-data
    warning and updated as rows arrive, however late.
    """
    spark = bets.sparkSession
    table = Table.create(spark, target, CHECK_LOG)
    zero_counts = schedule.rows(spark, "ts").selectExpr(
        "ts", "0L AS recent_rows", "0L AS null_key_rows"
    )
    table.merge(zero_counts, ["ts"], _evaluate_checks, key=None)

    def upsert(batch: DataFrame, key: IdempotencyKey) -> None:
        table.merge(
            _count_rows_per_check(batch, schedule), ["ts"], _evaluate_checks, key
        )

    return start_batches(
        bets.select("event_ts", "bet_id", "user_id"), state, upsert, every
    )


def _count_rows_per_check(bets: DataFrame, schedule: RunSchedule) -> DataFrame:
    """Count each row toward every check after its event time, up to the freshness limit."""
    event_ts = F.col("event_ts")
    range_counts = bets.groupBy(
        schedule.first_from(event_ts + MICROSECOND).alias("first_check"),
        schedule.last_within(event_ts, quality.FRESHNESS_LIMIT).alias("last_check"),
    ).agg(
        F.count("*").alias("recent_rows"),
        F.count_if(F.expr(quality.NULL_KEY)).alias("null_key_rows"),
    )
    check_times = schedule.between(F.col("first_check"), F.col("last_check"))
    return range_counts.select(
        F.explode(check_times).alias("ts"), "recent_rows", "null_key_rows"
    )


def _evaluate_checks(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("recent_rows", "null_key_rows"))
    return quality.with_check_status(counts.groupBy("ts").agg(*sums))
