"""Deduplicate bet records, measure the impact of duplicates and detect conflicting versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.operators.relational import first_per_key
from stakeline.schemas import BET_COLUMNS

# Break ties on all remaining columns in schema order, so results never depend on row order.
_TIE_BREAK = [name for name in BET_COLUMNS if name not in ("event_ts", "load_ts")]

# Columns that are identical across redeliveries, and those that must not change across versions.
EVENT_COLUMNS = tuple(
    name for name in BET_COLUMNS if name not in ("ingest_id", "load_ts")
)
IMMUTABLE_BET_COLUMNS = ("user_id", "game_id", "stake_amount", "odds")


def deduplicate_by_key(
    bets: DataFrame, keys: Sequence[str] = ("ingest_id",)
) -> DataFrame:
    """Keep the earliest loaded row per key. Rows with a null in any key column are all kept."""
    sort_order = [
        F.asc_nulls_last(name) for name in ("load_ts", "event_ts", *_TIE_BREAK)
    ]
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    return first_per_key(bets.where(~has_null_key), keys, sort_order).unionByName(
        bets.where(has_null_key)
    )


def deduplicate_events(bets: DataFrame) -> DataFrame:
    """Deduplicate on ``EVENT_COLUMNS`` (null-safe), keeping the earliest loaded row.

    The default idempotency key includes the delivery time to the second, so
    ``deduplicate_by_key`` misses messages redelivered later. This function removes those too.
    """
    sort_order = F.asc_nulls_last("load_ts"), F.asc_nulls_last("ingest_id")
    return first_per_key(bets, EVENT_COLUMNS, sort_order)


def latest_per_bet(bets: DataFrame, *per: str) -> DataFrame:
    """Return the latest row per bet by event time, so a stale event never reverts a settlement.

    Args:
        per: additional key columns; one row is kept per bet and combination of their values.
    """
    sort_order = [
        F.desc_nulls_last(name) for name in ("event_ts", "load_ts", *_TIE_BREAK)
    ]
    return first_per_key(bets.where("bet_id IS NOT NULL"), ["bet_id", *per], sort_order)


def compute_duplicate_impact(bets: DataFrame) -> DataFrame:
    """Compute how much duplicates inflate the reported bet count and stake per event date.

    ``uncaught_rows`` counts the duplicates that ``deduplicate_by_key`` would keep because they
    were redelivered with a new or null idempotency key.
    """
    key_totals = bets.groupBy(*EVENT_COLUMNS, "ingest_id").agg(
        F.count("*").alias("copies"), F.sum("stake_amount").alias("landed_stake")
    )
    event_totals = key_totals.groupBy(*EVENT_COLUMNS).agg(
        F.sum("copies").alias("copies"),
        F.sum("landed_stake").alias("landed_stake"),
        F.sum(F.nvl2("ingest_id", F.lit(1), "copies")).alias("survivors"),
    )
    # Precision 37 leaves one spare digit, so the subtraction keeps all nine decimal places.
    raw_stake, deduped_stake = (
        F.sum(name).cast("decimal(37,9)") for name in ("landed_stake", "stake_amount")
    )
    return event_totals.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.sum("copies").alias("landed_rows"),
        F.count("*").alias("distinct_events"),
        (raw_stake - deduped_stake).alias("surplus_stake"),
        F.sum(F.col("survivors") - 1).alias("uncaught_rows"),
    )


def find_key_conflicts(bets: DataFrame) -> DataFrame:
    """Return bet IDs whose rows differ in ``IMMUTABLE_BET_COLUMNS``, with the affected columns."""
    conflict_exprs = (
        F.when(F.min(name) != F.max(name), name) for name in IMMUTABLE_BET_COLUMNS
    )
    return (
        bets.where("bet_id IS NOT NULL")
        .groupBy("bet_id")
        .agg(
            F.array_compact(F.array(*conflict_exprs)).alias("conflicts"),
            F.count("*").alias("landed_rows"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
        .where("size(conflicts) > 0")
    )
