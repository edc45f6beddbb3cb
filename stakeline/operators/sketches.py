"""Approximate aggregates from bounded-size sketches, where exact results need a large shuffle.

Each scan task emits one sketch per group, and a very large table can have a million scan tasks.
Sketches are therefore merged in two stages, first within each bucket of tasks (the ``lane`` salt
column) and then across buckets, so no single task has to merge them all.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stakeline.functions import times
from stakeline.operators.relational import lookup_join
from stakeline.operators.reports import HOT_WINDOW
from stakeline.schemas import BETS, MONEY, TableSpec
from stakeline.session import checkpointed

DAILY_USERS = TableSpec(
    {
        "event_date": "date",
        "country": "string",
        "bets": "bigint",
        "users_sketch": "binary",
    },
    order=("event_date",),
)

TASKS_PER_LANE = 1024
# 2^14 HLL registers take 8 KB and give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# At this size, 99% of a KLL sketch's quantile estimates are within 0.0007 of the target rank.
QUANTILE_SKETCH_SIZE = 4096
# Counters kept per task. The count error is at most 3.5 / TRACKED_KEYS of the total row count.
TRACKED_KEYS = 4096

STAKE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
LAG_QUANTILES = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}

# Below this threshold, a double preserves all nine decimal places of an amount.
_EXACT_AS_DOUBLE = 10**6


def daily_user_sketches(bets: DataFrame) -> DataFrame:
    """Return the bet count and an HLL sketch of distinct users per day and country."""
    dated_bets = bets.withColumn("event_date", F.to_date("event_ts"))
    partials = _group_by_salted_keys(dated_bets, "event_date", "country").agg(
        F.count("*").alias("bets"), _distinct_sketch("user_id").alias("sketch")
    )
    return partials.groupBy("event_date", "country").agg(
        F.sum("bets").alias("bets"), F.hll_union_agg("sketch").alias("users_sketch")
    )


def active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly distinct users per country by merging daily sketches."""
    periods = daily_sketches.selectExpr(
        "*",
        """stack(3, 'date', event_date, 'week', trunc(event_date, 'week'),
            'month', trunc(event_date, 'month')) AS (time_frame, period_start)""",
    )
    return periods.groupBy("time_frame", "period_start", "country").agg(
        F.sum("bets").alias("bets"),
        F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias("users"),
    )


def estimate_stake_quantiles(
    bets: DataFrame, keys: Sequence[str] = ("sport", "channel")
) -> DataFrame:
    """Estimate stake quantiles per group, along with the exact bet count and maximum stake.

    Each estimate is a stake that occurs in the group. The sketch stores doubles, so in the rare
    case that an estimate is large enough to lose precision, a second pass looks up the exact stake.
    """
    stakes = bets.select(
        *keys, "stake_amount", F.col("stake_amount").cast("double").alias("rough")
    )
    partials = _group_by_salted_keys(stakes, *keys).agg(
        F.count("*").alias("bets"),
        F.max("stake_amount").alias("max_stake"),
        F.kll_sketch_agg_double("rough", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    exact_aggs = F.sum("bets").alias("bets"), F.max("max_stake").alias("max_stake")
    estimates = checkpointed(
        partials.groupBy(*keys).agg(*exact_aggs, *_quantiles("double", STAKE_QUANTILES))
    )

    too_large = F.greatest(*map(F.abs, STAKE_QUANTILES)) >= _EXACT_AS_DOUBLE
    decimal_cols = {name: F.col(name).cast(MONEY) for name in STAKE_QUANTILES}
    result = estimates.where(~too_large).withColumns(decimal_cols)
    if not estimates.where(too_large).isEmpty():
        result = result.unionByName(
            _with_exact_stakes(estimates.where(too_large), stakes, keys)
        )
    return result.select(*keys, "bets", *STAKE_QUANTILES, "max_stake")


def estimate_ingest_lag(bets: DataFrame) -> DataFrame:
    """Estimate ingestion lag quantiles per load date and count rows too late for the live view."""
    lag = F.unix_micros("load_ts") - F.unix_micros("event_ts")
    counts = {
        "landed_rows": F.count("*"),
        "late_rows": F.count_if(lag > times.to_micros(HOT_WINDOW)),
        "early_rows": F.count_if(lag < 0),
    }
    dated_bets = bets.where("load_ts IS NOT NULL").withColumn(
        "load_date", F.to_date("load_ts")
    )
    partials = _group_by_salted_keys(dated_bets, "load_date").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.kll_sketch_agg_bigint(lag, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    return partials.groupBy("load_date").agg(
        *(F.sum(name).alias(name) for name in counts),
        *_quantiles("bigint", LAG_QUANTILES),
    )


def find_hot_keys(
    bets: DataFrame,
    dimensions: Sequence[str] = ("game_id", "user_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of rows, in one pass with bounded counters.

    The threshold is 75% of ``min_share``, so counting error neither drops a qualifying value nor
    includes one with less than half that share.
    """
    num_candidates = int(2 / min_share) + 1
    max_tracked = max(TRACKED_KEYS, 20 * num_candidates)
    sketches = [
        F.expr(f"approx_top_k_accumulate({name}, {max_tracked})").alias(name)
        for name in dimensions
    ]
    partials = _group_by_salted_keys(bets).agg(
        F.count("*").alias("total_rows"), *sketches
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {num_candidates})"
    return (
        partials.unpivot("total_rows", list(dimensions), "dimension_name", "sketch")
        .groupBy("dimension_name")
        .agg(
            F.sum("total_rows").alias("total_rows"), F.expr(top_k_sql).alias("leaders")
        )
        .selectExpr(
            "dimension_name", "inline(leaders) AS (dimension_value, bets)", "total_rows"
        )
        .where(
            f"dimension_value IS NOT NULL AND bets >= total_rows * {0.75 * min_share}D"
        )
    )


def column_profile(rows: DataFrame, spec: TableSpec = BETS) -> DataFrame:
    """Return exact null and empty-string counts and an approximate distinct count per column."""

    def build_partial_stats(name: str) -> Column:
        is_empty = F.col(name) == "" if spec.columns[name] == "string" else F.lit(False)
        return F.struct(
            F.count("*").alias("total_rows"),
            F.count_if(F.col(name).isNull()).alias("null_rows"),
            F.count_if(is_empty).alias("empty_rows"),
            _distinct_sketch(name).alias("sketch"),
        ).alias(name)

    def merge_stats(name: str) -> Column:
        counts = (
            F.zeroifnull(F.sum(F.col(name)[metric])).alias(metric)
            for metric in ("total_rows", "null_rows", "empty_rows")
        )
        distinct_count = F.hll_sketch_estimate(F.hll_union_agg(F.col(name)["sketch"]))
        return F.struct(
            F.lit(name).alias("column_name"),
            *counts,
            distinct_count.alias("distinct_values"),
        )

    partials = _group_by_salted_keys(rows).agg(*map(build_partial_stats, spec.columns))
    profiles = partials.select(
        F.array(*map(merge_stats, spec.columns)).alias("profiles")
    )
    return profiles.select(F.inline("profiles"))


def _group_by_salted_keys(rows: DataFrame, *keys: str) -> GroupedData:
    salt = F.floor(F.spark_partition_id() / TASKS_PER_LANE)
    return rows.withColumn("lane", salt).groupBy(*keys, "lane")


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of hashed values, since the sketch supports few types and ignores ''."""
    hashes = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashes, DISTINCT_PRECISION)


def _quantiles(sql_type: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Return aggregates that merge the KLL sketches in ``sketch`` and extract each quantile."""
    merged_sketch = f"kll_merge_agg_{sql_type}(sketch, {QUANTILE_SKETCH_SIZE})"
    return [
        F.expr(
            f"kll_sketch_get_quantile_{sql_type}({merged_sketch}, {probability}D)"
        ).alias(name)
        for name, probability in probabilities.items()
    ]


def _with_exact_stakes(
    estimates: DataFrame, stakes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace each double-precision estimate with the matching exact decimal stake."""
    # A struct join key is null-safe: structs compare equal even when their fields are null.
    join_key = F.struct(*keys).alias("group")
    joined = lookup_join(
        stakes.select(join_key, "stake_amount", "rough"),
        estimates.select(join_key, "*"),
        "group",
        "inner",
    )
    exact_stakes = (
        F.min(F.when(F.col("rough") == F.col(name), F.col("stake_amount"))).alias(name)
        for name in STAKE_QUANTILES
    )
    return joined.groupBy(*keys, "bets", "max_stake").agg(*exact_stakes)
