"""General-purpose DataFrame operations that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeline.session import checkpointed

# Maximum size of a broadcast key set, including per-entry overhead.
BROADCAST_KEY_BYTES = 32 << 20
_ENTRY_BYTES = 32
# Bloom filter size in 64-bit words. Fits in BROADCAST_KEY_BYTES, including per-entry overhead.
FILTER_WORDS = 1 << 19

SortOrder = Sequence[str | Column]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows per key in the given order, with their rank in ``place``.

    Spark applies the limit before and after the shuffle, so each task emits at most ``k`` rows per
    key and a hot key's full set of rows is never shuffled to one partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(F.col("place") <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key in the given order, without a rank column."""
    return top_per_key(df, keys, order, 1).drop("place")


def top_rows(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows in the given order, ranked in ``place``, without a full sort."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).withColumn("place", rank)


def with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator expression that acts as an optimizer barrier.

    Without it, pushing down a later filter on an expensive computed column duplicates the whole
    expression for every reference to that column.
    """
    return df.selectExpr("inline(array(struct(*)))")


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join ``df``, which may have a skewed join key, to a ``lookup`` with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, and a lookup already grouped by the join key would skip its shuffle. The optimizer
    barrier forces one. This also provides size statistics, so the lookup is broadcast exactly when
    its runtime size is small enough.
    """
    return df.join(with_optimizer_barrier(lookup), on, how)


def prefilter_by_keys(
    table: DataFrame,
    batch: DataFrame,
    keys: list[str],
    max_bytes: int = BROADCAST_KEY_BYTES,
) -> DataFrame:
    """Prefilter a large ``table`` for a join with ``batch`` on ``keys``, keeping every match.

    If the batch's keys fit in ``max_bytes``, a broadcast semi join drops unmatched rows during the
    table scan, so a small batch never causes a full-table shuffle. Otherwise the table is returned
    unchanged.
    """
    batch_keys = batch.select(*keys).dropna()
    entry_bytes = sum(
        (F.octet_length(F.col(key).cast("string")) for key in keys), _ENTRY_BYTES
    )
    if (batch_keys.select(F.sum(entry_bytes)).first()[0] or 0) > max_bytes:
        return table
    return table.join(F.broadcast(batch_keys), keys, "left_semi").select(table.columns)


def split_duplicate_candidates(
    df: DataFrame, key: str, words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates by ``key`` and all other rows, including null keys.

    Only key hashes are shuffled. Duplicate hashes are broadcast as a Bloom filter of at most
    ``words`` words. False positives increase as the filter fills, but no duplicate is ever missed.
    ``df`` is scanned once eagerly and once for each returned DataFrame.
    """
    hash_counts = (
        df.where(F.col(key).isNotNull()).groupBy(F.xxhash64(key).alias("hash")).count()
    )

    def get_word_index_and_mask(hash_expr: str) -> tuple[Column, Column]:
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({hash_expr}, {n}) & 63))"
            for n in (40, 46, 52)
        )
        return F.expr(f"pmod({hash_expr}, {words:d})"), F.expr(" | ".join(bit_exprs))

    word_index, bit_mask = get_word_index_and_mask("hash")
    duplicates_by_word = hash_counts.where("count > 1").groupBy(
        word_index.alias("filter_word")
    )
    bloom_filter = checkpointed(
        duplicates_by_word.agg(F.bit_or(bit_mask).alias("filter_bits"))
    )
    word_index, bit_mask = get_word_index_and_mask(f"xxhash64({key})")
    join_conditions = [
        word_index == F.col("filter_word"),
        bit_mask.bitwiseAND(F.col("filter_bits")) == bit_mask,
        F.col(key).isNotNull(),
    ]
    return tuple(
        df.join(F.broadcast(bloom_filter), join_conditions, how)
        for how in ("left_semi", "left_anti")
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition to use every core before an expensive step.

    Streams and inputs that already have enough partitions are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
