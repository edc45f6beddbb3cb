"""Column expressions and row filters shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.operators.relational import first_per_key
from stakeline.session import configure, materialize_as_parquet
from stakeline.sources.folder import Folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IDENTITY_TYPE = "struct<doc_id:long,text_hash:long>"
# Row identities are fixed-width, so this many rows take about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 500_000
_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``, repartitioning across all cores if too small to split."""
    path = f"{data_dir}/{name}.parquet"
    df = configure(spark).read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if Folder(spark, path).size() < cores * _BYTES_PER_CORE
        else df
    )


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_cols
    )


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def in_fold(n_folds: int, fold: int) -> Column:
    """Test if the CRC-32 of the decimal ``doc_id`` mod ``n_folds`` is ``fold``. False if null."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return remainder.eqNullSafe(fold)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def identity() -> Column:
    """Build a join key from ``doc_id`` and a text hash, since ids may be null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitized_text()).alias("text_hash"),
    )


def select_texts_with_identity(docs: DataFrame) -> DataFrame:
    """Select the ``identity`` key and the sanitized ``text`` of each row."""
    return docs.select(identity().alias("identity"), sanitized_text().alias("text"))


def broadcast_if_small(
    identities: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow materialized table of at most ``max_rows`` to avoid shuffling text."""
    return F.broadcast(identities) if identities.count() <= max_rows else identities


def filter_and_deduplicate(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``identity`` is marked ``kept`` in ``keep_flags``.

    Rows are deduplicated by id and text. All columns pass through unchanged.
    """
    key_stats = keep_flags.groupBy("identity").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    affected = materialize_as_parquet(
        key_stats.where("NOT kept OR n > 1").select("identity", "kept")
    )
    keyed_docs = docs.select(
        identity().alias("identity"), F.struct("*").alias("content")
    )
    retained = keyed_docs.join(broadcast_if_small(affected), "identity", "left_anti")
    duplicate_keys = affected.where("kept")
    if not duplicate_keys.isEmpty():
        duplicates = keyed_docs.join(
            broadcast_if_small(duplicate_keys), "identity", "left_semi"
        )
        retained = retained.unionByName(
            first_per_key(duplicates, ["identity"], [F.to_json("content")])
        )
    return retained.select("content.*")
