"""Deduplicate redelivered rows in a stream, tracking seen keys in Spark's state store."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stakeline.schemas import BETS
from stakeline.sources.tables import Table
from stakeline.streaming.batches import start_stateful

DELIVERY_ORDER = ("received_ts", "delivery_id")


def drop_redeliveries(
    bets: DataFrame, key_column: str = "ingest_id", within: str | None = None
) -> DataFrame:
    """Deduplicate a stream on ``key_column``, keeping the first row per key and all null-key rows.

    Args:
        within: how long to retain a key, such as '10 minutes', to bound the state size. It is
            measured in processing time, so no row is dropped for being late. By default, keys
            are retained indefinitely.
    """
    keyed_bets = _dedupe_map_side(bets.where(F.col(key_column).isNotNull()), key_column)
    if within is None:
        deduped_bets = keyed_bets.dropDuplicates([key_column])
    else:
        watermarked_bets = keyed_bets.withColumn(
            "seen_ts", F.current_timestamp()
        ).withWatermark("seen_ts", within)
        deduped_bets = watermarked_bets.dropDuplicatesWithinWatermark(
            [key_column]
        ).drop("seen_ts")
    return deduped_bets.unionByName(bets.where(F.col(key_column).isNull()))


def start_dedupe(
    bets: DataFrame,
    target: str,
    state: str,
    within: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate the stream with ``drop_redeliveries`` and append it to the ``target`` table."""
    table = Table.create(bets.sparkSession, target, BETS)
    deduped_bets = drop_redeliveries(bets, within=within)
    return start_stateful(deduped_bets, state, table, table.append, every)


def keep_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Emit the earliest delivery of each message once. Requires the 'update' output mode.

    ``dropDuplicates`` would keep an arbitrary delivery within a micro-batch. This aggregation
    keeps the earliest, and emits it only if the message has not appeared in another batch.
    """
    delivery = F.struct(
        *DELIVERY_ORDER, *deliveries.drop("message_id", *DELIVERY_ORDER).columns
    )
    is_new = F.min("batch_ts") == F.max("batch_ts")
    messages = (
        deliveries.withColumn("batch_ts", F.current_timestamp())
        .groupBy("message_id")
        .agg(F.min(delivery).alias("first"), is_new.alias("is_new"))
    )
    return messages.where("is_new").select("message_id", "first.*")


def _dedupe_map_side(df: DataFrame, key_column: str) -> DataFrame:
    """Drop duplicate keys within each Arrow batch before the shuffle.

    Streaming deduplication has no map-side step, so a hot key would otherwise overload one task.
    """

    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch[key_column]), batch[key_column])
            )

    return df.mapInArrow(dedupe_batches, df.schema)
