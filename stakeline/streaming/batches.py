"""Run streaming queries in micro-batches with exactly-once writes."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stakeline.session import overriding
from stakeline.sources.folder import Folder
from stakeline.sources.tables import Table, IdempotencyKey

# Defaults that the session can override: keep keyed state in RocksDB on executor disks rather than
# on the heap, and checkpoint only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[DataFrame, IdempotencyKey], None]


def start_batches(
    stream: DataFrame,
    checkpoint_dir: str,
    batch_writer: BatchWriter,
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start ``stream``, passing each micro-batch and its idempotency key to ``batch_writer``.

    On restart, Spark replays the unfinished batch with the same rows and key, and tables that have
    already committed it skip the write. Spark cannot prune columns based on what ``batch_writer``
    uses, so select the required columns in ``stream`` to avoid reading the rest.

    Args:
        checkpoint_dir: the checkpoint location from which the stream resumes.
        trigger_interval: the time between batches, such as '10 seconds'. If None, the stream
            processes all available data and then stops.
        mode: Spark's output mode.
    """
    spark = stream.sparkSession

    def write_batch(df: DataFrame, batch_id: int) -> None:
        batch_writer(
            df, IdempotencyKey(get_stream_writer_name(spark, checkpoint_dir), batch_id)
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(write_batch).outputMode(mode).trigger(**trigger)
    )
    return writer.option("checkpointLocation", str(checkpoint_dir)).start()


def start_stateful(
    stream: DataFrame,
    checkpoint_dir: str,
    target: Table,
    batch_writer: BatchWriter,
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a stream that deduplicates or aggregates across batches. See ``start_batches``.

    ``batch_writer`` must evaluate its entire batch exactly once and write only to ``target``.
    """

    def write_stateful_batch(df: DataFrame, key: IdempotencyKey) -> None:
        if target.has_applied(key):
            # Spark saves state only for evaluated batches, so evaluate this already committed one.
            df.write.format("noop").mode("append").save()
        # Spark disables adaptive query execution for the stateful step. Re-enable it so the
        # downstream write can size its output files.
        with overriding(df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            batch_writer(df, key)

    spark = stream.sparkSession
    settings = {
        name: spark.conf.get(name, default) for name, default in _STATE_SETTINGS.items()
    }
    with overriding(spark, settings):
        return start_batches(
            stream, checkpoint_dir, write_stateful_batch, trigger_interval, mode
        )


def get_stream_writer_name(spark: SparkSession, checkpoint_dir: str) -> str:
    """Return a writer name based on the checkpoint's query ID. A new checkpoint gets a new name."""
    return f"stream-{json.loads(Folder(spark, checkpoint_dir).read_text('metadata'))['id']}"
