"""Read streams whose micro-batches follow row arrival order."""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.schemas import TableSpec
from stakeline.session import shuffle_partitions
from stakeline.sources.folder import Folder, new_managed_name
from stakeline.sources.streams import BATCH_BYTES, read_stream
from stakeline.sources.tables import ROWS_PER_FILE, IdempotencyKey
from stakeline.streaming.batches import start_batches


def read_in_order(
    spark: SparkSession,
    source: str,
    spec: TableSpec,
    sort_columns: Sequence[str | Column],
    state: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    backlog_filter: Callable[[DataFrame, IdempotencyKey], DataFrame] | None = None,
) -> DataFrame:
    """Stream ``source`` so that backlog rows are ordered by ``sort_columns`` across micro-batches.

    Backlog files are unordered, so a helper query range-partitions and sorts the pending rows into
    files under ``state``. The returned stream reads those files in order, ``batch_bytes`` at a
    time. If ``every`` is set, the helper keeps running; otherwise it finishes before this returns.

    Args:
        backlog_filter: takes each backlog batch and its idempotency key, and returns the rows
            to keep.
    """
    ranges_dir = Folder(spark, f"{state}/ranges").made()

    def sort_backlog(backlog: DataFrame, key: IdempotencyKey) -> None:
        if ranges_dir.exists(batch_name := str(key.number)):
            return
        staging_name = f"_{new_managed_name()}"
        start_millis = time.time_ns() // 1_000_000
        # The row position is a tiebreaker, so rows with equal sort keys can span partitions.
        indexed_df = (
            backlog_filter(backlog, key) if backlog_filter else backlog
        ).withColumn("position", F.monotonically_increasing_id())
        partitioned_df = indexed_df.repartitionByRange(
            shuffle_partitions(spark), *sort_columns, "position"
        )
        writer = (
            partitioned_df.drop("position").sortWithinPartitions(*sort_columns).write
        )
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            ranges_dir / staging_name
        )
        for index, file in enumerate(ranges_dir.children(staging_name)):
            ranges_dir.set_modified(f"{staging_name}/{file}", start_millis + index)
        ranges_dir.move(staging_name, batch_name)

    source_stream = read_stream(spark, source, spec, state, batch_bytes=None)
    sort_query = start_batches(source_stream, f"{state}/sorting", sort_backlog, every)
    if not every:
        sort_query.awaitTermination()
    return read_stream(spark, ranges_dir.path, spec, batch_bytes=batch_bytes)
