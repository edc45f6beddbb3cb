"""Distributed summation of a fixed-shape matrix over a table, used to fit small models."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.session import shuffle_partitions

_ENTRIES_PER_BLOCK = 1 << 16
_TASKS_PER_BUCKET = 16
_BLOCK_SCHEMA = "start long, entries binary"


def sum_matrix(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, int],
    dtype: type = np.float64,
) -> np.ndarray:
    """Accumulate each partition's batches into a zero matrix and return the sum of those matrices.

    Partial matrices are summed block by block on the executors, so only the result is collected.
    With many tasks the aggregation has two stages, so no task receives a block from all the others.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape, dtype)
        for batch in batches:
            add_batch(partial_sum, batch)
        for start in range(0, partial_sum.size, _ENTRIES_PER_BLOCK):
            block = partial_sum.ravel()[start : start + _ENTRIES_PER_BLOCK]
            if block.any():
                yield pa.record_batch({"start": [start], "entries": [block.tobytes()]})

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_sum = 0
        for batch in batches:
            block_sum += sum(
                np.frombuffer(block.as_buffer(), dtype) for block in batch["entries"]
            )
        yield pa.record_batch(
            {"start": batch["start"][:1], "entries": [block_sum.tobytes()]}
        )

    blocks = df.mapInArrow(sum_partition, _BLOCK_SCHEMA)
    if (num_buckets := shuffle_partitions(df.sparkSession) // _TASKS_PER_BUCKET) > 1:
        bucketed = blocks.withColumn("lane", F.spark_partition_id() % num_buckets)
        blocks = bucketed.groupBy("start", "lane").applyInArrow(
            sum_blocks, _BLOCK_SCHEMA
        )
    result = np.zeros(shape, dtype)
    for start, entries in (
        blocks.groupBy("start").applyInArrow(sum_blocks, _BLOCK_SCHEMA).collect()
    ):
        result.ravel()[start : start + _ENTRIES_PER_BLOCK] = np.frombuffer(
            entries, dtype
        )
    return result
