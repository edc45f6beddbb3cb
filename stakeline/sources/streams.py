"""Streaming sources for table appends, JSON Lines folders and Kafka records."""

import posixpath
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stakeline.schemas import TableSpec
from stakeline.session import configure
from stakeline.sources.folder import Folder
from stakeline.sources.tables import Table, is_table

# Micro-batch size limits, which cap how much of a backlog is reprocessed after a restart.
BATCH_BYTES = 64 << 30
BATCH_RECORDS = 100_000_000

# Columns that identify a record's position in its Kafka topic.
BROKER_POSITION = {"topic_partition": "int", "topic_offset": "bigint"}


def read_stream(
    spark: SparkSession,
    path: str,
    layout: TableSpec,
    checkpoint_dir: str | None = None,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream a table's snapshot followed by its appends, or the files at any other Parquet path.

    Files are processed oldest first; ``streaming.ordering`` handles row-level ordering.

    Args:
        checkpoint_dir: the consuming job's checkpoint location. Required for a table, to hold the
            job's inbox, because the table's own files may be replaced at any time.
        batch_bytes: the micro-batch size limit. If None, each batch reads all available files.
    """
    folder = Folder(spark, path)
    if is_table(folder):
        if checkpoint_dir is None:
            raise ValueError(f"Following the table {path} needs a state folder")
        source_path = f"{checkpoint_dir}/inbox"
        Table.open(spark, path, layout).subscribe(source_path)
    elif folder.is_file():
        # The file source accepts a single file only when it is specified as a glob.
        parent, name = posixpath.split(folder.path)
        source_path = f"{parent}/{{{name}}}"
    else:
        source_path = folder.path
    reader = (
        configure(spark)
        .readStream.schema(layout.ddl)
        .option("recursiveFileLookup", True)
    )
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(source_path)


def read_message_lines(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream deliveries from a folder of text files with one message per line.

    Lines have no ID of their own, so IDs are a hash of the file path and the line's position.
    """

    def add_line_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Streams do not support row_number. Each split's lines arrive contiguously and in order.
        offsets = Counter()
        for batch in batches:
            ranges = []
            for run in batch["split"].value_counts().to_pylist():
                ranges.append(
                    range(
                        offsets[run["values"]], offsets[run["values"]] + run["counts"]
                    )
                )
                offsets[run["values"]] += run["counts"]
            yield batch.append_column(
                "line", pa.array([n for indices in ranges for n in indices], pa.int64())
            )

    reader = configure(spark).readStream.option("maxBytesPerTrigger", batch_bytes)
    lines = reader.text(str(path), lineSep="\n", recursiveFileLookup=True).selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "_metadata.file_modification_time AS publish_ts",
        "CAST(value AS binary) AS payload",
    )
    return lines.mapInArrow(
        add_line_index, f"{lines.schema.toDDL()}, line bigint"
    ).selectExpr(
        "xxhash64(split, line) AS delivery_id",
        "xxhash64(split, line) AS message_id",
        "publish_ts",
        "current_timestamp() AS received_ts",
        "payload",
    )


def read_broker(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    batch_records: int = BATCH_RECORDS,
) -> DataFrame:
    """Stream a Kafka topic from its earliest offsets. Requires the Spark Kafka connector."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": batch_records,
    }
    return spark.readStream.format("kafka").options(**options).load()


def deliveries_from_broker(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to deliveries with their ``BROKER_POSITION`` columns.

    The record timestamp is used as ``received_ts``, so replaying a record produces the same bet.
    """
    configure(records.sparkSession)
    return records.selectExpr(
        "xxhash64(topic, partition, offset) AS delivery_id",
        "xxhash64(topic, partition, offset) AS message_id",
        "timestamp AS publish_ts",
        "timestamp AS received_ts",
        "coalesce(value, X'') AS payload",
        "partition AS topic_partition",
        "offset AS topic_offset",
    )
