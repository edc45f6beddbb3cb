"""Platform tables, stored as plain partitioned Parquet that any engine can read by path.

``Table`` extends Spark's writer with schema and layout enforcement, idempotent writes, and rewrites
that touch only the affected files. Rewrites of a table are serialized, while appends can run
concurrently with them (see ``swaps``).
"""

import hashlib
import io
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple, Self
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.schemas import TableSpec
from stakeline.session import cached, configure
from stakeline.sources.folder import RUN_MARK, Folder, new_managed_name
from stakeline.sources.swaps import METADATA_FILE, REPLACED_FOLDER, SwapFolder

ROWS_PER_FILE = 4_000_000
_DATA_FILES = "*.parquet"
# Hex IDs and hashes dominate table size, and the default Snappy codec cannot compress them.
_COMPRESSION = "zstd"
# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Transform = Callable[[DataFrame], DataFrame]


class IdempotencyKey(NamedTuple):
    """Identifies a write so that retries are no-ops. A writer's sequence numbers must increase."""

    writer: str
    number: int = 0


def is_table(folder: Folder) -> bool:
    """Return whether the folder is managed as a ``Table``."""
    return not folder.is_file() and folder.exists(METADATA_FILE)


def read_table(spark: SparkSession, path: str, layout: TableSpec) -> DataFrame:
    """Read a Parquet file or folder with its declared schema, waiting for any in-progress swap."""
    if is_table(Folder(spark, path)):
        return Table.open(spark, path, layout).read()
    return configure(spark).read.schema(layout.ddl).parquet(str(path))


class Table:
    """A writable Parquet table. Use ``Table.open`` or ``Table.create`` to get an instance."""

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.spark = configure(spark)
        self.path = str(path)
        self.layout = layout
        self._folder = SwapFolder(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str, layout: TableSpec) -> Self:
        """Open an existing table and validate its schema."""
        table = cls(spark, path, layout)
        if not is_table(table._folder):
            raise FileNotFoundError(f"There is no table at {path}")
        return table._checked()

    @classmethod
    def create(cls, spark: SparkSession, path: str, layout: TableSpec) -> Self:
        """Open a table, creating an empty one if it does not exist."""
        table = cls(spark, path, layout)
        folder = table._folder
        if not is_table(folder):
            if folder.children() and not is_table(folder):
                raise FileExistsError(
                    f"{path} holds other files; import them into a new table"
                )
            # The Parquet summary file lets readers infer the schema while the table is empty.
            summary = io.BytesIO()
            pq.write_metadata(layout.arrow_schema, summary)
            folder.write_bytes("_common_metadata", summary.getvalue())
            folder.prepare(layout.ddl)
        return table._checked()

    @property
    def id(self) -> str:
        """The unique table ID, which changes if the table is recreated at the same path."""
        return self._folder.notes().table_id

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current rows of all or selected partitions, including the partition column.

        As with any Parquet folder, consume the result before a rewrite replaces its files.
        """
        return self._current(partitions).drop("file")

    def read_appended(self, key: IdempotencyKey) -> DataFrame:
        """Read the rows that were appended with ``key`` and have not been rewritten since."""
        return self._current(
            names=f"{_writer_file_prefix(key.writer)}.{key.number}.*"
        ).drop("file")

    def read_appended_by(self, writer: str) -> DataFrame:
        """Read the rows that were appended by ``writer`` and have not been rewritten since."""
        return self._current(names=f"{_writer_file_prefix(writer)}.*").drop("file")

    def last_applied(self, writer: str) -> int:
        """Return the sequence number of the writer's latest commit, or -1 if there is none."""
        return self._folder.notes().applied.get(writer, -1)

    def has_applied(self, key: IdempotencyKey | None) -> bool:
        """Return whether the write with this key is committed. Always False if ``key`` is None."""
        if key is None:
            return False
        with self._folder.settled() as metadata:
            return metadata.applied.get(key.writer, -1) >= key.number

    def partitions_of(self, rows: DataFrame) -> list:
        """Collect the distinct partition values of ``rows``: one per day, regardless of volume."""
        partition_values = (
            self._with_partition(rows).select(self.layout.partition).distinct()
        )
        return [row[0] for row in partition_values.collect()]

    def append(self, rows: DataFrame, key: IdempotencyKey | None = None) -> None:
        """Append rows. Subscribed streams see them exactly once, after the write commits."""
        if self.has_applied(key):
            return
        file_prefix = (
            f"{_writer_file_prefix(key.writer)}.{key.number}" if key else "part"
        )
        with self._staged(self._balanced(rows), file_prefix) as staging_dir:
            self._copy_to_inboxes(staging_dir)
            self._commit(staging_dir, None, key)

    def rewrite(
        self,
        transform: Transform,
        partitions: Collection | None = None,
        key: IdempotencyKey | None = None,
        shuffle: bool = True,
        affected: Transform | None = None,
    ) -> None:
        """Rewrite all or selected partitions by applying ``transform`` to their rows.

        Rows appended concurrently by other jobs are preserved.

        Args:
            shuffle: rebalance by the partition column first, to write fewer files. Not needed if
                the rows are only filtered or all belong to one partition.
            affected: selects the rows that may change. Only files containing them are rewritten.
        """

        def build_output(existing: DataFrame) -> DataFrame:
            return (self._balanced if shuffle else self._typed)(transform(existing))

        self._rewrite(build_output, partitions, key, affected)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection | None = None,
        shuffle: bool = True,
    ) -> None:
        """Overwrite all or selected partitions with ``rows``."""
        self.rewrite(lambda _: rows, partitions, shuffle=shuffle)

    def delete(self, condition: Column, partitions: Collection | None = None) -> None:
        """Delete the rows for which ``condition`` is true."""
        self.rewrite(
            lambda existing: existing.where(~condition.eqNullSafe(True)),
            partitions,
            shuffle=False,
            affected=lambda existing: existing.where(condition),
        )

    def merge(
        self,
        rows: DataFrame,
        on: Sequence[str],
        combine: Transform,
        key: IdempotencyKey | None,
    ) -> None:
        """Upsert ``rows``, using ``combine`` to merge them with existing rows that match ``on``.

        Only files containing a matching row are rewritten. Merged rows are written to separate
        files, so frequently updated keys end up isolated from stable ones.
        """
        if self.has_applied(key):
            return
        changed_keys = rows.select(
            *(F.col(name).alias(f"changed_{name}") for name in on)
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"changed_{name}")) for name in on
        ]

        def filter_matched(existing: DataFrame) -> DataFrame:
            return existing.join(changed_keys, join_condition, "left_semi")

        def build_output(existing: DataFrame) -> DataFrame:
            merged = combine(
                filter_matched(existing).select(rows.columns).unionByName(rows)
            )
            unchanged = existing.join(changed_keys, join_condition, "left_anti")
            return self._balanced(merged).unionByName(self._typed(unchanged))

        # Materializing the cache gives Spark size statistics for choosing the join strategy.
        with cached(rows):
            if (self.layout.day_of or self.layout.partition) in on:
                self._rewrite(
                    build_output, self.partitions_of(rows), key, filter_matched
                )
            elif rows.count():
                self._rewrite(build_output, None, key, filter_matched)

    def cluster(
        self,
        partitions: Collection | None = None,
        rows_per_file: int = ROWS_PER_FILE,
        rows: DataFrame | None = None,
    ) -> None:
        """Rewrite all or selected partitions so that each file covers its own sort key range.

        Args:
            rows: a scan of other files, to write in place of the existing rows.
        """

        def build_output(existing: DataFrame) -> DataFrame:
            return self._clustered(existing if rows is None else rows)

        self._rewrite(build_output, partitions, rows_per_file=rows_per_file)

    def subscribe(self, inbox: str) -> None:
        """Copy the current snapshot and all future appends to the ``inbox`` folder.

        Rewrites never modify an inbox, so a stream reading it sees each row exactly once even if
        the table's files are replaced. Subscribing is idempotent; delete the folder to unsubscribe.
        """
        folder = Folder(self.spark, inbox)
        with self._folder.settled() as metadata:
            if folder.path in metadata.inboxes and folder.exists():
                return
            staging_dir = f"_{new_managed_name()}"
            self._scan([""]).select(*self.layout.columns).write.parquet(
                folder / staging_dir
            )
            metadata.inboxes = sorted({*metadata.inboxes, folder.path})
            self._folder.swap(metadata, staging_dir, [])

    def outside_copies(self) -> list[str]:
        """List the folders that may still contain rows deleted from the table."""
        # A killed run may also have left an orphaned staging folder.
        hidden = REPLACED_FOLDER, *self._folder.glob("_*-*")
        folders = [
            *(self._folder / name for name in hidden),
            *self._folder.notes().inboxes,
        ]
        return [path for path in folders if Folder(self.spark, path).children()]

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        if self.layout.day_of is None:
            return rows
        return rows.withColumn(self.layout.partition, F.to_date(self.layout.day_of))

    def _typed(self, rows: DataFrame) -> DataFrame:
        casts = (
            f"CAST({col} AS {dtype}) AS {col}"
            for col, dtype in self.layout.columns.items()
        )
        return self._with_partition(rows.selectExpr(*casts))

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Cast rows and rebalance by the partition column; AQE splits skewed partitions."""
        if self.layout.partition is None:
            return self._typed(rows)
        return self._typed(rows).hint("rebalance", self.layout.partition)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition by the sort keys, with row position as a tiebreaker to split hot keys."""
        sort_keys = [
            name for name in (self.layout.partition, *self.layout.order) if name
        ]
        with_position = self._typed(df).withColumn(
            "position", F.monotonically_increasing_id()
        )
        return with_position.repartitionByRange(*sort_keys, "position").drop("position")

    def _rewrite(
        self,
        transform: Transform,
        partitions: Collection | None,
        key: IdempotencyKey | None = None,
        affected: Transform | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        with self._folder.locked("_rewrite.lock"):
            if self.has_applied(key):
                return
            df = self._current(partitions)
            old_files = self._relative(df.inputFiles())
            if affected and old_files:
                affected_files = affected(df).select("file").distinct().collect()
                old_files = self._relative(row.file for row in affected_files)
                df = self._scan(old_files)
            with self._staged(
                transform(df.drop("file")), "part", rows_per_file
            ) as staging_dir:
                self._commit(staging_dir, old_files, key)

    @contextmanager
    def _staged(
        self, rows: DataFrame, file_prefix: str, rows_per_file: int = ROWS_PER_FILE
    ) -> Iterator[str]:
        """Write rows to a hidden staging folder, deleted on exit unless a pending swap uses it."""
        staging_dir = f"_{new_managed_name()}"
        partition_cols = [self.layout.partition] if self.layout.partition else []
        if self.layout.order:
            rows = rows.sortWithinPartitions(*partition_cols, *self.layout.order)
        writer = rows.write.partitionBy(partition_cols).option(
            "maxRecordsPerFile", rows_per_file
        )
        prefixed_writer = writer.option(
            "mapreduce.output.basename", f"{file_prefix}.{RUN_MARK}"
        )
        try:
            prefixed_writer.parquet(
                self._folder / staging_dir, compression=_COMPRESSION
            )
            yield staging_dir
        finally:
            if (
                self._folder.exists(staging_dir)
                and self._folder.notes().staged != staging_dir
            ):
                self._folder.discard(staging_dir)

    def _commit(
        self, staged: str, old_files: list[str] | None, key: IdempotencyKey | None
    ) -> None:
        """Commit the staged files, replacing ``old_files`` (None for an append)."""
        with self._folder.settled() as metadata:
            if key:
                if metadata.applied.get(key.writer, -1) >= key.number:
                    return
                metadata.applied[key.writer] = key.number
            if old_files is None and metadata.inboxes:
                # Include streams that subscribed while the rows were being staged.
                self._copy_to_inboxes(staged)
            self._folder.swap(metadata, staged, old_files or [])

    def _copy_to_inboxes(self, staging_dir: str) -> None:
        for inbox in (
            Folder(self.spark, path) for path in self._folder.notes().inboxes
        ):
            if inbox.exists() and not inbox.exists(staging_dir):
                rows = self._scan(self._folder.children(staging_dir), under=staging_dir)
                rows.select(*self.layout.columns).write.parquet(inbox / staging_dir)

    def _current(
        self, partitions: Collection | None = None, names: str = _DATA_FILES
    ) -> DataFrame:
        with self._folder.settled():
            if partitions is None:
                return self._scan([""] if self._folder.children() else [], names)
            values = {
                _NULL_PARTITION if value is None else value for value in partitions
            }
            partition_dirs = (f"{self.layout.partition}={value}" for value in values)
            return self._scan(
                sorted(filter(self._folder.exists, partition_dirs)), names
            )

    def _scan(
        self, paths: list[str], names: str = _DATA_FILES, under: str = ""
    ) -> DataFrame:
        """Read the given files or folders, adding each row's source path as ``file``."""
        columns = dict(self.layout.columns)
        if self.layout.day_of:
            columns[self.layout.partition] = "date"
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {col}" for col, dtype in columns.items()
            )
            return (
                self.spark.range(1).selectExpr(*null_exprs, "'' AS file").where("false")
            )
        base_path = (self._folder / under).rstrip("/")
        reader = self.spark.read.schema(TableSpec(columns).ddl).option(
            "basePath", base_path
        )
        rows = reader.parquet(
            *(f"{base_path}/{path}" for path in paths), pathGlobFilter=names
        )
        return rows.selectExpr(*columns, "_metadata.file_path AS file")

    def _relative(self, uris) -> list[str]:
        depth = 2 if self.layout.partition else 1
        return [unquote("/".join(uri.split("/")[-depth:])) for uri in uris]

    def _checked(self) -> Self:
        actual_ddl = self._folder.notes().schema
        if actual_ddl != self.layout.ddl:
            raise ValueError(
                f"{self.path} has the schema ({actual_ddl}), not ({self.layout.ddl})"
            )
        return self


def write_table(rows: DataFrame, target: str, layout: TableSpec) -> Table:
    """Overwrite the table at ``target`` with ``rows``, creating it if it does not exist."""
    table = Table.create(rows.sparkSession, target, layout)
    table.replace(rows)
    return table


def import_table(
    spark: SparkSession, source: str, target: str, layout: TableSpec
) -> Table:
    """Copy Parquet data into a writable table. Importing the same source again is a no-op."""
    table = Table.create(spark, target, layout)
    source_id = uuid.uuid5(uuid.NAMESPACE_URL, Folder(spark, source).path).hex
    table.append(
        read_table(spark, source, layout), IdempotencyKey(f"import-{source_id}")
    )
    return table


def publish(spark: SparkSession, name: str, location: str) -> None:
    """Register a table as the SQL view ``name`` in the session catalog.

    The view lists the files on every query, so it never needs a refresh or a partition repair.
    """
    path = Folder(spark, location).path.replace("`", "``")
    quoted = ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))
    configure(spark).sql(
        f"CREATE OR REPLACE VIEW {quoted} WITH SCHEMA EVOLUTION AS SELECT * FROM parquet.`{path}`"
    )


def _writer_file_prefix(writer: str) -> str:
    """Return the file name prefix for a writer's appends."""
    return hashlib.sha256(writer.encode()).hexdigest()[:16]
