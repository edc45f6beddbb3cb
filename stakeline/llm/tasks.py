"""Run this package's Python functions inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import stakeline
from stakeline.session import new_scratch_folder
from stakeline.sources.folder import Folder

Batches = Iterator[pa.RecordBatch]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE = "stakeline.zip"
_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(_with_memory_cleanup(func), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each group, streaming one batch at a time."""

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)

    _prepare_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_values(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` as an Arrow UDF, so that only its input column is sent to Python."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _with_memory_cleanup(partial(map, func))(batches)

    _prepare_session(spark)
    return F.arrow_udf(apply, return_type)


def _with_memory_cleanup(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap ``func`` to release unused memory to the OS, as Python workers are reused across tasks.

    Arrow is set to use the same allocator as NumPy, so each can reuse memory freed by the other.
    """

    def wrapper(batches: Iterator) -> Iterator:
        pool = pa.system_memory_pool()
        pa.set_memory_pool(pool)
        for result in func(batches):
            yield result
            pool.release_unused()
        pool.release_unused()

    return wrapper


def _prepare_session(spark: SparkSession) -> None:
    # Keep batches small: the JVM and Python hold several copies, and they are sliced anyway.
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "14m")
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Ship the package to the executors once, so that it need not be installed on them."""
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE:
        return
    package_dir = Path(stakeline.__file__).parent
    # If the package was submitted as an archive, the executors already have it.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        folder = Folder(spark, new_scratch_folder(spark))
        folder.write_bytes(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(folder / _ARCHIVE)
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)
