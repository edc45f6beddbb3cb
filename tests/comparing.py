"""Compare Spark and DuckDB results, ignoring row order."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stakeline.queries.dataset import LAYOUTS, location


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in LAYOUTS:
        path = Path(location(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path | str) -> None:
    with connect(data_dir) as connection:
        assert_same_table(result.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, with a float tolerance for summation order."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert _type_name(actual_field.type) == _type_name(
            expected_field.type
        ), actual_field.name
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sorted_rows = (
        sorted(table.to_pylist(), key=_row_sort_key) for table in (actual, expected)
    )
    for left, right in zip(*sorted_rows, strict=True):
        assert _is_close(left, right), f"{left} != {right}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def _type_name(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list<{_type_name(arrow_type.value_type)}>"
    if pa.types.is_struct(arrow_type):
        return str({field.name: _type_name(field.type) for field in arrow_type})
    return str(arrow_type)


def _row_sort_key(row: dict) -> tuple:
    exact_values = [
        str(value) for value in row.values() if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.9e}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return _is_close(list(left.values()), list(right.values()))
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the block's shuffle write bytes per stage."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    bytes_per_stage = []
    context.addJobTag(tag)
    try:
        yield bytes_per_stage
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker, store, stage_ids = (
        context.statusTracker(),
        jvm_context.statusStore(),
        set(),
    )
    for job_id in jvm_context.statusTracker().getJobIdsForTag(tag):
        # In a long session Spark soon evicts skipped stages, which wrote no shuffle data.
        retained_ids = set(
            filter(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        )
        assert (
            len(retained_ids) >= store.job(job_id).numCompletedStages()
        ), "A stage that ran is forgotten"
        stage_ids |= retained_ids
    bytes_per_stage.extend(
        store.lastStageAttempt(stage_id).shuffleWriteBytes() for stage_id in stage_ids
    )
