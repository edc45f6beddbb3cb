"""Access a dataset: a folder of named Parquet tables exported from the platform at ``AS_OF``."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from stakeline import schemas
from stakeline.session import new_scratch_folder
from stakeline.sources.streams import read_stream
from stakeline.sources.tables import Table, import_table, read_table

# Queries use this timestamp as ``now`` so that their results don't depend on the run date.
AS_OF = datetime(2025, 8, 15, 2, 0, tzinfo=UTC)
NOW = f"TIMESTAMPTZ '{AS_OF}'"
FIRST_BET_DAY = date(2025, 7, 1)
FIRST_LOG_DAY = date(2025, 1, 1)

LAYOUTS = {
    "live_bets": schemas.BETS,
    "bet_messages": schemas.DELIVERIES,
    "backfill_lines": schemas.FILE_LINES,
    "dq_log": schemas.QUALITY_LOG,
    "help_docs": schemas.DOCUMENTS,
    "docs_index": schemas.PASSAGES,
    "ask_requests": schemas.REQUESTS,
    "qa_cache": schemas.ANSWER_CACHE,
    "row_grants": schemas.ROW_GRANTS,
    "column_grants": schemas.COLUMN_GRANTS,
    "saved_explores": schemas.SAVED_EXPLORES,
}


def location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, location(data_dir, name), LAYOUTS[name])


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(
        spark, location(data_dir, name), LAYOUTS[name], new_scratch_folder(spark)
    )


def create_working_copy(
    spark: SparkSession, data_dir: str, name: str, target: str | None = None
) -> Table:
    """Create a writable copy of a table, by default in a new scratch folder."""
    target = target or new_scratch_folder(spark)
    return import_table(spark, location(data_dir, name), target, LAYOUTS[name])
