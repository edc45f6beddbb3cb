"""Schemas and storage layouts of the platform's core tables."""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MONEY = "decimal(38,9)"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, partitioning and sort order.

    Attributes:
        columns: SQL type by column name, in table order.
        partition: The partition column, if any.
        day_of: The timestamp column whose UTC date is the partition value, when ``partition``
            is not in ``columns``.
        order: The sort order within each file, which lets filters skip row groups.
    """

    columns: Mapping[str, str]
    partition: str | None = None
    day_of: str | None = None
    order: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def arrow_schema(self) -> pa.Schema:
        """The equivalent Arrow schema. Requires an active SparkSession."""
        return to_arrow_schema(StructType.fromDDL(self.ddl))


BETS = TableSpec(
    {
        "event_ts": "timestamp",
        "bet_id": "string",
        "user_id": "string",
        "game_id": "string",
        "sport": "string",
        "country": "string",
        "channel": "string",
        "stake_amount": MONEY,
        "odds": "double",
        "payout": MONEY,
        "status": "string",
        "ingest_id": "string",
        "load_ts": "timestamp",
    },
    partition="event_date",
    day_of="event_ts",
    order=("game_id", "user_id"),
)
BET_COLUMNS = tuple(BETS.columns)
REQUIRED_BET_COLUMNS = (
    "event_ts",
    "bet_id",
    "user_id",
    "game_id",
    "stake_amount",
    "odds",
)

DELIVERIES = TableSpec(
    {
        "delivery_id": "bigint",
        "message_id": "bigint",
        "publish_ts": "timestamp",
        "received_ts": "timestamp",
        "payload": "binary",
    }
)

FILE_LINES = TableSpec(
    {"file_path": "string", "line_no": "bigint", "line_text": "string"}
)

QUALITY_LOG = TableSpec(
    {"ts": "timestamp", "status": "string", "findings": "array<string>"}
)

DOCUMENTS = TableSpec(
    {"source_uri": "string", "updated_ts": "timestamp", "body": "string"}
)

# Tables written by other indexers may lack chunk_no; it then reads as null.
PASSAGES = TableSpec(
    {
        "chunk_id": "bigint",
        "source_uri": "string",
        "chunk_no": "int",
        "content": "string",
        "embedding": "array<double>",
        "indexed_ts": "timestamp",
    }
)

REQUESTS = TableSpec(
    {
        "request_id": "bigint",
        "asked_ts": "timestamp",
        "front_end": "string",
        "question": "string",
        "embedding": "array<double>",
        "model_reply": "string",
    }
)

ANSWER_CACHE = TableSpec(
    {
        "q_hash": "string",
        "question": "string",
        "answer": "string",
        "context_json": "string",
        "facts_json": "string",
        "created_ts": "timestamp",
    },
    order=("q_hash",),
)

ROW_GRANTS = TableSpec({"principal": "string", "country": "string"})

COLUMN_GRANTS = TableSpec({"principal": "string", "column_name": "string"})

SAVED_EXPLORES = TableSpec(
    {
        "explore_id": "bigint",
        "title": "string",
        "time_frame": "string",
        "dimension_names": "array<string>",
        "measure_names": "array<string>",
        "filters": "array<struct<dimension_name:string,wanted:string>>",
        "since_ts": "timestamp",
    }
)
