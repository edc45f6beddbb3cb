"""Builders for synthetic test rows, and helpers to convert them to DataFrames and files."""

import json
import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stakeline.queries.dataset import AS_OF, LAYOUTS, location
from stakeline.schemas import TableSpec

NOW = AS_OF
ABSENT = object()


class RawJson(str):
    """JSON text to insert into a message verbatim."""


def ago(**duration) -> datetime:
    return NOW - timedelta(**duration)


def bet(**overrides) -> dict:
    row = {
        "event_ts": ago(minutes=1),
        "bet_id": "b",
        "user_id": "u",
        "game_id": "g",
        "sport": "football",
        "country": "PL",
        "channel": "web",
        "stake_amount": 10,
        "odds": 2.5,
        "payout": 25,
        "status": "placed",
        "ingest_id": None,
        "load_ts": None,
    } | overrides
    money_columns = (
        name for name in ("stake_amount", "payout") if row[name] is not None
    )
    return row | {name: Decimal(str(row[name])) for name in money_columns}


def message(**overrides) -> str:
    """Build a JSON bet payload. Set a field to ``ABSENT`` to omit it."""
    fields = {
        "event_ts": 1700000000,
        "bet_id": "b",
        "user_id": "u",
        "game_id": "g",
        "stake_amount": 10,
        "odds": 2.5,
    } | overrides
    members = (
        f"{json.dumps(key)}: {value if isinstance(value, RawJson) else json.dumps(value)}"
        for key, value in fields.items()
        if value is not ABSENT
    )
    return "{" + ", ".join(members) + "}"


def make_delivery(number: int, payload: str | bytes, **overrides) -> dict:
    return {
        "delivery_id": number,
        "message_id": number,
        "publish_ts": ago(seconds=1),
        "received_ts": NOW,
        "payload": payload.encode() if isinstance(payload, str) else payload,
    } | overrides


def make_embedding(*weights: float) -> list[float]:
    """Build an embedding from ``weights``, zero-padded to 64 dimensions."""
    return [*map(float, weights), *[0.0] * (64 - len(weights))]


def make_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), spec.arrow_schema)


def make_df(spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(spec, rows))


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return (df.orderBy(*sort_columns) if sort_columns else df).toArrow().to_pylist()


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[column] for row in collect_records(df.select(column), column)]


def add_stream_file(folder: Path, table: pa.Table) -> None:
    """Add a Parquet file to a streaming source folder, giving each new file a later mtime."""
    folder.mkdir(exist_ok=True)
    file_index = len(list(folder.iterdir()))
    path = folder / f"part-{file_index}.parquet"
    pq.write_table(table, path)
    os.utime(path, (NOW.timestamp() + file_index,) * 2)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    for name, spec in LAYOUTS.items():
        pq.write_table(
            make_arrow_table(spec, tables.get(name, [])), location(folder, name)
        )
    return str(folder)


def write_unrelated_texts(folder: Path, documents: int, questions: int) -> str:
    """Write a dataset of documents and questions made of random words, with no topic clusters."""
    rng = Random(0)

    def generate_text() -> str:
        return " ".join(f"w{word}" for word in rng.sample(range(1000), 12))

    base_request = {
        "asked_ts": NOW,
        "embedding": make_embedding(1),
        "model_reply": "Yes.",
    }
    return write_dataset(
        folder,
        help_docs=[
            {"source_uri": f"d{n}", "updated_ts": NOW, "body": generate_text()}
            for n in range(documents)
        ],
        docs_index=[
            {"chunk_id": 1, "source_uri": "d0", "embedding": make_embedding(1)}
        ],
        ask_requests=[
            base_request | {"request_id": n, "question": generate_text()}
            for n in range(questions)
        ],
    )
