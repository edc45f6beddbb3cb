"""Small test corpora and shared helpers. All texts are synthetic."""

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import assert_same_table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = "row node identity kept score ids tokens words content n_words spans key host".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ko mi tu ren sol dar ven pli gor"
) -> str:
    """Generate sentences of random words built from ``syllables``."""
    rng = Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ". ", ".\n"]) for word in words
    ).strip()


LONG_TEXT = generate_text(99, 40_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, LONG_TEXT),
    (5, "x" * 100_000),
    (6, generate_text(6, 60)),
    (6, generate_text(6, 60)),
    (7, generate_text(6, 60)),
    (8, generate_text(8, 60)),
    (8, generate_text(9, 60)),
    (None, generate_text(10, 60)),
    (None, None),
    (-9, "İstanbul ẞ \u00a0 \u2028 \x00 \x1c 😀 e\u0301 中文 12345"),
]


def make_documents_table(rows: list) -> pa.Table:
    """Build a table from ``(doc_id, text)`` pairs, or from texts, which get IDs starting at 0."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    ids, texts = ([pair[position] for pair in pairs] for position in (0, 1))
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def corpus(spark: SparkSession, rows: list, **extra_columns: list) -> DataFrame:
    """Build a documents DataFrame with ``extra_columns`` and deliberately conflicting columns."""
    table = make_documents_table(rows)
    for name, values in (
        {name: ["clash"] * len(rows) for name in CONFLICTING_COLUMN_NAMES}
        | extra_columns
    ).items():
        table = table.append_column(name, pa.array(values, pa.string()))
    return spark.createDataFrame(table).coalesce(2)


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> dict[int, dict]:
    """Read a Parquet table into a dict of rows keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def lower_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def has_same_ids(result_rows: list, input_rows: list) -> bool:
    """Return whether each input row has exactly one result row, compared by ID."""
    return sorted(str(row[0]) for row in result_rows) == sorted(
        str(row[0]) for row in input_rows
    )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        assert_same_table(result_df.toArrow(), connection.sql(sql).to_arrow_table())
