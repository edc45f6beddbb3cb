"""The toxic term and email address in this module are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stakeline.llm import queries
from stakeline.llm.retrieval_packing import TOKEN_ID_DTYPE
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

CLEAN_ROWS = [(100 + i, generate_text(100 + i, 80)) for i in range(100)]
TOXIC_ROWS = [(200 + i, f"{generate_text(200 + i, 30)} grobnik.") for i in range(25)]
DUPLICATE_ROWS = [
    (300, CLEAN_ROWS[0][1].replace(" ", "\t ")),
    (301, f"{CLEAN_ROWS[1][1]} and more"),
]
PII_ROW = (400, "Write to jo@example.org today")


def write_corpus(data_dir, rows):
    docs = corpora.make_documents_table(rows)
    docs = docs.append_column(
        "n_chars", pa.array([len(text or "") or None for _, text in rows], pa.int64())
    )
    for name in corpora.CONFLICTING_COLUMN_NAMES:
        docs = docs.append_column(name, pa.nulls(len(rows), pa.string()))
    is_toxic = pa.array([int(row in TOXIC_ROWS) for row in rows], pa.int32())
    labels = pa.table({"doc_id": docs["doc_id"], "toxic": is_toxic})
    return corpora.write_tables(data_dir, documents=docs, labels=labels)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rows = [*EDGE_CASE_ROWS, *CLEAN_ROWS, *TOXIC_ROWS, *DUPLICATE_ROWS, PII_ROW]
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), rows)
    output_dir = tmp_path_factory.mktemp("stages")
    corpus_pipeline.main(["--data-dir", data_dir, "--output", str(output_dir)])
    stage_dfs = {
        name: spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES
    }
    return {"input": spark.read.parquet(f"{data_dir}/documents.parquet"), **stage_dfs}


def collect_contents(docs_df) -> set:
    return {row[:2] for row in docs_df.collect()}


def test_each_filter_stage_removes_expected_rows(outputs):
    input_rows, non_toxic, exact_deduped, near_deduped = (
        collect_contents(df) for df in list(outputs.values())[:4]
    )
    assert input_rows - non_toxic == set(TOXIC_ROWS)
    assert {doc_id for doc_id, _ in non_toxic - exact_deduped} == {None, 2, 7, 300}
    assert exact_deduped - near_deduped == {DUPLICATE_ROWS[1]}


def test_redaction_changes_only_rows_with_pii(outputs):
    changed_rows = outputs["pii"].exceptAll(outputs["near_dedup"]).collect()
    assert [row[:3] for row in changed_rows] == [(400, "Write to [EMAIL] today", 22)]


def test_stages_before_packing_preserve_schema(outputs):
    assert all(
        df.dtypes == outputs["input"].dtypes for df in list(outputs.values())[:-1]
    )


def test_packs_filtered_and_redacted_documents(outputs):
    first_pieces = outputs["packing"].where("start = 0").collect()
    assert corpora.has_same_ids(first_pieces, outputs["pii"].collect())
    pieces = outputs["packing"].where("doc_id = 400").orderBy("start").collect()
    tokenizer = Tokenizer.from_file(
        str(queries.get_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    ids = np.frombuffer(b"".join(piece.ids for piece in pieces), TOKEN_ID_DTYPE)
    assert ids.tolist() == [*tokenizer.encode("Write to [EMAIL] today").ids, 1]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
