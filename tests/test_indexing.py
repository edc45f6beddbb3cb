"""Tests for chunking, embedding and vector table refresh. Inline documents are synthetic."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stakeline.operators import cells, embedders, indexing, word_vectors
from stakeline.plans import vector_index
from stakeline.queries import retrieval as queries
from stakeline.queries.dataset import table
from stakeline.schemas import DOCUMENTS, PASSAGES
from stakeline.sources.documents import read_documents
from stakeline.sources.tables import read_table, write_table
from tests.builders import (
    NOW,
    ago,
    make_embedding,
    make_df,
    collect_records,
    values,
    write_unrelated_texts,
)
from tests.comparing import assert_same_rows, shuffled_bytes
from tests.stops import stopping


@pytest.mark.parametrize("dataset", ["exported", "awkward"])
def test_index_contains_all_chunks_with_one_unit_vector_per_text(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    expected = {
        (document["source_uri"], start // 800): chunk
        for document in collect_records(table(spark, data_dir, "help_docs"))
        for start in range(0, len(document["body"] or ""), 800)
        if (chunk := document["body"][start : start + 800]).strip(" \t\r\n")
    }
    chunks = collect_records(queries.index_documents(spark, data_dir))
    assert {
        (row["source_uri"], row["chunk_no"]): row["content"] for row in chunks
    } == expected
    assert len(chunks) == len(expected)
    assert np.linalg.norm(
        [row["embedding"] for row in chunks], axis=1
    ) == pytest.approx(1)
    pairs = {(row["content"], tuple(row["embedding"])) for row in chunks}
    assert (
        len(pairs)
        == len(set(expected.values()))
        == len({vector for _, vector in pairs})
    )


def test_indexing_directory_with_custom_embedder_is_idempotent(spark, tmp_path):
    (tmp_path / "docs" / "faq").mkdir(parents=True)
    (tmp_path / "docs" / "faq" / "cash out.md").write_bytes("żółć\r\nabc".encode())
    documents = read_documents(spark, tmp_path / "docs")
    for _ in range(2):
        index = vector_index.build_index(
            documents, tmp_path / "index", 5, lambda content: F.array(F.length(content))
        )
    chunks = collect_records(index.read(), "chunk_no")
    assert [row["content"] for row in chunks] == ["żółć\r", "\nabc"]
    assert [row["embedding"] for row in chunks] == [[5], [4]]
    assert chunks[0]["source_uri"].endswith("/docs/faq/cash out.md")


def test_hashing_embedder_similarity_reflects_word_overlap(spark):
    long_text = " ".join(f"word{number}" for number in range(40_000))
    texts = ["Void legs are refunded", "are VOID legs refunded?", "Deposits take a day"]
    texts += [long_text, "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string").coalesce(1)
    embedded = collect_records(
        df.withColumn("vector", embedders.hashing_embedder()(F.col("text"))), "n"
    )
    vectors = np.array([row["vector"] for row in embedded])
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)
    assert vectors[0] @ vectors[1] > 0.99
    assert vectors[0] @ vectors[2] < 0.6


def test_refresh_is_atomic_and_idempotent(spark, tmp_path):
    base_row = {
        "content": "old",
        "embedding": make_embedding(),
        "indexed_ts": ago(days=2),
    }
    indexed_uris = "kept", "edited", "gone"
    existing = [
        base_row | {"chunk_id": n, "source_uri": uri}
        for n, uri in enumerate(indexed_uris)
    ]
    index = write_table(make_df(PASSAGES, existing), tmp_path / "index", PASSAGES)
    updated_at = {"kept": ago(days=2), "edited": ago(days=-1), "added": ago(days=9)}
    documents = make_df(
        DOCUMENTS,
        (
            {"source_uri": uri, "updated_ts": ts, "body": "new"}
            for uri, ts in updated_at.items()
        ),
    )

    with stopping():
        vector_index.refresh_index(documents, index.path, now=NOW)
    assert values(index.read(), "content") == ["old"] * 3

    vector_index.refresh_index(documents, index.path, now=NOW)
    refreshed_df = index.read()
    added, edited, unchanged = collect_records(refreshed_df, "source_uri")
    assert unchanged == existing[0] | {"chunk_no": None}
    assert (edited["content"], edited["indexed_ts"]) == ("new", updated_at["edited"])
    assert len({0, 1, 2, added["chunk_id"], edited["chunk_id"]}) == 5
    assert len(added["embedding"]) == 64

    assert (
        values(vector_index.refresh_index(documents, index.path), "action")
        == ["keep"] * 3
    )
    assert_same_rows(index.read(), refreshed_df)


def test_refresh_does_not_rewrite_files_of_unchanged_documents(spark, tmp_path):
    def make_documents(*names: str):
        return make_df(
            DOCUMENTS, ({"source_uri": n, "updated_ts": NOW, "body": n} for n in names)
        )

    index = vector_index.build_index(make_documents("old"), tmp_path / "index")
    old_files = set(index.read().inputFiles())
    vector_index.refresh_index(make_documents("old", "new"), index.path)
    assert values(index.read(), "content") == ["new", "old"]
    assert len(set(values(index.read(), "chunk_id"))) == 2
    vector_index.refresh_index(make_documents("old", "newer"), index.path)
    assert values(index.read(), "content") == ["newer", "old"]
    assert old_files < set(index.read().inputFiles())


def test_indexing_writes_each_document_to_one_file_without_shuffling_vectors(
    spark, tmp_path
):
    bodies = (" ".join(f"w{n}x{word}" for word in range(80)) for n in range(100))
    documents = make_df(
        DOCUMENTS,
        ({"source_uri": body[:5], "updated_ts": NOW, "body": body} for body in bodies),
    )
    with shuffled_bytes(spark) as shuffle_sizes:
        index = vector_index.build_index(
            documents, tmp_path, 200, embedders.hashing_embedder(1024)
        )
    passages = index.read().select("source_uri", F.input_file_name())
    assert passages.count() > passages.distinct().count() == 100
    assert 0 < sum(shuffle_sizes) < passages.count() * 1024


def test_client_embedder_respects_batch_size(spark):
    def embed(texts: list[str]) -> list[list[float]]:
        return [[float(text), len(texts)] for text in texts]

    embedder = embedders.client_embedder(lambda: embed, texts_per_call=2)
    df = spark.range(0, 3, 1, 1).withColumn(
        "vector", embedder(F.col("id").cast("string"))
    )
    assert values(df, "vector") == [[0, 2], [1, 2], [2, 1]]


def test_learned_embedder_beats_mean_baseline_on_held_out_passages(
    spark, exported, tmp_path
):
    passages = table(spark, exported, "docs_index")
    fit = vector_index.learn_embedder(passages, tmp_path / "model")
    pdf = fit.predictions.join(passages, "chunk_id").toArrow().to_pandas()
    assert np.linalg.norm(np.stack(pdf.predicted), axis=1) == pytest.approx(1)
    assert pdf.predicted.map(tuple).groupby(pdf.content).nunique().max() == 1

    def get_unit_vectors(role: str, column: str) -> np.ndarray:
        vectors = np.stack(pdf[column][pdf.role == role])
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    mean = get_unit_vectors("train", "embedding").mean(axis=0)
    targets = get_unit_vectors("test", "embedding")
    assert fit.baseline_distance == pytest.approx(
        1 - np.mean(targets @ mean) / np.linalg.norm(mean)
    )
    similarities = (targets * get_unit_vectors("test", "predicted")).sum(axis=1)
    assert fit.test_distance == pytest.approx(1 - similarities.mean())
    assert fit.test_distance <= 0.7 * fit.baseline_distance


def test_learned_embedder_handles_large_vocabulary(spark, tmp_path):
    rng = np.random.default_rng(0)
    topics = rng.integers(5000, size=20_000)
    vectors = (
        rng.normal(size=(5000, 64))[topics] + rng.normal(size=(len(topics), 64)) / 10
    )
    contents = [f"the rule {n % 7} on topic{topic}" for n, topic in enumerate(topics)]
    passages = {
        "chunk_id": range(len(topics)),
        "content": contents,
        "embedding": vectors.tolist(),
    }
    fit = vector_index.learn_embedder(
        spark.createDataFrame(pa.table(passages)), tmp_path / "model"
    )
    assert fit.test_distance <= 0.2 * fit.baseline_distance


def test_held_out_passages_do_not_leak_into_training(spark, awkward, tmp_path):
    passages = table(spark, awkward, "docs_index")
    fit = vector_index.learn_embedder(passages, tmp_path / "all")
    assert set(values(fit.predictions, "role")) == {"train", "test", "repair"}
    non_empty_df = passages.where("content != ''")
    assert values(fit.predictions, "chunk_id") == values(non_empty_df, "chunk_id")
    train_df = passages.join(
        fit.predictions.where("role = 'train'"), "chunk_id", "left_semi"
    )
    vector_index.learn_embedder(train_df, tmp_path / "train")
    model_paths = tmp_path / "all", tmp_path / "train"
    assert_same_rows(
        *(read_table(spark, path, word_vectors.WORD_VECTORS) for path in model_paths)
    )


def test_text_search_top_result_matches_competition_in_question(spark, exported):
    documents = collect_records(
        table(spark, exported, "help_docs").where("body LIKE '# %:%'")
    )
    competition_by_uri = {
        row["source_uri"]: re.match("# (.*?):", row["body"])[1].lower()
        for row in documents
    }
    matches = queries.search_documents_by_text(spark, exported)
    requests = table(spark, exported, "ask_requests")
    assert matches.count() == 5 * requests.where("question != ''").count()
    is_correct = [
        competition_by_uri.get(row["source_uri"], "\0") in row["question"].lower()
        for row in collect_records(
            matches.where("place = 1").join(requests, "request_id")
        )
        if any(name in row["question"].lower() for name in competition_by_uri.values())
    ]
    assert len(is_correct) > 300
    assert np.mean(is_correct) >= 0.9


def test_text_search_is_scored_against_top_vector_match(spark, exported):
    document_uris = set(values(table(spark, exported, "help_docs"), "source_uri"))
    top_matches = collect_records(
        queries.vector_topk_batch(spark, exported).where("place = 1"), "request_id"
    )
    sources_by_request = defaultdict(list)
    for match in collect_records(
        queries.search_documents_by_text(spark, exported), "place"
    ):
        sources_by_request[match["request_id"]].append(match["source_uri"])
    expected = []
    for request_id, source in (
        (row["request_id"], row["source_uri"]) for row in top_matches
    ):
        if request_id in sources_by_request and source in document_uris:
            sources = sources_by_request[request_id]
            rank = sources.index(source) + 1 if source in sources else None
            expected.append(
                (request_id, source, sources, rank, 1 / rank if rank else 0)
            )
    assert (
        queries.score_text_search(spark, exported).orderBy("request_id").collect()
        == expected
    )


def test_scoring_does_not_shuffle_queries_to_every_cell(spark, tmp_path, monkeypatch):
    # Shrink the cell size so a small dataset produces as many cells as a large table.
    monkeypatch.setattr(cells, "SEARCH_CELL_ROWS", 1)
    data_dir = write_unrelated_texts(tmp_path, documents=300, questions=1500)
    with shuffled_bytes(spark) as shuffle_sizes:
        scores = collect_records(queries.score_text_search(spark, data_dir))
    assert [len(row["found_sources"]) for row in scores] == [5] * 1500
    assert 0 < sum(shuffle_sizes) < 4 * 1800 * 8 * indexing.TEXT_SEARCH_DIMENSIONS
