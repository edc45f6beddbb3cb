"""Build and maintain the vector table, its cell index and the surrogate embedding model."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.functions import matrices
from stakeline.functions.vectors import DIMENSIONS, is_valid_embedding
from stakeline.operators import embedders, indexing, retrieval, word_vectors
from stakeline.operators.cells import SETTLED, CellIndex, build_cells
from stakeline.operators.embedders import Embedder
from stakeline.operators.indexing import CHUNK_SIZE
from stakeline.operators.matrix_sums import sum_matrix
from stakeline.operators.relational import lookup_join
from stakeline.schemas import PASSAGES
from stakeline.session import checkpointed, shuffle_partitions
from stakeline.sources.folder import Folder, new_managed_name
from stakeline.sources.tables import Table, write_table

log = logging.getLogger(__name__)

_CELLS = "cell int, size bigint, spread double, centre array<double>"
_MEMBERS = "item_id bigint, embedding array<double>, distance double, cell int"
# Documents with more chunks than this are split across partitions for embedding, and so span files.
_CHUNKS_TOGETHER = 1000


def build_index(
    documents: DataFrame,
    target: str,
    chunk_size: int = CHUNK_SIZE,
    embedder: Embedder | None = None,
    now: datetime | None = None,
) -> Table:
    """Chunk and embed all documents, overwriting the vector table."""
    chunks = indexing.chunk_documents(documents, chunk_size)
    # Co-locate each document's chunks in one file. Shuffle the text: it is far smaller than vectors.
    bucket = F.expr(f"chunk_no DIV {_CHUNKS_TOGETHER}")
    repartitioned = chunks.repartition(
        shuffle_partitions(chunks.sparkSession), "source_uri", bucket
    )
    passages = indexing.embed_chunks(
        repartitioned, embedder or embedders.hashing_embedder(), now
    )
    return write_table(passages, target, PASSAGES)


def refresh_index(
    documents: DataFrame,
    target: str,
    chunk_size: int = CHUNK_SIZE,
    embedder: Embedder | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Incrementally refresh the vector table, embedding only new and changed documents.

    Stale chunks are replaced in a single commit, so retrieval never sees both versions. Only files
    that contain stale chunks are rewritten.

    Returns each source's action, its chunk counts before and after, and its final character count.
    """
    table = Table.open(documents.sparkSession, target, PASSAGES)
    actions = checkpointed(indexing.plan_refresh_actions(documents, table.read()))
    action_types = {row.action for row in actions.select("action").distinct().collect()}
    outdated = actions.where("action != 'keep'").select("source_uri")

    def embed_changed_documents() -> DataFrame:
        max_chunk_id = table.read().selectExpr("coalesce(max(chunk_id), 0)").first()[0]
        changed = documents.join(outdated, "source_uri", "left_semi")
        chunks = indexing.chunk_documents(changed, chunk_size, max_chunk_id + 1)
        return _partition_by_source(
            indexing.embed_chunks(chunks, embedder or embedders.hashing_embedder(), now)
        )

    def apply_changes(existing: DataFrame) -> DataFrame:
        return lookup_join(existing, outdated, "source_uri", "left_anti").unionByName(
            embed_changed_documents()
        )

    if action_types - {"keep"}:
        table.rewrite(
            apply_changes,
            affected=lambda df: df.join(outdated, "source_uri", "left_semi"),
        )
    by_source = table.read().groupBy("source_uri")
    counts_after = by_source.agg(
        F.count("*").alias("chunks_after"),
        F.sum(F.length("content")).alias("chars_after"),
    )
    return actions.join(counts_after, "source_uri", "left").fillna(0)


def _partition_by_source(passages: DataFrame) -> DataFrame:
    """Co-locate a document's chunks in one file, so that replacing it rewrites only that file."""
    return passages.hint("rebalance", "source_uri")


def open_cell_index(
    passages: DataFrame,
    location: str,
    dimensions: int = DIMENSIONS,
    settled: float = SETTLED,
    cell_rows: int = 1,
) -> CellIndex:
    """Load the cell index for a vector table scan from ``location``, building it if absent.

    Each index directory is keyed by a fingerprint of the table's files, so a search never uses a
    stale index. The directory is published only once it is complete.
    """
    folder = Folder(passages.sparkSession, location)
    fingerprint = _fingerprint_scan(passages, dimensions)
    with folder.made().locked("_build.lock"):
        if not folder.exists(fingerprint):
            items = retrieval.to_index_items(passages, dimensions)
            staging_dir = f"_{new_managed_name()}"
            _write_cell_index(
                items,
                Folder(items.sparkSession, folder / staging_dir),
                settled,
                cell_rows,
            )
            folder.move(staging_dir, fingerprint)
    return _read_cell_index(passages.sparkSession, folder / fingerprint)


def _fingerprint_scan(df: DataFrame, dimensions: int) -> str:
    """Hash a scan's file names, total size and dimensions. With no files, each hash is unique."""
    files = sorted(df.inputFiles()) or [new_managed_name()]
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return hashlib.sha256(f"{dimensions} {size_bytes} {files}".encode()).hexdigest()[
        :32
    ]


def _write_cell_index(
    items: DataFrame, target: Folder, settled: float, cell_rows: int
) -> None:
    spark = items.sparkSession

    def write_members(members: DataFrame) -> DataFrame:
        members.hint("rebalance", "cell").write.partitionBy("cell").parquet(
            target / "members"
        )
        return spark.read.schema(_MEMBERS).parquet(target / "members")

    index = build_cells(items, settled, cell_rows, keep=write_members)
    if not target.exists("members"):
        write_members(index.members)
    cells = {
        "cell": np.arange(len(index.sizes), dtype=np.int32),
        "size": index.sizes,
        "spread": index.spreads.astype(float),
        "centre": matrices.to_vectors(index.centres),
    }
    spark.createDataFrame(pa.table(cells)).coalesce(1).write.parquet(target / "cells")


def _read_cell_index(spark: SparkSession, path: str) -> CellIndex:
    cells = spark.read.schema(_CELLS).parquet(f"{path}/cells").toArrow().sort_by("cell")
    centroids = matrices.to_matrix(cells["centre"]) if len(cells) else np.empty((0, 0))
    members = spark.read.schema(_MEMBERS).parquet(f"{path}/members")
    return CellIndex(
        centroids, cells["size"].to_numpy(), cells["spread"].to_numpy(), members
    )


def score_text_search(
    documents: DataFrame,
    passages: DataFrame,
    requests: DataFrame,
    fit_embedder: Callable[[DataFrame], Embedder] = indexing.fit_chunk_embedder,
) -> DataFrame:
    """Evaluate text search, using the stored embeddings' top-ranked document as ground truth.

    The embedder is fitted on the documents' chunks and sees only text. Returns the output of
    ``indexing.evaluate_search_results`` for each question whose top-ranked document still exists,
    and logs the hit rate and the mean reciprocal rank.
    """
    queries = requests.where("question != ''")
    top_hits = retrieval.top_k_batch(queries, passages, k=1).join(
        documents, "source_uri", "left_semi"
    )
    results = indexing.search_by_text(
        documents, queries.select("request_id", "question"), fit_embedder=fit_embedder
    )
    expected = top_hits.selectExpr("request_id", "source_uri AS expected_source")
    scores = checkpointed(indexing.evaluate_search_results(expected, results))
    metrics = scores.selectExpr(
        "avg(int(hit_place IS NOT NULL))", "avg(reciprocal_rank)"
    ).first()
    log.info("Share of hits %s, mean reciprocal rank %s", *metrics)
    return scores


@dataclass(frozen=True)
class EmbedderFit:
    """A trained embedder's predictions, and its mean cosine distance on the held-out passages.

    Attributes:
        predictions: ``chunk_id``, ``role`` (train, test or repair) and the ``predicted`` vector.
        baseline_distance: the distance for a baseline that always predicts the mean training vector.
    """

    predictions: DataFrame
    test_distance: float | None
    baseline_distance: float | None


def learn_embedder(passages: DataFrame, model: str) -> EmbedderFit:
    """Train a model to predict the stored embeddings from passage text, and save it to ``model``.

    Every fifth passage is held out as the test set. The saved model then embeds every non-empty
    passage, including those whose stored embedding is missing or invalid.
    """
    role = (
        F.when(~is_valid_embedding(), "repair")
        .when(F.col("chunk_id") % 5 == 0, "test")
        .otherwise("train")
    )
    dataset = passages.where("content != ''").withColumn("role", role)
    trained_vectors = word_vectors.learn_word_vectors(dataset.where("role = 'train'"))
    saved_vectors = write_table(
        trained_vectors, model, word_vectors.WORD_VECTORS
    ).read()
    embedded = word_vectors.with_predictions(dataset, "chunk_id", saved_vectors)
    predictions = checkpointed(
        embedded.select("chunk_id", "role", "embedding", "predicted")
    )
    fit = EmbedderFit(
        predictions.drop("embedding"), *_compute_holdout_distances(predictions)
    )
    log.info(
        "Held-out distance %s, baseline %s", fit.test_distance, fit.baseline_distance
    )
    return fit


def _compute_holdout_distances(
    predictions: DataFrame,
) -> tuple[float | None, float | None]:
    def accumulate_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        embeddings = matrices.to_normalised_matrix(batch["embedding"])
        test_mask = batch["held_out"].to_numpy(zero_copy_only=False)
        sums[0] += embeddings[~test_mask].sum(axis=0)
        sums[1] += embeddings[test_mask].sum(axis=0)
        sums[2] += (embeddings * matrices.to_matrix(batch["predicted"]))[test_mask].sum(
            axis=0
        )
        sums[3] += test_mask.sum()

    eval_df = predictions.where("role != 'repair'").selectExpr(
        "role = 'test' AS held_out", "embedding", "predicted"
    )
    train_sum, test_sum, cosine_terms, (test_count, *_) = sum_matrix(
        eval_df, accumulate_batch, (4, DIMENSIONS)
    )
    if not test_count or not train_sum.any():
        return None, None
    baseline_cosine_sum = test_sum @ train_sum / np.linalg.norm(train_sum)
    return float(1 - cosine_terms.sum() / test_count), float(
        1 - baseline_cosine_sum / test_count
    )
