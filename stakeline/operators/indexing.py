"""Build the vector table from documents: chunking, embedding, refresh planning and validation."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeline.functions import text, times
from stakeline.functions.vectors import embedding_error
from stakeline.operators import neighbours, retrieval
from stakeline.operators.cells import build_exact_search_index
from stakeline.operators.embedders import Embedder, fit_idf_embedder
from stakeline.operators.relational import lookup_join, spread
from stakeline.session import checkpointed, shuffle_partitions

CHUNK_SIZE = 800
TEXT_SEARCH_DIMENSIONS = 256

_BUCKETS_PER_TASK = 16


def chunk_documents(
    documents: DataFrame, chunk_size: int = CHUNK_SIZE, first_id: int = 1
) -> DataFrame:
    """Split each ``body`` into chunks with a ``chunk_id``, ``chunk_no`` and ``content``.

    Blank chunks are dropped without renumbering the rest. Ids are unique and start near
    ``first_id``. Chunks are hashed into buckets that assign interleaved ids, so no single task
    processes them all and a very long document is distributed across tasks for embedding.
    """
    exploded = F.posexplode(text.pieces(F.col("body"), chunk_size)).alias(
        "chunk_no", "content"
    )
    chunks = (
        documents.select("*", exploded)
        .drop("body")
        .where(text.trim_whitespace(F.col("content")) != "")
    )
    # Embedding is compute-heavy on small inputs, so AQE must not coalesce these partitions.
    num_partitions = shuffle_partitions(documents.sparkSession)
    num_buckets = _BUCKETS_PER_TASK * num_partitions
    bucketed = chunks.withColumn(
        "lane", F.pmod(F.xxhash64("source_uri", "chunk_no"), F.lit(num_buckets))
    )
    row_number = F.row_number().over(
        Window.partitionBy("lane").orderBy("source_uri", "chunk_no")
    )
    chunk_id = first_id + (row_number.cast("bigint") - 1) * num_buckets + F.col("lane")
    return bucketed.repartition(num_partitions, "lane").select(
        chunk_id.alias("chunk_id"), *chunks.columns
    )


def embed_chunks(
    chunks: DataFrame, embedder: Embedder, now: datetime | None = None
) -> DataFrame:
    """Embed chunks as vector table rows. ``indexed_ts`` is never earlier than ``updated_ts``."""
    return chunks.select(
        "chunk_id",
        "source_uri",
        "chunk_no",
        "content",
        embedder(F.col("content")).alias("embedding"),
        F.greatest("updated_ts", times.timestamp_literal(now)).alias("indexed_ts"),
    )


def plan_refresh_actions(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each source's action (add, delete, replace or keep) and ``chunks_before`` count."""
    indexed = passages.groupBy("source_uri").agg(
        F.count("*").alias("chunks_before"),
        F.when(F.count("indexed_ts") == F.count("*"), F.min("indexed_ts")).alias(
            "indexed_ts"
        ),
    )
    sources = documents.select("source_uri", "updated_ts").join(
        indexed, "source_uri", "full"
    )
    return sources.selectExpr(
        "source_uri",
        """CASE WHEN chunks_before IS NULL THEN 'add' WHEN updated_ts IS NULL THEN 'delete'
            WHEN indexed_ts >= updated_ts THEN 'keep' ELSE 'replace' END AS action""",
        "coalesce(chunks_before, 0) AS chunks_before",
    )


def find_invalid_chunks(passages: DataFrame, documents: DataFrame) -> DataFrame:
    """Return chunks that would break or degrade retrieval, each with its first failed check."""
    originals = passages.groupBy("source_uri", F.sha2("content", 256)).agg(
        F.min("chunk_id").alias("chunk_id")
    )
    no_content = F.col("content").isNull() | (F.col("content") == "")
    row_error = F.coalesce(embedding_error(), F.when(no_content, "no_content"))
    flagged = (
        passages.select("chunk_id", "source_uri", row_error.alias("own_fault"))
        .join(
            documents.selectExpr("source_uri", "true AS listed"), "source_uri", "left"
        )
        .join(originals.selectExpr("chunk_id", "true AS original"), "chunk_id", "left")
    )
    return flagged.selectExpr(
        "chunk_id",
        "source_uri",
        """CASE WHEN own_fault IS NOT NULL THEN own_fault WHEN listed IS NULL THEN 'orphan'
            WHEN original IS NULL THEN 'repeat' END AS fault""",
    ).where("fault IS NOT NULL")


def fit_chunk_embedder(chunks: DataFrame) -> Embedder:
    """Fit the built-in IDF-weighted embedder for text search."""
    return fit_idf_embedder(chunks, "content", TEXT_SEARCH_DIMENSIONS)


def search_by_text(
    documents: DataFrame,
    requests: DataFrame,
    k: int = retrieval.PASSAGES_PER_QUESTION,
    fit_embedder: Callable[[DataFrame], Embedder] = fit_chunk_embedder,
) -> DataFrame:
    """Return the top ``k`` passages per question from raw text, without an external model.

    An embedder is fitted on the document chunks and applied to them and to the unchunked questions.
    Duplicate questions are embedded and searched only once.
    """
    chunks = checkpointed(chunk_documents(documents.select("source_uri", "body")))
    embedder = fit_embedder(chunks)
    valid_requests = requests.where("question != ''").withColumn(
        "query_id", F.sha2("question", 256)
    )
    questions = spread(
        checkpointed(valid_requests.select("query_id", "question").distinct())
    )
    queries = questions.select(
        "query_id", embedder(F.col("question")).alias("embedding")
    )
    passages = chunks.withColumnRenamed("chunk_id", "item_id")
    items = passages.select("item_id", embedder(F.col("content")).alias("embedding"))
    index = build_exact_search_index(checkpointed(items))
    matches = neighbours.exact_top_k(checkpointed(queries), index, k).join(
        passages, "item_id"
    )
    return lookup_join(
        valid_requests.select("request_id", "query_id"), matches, "query_id", "inner"
    ).select("request_id", "place", "source_uri", "chunk_no", "content", "distance")


def evaluate_search_results(expected: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the rank of each request's ``expected_source`` in the search ``results``.

    Adds ``found_sources`` (best first), ``hit_place`` (null for a miss) and ``reciprocal_rank``.
    """
    ranked_sources = F.sort_array(F.collect_list(F.struct("place", "source_uri")))[
        "source_uri"
    ]
    sources_per_request = results.groupBy("request_id").agg(
        ranked_sources.alias("sources")
    )
    return expected.join(sources_per_request, "request_id", "left").selectExpr(
        "request_id",
        "expected_source",
        "coalesce(sources, array()) AS found_sources",
        "int(nullif(array_position(sources, expected_source), 0)) AS hit_place",
        "coalesce(1D / hit_place, 0) AS reciprocal_rank",
    )
