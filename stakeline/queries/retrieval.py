"""Queries that build, validate and search the vector table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.functions.vectors import DIMENSIONS, is_valid_embedding
from stakeline.operators import indexing, retrieval
from stakeline.operators.cells import SEARCH_SETTLED, SETTLED, CellIndex
from stakeline.plans import vector_index
from stakeline.queries.dataset import AS_OF, table, create_working_copy
from stakeline.session import new_scratch_folder

DISTANCE_SQL = "round(greatest(1 - array_cosine_similarity(q.vector, p.vector), 0), 6)"


def valid_embeddings_sql(relation: str) -> str:
    """Return a subquery of rows with a valid embedding, cast to the fixed-size ``vector``."""
    return f"""(
    SELECT *, try_cast(embedding AS DOUBLE[64]) AS vector
    FROM {relation}
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
        AND len([x FOR x IN embedding IF x != 0]) > 0)"""


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk and embed the rule and FAQ files, and return the resulting vector table."""
    documents = table(spark, data_dir, "help_docs")
    vector_table = vector_index.build_index(
        documents, new_scratch_folder(spark), now=AS_OF
    )
    return vector_table.read().select("source_uri", "chunk_no", "content", "embedding")


def index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the vector table and return the action taken for each source document."""
    passages = create_working_copy(spark, data_dir, "docs_index")
    return vector_index.refresh_index(
        table(spark, data_dir, "help_docs"), passages.path, now=AS_OF
    )


INDEX_REFRESH_SQL = r"""
WITH cut AS (
    SELECT source_uri, updated_ts,
        [body[n + 1 : n + 800] FOR n IN range(0, coalesce(length(body), 0), 800)] AS pieces,
        [length(p) FOR p IN pieces IF regexp_matches(p, '[^ \t\r\n]')] AS lengths
    FROM help_docs
)
SELECT source_uri,
    CASE WHEN count(chunk_id) = 0 THEN 'add' WHEN count(updated_ts) = 0 THEN 'delete'
        WHEN bool_or(indexed_ts IS NULL OR indexed_ts < updated_ts) THEN 'replace'
        ELSE 'keep' END AS action,
    count(chunk_id) AS chunks_before,
    coalesce(if(action = 'keep', count(chunk_id), len(lengths)), 0) AS chunks_after,
    coalesce(if(action = 'keep', sum(length(content)), list_sum(lengths)), 0)::BIGINT AS chars_after
FROM cut FULL JOIN docs_index USING (source_uri)
GROUP BY source_uri, lengths
"""


def index_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid, orphaned or duplicate chunks that would break or degrade retrieval."""
    passages = table(spark, data_dir, "docs_index")
    documents = table(spark, data_dir, "help_docs")
    return indexing.find_invalid_chunks(passages, documents)


INDEX_HEALTH_SQL = """
SELECT chunk_id, source_uri,
    CASE WHEN embedding IS NULL THEN 'null_embedding'
        WHEN len(embedding) != 64 THEN 'wrong_length'
        WHEN len([x FOR x IN embedding IF isfinite(x)]) != 64 THEN 'not_finite'
        WHEN len([x FOR x IN embedding IF x != 0]) = 0 THEN 'zero_vector'
        WHEN content IS NULL OR content = '' THEN 'no_content'
        WHEN source_uri NOT IN (SELECT source_uri FROM help_docs) THEN 'orphan'
        WHEN chunk_id > min(chunk_id) OVER (PARTITION BY source_uri, content) THEN 'repeat'
    END AS fault
FROM docs_index
QUALIFY fault IS NOT NULL
"""


def _get_latest_search_params(
    spark: SparkSession, data_dir: str
) -> tuple[list[float], int]:
    """Return the latest valid question embedding and k, the number of passages to retrieve.

    If no question has a valid embedding, return a placeholder vector and k = 0.
    """
    requests = table(spark, data_dir, "ask_requests").where(is_valid_embedding())
    latest_request = (
        requests.orderBy(F.desc("asked_ts"), F.desc("request_id"))
        .select("embedding")
        .first()
    )
    if latest_request is None:
        return [1.0] * DIMENSIONS, 0
    return latest_request.embedding, retrieval.PASSAGES_PER_QUESTION


def vector_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five passages nearest to the latest question with a valid embedding."""
    return retrieval.top_k(
        table(spark, data_dir, "docs_index"),
        *_get_latest_search_params(spark, data_dir),
    )


VECTOR_TOPK_SQL = f"""
WITH q AS (FROM {valid_embeddings_sql("ask_requests")} ORDER BY asked_ts DESC, request_id DESC LIMIT 1)
SELECT row_number() OVER (ORDER BY distance, chunk_id)::INT AS place, nearest.*
FROM q, LATERAL (
    SELECT chunk_id, source_uri, content, {DISTANCE_SQL} AS distance
    FROM {valid_embeddings_sql("docs_index")} p
    ORDER BY distance, chunk_id
    LIMIT 5) nearest
"""


def vector_topk_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five passages per question using exact nearest neighbor search."""
    requests = table(spark, data_dir, "ask_requests")
    return retrieval.top_k_batch(requests, table(spark, data_dir, "docs_index")).drop(
        "content"
    )


VECTOR_TOPK_BATCH_SQL = f"""
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY distance, chunk_id)::INT AS place, nearest.*
FROM {valid_embeddings_sql("ask_requests")} q, LATERAL (
    SELECT chunk_id, source_uri, {DISTANCE_SQL} AS distance
    FROM {valid_embeddings_sql("docs_index")} p
    ORDER BY distance, chunk_id
    LIMIT 5) nearest
"""


def _load_or_build_index(
    spark: SparkSession,
    data_dir: str,
    index_path: str | None,
    tolerance: float = SEARCH_SETTLED,
) -> CellIndex:
    """Load or build the cell index at ``index_path``, which defaults to a new scratch directory."""
    passages = table(spark, data_dir, "docs_index")
    return vector_index.open_cell_index(
        passages, index_path or new_scratch_folder(spark), settled=tolerance
    )


def ann_index_build(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Build the ANN index and return each chunk's cell and distance to the cell centroid."""
    assignments = _load_or_build_index(spark, data_dir, index_path, SETTLED).members
    return assignments.selectExpr("item_id AS chunk_id", "cell", "distance")


def ann_topk_batch(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Return the approximate top five passages per question, probing a few index cells."""
    requests = table(spark, data_dir, "ask_requests")
    return retrieval.approximate_top_k_batch(
        requests, _load_or_build_index(spark, data_dir, index_path)
    )


def ann_topk(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Return the latest question's approximate top five passages, probing a few index cells."""
    cell_index = _load_or_build_index(spark, data_dir, index_path)
    neighbors = retrieval.approximate_top_k(
        cell_index, *_get_latest_search_params(spark, data_dir)
    )
    passages = retrieval.with_texts(neighbors, table(spark, data_dir, "docs_index"))
    return passages.select(
        "place", "chunk_id", "source_uri", "content", "distance"
    ).orderBy("place")


def ann_recall_curve(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Compute recall by number of cells probed, for tuning approximate search."""
    requests = table(spark, data_dir, "ask_requests")
    return retrieval.recall_curve(
        requests, _load_or_build_index(spark, data_dir, index_path)
    )


def source_retrieval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retrieval statistics per document, including documents that are never retrieved."""
    documents = table(spark, data_dir, "help_docs")
    return retrieval.summarize_source_usage(
        vector_topk_batch(spark, data_dir), documents
    )


SOURCE_RETRIEVAL_COUNTS_SQL = f"""
SELECT source_uri, count(DISTINCT request_id) AS requests,
    count(*) FILTER (place = 1) AS first_places, min(distance) AS best_distance
FROM help_docs LEFT JOIN ({VECTOR_TOPK_BATCH_SQL}) USING (source_uri)
GROUP BY ALL
"""


def learn_text_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a surrogate for the hosted embedding model and embed every passage with it."""
    passages = table(spark, data_dir, "docs_index")
    return vector_index.learn_embedder(passages, new_scratch_folder(spark)).predictions


def search_documents_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five passages per question using only the raw text."""
    documents = table(spark, data_dir, "help_docs")
    return indexing.search_by_text(documents, table(spark, data_dir, "ask_requests"))


def score_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text search rank of the hosted model's top document for each question."""
    table_names = "help_docs", "docs_index", "ask_requests"
    return vector_index.score_text_search(
        *(table(spark, data_dir, name) for name in table_names)
    )
