"""Retrieve passages for questions by vector search. Rows without a valid embedding are skipped."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.functions import matrices
from stakeline.functions.vectors import DIMENSIONS, cosine_distance, is_valid_embedding
from stakeline.operators import neighbours
from stakeline.operators.cells import CellIndex, build_exact_search_index
from stakeline.operators.relational import prefilter_by_keys, top_rows
from stakeline.session import checkpointed

PASSAGES_PER_QUESTION = 5

_MATCH_COLUMN_MAPPING = {"query_id": "request_id", "item_id": "chunk_id"}


def top_k(
    passages: DataFrame, query: Sequence[float], k: int = PASSAGES_PER_QUESTION
) -> DataFrame:
    """Return the ``k`` passages nearest to a query vector, in a single scan without a shuffle."""
    scored = passages.where(is_valid_embedding(dimensions=len(query))).select(
        "chunk_id",
        "source_uri",
        "content",
        cosine_distance("embedding", query).alias("distance"),
    )
    return _rank_nearest(scored, k)


def top_k_batch(
    requests: DataFrame,
    passages: DataFrame,
    k: int = PASSAGES_PER_QUESTION,
    index: CellIndex | None = None,
) -> DataFrame:
    """Return the exact ``k`` nearest passages per request. Text is joined in after the search.

    Args:
        index: prebuilt cell index over ``passages``. If omitted, one is built for this search.
    """
    index = index or build_exact_search_index(to_index_items(passages))
    matches = neighbours.exact_top_k(_to_queries(requests, index.dimensions), index, k)
    return with_texts(
        matches.withColumnsRenamed(_MATCH_COLUMN_MAPPING), passages
    ).select("request_id", "place", "chunk_id", "source_uri", "content", "distance")


def with_texts(matches: DataFrame, passages: DataFrame) -> DataFrame:
    """Add ``source_uri`` and ``content`` to each match by joining on ``chunk_id``."""
    matches = checkpointed(matches)
    texts = prefilter_by_keys(
        passages.select("chunk_id", "source_uri", "content"), matches, ["chunk_id"]
    )
    return matches.join(texts, "chunk_id")


def to_index_items(passages: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Convert passages with a valid embedding to cell index items."""
    valid_passages = passages.where(is_valid_embedding(dimensions=dimensions))
    return valid_passages.selectExpr("chunk_id AS item_id", "embedding")


def approximate_top_k(
    index: CellIndex,
    query: Sequence[float],
    k: int = PASSAGES_PER_QUESTION,
    cells: int | None = None,
) -> DataFrame:
    """Return a vector's ``k`` nearest passages, reading only candidate cells from a stored index.

    The nearest cells are probed first. The search then expands to every cell that, given its
    radius, could contain a closer item, so no true neighbour is missed.

    Args:
        cells: number of cells to probe initially; defaults to the square root of the cell count.
            ``recall_curve`` reports the recall for each value.
    """
    distance = cosine_distance("embedding", query).alias("distance")
    members = index.members
    if len(index.sizes):
        cosines = matrices.normalise_rows(np.array([query], float)) @ index.centres.T
        num_probe_cells = cells or math.ceil(math.sqrt(len(index.sizes)))
        cell_mask = matrices.select_probe_cells(
            cosines, index.sizes, num_probe_cells, k
        )
        if (
            initial_matches := _get_cell_members(index, cell_mask)
            .select(distance)
            .orderBy("distance")
            .take(k)
        ):
            cell_mask |= neighbours.candidate_cell_mask(
                index, cosines, initial_matches[-1].distance
            )
        members = _get_cell_members(index, cell_mask)
    return _rank_nearest(
        members.select(F.col("item_id").alias("chunk_id"), distance), k
    )


def approximate_top_k_batch(
    requests: DataFrame,
    index: CellIndex,
    k: int = PASSAGES_PER_QUESTION,
    cells: int | None = None,
) -> DataFrame:
    """Return the approximate ``k`` nearest passages per request.

    Probes the nearest ``cells`` cells, then expands to any other candidate cells.
    """
    matches = neighbours.approximate_top_k(
        _to_queries(requests, index.dimensions), index, k, cells
    )
    return matches.withColumnsRenamed(_MATCH_COLUMN_MAPPING).select(
        "request_id", "place", "chunk_id", "distance"
    )


def recall_curve(
    requests: DataFrame, index: CellIndex, k: int = PASSAGES_PER_QUESTION
) -> DataFrame:
    """Compute recall of the requests' true nearest passages by the number of cells probed."""
    return neighbours.recall_curve(_to_queries(requests, index.dimensions), index, k)


def summarize_source_usage(matches: DataFrame, documents: DataFrame) -> DataFrame:
    """Aggregate ``top_k_batch`` matches by source document, including those never retrieved."""
    usage = matches.groupBy("source_uri").agg(
        F.count_distinct("request_id").alias("requests"),
        F.count_if(F.col("place") == 1).alias("first_places"),
        F.min("distance").alias("best_distance"),
    )
    all_documents = documents.select("source_uri").join(usage, "source_uri", "left")
    return all_documents.fillna(0, ["requests", "first_places"])


def _get_cell_members(index: CellIndex, cell_mask: np.ndarray) -> DataFrame:
    return index.members.where(F.col("cell").isin(np.flatnonzero(cell_mask).tolist()))


def _rank_nearest(scored: DataFrame, k: int) -> DataFrame:
    return top_rows(scored, ["distance", "chunk_id"], k).select(
        "place", *scored.columns
    )


def _to_queries(requests: DataFrame, dimensions: int) -> DataFrame:
    valid_requests = requests.where(is_valid_embedding(dimensions=dimensions))
    return valid_requests.selectExpr("request_id AS query_id", "embedding")
