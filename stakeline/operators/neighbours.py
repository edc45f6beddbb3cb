"""Batch nearest-neighbour search by cosine distance over a cell index.

``queries`` must have a unique ``query_id`` and a valid ``embedding``. Results have ``query_id``,
``item_id``, ``distance`` (exact, rounded to six decimals) and the rank in ``place``; ties are
broken by ascending ``item_id``. This module selects the candidate vectors, and ``block_search``
computes the distances.

A search first probes each query's nearest cells for initial matches. It then expands, per query, to
the cells that could contain a closer item: by the triangle inequality, the angle from a query to
any cell member is at least its angle to the centroid minus the cell's radius. If most items would
remain candidates anyway, exact search falls back to brute force and avoids sorting them by cell.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.functions import matrices
from stakeline.operators.block_search import (
    TILE_ROWS,
    top_k_matches,
    search_cells,
    with_cells,
)
from stakeline.operators.cells import CellIndex, build_single_cell_index
from stakeline.session import checkpointed

_MAX_COSINE_DISTANCE = 2.0
_ROUNDING_TOLERANCE = 2e-6
# Number of queries sampled to estimate pruning. Affects the exact search strategy, not its results.
_PROBES = 64
_MAX_CANDIDATE_FRACTION = 0.5


def exact_top_k(
    queries: DataFrame,
    index: CellIndex,
    k: int,
    max_distance: float = _MAX_COSINE_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the exact ``k`` nearest items within ``max_distance`` for each query."""
    if _is_pruning_ineffective(queries, index, k, max_distance):
        items = index.members.select("item_id", "embedding")
        index = build_single_cell_index(items, index.sizes.sum(), index.dimensions)
    matches = _search(queries, index, k, 1, 1.0, max_distance, tile_rows)
    return matches.where(F.col("distance") <= max_distance)


def approximate_top_k(
    queries: DataFrame,
    index: CellIndex,
    k: int,
    cells: int | None = None,
    radius_factor: float = 0.35,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest items, scanning fewer cells than exact search.

    Args:
        cells: number of cells to probe initially; defaults to the square root of the cell count.
            ``recall_curve`` reports the recall for each value.
        radius_factor: fraction of each cell's radius used when expanding the search. In high
            dimensions, few members lie directly towards the query. 1 makes the search exact.
    """
    cells = cells or math.ceil(math.sqrt(len(index.sizes)))
    return _search(
        queries, index, k, cells, radius_factor, _MAX_COSINE_DISTANCE, tile_rows
    )


def recall_curve(queries: DataFrame, index: CellIndex, k: int) -> DataFrame:
    """Compute the fraction of all true neighbours found in each query's nearest ``cells`` cells.

    Returns one row for each cell count at which ``recall`` increases.
    """
    item_cells = index.members.select("item_id", "cell")
    matches = (
        exact_top_k(queries, index, k)
        .join(item_cells, "item_id")
        .join(queries, "query_id")
    )
    centroids = queries.sparkSession.sparkContext.broadcast(index.centres)

    def compute_cell_ranks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = matrices.to_normalised_matrix(batch["embedding"])
            cell_ids = batch["cell"].to_numpy()
            yield pa.record_batch(
                {
                    "cells": matrices.centroid_ranks(
                        unit_vectors, centroids.value, cell_ids
                    )
                }
            )

    cell_ranks = matches.select("embedding", "cell").mapInArrow(
        compute_cell_ranks, "cells int"
    )
    # The unpartitioned windows process at most one row per cell.
    running_count = "sum(count) OVER (ORDER BY cells)"
    return (
        cell_ranks.groupBy("cells")
        .count()
        .selectExpr(
            "cells",
            f"{running_count} AS neighbours",
            f"{running_count} / sum(count) OVER () AS recall",
        )
    )


def candidate_cell_mask(
    index: CellIndex, cosines: np.ndarray, distance: float
) -> np.ndarray:
    """Return a mask of cells that may hold an item within ``distance``, given centroid cosines."""
    radii = np.arccos((1 - index.spreads - _ROUNDING_TOLERANCE).clip(-1))
    return np.arccos(cosines.clip(-1, 1)) - radii <= math.acos(
        max(1 - distance - _ROUNDING_TOLERANCE, -1)
    )


def _is_pruning_ineffective(
    queries: DataFrame, index: CellIndex, k: int, max_distance: float
) -> bool:
    """Estimate whether most items remain after pruning. False for batches too small to sample."""
    if len(index.sizes) <= 1:
        return False
    sample_rows = (
        queries.orderBy(F.xxhash64("query_id")).select("embedding").take(_PROBES)
    )
    if len(sample_rows) < _PROBES:
        return False
    unit_vectors = matrices.normalise_rows(
        np.array([row.embedding for row in sample_rows], float)
    )
    sample_queries = matrices.Queries(
        pa.array(range(_PROBES)), np.arange(_PROBES), unit_vectors
    )
    cosines = unit_vectors @ index.centres.T

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from matrices.nearest(sample_queries, batch, k).to_batches()

    probe_cells = np.flatnonzero(
        matrices.select_probe_cells(cosines, index.sizes, 1, k).any(axis=0)
    )
    members = index.members.where(F.col("cell").isin(probe_cells.tolist()))
    initial_matches = members.selectExpr("0 AS item_id", "embedding").mapInArrow(
        search_partition, "query_id long, item_id int, distance double"
    )
    bounds = (
        top_k_matches(initial_matches, k)
        .groupBy("query_id")
        .agg(F.max("distance"))
        .collect()
    )
    candidate_count = sum(
        candidate_cell_mask(index, cosines[query_id], min(bound, max_distance))
        @ index.sizes
        for query_id, bound in bounds
    )
    return candidate_count > _MAX_CANDIDATE_FRACTION * _PROBES * index.sizes.sum()


def _search(
    queries: DataFrame,
    index: CellIndex,
    k: int,
    num_probe_cells: int,
    radius_factor: float,
    max_distance: float,
    tile_rows: int,
) -> DataFrame:
    sizes = index.sizes
    queries = queries.select("query_id", "embedding", F.lit(math.inf).alias("bound"))
    if num_probe_cells >= len(sizes):
        # The initial probe covers every cell, so no expansion is needed.
        routed = queries.withColumn(
            "cells", F.sequence(F.lit(0), F.lit(num_probe_cells))
        )
        return search_cells(routed, index, k, tile_rows)

    def select_initial_cells(cosines: np.ndarray, *_) -> np.ndarray:
        return matrices.select_probe_cells(cosines, sizes, num_probe_cells, k)

    routed = checkpointed(with_cells(queries, index.centres, select_initial_cells))
    initial_matches = checkpointed(search_cells(routed, index, k, tile_rows))
    bound = F.least(F.max("distance"), F.lit(max_distance)) + _ROUNDING_TOLERANCE
    search_bounds = initial_matches.groupBy("query_id").agg(
        bound.alias("bound"), F.acos(F.greatest(1 - bound, F.lit(-1.0))).alias("reach")
    )
    visited = routed.selectExpr("query_id", "embedding", "cells AS visited")
    radii = radius_factor * np.arccos(
        (1 - index.spreads - _ROUNDING_TOLERANCE).clip(-1)
    )

    def select_extra_cells(
        cosines: np.ndarray, batch: pa.RecordBatch, cells: slice
    ) -> np.ndarray:
        mask = (
            np.arccos(cosines.clip(-1, 1)) - radii[cells]
            <= batch["reach"].to_numpy()[:, None]
        )
        return mask & ~matrices.indices_to_mask(batch["visited"], cells)

    # Store each query's search radius rather than its candidate cells, which could be every cell.
    bounded_queries = checkpointed(visited.join(search_bounds, "query_id"))
    extra_matches = search_cells(
        bounded_queries, index, k, tile_rows, select_extra_cells
    )
    return top_k_matches(initial_matches.unionByName(extra_matches).drop("place"), k)
