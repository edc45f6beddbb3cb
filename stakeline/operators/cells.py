"""Cluster vectors into cells with spherical k-means, so a search can prune most of them.

A table of n vectors gets about sqrt(n) cells. Only the centroids are collected to the driver: for
ten billion 64-dimensional vectors they take 51 MB.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.functions import matrices
from stakeline.functions.matrices import GRID
from stakeline.operators.matrix_sums import sum_matrix
from stakeline.session import checkpointed

SETTLED = 0.95
# Approximate clustering is enough to speed up a search, so use a lower convergence threshold.
SEARCH_SETTLED = 0.85
# Routing a query to a cell costs as much as a few thousand comparisons, so an exact search, which
# may probe many cells, gains nothing from smaller cells.
SEARCH_CELL_ROWS = 5000

# A vector counts as converged unless another centroid is closer than its own by more than this.
_TOLERANCE = 5e-7


@dataclass(frozen=True)
class CellIndex:
    """An index of vectors clustered into cells.

    Attributes:
        centres: row ``c`` is the unit-length centroid (mean direction) of cell ``c``.
        sizes: the number of members of each cell.
        spreads: each cell's radius, an upper bound on its members' distance from the centroid.
        members: ``item_id``, ``embedding``, ``cell`` and the ``distance`` to the cell's centroid.
    """

    centres: np.ndarray
    sizes: np.ndarray
    spreads: np.ndarray
    members: DataFrame

    @property
    def dimensions(self) -> int:
        return self.centres.shape[1]


def build_cells(
    items: DataFrame,
    settled: float = SETTLED,
    cell_rows: int = 1,
    keep: Callable[[DataFrame], DataFrame] = checkpointed,
    max_passes: int = 100,
    max_centre_bytes: int = 256 << 20,
) -> CellIndex:
    """Run k-means until the fraction ``settled`` of vectors is assigned to the nearest centroid.

    Each iteration is one pass over ``items`` (``item_id`` and a valid ``embedding``). All sums use
    integers, so the result is deterministic regardless of partitioning.

    Args:
        cell_rows: use fewer cells if they would average fewer vectors than this.
        keep: persists the fitted cell assignments and returns the persisted DataFrame.
        max_passes: raise an error if k-means has not converged after this many iterations.
        max_centre_bytes: raise an error if the centroids, which are broadcast, would exceed this.
    """
    count, dimensions = items.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 0)"
    ).first()
    num_cells = min(math.ceil(math.sqrt(count)), math.ceil(count / cell_rows))
    if num_cells * dimensions * 8 > max_centre_bytes:
        raise ValueError(
            f"{num_cells} centres are too many to broadcast; raise cell_rows"
        )
    if num_cells <= 1 and count != 1:
        return build_single_cell_index(items, count, dimensions)

    vectors = items.select("embedding")
    centroids = _init_centroids(vectors, count, num_cells)
    stats = _compute_cell_stats(vectors, count, centroids, centroids)
    for _ in range(max_passes):
        sums, sizes = stats[:, :-2], stats[:, -2]
        means = matrices.normalise_rows(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
        new_centroids = np.rint(means * GRID)
        stats = _compute_cell_stats(vectors, count, centroids, new_centroids)
        if count - stats[:, -1].sum() >= settled * count:
            members = keep(_assign_cells(items, centroids, means))
            max_distances = members.groupBy("cell").agg(F.max("distance")).toArrow()
            radii = np.bincount(
                max_distances[0].to_numpy(), max_distances[1].to_numpy(), len(sizes)
            )
            return CellIndex(means, sizes, radii, members)
        centroids = new_centroids
    raise RuntimeError(f"The cells did not settle in {max_passes} passes")


def build_single_cell_index(items: DataFrame, count: int, dimensions: int) -> CellIndex:
    """Assign all ``count`` items, if any, to one cell covering all directions, without fitting."""
    num_cells = min(count, 1)
    members = items.selectExpr("*", "0 AS cell", "double(NULL) AS distance")
    return CellIndex(
        np.eye(num_cells, dimensions),
        np.full(num_cells, count),
        np.full(num_cells, 2),
        members,
    )


def build_exact_search_index(items: DataFrame) -> CellIndex:
    """Build an index tuned for fast construction and exact search."""
    return build_cells(items, SEARCH_SETTLED, SEARCH_CELL_ROWS)


def _init_centroids(vectors: DataFrame, count: int, cells: int) -> np.ndarray:
    """Select the distinct directions with the smallest hashes as initial centroids.

    Tasks emit only the lowest fraction of the hash range. The fraction is increased if duplicates
    leave too few candidates.
    """

    def sample_by_hash(
        max_hash: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.rint(matrices.to_normalised_matrix(batch["embedding"]) * GRID)
            position_encoded = points.astype(np.int64) + (
                np.arange(points.shape[1]) << 32
            )
            hashes = matrices.splitmix64(position_encoded).sum(axis=1).view(np.int64)
            mask = hashes <= max_hash
            yield pa.record_batch(
                {"hash": hashes[mask], "seed": matrices.to_vectors(points[mask])}
            )

    fraction = (2 * cells + 1000) / count
    while True:
        sampler = partial(sample_by_hash, int(min(fraction, 1) * 2**64) - 2**63 - 1)
        candidates = vectors.mapInArrow(sampler, "hash long, seed array<double>")
        seeds = (
            candidates.dropDuplicates(["hash"]).orderBy("hash").limit(cells).toArrow()
        )
        if len(seeds) == cells or fraction >= 1:
            return matrices.to_matrix(seeds["seed"])
        fraction *= 16


def _compute_cell_stats(
    vectors: DataFrame, count: int, prev_centroids: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Assign each of ``count`` vectors to its nearest centroid and aggregate by cell.

    Returns one row per cell: the vector sum, the vector count, and the number of vectors whose
    assignment improved on the one under ``prev_centroids``.
    """
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(
        (prev_centroids, centroids)
    )
    # The largest fixed-point scale at which the sum of all vectors still fits in 64 bits.
    sum_scale = 2.0 ** (62 - count.bit_length())

    def add_batch(stats: np.ndarray, batch: pa.RecordBatch) -> None:
        old, new = centroids_bc.value
        unit_vectors = matrices.to_normalised_matrix(batch["embedding"])
        points = np.rint(unit_vectors * GRID)
        sum_terms = np.rint(unit_vectors * sum_scale)
        old_cells = matrices.nearest_centroid(points, old)
        new_cells = matrices.nearest_centroid(points, new)
        gain = (points * (new[new_cells] - new[old_cells])).sum(axis=1) / GRID**2
        increments = np.column_stack(
            [sum_terms, np.ones(len(points)), gain > _TOLERANCE]
        )
        np.add.at(stats, new_cells, increments.astype(np.int64))

    try:
        return sum_matrix(
            vectors, add_batch, (len(centroids), centroids.shape[1] + 2), np.int64
        )
    finally:
        centroids_bc.destroy()


def _assign_cells(
    items: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Assign each vector to its nearest centroid's cell and add its distance to the cell mean."""
    centroids_bc = items.sparkSession.sparkContext.broadcast((centroids, means))

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_centroids, cell_means = centroids_bc.value
        for batch in batches:
            unit_vectors = matrices.to_normalised_matrix(batch["embedding"])
            cells = matrices.nearest_centroid(
                np.rint(unit_vectors * GRID), cell_centroids
            )
            distances = (
                matrices.to_micro_distances(
                    (unit_vectors * cell_means[cells]).sum(axis=1)
                )
                / 1e6
            )
            assigned = batch.append_column("cell", pa.array(cells, pa.int32()))
            yield assigned.append_column("distance", pa.array(distances))

    return items.mapInArrow(
        assign_batches, f"{items.schema.toDDL()}, cell int, distance double"
    )
