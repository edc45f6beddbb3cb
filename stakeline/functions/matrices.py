"""NumPy routines that tasks run on Arrow batches of vectors, as SQL lacks matrix multiplication."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with task closures so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Quantization scale. Unit vectors scaled by this and rounded have dot products that are exact in
# double precision, so results do not depend on batching or summation order.
GRID = 2.0**26

_BLOCK_ENTRIES = 1 << 17
_MIN_BLOCK_ROWS = 64
_WORDS_PER_BLOCK = 1 << 14
_TEXTS_PER_BLOCK = 512


class Queries(NamedTuple):
    """Deduplicated query vectors: query ``ids[i]`` maps to the unit vector ``units[rows[i]]``."""

    ids: pa.Array
    rows: np.ndarray
    units: np.ndarray

    def take(self, indices: np.ndarray) -> "Queries":
        """Select the queries at ``indices``, keeping only the vectors they reference."""
        unique_rows, inverse = np.unique(self.rows[indices], return_inverse=True)
        return Queries(self.ids.take(indices), inverse, self.units[unique_rows])


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, avoiding overflow and underflow. No row may be all zeros."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def to_normalised_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalise_rows(to_matrix(vectors))


def row_blocks(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Yield row slices that limit the memory used by a matrix product with ``num_cols`` columns."""
    block_size = max(_BLOCK_ENTRIES // num_cols, _MIN_BLOCK_ROWS)
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )


def to_micro_distances(similarities: np.ndarray) -> np.ndarray:
    """Convert cosine similarities in place to non-negative distances in whole units of 1e-6."""
    np.subtract(1, similarities, out=similarities)
    similarities *= 1e6
    return np.abs(np.rint(similarities, out=similarities), out=similarities)


def deduplicate_queries(table: pa.Table) -> Queries:
    """Deduplicate the vectors in a ``query_id``, ``embedding`` table so each is searched once."""
    unit_vectors = to_normalised_matrix(table["embedding"])
    row_bytes = unit_vectors.view(
        f"V{unit_vectors.shape[1] * unit_vectors.itemsize}"
    ).ravel()
    _, first_indices, inverse = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return Queries(
        table["query_id"].combine_chunks(), inverse, unit_vectors[first_indices]
    )


def nearest(queries: Queries, items: pa.Table | pa.RecordBatch, k: int) -> pa.Table:
    """Find each query's ``k`` nearest neighbours, breaking ties by the smaller ``item_id``.

    ``items`` must have ``item_id`` and ``embedding`` columns.
    """
    items = items.sort_by("item_id")
    item_vectors = to_normalised_matrix(items["embedding"])
    num_items = len(items)
    item_vectors_f32 = item_vectors.astype(np.float32)
    k = min(k, num_items)

    top_keys = np.empty((len(queries.units), k))
    for block in row_blocks(len(top_keys), num_items):
        query_vectors = queries.units[block]
        candidates = _prefilter_candidates(
            query_vectors.astype(np.float32), item_vectors_f32, k
        )
        # Encode distance and item index in one exact sort key so top-k selection also breaks ties.
        sort_keys = (
            to_micro_distances(query_vectors @ item_vectors[candidates].T) * num_items
            + candidates
        )
        top_keys[block] = np.partition(sort_keys, k - 1)[:, :k]

    micro_distances, item_indices = np.divmod(
        top_keys.astype(np.int64)[queries.rows].ravel(), num_items
    )
    return pa.table(
        {
            "query_id": queries.ids.take(np.repeat(np.arange(len(queries.ids)), k)),
            "item_id": items["item_id"].take(item_indices),
            "distance": micro_distances / 1e6,
        }
    )


def _prefilter_candidates(
    query_vectors: np.ndarray, item_vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of items that could be in any query's top ``k``, using a low-precision pass.

    The maximum similarities of any ``k`` item segments give a lower bound for the true top ``k``.
    This threshold is relaxed to allow for worst-case floating-point error and distance rounding.
    """
    similarities = query_vectors @ item_vectors.T
    segment_starts = np.arange(
        0, len(item_vectors), max(len(item_vectors) // (4 * k), 1)
    )
    segment_maxima = np.maximum.reduceat(similarities, segment_starts, axis=1)
    tolerance = (item_vectors.shape[1] + 4) * np.finfo(item_vectors.dtype).eps + 2e-6
    thresholds = np.partition(segment_maxima, -k)[:, [-k]] - tolerance
    return np.flatnonzero((similarities >= thresholds).any(axis=0))


def merge_top_k(matches: list[pa.Table], k: int) -> pa.Table:
    """Merge ``nearest`` results into the top ``k`` per query. ``query_id`` must be numeric."""
    sort_keys = [(name, "ascending") for name in ("query_id", "distance", "item_id")]
    ranked = pa.concat_tables(matches).combine_chunks().sort_by(sort_keys)
    query_ids = ranked["query_id"].to_numpy()
    return ranked.filter(
        np.arange(len(query_ids)) - query_ids.searchsorted(query_ids) < k
    )


def packed(table: pa.Table) -> bytes:
    """Serialize a table to Arrow IPC bytes, which Spark transfers much faster than its rows."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_py()).read_next_batch()


def centroid_ranks(
    points: np.ndarray, centroids: np.ndarray, target_indices: np.ndarray
) -> np.ndarray:
    """For each point, count the centroids that are at least as close as its target centroid."""
    ranks = np.empty(len(points), np.int32)
    for block in row_blocks(len(points), len(centroids)):
        similarities = points[block] @ centroids.T
        ranks[block] = (
            similarities
            >= np.take_along_axis(similarities, target_indices[block, None], 1)
        ).sum(axis=1)
    return ranks


def select_probe_cells(
    similarities: np.ndarray, cell_sizes: np.ndarray, num_probes: int, k: int
) -> np.ndarray:
    """Return a mask of each query's ``num_probes`` nearest cells, extended to cover ``k`` items."""
    order = np.argsort(-similarities, axis=1)
    items_before = cell_sizes[order].cumsum(axis=1) - cell_sizes[order]
    mask = np.empty(similarities.shape, bool)
    np.put_along_axis(
        mask, order, (np.arange(len(cell_sizes)) < num_probes) | (items_before < k), 1
    )
    return mask


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each point, return the index of the centroid with the largest dot product."""
    blocks = row_blocks(len(points), len(centroids))
    return np.concatenate(
        [(points[block] @ centroids.T).argmax(axis=1) for block in blocks]
    )


def mask_to_indices(mask: np.ndarray) -> pa.ListArray:
    """Return the column indices of the true entries in each row of a boolean mask."""
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, mask.nonzero()[1].astype(np.int32))


def indices_to_mask(index_lists: pa.ListArray, columns: slice) -> np.ndarray:
    """Build a boolean mask for a range of columns; the inverse of ``mask_to_indices``."""
    mask = np.zeros((len(index_lists), columns.stop - columns.start), bool)
    row_indices = np.repeat(
        np.arange(len(index_lists)), pc.list_value_length(index_lists).to_numpy()
    )
    col_indices = pc.list_flatten(index_lists).to_numpy()
    in_range = (col_indices >= columns.start) & (col_indices < columns.stop)
    mask[row_indices[in_range], col_indices[in_range] - columns.start] = True
    return mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed


def random_signs(seeds: np.ndarray, dimensions: int) -> np.ndarray:
    """Generate a deterministic pseudorandom vector of +1 and -1 values for each seed."""
    hashes = splitmix64(seeds[:, None] + np.arange(-(-dimensions // 64)))
    return np.unpackbits(hashes.view(np.uint8), axis=1, count=dimensions) * 2.0 - 1


def iter_term_matrices(
    term_id_lists: pa.ListArray,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Build binary document-term matrices from lists of term ids, in small blocks of rows.

    Yields the row slice, vocabulary and 0/1 term presence matrix of each block.
    """
    lengths = pc.list_value_length(term_id_lists).to_numpy()
    term_ids = pc.list_flatten(term_id_lists).to_numpy()
    offsets = np.concatenate([[0], lengths.cumsum()])
    start = 0
    while start < len(lengths):
        term_limit_end = np.searchsorted(offsets, offsets[start] + _WORDS_PER_BLOCK)
        end = min(term_limit_end, start + _TEXTS_PER_BLOCK, len(lengths))
        vocabulary, col_indices = np.unique(
            term_ids[offsets[start] : offsets[end]], return_inverse=True
        )
        term_matrix = np.zeros((end - start, len(vocabulary)))
        term_matrix[
            np.repeat(np.arange(end - start), lengths[start:end]), col_indices
        ] = 1
        yield slice(start, end), vocabulary, term_matrix
        start = end
