"""NumPy and Arrow helpers for ragged arrays: many short segments stored in one flat array.

``offsets`` always has one more entry than there are segments, and segment ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Processing a slice uses about 25 times its size in memory. Large slices are only worthwhile when
# each one is matched against a large vocabulary, or its counts are shuffled.
SLICE_BYTES = 4 << 20
SMALL_SLICE_BYTES = 1 << 20
# Assumed per-row overhead, which keeps slices bounded even when the texts are empty.
_ROW_BYTES = 256


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts. ``places`` holds indices into ``distinct``."""

    distinct: pa.Array
    places: np.ndarray
    offsets: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with about ``size`` bytes, or list items, in ``column``."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        row_sizes = length_fn(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, stop in pairwise(
            run_offsets(lengths_to_offsets(row_sizes)[:-1] // size)
        ):
            yield batch.slice(start, stop - start)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null text has no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = pc.dictionary_encode(flat.filter(is_word))
    offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(values, value_set=value_set.cast(values.type))
        .fill_null(-1)
        .to_numpy()
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def select_segments(
    offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value positions and new offsets for gathering the segments at ``indices``."""
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    new_offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - new_offsets[:-1], lengths)
    positions += np.arange(len(positions))
    return positions, new_offsets


def matrix_to_ragged(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a matrix into values and offsets, with one segment per row."""
    return matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric Arrow lists into values and offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment as raw bytes, which Spark transfers much faster than an array."""
    offsets_buf = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buf = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buf, data_buf]
    )


def from_binary(packed: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``to_binary`` output, or the UTF-8 bytes of strings, into values and offsets."""
    packed = packed.cast(pa.binary())
    _, offsets_buf, data_buf = packed.buffers()
    offsets = np.frombuffer(
        offsets_buf, np.int32, len(packed) + 1, 4 * packed.offset
    ).astype(np.int64)
    values = np.frombuffer((data_buf or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
