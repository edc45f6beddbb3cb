"""Build word shingle sets and cluster a bounded number of them by Jaccard similarity."""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stakeline.llm import arrays, hyperminhash


class SketchedSets(NamedTuple):
    """Sets of shingle hashes, each with a row of HyperMinHash registers and of LSH band keys."""

    shingles: np.ndarray
    offsets: np.ndarray
    registers: np.ndarray
    bands: np.ndarray


def sketch_texts(texts: pa.Array, shingle_words: int, band_width: int) -> SketchedSets:
    """Compute each text's distinct shingles, as sorted 64-bit hashes, and their sketch.

    A text with fewer than ``shingle_words`` words uses its whole word sequence as its only shingle.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    word_hashes = arrays.hash_strings(words.distinct)[words.places]
    # Pad each text so that its shingles do not cross into the next one.
    pad_length = shingle_words - 1
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], pad_length), 0)
    window_hashes = padded
    for step in range(1, shingle_words):
        window_hashes = window_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
        window_hashes = (window_hashes ^ window_hashes >> 32) + padded[step:]
    window_hashes = arrays.splitmix64(window_hashes)

    sets = []
    for text_idx, (word_start, word_stop) in enumerate(
        pairwise(words.offsets.tolist())
    ):
        start = word_start + text_idx * pad_length
        length = max(word_stop - word_start - pad_length, word_stop > word_start)
        sets.append(arrays.value_counts(window_hashes[start : start + length])[0])
    shingles = np.concatenate(sets)
    offsets = arrays.lengths_to_offsets(np.fromiter(map(len, sets), int))
    registers = hyperminhash.sketch(shingles, offsets)
    return SketchedSets(
        shingles, offsets, registers, hyperminhash.band_keys(registers, band_width)
    )


def meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Return whether Jaccard similarity meets ``threshold``. Accepts scalars, arrays or columns."""
    return threshold.denominator * overlap >= threshold.numerator * (
        size + other_size - overlap
    )


def cluster_sets(
    sets: SketchedSets, n_connected: int, threshold: Fraction
) -> np.ndarray:
    """Return, for each set, the lowest index in its connected component of verified matches.

    A pair is compared only if its sets are not yet connected. It must share an LSH band, pass the
    HyperMinHash estimate, and then pass the exact Jaccard check.

    Args:
        n_connected: the number of leading sets already known to be in the same component.
    """
    sizes = np.diff(sets.offsets)
    _, shingle_ids, frequencies = np.unique(
        sets.shingles, return_inverse=True, return_counts=True
    )
    ids_by_set = np.split(shingle_ids, sets.offsets[1:-1])
    # A shingle that occurs in only one set cannot contribute to any overlap.
    shared_counts = arrays.segment_sums(frequencies[shingle_ids] > 1, sets.offsets)
    min_estimate = hyperminhash.estimate_lower_bound(float(threshold))

    roots = np.arange(len(sizes))
    roots[:n_connected] = 0
    last_seen_in = np.full(len(frequencies), -1)
    for current in range(n_connected, len(sizes)):
        max_overlap = np.minimum(shared_counts[:current], shared_counts[current])
        candidates = np.flatnonzero(
            meets_jaccard_threshold(
                max_overlap, sizes[:current], sizes[current], threshold
            )
        )
        candidates = candidates[
            (sets.bands[candidates] == sets.bands[current]).any(axis=1)
        ]
        if not len(candidates):
            continue
        estimates = hyperminhash.estimate_jaccard(
            sets.registers[current],
            sizes[current],
            sets.registers[candidates],
            sizes[candidates],
        )
        candidates = candidates[
            np.argsort(-estimates)[: np.count_nonzero(estimates >= min_estimate)]
        ]
        last_seen_in[ids_by_set[current]] = current
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            overlap = np.count_nonzero(last_seen_in[ids_by_set[candidate]] == current)
            if meets_jaccard_threshold(
                overlap, sizes[candidate], sizes[current], threshold
            ):
                min_root, max_root = sorted((roots[candidate], roots[current]))
                roots[roots == max_root] = min_root
                candidates = candidates[roots[candidates] != min_root]
    return roots
