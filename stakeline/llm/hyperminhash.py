"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, 2017).

Each hash maps to one bucket, and each bucket stores its minimum hash as a 16-bit register: the
count of leading zeros and the ten bits after the leading 1. A register of 0 marks an empty bucket.
"""

import math

import numpy as np

from stakeline.llm import arrays

BUCKETS = 320
MANTISSA_BITS = 10
_BUCKET_BITS = 20
_VALUE_BITS = 64 - _BUCKET_BITS
# Probe order for densification: the buckets each empty bucket tries to copy a register from.
_DONOR_BUCKETS = np.argsort(
    arrays.splitmix64(np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS), axis=0
)


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per set. The sketch of a union is the element-wise maximum."""
    bucket = ((hashes & (1 << _BUCKET_BITS) - 1) * BUCKETS >> _BUCKET_BITS).astype(
        np.int64
    )
    min_hashes = np.full((len(offsets) - 1) * BUCKETS, 1 << _VALUE_BITS, np.uint64)
    np.minimum.at(
        min_hashes,
        arrays.segment_ids(offsets) * BUCKETS + bucket,
        hashes >> _BUCKET_BITS | 1,
    )

    fraction, bit_length = np.frexp(min_hashes.astype(float))
    leading_zeros = _VALUE_BITS - bit_length
    # Invert the mantissa so that a smaller hash always gives a larger register.
    mantissa = (
        (2 << MANTISSA_BITS)
        - 1
        - np.ldexp(fraction, MANTISSA_BITS + 1).astype(np.int32)
    )
    registers = np.where(
        leading_zeros < 0, 0, (leading_zeros + 1) << MANTISSA_BITS | mantissa
    )
    return registers.astype(np.uint16).reshape(-1, BUCKETS)


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width that meets ``miss_rate`` at similarity ``threshold``."""
    for width in range(BUCKETS, 1, -1):
        if (1 - threshold**width) ** (BUCKETS // width) <= miss_rate:
            return width
    return 1


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute one LSH key per set and band. Sets share a key if all the band's registers match."""
    n_bands = BUCKETS // width
    banded = _densify(registers)[:, : n_bands * width].reshape(
        len(registers), width, n_bands
    )
    keys = arrays.splitmix64(np.arange(n_bands))
    for row in range(width):
        keys = arrays.splitmix64(keys + banded[:, row])
    return keys.view(np.int64)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    The minimum hash of a bucket is exponentially distributed, and a register represents an
    interval whose width averages ``2 ** -MANTISSA_BITS / log(4)`` times its position.
    """
    total = size + other_sizes
    load = total / BUCKETS
    p_both_filled = 1 - np.exp(-load) * (1 + load)
    balance = (size / total) * (other_sizes / total)
    return BUCKETS * balance * p_both_filled / (math.log(4) * 2**MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate a non-empty set's Jaccard similarity to each other set, corrected for collisions."""
    is_filled = registers != 0
    n_matching = np.count_nonzero((other_registers == registers) & is_filled, axis=1)
    n_union = np.count_nonzero((other_registers != 0) | is_filled, axis=1)
    return (n_matching - expected_collisions(size, other_sizes)) / n_union


def estimate_lower_bound(threshold: float) -> float:
    """Return a lower bound on the estimate for sets at ``threshold``: five standard errors less."""
    return (
        threshold - 5 * math.sqrt(threshold * (1 - threshold) / BUCKETS) - 1 / BUCKETS
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from non-empty ones, so that small sets do not match on empty buckets."""
    dense = registers.copy()
    set_idx, buckets = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for donors in _DONOR_BUCKETS:
        if not len(set_idx):
            break
        fill_values = dense[set_idx, buckets] = registers[set_idx, donors[buckets]]
        set_idx = set_idx[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense
