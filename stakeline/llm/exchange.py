"""Exchange clustering: find word classes that maximise the likelihood of a class bigram model.

Bigram counts are stored as a sharded sparse table. Each shard holds all left and right neighbours
of a subset of the *units* (word ids). In each round, a shard's task reassigns its units to the
classes with the highest likelihood gain, holding the assignments of other shards fixed (following
Uszkoreit and Brants, 2008). Tasks share only the class bigram counts and the class map, which takes
one byte per unit for up to 256 classes.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.llm import arrays
from stakeline.llm.tasks import Batches, map_batches, map_groups
from stakeline.session import shuffle_partitions, materialize_as_parquet

BLOCK_SCHEMA = "shard long, size long, packed binary"
_CELLS_PER_SHARD = 1 << 20
_USUAL_SHARDS, _LEAST_UNITS_PER_SHARD = 256, 64
# Units are reassigned in one step only if they are too infrequent to change the class counts much.
_STEP_SHARE, _STEP_UNITS = 1 / 1024, 2048

Block = tuple[int, np.ndarray, np.ndarray]


def shard_count(n_units: int, n_bigrams: int) -> int:
    """Choose enough shards for parallelism and to bound mean size if all bigrams are distinct."""
    parallelism = min(_USUAL_SHARDS, n_units // _LEAST_UNITS_PER_SHARD)
    return max(1, parallelism, math.ceil(2 * n_bigrams / _CELLS_PER_SHARD))


class Sharding(NamedTuple):
    """Round-robin sharding of units. A *cell* is a (unit, side, neighbour) key within a shard."""

    units: int
    shards: int

    def blocks(self, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
        """Count the bigrams and return one ``BLOCK_SCHEMA`` row per non-empty shard."""
        shard_stride = math.ceil(self.units / self.shards) * 2 * self.units

        def encode_keys(
            units: np.ndarray, side: int, neighbours: np.ndarray
        ) -> np.ndarray:
            row, shard = _fast_divmod(units.astype(np.int64), self.shards)
            return shard * shard_stride + (2 * row + side) * self.units + neighbours

        keys, counts = arrays.value_counts(
            np.append(encode_keys(left, 0, right), encode_keys(right, 1, left))
        )
        shards, cells = _fast_divmod(keys, shard_stride)
        runs = pairwise(arrays.run_offsets(shards))
        return _encode_blocks(
            [(shards[lo], cells[lo:hi], counts[lo:hi]) for lo, hi in runs]
        )

    def merged(self, blocks: DataFrame) -> DataFrame:
        """Sum ``blocks`` to one materialized row per shard, salting first on large clusters."""
        n_salts = shuffle_partitions(blocks.sparkSession) // self.shards
        if n_salts > 1:
            salted = blocks.withColumn("lane", F.pmod(F.xxhash64("packed"), n_salts))
            blocks = map_groups(
                salted, ["shard", "lane"], _merge_block_counts, BLOCK_SCHEMA
            )
        return materialize_as_parquet(
            map_groups(blocks, ["shard"], _merge_block_counts, BLOCK_SCHEMA)
        )


class Clustering(NamedTuple):
    """The class of each unit, and how often each class (column) follows each class (row)."""

    classes: np.ndarray
    transitions: np.ndarray

    @property
    def log_likelihood(self) -> float:
        """Log-likelihood of the text under the class bigram model, up to an additive constant."""
        totals = self.transitions.sum(axis=1)
        return _x_log_x(self.transitions).sum() - 2 * _x_log_x(totals).sum()


def cluster_units(
    shards: DataFrame, sharding: Sharding, n_classes: int, rounds: int
) -> Clustering:
    """Run ``rounds`` exchange rounds and return the clustering with the highest likelihood.

    Each round considers half of the units, since moving all at once could make neighbours
    oscillate. The bigrams must form a cycle, so that each unit has equal left and right counts.
    """

    def broadcast_and_count(classes: np.ndarray) -> tuple[Broadcast, Clustering]:
        classes_bc = shards.sparkSession.sparkContext.broadcast(classes)
        count_fn = partial(_count_transitions, sharding, classes_bc, n_classes)
        partial_counts = map_batches(shards, count_fn, "pair long, n double")
        totals = partial_counts.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
        flat_counts = np.bincount(
            totals["pair"].to_numpy(), totals["n"].to_numpy(), n_classes**2
        )
        return classes_bc, Clustering(
            classes, flat_counts.reshape(n_classes, n_classes)
        )

    class_ids = np.arange(n_classes, dtype=np.min_scalar_type(n_classes - 1))
    classes_bc, current = broadcast_and_count(np.resize(class_ids, sharding.units))
    best = current
    for round_idx in range(rounds):
        exchange_fn = partial(
            _run_exchange_round, sharding, classes_bc, current.transitions, round_idx
        )
        classes = current.classes.copy()
        for shard, class_bytes in map_batches(
            shards, exchange_fn, "shard long, classes binary"
        ).collect():
            classes[shard :: sharding.shards] = np.frombuffer(
                class_bytes, classes.dtype
            )
        classes_bc.destroy()
        classes_bc, current = broadcast_and_count(classes)
        best = max(best, current, key=lambda clustering: clustering.log_likelihood)
    classes_bc.destroy()
    return best


def _encode_blocks(blocks: list[Block]) -> pa.RecordBatch:
    """Delta-encode and compress blocks. Small deltas and counts compress well as byte planes."""
    rows = []
    for shard, cells, counts in blocks:
        deltas = cells.copy()
        deltas[1:] -= cells[:-1]
        planes = _to_byte_planes(deltas), _to_byte_planes(counts)
        widths = bytes(map(len, planes))
        packed = widths + pa.compress(
            np.concatenate(planes).ravel(), "zstd", asbytes=True
        )
        rows.append({"shard": int(shard), "size": len(cells), "packed": packed})
    return pa.RecordBatch.from_pylist(rows)


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split values into as many byte planes as the largest needs. Row ``i`` holds byte ``i``."""
    width = int(values.max()).bit_length() // 8 + 1
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T[:width])


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    values = planes[-1].astype(np.uint32 if len(planes) <= 4 else np.int64)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values.astype(np.int64, copy=False)


def _decode_blocks(batches: Batches) -> Iterator[Block]:
    """Yield the shard id, sorted cells and counts of each encoded row."""
    for batch in batches:
        for row in batch.to_pylist():
            (delta_width, count_width), packed = row["packed"][:2], row["packed"][2:]
            decompressed = pa.decompress(
                packed, (delta_width + count_width) * row["size"], "zstd"
            )
            planes = np.frombuffer(decompressed, np.uint8).reshape(-1, row["size"])
            deltas = _from_byte_planes(planes[:delta_width])
            counts = _from_byte_planes(planes[delta_width:])
            yield row["shard"], deltas.cumsum(out=deltas), counts


def _merge_block_counts(batches: Batches) -> Batches:
    def merge_blocks(blocks: list[Block]) -> Block:
        shards, cells, counts = zip(*blocks)
        cells = np.concatenate(cells)
        counts = np.concatenate(counts)
        order = cells.argsort(kind="stable")
        runs = arrays.run_offsets(cells[order])
        return (
            shards[0],
            cells[order[runs[:-1]]],
            arrays.segment_sums(counts[order], runs),
        )

    buffer, n_pending_cells = [], 0
    for block in _decode_blocks(batches):
        buffer.append(block)
        n_pending_cells += len(block[1])
        if n_pending_cells > max(_CELLS_PER_SHARD, len(buffer[0][1])):
            buffer = [merge_blocks(buffer)]
            n_pending_cells = 0
    yield _encode_blocks([merge_blocks(buffer)])


def _fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute divmod using the scalar-divisor fast path of ``//``, which ``np.divmod`` lacks."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


def _pair_counts(
    left: np.ndarray, right: np.ndarray, counts: np.ndarray, size: int
) -> np.ndarray:
    return np.bincount(left.astype(np.int64) * size + right, counts, size**2).reshape(
        size, size
    )


def _count_transitions(
    sharding: Sharding, shared: Broadcast, n_classes: int, batches: Batches
) -> Batches:
    classes = shared.value
    transitions = np.zeros(n_classes**2)
    for shard, cells, counts in _decode_blocks(batches):
        shard_classes = classes[shard :: sharding.shards].astype(np.int64)
        start_cells = np.arange(2 * len(shard_classes)) * sharding.units
        # Read only side 0 cells, so that each bigram is counted once, under its left unit.
        cell_idx, offsets = arrays.select_segments(
            cells.searchsorted(start_cells), 2 * np.arange(len(shard_classes))
        )
        lengths = np.diff(offsets)
        neighbours = cells.take(cell_idx) - start_cells[::2].repeat(lengths)
        pairs = (shard_classes * n_classes).repeat(lengths) + classes.take(neighbours)
        transitions += np.bincount(pairs, counts.take(cell_idx), n_classes**2)
    pairs = np.flatnonzero(transitions)
    yield pa.record_batch({"pair": pairs, "n": transitions[pairs]})


def _run_exchange_round(
    sharding: Sharding,
    shared: Broadcast,
    transitions: np.ndarray,
    number: int,
    batches: Batches,
) -> Batches:
    classes = shared.value.copy()
    for shard, cells, counts in _decode_blocks(batches):
        units = np.arange(shard, sharding.units, sharding.shards)
        offsets = cells.searchsorted(np.arange(len(units) + 1) * 2 * sharding.units)
        freqs = arrays.segment_sums(counts, offsets) / (2 * transitions.sum())
        parity = arrays.splitmix64(units + number // 2 * sharding.units) % 2
        eligible = np.flatnonzero((parity == number % 2) & (freqs > 0))
        step_ids = (
            freqs[eligible].cumsum() // _STEP_SHARE
            + np.arange(len(eligible)) // _STEP_UNITS
        )

        local_transitions = transitions.copy()
        for start, end in pairwise(arrays.run_offsets(step_ids)):
            rows = eligible[start:end]
            cell_idx, step_offsets = arrays.select_segments(offsets, rows)
            row_and_side, neighbours = _fast_divmod(cells[cell_idx], sharding.units)
            bigrams = (
                arrays.segment_ids(step_offsets),
                row_and_side & 1,
                neighbours,
                counts[cell_idx],
            )
            _reassign_units(classes, local_transitions, units[rows], *bigrams)
        yield pa.record_batch({"shard": [shard], "classes": [classes[units].tobytes()]})
        # Reset the assignments so that the result does not depend on which shards share a task.
        classes[units] = shared.value[units]


def _reassign_units(
    classes: np.ndarray,
    transitions: np.ndarray,
    units: np.ndarray,
    unit_idx: np.ndarray,
    sides: np.ndarray,
    neighbours: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Move each unit to its best class in place. ``unit_idx`` is each cell's index in ``units``."""
    n_classes = len(transitions)
    cell_units = units[unit_idx]
    self_loops = np.flatnonzero(cell_units == neighbours)
    self_counts = np.bincount(unit_idx[self_loops], counts[self_loops], len(units)) / 2
    neighbour_counts = counts.astype(float)
    neighbour_counts[self_loops] = 0
    context_idx = (2 * unit_idx + sides) * n_classes + classes.take(neighbours)
    contexts = np.bincount(
        context_idx, neighbour_counts, len(units) * 2 * n_classes
    ).reshape(-1, 2, n_classes)
    best_classes = _likelihood_gains(
        transitions, classes[units], contexts, self_counts
    ).argmax(axis=1)

    # A bigram between two reassigned units has a cell under each; avoid counting it twice.
    is_moved = best_classes != classes[units]
    changed = np.flatnonzero(is_moved[unit_idx])
    changed = changed[
        (sides[changed] == 0) | ~np.isin(neighbours[changed], units[is_moved])
    ]
    bigrams = np.array([cell_units[changed], neighbours[changed]])
    bigrams = np.where(sides[changed], bigrams[::-1], bigrams)
    transitions -= _pair_counts(*classes[bigrams], counts[changed], n_classes)
    classes[units] = best_classes
    transitions += _pair_counts(*classes[bigrams], counts[changed], n_classes)


def _likelihood_gains(
    transitions: np.ndarray,
    current_classes: np.ndarray,
    contexts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gain of adding each unit to each class, once removed from its own.

    Args:
        contexts: how often each unit is followed (side 0) or preceded by other units of each class.
        self_counts: how often each unit follows itself.
    """
    n_classes = len(transitions)
    all_units = np.arange(len(current_classes))
    stacked = np.concatenate([transitions.T, transitions])
    has_context = contexts > 0
    nonzero_idx = np.flatnonzero(has_context)
    (unit, row), added = (
        _fast_divmod(nonzero_idx, 2 * n_classes),
        contexts.ravel()[nonzero_idx],
    )
    # Most units are rare and have the same context counts, so compute each (count, row) pair once.
    unique_keys, inverse = _unique_with_inverse(
        added.astype(np.int64) * 2 * n_classes + row
    )
    key_counts, key_rows = _fast_divmod(unique_keys, 2 * n_classes)
    terms = (
        _x_log_x(stacked[key_rows] + key_counts[:, None]) - _x_log_x(stacked)[key_rows]
    )
    # First subtract a unit's own bigrams from the row and column of its current class.
    own_class = current_classes[unit]
    no_move_terms = _x_log_x_delta(
        stacked.take(row * n_classes + own_class) - added, added
    )
    own_idx = np.flatnonzero((row == own_class) | (row == own_class + n_classes))
    remaining = (
        stacked[row[own_idx]] - contexts[unit[own_idx], 1 - row[own_idx] // n_classes]
    )
    remaining[np.arange(len(own_idx)), own_class[own_idx]] -= (
        added[own_idx] + self_counts[unit[own_idx]]
    )
    own_terms = _x_log_x_delta(remaining, added[own_idx, None])
    no_move_terms[own_idx] = own_terms[np.arange(len(own_idx)), own_class[own_idx]]
    inverse[own_idx] = len(terms) + np.arange(len(own_idx))
    bigram_gains = _row_sums(
        np.concatenate([terms, own_terms]),
        inverse,
        np.bincount(unit, None, len(current_classes)),
    )
    bigram_gains[all_units, current_classes] = np.bincount(
        unit, no_move_terms, len(current_classes)
    )

    class_totals = transitions.sum(axis=1)
    unit_counts = (
        np.bincount(unit, added * (row < n_classes), len(current_classes)) + self_counts
    )
    unique_keys, inverse = _unique_with_inverse(unit_counts.astype(np.int64))
    gains = (-2 * _x_log_x_delta(class_totals, unique_keys[:, None])).take(
        inverse, axis=0
    )
    gains[all_units, current_classes] = -2 * _x_log_x_delta(
        class_totals[current_classes] - unit_counts, unit_counts
    )
    gains += bigram_gains

    # Correct the diagonal entries, which receive the row and column additions at the same time.
    needs_correction = (
        has_context[:, 0] & has_context[:, 1] | (self_counts > 0)[:, None]
    )
    unit, target = np.divmod(np.flatnonzero(needs_correction), n_classes)
    n_after, n_before = contexts[unit, :, target].T
    total_added = n_after + n_before + self_counts[unit]
    diagonal = transitions[target, target] - total_added * (
        target == current_classes[unit]
    )
    gains[unit, target] += (
        _x_log_x_delta(diagonal, total_added)
        - _x_log_x_delta(diagonal, n_after)
        - _x_log_x_delta(diagonal, n_before)
    )
    return gains


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices, avoiding a sort when the values are small."""
    if values.max(initial=0) > 16 * len(values):
        return np.unique(values, return_inverse=True)
    seen = np.bincount(values) > 0
    return np.flatnonzero(seen), (seen.cumsum() - 1)[values]


def _row_sums(table: np.ndarray, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``table[rows]`` without materializing that large matrix."""
    order = np.argsort(-lengths)
    starts = arrays.lengths_to_offsets(lengths)[order]
    sums = np.zeros((len(lengths), table.shape[1]))
    for step, n_active in enumerate(len(lengths) - np.bincount(lengths).cumsum()[:-1]):
        sums[:n_active] += table.take(rows[starts[:n_active] + step], axis=0)
    return sums.take(order.argsort(), axis=0)


def _x_log_x_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + added) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    logs = np.maximum(counts, 1.0)
    return np.multiply(np.log(logs, out=logs), counts, out=logs)
