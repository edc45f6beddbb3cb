"""Apply BPE merges to a batch of pieces using an inverted index of pair occurrences.

The index maps the rank of each mergeable pair to all positions where it occurs. Each step merges
every occurrence of the lowest active rank, then reindexes only the adjacent pairs.
"""

import heapq
from itertools import pairwise

import numpy as np

from stakeline.llm import arrays

_GAP, _MERGED_AWAY = -1, -2


class Merges:
    """Merge rules in rank order, stored as rows of (left, right, merged) token ids."""

    def __init__(self, rules: np.ndarray):
        rank_by_token = np.full(rules.max(initial=0) + 1, -1)
        rank_by_token[rules[:, 2]] = np.arange(len(rules))
        if (rank_by_token[rules[:, :2]].max(axis=1) >= np.arange(len(rules))).any():
            raise ValueError("A merge uses a token that a later merge makes")
        self.rules = rules
        keys = _pair_keys(rules[:, 0], rules[:, 1])
        self._ranks = np.append(np.argsort(keys), -1)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or -1 if it has no merge rule."""
        keys = _pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], -1)


def merge_pieces(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges and return the resulting token ids and piece offsets."""
    merged = _PairIndex(np.insert(symbols, offsets, _GAP), merges).merge_all()
    return merged[merged != _GAP], np.flatnonzero(merged == _GAP) - np.arange(
        len(offsets)
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class _PairIndex:
    """Doubly linked list of symbols, with an index of the positions of pending merges."""

    def __init__(self, symbols: np.ndarray, merges: Merges):
        self._symbols, self._merges = symbols, merges
        self._after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._before = self._after - 2
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._list_pairs(np.flatnonzero((symbols[:-1] != _GAP) & (symbols[1:] != _GAP)))

    def merge_all(self) -> np.ndarray:
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        return self._symbols[self._symbols != _MERGED_AWAY]

    def _list_pairs(self, starts: np.ndarray) -> None:
        ranks = self._merges.ranks(
            self._symbols[starts], self._symbols[self._after[starts]]
        )
        entries = np.sort((ranks << 32 | starts)[ranks >= 0])
        ranks = entries >> 32
        starts = entries.astype(np.int32)
        runs = arrays.run_offsets(ranks)
        for rank, (run_start, run_end) in zip(
            ranks[runs[:-1]].tolist(), pairwise(runs.tolist())
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(starts[run_start:run_end])

    def _merge(self, rank: int) -> None:
        symbols = self._symbols
        next_pos = self._after
        prev_pos = self._before
        left, right, merged = self._merges.rules[rank].tolist()
        starts = np.sort(np.concatenate(self._positions.pop(rank)))
        # Lazily drop entries invalidated by earlier merges, which avoids a search on each merge.
        starts = starts[
            (symbols[starts] == left) & (symbols[next_pos[starts]] == right)
        ]
        if not len(starts):
            return
        if left == right:
            starts = self._without_overlaps(starts)
        right_pos = next_pos[starts]
        symbols[starts], symbols[right_pos] = merged, _MERGED_AWAY
        next_pos[starts] = next_pos[right_pos]
        prev_pos[next_pos[starts]] = starts
        self._list_pairs(
            np.concatenate([prev_pos[starts[self._begins_run(starts)]], starts])
        )

    def _begins_run(self, starts: np.ndarray) -> np.ndarray:
        """Return a mask of the sorted positions that do not directly follow the previous one."""
        return np.concatenate([[True], self._before[starts[1:]] != starts[:-1]])

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        indices = np.arange(len(starts))
        run_start = np.maximum.accumulate(
            np.where(self._begins_run(starts), indices, 0)
        )
        return starts[(indices - run_start) % 2 == 0]
