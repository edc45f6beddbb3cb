"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A segmentation covers a token sequence with labelled segments of bounded length and single tokens
outside any segment. Its score is the sum of the segment-level feature weights, plus a transition
weight for each pair of adjacent segments. Outside tokens score 0.
"""

import heapq
from collections.abc import Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stakeline.llm import arrays
from stakeline.llm.adam import Adam

_LEAST_STEPS, _STEP_SIZE = 256, 0.3
_SLOT_BITS = 18
_SLOT_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ROUNDING_TOLERANCE = 1e-6


class Segment(NamedTuple):
    """A labelled token span from ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: int
    stop: int
    kind: int


class Candidates(NamedTuple):
    """Candidate spans, each with a row of 64-bit feature hashes."""

    starts: np.ndarray
    stops: np.ndarray
    features: np.ndarray


class Examples(NamedTuple):
    """Concatenated training sequences with their offsets, candidates and gold segments."""

    offsets: np.ndarray
    candidates: Candidates
    segments: list[Segment]


class SemiCrf(NamedTuple):
    """Weights indexed by feature and label, with a final zero row for unknown features."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        """Return the row index in ``weights`` for each feature hash."""
        rows = self.features.searchsorted(features) % len(self.features)
        return np.where(self.features[rows] == features, rows, len(self.features))

    def promising(self, candidates: Candidates) -> list[tuple[Segment, float]]:
        """Return the labelled candidates that could be in an optimal segmentation, with scores.

        The rest cannot outscore leaving their tokens outside, even with the best transitions.
        """
        scores = self.weights[self.rows_of(candidates.features)].sum(axis=1)
        bonus = self.transitions.clip(0)
        spans, labels = np.nonzero(scores + bonus.max(axis=0) + bonus.max(axis=1) > 0)
        fields = (candidates.starts[spans], candidates.stops[spans], labels)
        segments = map(Segment, *(field.tolist() for field in fields))
        return list(zip(segments, scores[spans, labels].tolist()))

    def best_segmentation(self, scored: list[tuple[Segment, float]]) -> list[Segment]:
        """Jointly decode boundaries and labels by running Viterbi over the scored segments."""
        scored = sorted(scored)
        transitions = self.transitions.tolist()
        # A path is a tuple of (total score, index of its last segment).
        best_closed = (0.0, -1)
        open_paths = []
        backpointers = []
        for start, indices in groupby(
            range(len(scored)), lambda idx: scored[idx][0].start
        ):
            adjacent = []
            while open_paths and open_paths[0][0] <= start:
                stop, label, path = heapq.heappop(open_paths)
                if stop == start:
                    adjacent.append((label, path))
                else:
                    best_closed = max(best_closed, path)
            for idx in indices:
                (_, stop, label), score = scored[idx]
                extended = (
                    (total + transitions[k][label], last)
                    for k, (total, last) in adjacent
                )
                total, last = max([best_closed, *extended])
                backpointers.append(last)
                heapq.heappush(open_paths, (stop, label, (total + score, idx)))
            best_closed = max([best_closed, *(path for _, path in adjacent)])

        segments, (_, last) = [], max(
            [best_closed, *(path for _, _, path in open_paths)]
        )
        while last >= 0:
            segments.append(scored[last][0])
            last = backpointers[last]
        return segments[::-1]


class ScoreBounds:
    """Upper bounds on the contribution of feature columns to span scores, across all labels.

    If the bounds for all of a span's features sum to 0 or less, counting transitions once,
    ``SemiCrf.promising`` would prune the span.
    """

    def __init__(self, model: SemiCrf):
        self._features = pa.array(model.features)
        self._weights = model.weights
        bonus = model.transitions.clip(0)
        self._bonus = bonus.max(axis=0) + bonus.max(axis=1) + _ROUNDING_TOLERANCE
        # Each hash slot holds the maximum weight of its features, floored at 0 for unknown ones.
        self._highest = np.zeros(1 << _SLOT_BITS)
        np.maximum.at(
            self._highest, _hash_slots(model.features), model.weights[:-1].max(axis=1)
        )

    def joint(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return the features' combined score under the highest-scoring label."""
        return self._scores(columns).max(axis=1)

    def with_transitions(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Like ``joint``, but include the best-case incoming and outgoing transitions."""
        return (self._scores(columns) + self._bonus).max(axis=1)

    def separate(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return a looser, cheaper bound that maximises over labels separately for each feature."""
        return sum(self._highest.take(_hash_slots(column)) for column in columns)

    def _scores(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        rows = arrays.lookup_indices(pa.array(np.concatenate(columns)), self._features)
        return sum(
            self._weights.take(chunk, axis=0) for chunk in np.split(rows, len(columns))
        )


def fit_semi_crf(batches: Sequence[Examples], n_labels: int, epochs: int) -> SemiCrf:
    """Maximise the conditional likelihood of the gold segments with mini-batch updates.

    Only features that are frequent or occur in a gold segment get weights. Gold segments that are
    not among the candidates are ignored.
    """
    all_features, counts = np.unique(
        np.concatenate([b.candidates.features for b in batches]), return_counts=True
    )
    targets = [_gold_counts(batch, n_labels) for batch in batches]
    gold_features = (
        b.candidates.features[gold_mask.any(axis=1)]
        for b, (gold_mask, _) in zip(batches, targets)
    )
    features = np.union1d(
        all_features[counts >= len(batches)], np.concatenate(list(gold_features))
    )
    model = SemiCrf(
        features,
        np.zeros((len(features) + 1, n_labels)),
        np.zeros((n_labels, n_labels)),
    )
    optimisers = Adam(model.weights), Adam(model.transitions)

    rows = [model.rows_of(batch.candidates.features) for batch in batches]
    n_steps = max(_LEAST_STEPS, epochs * len(batches))
    for step in range(n_steps):
        batch_idx = step % len(batches)
        gradients = _gradients(
            model, batches[batch_idx], rows[batch_idx], *targets[batch_idx]
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient, _STEP_SIZE * (1 - step / n_steps))
    return model


def marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment probabilities and expected transition counts with forward-backward.

    Args:
        scores: indexed by start, length minus one, label and sequence; ``-inf`` where there is no
            candidate.
    """
    n_tokens, max_length, n_labels, n_sequences = scores.shape
    # The last state represents both an outside token and the sequence boundary.
    transition_scores = np.pad(transitions, (0, 1))[:, :, None]
    alpha_end = np.full((n_tokens + 1, n_labels + 1, n_sequences), -np.inf)
    alpha_start = np.empty((n_tokens, n_labels + 1, n_sequences))
    alpha_end[0, -1] = 0
    for t in range(n_tokens):
        alpha_start[t] = _logsumexp(alpha_end[t][:, None] + transition_scores)
        lags = np.arange(min(max_length, t + 1))
        alpha_end[t + 1, :-1] = _logsumexp(
            alpha_start[t - lags, :-1] + scores[t - lags, lags]
        )
        alpha_end[t + 1, -1] = alpha_start[t, -1]

    beta = np.full((n_tokens + max_length + 1, n_labels + 1, n_sequences), -np.inf)
    beta[n_tokens] = -_logsumexp(alpha_end[n_tokens])
    segment_probs = np.empty_like(scores)
    expected_transitions = np.zeros_like(transitions)
    for t in reversed(range(n_tokens)):
        segment_beta = scores[t] + beta[t + 1 : t + 1 + max_length, :-1]
        segment_probs[t] = np.exp(alpha_start[t, :-1] + segment_beta)
        transition_beta = transition_scores + np.vstack(
            [_logsumexp(segment_beta), beta[t + 1, -1]]
        )
        beta[t] = _logsumexp(transition_beta.swapaxes(0, 1))
        expected_transitions += np.exp(alpha_end[t][:, None] + transition_beta)[
            :-1, :-1
        ].sum(axis=2)
    return segment_probs, expected_transitions


def _hash_slots(features: np.ndarray) -> np.ndarray:
    return (features.view(np.uint64) * _SLOT_FACTOR >> 64 - _SLOT_BITS).view(np.int64)


def _logsumexp(log_values: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-sum-exp over the first axis."""
    max_value = np.maximum(log_values.max(axis=0), np.finfo(float).min)
    with np.errstate(divide="ignore"):
        return max_value + np.log(np.exp(log_values - max_value).sum(axis=0))


def _gold_counts(examples: Examples, n_labels: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a candidate-by-label mask of the gold segments, and the gold transition counts."""
    candidates = examples.candidates
    gold_mask = np.zeros((len(candidates.starts), n_labels), bool)
    gold_transitions = np.zeros((n_labels, n_labels))
    matched_segments = []
    for segment in sorted(examples.segments):
        match = (candidates.starts == segment.start) & (
            candidates.stops == segment.stop
        )
        gold_mask[match, segment.kind] = True
        if match.any():
            matched_segments.append(segment)
    for left, right in pairwise(matched_segments):
        gold_transitions[left.kind, right.kind] += left.stop == right.start
    return gold_mask, gold_transitions


def _gradients(
    model: SemiCrf,
    examples: Examples,
    rows: np.ndarray,
    gold_mask: np.ndarray,
    gold_transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood gradients: expected counts minus gold counts."""
    starts, stops, _ = examples.candidates
    sequence_idx = examples.offsets.searchsorted(starts, "right") - 1
    score_idx = (
        starts - examples.offsets[sequence_idx],
        stops - starts - 1,
        slice(None),
        sequence_idx,
    )
    lengths = np.diff(examples.offsets)
    shape = (
        lengths.max(),
        (stops - starts).max(initial=1),
        gold_mask.shape[1],
        len(lengths),
    )
    scores = np.full(shape, -np.inf)
    scores[score_idx] = sum(model.weights[column] for column in rows.T)

    segment_probs, expected_transitions = marginals(scores, model.transitions)
    residuals = np.repeat(
        (segment_probs[score_idx] - gold_mask).T, rows.shape[1], axis=1
    )
    weight_gradient = np.stack(
        [np.bincount(rows.ravel(), r, len(model.weights)) for r in residuals], 1
    )
    weight_gradient[-1] = 0
    return weight_gradient, expected_transitions - gold_transitions
