"""A BM25 inverted index over the token ids of one shard of documents."""

from typing import NamedTuple

import numpy as np

from stakeline.llm import arrays

# Standard BM25 parameters for term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75


class CorpusStatistics(NamedTuple):
    """Statistics shared by all shards: each term's IDF and the mean document length."""

    idf: np.ndarray
    mean_length: float


def compute_corpus_statistics(
    doc_freqs: np.ndarray, n_docs: int, n_tokens: int
) -> CorpusStatistics:
    """Compute BM25 statistics from per-term document frequencies and corpus totals."""
    idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return CorpusStatistics(idf.astype(np.float32), n_tokens / max(1, n_docs))


def term_counts(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's distinct terms, their frequencies, and the per-document offsets."""
    keys, counts = arrays.value_counts(arrays.segment_ids(offsets) << 32 | ids)
    return (
        keys.astype(np.int32),
        counts,
        keys.searchsorted(np.arange(len(offsets)) << 32),
    )


class Bm25Index:
    """Posting lists with precomputed BM25 weights, plus a forward index for building queries."""

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, statistics: CorpusStatistics
    ):
        self._terms, counts, self._term_offsets = term_counts(ids, offsets)
        doc_indices = arrays.segment_ids(self._term_offsets)
        length_norm = K1 * (1 - B + B * np.diff(offsets) / statistics.mean_length)
        saturated_tf = counts * (K1 + 1) / (counts + length_norm[doc_indices])
        self._weights = statistics.idf[self._terms] * saturated_tf

        downcast_terms = self._terms.astype(np.min_scalar_type(len(statistics.idf)))
        order = np.argsort(downcast_terms, kind="stable")
        self._posted_documents, self._posted_weights = (
            doc_indices[order],
            self._weights[order],
        )
        self._posting_lengths = np.bincount(self._terms)
        self._posting_offsets = arrays.lengths_to_offsets(self._posting_lengths)

    def scores(self, seed_doc: int, query_terms: int) -> np.ndarray:
        """Score every document with BM25, using the seed document's top-weighted terms as query."""
        seed_slice = slice(*self._term_offsets[seed_doc : seed_doc + 2])
        terms = self._terms[seed_slice]
        # Terms unique to the seed document cannot match any other document.
        term_weights = self._weights[seed_slice] * (self._posting_lengths[terms] > 1)
        if len(terms) > query_terms:
            terms = terms[np.argpartition(term_weights, -query_terms)[-query_terms:]]
        postings, _ = arrays.select_segments(self._posting_offsets, terms)
        doc_indices = self._posted_documents[postings]
        weights = self._posted_weights[postings]
        return np.bincount(doc_indices, weights, len(self._term_offsets) - 1)
