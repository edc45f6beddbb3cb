"""Language identification for documents that may mix languages.

Each word is assumed to come from one language, with a likelihood given by its character n-grams.
Expectation-maximisation estimates a document's language proportions, and a language is selected
only if the likelihood gain exceeds a penalty (following Lui, Lau and Baldwin, 2014).
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.llm import arrays
from stakeline.llm.corpus import select_texts
from stakeline.llm.tasks import Batches, map_batches
from stakeline.session import materialize_as_parquet

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 4
NGRAM_BUCKETS = 1 << 17
_BACKGROUND_WEIGHT = 0.01
# Floor on a word's likelihood in any language, relative to its most likely language.
_MIN_LIKELIHOOD = 1e-4
_EM_STEPS = 8
_MIXTURE_TYPE = "array<struct<lang:string,share:double>>"


class LanguageProfiles(NamedTuple):
    """The log-probability of each hashed n-gram (columns) in each language (rows)."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_profiles(
    labelled_docs: DataFrame, max_languages: int = 256
) -> LanguageProfiles:
    """Fit an n-gram profile for each ``lang`` from the full ``text`` of its documents.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.

    Args:
        max_languages: raise an error above this limit, as profiles (512 KiB each) are broadcast.
    """
    train_df = select_texts(labelled_docs, F.col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    partial_counts = map_batches(
        train_df.drop("doc_id"), _count_ngrams, "lang string, gram int, n double"
    )
    totals = materialize_as_parquet(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    lang_rows = totals.select("lang").distinct().limit(max_languages + 1).collect()
    if len(lang_rows) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")

    languages = sorted(row.lang for row in lang_rows)
    table = totals.toArrow()
    counts = np.zeros((len(languages), NGRAM_BUCKETS))
    lang_idx = arrays.lookup_indices(table["lang"], pa.array(languages, pa.string()))
    counts[lang_idx, table["gram"].to_numpy()] = table["n"].to_numpy()
    # Smooth with a shared background so that unseen n-grams do not favour low-resource languages.
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (
        1 - _BACKGROUND_WEIGHT
    ) * frequencies + _BACKGROUND_WEIGHT / NGRAM_BUCKETS
    return LanguageProfiles(languages, np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 3.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``mixture`` for each document.

    ``mixture`` lists the selected languages with their shares of the words, in descending order.
    ``lang_pred`` is the top language, and ``score`` is its share in a mixture of all languages.

    Null texts and texts without letters get ``und``, score 0 and an empty mixture, as do all texts
    if ``profiles`` is empty. Long texts are not truncated, and ties go to the language that sorts
    first. Null and duplicate ids pass through, and empty input gives empty output. All other input
    columns are dropped, regardless of name.

    Args:
        penalty: each extra language must raise the log-likelihood by this times log(1 + words).
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    # Intermediate arrays have one row per language, so use smaller slices for more languages.
    slice_bytes = 4 * arrays.SLICE_BYTES // max(8, len(profiles.languages))

    def predict_batches(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches, slice_bytes):
            predictions = _identify(batch["text"], profiles_bc.value, penalty)
            yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

    schema = f"doc_id long, lang_pred string, score double, mixture {_MIXTURE_TYPE}"
    return map_batches(select_texts(docs), predict_batches, schema)


def _extract_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each n-gram. Non-letters act as word boundaries."""
    code_points = arrays.code_points(
        f" {' '.join(words.to_numpy(zero_copy_only=False))} "
    )
    word_idx = np.cumsum(code_points == ord(" ")) - 1
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, ord(" "))

    ngram_word_idx, buckets = [], []
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    is_valid = is_letter
    for order in range(1, MAX_NGRAM_ORDER + 1):
        hashes = arrays.splitmix64(hashes[:-1] + code_points[order - 1 :])
        if order == 2:
            is_valid = is_letter[:-1] | is_letter[1:]
        elif order > 2:
            is_valid = is_valid[:-1] & is_letter[order - 2 : -1]
        ngram_word_idx.append(word_idx[: len(is_valid)][is_valid])
        buckets.append(hashes[is_valid].view(np.int64) & (NGRAM_BUCKETS - 1))
    return np.concatenate(ngram_word_idx), np.concatenate(buckets)


def _count_ngrams(batches: Batches) -> Batches:
    totals = defaultdict(lambda: np.zeros(NGRAM_BUCKETS))
    for batch in arrays.slice_batches(batches):
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            words = arrays.split_words(texts)
            ngram_word_idx, buckets = _extract_char_ngrams(
                pc.utf8_lower(words.distinct)
            )
            occurrences = np.bincount(words.places)[ngram_word_idx]
            totals[lang.as_py()] += np.bincount(buckets, occurrences, NGRAM_BUCKETS)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(seen)), "gram": seen, "n": counts[seen]}
        )


def _word_likelihoods(
    texts: pa.Array, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-language relative likelihoods of words with letters, and each text's offsets."""
    words = arrays.split_words(texts)
    ngram_word_idx, buckets = _extract_char_ngrams(pc.utf8_lower(words.distinct))
    vocab_size = len(words.distinct)
    log_probs = np.zeros((len(profiles.languages), vocab_size), np.float32)
    for row, profile in zip(log_probs, profiles.log_probabilities):
        # Average over the n-gram orders, since each one covers the same letters.
        row[:] = (
            np.bincount(ngram_word_idx, profile[buckets], vocab_size) / MAX_NGRAM_ORDER
        )
    likelihoods = np.maximum(
        np.exp(log_probs - log_probs.max(axis=0, initial=-np.inf)), _MIN_LIKELIHOOD
    )
    has_letters = (np.bincount(ngram_word_idx, minlength=vocab_size) > 0)[words.places]
    offsets = arrays.lengths_to_offsets(has_letters)[words.offsets]
    return likelihoods.take(words.places[has_letters], axis=1), offsets


def _estimate_shares(
    likelihoods: np.ndarray, offsets: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the ``allowed`` languages; return shares and log-likelihood per text (column)."""
    lengths = np.diff(offsets)
    shares = allowed / allowed.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = np.repeat(shares.astype(np.float32), lengths, axis=1)
        joint *= likelihoods
        joint /= joint.sum(axis=0)
        shares = np.add.reduceat(joint, offsets[:-1], axis=1).astype(float)
        shares /= shares.sum(axis=0)
    marginal = (
        np.repeat(shares.astype(np.float32), lengths, axis=1) * likelihoods
    ).sum(axis=0)
    return shares, arrays.segment_sums(np.log(marginal), offsets)


def _select_languages(
    likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's languages; return its shares over that subset and over all languages."""
    n_languages = len(likelihoods)
    n_texts = len(offsets) - 1
    full_shares, upper_bound = _estimate_shares(
        likelihoods, offsets, np.ones((n_languages, n_texts))
    )
    rank = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    cost = penalty * np.log1p(np.diff(offsets))

    shares = (rank == 0).astype(float)
    top_lang = np.repeat(rank.argmin(axis=0), np.diff(offsets))
    best_scores = arrays.segment_sums(
        np.log(likelihoods[top_lang, np.arange(len(top_lang))]), offsets
    )
    for n_added in range(1, n_languages):
        # No subset fits better than the full mixture, so this bound lets most texts stop early.
        active = np.flatnonzero(upper_bound - n_added * cost > best_scores)
        if not len(active):
            break
        word_idx, active_offsets = arrays.select_segments(offsets, active)
        candidate_shares, log_likelihood = _estimate_shares(
            likelihoods[:, word_idx], active_offsets, rank[:, active] <= n_added
        )
        penalised_scores = log_likelihood - n_added * cost[active]
        improved = penalised_scores > best_scores[active]
        best_scores[active[improved]] = penalised_scores[improved]
        shares[:, active[improved]] = candidate_shares[:, improved]
    return shares, full_shares


def _identify(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> dict[str, pa.Array]:
    labels = pa.array([*profiles.languages, UNDETERMINED])
    predicted = np.full(len(texts), len(profiles.languages))
    score = np.zeros(len(texts))
    shares = np.zeros((len(texts), len(profiles.languages)))

    likelihoods, offsets = _word_likelihoods(texts, profiles)
    if likelihoods.size:
        non_empty = np.flatnonzero(np.diff(offsets))
        selected_shares, full_shares = _select_languages(
            likelihoods, np.unique(offsets), penalty
        )
        shares[non_empty], predicted[non_empty] = (
            selected_shares.T,
            selected_shares.argmax(axis=0),
        )
        score[non_empty] = full_shares[predicted[non_empty], np.arange(len(non_empty))]

    text_idx, lang_idx = np.nonzero(shares)
    lang_idx = lang_idx[np.lexsort((-shares[text_idx, lang_idx], text_idx))]
    entries = pa.StructArray.from_arrays(
        [labels.take(lang_idx), shares[text_idx, lang_idx]], ["lang", "share"]
    )
    mixture = arrays.to_lists(
        entries, arrays.lengths_to_offsets(np.count_nonzero(shares, axis=1))
    )
    return {"lang_pred": labels.take(predicted), "score": score, "mixture": mixture}
