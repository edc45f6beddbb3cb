"""Toxicity classification with multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. The sentence classifier is trained
on document labels only, using a noisy-or model (``noisy_or``), and then identifies the toxic
sentences. A single insult therefore counts as much in a long text as in a short one.
"""

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.llm import arrays
from stakeline.llm.corpus import select_texts, sanitized_text
from stakeline.llm.noisy_or import Bags, NoisyOr, fit_noisy_or, sigmoid
from stakeline.llm.tasks import Batches, map_batches, map_values
from stakeline.operators.relational import first_per_key
from stakeline.session import materialize_as_parquet

THRESHOLD = 0.7
_SENTENCE_THRESHOLD = 0.5
_MAX_TERM_BYTES = 64
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OUTER_PUNCTUATION = "¡¿«»‘’‚“”„–—…"
_SENTENCES_TYPE = "array<struct<start:long,end:long,score:double>>"


class ToxicityModel(NamedTuple):
    """The vocabulary and parameters of the sentence classifier."""

    terms: pa.Array
    classifier: NoisyOr


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 5_000,
    sparsity: float = 0.005,
) -> ToxicityModel:
    """Train on the full text of the documents listed in ``labels`` (``doc_id``, ``toxic``).

    See ``sample_training_data`` for how training rows are selected. Without toxic examples, the
    model scores every text low.

    Args:
        max_examples: maximum sample size; up to half is drawn from each class, by id hash.
        max_terms: maximum vocabulary size; the terms most associated with the toxic label are kept.
        sparsity: regularization strength; shrinks weights towards 0 to exclude spurious terms.
    """
    examples = materialize_as_parquet(sample_training_data(docs, labels, max_examples))
    terms, is_significant = _select_toxic_terms(examples, max_terms)

    def extract_features(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches, arrays.SMALL_SLICE_BYTES):
            bags, _ = _build_bags(*_split_sentences(batch["text"]), terms)
            term_ids = arrays.to_lists(
                bags.entry_feature, arrays.run_offsets(bags.entry_instance)
            )
            bag_sizes = np.bincount(bags.instance_bag, minlength=len(batch))
            sentences = arrays.to_lists(term_ids, arrays.lengths_to_offsets(bag_sizes))
            yield batch.select(["doc_id", "toxic"]).append_column(
                "sentences", sentences
            )

    schema = "doc_id long, toxic boolean, sentences array<array<int>>"
    table = map_batches(examples, extract_features, schema).toArrow().sort_by("doc_id")
    features, offsets = arrays.from_lists(pc.list_flatten(table["sentences"]))
    instance_bag = pc.list_parent_indices(table["sentences"]).to_numpy()
    bags = Bags(arrays.segment_ids(offsets), features, instance_bag, len(table))
    weights, leak = fit_noisy_or(
        bags, table["toxic"].to_numpy(), is_significant, sparsity
    )
    return ToxicityModel(terms.filter(weights > 0), NoisyOr(weights[weights > 0], leak))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``score``, ``offending`` and ``predicted``.

    ``offending`` lists the sentences more likely toxic than not, as code point offsets (end
    exclusive). ``predicted`` is 1 if the score is at least ``threshold``. Null or empty texts have
    no sentences and get the model's minimum score; long texts are not truncated. Null and duplicate
    ids pass through, and empty input returns no rows. All other input columns are dropped.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches, arrays.SMALL_SLICE_BYTES):
            scores, toxic_spans = _score(batch["text"], broadcast_model.value)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "offending": toxic_spans}
            )

    scored = map_batches(
        select_texts(docs),
        score_batches,
        f"doc_id long, score double, offending {_SENTENCES_TYPE}",
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below ``threshold`` unchanged, without shuffling or deduplicating."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        batches = arrays.slice_batches(
            [pa.record_batch({"text": texts})], arrays.SMALL_SLICE_BYTES
        )
        return pa.array(
            np.concatenate(
                [[], *(_score(b["text"], broadcast_model.value)[0] for b in batches)]
            )
        )

    return docs.where(
        map_values(docs.sparkSession, score_texts, "double")(sanitized_text())
        < threshold
    )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` rows of ``doc_id``, ``text`` and ``toxic``.

    Null labels and ids are dropped, and an id with conflicting labels counts as toxic. Documents
    are deduplicated by id, keeping the text with the lowest hash, so the limit always holds.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
    order = (F.xxhash64("doc_id"), "doc_id")
    toxic = doc_labels.where("toxic").orderBy(*order).limit(max_examples // 2)
    non_toxic = doc_labels.where("NOT toxic").orderBy(*order).limit(max_examples // 2)
    labelled = select_texts(docs).join(F.broadcast(toxic.union(non_toxic)), "doc_id")
    return first_per_key(labelled, ["doc_id"], [F.xxhash64("text")])


def _select_toxic_terms(
    examples: DataFrame, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms overrepresented in toxic documents, and a significance flag for each."""
    sample_size, positives = examples.agg(F.count("*"), F.count_if("toxic")).first()
    prior = (positives + 1) / (sample_size + 2)
    batch_counts = map_batches(
        examples, _count_terms, "term string, toxic long, n long"
    )
    counts = batch_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    )
    toxic, n = F.col("toxic"), F.col("n")
    rate = (toxic + prior) / (n + 1)
    candidates = counts.where(
        (toxic > 1)
        & (rate / (1 - rate) > 3 * prior / (1 - prior))
        & (F.octet_length("term") <= _MAX_TERM_BYTES)
    )
    llr = toxic * F.log(rate / prior) + (n - toxic) * F.log((1 - rate) / (1 - prior))
    # A larger sample has more terms, and so reaches higher log-likelihood ratios (LLR) by chance.
    is_significant = (llr > 1.5 * math.log1p(sample_size)).alias("proven")
    top_terms = candidates.orderBy(llr.desc(), "term").limit(max_terms)
    table = top_terms.select("term", is_significant).toArrow()
    return table["term"].combine_chunks(), table["proven"].to_numpy()


def _count_terms(batches: Batches) -> Batches:
    """Yield per-batch document frequencies of each term, in toxic documents and overall."""
    for batch in arrays.slice_batches(batches):
        words = _words(batch["text"])
        vocab_size = max(1, len(words.distinct))
        pairs, _ = arrays.value_counts(
            arrays.segment_ids(words.offsets) * vocab_size + words.places
        )
        doc_indices, term_ids = np.divmod(pairs, vocab_size)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        toxic, n = (
            np.bincount(ids, minlength=len(words.distinct))
            for ids in (term_ids[is_toxic], term_ids)
        )
        yield pa.record_batch({"term": words.distinct, "toxic": toxic, "n": n})


def _words(texts: pa.Array) -> arrays.TokenizedTexts:
    """Tokenize texts into lowercase words without punctuation."""
    content, offsets = arrays.from_binary(texts, np.uint8)
    cleaned = np.frombuffer(
        content.tobytes().translate(_PUNCTUATION_TO_SPACE).lower(), np.uint8
    )
    words = arrays.split_words(arrays.to_binary(cleaned, offsets).view(pa.string()))
    normalized = pc.utf8_lower(
        pc.utf8_trim(words.distinct, _OUTER_PUNCTUATION)
    ).dictionary_encode()
    return arrays.TokenizedTexts(
        normalized.dictionary,
        normalized.indices.to_numpy()[words.places],
        words.offsets,
    )


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts after newlines and after the space that follows ``.``, ``!`` or ``?``."""
    content, offsets = arrays.from_binary(texts, np.uint8)
    is_terminator = (
        (content == ord(".")) | (content == ord("!")) | (content == ord("?"))
    )
    is_boundary = np.append(True, content == ord("\n"))
    is_boundary[2:] |= is_terminator[:-1] & (content[1:] == ord(" "))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary(content, boundaries).view(
        pa.string()
    ), boundaries.searchsorted(offsets)


def _build_bags(
    sentences: pa.Array, offsets: np.ndarray, terms: pa.Array
) -> tuple[Bags, np.ndarray]:
    """Return one bag per document, and the sentence index of each instance."""
    words = _words(sentences)
    term_ids = arrays.lookup_indices(words.distinct, terms)[words.places]
    hits = np.flatnonzero(term_ids >= 0)
    hit_sentences = words.offsets.searchsorted(hits, "right") - 1
    entries, _ = arrays.value_counts(hit_sentences << 32 | term_ids[hits])
    run_offsets = arrays.run_offsets(entries >> 32)
    sentence_ids = entries[run_offsets[:-1]] >> 32
    bag_ids = offsets.searchsorted(sentence_ids, "right") - 1
    return (
        Bags(
            arrays.segment_ids(run_offsets),
            entries.astype(np.int32),
            bag_ids,
            len(offsets) - 1,
        ),
        sentence_ids,
    )


def _score(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, pa.Array]:
    sentences, offsets = _split_sentences(texts)
    bags, sentence_ids = _build_bags(sentences, offsets, model.terms)
    logits = model.classifier.instance_logits(bags)
    scores = model.classifier.bag_probabilities(bags, logits)

    is_toxic = sigmoid(logits) > _SENTENCE_THRESHOLD
    sentence_ids, bag_ids = sentence_ids[is_toxic], bags.instance_bag[is_toxic]
    boundaries = arrays.lengths_to_offsets(pc.utf8_length(sentences).to_numpy())
    start, end = (
        boundaries[sentence_ids + side] - boundaries[offsets[bag_ids]]
        for side in (0, 1)
    )
    spans = pa.StructArray.from_arrays(
        [start, end, sigmoid(logits[is_toxic])], ["start", "end", "score"]
    )
    return scores, arrays.to_lists(
        spans, arrays.lengths_to_offsets(np.bincount(bag_ids, minlength=len(texts)))
    )
