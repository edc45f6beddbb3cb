"""A class-based bigram language model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(token | class). Every training word, however
rare, is assigned a class by exchange clustering (``exchange``), and its count and class are stored
in a vocabulary table that grows with the corpus. Only out-of-vocabulary words are classified by
suffix.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeline.llm import arrays
from stakeline.llm.corpus import select_texts
from stakeline.llm.exchange import BLOCK_SCHEMA, Sharding, cluster_units, shard_count
from stakeline.llm.tasks import Batches, map_batches
from stakeline.session import overriding, materialize_as_parquet

# End-of-text token. It cannot collide with a word because words are never empty.
END = ""
SUFFIX_CHARS = 3
_SUFFIX_BUCKETS = 2048
_MAX_COMMON_WORD_BYTES = 64
_COUNT_SLICE_BYTES = 2 * arrays.SLICE_BYTES
# One id per token of a text, plus the rare words that need a join lookup and their positions.
_SEQUENCE_SCHEMA = "chain binary, rare array<struct<place:int,word:string>>"
# A row of bigram counts takes megabytes, so use smaller batches than Spark's defaults.
_LARGE_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
    "spark.sql.parquet.columnarReaderBatchSize": "4",
}


class ClassTables(NamedTuple):
    """Lookup tables that can be broadcast because the hyperparameters bound their size."""

    common_words: pa.Array
    common_counts: np.ndarray
    common_classes: np.ndarray
    ending_classes: np.ndarray
    log_transitions: np.ndarray
    log_class_totals: np.ndarray

    def classes_of_unseen(self, words: pa.Array) -> np.ndarray:
        """Return the most common class among training words in each word's suffix bucket."""
        return self.ending_classes[_suffix_buckets(words)]


class ClassModel(NamedTuple):
    """A fitted model: vocabulary (``word``, count ``n``, ``class``), totals and class tables."""

    vocabulary: DataFrame
    train_tokens: int
    train_types: int
    tables: ClassTables


def fit_class_model(
    docs: DataFrame, n_classes: int = 64, rounds: int = 8, common_words: int = 250_000
) -> ClassModel:
    """Fit the model by counting ASCII-lowercased words and bigrams, then clustering all words.

    A null or empty text contributes only its end token, and duplicate rows are each counted. Ties
    in word count are broken lexicographically. Empty input gives a model with an empty vocabulary.

    Args:
        rounds: the number of exchange clustering rounds.
        common_words: the number of words to broadcast. The rest are joined, with the same result.
    """
    texts = select_texts(docs).select("text")
    partial_counts = map_batches(texts, _count_words, "word string, n long")
    counts = materialize_as_parquet(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    indexed_vocab, sharding = _assign_unit_ids(counts)
    short_words = indexed_vocab.where(F.octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    common = _most_frequent(short_words, common_words)
    words = common["word"].combine_chunks()
    unit_ids = common["unit"].to_numpy()

    shards = sharding.merged(
        _count_bigrams(texts, indexed_vocab, sharding, words, unit_ids)
    )
    with overriding(docs.sparkSession, _LARGE_ROW_SETTINGS):
        classes, transitions = cluster_units(shards, sharding, n_classes, rounds)

    vocabulary = _with_classes(indexed_vocab, classes)
    suffix_counts = _count_types_by_suffix(vocabulary, n_classes)
    token_counts = transitions.sum(axis=1)
    type_counts = suffix_counts.sum(axis=0)
    suffix_classes = np.where(
        suffix_counts.any(axis=1), suffix_counts.argmax(axis=1), type_counts.argmax()
    )
    # Smooth transitions towards the class priors, and reserve mass for one unseen word per class.
    priors = (token_counts + 1) / (token_counts.sum() + n_classes)
    smoothed = (transitions + n_classes * priors) / (token_counts[:, None] + n_classes)
    log_tables = np.log10(smoothed), np.log10(token_counts + type_counts + 1)
    tables = ClassTables(
        words,
        common["n"].to_numpy(),
        classes[unit_ids],
        suffix_classes.astype(classes.dtype),
        *log_tables,
    )
    return ClassModel(
        vocabulary.drop("ending"),
        int(token_counts.sum()),
        int(type_counts.sum()),
        tables,
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each document by the log10 probability of its words and its end token.

    Returns one row per document: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (an add-one unigram baseline), the model's ``score`` and its ``perplexity`` per
    token. Null or empty texts are scored on the end token alone, and long texts are scored in full.
    Null and duplicate ids pass through, and empty input returns no rows. Extra columns are dropped
    regardless of name.
    """
    tables_bc = docs.sparkSession.sparkContext.broadcast(model.tables)
    transition_scores = model.tables.log_transitions - model.tables.log_class_totals
    class_dtype = model.tables.common_classes.dtype

    def score_common(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches):
            columns = _compute_partial_scores(batch["text"], tables_bc.value)
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    def score_classes(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches, arrays.SMALL_SLICE_BYTES, "chain"):
            classes, offsets = _fill_rare_words(batch, class_dtype)
            scores = arrays.segment_sums(
                transition_scores[np.roll(classes, 1), classes], offsets
            )
            yield batch.drop_columns(["chain", "found"]).append_column(
                "class_logs", pa.array(scores)
            )

    schema = "doc_id long, n_tokens long, n_common long, common_logs double"
    partial_scores = _join_rare_words(
        map_batches(select_texts(docs), score_common, f"{schema}, {_SEQUENCE_SCHEMA}"),
        model.vocabulary,
        "class",
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"),
    )
    scored = map_batches(
        partial_scores,
        score_classes,
        f"{schema}, n_rare long, rare_logs double, class_logs double",
    )
    log_counts = F.col("common_logs") + F.zeroifnull("rare_logs")
    n_tokens = F.col("n_tokens")
    log_unigram_total = math.log10(model.train_tokens + model.train_types + 1)
    score = log_counts + F.col("class_logs")
    return scored.select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.zeroifnull("n_rare")).alias("n_known"),
        (log_counts - n_tokens * log_unigram_total).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )


def _tokenize(texts: pa.Array) -> arrays.TokenizedTexts:
    """Split each text into words plus an end token, which also serves as the next start token."""
    words = arrays.split_words(pc.ascii_lower(texts))
    return arrays.TokenizedTexts(
        pa.concat_arrays([words.distinct, pa.array([END], words.distinct.type)]),
        np.insert(words.places, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _count_words(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches, _COUNT_SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        yield pa.record_batch(
            {"word": tokens.distinct, "n": np.bincount(tokens.places)}
        )


def _most_frequent(vocabulary: DataFrame, top_k: int) -> pa.Table:
    """Return the ``top_k`` most frequent words in order, prefiltering with a count histogram."""
    magnitude = F.floor(F.log2("n"))
    histogram = vocabulary.groupBy(magnitude).count().collect()
    cutoffs = (
        m
        for m, _ in histogram
        if sum(n for other, n in histogram if other >= m) >= top_k
    )
    candidates = vocabulary.where(magnitude >= max(cutoffs, default=0))
    return candidates.orderBy(F.desc("n"), "word").limit(top_k).toArrow()


def _assign_unit_ids(counts: DataFrame) -> tuple[DataFrame, Sharding]:
    """Assign each word a unique ``unit`` id, ordered by descending frequency within its shard."""
    n_shards = shard_count(*counts.agg(F.count("*"), F.zeroifnull(F.sum("n"))).first())
    sharded = counts.withColumn("shard", F.pmod(F.xxhash64("word"), n_shards))
    rank = (
        F.row_number().over(Window.partitionBy("shard").orderBy(F.desc("n"), "word"))
        - 1
    )
    unit_id = (rank * n_shards + F.col("shard")).cast("int")
    indexed_vocab = materialize_as_parquet(
        sharded.select("word", "n", unit_id.alias("unit"))
    )
    return indexed_vocab, Sharding(
        indexed_vocab.agg(F.zeroifnull(F.max("unit"))).first()[0] + 1, n_shards
    )


def _count_bigrams(
    texts: DataFrame,
    indexed_vocab: DataFrame,
    sharding: Sharding,
    words: pa.Array,
    unit_ids: np.ndarray,
) -> DataFrame:
    """Count all bigrams, broadcasting ``words`` and their ``unit_ids`` and joining the rest."""
    common_bc = texts.sparkSession.sparkContext.broadcast(
        (words, np.append(unit_ids, np.int32(-1)))
    )

    def encode_common(batches: Batches) -> Batches:
        common_words, common_unit_ids = common_bc.value
        for batch in arrays.slice_batches(batches):
            tokens = _tokenize(batch["text"])
            indices = arrays.lookup_indices(tokens.distinct, common_words)
            yield pa.record_batch(
                _encode_sequences(tokens, common_unit_ids[indices], indices < 0)
            )

    def count_bigrams(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches, column="chain"):
            ids, _ = _fill_rare_words(batch, np.int32)
            yield sharding.blocks(np.roll(ids, 1), ids)

    sequences = _join_rare_words(
        map_batches(texts, encode_common, _SEQUENCE_SCHEMA), indexed_vocab, "unit"
    )
    return map_batches(sequences, count_bigrams, BLOCK_SCHEMA)


def _encode_sequences(
    tokens: arrays.TokenizedTexts, ids: np.ndarray, is_rare: np.ndarray
) -> dict[str, pa.Array]:
    """Build the ``_SEQUENCE_SCHEMA`` columns from each distinct word's id and ``is_rare`` flag."""
    rare_indices = np.flatnonzero(is_rare[tokens.places])
    offsets = rare_indices.searchsorted(tokens.offsets)
    positions = (rare_indices - tokens.offsets[arrays.segment_ids(offsets)]).astype(
        np.int32
    )
    fields = pa.array(positions), tokens.distinct.take(tokens.places[rare_indices])
    return {
        "chain": arrays.to_binary(ids[tokens.places], tokens.offsets),
        "rare": arrays.to_lists(
            pa.StructArray.from_arrays(fields, ["place", "word"]), offsets
        ),
    }


def _join_rare_words(
    sequences: DataFrame, vocabulary: DataFrame, id_col: str, *aggs: Column
) -> DataFrame:
    """Join rare words to the vocabulary.

    Replaces ``rare`` with ``found``, the packed position and ``id_col`` of each match, and adds
    ``aggs`` computed over each row's matches.
    """
    sequences = materialize_as_parquet(
        sequences.withColumn("row", F.monotonically_increasing_id())
    )
    packed = F.shiftleft(F.col("place").cast("long"), 32) + F.col(id_col)
    matches = (
        sequences.select("row", F.inline("rare"))
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(F.collect_list(packed).alias("found"), *aggs)
    )
    return sequences.drop("rare").join(matches, "row", "left").drop("row")


def _fill_rare_words(batch: pa.RecordBatch, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequences' values and offsets, with ids from ``_join_rare_words`` filled in."""
    ids, offsets = arrays.from_binary(batch["chain"], dtype)
    matches, match_offsets = arrays.from_lists(batch["found"])
    ids = ids.copy()
    ids[offsets[arrays.segment_ids(match_offsets)] + (matches >> 32)] = (
        matches & 0xFFFFFFFF
    )
    return ids, offsets


def _suffix_buckets(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_CHARS).dictionary_encode()
    buckets = (arrays.hash_strings(suffixes.dictionary) % _SUFFIX_BUCKETS).astype(
        np.int32
    )
    return buckets[suffixes.indices.to_numpy()]


def _with_classes(indexed_vocab: DataFrame, classes: np.ndarray) -> DataFrame:
    classes_bc = indexed_vocab.sparkSession.sparkContext.broadcast(classes)

    def classify(batches: Batches) -> Batches:
        for batch in batches:
            words = batch["word"]
            class_ids = classes_bc.value[batch["unit"].to_numpy()].astype(np.int32)
            yield pa.record_batch(
                {
                    "word": words,
                    "n": batch["n"],
                    "class": class_ids,
                    "ending": _suffix_buckets(words),
                }
            )

    schema = "word string, n long, class int, ending int"
    vocabulary = materialize_as_parquet(map_batches(indexed_vocab, classify, schema))
    classes_bc.destroy()
    return vocabulary


def _count_types_by_suffix(vocabulary: DataFrame, n_classes: int) -> np.ndarray:
    """Count distinct words by suffix bucket (row) and class (column)."""
    counts = vocabulary.groupBy("ending", "class").count().toArrow()
    matrix = np.zeros((_SUFFIX_BUCKETS, n_classes), np.int64)
    matrix[counts["ending"].to_numpy(), counts["class"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    return matrix


def _compute_partial_scores(
    texts: pa.Array, tables: ClassTables
) -> dict[str, np.ndarray | pa.Array]:
    """Compute partial scores from common words. Other words are treated as unseen until joined."""
    tokens = _tokenize(texts)
    indices = arrays.lookup_indices(tokens.distinct, tables.common_words)
    is_common = indices >= 0
    classes = tables.classes_of_unseen(tokens.distinct)
    classes[is_common] = tables.common_classes[indices[is_common]]
    counts = np.append(tables.common_counts, 0)[indices]
    return {
        "n_tokens": np.diff(tokens.offsets),
        "n_common": arrays.segment_sums(is_common[tokens.places], tokens.offsets),
        "common_logs": arrays.segment_sums(
            np.log10(counts + 1)[tokens.places], tokens.offsets
        ),
        **_encode_sequences(tokens, classes, ~is_common),
    }
