"""Pack documents into training sequences so that each sequence holds related texts.

Documents are partitioned into evenly sized shards, co-locating those with the same MinHash term.
Each shard has a BM25 inverted index that uses corpus-wide statistics. A seed document starts a
context window, which is filled with its highest-scoring unused neighbours. A document that
overflows is split and its remainder seeds the next window, so only the last sequence of a shard
needs padding.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.llm import arrays
from stakeline.llm.bm25 import (
    Bm25Index,
    CorpusStatistics,
    compute_corpus_statistics,
    term_counts,
)
from stakeline.llm.corpus import select_texts
from stakeline.llm.tasks import Batches, map_batches, map_groups
from stakeline.llm.tokenizing import TextEncoder
from stakeline.session import shuffle_partitions, materialize_as_parquet

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long"
)


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    window: int = 2048,
    shard_tokens: int = 1_500_000,
    query_terms: int = 32,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces assigned to sequences.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, its ``length``, its
    ``ids`` as little-endian 32-bit integers, ``doc_tokens``, the ``sequence_id`` and its ``offset``
    in that sequence.

    Null or empty text encodes to just ``eos_id``, and long text spans as many windows as needed.
    Score ties go to the smaller document id. Rows with null or duplicate ids are all packed;
    without such rows, the result is independent of the input partitioning. Empty input returns no
    rows. Extra columns are dropped regardless of their names.

    Args:
        shard_tokens: the target number of tokens per shard. Neighbours are retrieved per shard.
        query_terms: the number of terms from a seed document to use as its query.
    """
    vocabulary_size = max(encoder.vocabulary_size, eos_id + 1)
    id_type = np.min_scalar_type(vocabulary_size - 1)
    encoded = _encode_documents(docs, encoder, eos_id, id_type)

    # Both collected tables have at most one row per token id.
    topics = encoded.groupBy("topic").agg(
        F.count("*").alias("n"), F.sum("tokens").alias("tokens")
    )
    topics = topics.toArrow().sort_by("topic")
    frequencies = _document_frequencies(encoded, id_type, vocabulary_size)
    totals = (int(topics[name].to_numpy().sum()) for name in ("n", "tokens"))
    statistics = compute_corpus_statistics(frequencies, *totals)

    pack = partial(_pack_shard, statistics, id_type, window, query_terms)
    return map_groups(
        _assign_shards(encoded, topics, shard_tokens), ["shard"], pack, PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids``, ``length`` and ``piece_offsets``.

    The ids are padded to ``window``, unless their length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("length"),
    )
    unpadded_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        window
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    ids = F.rpad(
        unpadded_ids, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "length",
        F.col("pieces.offset").alias("piece_offsets"),
    )


def _encode_documents(
    docs: DataFrame, encoder: TextEncoder, eos_id: int, id_type: np.dtype
) -> DataFrame:
    """Return each document's token ``ids``, token count and ``topic`` (its minimum token hash)."""
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    vocab_hashes = np.argsort(
        arrays.splitmix64(np.arange(encoder.vocabulary_size))
    ).astype(np.int32)

    def encode(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches):
            ids, text_offsets = broadcast_encoder.value.encode(batch["text"])
            ends = text_offsets[1:]
            offsets = text_offsets + np.arange(len(text_offsets))
            token_hashes = np.insert(vocab_hashes[ids], ends, len(vocab_hashes))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": arrays.to_binary(
                        np.insert(ids.astype(id_type), ends, eos_id), offsets
                    ),
                    "tokens": np.diff(offsets),
                    "topic": np.minimum.reduceat(token_hashes, offsets[:-1]),
                }
            )

    encoded = map_batches(
        select_texts(docs), encode, "doc_id long, ids binary, tokens long, topic int"
    )
    return materialize_as_parquet(
        encoded.withColumn("row", F.monotonically_increasing_id())
    )


def _document_frequencies(
    encoded: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> np.ndarray:
    def count_docs_per_term(batches: Batches) -> Batches:
        totals = np.zeros(vocabulary_size, np.int64)
        for batch in arrays.slice_batches(batches, arrays.SMALL_SLICE_BYTES, "ids"):
            term_ids, _, _ = term_counts(*arrays.from_binary(batch["ids"], id_type))
            totals += np.bincount(term_ids, minlength=vocabulary_size)
        yield pa.record_batch({"term": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = map_batches(
        encoded.select("ids"), count_docs_per_term, "term long, n long"
    )
    table = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(table["term"].to_numpy(), table["n"].to_numpy(), vocabulary_size)


def _assign_shards(
    encoded: DataFrame, topics: pa.Table, shard_tokens: int
) -> DataFrame:
    """Hash documents into consecutive per-topic token ranges, then split into even shards.

    Small topics share a shard, while a skewed topic, such as a large duplicate group, spans many.
    """
    token_counts = topics["tokens"].to_numpy()
    topic_ranges = encoded.sparkSession.createDataFrame(
        pa.table(
            {
                "topic": topics["topic"],
                "first": np.cumsum(token_counts) - token_counts,
                "width": token_counts,
            }
        )
    )
    has_unique_ids = encoded.groupBy("doc_id").count().where("count > 1").isEmpty()
    position = F.col("first") + F.pmod(
        F.xxhash64("doc_id" if has_unique_ids else "row"), "width"
    )
    shard = F.floor(position / shard_tokens).cast("int").alias("shard")
    sharded = encoded.join(F.broadcast(topic_ranges), "topic").select(
        shard, "doc_id", "ids"
    )
    # Shards are evenly sized, so round-robin assignment balances tasks better than hashing.
    return sharded.repartitionById(shuffle_partitions(encoded.sparkSession), "shard")


def _pack_shard(
    statistics: CorpusStatistics,
    id_type: np.dtype,
    window: int,
    query_terms: int,
    batches: Batches,
) -> Batches:
    shard = pa.concat_batches(list(batches)).sort_by(
        [("doc_id", "ascending"), ("ids", "ascending")]
    )
    ids, offsets = arrays.from_binary(shard["ids"], id_type)
    lengths = np.diff(offsets)
    index = Bm25Index(ids, offsets, statistics)
    order = np.fromiter(
        _retrieval_order(index, lengths.tolist(), window, query_terms), np.int64
    )

    positions, doc_boundaries = arrays.select_segments(offsets, order)
    piece_boundaries = np.union1d(doc_boundaries, np.arange(0, len(ids), window))
    doc_rank = doc_boundaries.searchsorted(piece_boundaries[:-1], "right") - 1
    sequence_idx, offset = np.divmod(piece_boundaries[:-1], window)
    yield pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(order[doc_rank]),
            "start": piece_boundaries[:-1] - doc_boundaries[doc_rank],
            "length": np.diff(piece_boundaries),
            "ids": arrays.to_binary(
                ids[positions].astype(TOKEN_ID_DTYPE), piece_boundaries
            ),
            "doc_tokens": lengths[order[doc_rank]],
            "sequence_id": (shard["shard"][0].as_py() << 32) + sequence_idx,
            "offset": offset,
        }
    )


def _retrieval_order(
    index: Bm25Index, lengths: list[int], window: int, query_terms: int
) -> Iterator[int]:
    """Yield the indices of a shard's documents in packing order."""
    used = np.zeros(len(lengths), bool)
    scores = np.zeros(len(lengths))
    remaining_tokens = 0
    for _ in lengths:
        doc_idx = int(scores.argmax())
        yield doc_idx
        used[doc_idx], scores[doc_idx] = True, -np.inf
        remaining_tokens -= lengths[doc_idx]
        if remaining_tokens < 0:
            # The document overflows into a new window and becomes its seed.
            remaining_tokens %= window
            scores = np.where(used, -np.inf, index.scores(doc_idx, query_terms))
