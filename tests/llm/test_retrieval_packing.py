import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stakeline.llm import arrays, bm25, queries, tokenizing
from stakeline.llm.retrieval_packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    pack_documents,
)
from stakeline.session import materialize_as_parquet
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text, read_rows

FRAGMENTS = [*"'sAΣİÉßµ,  \n\x0b\u00a0\u0301e1.😀", "<|endoftext|>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
# Synthetic topics, each defined by a set of syllables.
TOPICS = ["ba ko mi", "xen quy zor", "fish ship wave", "yam jig huv"]


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.TextEncoder(queries.get_tokenizer_path(queries.PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        str(queries.get_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def group_by_sequence(pieces: list, window: int) -> list[list]:
    """Group pieces by sequence, asserting that they are contiguous and fit the context window."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= window - piece.offset
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_cached_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    assert arrays.to_lists(*encoder.encode(pa.array(texts))).to_pylist() == list(
        map(ids_of, texts)
    )


def test_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 300)
    monkeypatch.setattr(tokenizing, "_WORDS_AT_ONCE", 7)
    for text in (generate_text(seed, 100) for seed in range(4)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_whitespace_preserving_tokenizer_encodes_unsplit_text():
    path = queries.get_tokenizer_path(queries.BYTE_TOKENIZER)
    text = "two  words\n"
    ids, _ = tokenizing.TextEncoder(path).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_file(str(path)).encode(text).ids


def test_scores_match_bm25_formula():
    docs = [[0, 1, 1, 2], [1, 3], [2, 2, 2, 0, 4, 4], [5]]
    doc_freqs = np.bincount([term for doc in docs for term in set(doc)])
    statistics = bm25.compute_corpus_statistics(doc_freqs, 4, 13)
    index = bm25.Bm25Index(*arrays.from_lists(pa.array(docs)), statistics)

    def score_term(term: int, doc: list[int]) -> float:
        idf = math.log(1 + (4 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        tf = doc.count(term)
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(doc) / 3.25))

    expected = [sum(score_term(term, doc) for term in (0, 1, 2)) for doc in docs]
    assert index.scores(0, query_terms=8) == pytest.approx(expected, rel=1e-5)


def test_packs_related_documents_together_regardless_of_partitioning(spark, encoder):
    docs_df = corpus(spark, [generate_text(i, 12, TOPICS[i % 4]) for i in range(400)])
    pieces, repartitioned_pieces = (
        pack_documents(df, encoder, 1, 256).collect()
        for df in (docs_df, docs_df.repartition(3))
    )
    assert sorted(pieces) == sorted(repartitioned_pieces)
    sequence_topics = [
        {piece.doc_id % 4 for piece in sequence}
        for sequence in group_by_sequence(pieces, 256)
    ]
    assert sum(len(topics) == 1 for topics in sequence_topics) >= 0.9 * len(
        sequence_topics
    )


def test_packs_edge_case_rows_and_spreads_duplicates_across_shards(
    spark, encoder, ids_of
):
    rows = [*EDGE_CASE_ROWS, *[(50, generate_text(50, 40))] * 600]
    pieces_df = materialize_as_parquet(
        pack_documents(corpus(spark, rows), encoder, 1, 100, shard_tokens=5000)
    )
    result = pieces_df.collect()
    group_by_sequence(result, 100)
    token_counts = Counter(
        i for piece in result for i in np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
    )
    assert token_counts == Counter(i for _, text in rows for i in [*ids_of(text), 1])
    assert (
        len({piece.sequence_id >> 32 for piece in result if piece.doc_id == 50}) >= 10
    )

    for sequence in assemble_sequences(pieces_df, pad_id=70_000, window=100).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE)
        assert len(ids) == (
            sequence.length if sequence.length.bit_count() == 1 else 100
        )
        assert np.count_nonzero(ids != 70_000) == sequence.length


def test_empty_table(spark, encoder):
    assert pack_documents(corpus(spark, []), encoder, 1).count() == 0


def test_every_exported_token_is_packed_exactly_once(spark, exported, ids_of):
    docs = read_rows(exported, "documents")
    ids_by_doc = {
        i: np.array([*ids_of(doc["text"]), 1], TOKEN_ID_DTYPE)
        for i, doc in docs.items()
    }
    pieces = sorted(queries.packing_plan(spark, exported).collect())
    packed_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : packed_counts[piece.doc_id]]
        )
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert packed_counts.total() > 0.99 * 2048 * len(group_by_sequence(pieces, 2048))
