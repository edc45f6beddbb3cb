from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stakeline.llm import queries
from stakeline.llm.byte_bpe import ByteBpe, decode, encode
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, corpus, read_rows

FRAGMENTS = [
    *"'stredvml  \n\t\u00a0\u2003\x85\x1c0½.=aé中😀\U00011de0",
    "<|endoftext|>",
    "<|",
    "'re",
    "'ll",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.from_file(queries.get_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(queries.get_tokenizer_path(queries.BYTE_TOKENIZER)))


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TEXTS, max_size=6))
def test_encoding_matches_reference_tokenizer_and_round_trips(
    tokenizer, library, texts
):
    ids = tokenizer.encode(texts)
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


def test_repeated_symbols_merge_left_to_right(tokenizer, library):
    texts = [
        symbol * count
        for symbol in ("a", "0", "=", "ab", " ", "\n")
        for count in range(1, 70)
    ]
    assert tokenizer.encode(texts).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_edge_case_rows_round_trip(spark, tokenizer):
    result = decode(
        encode(corpus(spark, EDGE_CASE_ROWS), tokenizer), tokenizer
    ).collect()
    assert sorted(str(row[:]) for row in result) == sorted(
        str((doc_id, text or "")) for doc_id, text in EDGE_CASE_ROWS
    )
    assert decode(encode(corpus(spark, []), tokenizer), tokenizer).count() == 0


def test_decode_handles_null_invalid_and_truncated_ids(spark, tokenizer, library):
    truncated_ids = library.encode("a😀").ids[:-1]
    rows = [(0, None), (1, [64, None, -1, 99_999, 65]), (2, truncated_ids)]
    actual = collect_by_id(
        decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"), tokenizer)
    )
    assert [actual[i].text for i in range(3)] == [
        "",
        "ab",
        library.decode(truncated_ids),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(queries.get_tokenizer_path(queries.PACKING_TOKENIZER))


def test_digests_match_reference_tokenizer(spark, exported, library):
    actual = collect_by_id(queries.token_digests(spark, exported))
    for doc_id, doc in read_rows(exported, "documents").items():
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        texts = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        assert actual[doc_id][1:] == (
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )
