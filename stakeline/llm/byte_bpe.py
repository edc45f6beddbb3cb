"""Byte-level BPE encoding and decoding for tokenizer files in the ``tokenizers`` JSON format.

Each task processes its partition in bounded slices. It deduplicates the pieces (pre-tokens) in a
slice and applies merges to all of them using one index of pair occurrences (``pair_index``). No
shuffle is required.
"""

import json
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.llm import arrays
from stakeline.llm.byte_pieces import PreTokenizer
from stakeline.llm.corpus import select_texts
from stakeline.llm.pair_index import Merges, merge_pieces
from stakeline.llm.tasks import Batches, map_batches

# Approximate bytes of text per pair index.
INDEX_BYTES = 8 << 20
_DECODE_BATCH_TOKENS = 1 << 19
# In a vocabulary these bytes map to themselves, and the rest to characters starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}


class ByteBpe:
    """A byte-level BPE vocabulary and its merge rules, about the size of the tokenizer file."""

    def __init__(self, description: dict):
        _check_supported(description)
        vocabulary = description["model"]["vocab"]
        pairs = (
            m.split(" ") if isinstance(m, str) else m
            for m in description["model"]["merges"]
        )
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = Merges(np.array(rules, np.int32).reshape(-1, 3))
        self._byte_ids = np.array(
            [vocabulary[c] for c in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)], "i4"
        )

        added_tokens = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        self._cutter = PreTokenizer(list(added_tokens))
        self._added_texts = pa.array(list(added_tokens), pa.binary())
        self._added_ids = np.array(list(added_tokens.values()), np.int32)

        id_to_bytes = {i: text.encode() for text, i in added_tokens.items()}
        for token, i in vocabulary.items():
            if i not in id_to_bytes:
                id_to_bytes[i] = bytes(map(_CHAR_TO_BYTE.get, token))
        # The last entry is an empty placeholder for all unknown ids.
        token_bytes = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )
        self._spellings, self._spelling_offsets = arrays.from_binary(
            token_bytes, np.uint8
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a tokenizer file from the driver's local filesystem."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as token ids. Text matching an added token maps to that token's id."""
        pieces, text_offsets = self._cutter.cut(texts)
        # Prepend the added tokens so that they get the first dictionary indices.
        n_added = len(self._added_ids)
        encoded = pa.concat_arrays([self._added_texts, pieces]).dictionary_encode()
        piece_bytes, piece_offsets = arrays.from_binary(
            encoded.dictionary[n_added:], np.uint8
        )
        ids, piece_offsets = merge_pieces(
            self._byte_ids[piece_bytes], piece_offsets, self._merges
        )

        ids = np.concatenate([self._added_ids, ids])
        piece_offsets = np.concatenate([np.arange(n_added), piece_offsets + n_added])
        positions, offsets = arrays.select_segments(
            piece_offsets, encoded.indices[n_added:].to_numpy()
        )
        return arrays.to_lists(ids[positions], offsets[text_offsets])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids, text_offsets = arrays.from_lists(id_lists)
        unknown_id = len(self._spelling_offsets) - 2
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        positions, offsets = arrays.select_segments(self._spelling_offsets, ids)
        encoded = arrays.to_binary(
            self._spellings[positions], offsets[text_offsets]
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in encoded], pa.string()
        )


def encode(docs: DataFrame, tokenizer: ByteBpe, round_trip: bool = False) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each document, without truncation or padding.

    Null or empty texts produce no tokens, and long texts are encoded in full. When identical pairs
    overlap, the leftmost is merged. Null and duplicate document ids pass through, and empty input
    returns no rows. Extra columns are dropped regardless of name.

    Args:
        round_trip: also decode the ids and return the text as ``decoded``.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batches(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches, INDEX_BYTES):
            ids = tokenizer_bc.value.encode(batch["text"].to_pylist())
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    def encode_and_decode(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(
            encode_batches(batches), _DECODE_BATCH_TOKENS, "ids"
        ):
            yield batch.append_column(
                "decoded", tokenizer_bc.value.decode(batch["ids"])
            )

    schema = "doc_id long, ids array<int>"
    if round_trip:
        return map_batches(
            select_texts(docs), encode_and_decode, f"{schema}, decoded string"
        )
    return map_batches(select_texts(docs), encode_batches, schema)


def decode(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode the ``ids`` in each row of ``encoded``, returning ``doc_id`` and ``text``.

    A null or empty list decodes to an empty string. Null and unknown token ids are skipped.
    """
    tokenizer_bc = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batches(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches, _DECODE_BATCH_TOKENS, "ids"):
            text = tokenizer_bc.value.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

    ids_df = encoded.select(
        F.col("doc_id").cast("long"), F.array_compact("ids").alias("ids")
    )
    return map_batches(ids_df, decode_batches, "doc_id long, text string")


def _check_supported(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or description.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(flag)
            for token in description["added_tokens"]
            for flag in token_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
