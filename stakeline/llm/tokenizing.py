"""Batch-encode texts to token ids with the ``tokenizers`` library."""

import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stakeline.llm import arrays

_MEMORY_BYTES = 16 << 20
# A word and its token ids take about 300 bytes as Python objects.
_WORDS_AT_ONCE = 4096
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([.,]?)")


class TextEncoder:
    """Encodes texts without special tokens, truncation or padding.

    If the tokenizer discards whitespace, a text's token ids are the concatenated ids of its words.
    In that case each word is encoded once and cached, which is several times faster.
    """

    def __init__(self, path: str | Path):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        probe = " One,\ttwo's  3\r\nfour\x0b!\x0c five \n"
        self._by_word = self._ids(probe) == [
            i for word in probe.split() for i in self._ids(word)
        ]
        self._words = pa.array([], pa.string())
        id_type = pa.from_numpy_dtype(np.min_scalar_type(self.vocabulary_size - 1))
        self._word_ids = pa.array([], pa.list_(id_type))
        self._learn_spelling()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets into them."""
        if not self._by_word:
            return arrays.from_lists(
                pa.array(map(self._ids, texts.to_pylist()), self._word_ids.type)
            )
        words = arrays.split_words(texts.cast(pa.string()))
        ids, offsets = arrays.from_lists(
            self._ids_of_words(words.distinct).take(words.places)
        )
        return ids, offsets[words.offsets]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        while self._words.nbytes > _MEMORY_BYTES:
            # Evict the newer half of the cache: words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        input_indices = arrays.lookup_indices(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        self._words = pa.concat_arrays([self._words, uncached])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *self._encode_words(uncached)]
        )
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> Iterator[pa.ListArray]:
        for start in range(0, len(words), _WORDS_AT_ONCE):
            batch = words.slice(start, _WORDS_AT_ONCE).to_numpy(zero_copy_only=False)
            yield pa.array(self._each_word(batch), self._word_ids.type)

    def _each_word(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's token ids. Plain words skip the slower normalizer and pre-tokenizer."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        suffix_ids = {suffix: self._ids(suffix) for suffix in ("", ".", ",")}
        for word in words:
            if char_map and (match := _PLAIN_WORD.fullmatch(word)):
                yield [
                    token.id for token in tokenize(match[1].translate(char_map))
                ] + suffix_ids[match[2]]
            else:
                yield self._ids(word)

    def _learn_spelling(self) -> None:
        """Build a per-letter normalization map, kept only if it reproduces the tokenizer's ids."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._spelling = {}
        if (
            not normalizer
            or not pre_tokenizer
            or any(set(text) <= {*_LETTERS, *".,"} for text in added_tokens)
        ):
            return
        for letter in _LETTERS:
            pieces = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
            self._spelling[ord(letter)] = "".join(piece for piece, _ in pieces)
        probes = [_LETTERS, "The", "tokenizing,", "McCoy.", "Straße.", "déjà", "I"]
        if list(self._each_word(probes)) != list(map(self._ids, probes)):
            self._spelling = {}
