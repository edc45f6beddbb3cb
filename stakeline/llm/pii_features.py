"""Candidate span generation and span-level feature extraction for PII detection.

A token is an alphanumeric run or any other single non-whitespace character. Texts are tokenized
without truncation, and every span of up to ``MAX_SPAN_TOKENS`` tokens is a candidate entity.
Decoding prunes a candidate only when an upper bound proves that its score is too low.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from stakeline.llm import arrays
from stakeline.llm.pii_patterns import Span, is_octet, luhn_sum
from stakeline.llm.semi_crf import Candidates, ScoreBounds

TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sra")
SECRET_CUES = ("token", "password", "secret", "key", "bearer")
CUES = frozenset(
    map(str.lower, (*TITLES, *SECRET_CUES, "name", "born", "birth", "dob", "dot"))
)
# These words are part of an entity's format, so they are kept as literals in its shape.
STREET_WORDS = ("Street", "Road", "Avenue", "Lane", "Drive", "Boulevard")
# Access key prefixes of well-known services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza")

MAX_SPAN_TOKENS = 16
_CUE_WINDOW = 4
_STARTS_PER_STEP = 8192
_LONG_TOKEN = 20
_LITERAL_SHAPE_WORDS = CUES | {"at", "ghp", "sk", *map(str.lower, STREET_WORDS)}
_TOKEN_ATTRIBUTES = (
    "shape",
    "outline",
    "part",
    "is_cue",
    "digits",
    "luhn",
    "shifted_luhn",
)
_SPACE, _ALPHANUMERIC = 1, 2
_HASH_FACTOR = np.int64(0x5851F42D4C957F2D)
_OPENING_SALTS, _INNER_SALTS, _CLOSING_SALTS = np.split(
    arrays.splitmix64(np.arange(48)).view(np.int64), 3
)


class _Spans(NamedTuple):
    """Spans of the same length, with their eligibility mask and inner features."""

    length: int
    is_free: np.ndarray
    features: list[np.ndarray]


class Tokens:
    """Tokens of a batch of texts, concatenated with padding tokens between texts."""

    def __init__(self, texts: Sequence[str], excluded_spans: Sequence[Sequence[Span]]):
        """Tokenize ``texts``. Candidates may not overlap their text's ``excluded_spans``."""
        char_offsets = arrays.lengths_to_offsets(
            np.array([len(text) + 1 for text in texts])
        )
        starts, ends, tokens = _tokenize("\n".join(texts))
        token_offsets = starts.searchsorted(char_offsets)
        text_ids = arrays.segment_ids(token_offsets)
        is_eligible = np.ones(len(starts), bool)
        for char_offset, spans in zip(char_offsets, excluded_spans):
            for span in spans:
                first_token = ends.searchsorted(char_offset + span.start, "right")
                is_eligible[
                    first_token : starts.searchsorted(char_offset + span.end)
                ] = False

        self.text_offsets = token_offsets + _CUE_WINDOW * np.arange(
            1, len(token_offsets) + 1
        )
        positions = np.arange(len(starts)) + _CUE_WINDOW * (text_ids + 1)

        def pad(values: np.ndarray, fill_value: int) -> np.ndarray:
            padded = np.full(
                self.text_offsets[-1] + MAX_SPAN_TOKENS + 2, fill_value, values.dtype
            )
            padded[positions] = values
            return padded

        self.text = pad(text_ids, -1)
        self._is_free = pad(is_eligible, False)
        self.start, self.end = (
            pad(offsets - char_offsets[text_ids], 0) for offsets in (starts, ends)
        )
        self._glued = (self.start == np.roll(self.end, 1)) & (
            np.roll(self.text, 1) >= 0
        )
        vocabulary = [*tokens.dictionary.to_numpy(zero_copy_only=False), ""]
        token_ids = pad(tokens.indices.to_numpy().astype(np.int64), -1)
        self._traits = {
            name: values[token_ids]
            for name, values in _build_attribute_table(vocabulary).items()
        }
        # Hash of the nearest cue word in the window before each token, or 0 if there is none.
        self._cues, cue_positions = np.zeros_like(token_ids), np.flatnonzero(
            self._traits["is_cue"]
        )
        for distance in range(_CUE_WINDOW, 0, -1):
            self._cues[cue_positions + distance] = self._traits["word"][cue_positions]

    def candidates(self, bounds: ScoreBounds | None = None) -> Iterator[Candidates]:
        """Yield candidate spans in size-limited batches, pruned by score ``bounds`` if given."""
        end = self.text_offsets[-1]
        for start in range(_CUE_WINDOW, end, _STARTS_PER_STEP):
            size = min(_STARTS_PER_STEP, end - start)
            start_features = self._opening(np.arange(start, start + size))
            end_features = self._closing(
                np.arange(start, start + size + MAX_SPAN_TOKENS)
            )
            if bounds:
                start_bound = bounds.with_transitions(start_features)
                end_bound = bounds.joint(end_features)
            by_length = []
            for length, mask, inner_features in self._grow(start, size):
                if bounds:
                    upper_bound = (
                        start_bound
                        + end_bound[length : length + size]
                        + bounds.separate(inner_features)
                    )
                    mask = mask & (upper_bound > 0)
                idx = np.flatnonzero(mask)
                features = [f[idx] for f in (*start_features, *inner_features)] + [
                    f[idx + length] for f in end_features
                ]
                by_length.append(
                    (start + idx, start + idx + length, np.stack(features, axis=1))
                )
            yield Candidates(*map(np.concatenate, zip(*by_length)))

    def _grow(self, start: int, size: int) -> Iterator[_Spans]:
        """Extend spans from consecutive start positions, updating their features incrementally."""
        shapes = outlines = outline_bits = num_digits = luhn = shifted_luhn = np.zeros(
            size, np.int64
        )
        is_eligible = is_luhn_valid = np.ones(size, bool)
        for length in range(1, MAX_SPAN_TOKENS + 1):
            last = slice(start + length - 1, start + length - 1 + size)
            token = {name: values[last] for name, values in self._traits.items()}
            is_eligible = is_eligible & self._is_free[last]
            no_space_before = self._glued[last] & (length > 1)
            shapes = _combine_hashes(shapes, no_space_before, token["shape"])
            outlines = _combine_hashes(outlines, no_space_before, token["outline"])
            outline_bits = outline_bits | token["part"]
            num_digits = num_digits + token["digits"]
            if token["digits"].any():
                # Appending an odd number of digits flips which positions the Luhn checksum doubles.
                flips_parity = (token["digits"] & 1) == 1
                luhn, shifted_luhn = (
                    np.where(flips_parity, shifted_luhn, luhn) + token["luhn"],
                    np.where(flips_parity, luhn, shifted_luhn) + token["shifted_luhn"],
                )
                is_luhn_valid = luhn % 10 == 0
            raw_features = (
                (shapes,),
                (outlines,),
                (outline_bits,),
                (np.full(size, length),),
                (num_digits, outline_bits),
                ((num_digits >= 12) * (1 + is_luhn_valid),),
                (num_digits, is_luhn_valid, outlines),
                (self._cues[start : start + size] != 0, outlines),
            )
            yield _Spans(
                length, is_eligible, _hash_features(_INNER_SALTS, raw_features)
            )

    def _opening(self, start: np.ndarray) -> list[np.ndarray]:
        """Return the features that depend only on a span's start position."""
        word, shape, outline = (
            self._traits[name] for name in ("word", "shape", "outline")
        )
        no_space_before = self._glued
        cue = self._cues[start]
        raw_features = (
            (np.zeros_like(start),),
            (cue,),
            (cue, outline[start - 1]),
            (shape[start],),
            (word[start - 1],),
            (
                outline[start - 1],
                no_space_before[start],
                no_space_before[start - 1] & no_space_before[start],
                outline[start],
            ),
            (
                no_space_before[start],
                no_space_before[start - 1] & no_space_before[start],
            ),
        )
        return _hash_features(_OPENING_SALTS, raw_features)

    def _closing(self, stop: np.ndarray) -> list[np.ndarray]:
        """Return the features that depend only on a span's end position."""
        shape = self._traits["shape"]
        outline = self._traits["outline"]
        no_space_before = self._glued
        raw_features = (
            (shape[stop - 1],),
            (
                outline[stop],
                no_space_before[stop],
                no_space_before[stop + 1] & no_space_before[stop],
                outline[stop - 1],
            ),
            (
                no_space_before[stop],
                outline[stop + 1] * (no_space_before[stop] & no_space_before[stop + 1]),
            ),
        )
        return _hash_features(_CLOSING_SALTS, raw_features)


@cache
def _character_classes() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    classes = _SPACE * np.strings.isspace(
        characters
    ) + _ALPHANUMERIC * np.strings.isalnum(characters)
    return classes.astype(np.uint8)


def _tokenize(text: str) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Return the start offsets, end offsets and dictionary-encoded text of the tokens."""
    code_points = arrays.code_points(text)
    classes = _character_classes()[code_points]
    is_non_space = classes != _SPACE
    is_alnum = classes == _ALPHANUMERIC
    is_continuation = np.zeros(len(code_points) + 1, bool)
    is_continuation[1:-1] = is_alnum[:-1] & is_alnum[1:]
    starts = np.flatnonzero(is_non_space & ~is_continuation[:-1])
    ends = np.flatnonzero(is_non_space & ~is_continuation[1:]) + 1
    utf8_bytes = np.frombuffer(
        code_points[is_non_space].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    byte_offsets = np.append(
        np.flatnonzero((utf8_bytes & 0xC0) != 0x80), len(utf8_bytes)
    )
    tokens = arrays.to_binary(
        utf8_bytes, byte_offsets[arrays.lengths_to_offsets(ends - starts)]
    )
    return starts, ends, tokens.view(pa.string()).dictionary_encode()


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    return reduce(lambda acc, part: acc * _HASH_FACTOR + part, parts)


def _hash_features(
    salts: np.ndarray, raw_features: Sequence[tuple]
) -> list[np.ndarray]:
    return [
        _combine_hashes(salts[i : i + 1], *parts)
        for i, parts in enumerate(raw_features)
    ]


def _build_attribute_table(tokens: list[str]) -> dict[str, np.ndarray]:
    """Return each token's lowercase hash (``word``) and its ``_TOKEN_ATTRIBUTES``."""
    words = [token.lower() for token in tokens]
    canonical = pa.array(list(map(_canonical_token, tokens, words))).dictionary_encode()
    attributes = np.array(
        [_traits(token) for token in canonical.dictionary.to_pylist()], np.int64
    )
    table = dict(zip(_TOKEN_ATTRIBUTES, attributes.T[:, canonical.indices.to_numpy()]))
    return {"word": np.fromiter(map(_hash, words), np.int64, len(words)), **table}


def _canonical_token(token: str, word: str) -> str:
    """Return a token with the same ``_TOKEN_ATTRIBUTES``; for ordinary words, only case matters."""
    if (
        token.isalpha()
        and len(token) < _LONG_TOKEN
        and word not in _LITERAL_SHAPE_WORDS
    ):
        return "x" if token.islower() else "X" if token.isupper() else "Xx"
    return token


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


@lru_cache(maxsize=1 << 16)
def _traits(token: str) -> tuple[int, ...]:
    """Return the token's attribute values in ``_TOKEN_ATTRIBUTES`` order."""
    digits = token if token.isascii() and token.isdigit() else ""
    shape, outline = map(_hash, _token_shapes(token))
    checksums = luhn_sum(digits), luhn_sum(f"{digits}0")
    return (
        shape,
        outline,
        1 << outline % 63,
        token.lower() in CUES,
        len(digits),
        *checksums,
    )


def _token_shapes(token: str) -> tuple[str, str]:
    """Return a token's fine-grained shape and its coarse shape (``outline``)."""
    if not token.isalnum() or token.lower() in _LITERAL_SHAPE_WORDS:
        return token.lower(), (
            "street" if token.title() in STREET_WORDS else token.lower()
        )
    if token.isascii() and token.isdigit():
        return f"digits {min(len(token), 20)}", "octet" if is_octet(token) else "number"
    size = (
        "long"
        if len(token) >= _LONG_TOKEN
        else "medium" if len(token) >= 8 else "short"
    )
    if size == "long" and token.startswith(KEY_PREFIXES):
        return "access key", "access key"
    if token.isalpha() and size != "long":
        case = (
            "lower"
            if token.islower()
            else "upper" if token.isupper() else "capitalised"
        )
        return case, "lower" if token.islower() else "capitalised"
    alphabet = "hex" if re.fullmatch("[0-9a-fA-F]+", token) else "mixed"
    return f"{size} {alphabet}", f"{size} code"
