r"""Split texts into the pieces (pre-tokens) within which byte-level BPE merges are applied.

Pieces are matches of the standard GPT-2 pattern, computed for all texts at once by comparing the
classes of adjacent characters::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from stakeline.llm import arrays

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
# Higher Unicode planes contain no letters, numbers or whitespace.
_SCRIPT_POINTS = 4 << 16


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point, using ``tokenizers`` to match its Unicode version."""
    code_points = np.arange(_SCRIPT_POINTS, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_WHITE, r"\s+"),
    ):
        matches = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
            all_chars
        )
        for _, (start, stop) in matches:
            classes[start:stop] = char_class
    return classes


class PreTokenizer:
    """Splits texts into pieces, keeping each added token as a separate piece."""

    def __init__(self, added_tokens: list[str]):
        self._classes = _character_classes()
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def cut(self, texts: list[str]) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the UTF-8 bytes of all pieces and the offsets of each text's pieces."""
        # Splitting on a capture group puts the added tokens at odd indices in each text's segments.
        segments = [self._added.split(text) for text in texts]
        is_added = np.array(
            [i % 2 for parts in segments for i in range(len(parts))], bool
        )
        boundaries = arrays.lengths_to_offsets(
            np.fromiter(map(len, chain.from_iterable(segments)), np.int64)
        )

        joined = "".join(texts)
        starts = self._piece_starts(arrays.code_points(joined), boundaries)
        for start, stop in zip(boundaries[:-1][is_added], boundaries[1:][is_added]):
            starts[start + 1 : stop] = False

        utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
        byte_starts = np.append(utf8_bytes >> 6 != 0b10, True)
        byte_starts[byte_starts.copy()] = starts
        text_boundaries = boundaries[
            arrays.lengths_to_offsets(np.fromiter(map(len, segments), np.int64))
        ]
        pieces = arrays.to_binary(utf8_bytes, np.flatnonzero(byte_starts))
        return pieces, np.flatnonzero(starts).searchsorted(text_boundaries)

    def _piece_starts(
        self, code_points: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of piece starts, plus an end sentinel. No piece crosses a boundary."""
        classes = self._classes[code_points]
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[boundaries] = True
        starts = is_boundary.copy()
        starts[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        # Split off the last whitespace character before other text; a space attaches to that text.
        starts[:-2] |= (
            (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_boundary[1:-1]
        )

        apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:-1])
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            starts[matches + 1], starts[matches + len(contraction)] = False, True
        return starts
