"""Column expressions for text. Lengths and positions are measured in Unicode code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"

_SENTENCE_BOUNDARY = f"(?<=[.!?])(?=[{WHITESPACE}])"


def trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def pieces(text: Column, chunk_size: int) -> Column:
    """Split text into consecutive chunks of up to ``chunk_size`` characters, in linear time."""
    if chunk_size < 1:
        raise ValueError(f"Cannot cut text into pieces of {chunk_size}")
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk_size:d}}}"), 0)


def first_sentences(text: Column, limit: int) -> Column:
    """Return the first ``limit`` sentences, trimmed.

    A sentence ends at '.', '!' or '?' followed by whitespace.
    """
    sentences = F.split(text, _SENTENCE_BOUNDARY, limit + 1)
    return trim_whitespace(F.array_join(F.slice(sentences, 1, limit), ""))


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercase alphanumeric words in the text."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
