"""Exact deduplication with content-defined chunking, using only Spark SQL functions.

Chunk boundaries depend on content, so identical passages produce identical chunks. Chunks are
deduplicated byte for byte in the only shuffle that carries text, and the result is used to find a
collision-free chunk id length. Each document is then represented by its *recipe*, the ordered list
of its chunk ids. Equal recipes guarantee equal texts without relying on hash collision resistance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeline.llm.corpus import (
    bind,
    select_texts_with_identity,
    filter_and_deduplicate,
)
from stakeline.operators.relational import lookup_join
from stakeline.session import materialize_as_parquet

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"
# A phrase ends with a punctuation mark, or after 256 characters.
_PHRASE = r"(?s)[^.,;!?]{0,255}."
_MAX_CHUNK_FACTOR = 8
_DIGEST_BYTES = 32


def find_exact_duplicates(
    docs: DataFrame, phrases_per_chunk: int = 16, id_bytes: int = 8
) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace runs to one space.

    Returns one row per input row: ``doc_id``, the group's smallest id as ``keep_id``,
    ``group_size``, ``kept``, the ``text_sha256`` of the normalised text, its ``recipe`` and the
    row's ``identity``.

    Null texts are treated as empty, and long texts just have longer recipes. Non-null ids take
    precedence over null ids. Duplicate rows each count towards ``group_size`` and share the same
    ``kept`` value. Empty input returns no rows. Extra columns are dropped regardless of name.

    Args:
        phrases_per_chunk: the mean chunk length in phrases. It does not affect the groups.
        id_bytes: the initial chunk id length. It is doubled until there are no collisions.
    """
    normalised = select_texts_with_identity(docs).withColumn(
        "text", F.regexp_replace("text", _IRREGULAR_WHITESPACE, " ")
    )
    chunks = content_defined_chunks(F.col("text"), phrases_per_chunk)
    width = _find_collision_free_width(
        normalised.select(F.explode_outer(chunks).alias("chunk")), id_bytes
    )
    recipes = materialize_as_parquet(
        normalised.select(
            "identity.doc_id",
            "identity",
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(
                chunks, lambda chunk: F.substring(_digest(chunk), 1, width)
            ).alias("recipe"),
        )
    )
    groups = recipes.groupBy("recipe").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return lookup_join(recipes, groups, "recipe", "left").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        "recipe",
        "identity",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one unchanged row per ``find_exact_duplicates`` group, even if that row is repeated."""
    return filter_and_deduplicate(docs, find_exact_duplicates(docs))


def content_defined_chunks(text: Column, phrases_per_chunk: int) -> Column:
    """Split a text into content-defined chunks that concatenate to the original.

    A chunk starts at each phrase whose hash is a multiple of ``phrases_per_chunk``, so an edit
    shifts no boundaries outside its own chunk. Spans with no such phrase split at a fixed length.
    """
    max_phrases = _MAX_CHUNK_FACTOR * phrases_per_chunk

    def chunk_phrases(phrases: Column) -> Column:
        def is_chunk_start(pos: Column) -> Column:
            return (pos == 1) | (
                F.xxhash64(F.element_at(phrases, pos)) % phrases_per_chunk == 0
            )

        def split_span(start: Column, next_start: Column) -> Column:
            stop = F.coalesce(next_start, F.size(phrases) + 1)
            return F.transform(
                F.sequence(start, stop - 1, F.lit(max_phrases)),
                lambda pos: F.concat_ws(
                    "", F.slice(phrases, pos, F.least(stop - pos, F.lit(max_phrases)))
                ),
            )

        def build_chunks(starts: Column) -> Column:
            return F.flatten(
                F.zip_with(starts, F.slice(starts, 2, F.size(starts)), split_span)
            )

        starts = F.filter(F.sequence(F.lit(1), F.size(phrases)), is_chunk_start)
        return F.when(F.size(phrases) == 0, phrases).otherwise(
            bind(starts, build_chunks)
        )

    return bind(F.regexp_extract_all(text, F.lit(_PHRASE), 0), chunk_phrases)


def _digest(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def _find_collision_free_width(chunks: DataFrame, width: int) -> int:
    """Return a digest prefix length with no collisions, doubling ``width`` as needed."""
    digests = materialize_as_parquet(
        chunks.distinct().select(_digest(F.col("chunk")).alias("digest"))
    )
    while (
        not digests.groupBy(F.substring("digest", 1, width))
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        if width >= _DIGEST_BYTES:
            raise ValueError("Two different chunks have the same SHA-256")
        width = max(1, 2 * width)
    return width
