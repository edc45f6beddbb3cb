"""Blocking and candidate pruning for *crowds*: near-duplicate groups too large for one task.

Members already connected to the crowd's hub are *anchored* and need no further comparison with each
other. Unanchored members could match any member. Both kinds are hash-partitioned into blocks, and a
*tile* compares the members of two blocks. A pair is pruned only when a bound proves it is below the
similarity threshold, so pruning adds no false negatives.

``members`` has the columns ``hub``, ``node``, ``anchored`` and ``n_shingles``; ``shingle_sets``
holds the ``shingles`` of each ``node``.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeline.llm.shingle_sets import meets_jaccard_threshold
from stakeline.operators.relational import lookup_join
from stakeline.session import materialize_as_parquet

# Replicating each shingle set to this many tiles costs about as much as prefix filtering.
FEW_BLOCKS = 8
_SHINGLE = ["hub", "shingle"]
_SEAT = ["hub", "node", "anchored"]


def node_block_id(n_blocks: Column) -> Column:
    """Hash ``node`` into one of ``n_blocks`` blocks."""
    return F.pmod(F.xxhash64("node"), n_blocks)


def prune_unlinkable_members(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop unanchored members that cannot match any other member of their crowd.

    The Jaccard upper bound uses two facts: shingles unique to a member cannot be in an overlap, and
    every member has at least the crowd's ``smallest`` number of shingles.
    """
    doc_freqs = (
        _explode_shingles(members, shingle_sets)
        .groupBy(*_SHINGLE)
        .agg(F.count("*").alias("n"), F.min("node").alias("node"))
    )
    unique_counts = (
        doc_freqs.where("n = 1")
        .groupBy("hub", "node")
        .agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    can_match = meets_jaccard_threshold(
        max_overlap, F.col("n_shingles"), F.greatest("smallest", max_overlap), threshold
    )
    return members.join(unique_counts, ["hub", "node"], "left").where(
        F.col("anchored") | can_match
    )


def assign_tiles(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Assign ``tiles`` so that each unanchored member is compared with all its possible matches.

    The total ``weight`` of the members in a block is about ``block_size``.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("weight"))) / block_size)

    anchored = F.col("anchored")
    n_unanchored_blocks = F.col("loose")
    n_anchored_blocks = F.col("fixed")
    block_counts = members.groupBy("hub").agg(
        count_blocks(~anchored).alias("loose"), count_blocks(anchored).alias("fixed")
    )
    # Unanchored blocks are numbered first.
    block = F.when(
        anchored, n_unanchored_blocks + node_block_id(n_anchored_blocks)
    ).otherwise(node_block_id(n_unanchored_blocks))
    placed = lookup_join(
        members, block_counts.where(n_unanchored_blocks > 0), "hub", "inner"
    ).withColumn("block", block)
    if (
        block_counts.agg(F.zeroifnull(F.max(n_unanchored_blocks))).first()[0]
        <= FEW_BLOCKS
    ):
        return _assign_all_tiles(placed)
    return _assign_tiles_by_prefix(
        _explode_shingles(materialize_as_parquet(placed), shingle_sets), threshold
    )


def _explode_shingles(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return one row per member and ``shingle``."""
    shingle = F.explode("shingles").alias("shingle")
    return members.join(shingle_sets, "node").select(*members.columns, shingle)


def _tile_for_block(other: Column) -> Column:
    """Return the tile id for a member's block and ``other``. At least one must be unanchored."""
    return F.greatest("block", other) * F.col("loose") + F.least("block", other)


def _assign_all_tiles(placed: DataFrame) -> DataFrame:
    n_blocks = F.col("loose") + F.when(F.col("anchored"), 0).otherwise(F.col("fixed"))
    other_blocks = F.array_remove(F.sequence(F.lit(0), n_blocks - 1), F.col("block"))
    return placed.select(
        *_SEAT, F.transform(other_blocks, _tile_for_block).alias("tiles")
    )


def _assign_tiles_by_prefix(
    member_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign an unanchored member only to tiles with blocks containing one of its prefix shingles.

    The members containing those shingles are assigned to the same tiles. Members are joined to
    blocks rather than to each other, which avoids generating member pairs.
    """
    other_block = F.col("block").alias("other")
    prefixes = materialize_as_parquet(_prefix_shingles(member_shingles, threshold))
    size_bounds = prefixes.groupBy(*_SHINGLE).agg(F.max("largest").alias("largest"))
    candidates = materialize_as_parquet(
        lookup_join(member_shingles, size_bounds, _SHINGLE, "inner")
        .where("n_shingles <= largest")
        .select(*_SEAT, "block", "loose", "shingle", "n_shingles")
    )
    prefix_blocks = prefixes.groupBy(*_SHINGLE, other_block).agg(
        F.max("largest").alias("largest")
    )
    candidate_blocks = candidates.groupBy(*_SHINGLE, other_block).agg(
        F.min("n_shingles").alias("n_shingles")
    )
    return (
        lookup_join(prefixes, candidate_blocks, _SHINGLE, "inner")
        .unionByName(lookup_join(candidates, prefix_blocks, _SHINGLE, "inner"))
        .where("n_shingles <= largest")
        .select(*_SEAT, F.array(_tile_for_block(F.col("other"))).alias("tiles"))
        .distinct()
    )


def _prefix_shingles(member_shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each unanchored member's prefix: its rarest shingles, of which a match must have one.

    A candidate that lacks all rarer shingles can share only the current one and more frequent ones.
    This gives ``largest``, an upper bound on its size (the positional filter of Xiao et al., 2008).
    """
    doc_freqs = (
        member_shingles.groupBy(*_SHINGLE)
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    shared_shingles = lookup_join(
        member_shingles.where("NOT anchored"), doc_freqs, _SHINGLE, "inner"
    )
    # Each window partition holds only one document's shingles.
    frequency_window = Window.partitionBy("hub", "node").orderBy(
        F.desc("holders"), "shingle"
    )
    overlap = F.col("overlap")
    size = F.col("n_shingles")
    max_union_size = F.expr(
        f"overlap * {threshold.denominator} DIV {threshold.numerator}"
    )
    max_candidate_size = (max_union_size + overlap - size).alias("largest")
    return (
        shared_shingles.withColumn(
            "overlap", F.row_number().over(frequency_window).cast("long")
        )
        .where(meets_jaccard_threshold(overlap, size, overlap, threshold))
        .select(*_SEAT, "block", "loose", "shingle", max_candidate_size)
    )
