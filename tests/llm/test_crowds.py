from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from stakeline.llm import crowds

THRESHOLD = Fraction(4, 5)
COMMON_SHINGLES = range(90)
BLOCK_MEMBERS = 10


def perturb_shingles(shingles, replacements, rng: Random) -> set[int]:
    """Return the shingles with a random subset swapped for ``replacements``."""
    retained = rng.sample(sorted(shingles), len(shingles) - len(replacements))
    return {*retained, *replacements}


def tiles_by_node(
    spark, shingle_sets: list[set[int]], n_anchored: int
) -> dict[int, set[int]]:
    """Assign tiles for a single candidate group whose first ``n_anchored`` members are anchored."""
    table = pa.table(
        {"node": range(len(shingle_sets)), "shingles": list(map(sorted, shingle_sets))}
    )
    shingles_df = spark.createDataFrame(table)
    members_df = shingles_df.selectExpr(
        "0L AS hub",
        "node",
        f"node < {n_anchored} AS anchored",
        "bigint(size(shingles)) AS n_shingles",
        "1 AS weight",
    )
    tiles = defaultdict(set)
    for assignment in crowds.assign_tiles(
        members_df, shingles_df, THRESHOLD, BLOCK_MEMBERS
    ).collect():
        tiles[assignment.node].update(assignment.tiles)
    return tiles


def find_unanchored_edges(
    sets: list[set[int]], n_anchored: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if b >= n_anchored
        and Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= THRESHOLD
    ]


@pytest.mark.parametrize("few_blocks", [0, 100])
def test_similar_pairs_share_a_tile(spark, monkeypatch, few_blocks):
    monkeypatch.setattr(crowds, "FEW_BLOCKS", few_blocks)
    rng = Random(0)
    # Small sets drawn from few distinct shingles put many pairs right at the Jaccard threshold.
    shingle_sets = [set(rng.sample(range(12), rng.randint(1, 11))) for _ in range(380)]
    tiles = tiles_by_node(spark, shingle_sets, 60)
    edges = find_unanchored_edges(shingle_sets, 60)
    assert len(edges) > 1000
    assert all(tiles[a] & tiles[b] for a, b in edges)


def test_members_sharing_rare_shingles_are_assigned_to_few_tiles(spark):
    rng = Random(0)
    shingle_sets = [
        perturb_shingles(COMMON_SHINGLES, [100 + i], rng) for i in range(200)
    ]
    for start in range(1000, 5000, 20):
        variant = perturb_shingles(COMMON_SHINGLES, range(start, start + 12), rng)
        shingle_sets += variant, perturb_shingles(variant, [start + 12], rng)
    # Based on set size alone, any member could match this truncated set.
    shingle_sets.append(set(COMMON_SHINGLES[:75]))

    tiles = tiles_by_node(spark, shingle_sets, 200)
    edges = find_unanchored_edges(shingle_sets, 200)
    assert len(edges) >= 200
    assert all(tiles[a] & tiles[b] for a, b in edges)
    tile_sizes = Counter(tile for node_tiles in tiles.values() for tile in node_tiles)
    assert tile_sizes.total() < 4 * len(shingle_sets)
    assert max(tile_sizes.values()) < 5 * BLOCK_MEMBERS
