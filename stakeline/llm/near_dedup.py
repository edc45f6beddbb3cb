"""Near-duplicate detection with HyperMinHash.

1. Sketch every text and deduplicate identical shingle sets into a single graph *node*.
2. Assign nodes to buckets by LSH banding of the registers. The best-connected node of a bucket is
   its *hub*, and all buckets with the same hub form a *neighbourhood*, so each set is shuffled
   roughly once instead of once per band.
3. Cluster each *tile* (a partition of a neighbourhood) in one task, filtering pairs by band match,
   collision-corrected estimate, then exact Jaccard similarity. Emit one edge per node, not per pair.
4. Split neighbourhoods too large for one tile into blocks, replicating the hub to each. Members not
   connected to the hub in their block are then compared with those sharing their rarest shingles
   (``crowds``). Large duplicate clusters thus take linear work, and no candidate pair is lost.
5. Compute the connected components of the edges with joins (``components``).
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeline.llm import arrays, crowds, hyperminhash
from stakeline.llm.components import connected_components
from stakeline.llm.corpus import (
    IDENTITY_TYPE,
    select_texts_with_identity,
    filter_and_deduplicate,
    broadcast_if_small,
)
from stakeline.llm.shingle_sets import (
    SketchedSets,
    cluster_sets,
    meets_jaccard_threshold,
    sketch_texts,
)
from stakeline.llm.tasks import Batches, map_batches, map_groups
from stakeline.operators.relational import first_per_key, lookup_join
from stakeline.session import shuffle_partitions, materialize_as_parquet

# Per-node overhead added to the shingle count, which caps the number of small nodes in a tile.
_SKETCH_WEIGHT = 256
# Below this size, processing a block takes no longer than starting a task.
_MIN_BLOCK_SIZE = 40_000


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Two documents share an edge if the Jaccard similarity of their word shingle sets, after ASCII
    lowercasing, is at least ``threshold``. Returns one row per input row: ``doc_id``,
    ``n_shingles``, the component's smallest id as ``component_id``, ``kept`` and the row's
    ``identity``.

    Null or blank texts have no shingles and no edges; long texts are not truncated. Non-null ids
    take precedence over null ids, duplicate rows get the same result, and empty input returns no
    rows. Extra columns are dropped regardless of their names.

    Args:
        miss_rate: false negative rate of LSH banding for a pair exactly at the threshold. It falls
            steeply for more similar pairs.
        block_shingles: maximum shingles per block. Bounds memory without affecting the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    band_width = hyperminhash.band_width(threshold, miss_rate)
    sketch_fn = partial(
        sketch_texts, shingle_words=shingle_words, band_width=band_width
    )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)

    texts = select_texts_with_identity(docs)
    sketches = _compute_sketches(texts, sketch_fn)
    members = _build_neighbourhoods(sketches)
    shingle_sets = _compute_shingle_sets(
        texts, sketches.join(members, "node", "left_semi"), sketch_fn
    )
    edges = _find_edges(members, shingle_sets, exact_threshold, block_shingles)
    return _label_duplicates(
        sketches, connected_components(edges.select("node", "root"))
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one unmodified row per ``find_near_duplicates`` component, even if that row repeats."""
    return filter_and_deduplicate(
        docs, find_near_duplicates(docs, threshold, shingle_words)
    )


def _compute_sketches(texts: DataFrame, sketch_fn: partial[SketchedSets]) -> DataFrame:
    """Compute a shingle set digest, LSH band keys and a unique ``node`` id for each row."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches, arrays.SMALL_SLICE_BYTES):
            sets = sketch_fn(batch["text"])
            packed_sets = arrays.to_binary(sets.shingles, sets.offsets).to_pylist()
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    "set_id": pa.array(
                        map(xxhash.xxh3_128_digest, packed_sets), pa.binary()
                    ),
                    "n_shingles": np.diff(sets.offsets),
                    "bands": arrays.to_lists(*arrays.matrix_to_ragged(sets.bands)),
                }
            )

    schema = (
        f"identity {IDENTITY_TYPE}, set_id binary, n_shingles long, bands array<long>"
    )
    sketches = map_batches(texts, sketch_batches, schema)
    return materialize_as_parquet(
        sketches.withColumn("node", F.monotonically_increasing_id())
    )


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Pair each ``hub`` with every ``node`` in its buckets, dropping nodes that share no bucket."""
    nodes = first_per_key(sketches.where("n_shingles > 0"), ["set_id"], ["node"])
    entries = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = (
        entries.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    )
    # A node has one entry per band, so each window partition is small.
    connectivity = F.sum("crowd").over(Window.partitionBy("node"))
    collisions = materialize_as_parquet(
        lookup_join(entries, buckets, "bucket", "inner").withColumn(
            "pull", connectivity
        )
    )
    hubs = collisions.groupBy("bucket").agg(
        F.max(F.struct("pull", "node"))["node"].alias("hub")
    )
    members = lookup_join(collisions, hubs, "bucket", "inner").select(
        "hub", "node", "n_shingles"
    )
    return materialize_as_parquet(members.distinct())


def _compute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, sketch_fn: partial[SketchedSets]
) -> DataFrame:
    """Recompute shingle sets for candidate nodes only, since sets are larger than their texts."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches, arrays.SMALL_SLICE_BYTES):
            sets = sketch_fn(batch["text"])
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": arrays.to_lists(
                        sets.shingles.view(np.int64), sets.offsets
                    ),
                    "registers": arrays.to_binary(
                        *arrays.matrix_to_ragged(sets.registers)
                    ),
                    "bands": arrays.to_binary(*arrays.matrix_to_ragged(sets.bands)),
                }
            )

    candidate_texts = texts.join(
        broadcast_if_small(
            materialize_as_parquet(candidates.select("identity", "node"))
        ),
        "identity",
    )
    schema = "node long, shingles array<long>, registers binary, bands binary"
    return materialize_as_parquet(
        map_batches(
            candidate_texts.select("node", "text").distinct(), shingle_batches, schema
        )
    )


def _find_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    max_block_size: int,
) -> DataFrame:
    """Return edges that span the connected components within each neighbourhood."""
    weight = F.col("n_shingles") + _SKETCH_WEIGHT
    # Cap blocks at one partition's share of the work so that parallelism scales with the cluster.
    total_weight = members.agg(F.zeroifnull(F.sum(weight))).first()[0]
    weight_per_partition = total_weight // shuffle_partitions(members.sparkSession)
    block_size = min(max_block_size, max(weight_per_partition, _MIN_BLOCK_SIZE))
    hub_stats = members.groupBy("hub").agg(
        F.ceil(F.sum(weight) / block_size).alias("blocks"),
        F.min("n_shingles").alias("smallest"),
    )
    members_with_stats = materialize_as_parquet(
        lookup_join(members, hub_stats, "hub", "inner")
    )

    is_hub = F.col("node") == F.col("hub")
    num_blocks = F.col("blocks")
    all_blocks = F.sequence(F.lit(0), num_blocks - 1)
    node_block = F.array(crowds.node_block_id(num_blocks))
    tiles = F.when(is_hub, all_blocks).otherwise(node_block)
    assignments = members_with_stats.select(
        "hub", "node", is_hub.alias("anchored"), tiles.alias("tiles")
    )
    edges = materialize_as_parquet(
        _find_tile_edges(assignments, shingle_sets, threshold)
    )

    split_members = members_with_stats.where("blocks > 1")
    if split_members.isEmpty():
        return edges
    connected_to_hub = edges.where("root = hub").select(
        "hub", "node", F.lit(True).alias("reached")
    )
    flagged_members = split_members.join(
        connected_to_hub, ["hub", "node"], "left"
    ).withColumn("anchored", is_hub | F.col("reached").isNotNull())
    candidates = materialize_as_parquet(
        crowds.prune_unlinkable_members(
            flagged_members, shingle_sets, threshold
        ).withColumn("weight", weight)
    )
    extra_assignments = crowds.assign_tiles(
        candidates, shingle_sets, threshold, block_size
    )
    return edges.unionByName(
        _find_tile_edges(extra_assignments, shingle_sets, threshold)
    )


def _find_tile_edges(
    assignments: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Link each ``node`` in a tile to its ``root`` (the hub if connected to an anchored member)."""

    def cluster_tile(batches: Batches) -> Batches:
        tile = pa.concat_batches(list(batches)).sort_by([("anchored", "descending")])
        registers = arrays.from_binary(tile["registers"], np.uint16)[0].reshape(
            len(tile), -1
        )
        bands = arrays.from_binary(tile["bands"], np.int64)[0].reshape(len(tile), -1)
        tile_sets = SketchedSets(*arrays.from_lists(tile["shingles"]), registers, bands)
        is_anchored = tile["anchored"].to_numpy(zero_copy_only=False)
        hubs = tile["hub"].to_numpy()
        nodes = np.where(is_anchored, hubs, tile["node"].to_numpy())
        roots = nodes[cluster_sets(tile_sets, np.count_nonzero(is_anchored), threshold)]
        yield pa.record_batch({"hub": hubs, "node": nodes, "root": roots}).filter(
            nodes != roots
        )

    tile_members = (
        assignments.join(shingle_sets, "node")
        .withColumn("tile", F.explode("tiles"))
        .drop("tiles")
    )
    return map_groups(
        tile_members, ["hub", "tile"], cluster_tile, "hub long, node long, root long"
    )


def _label_duplicates(sketches: DataFrame, components: DataFrame) -> DataFrame:
    docs = sketches.select(
        "identity.doc_id", "n_shingles", "identity", "set_id", "node"
    )
    nodes = (
        docs.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("node").alias("node"), F.min("doc_id").alias("first_id"))
    )
    nodes_with_root = nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    canonical_ids = nodes_with_root.groupBy("root").agg(
        F.min("first_id").alias("leader")
    )
    canonical_id_by_set = lookup_join(
        nodes_with_root, canonical_ids, "root", "inner"
    ).select("set_id", "leader")
    component_id = F.coalesce("leader", "doc_id")
    return lookup_join(docs, canonical_id_by_set, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        "identity",
    )
