"""Blocked query-item comparison with bounded block sizes, used by the searches in ``neighbours``.

Query-item pairs are never materialized as rows: each task multiplies two blocks of vectors and
emits only the top matches per query, which Spark then merges.

When queries probe few cells, a shuffle replicates each query to the cells it probes. Otherwise
replication would grow with queries times items, so both sides are checkpointed once as blocks and
each task reads the blocks it compares.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.functions import matrices
from stakeline.operators.cells import CellIndex
from stakeline.operators.relational import top_per_key
from stakeline.session import checkpointed, shuffle_partitions

# Approximate maximum number of queries, and of items, that a task compares at a time.
TILE_ROWS = 20_000

# Takes the cosine similarities of queries to the centroids of a range of cells, the queries and
# that range. Returns a mask of the cells that each query must probe.
CellSelector = Callable[[np.ndarray, pa.RecordBatch, slice], np.ndarray]

_TILE_KEYS = ("cell", "shard", "lane")
# Vectors are shuffled to tiles only if the average number of copies per vector is at most this.
_MAX_REPLICATION_FACTOR = 2
_BLOCK_BYTES = 8 << 20
# Maximum number of tasks that compare one query block with the items. Each emits its own top k.
_STRIPES = 8


def with_cells(
    queries: DataFrame, centroids: np.ndarray, selector: CellSelector
) -> DataFrame:
    """Add a ``cells`` column listing the cells that each query must probe."""
    centroids_bc = queries.sparkSession.sparkContext.broadcast(centroids)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_cells = slice(0, len(centroids_bc.value))
        for batch in batches:
            unit_vectors = matrices.to_normalised_matrix(batch["embedding"])
            for rows in matrices.row_blocks(len(batch), len(centroids_bc.value)):
                mask = selector(
                    unit_vectors[rows] @ centroids_bc.value.T, batch[rows], all_cells
                )
                yield batch[rows].append_column("cells", matrices.mask_to_indices(mask))

    return queries.mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, cells array<int>"
    )


def search_cells(
    queries: DataFrame,
    index: CellIndex,
    k: int,
    tile_rows: int = TILE_ROWS,
    selector: CellSelector | None = None,
) -> DataFrame:
    """Return each query's ``k`` nearest items in the cells it probes.

    Tile size stays bounded however skewed the items or queries are. Items beyond a query's distance
    ``bound`` may be omitted. ``queries`` is read several times.

    Args:
        selector: selects the cells to probe. If omitted, ``queries`` must have a ``cells`` column.
    """
    items = index.members
    schema = _matches_schema(queries, items)
    routed = with_cells(queries, index.centres, selector) if selector else queries
    probes = routed.selectExpr("query_id", "embedding", "explode(cells) AS cell")
    tiles, shuffle_rows = _plan_tiles(probes, index.sizes, tile_rows)
    if not len(tiles):
        return top_k_matches(queries.sparkSession.createDataFrame([], schema), k)
    if len(tiles) < len(index.sizes):
        # On a persisted index, partition pruning limits the scan to the probed cells.
        items = items.where(
            f"cell IN ({', '.join(map(str, tiles['cell'].to_pylist()))})"
        )

    num_queries = queries.count()
    num_items = index.sizes[tiles["cell"].to_numpy()].sum()
    if shuffle_rows <= _MAX_REPLICATION_FACTOR * (num_queries + num_items):
        return top_k_matches(_match_tiles(probes, items, tiles, k), k)

    block_rows = min(tile_rows, math.ceil(_BLOCK_BYTES / (8 * index.dimensions)))
    # Sorting by hash co-locates identical query vectors, which are searched once per block.
    hashed = queries.withColumn("hash", F.xxhash64("embedding"))
    sorted_queries = _range_partition_and_sort(
        hashed, math.ceil(num_queries / block_rows), "hash", "query_id"
    )
    query_blocks = _build_blocks(sorted_queries, block_rows, "hash")
    vectors = items.select("cell", "item_id", "embedding")
    if len(tiles) > 1:
        vectors = _range_partition_and_sort(
            vectors, math.ceil(num_items / block_rows), "cell", "item_id"
        )
    item_blocks = _build_blocks(vectors, block_rows, "cell")
    matches = _match_blocks(
        query_blocks, item_blocks, index.centres, selector, k, schema
    )
    return top_k_matches(matches, k)


def _match_tiles(
    probes: DataFrame, items: DataFrame, tiles: pa.Table, k: int
) -> DataFrame:
    """Shuffle and match by cell, salting skewed cells into item shards and query lanes."""
    spark = probes.sparkSession
    # Safe to broadcast: one row per cell, so smaller than the already size-checked centroids.
    tile_plan = F.broadcast(spark.createDataFrame(tiles))
    query_tiles = probes.join(tile_plan, "cell").selectExpr(
        "cell",
        "explode(sequence(0, shards - 1)) AS shard",
        "pmod(xxhash64(query_id), lanes) AS lane",
        "query_id",
        "embedding",
    )
    item_tiles = items.join(tile_plan, "cell").selectExpr(
        "cell",
        "pmod(xxhash64(item_id), shards) AS shard",
        "explode(sequence(0, lanes - 1)) AS lane",
        "item_id",
        # Re-alias to avoid an ambiguous column when queries and items come from the same table.
        "embedding AS embedding",
    )

    def match_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        if len(tile_queries) and len(tile_items):
            return matrices.nearest(
                matrices.deduplicate_queries(tile_queries), tile_items, k
            )
        empty_columns = (
            tile_queries["query_id"][:0],
            tile_items["item_id"][:0],
            pa.array([], pa.float64()),
        )
        return pa.table(empty_columns, ["query_id", "item_id", "distance"])

    # Tiles are small but compute-heavy. An explicit partition count stops AQE from coalescing them.
    grouped_queries, grouped_items = (
        side.repartition(shuffle_partitions(spark), *_TILE_KEYS).groupBy(*_TILE_KEYS)
        for side in (query_tiles, item_tiles)
    )
    return grouped_queries.cogroup(grouped_items).applyInArrow(
        match_tile, _matches_schema(probes, items)
    )


def _range_partition_and_sort(
    df: DataFrame, num_partitions: int, *sort_keys: str
) -> DataFrame:
    return df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def _build_blocks(df: DataFrame, block_rows: int, sort_key: str) -> DataFrame:
    """Checkpoint partitions as blocks of about ``block_rows`` rows, each sorted by ``sort_key``."""

    def serialize_block(block: pa.Table) -> pa.RecordBatch:
        return pa.record_batch({"block": [matrices.packed(block.sort_by(sort_key))]})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            # Avoid splitting a partition that is only slightly larger than one block.
            while sum(map(len, buffer)) > 1.5 * block_rows:
                table = pa.Table.from_batches(buffer)
                yield serialize_block(table[:block_rows])
                buffer = table[block_rows:].to_batches()
        if buffer:
            yield serialize_block(pa.Table.from_batches(buffer))

    return checkpointed(df.mapInArrow(pack_partition, "block binary"))


def _match_blocks(
    query_blocks: DataFrame,
    item_blocks: DataFrame,
    centroids: np.ndarray,
    selector: CellSelector | None,
    k: int,
    schema: str,
) -> DataFrame:
    """Run a block nested-loop search: each task holds a query block and scans an item partition."""
    centroids_bc = query_blocks.sparkSession.sparkContext.broadcast(centroids)

    def match_block_pair(
        queries: pa.RecordBatch, deduped: matrices.Queries, items: pa.RecordBatch
    ) -> Iterator[pa.Table]:
        cells = np.unique(
            items["cell"].to_numpy(), return_index=True, return_counts=True
        )
        for cell, start, size in zip(*cells):
            cell_slice = slice(cell, cell + 1)
            if selector:
                mask = selector(
                    (deduped.units @ centroids_bc.value[cell_slice].T)[deduped.rows],
                    queries,
                    cell_slice,
                )
            else:
                mask = matrices.indices_to_mask(queries["cells"], cell_slice)
            if len(query_indices := np.flatnonzero(mask)):
                matches = matrices.nearest(
                    deduped.take(query_indices), items.slice(start, size), k
                )
                bounds = queries["bound"].take(matches["query_id"])
                yield matches.filter(pc.less_equal(matches["distance"], bounds))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.columns))
        for _, group in groupby(pairs, lambda pair: pair[0].as_py()):
            first_pair = next(group)
            queries = matrices.deserialize_batch(first_pair[1])
            deduped = matrices.deduplicate_queries(
                pa.table(
                    {
                        "query_id": np.arange(len(queries)),
                        "embedding": queries["embedding"],
                    }
                )
            )
            buffer, pending_size = [], 0
            for _, _, item_block in chain([first_pair], group):
                for matches in match_block_pair(
                    queries, deduped, matrices.deserialize_batch(item_block)
                ):
                    buffer.append(matches)
                    pending_size += len(matches) + 1
                    if pending_size > 4 * k * len(queries):
                        buffer = [matrices.merge_top_k(buffer, k)]
                        pending_size = 0
            if buffer:
                top_matches = matrices.merge_top_k(buffer, k)
                query_ids = queries["query_id"].take(top_matches["query_id"])
                yield from top_matches.set_column(0, "query_id", query_ids).to_batches()

    query_side = query_blocks.selectExpr(
        "monotonically_increasing_id() AS lane", "block AS asked"
    )
    item_side = item_blocks.coalesce(_STRIPES).selectExpr("block AS members")
    # The hint pairs the checkpointed partitions directly, so neither side is broadcast or shuffled.
    block_pairs = item_side.crossJoin(query_side.hint("shuffle_replicate_nl"))
    return block_pairs.select("lane", "asked", "members").mapInArrow(
        search_partition, schema
    )


def top_k_matches(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` nearest candidates, with their rank in ``place``."""
    return top_per_key(candidates, ["query_id"], ["distance", "item_id"], k)


def _matches_schema(queries: DataFrame, items: DataFrame) -> str:
    query_type = dict(queries.dtypes)["query_id"]
    item_type = dict(items.dtypes)["item_id"]
    return f"query_id {query_type}, item_id {item_type}, distance double"


def _plan_tiles(
    probes: DataFrame, cell_sizes: np.ndarray, tile_rows: int
) -> tuple[pa.Table, float]:
    """Return the ``shards`` and ``lanes`` counts per probed cell, and the total rows to shuffle."""
    counts = probes.groupBy("cell").count().toArrow()
    query_counts = np.bincount(
        counts["cell"].to_numpy(), counts["count"].to_numpy(), len(cell_sizes)
    )
    cells = np.flatnonzero(cell_sizes * query_counts[: len(cell_sizes)])
    shards, lanes = (
        np.ceil(rows[cells] / tile_rows).astype(int)
        for rows in (cell_sizes, query_counts)
    )
    shuffle_rows = query_counts[cells] @ shards + cell_sizes[cells] @ lanes
    return pa.table({"cell": cells, "shards": shards, "lanes": lanes}), shuffle_rows
