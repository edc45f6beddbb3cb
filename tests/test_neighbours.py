"""Tests for vector search and the cell index against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from stakeline.functions import matrices
from stakeline.operators import neighbours, retrieval
from stakeline.operators.cells import (
    SEARCH_SETTLED,
    build_cells,
    build_exact_search_index,
)
from stakeline.plans import vector_index
from stakeline.queries import retrieval as queries
from stakeline.queries.dataset import table
from stakeline.schemas import PASSAGES, REQUESTS
from tests.builders import make_embedding, make_df, collect_records, values
from tests.comparing import assert_same_rows, get_physical_plan, shuffled_bytes


def generate_vectors(distribution: str, count: int, seed: int) -> np.ndarray:
    """Generate synthetic vectors: clustered by topic, unclustered, or one-third duplicates."""
    rng = np.random.default_rng(seed)
    noise = rng.normal(size=(count, 64))
    if distribution == "uniform":
        return noise
    vectors = (
        np.random.default_rng(0).normal(size=(9, 64))[rng.integers(9, size=count)]
        + noise / 3
    )
    if distribution == "copies":
        vectors[::3] = 1.0
    return vectors


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(1 - unit(left) @ unit(right).T, 0).round(6)


def make_embeddings_df(spark, id_column: str, vectors: np.ndarray):
    embeddings = pa.array(vectors.tolist(), pa.list_(pa.float64()))
    ids = np.arange(len(vectors))
    return spark.createDataFrame(pa.table({id_column: ids, "embedding": embeddings}))


def found(matches) -> list[tuple]:
    rows = collect_records(matches, "query_id", "place")
    return [(row["query_id"], row["item_id"], row["distance"]) for row in rows]


def brute_force_topk(
    query_vecs: np.ndarray, item_vecs: np.ndarray, k: int, within: float = 2
) -> list[tuple]:
    return [
        (query, item, distances[item])
        for query, distances in enumerate(cosine_distances(query_vecs, item_vecs))
        for item in np.argsort(distances, kind="stable")[:k]
        if distances[item] <= within
    ]


@pytest.mark.parametrize(
    ("cell_rows", "tile_rows"), [(5000, 20_000), (1, 25), (60, 250)]
)
@pytest.mark.parametrize(
    ("shape", "count", "k", "within"),
    [
        ("topics", 400, 5, 2),
        ("uniform", 400, 40, 2),
        ("copies", 400, 5, 2),
        ("topics", 400, 1, 0.07),
        ("uniform", 3, 5, 2),
        ("uniform", 0, 5, 2),
    ],
)
def test_exact_search(spark, cell_rows, tile_rows, shape, count, k, within):
    query_vecs = generate_vectors(shape, 90, seed=1)
    item_vecs = generate_vectors(shape, count, seed=2)
    index = build_cells(
        make_embeddings_df(spark, "item_id", item_vecs), SEARCH_SETTLED, cell_rows
    )
    matches = neighbours.exact_top_k(
        make_embeddings_df(spark, "query_id", query_vecs), index, k, within, tile_rows
    )
    assert found(matches) == brute_force_topk(query_vecs, item_vecs, k, within)


def test_exact_search_across_multiple_item_blocks(spark):
    query_vecs = generate_vectors("copies", 150, seed=1)[:, :4]
    item_vecs = generate_vectors("copies", 40_000, seed=2)[:, :4]
    index = build_exact_search_index(make_embeddings_df(spark, "item_id", item_vecs))
    matches = neighbours.exact_top_k(
        make_embeddings_df(spark, "query_id", query_vecs), index, 5
    )
    assert found(matches) == brute_force_topk(query_vecs, item_vecs, 5)


def test_searching_all_cells_has_bounded_shuffle_size(spark):
    query_vecs = generate_vectors("uniform", 900, seed=1)
    item_vecs = generate_vectors("uniform", 900, seed=2)
    index = build_cells(make_embeddings_df(spark, "item_id", item_vecs), SEARCH_SETTLED)
    with shuffled_bytes(spark) as shuffle_sizes:
        matches = found(
            neighbours.exact_top_k(
                make_embeddings_df(spark, "query_id", query_vecs), index, 5, 2, 300
            )
        )
    assert matches == brute_force_topk(query_vecs, item_vecs, 5)
    assert 0 < sum(shuffle_sizes) < 5 * (query_vecs.nbytes + item_vecs.nbytes)


def test_items_are_not_shuffled_when_cell_pruning_is_ineffective(spark):
    query_vecs = generate_vectors("uniform", 300, seed=1)
    item_vecs = generate_vectors("uniform", 6000, seed=2)
    index = build_cells(
        make_embeddings_df(spark, "item_id", item_vecs), SEARCH_SETTLED, 1000
    )
    with shuffled_bytes(spark) as shuffle_sizes:
        matches = found(
            neighbours.exact_top_k(
                make_embeddings_df(spark, "query_id", query_vecs), index, 5, 2, 150
            )
        )
    assert matches == brute_force_topk(query_vecs, item_vecs, 5)
    assert 0 < sum(shuffle_sizes) < item_vecs.nbytes / 2


@pytest.mark.parametrize(
    ("shape", "cells_help"), [("topics", True), ("uniform", False)]
)
def test_cells_are_used_when_they_prune_most_items(spark, shape, cells_help):
    index = build_cells(
        make_embeddings_df(spark, "item_id", generate_vectors(shape, 400, seed=2)),
        SEARCH_SETTLED,
    )
    queries_df = make_embeddings_df(
        spark, "query_id", generate_vectors(shape, 90, seed=1)
    )
    assert neighbours._is_pruning_ineffective(queries_df, index, 5, 2) != cells_help


@pytest.mark.parametrize("spread", [1e-7, 1e-5, 1e-3])
def test_near_duplicates_below_float32_precision_are_ranked_exactly(spread):
    query_vecs = generate_vectors("uniform", 200, seed=1)
    item_vecs = generate_vectors("uniform", 1, seed=2) + spread * generate_vectors(
        "uniform", 3000, seed=3
    )
    unique_queries = matrices.deduplicate_queries(
        pa.table(
            {
                "query_id": np.arange(len(query_vecs)),
                "embedding": matrices.to_vectors(query_vecs),
            }
        )
    )
    block = pa.table(
        {
            "item_id": np.arange(len(item_vecs)),
            "embedding": matrices.to_vectors(item_vecs),
        }
    )
    matches = {
        tuple(row.values())
        for row in matrices.nearest(unique_queries, block, 5).to_pylist()
    }
    assert matches == set(brute_force_topk(query_vecs, item_vecs, 5))


@pytest.mark.parametrize("scale", [1e-200, 1e200])
def test_search_is_invariant_to_vector_magnitude(spark, scale):
    vectors = {
        1: make_embedding(0, scale),
        2: make_embedding(3 * scale, 4 * scale),
        3: make_embedding(-scale),
        4: make_embedding(),
    }
    passages = make_df(
        PASSAGES, ({"chunk_id": n, "embedding": v} for n, v in vectors.items())
    )
    requests = make_df(
        REQUESTS, [{"request_id": 1, "embedding": make_embedding(scale)}]
    )
    single_query_matches = retrieval.top_k(passages, make_embedding(scale))
    for matches in (single_query_matches, retrieval.top_k_batch(requests, passages)):
        ranked = [
            (row["chunk_id"], row["distance"])
            for row in collect_records(matches, "place")
        ]
        assert ranked == [(2, 0.4), (1, 1.0), (3, 2.0)]


@pytest.mark.parametrize("query", [[], make_embedding(), make_embedding(math.nan)])
def test_rejects_invalid_query_vector(spark, query):
    with pytest.raises(ValueError):
        retrieval.top_k(make_df(PASSAGES, []), query)


@pytest.mark.parametrize("shape", ["topics", "uniform", "copies"])
def test_approximate_search_maintains_recall_across_distributions(spark, shape):
    query_vecs = generate_vectors(shape, 1500, seed=1)
    item_vecs = generate_vectors(shape, 900, seed=2)
    index = build_cells(make_embeddings_df(spark, "item_id", item_vecs))
    queries_df = make_embeddings_df(spark, "query_id", query_vecs)
    matches = found(neighbours.approximate_top_k(queries_df, index, 5, tile_rows=200))
    exact_distances = cosine_distances(query_vecs, item_vecs)
    kth_distances = np.sort(exact_distances)[:, 4]
    assert len({(query, item) for query, item, _ in matches}) == 5 * len(query_vecs)
    assert all(
        distance == exact_distances[query, item] for query, item, distance in matches
    )
    assert (
        np.mean([distance <= kth_distances[query] for query, _, distance in matches])
        >= 0.93
    )


@pytest.mark.parametrize("dataset", ["exported", "awkward"])
def test_approximate_search_recall_on_datasets(spark, request, dataset, tmp_path):
    data_dir = request.getfixturevalue(dataset)
    exact = queries.vector_topk_batch(spark, data_dir).toArrow().to_pandas()
    stored_index = vector_index.open_cell_index(
        table(spark, data_dir, "docs_index"), tmp_path
    )
    for matches in (
        queries.ann_topk_batch(spark, data_dir),
        retrieval.approximate_top_k_batch(
            table(spark, data_dir, "ask_requests"), stored_index
        ),
    ):
        approx = matches.toArrow().to_pandas()
        key_cols = ["request_id", "place"]
        assert sorted(approx[key_cols].values.tolist()) == sorted(
            exact[key_cols].values.tolist()
        )
        kth_distances = approx.request_id.map(
            exact.groupby("request_id").distance.max()
        )
        assert (approx.distance <= kth_distances).mean() >= 0.9


@pytest.mark.parametrize("dataset", ["exported", "awkward"])
def test_cell_centroids_converge(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    cells = queries.ann_index_build(spark, data_dir)
    chunks = (
        cells.join(table(spark, data_dir, "docs_index"), "chunk_id")
        .toArrow()
        .to_pandas()
    )
    vectors = unit(np.stack(chunks.embedding))
    cell_ids, labels = np.unique(chunks.cell, return_inverse=True)
    centroids = np.stack(
        [vectors[labels == cell].mean(axis=0) for cell in range(len(cell_ids))]
    )
    centroid_distances = cosine_distances(vectors, centroids)
    assigned_distances = centroid_distances[np.arange(len(vectors)), labels]
    target_cell_count = math.ceil(math.sqrt(len(vectors)))
    assert cell_ids.max() < target_cell_count <= 2 * len(cell_ids)
    assert chunks.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= centroid_distances.min(axis=1) + 1e-6) >= 0.95
    assert chunks.groupby(chunks.embedding.map(tuple)).cell.nunique().max() == 1


def test_centroid_distances_are_accurate_to_six_decimal_places(spark):
    vectors = unit(generate_vectors("topics", 10_000, seed=4))
    members = collect_records(
        build_cells(make_embeddings_df(spark, "item_id", vectors)).members, "item_id"
    )
    cells = np.array([row["cell"] for row in members])
    centroids = unit(np.stack([vectors[cells == cell].mean(axis=0) for cell in cells]))
    expected = np.maximum(1 - (vectors * centroids).sum(axis=1), 0).round(6)
    assert [row["distance"] for row in members] == expected.tolist()


def test_cell_assignments_do_not_depend_on_partitioning(spark, set_conf):
    items_df = make_embeddings_df(
        spark, "item_id", generate_vectors("copies", 500, seed=3)
    )
    single_partition_index = build_cells(items_df.coalesce(1))
    set_conf("spark.sql.shuffle.partitions", 48)
    indexes = single_partition_index, build_cells(items_df.repartition(7))
    assert_same_rows(*(index.members.select("item_id", "cell") for index in indexes))


@pytest.mark.parametrize("shape", ["topics", "copies"])
def test_recall_curve_counts_true_neighbours_by_cell_rank(spark, shape):
    query_vecs = generate_vectors(shape, 60, seed=1)
    item_vecs = generate_vectors(shape, 400, seed=2)
    index = build_cells(make_embeddings_df(spark, "item_id", item_vecs))
    item_cells = [row["cell"] for row in collect_records(index.members, "item_id")]
    probe_order = np.argsort(-unit(query_vecs) @ index.centres.T).tolist()
    exact = brute_force_topk(query_vecs, item_vecs, 5)
    ranks = np.array(
        [probe_order[query].index(item_cells[item]) + 1 for query, item, _ in exact]
    )

    curve = neighbours.recall_curve(
        make_embeddings_df(spark, "query_id", query_vecs), index, 5
    )
    assert collect_records(curve, "cells") == [
        {
            "cells": nprobe,
            "neighbours": sum(ranks <= nprobe),
            "recall": np.mean(ranks <= nprobe),
        }
        for nprobe in np.unique(ranks)
    ]


def test_recall_curve_does_not_shuffle_queries_to_every_cell(spark):
    query_vecs = generate_vectors("uniform", 1500, seed=1)
    item_vecs = generate_vectors("uniform", 400, seed=2)
    index = build_cells(make_embeddings_df(spark, "item_id", item_vecs), SEARCH_SETTLED)
    with shuffled_bytes(spark) as shuffle_sizes:
        curve = neighbours.recall_curve(
            make_embeddings_df(spark, "query_id", query_vecs), index, 5
        )
        assert values(curve, "neighbours")[-1] == 5 * len(query_vecs)
    assert 0 < sum(shuffle_sizes) < 5 * (query_vecs.nbytes + item_vecs.nbytes)


@pytest.mark.parametrize("dataset", ["exported", "awkward"])
def test_recall_curve_reaches_full_recall(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    last_point = collect_records(queries.ann_recall_curve(spark, data_dir), "cells")[-1]
    assert (
        last_point["neighbours"] == queries.vector_topk_batch(spark, data_dir).count()
    )
    assert last_point["recall"] == 1


def test_single_query_finds_neighbours_beyond_nearest_cells(spark):
    query_vecs = generate_vectors("uniform", 4, seed=1)
    item_vecs = generate_vectors("uniform", 400, seed=2)
    index = build_cells(
        make_embeddings_df(spark, "item_id", item_vecs), SEARCH_SETTLED, 10
    )
    matches = [
        collect_records(retrieval.approximate_top_k(index, query), "place")
        for query in query_vecs
    ]
    expected_ids = [item for _, item, _ in brute_force_topk(query_vecs, item_vecs, 5)]
    assert [row["chunk_id"] for rows in matches for row in rows] == expected_ids


def test_single_query_prunes_partitions_of_stored_index(spark, tmp_path):
    passages = make_embeddings_df(
        spark, "chunk_id", generate_vectors("topics", 400, seed=2)
    )
    index = vector_index.open_cell_index(passages, tmp_path)
    query_vecs = generate_vectors("topics", 1, seed=1)
    expected_ids = [
        item
        for _, item, _ in brute_force_topk(
            query_vecs, generate_vectors("topics", 400, seed=2), 5
        )
    ]
    for nprobe in (None, len(index.sizes)):
        matches = retrieval.approximate_top_k(index, query_vecs[0], cells=nprobe)
        assert [
            row["chunk_id"] for row in collect_records(matches, "place")
        ] == expected_ids
        assert "PartitionFilters: [cell" in get_physical_plan(matches)


@pytest.mark.parametrize("dataset", ["exported", "awkward"])
def test_approximate_search_for_latest_query(
    spark, request, dataset, tmp_path, monkeypatch
):
    data_dir = request.getfixturevalue(dataset)
    kth_distance = values(queries.vector_topk(spark, data_dir), "distance")[-1]
    queries.ann_index_build(spark, data_dir, tmp_path)
    monkeypatch.delattr(vector_index, "build_cells")
    passages = queries.ann_topk(spark, data_dir, tmp_path)
    assert all(values(passages, "source_uri"))
    distances = values(passages, "distance")
    assert len(distances) == 5
    assert sum(distance <= kth_distance for distance in distances) >= 4
