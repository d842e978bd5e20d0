"""Tests for embedding top-k search and near-duplicate clustering against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stockframe.llm import embedding_dedup
from stockframe.llm.embedding_dedup import cluster_embeddings, estimate_num_passes
from stockframe.llm.top_k import SortedLists, top_k
from stockframe.storage import stage
from tests.llm.samples import (
    create_df,
    find_connected_components,
    with_conflicting_columns,
)
from tests.plans import rows_moved

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        candidate_ids = vectors.keys() - {query_id}
        scored = sorted(
            (-sum(map(int.__mul__, vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.parametrize("spread", [1, 3, 1_000, 10**9])
@pytest.mark.parametrize(("rows", "dimensions"), [(1, 2), (7, 1), (200, 2), (200, 9)])
def test_threshold_algorithm_is_exact_with_ties_and_large_values(
    rows, dimensions, spread
):
    matrix = np.random.default_rng(spread).integers(
        -spread, spread + 1, (rows, dimensions)
    )
    ids = np.arange(rows)
    index = SortedLists(ids, matrix)
    vectors = dict(enumerate(matrix.tolist()))
    for query_ids in (ids[:1], ids[1:2], ids[:40]):
        actual = index.search(query_ids, matrix[query_ids], 10).T.tolist()
        expected = brute_force_top_k(vectors, query_ids.tolist(), 10)
        assert sorted(actual) == sorted(
            [query_id, vec_id, score] for query_id, _, vec_id, score in expected
        )


def test_search_terminates_early():
    matrix = np.random.default_rng(0).integers(-1_000, 1_000, (20_000, 2))
    index = SortedLists(np.arange(len(matrix)), matrix)
    index.search(np.array([-1]), np.array([[5, -3]]), 10)
    assert index.scores_computed < len(matrix) / 8


def test_top_k_matches_brute_force_across_blocks(spark):
    matrix = np.random.default_rng(1).normal(size=(400, 6)).round(1)
    matrix[::3] = matrix[0]
    df = with_conflicting_columns(
        create_df(spark, enumerate(matrix.tolist()), SCHEMA), "vector", "score", "rank"
    )
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in enumerate(matrix.tolist())
    }
    result_df = top_k(df.where("vec_id % 4 = 0"), df, block_rows=37)
    assert sorted(result_df.collect()) == brute_force_top_k(
        quantized, range(0, 400, 4), 10
    )


def test_top_k_handles_edge_case_vectors(spark):
    finite_rows = [
        (0, [1.0, 1.0]),
        (1, [0.0, 0.0]),
        (2, [2.0]),
        (2, [2.0]),
        (3, []),
        (4, [-1e300, 0.0]),
        (None, [9.0, 9.0]),
    ]
    df = create_df(spark, [*finite_rows, *enumerate(INVALID_VECTORS, 10)], SCHEMA)
    result_df = top_k(df.where("vec_id = 0 OR vec_id >= 10"), df, scale=2, block_rows=1)
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 8),
        (0, 2, 1, 0),
        (0, 3, 3, 0),
        (0, 4, 4, -(2**63)),
    ]
    assert top_k(df, df.limit(0)).collect() == top_k(df.limit(0), df).collect() == []


def generate_vectors_at_cosine(rng, vectors: np.ndarray, cosines) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    cosines = np.broadcast_to(cosines, len(unit_vectors))[:, None]
    return unit_vectors * cosines + orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    ) * np.sqrt(1 - cosines**2)


def compute_expected_adjacency(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_recalls_pairs_just_above_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(1_000, 48))
    matrix = np.vstack(
        [
            base,
            5 * generate_vectors_at_cosine(rng, base, np.repeat([0.901, 0.899], 500)),
        ]
    )
    rows = sorted(
        cluster_embeddings(
            create_df(spark, enumerate(matrix.tolist()), SCHEMA), window=16
        ).collect()
    )
    actual = np.array([row.n_links for row in rows])
    expected = compute_expected_adjacency(matrix).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum()
    assert all(
        row.component_id == (row.vec_id % 1_000 if row.n_links else row.vec_id)
        for row in rows
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_link_counts_are_exact_for_clusters_much_larger_than_window(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 90)
    monkeypatch.setattr(embedding_dedup, "PASSES_AT_ONCE", 6)
    rng = np.random.default_rng(1)
    tight_centers, loose_centers = (
        np.tile(rng.normal(size=32), (300, 1)) for _ in range(2)
    )
    clusters = [
        tight_centers,
        generate_vectors_at_cosine(rng, tight_centers, 0.995),
        generate_vectors_at_cosine(rng, loose_centers, rng.uniform(0.935, 0.99, 300)),
    ]
    matrix = rng.permutation(np.vstack([*clusters, rng.normal(size=(500, 32))]))
    adjacency = compute_expected_adjacency(matrix)
    component_ids = find_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    rows = cluster_embeddings(
        create_df(spark, enumerate(matrix.tolist()), SCHEMA), window=32
    ).collect()
    assert sorted(rows) == [
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in component_ids
    ]


def compute_expected_clusters(matrix: np.ndarray) -> list[tuple]:
    adjacency = compute_expected_adjacency(matrix)
    component_ids = find_connected_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in component_ids
    ]


def test_finds_all_links_at_boundary_of_large_loose_cluster(spark):
    rng = np.random.default_rng(2)
    cosines = np.append(rng.uniform(0.93, 0.96, 3_000), rng.uniform(0.84, 0.9, 200))
    cluster = generate_vectors_at_cosine(rng, np.ones((len(cosines), 32)), cosines)
    near_duplicates = generate_vectors_at_cosine(rng, cluster[-50:], 0.901)
    matrix = rng.permutation(
        np.vstack([cluster, near_duplicates, rng.normal(size=(300, 32))])
    )
    rows = cluster_embeddings(
        create_df(spark, enumerate(matrix.tolist()), SCHEMA), window=32
    ).collect()
    assert sorted(rows) == compute_expected_clusters(matrix)


@pytest.mark.parametrize("crowd", [0, 700])
def test_exact_comparisons_are_limited_to_dense_regions_for_anisotropic_vectors(
    spark, monkeypatch, crowd
):
    original_links_in_regions = embedding_dedup._links_in_regions
    shuffled_row_counts = []

    def links_in_regions_spy(regions, threshold):
        with rows_moved(spark) as metrics:
            links_df = stage(original_links_in_regions(regions, threshold)).rows
        shuffled_row_counts.append(metrics["shuffled"])
        return links_df

    monkeypatch.setattr(embedding_dedup, "_links_in_regions", links_in_regions_spy)
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 100)
    rng = np.random.default_rng(5)
    base = generate_vectors_at_cosine(rng, np.ones((5_000, 96)), math.sqrt(0.75))
    small_clusters = generate_vectors_at_cosine(
        rng, np.repeat(base[:30], 20, axis=0), 0.97
    )
    large_cluster = generate_vectors_at_cosine(
        rng, np.tile(base[-1], (crowd, 1)), rng.uniform(0.93, 0.99, crowd)
    )
    matrix = np.vstack([base, small_clusters, large_cluster])
    rows = sorted(
        cluster_embeddings(
            create_df(spark, enumerate(matrix.tolist()), SCHEMA)
        ).collect()
    )
    actual = np.array([row.n_links for row in rows])
    expected = compute_expected_adjacency(matrix).sum(axis=1)
    assert (actual <= expected).all() and actual[:5_600].sum() >= 0.99 * expected[
        :5_600
    ].sum()
    assert (actual[5_600:] == expected[5_600:]).all()
    assert (
        len(shuffled_row_counts) == bool(crowd)
        and sum(shuffled_row_counts) < len(matrix) ** 2 / 100 / 2
    )


def test_merges_barely_connected_clusters_without_double_counting_links(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 90)
    rng = np.random.default_rng(3)
    angles = np.radians(np.repeat([0, 27.5, 55, 82.5, 180], [200, 200, 60, 60, 60]))
    centers = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 30)]
    )
    matrix = rng.permutation(generate_vectors_at_cosine(rng, centers, 0.999))
    rows = cluster_embeddings(
        create_df(spark, enumerate(matrix.tolist()), SCHEMA), window=16, passes=3
    ).collect()
    assert sorted(rows) == compute_expected_clusters(matrix)
    assert sum(row.kept for row in rows) == 2


def test_clustering_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1e-300, 0.0]),
        (2, [1e300, 1e290]),
        (2, [1e300, 1e290]),
        (3, [4.0]),
        (4, [-1.0, 0.0]),
    ]
    singleton_rows = list(enumerate([*INVALID_VECTORS, [0.0, 0.0], [0.0, 0.0], []], 10))
    df = with_conflicting_columns(
        create_df(spark, [*valid_rows, *singleton_rows, (None, [1.0, 0.0])], SCHEMA),
        "vector",
        "n_links",
        "kept",
    )
    assert sorted(
        cluster_embeddings(df).collect(), key=lambda row: row.vec_id or 0
    ) == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in (4, *dict(singleton_rows))),
    ]
    assert cluster_embeddings(df.limit(0)).collect() == []


def test_num_passes_grows_sublinearly_with_row_count():
    assert [
        estimate_num_passes(num_rows, 0.9, 256, 0.99)
        for num_rows in (0, 256, 10**5, 10**9)
    ] == [1, 1, 16, 135]


def test_num_passes_adapts_to_maintain_recall_for_anisotropic_vectors(spark):
    rng = np.random.default_rng(5)
    originals = generate_vectors_at_cosine(rng, np.ones((600, 128)), math.sqrt(0.5))
    # Sample each neighbor from the same cone, then rotate it until its similarity to the original just exceeds the threshold.
    neighbors = generate_vectors_at_cosine(rng, np.ones((600, 128)), math.sqrt(0.5))
    neighbors -= originals * (neighbors * originals).sum(axis=1, keepdims=True)
    neighbors = 0.901 * originals + math.sqrt(
        1 - 0.901**2
    ) * neighbors / np.linalg.norm(neighbors, axis=1, keepdims=True)
    matrix = np.vstack([originals, neighbors])
    df = create_df(spark, enumerate(matrix.tolist()), SCHEMA)

    def compute_recall(**options) -> float:
        return (
            sum(
                row.n_links
                for row in cluster_embeddings(df, window=16, **options).collect()
            )
            / expected_link_count
        )

    expected_link_count = compute_expected_adjacency(matrix).sum()
    assert (
        compute_recall(passes=estimate_num_passes(len(matrix), 0.9, 16, 0.99))
        < 0.98
        < compute_recall()
    )


def test_num_passes_increases_with_background_similarity():
    pass_counts = [
        estimate_num_passes(10**6, 0.9, 256, 0.99, {cosine: 1})
        for cosine in (0.0, 0.3, 0.6)
    ]
    assert (
        estimate_num_passes(10**6, 0.9, 256, 0.99, {})
        == pass_counts[0]
        < pass_counts[1]
        < pass_counts[2]
    )
    assert (
        estimate_num_passes(0, 0.9, 256, 0.99)
        == estimate_num_passes(200, 0.9, 256, 0.99, {0.89: 5})
        == 1
    )
