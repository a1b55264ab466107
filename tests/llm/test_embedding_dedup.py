"""Tests for embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from showtally.errors import NotConvergedError
from showtally.llm.embedding_dedup import find_similar_vectors
from showtally.llm.neighbor_graph import NNDescentConfig
from tests.compare import assert_rows
from tests.llm.reachability import find_connected_components


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "'x' AS vector", "'x' AS node", "NULL AS n_links")


def to_indexed_rows(vectors: np.ndarray) -> list[tuple]:
    return list(enumerate(vectors.tolist()))


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = find_connected_components(np.argwhere(adjacency).tolist())
    return [
        (i, int(adjacency[i].sum()) - 1, roots[i], roots[i] == i)
        for i in range(len(vectors))
    ]


def generate_vector_pairs(
    cosine: float, n_pairs: int, rng: np.random.Generator
) -> np.ndarray:
    bases = np.linalg.qr(rng.normal(size=(n_pairs, 64, 2))).Q
    return np.vstack([bases[:, :, 0], bases @ [cosine, math.sqrt(1 - cosine**2)]])


def test_deduplicates_pairs_clusters_and_edge_case_vectors(spark):
    rng = np.random.default_rng(0)

    def generate_cluster(size: int, noise: float) -> np.ndarray:
        return rng.normal(size=24) + noise * rng.normal(size=(size, 24))

    loose_cluster = generate_cluster(150, 0.3)
    clusters = [generate_cluster(2, 0.2) for _ in range(30)] + [
        generate_cluster(20, 0.1),
        generate_cluster(100, 0.05),
        loose_cluster,
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                *clusters,
                loose_cluster[:9],
                generate_cluster(50, 0),
                generate_cluster(100, 9),
            ]
        )
    )
    nan, inf = math.nan, math.inf
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [inf, 1.0],
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, 1000),
        (None, [1.0, 1.0]),
        (2000, [1e300, 1e300]),
        (2001, [1e-300, 1e-300]),
        (2001, [1e-300, 1e-300]),
        (2002, [1.0, 1.0, 0.0]),
    ]
    embeddings_df = make_embeddings_df(spark, to_indexed_rows(vectors) + edge_case_rows)
    result_df = find_similar_vectors(
        embeddings_df, NNDescentConfig(leaf_size=64), tile_size=40
    )
    assert_rows(
        result_df.drop("audited_recall"),
        brute_force_dedup(vectors)
        + [(vec_id, 0, vec_id, True) for vec_id in [*range(1000, 1008), 2002]]
        + [(2000, 1, 2000, True), (2001, 1, 2000, False)],
    )


def test_nn_descent_finds_neighbors_missed_by_trees(spark):
    vectors = np.random.default_rng(1).normal(size=(500, 5))
    embeddings_df = make_embeddings_df(spark, to_indexed_rows(vectors))
    expected_rows = brute_force_dedup(vectors)
    with pytest.raises(NotConvergedError, match=r"recall is 0\.[0-7]"):
        find_similar_vectors(
            embeddings_df, NNDescentConfig(trees=2, leaf_size=4, max_rounds=1)
        )

    # With min_recall=0, no trees are added after the first two.
    config = NNDescentConfig(trees=2, leaf_size=4, min_recall=0, min_gain=0.1)
    actual_rows = sorted(find_similar_vectors(embeddings_df, config).collect())
    assert all(
        row["n_links"] <= expected[1]
        for row, expected in zip(actual_rows, expected_rows)
    )
    assert sum(row["n_links"] for row in actual_rows) >= 0.95 * sum(
        expected[1] for expected in expected_rows
    )
    assert actual_rows[0]["audited_recall"] >= 0.95


def test_dense_cluster_does_not_mask_missed_pairs_in_recall_audit(spark):
    rng = np.random.default_rng(2)
    dense_cluster = rng.normal(size=64) + 0.01 * rng.normal(size=(1500, 64))
    vectors = np.vstack(
        [
            generate_vector_pairs(0.901, 40, rng),
            dense_cluster,
            rng.normal(size=(3000, 64)),
        ]
    )
    config = NNDescentConfig(trees=4, leaf_size=40, probes=100)
    result_df = find_similar_vectors(
        make_embeddings_df(spark, to_indexed_rows(vectors)), config
    )
    assert result_df.filter("vec_id < 80 AND n_links = 1").count() >= 78


def test_similar_dense_clusters_in_different_leaves_form_one_component(spark):
    rng = np.random.default_rng(3)
    centers = generate_vector_pairs(0.91, 10, rng)
    vectors = np.repeat(centers, 40, axis=0) + 1e-6 * rng.normal(size=(800, 64))
    result_df = find_similar_vectors(
        make_embeddings_df(spark, to_indexed_rows(vectors)),
        NNDescentConfig(trees=1, leaf_size=64),
        tile_size=30,
    )
    assert result_df.filter("kept").count() == 10
    assert_rows(result_df, [(*row, 1.0) for row in brute_force_dedup(vectors)])


def test_empty_input(spark):
    assert find_similar_vectors(make_embeddings_df(spark, [])).isEmpty()
