"""Tests for near-duplicate embedding detection, using the full cosine similarity matrix as the reference."""

import numpy as np
import pytest

from reelmart.llm.crowds import count_dense_cluster_links
from reelmart.llm.embedding_dedup import find_near_duplicate_vectors
from reelmart.llm.pass_count import estimate_pass_count
from reelmart.sources.tables import literal_table
from tests.llm.corpus import documents, min_id_per_component
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def _normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _vectors_at_cosine(rng, vectors, cosine):
    """Generate random vectors with exactly the given cosine similarity to the given unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = _normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def _links(vectors):
    adjacency = _normalize(vectors) @ _normalize(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    return adjacency


@pytest.mark.parametrize("lean", [0, 1.5])
def test_high_recall_and_no_false_positives_at_threshold(spark, lean):
    rng = np.random.default_rng(0)
    originals = _normalize(rng.normal(lean, size=(2_000, 64)))
    vectors = np.vstack(
        [
            originals,
            _vectors_at_cosine(rng, originals[:1_000], 0.9001),
            _vectors_at_cosine(rng, originals[1_000:], 0.8999),
        ]
    )
    result_df = find_near_duplicate_vectors(
        documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
    )
    actual = np.array(collect_sorted_rows(result_df, "id", "n_links"))[:, 1]
    expected = _links(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.99


def test_counts_all_links_in_clusters_larger_than_window(spark):
    rng = np.random.default_rng(1)
    centroids = _normalize(rng.normal(size=(3, 32)))
    tight, loose = (
        _vectors_at_cosine(rng, centroids[[i] * 300], cosine)
        for i, cosine in enumerate((0.999, 0.955))
    )
    vectors = np.vstack(
        [tight, loose, centroids[[0] * 50 + [2] * 200], rng.normal(size=(300, 32))]
    )
    adjacency = _links(vectors)
    labels = min_id_per_component(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (node, degree, labels[node], labels[node] == node)
        for node, degree in enumerate(adjacency.sum(axis=1))
    ]
    vectors_df = documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(vectors_df, window=32, crowd_links=8)
        )
        == expected
    )


def test_high_recall_in_dense_minority_cluster(spark):
    rng = np.random.default_rng(3)
    cluster = _vectors_at_cosine(rng, np.eye(64)[[0] * 1_000], 0.85**0.5)
    vectors = np.vstack([cluster, rng.normal(size=(5_000, 64))])
    result_df = find_near_duplicate_vectors(
        documents(spark, list(enumerate(vectors.tolist())), SCHEMA), window=8
    )
    actual = np.array(collect_sorted_rows(result_df, "id", "n_links"))[:, 1]
    expected = _links(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.99


def test_finds_sparse_links_into_and_between_dense_clusters(spark):
    rng = np.random.default_rng(4)
    base_vector = np.eye(64)[[0]]
    clusters = [
        _vectors_at_cosine(rng, centroid[[0] * 1_100], 0.999)
        for centroid in (base_vector, _vectors_at_cosine(rng, base_vector, 0.887))
    ]
    vectors = np.vstack(
        [*clusters, _vectors_at_cosine(rng, base_vector[[0] * 20], 0.895)]
    )
    result_df = find_near_duplicate_vectors(
        documents(spark, list(enumerate(vectors.tolist())), SCHEMA), window=8
    )
    assert collect_sorted_rows(result_df, "id", "n_links") == list(
        enumerate(_links(vectors).sum(axis=1))
    )
    assert collect_sorted_rows(
        result_df.filter("id < 2200").select("component_id").distinct()
    ) == [(0,)]


def test_tiling_counts_each_pair_once(spark):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [
            _vectors_at_cosine(rng, np.eye(8)[[0] * 60], cosine)
            for cosine in (0.9999, 0.93)
        ]
    )
    copies = rng.integers(1, 4, len(vectors))
    rows = [
        (node, 0, vector, int(copies[node]))
        for node, vector in enumerate(vectors.tolist())
    ]
    members_df = literal_table(
        spark,
        rows,
        "node bigint, component bigint, vector array<double>, copies bigint",
    )
    counts_df = (
        count_dense_cluster_links(members_df, 0.9, tile_rows=16)
        .groupBy("node")
        .sum("links")
    )
    assert collect_sorted_rows(counts_df) == list(enumerate(_links(vectors) @ copies))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (10, [1e300, 1e300]),
        (11, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (12, [1.0, 1.0, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (13, [-1.0, 0.0]),
        (13, [-1.0, -0.0]),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(documents(spark, rows, SCHEMA))
    ) == [
        (None, 2, 10, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 0, 12, True),
        (13, 1, 13, True),
        (13, 1, 13, True),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(documents(spark, [], SCHEMA)).count() == 0


def test_pass_count_grows_sublinearly_with_rows_and_increases_with_anisotropy(spark):
    def estimate_passes(num_rows, mean):
        vectors_df = spark.range(num_rows).selectExpr(
            f"transform(sequence(1, 32), n -> {mean} + randn(1)) AS vector"
        )
        return estimate_pass_count(vectors_df, 0.9, 0.001, 128, 0)

    assert (
        estimate_passes(100, 0)
        == 1
        < (passes_2k := estimate_passes(2_000, 0))
        < (passes_20k := estimate_passes(20_000, 0))
        < 3 * passes_2k
    )
    assert estimate_passes(20_000, 1.5) > 2 * passes_20k
