import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import reference_components, table, with_conflicting_columns
from tripflow.llm.embedding_dedup import cluster_embeddings
from tripflow.llm.projection_trees import Forest, unit_vectors

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (normalized @ normalized.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize("shared_direction", [0.0, 1.0])
def test_high_recall_and_no_false_positives_near_threshold(spark, shared_direction):
    rng = np.random.default_rng(10)
    originals = unit_vectors(rng.standard_normal((2000, 32)) + shared_direction)
    vectors = np.vstack(
        [originals, originals + 0.055 * rng.standard_normal(originals.shape)]
    )
    embeddings_df = table(
        spark,
        enumerate((vectors * rng.uniform(1, 9, (4000, 1))).tolist()),
        EMBEDDING_SCHEMA,
    )
    result_df = cluster_embeddings(
        embeddings_df, leaf_size=50, sample_components=20_000
    )
    actual_degrees = np.array([row.n_links for row in sorted(result_df.collect())])
    expected_degrees = exact_adjacency_matrix(vectors).sum(axis=1)
    assert 1000 < expected_degrees.sum() < 4000
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.97 * expected_degrees.sum()


def test_dense_clusters_of_duplicates_and_near_duplicates_have_exact_link_counts(spark):
    rng = np.random.default_rng(11)
    centroids = unit_vectors(rng.standard_normal((3, 16)))
    clusters = [
        centroid + noise_std * rng.standard_normal((250, 16))
        for centroid, noise_std in zip(centroids, (0, 0.02, 0.035))
    ]
    vectors = rng.permutation(np.vstack([*clusters, rng.standard_normal((300, 16))]))
    assert (
        Forest(unit_vectors(vectors), len(vectors), 0.95, 0.9, 20)
        .cores(centroids)
        .all()
    )
    adjacency = exact_adjacency_matrix(vectors)
    component_ids = [
        *map(min, reference_components(len(vectors), np.argwhere(adjacency).tolist()))
    ]
    expected = [
        (n, degree, component_ids[n], component_ids[n] == n)
        for n, degree in enumerate(adjacency.sum(axis=1).tolist())
    ]
    result_df = cluster_embeddings(
        table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA),
        recall=0.9999,
        leaf_size=20,
    )
    assert_same_rows(result_df.collect(), expected)


def test_clusters_with_different_dimensions_are_not_merged(spark):
    rng = np.random.default_rng(13)
    clusters = [
        (1 + 0.01 * rng.standard_normal((100, dim))).tolist() for dim in (8, 12)
    ]
    result_df = cluster_embeddings(
        table(spark, enumerate(clusters[0] + clusters[1]), EMBEDDING_SCHEMA),
        leaf_size=20,
    )
    assert_same_rows(
        result_df.collect(), [(n, 99, n // 100 * 100, n % 100 == 0) for n in range(200)]
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    similar_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (None, [1e-300, 0.0]),
    ]
    other_rows = [(22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0]), (24, [2.0]), (25, [3.0])]
    result_df = cluster_embeddings(
        with_conflicting_columns(
            table(
                spark,
                [*enumerate(invalid_vectors), *similar_rows, *other_rows],
                EMBEDDING_SCHEMA,
            )
        )
    )
    expected = [(n, 0, n, True) for n in (*range(12), 22, 23)] + [
        (n, 3, 20, n == 20) for n, _ in similar_rows
    ]
    assert_same_rows(
        result_df.collect(), [*expected, (24, 1, 24, True), (25, 1, 24, False)]
    )


def test_leaf_size_is_bounded_when_corpus_is_much_larger_than_sample():
    vectors = unit_vectors(
        np.random.default_rng(12).standard_normal((20_000, 24)) + 0.7
    )
    row_indices, leaf_ids = Forest(
        vectors[:300], len(vectors), 0.95, 0.5, leaf_size=100
    ).leaves(vectors)
    assert set(row_indices) == set(range(len(vectors)))
    assert np.percentile(np.unique(leaf_ids, return_counts=True)[1], 99) < 600


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, [], EMBEDDING_SCHEMA)).collect() == []
