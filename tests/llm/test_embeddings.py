import math

import numpy as np
import pytest

from millrace.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    probes_home_bucket,
)
from millrace.llm.embeddings import cluster_embeddings
from tests.compare import assert_rows_equal
from tests.llm.corpora import reference_connected_components, table

SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = (
        np.array([[(-1) ** (r & c).bit_count() for c in range(16)] for r in range(16)])
        / 4
    )
    vectors = np.random.default_rng(0).normal(size=(16, 5))
    assert np.allclose(hadamard_transform(vectors), matrix @ vectors)


@pytest.mark.parametrize(("vectors", "length"), [(100, 3), (10**5, 64), (10**10, 100)])
def test_recall_at_threshold_does_not_degrade_with_table_size(vectors, length):
    hasher = CrossPolytopeHash.for_recall(vectors, length, 0.9, 0.99, probes=4, seed=0)
    rng = np.random.default_rng(9)
    base_vectors = rng.normal(size=(500, length))
    base_buckets = hasher.buckets(base_vectors)
    neighbour_buckets = hasher.buckets(make_vectors_at_cosine(rng, base_vectors, 0.9))
    collisions = [
        probes_home_bucket(a, b) | probes_home_bucket(b, a)
        for a, b in zip(base_buckets.swapaxes(0, 1), neighbour_buckets.swapaxes(0, 1))
    ]
    assert np.any(collisions, axis=0).mean() >= 0.97


def test_links_have_high_recall_without_false_positives_or_duplicates(
    spark, like_a_cluster
):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(200, 48))
    dense_cluster = make_vectors_at_cosine(rng, base_vectors[[0] * 150], 0.995)
    near_threshold = [
        make_vectors_at_cosine(rng, base_vectors[1:100], 0.9001),
        make_vectors_at_cosine(rng, base_vectors[100:], 0.8999),
    ]
    vectors = np.vstack(
        [base_vectors, *near_threshold, dense_cluster, dense_cluster[:20]]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = {
        n: set(np.flatnonzero(unit_vectors @ vector >= 0.9)) - {n}
        for n, vector in enumerate(unit_vectors)
    }
    roots = reference_connected_components(neighbours)

    input_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    actual_rows = sorted(cluster_embeddings(input_df, chunk_vectors=40).collect())
    assert [row.vec_id for row in actual_rows] == list(neighbours)
    for row in actual_rows:
        assert row.n_links <= len(neighbours[row.vec_id])
        assert roots[row.component_id] == roots[row.vec_id]
        assert row.kept == (row.vec_id == row.component_id)
    assert sum(row.n_links for row in actual_rows[1:100]) >= 95
    assert {(row.n_links, row.component_id) for row in actual_rows[399:]} == {(170, 0)}


def test_degenerate_vectors_have_no_links(spark):
    degenerate_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    vectors = [
        [3.0, 4.0],
        [3e200, 4e200],
        [3e-200, 4e-200],
        [3.0, 4.0, 0.0],
        [-3.0, -4.0],
    ]
    vectors += degenerate_vectors * 2
    rows = [*enumerate(vectors), (0, [3.0, 4.0]), (None, [3.0, 4.0])]
    expected = [
        (n, 2, 0, n == 0) if n < 3 else (n, 0, n, True) for n in range(len(vectors))
    ]
    assert_rows_equal(cluster_embeddings(table(spark, rows, SCHEMA)), expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(
        table(spark, [], "vec_id long, embedding array<float>")
    ).isEmpty()
