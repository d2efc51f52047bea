"""Tests for near-duplicate embeddings against a brute-force search. All vectors are synthetic."""

import numpy as np
import pytest

from modelyard.llm import tiles
from modelyard.llm.embeddings import near_duplicate_embeddings
from modelyard.llm.lattice import ROOTS, LatticeHash, nearest_e8
from tests.llm.made_up import least_reachable, with_conflicting_columns
from tests.support import NAN, assert_rows, table

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def at_length_one(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(2_000, 8))
    nearest = nearest_e8(points)
    assert len(ROOTS) == 240 and not (nearest.sum(axis=1) % 2).any()
    assert ((nearest % 1 == 0).all(axis=1) | (nearest % 1 == 0.5).all(axis=1)).all()
    assert ((points - nearest) @ ROOTS.T).max() <= 1


def test_hashes_collide_at_threshold_but_rarely_for_orthogonal_vectors():
    def compute_collision_rate(left, right):
        left_cells, right_cells = (
            LatticeHash().cells(unit_vectors, 0.93) for unit_vectors in (left, right)
        )
        return (
            (
                (left_cells == right_cells[..., :1])
                | (right_cells == left_cells[..., :1])
            )
            .any(axis=(1, 2))
            .mean()
        )

    unit_vectors, noise = map(
        at_length_one, np.random.default_rng(1).normal(size=(2, 3_000, 64))
    )
    orthogonal = at_length_one(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    assert (
        compute_collision_rate(
            unit_vectors, 0.93 * unit_vectors + np.sqrt(1 - 0.93**2) * orthogonal
        )
        > 0.998
    )
    assert compute_collision_rate(unit_vectors, orthogonal) < 0.005


def test_neighbor_counts_and_components_match_brute_force(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(30, 32))
    loose_clusters = np.repeat(centroids, 5, axis=0) + rng.normal(
        scale=0.25, size=(150, 32)
    )
    dense_cluster = centroids[0] + rng.normal(scale=0.03, size=(80, 32))
    vectors = np.vstack(
        [loose_clusters, dense_cluster, [loose_clusters[7]] * 20]
    ).astype(np.float32)
    labels = rng.integers(2, size=len(vectors))

    unit_vectors = at_length_one(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = least_reachable(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum().item() - 1, min_id, n == min_id)
        for n, min_id in components.items()
    ]
    df = table(spark, zip(components, vectors.tolist(), labels.tolist()), SCHEMA)
    assert_rows(near_duplicate_embeddings(df), expected)


def test_handles_invalid_vectors_nulls_and_extreme_magnitudes(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("inf")],
    ] * 2
    singletons = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None), (32, [1.0, 2.0], 2)]
    singletons += [(33, [1.0, 2.0, 0.0], 1), (None, [1.0, 2.0], 1)]
    duplicates = [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e30, 2e30], 1),
        (3, [1e-30, 2e-30], 1),
    ]
    df = with_conflicting_columns(
        table(spark, singletons + duplicates, SCHEMA), "id digest kept vector"
    )
    expected = [(n, 0, n, True) for n, _, _ in singletons] + [
        (n, 3, 1, n == 1) for n, _, _ in duplicates
    ]
    assert_rows(near_duplicate_embeddings(df), expected)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicate_embeddings(table(spark, [], SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_embeddings(table(spark, [], SCHEMA), threshold=1.0)
