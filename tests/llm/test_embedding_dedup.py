"""Tests for near-duplicate vector detection against the full cosine similarity matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import lit

from tests.llm.support import connected_components
from tradeloom.llm import quantization, tiles
from tradeloom.llm.embedding_dedup import near_duplicate_vectors
from tradeloom.llm.quantization import normalize_vectors

SCHEMA = "vec_id bigint, embedding array<double>"


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosines, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def get_actual_and_expected(spark, vectors: np.ndarray, **options):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    return (
        near_duplicate_vectors(vectors_df, **options)
        .toArrow()
        .sort_by("vec_id")
        .to_pydict(),
        adjacency,
    )


def test_recall_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = normalize_vectors(rng.standard_normal((1500, 64)) + 0.5)
    neighbors = make_vectors_at_cosine(
        originals, rng.uniform(0.89, 0.92, (1500, 1)), rng
    )
    actual, adjacency = get_actual_and_expected(
        spark, np.vstack([originals, 7 * neighbors]), sample_rows=1000
    )
    assert (np.array(actual["n_links"]) <= adjacency.sum(axis=1)).all()
    assert sum(actual["n_links"]) >= 0.98 * adjacency.sum()


def test_dense_clusters_duplicates_and_chains_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((300, 32)))
    clusters = [
        make_vectors_at_cosine(base_vectors[[index] * 120], cosine, rng)
        for index, cosine in enumerate([0.995, 0.975, 0.95])
    ]
    chain = [base_vectors[3:4]]
    while len(chain) < 20:
        chain.append(make_vectors_at_cosine(chain[-1], 0.93, rng))
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, *clusters, *chain, base_vectors[[0] * 30], clusters[2][:10]]
        )
    )
    actual, adjacency = get_actual_and_expected(spark, vectors, recall=0.9999)
    assert (np.array(actual["n_links"]) <= adjacency.sum(axis=1)).all()
    assert sum(actual["n_links"]) >= 0.999 * adjacency.sum()
    assert actual["component_id"] == list(
        connected_components(
            range(len(vectors)), np.argwhere(adjacency).tolist()
        ).values()
    )
    assert actual["kept"] == [
        vec_id == component_id
        for vec_id, component_id in zip(actual["vec_id"], actual["component_id"])
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
        [1.0, float("-inf")],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-300]),
        (23, [-1.0, 0.0]),
        (None, [1.0]),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"id": lit(1), "vector": lit(2), "kept": lit(3)}
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(14)]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
    ]
    assert sorted(near_duplicate_vectors(vectors_df).collect()) == expected


def test_handles_empty_and_all_duplicate_inputs(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    duplicates_df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], SCHEMA)
    assert sorted(near_duplicate_vectors(duplicates_df).collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_rotation_balances_variance_and_reduces_quantization_error():
    rng = np.random.default_rng(2)
    projected = rng.standard_normal((2000, 16)) * np.geomspace(3, 0.2, 16)
    rotation = quantization.learn_rotation(projected, rng)
    rotated = projected @ rotation
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert rotated.std(axis=0).max() < 2 * rotated.std(axis=0).min()
    assert ((np.sign(rotated) - rotated) ** 2).sum() < 0.7 * (
        (np.sign(projected) - projected) ** 2
    ).sum()
