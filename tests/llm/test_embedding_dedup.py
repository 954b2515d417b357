from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up import reference_component_ids, table
from tillwatch.llm import queries
from tillwatch.llm.embedding_dedup import (
    CrossPolytopeHash,
    cluster_by_embedding,
    hadamard_transform,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_groups(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    components = reference_component_ids(
        len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, component, component == n)
        for n, component in enumerate(components)
    ]


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.kron(matrix, [[1, 1], [1, -1]])
    assert (hadamard_transform(np.eye(16)) == matrix).all()


@pytest.mark.parametrize("length", [3, 64, 300])
def test_lsh_collision_rate_is_high_at_threshold_and_low_for_random_pairs(length):
    rng = np.random.default_rng(length)
    base = l2_normalize(rng.normal(size=(1500, length)))
    noise = rng.normal(size=(1500, length))
    orthogonal = l2_normalize(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    base_keys, neighbor_keys = (
        CrossPolytopeHash().keys(v) for v in (base, 0.98 * base + 0.199 * orthogonal)
    )

    def collision_rate(a: np.ndarray, b: np.ndarray) -> float:
        return ((a[..., :1] == b) | (b[..., :1] == a)).any(axis=(1, 2)).mean()

    assert collision_rate(base_keys, neighbor_keys) >= 0.999
    assert collision_rate(base_keys, np.roll(neighbor_keys, 1, axis=0)) <= (
        0.2 if length == 3 else 0.001
    )


@pytest.mark.parametrize("block_members", [512, 16])
def test_clusters_near_threshold_match_brute_force(spark, block_members):
    rng = np.random.default_rng(1)
    centers = np.repeat(rng.normal(size=(30, 48)), [70, *[3] * 29], axis=0)
    vectors = centers + 0.14 * rng.normal(size=centers.shape)
    vectors = rng.permutation(
        np.concatenate((vectors, vectors[[0] * 40], 3 * vectors[-5:]))
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    embeddings_df = table(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    result = cluster_by_embedding(
        embeddings_df, label_column="label", block_members=block_members
    )
    assert sorted(result.collect()) == brute_force_groups(vectors, labels)


def test_sample_vector_clusters_match_brute_force(spark, tiny_shop):
    _, vectors, labels = zip(
        *sorted(queries.read_corpus_table(spark, tiny_shop, "embeddings").collect())
    )
    result = queries.embedding_duplicates(spark, tiny_shop)
    assert sorted(result.collect()) == brute_force_groups(
        np.array(vectors), np.array(labels)
    )


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    unmatched_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    unmatched_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    matched_rows = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    vectors = table(
        spark, [*unmatched_rows, *matched_rows, (None, [1.0, 2.0], 1)], SCHEMA
    )
    vectors = vectors.withColumns(
        {name: lit("extra") for name in ("id", "kept", "vector")}
    )
    assert Counter(
        map(tuple, cluster_by_embedding(vectors, label_column="label").collect())
    ) == Counter(
        [
            *((n, 0, n, True) for n, _, _ in unmatched_rows),
            *((n, 3, 30, n == 30) for n, _, _ in matched_rows),
            (None, 0, None, True),
        ]
    )


def test_empty_input(spark):
    assert cluster_by_embedding(table(spark, [], SCHEMA)).collect() == []
