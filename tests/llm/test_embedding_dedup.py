import math

import numpy as np
import pytest

from tallyweir.llm.cover_tree import (
    TOP_RADIUS,
    build_cover_tree,
    find_linked_node_pairs,
)
from tallyweir.llm.embedding_dedup import near_duplicate_vectors
from tests.comparison import rows
from tests.llm.corpora import brute_force_components, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def clusters(seed: int, n_vectors: int, n_dims: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(n_dims).normal(size=(12, n_dims))
    noise = rng.normal(size=(n_vectors, n_dims)) * rng.choice(
        [0, 1e-7, 0.05, 0.3], (n_vectors, 1)
    )
    return centres[rng.integers(12, size=n_vectors)] + noise


def cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))


def test_children_partition_their_parent_at_a_lower_level():
    tree, order = build_cover_tree(clusters(0, 400, 3))
    assert sorted(order) == list(range(400))
    for node in np.flatnonzero(tree.n_children):
        children = tree.first_child[node] + np.arange(tree.n_children[node])
        assert (
            tree.size[children].sum() == tree.size[node]
            and tree.first[children[0]] == tree.first[node]
        )
        assert tree.radius[children].max() <= min(
            TOP_RADIUS, 2.0 ** math.frexp(tree.radius[node])[1] / 2
        )


@pytest.mark.parametrize("length", [1, 2, 8, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.9, 0.999])
def test_traversal_finds_each_pair_exactly_once(length, threshold):
    (a, _), (b, _) = build_cover_tree(clusters(1, 300, length)), build_cover_tree(
        clusters(2, 200, length)
    )
    pair_counts = np.zeros((300, 200), int)
    for a_nodes, b_nodes in find_linked_node_pairs(a, b, threshold):
        for x, y in zip(a_nodes, b_nodes):
            pair_counts[
                a.first[x] : a.first[x] + a.size[x], b.first[y] : b.first[y] + b.size[y]
            ] += 1
    assert np.array_equal(
        pair_counts, cosine_similarities(a.points, b.points) >= threshold
    )


@pytest.mark.parametrize(
    ("kind", "precision", "band_size"),
    [("double", np.float64, 8), ("float", np.float32, 3)],
)
def test_many_small_trees_match_brute_force(spark, kind, precision, band_size):
    vectors = (
        np.vstack([clusters(3, 300, 8), np.ones((150, 8))])
        .astype(precision)
        .astype(np.float64)
    )
    adjacency = cosine_similarities(vectors, vectors) >= 0.9
    min_ids = [
        min(component)
        for component in brute_force_components(
            len(vectors), lambda a, b: adjacency[a, b]
        )
    ]
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), f"vec_id bigint, embedding array<{kind}>"
    )
    result_df = near_duplicate_vectors(df, tree_size=11, band_size=band_size)
    assert rows(result_df) == [
        (i, adjacency[i].sum() - 1, min_id, i == min_id)
        for i, min_id in enumerate(min_ids)
    ]


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [3.0, 1.0, 0.0]),
        (21, [3.0, 0.0, 1.0]),
        *[(22, [3e300, 1e300])] * 2,
        (None, [3.0, 1.0]),
    ]
    df = with_clashing_columns(
        spark.createDataFrame([*enumerate(invalid_vectors), *valid_rows], SCHEMA)
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    grouped = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 2, 22, True),
        (22, 2, 22, True),
    ]
    assert rows(near_duplicate_vectors(df)) == [
        (None, 2, 22, False),
        *singletons,
        *grouped,
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
