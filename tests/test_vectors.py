"""Tests for embedding, clustering and projection invariants and recovery of synthetic clusters."""

import itertools
import math
import re

import numpy as np
import pandas as pd
import pytest

from tallyweir.operators import projection
from tallyweir.operators.clustering import cluster_vectors, fit_kmeans
from tallyweir.operators.reshaping import create_local_df
from tallyweir.operators.vectors import squared_distances, sum_over_batches
from tallyweir.plans.lexicon.dataset import read_entries
from tallyweir.plans.semantics import stored_vectors
from tallyweir.sources.tables import read_table
from tests.comparison import rows
from tests.task_metrics import recorded_tasks


def local(df, sort_key: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(sort_key, ignore_index=True)


def make_vector_df(spark, points: np.ndarray):
    return create_local_df(
        spark, enumerate(points.tolist()), "id int, vector array<double>"
    )


def make_blobs(sizes: list[int], dimensions: int = 12) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    labels = np.repeat(np.arange(len(sizes)), sizes)
    return (
        20 * rng.normal(size=(len(sizes), dimensions))[labels]
        + rng.normal(size=(len(labels), dimensions)),
        labels,
    )


def count_shared_words(texts: pd.Series) -> np.ndarray:
    """Return pairwise counts of shared words with four or more letters, with NaN on the diagonal."""
    term_matrix = (
        texts.map(lambda text: "|".join(re.findall(r"[^\W\d_]{4,}", text.lower())))
        .str.get_dummies()
        .to_numpy(np.float32)
    )
    shared_counts = term_matrix @ term_matrix.T
    np.fill_diagonal(shared_counts, np.nan)
    return shared_counts


@pytest.fixture(scope="module")
def defined(spark, medium_dir) -> pd.DataFrame:
    return local(read_entries(spark, medium_dir).where("definitions <> ''"), "word")


def test_sum_over_batches_tree_aggregates_many_partitions(spark):
    df = spark.range(0, 30, numPartitions=40)
    total = sum_over_batches(
        df,
        lambda batch: np.array(
            [[batch.num_rows], [batch["id"].to_numpy().sum()]], float
        ),
    )
    assert total.tolist() == [[30], [435]]


def test_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    points, labels = make_blobs([6000, 2000, 500, 500, 100, 3])
    points[labels == 5] += 1000
    df = make_vector_df(spark, points)
    result = local(cluster_vectors(df, "vector", k=6), "id")
    assert len(set(zip(labels, result.cluster_id))) == result.cluster_id.nunique() == 6
    assert local(
        cluster_vectors(df.repartition(7), "vector", k=6), "id"
    ).cluster_id.equals(result.cluster_id)


def test_stored_vectors_are_assigned_to_nearest_centroid(spark, medium_dir):
    points = np.stack(
        local(read_table(spark, medium_dir, "embeddings"), "vec_id").embedding
    ).astype(float)
    result = local(stored_vectors.clusters(spark, medium_dir, k=7), "vec_id")
    centroids = np.array(
        [
            points[result.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in range(7)
        ]
    )
    assert result.distance.to_numpy() == pytest.approx(
        np.linalg.norm(points - centroids[result.cluster_id], axis=1)
    )
    assert (
        result.cluster_size.tolist()
        == np.bincount(result.cluster_id)[result.cluster_id].tolist()
    )
    assert (
        squared_distances(points, centroids).argmin(axis=1) == result.cluster_id
    ).mean() >= 0.99


def test_invalid_vectors_are_unassigned_and_duplicates_share_a_cluster(
    spark, data_dir_with
):
    invalid_vectors = [None, [], [1.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    vectors = [*invalid_vectors, [0.0, 0.0], [0.0, 0.0], [3.0, 4.0]]
    data_dir = data_dir_with(
        embeddings=[
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(vectors)
        ]
    )
    result = stored_vectors.clusters(spark, data_dir, k=5).select(
        "vec_id", "cluster_size", "distance"
    )
    assert [row[1:] for row in rows(result)] == [(None, None)] * 6 + [
        (2, 0),
        (2, 0),
        (1, 0),
    ]
    coords = [row[2:] for row in rows(stored_vectors.projection(spark, data_dir))]
    assert coords == [(pytest.approx(x), 0) for x in (-5 / 3, -5 / 3, 10 / 3)]


def test_principal_coordinates_match_numpy_svd(spark, medium_dir):
    points = np.stack(
        local(read_table(spark, medium_dir, "embeddings"), "vec_id").embedding
    ).astype(float)
    centred = points - points.mean(axis=0)
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in np.linalg.svd(centred).Vh[:2]
    ]
    result = local(stored_vectors.projection(spark, medium_dir), "vec_id")
    np.testing.assert_allclose(
        result[["x", "y"]], centred @ np.array(axes).T, atol=1e-9
    )


def test_neighbour_map_separates_high_dimensional_clusters(spark):
    points, labels = make_blobs([60] * 25, dimensions=30)
    coords = local(
        projection.neighbour_map(make_vector_df(spark, points), "vector"), "id"
    )[["x", "y"]].to_numpy()
    neighbours = np.argsort(squared_distances(coords, coords), axis=1)[:, 1:11]
    assert (labels[neighbours] == labels[:, None]).mean() > 0.97


@pytest.mark.parametrize(
    "points",
    [
        [[1.0, 2.0]],
        [[1.0], [1.0]],
        [[1.0], [2.0]],
        [[0.0, 1.0], [1.0, 0.0], [1.0, 1.0]],
    ],
)
def test_projections_return_finite_coordinates_for_tiny_inputs(spark, points):
    for project in (projection.neighbour_map, projection.principal_coordinates):
        assert np.isfinite(
            local(project(make_vector_df(spark, np.array(points)), "vector"), "id")[
                ["x", "y"]
            ].to_numpy()
        ).all()


def test_kmeans_inertia_is_close_to_best_of_ten_reference_runs(spark):
    points, _ = make_blobs([900] * 10 + [100] * 25, dimensions=4)

    def compute_reference_inertia(rng: np.random.Generator) -> float:
        centroids = points[rng.integers(len(points), size=1)]
        prev_ids = None
        while len(centroids) < 20:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        while not np.array_equal(
            prev_ids, ids := squared_distances(points, centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [points[ids == label].mean(axis=0) for label in np.unique(ids)]
            )
            prev_ids = ids
        return squared_distances(points, centroids).min(axis=1).sum()

    result = local(cluster_vectors(make_vector_df(spark, points), "vector"), "id")
    assert result.cluster_id.nunique() == 20
    assert (result.distance**2).sum() <= 1.1 * min(
        compute_reference_inertia(np.random.default_rng(seed)) for seed in range(10)
    )


def test_neighbour_map_preserves_many_small_clusters(spark):
    points, labels = make_blobs([5] * 1000, dimensions=30)
    coords = local(
        projection.neighbour_map(make_vector_df(spark, points), "vector"), "id"
    )[["x", "y"]].to_numpy()
    neighbours = np.argsort(squared_distances(coords[::5], coords), axis=1)[:, 1:5]
    assert (labels[neighbours] == labels[::5, None]).mean() > 0.9


def test_neighbour_map_separates_clusters_that_overlap_under_pca(spark):
    labels = np.repeat(np.arange(16), 50)
    points = np.random.default_rng(1).normal(size=(800, 12))
    points[:, :2] += np.column_stack([200 * (labels % 2), 150 * (labels // 2 % 2)])
    points[np.arange(800), 2 + labels // 4] += 20
    coords = local(
        projection.neighbour_map(make_vector_df(spark, points), "vector"), "id"
    )[["x", "y"]].to_numpy()
    neighbours = np.argsort(squared_distances(coords, coords), axis=1)[:, 1:11]
    assert (labels[neighbours] == labels[:, None]).mean() > 0.75


def test_neighbour_map_iterations_shuffle_positions_but_not_edges(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    points, _ = make_blobs([100] * 30, dimensions=8)
    with recorded_tasks(spark) as tasks:
        assert projection.neighbour_map(
            make_vector_df(spark, points), "vector"
        ).dropna().count() == len(points)
    assert sum(task.bytes_shuffled for task in tasks) < 6000 * len(points)


def test_raises_when_fit_does_not_converge(spark):
    df = make_vector_df(spark, np.random.default_rng(0).random((300, 3)))
    with pytest.raises(RuntimeError, match="not settled"):
        fit_kmeans(df, "vector", k=8, tolerance=0, max_passes=1)
    with pytest.raises(RuntimeError, match="not settled"):
        projection.neighbour_map(df, "vector", tolerance=0, max_rounds=1)
