"""Tests for VA-file k-means against a reference k-means implementation."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import create_map, lit

from tallyweir.cross_checks import cross_check_sql
from tallyweir.llm.centroids import cluster_by_centroids
from tallyweir.llm.reports import embedding_clusters
from tallyweir.llm.va_file import DistanceTables, Grid
from tallyweir.operators.reshaping import create_local_df
from tests.comparison import assert_same_rows, rows, run_sql
from tests.llm.corpora import CLASHING_COLUMNS, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_k_means(
    vectors: list[tuple], k: int, n_iterations: int
) -> tuple[list, list]:
    points = [(key, [math.floor(256 * x) for x in vector]) for key, vector in vectors]
    shuffled = sorted(
        (key is None, hashlib.sha256(f"0:{key}".encode()).hexdigest(), point)
        for key, point in points
    )
    centroids = [point for *_, point in shuffled[:k]]

    def find_nearest(point: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - c) ** 2 for x, c in zip(point, centre)), i)
            for i, centre in enumerate(centroids)
        )[::-1]

    for _ in range(n_iterations):
        assignments = [find_nearest(point)[0] for _, point in points]
        for cluster_id in set(assignments):
            members = [
                point
                for (_, point), assigned_id in zip(points, assignments)
                if assigned_id == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return centroids, [(key, *find_nearest(point)) for key, point in points]


def build_grid(points: np.ndarray, bits: int) -> Grid:
    return Grid.covering(
        points.min(axis=0),
        points.max(axis=0),
        points.mean(axis=0),
        points.std(axis=0),
        bits,
    )


@settings(deadline=None)
@given(
    arrays(
        np.int64, (24, 3), elements=st.integers(-9, 9) | st.integers(-(10**8), 10**8)
    ),
    st.integers(1, 8),
)
def test_intervals_bound_distances_and_never_prune_a_nearest_centroid(points, bits):
    grid = build_grid(points, bits)
    centroids = points[:5]
    tables = DistanceTables(grid, centroids)
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    common_term = ((points - grid.edges[:, 2 ** (bits - 1)]) ** 2).sum(
        axis=1, keepdims=True
    )
    lower, upper = tables.intervals(grid.approximate(points))
    assert (lower <= distances - common_term).all() and (
        distances - common_term <= upper
    ).all()
    assert tables.contenders(grid.approximate(points))[
        distances == distances.min(axis=1, keepdims=True)
    ].all()


def test_well_separated_clusters_are_assigned_from_approximations_alone():
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 100, (10, 64)).astype(np.int64)
    points = centres[rng.integers(0, 10, 2000)] + rng.normal(0, 30, (2000, 64)).astype(
        np.int64
    )
    approximations = build_grid(points, bits=4).approximate(points)
    assert approximations.shape == (2000, 32)
    assert (
        DistanceTables(build_grid(points, bits=4), centres)
        .contenders(approximations)
        .sum(axis=1)
        == 1
    ).all()


@pytest.mark.parametrize(("bits", "partitions"), [(1, 1), (6, 5)])
def test_clusters_match_reference_with_ties_duplicates_and_outliers(
    spark, bits, partitions
):
    rng = np.random.default_rng(1)
    vectors = list(enumerate((rng.integers(-3, 3, (300, 3)) / 256).tolist()))
    vectors += [
        *vectors[:20],
        (5, [0.3, 0.0, -0.3]),
        (None, [0.1, 0.1, 0.1]),
        (400, [-5000.0, 0.0, 7.0]),
    ]
    result = cluster_by_centroids(
        create_local_df(spark, vectors, SCHEMA).repartition(partitions),
        12,
        3,
        4,
        bits=bits,
    )
    centroids, members = reference_k_means(vectors, 12, 4)
    assert result.centroids.tolist() == centroids
    assert rows(result.members.drop("embedding")) == sorted(
        members, key=lambda row: (row[0] is not None, row)
    )


def test_invalid_vectors_are_dropped_and_empty_cluster_keeps_its_centroid(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    df = create_local_df(
        spark,
        [*enumerate(invalid_vectors), (10, [-0.001, 1.0]), (11, [-0.001, 1.0])],
        SCHEMA,
    )
    extra_columns = {
        "cluster": lit("old"),
        "Distance": lit("old"),
        "point": create_map(lit(1), lit(2)),
    }
    result = cluster_by_centroids(
        with_clashing_columns(df).withColumns(extra_columns), k=5, dimensions=2
    )
    assert result.members.columns == [
        "vec_id",
        "embedding",
        *CLASHING_COLUMNS,
        "point",
        "cluster",
        "distance",
    ]
    assert rows(result.members.select("vec_id", "cluster", "distance")) == [
        (10, 0, 0),
        (11, 0, 0),
    ]
    assert rows(result.clusters()) == [(0, [-1, 256], 2, 0, 0), (1, [-1, 256], 0, 0, 0)]


def test_empty_input_returns_no_clusters(spark, empty_dir):
    assert embedding_clusters(spark, empty_dir).collect() == []


def test_rejects_distances_that_overflow_64_bits(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        cluster_by_centroids(
            create_local_df(spark, [(1, [1e9]), (2, [-1e9])], SCHEMA), k=2, dimensions=1
        )


def test_report_matches_cross_check_sql(spark, medium_dir):
    expected = run_sql(cross_check_sql(embedding_clusters), medium_dir)
    assert_same_rows(embedding_clusters(spark, medium_dir).toArrow(), expected)
