"""Tests for the k-nearest-neighbour graph, checked against a brute-force search."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import array, col, when
from tallyweir.operators.neighbours import find_nearest_neighbours
from tallyweir.operators.vectors import as_vectors, squared_distances
from tallyweir.plans.lexicon.dataset import read_entries
from tests.comparison import rows
from tests.task_metrics import recorded_tasks
from tests.test_failures import simulate_executor_loss

LATTICE_STRATEGY = arrays(np.int8, (40, 2), elements=st.integers(-4, 4))


def make_points_df(spark, points: np.ndarray):
    return spark.createDataFrame(
        pa.table({"node": np.arange(len(points)), "vector": as_vectors(points)})
    )


def brute_force_edges(points: np.ndarray, k: int) -> list[tuple]:
    edges = []
    for node, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        neighbours = [
            neighbour
            for neighbour in np.argsort(distances, kind="stable")[: k + 1]
            if neighbour != node
        ][:k]
        edges += [
            (node, rank, neighbour, distances[neighbour])
            for rank, neighbour in enumerate(neighbours, 1)
        ]
    return edges


def compute_recall(points: np.ndarray, edges: pd.DataFrame, k: int) -> float:
    kth_distances = np.sqrt(
        np.partition(squared_distances(points, points), k, axis=1)[:, k]
    )
    assert (
        edges.groupby("node").other.nunique().tolist() == [k] * len(points)
        and (edges.node != edges.other).all()
    )
    assert np.allclose(
        edges.distance, np.linalg.norm(points[edges.node] - points[edges.other], axis=1)
    )
    return (edges.distance <= kth_distances[edges.node] + 1e-7).mean()


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def count_oversized_batches(spark, monkeypatch, is_oversized):
    """Patch `mapInArrow` and return an accumulator that counts its oversized input and output batches."""
    oversized_count = spark.sparkContext.accumulator(0)
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def track_batches(batches):
        for batch in batches:
            oversized_count.add(int(is_oversized(batch)))
            yield batch

    def patched_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: track_batches(func(track_batches(batches))), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
    return oversized_count


@pytest.mark.parametrize("task_bytes", [1 << 20, 1500])
def test_exact_graph_matches_brute_force_with_ties_and_duplicates(
    spark, configure, task_bytes
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    lattice = np.random.default_rng(0).integers(-4, 5, (900, 3)) * 0.5
    points = np.vstack([lattice, -lattice[:50], np.zeros((400, 3)), [[1e6, 0, 0]]])
    graph = find_nearest_neighbours(
        make_points_df(spark, points).repartition(3),
        7,
        min_recall=1,
        task_bytes=task_bytes,
    )
    simulate_executor_loss(spark)
    assert rows(graph.edges) == brute_force_edges(points, 7) and graph.recall == 1


@pytest.mark.parametrize(("dimensions", "min_recall"), [(384, 0.9), (8, 0.99)])
def test_refinement_reaches_target_recall_and_estimates_it_accurately(
    spark, dimensions, min_recall
):
    points = np.random.default_rng(1).normal(size=(3000, dimensions)).astype(np.float32)
    graph = find_nearest_neighbours(
        make_points_df(spark, points), 10, min_recall=min_recall, task_bytes=1 << 20
    )
    recall = compute_recall(points.astype(float), graph.edges.toArrow().to_pandas(), 10)
    assert (
        graph.recalls[0]
        < min_recall
        <= recall
        == pytest.approx(graph.recall, abs=0.015)
    )


def test_vectors_are_not_shuffled_once_per_probed_block(spark):
    points = np.random.default_rng(2).normal(size=(1500, 384)).astype(np.float32)
    with recorded_tasks(spark) as tasks:
        graph = find_nearest_neighbours(
            make_points_df(spark, points),
            3,
            min_recall=1,
            task_bytes=points.nbytes // 12,
        )
    assert sum(task.bytes_shuffled for task in tasks) < 7 * points.nbytes
    assert (
        compute_recall(points.astype(float), graph.edges.toArrow().to_pandas(), 3) == 1
    )


def test_index_partitions_are_streamed_in_bounded_batches(spark, monkeypatch):
    points = np.random.default_rng(3).normal(size=(1200, 2048))
    task_bytes = 1_250_000

    def exceeds_byte_limit(batch: pa.RecordBatch) -> bool:
        return (
            "residents" in batch.schema.names
            and batch["residents"].nbytes > 2 * task_bytes
        )

    oversized_count = count_oversized_batches(spark, monkeypatch, exceeds_byte_limit)
    graph = find_nearest_neighbours(
        make_points_df(spark, points), 3, min_recall=1, task_bytes=task_bytes
    )
    assert compute_recall(points, graph.edges.toArrow().to_pandas(), 3) == 1
    assert oversized_count.value == 0


def test_task_keeps_one_neighbour_list_per_vector_when_all_distances_tie(
    spark, monkeypatch
):
    points = np.eye(300)
    oversized_count = count_oversized_batches(
        spark, monkeypatch, lambda batch: len(batch) > 300 * 4
    )
    graph = find_nearest_neighbours(make_points_df(spark, points), 3, min_recall=1)
    assert rows(graph.edges) == brute_force_edges(points, 3) and graph.recall == 1
    assert oversized_count.value == 0


def test_search_scales_to_a_million_duplicate_vectors(spark):
    coordinate = when(col("id") < 3, col("id") + 1).otherwise(0).cast("double")
    vectors_df = spark.range(1_000_000).select(
        col("id").alias("node"), array(coordinate).alias("vector")
    )
    edges_df = (
        find_nearest_neighbours(vectors_df, 2)
        .edges.where("node IN (0, 3, 999999)")
        .select("node", "other", "distance")
    )
    assert rows(edges_df) == [
        (0, 1, 1),
        (0, 3, 1),
        (3, 4, 0),
        (3, 5, 0),
        (999_999, 3, 0),
        (999_999, 4, 0),
    ]


@pytest.mark.parametrize("values", [[1.0], [2.0, 2.0], [0.0, 5.0, -0.0]])
def test_returns_all_other_vectors_when_k_exceeds_input_size(spark, values):
    points = np.array(values)[:, None]
    assert rows(
        find_nearest_neighbours(make_points_df(spark, points), 15).edges
    ) == brute_force_edges(points, 15)
