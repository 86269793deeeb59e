"""Integer k-means that assigns vectors to centroids using a VA-file (vector approximation file).

The VA-file is a Parquet table that stores each vector's quantized cells alongside its coordinates. Each iteration uses
the cells to find a vector's candidate centroids, and computes exact distances only if there are several. New centroids
are then summed with a partial aggregation, so vectors are never shuffled. Integer sums are order-independent, so the
result is the same on any cluster.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    asc_nulls_last,
    avg,
    col,
    concat,
    count,
    floor,
    forall,
    lit,
    posexplode,
    sha2,
    stddev_pop,
    struct,
    transform,
)

from tallyweir.functions.columns import named
from tallyweir.llm.batches import (
    to_binary_array,
    flatten_strings,
    sizes_to_offsets,
    chunk_ranges,
)
from tallyweir.llm.va_file import DistanceTables, Grid
from tallyweir.operators.reshaping import create_local_df
from tallyweir.runtime import new_scratch_path
from tallyweir.sources.tables import write_parquet

# Maximum number of lookup table entries (16 bytes each). This also bounds the centroids serialized with every task.
MAX_TABLE_ENTRIES = 1 << 24

_PAIR_BATCH_SIZE = 8192


@dataclass(frozen=True)
class Clustering:
    """K-means result: ``centroids`` by cluster id, and ``members`` rows with ``cluster`` and squared ``distance``."""

    centroids: np.ndarray
    members: DataFrame

    def clusters(self) -> DataFrame:
        """Return one row per centroid with ``size`` and ``cluster_inertia`` (0 if empty), and the total ``inertia``."""
        agg_rows = (
            self.members.groupBy("cluster").agg(count("*"), F.sum("distance")).collect()
        )
        stats = {cluster: (size, inertia) for cluster, size, inertia in agg_rows}
        total_inertia = sum(inertia for _, inertia in stats.values())
        rows = [
            (cluster, centroid, *stats.get(cluster, (0, 0)), total_inertia)
            for cluster, centroid in enumerate(self.centroids.tolist())
        ]
        schema = "cluster int, centroid array<bigint>, size bigint, cluster_inertia bigint, inertia bigint"
        return create_local_df(self.members.sparkSession, rows, schema)


def cluster_by_centroids(
    df: DataFrame,
    k: int,
    dimensions: int,
    rounds: int = 5,
    scale: float = 256,
    seed: int = 0,
    bits: int = 6,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Clustering:
    """Run k-means on vectors of ``dimensions`` finite components, each converted to ``floor(scale * component)``.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``seed:key``, or all if there are fewer.
    Null keys sort last, and duplicate keys are ordered by vector. Each iteration assigns every vector to its nearest
    centroid (ties go to the lower cluster id) and moves each centroid to the floor of its cluster's mean; centroids of
    empty clusters are unchanged. A final assignment produces the result. ``bits`` per dimension affects how many
    vectors need exact distance computations, but not the result.

    Rows whose vector is null, has the wrong length, or has a null or non-finite component are dropped. Duplicate rows
    all count. Other columns are preserved, except ``cluster`` and ``distance``. Empty input gives no centroids or rows.
    Raises ``ValueError`` if a squared distance could overflow 64 bits; use a smaller ``scale`` to avoid this.
    """
    if not (
        k > 0
        and dimensions > 0
        and 0 < bits <= 8
        and k * dimensions << bits <= MAX_TABLE_ENTRIES
    ):
        raise ValueError(
            f"Bits must be 1 to 8, and centroids × dimensions × cells 1 to {MAX_TABLE_ENTRIES}."
        )
    points_df = df.filter(_is_valid_vector(named(vector), dimensions)).select(
        sha2(concat(lit(f"{seed}:"), named(key).cast("string")), 256).alias("draw"),
        transform(
            named(vector), lambda component: floor(component.cast("double") * scale)
        ).alias("point"),
        struct("*").alias("row"),
    )
    grid = _fit_grid(points_df, dimensions, bits)
    va_file_df = write_parquet(
        points_df.withColumn("cells", _quantize_points(grid)),
        new_scratch_path(df.sparkSession, "va-file"),
    )
    initial_rows = (
        va_file_df.orderBy(asc_nulls_last("draw"), "point").select("point").take(k)
    )
    centroids = np.array([row.point for row in initial_rows], np.int64).reshape(
        -1, dimensions
    )
    for _ in range(rounds):
        centroids, previous = _update_centroids(va_file_df, grid, centroids), centroids
        if np.array_equal(centroids, previous):
            break

    assigned_df = _with_cluster(va_file_df, grid, centroids)
    input_cols = [
        col("row")[name].alias(name) for name in df.drop("cluster", "distance").columns
    ]
    return Clustering(
        centroids,
        assigned_df.select(
            *input_cols, "cluster", _distance_to_centroid(centroids).alias("distance")
        ),
    )


def _is_valid_vector(vector: Column, dimensions: int) -> Column:
    return (array_size(vector) == dimensions) & forall(
        vector, lambda component: F.abs(component) < math.inf
    )


def _fit_grid(points_df: DataFrame, dimensions: int, bits: int) -> Grid:
    values_df = points_df.select(posexplode("point").alias("dimension", "value"))
    stats_df = values_df.groupBy("dimension").agg(
        F.min("value"), F.max("value"), avg("value"), stddev_pop("value")
    )
    _, lows, highs, means, stddevs = zip(
        *sorted(stats_df.collect()) or [(0,) * 5] * dimensions
    )
    # Leave headroom for the lookup tables, whose values can reach three times the squared diameter.
    if (
        sum((high - low + 1) ** 2 for low, high in zip(lows, highs)) >= 1 << 61
        or max(map(abs, lows)) >= 1 << 53
    ):
        raise ValueError(
            "The vectors are too large for exact distances in 64 bits. Choose a smaller scale."
        )
    return Grid.covering(*map(np.array, (lows, highs, means, stddevs)), bits)


def _to_matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1)


def _quantize_points(grid: Grid) -> Column:
    def quantize(points: pa.Array) -> pa.Array:
        packed = grid.approximate(_to_matrix(points))
        return to_binary_array(
            packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1]
        )

    return arrow_udf(quantize, "binary")("point")


def _with_cluster(
    va_file_df: DataFrame, grid: Grid, centroids: np.ndarray
) -> DataFrame:
    """Add the id of the nearest centroid as ``cluster``.

    Candidate filtering and refinement share one UDF. Chained UDFs would each keep a Python worker, and its memory, on
    every core.
    """

    def assign_clusters(cells: pa.Array, points: pa.Array) -> pa.Array:
        candidate_mask = DistanceTables(grid, centroids).contenders(
            flatten_strings(cells)[0].reshape(len(cells), -1)
        )
        assignments = candidate_mask.argmax(axis=1)
        n_candidates = candidate_mask.sum(axis=1)
        if (is_ambiguous := n_candidates > 1).any():
            ambiguous_points = _to_matrix(points.filter(is_ambiguous))
            candidate_ids = candidate_mask[is_ambiguous].nonzero()[1]
            assignments[is_ambiguous] = _nearest_centroids(
                ambiguous_points,
                candidate_ids,
                sizes_to_offsets(n_candidates[is_ambiguous]),
                centroids,
            )
        return pa.array(assignments, pa.int32())

    return va_file_df.withColumn(
        "cluster", arrow_udf(assign_clusters, "int")("cells", "point")
    )


def _nearest_centroids(
    points: np.ndarray,
    candidate_ids: np.ndarray,
    offsets: np.ndarray,
    centroids: np.ndarray,
) -> np.ndarray:
    """Return the id of each point's nearest candidate centroid. Ties go to the first candidate."""
    assignments, sizes = [], np.diff(offsets)
    for start, stop in chunk_ranges(sizes, _PAIR_BATCH_SIZE):
        point_indices = np.repeat(np.arange(start, stop), sizes[start:stop])
        chunk_candidates = candidate_ids[offsets[start] : offsets[stop]]
        order = np.lexsort(
            [
                _squared_norms(points[point_indices] - centroids[chunk_candidates]),
                point_indices,
            ]
        )
        assignments.append(
            chunk_candidates[order[offsets[start:stop] - offsets[start]]]
        )
    return np.concatenate(assignments)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _distance_to_centroid(centroids: np.ndarray) -> Column:
    def squared_distances(points: pa.Array, clusters: pa.Array) -> pa.Array:
        return pa.array(
            _squared_norms(_to_matrix(points) - centroids[clusters.to_numpy()])
        )

    return arrow_udf(squared_distances, "bigint")("point", "cluster")


def _update_centroids(
    va_file_df: DataFrame, grid: Grid, centroids: np.ndarray
) -> np.ndarray:
    values_df = _with_cluster(va_file_df, grid, centroids).select(
        "cluster", posexplode("point").alias("dimension", "value")
    )
    sums_df = values_df.groupBy("cluster", "dimension").agg(F.sum("value"), count("*"))
    new_centroids = centroids.copy()
    for cluster, dimension, total, size in sums_df.collect():
        new_centroids[cluster, dimension] = total // size
    return new_centroids
