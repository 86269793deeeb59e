"""Project vectors to 2D for scatter plots. Vectors must be finite, non-null and of equal length."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    sqrt,
    xxhash64,
)

from tallyweir.operators.joins import join_skew_aware
from tallyweir.operators.neighbours import find_nearest_neighbours
from tallyweir.operators.springs import SpringLayout
from tallyweir.operators.vectors import as_matrix, sum_over_batches, with_vector_results
from tallyweir.runtime import materialize

_COORDINATES_SCHEMA = "x double, y double"
# Differences below this fraction of the largest value are treated as rounding error.
_EPSILON = 1e-12
_STEPS_PER_ROUND, _COOLING = 4, 0.8
# Number of repulsion rounds, and the side of the grid cells within which points repel, in edge lengths.
_PARTING_ROUNDS, _SQUARE_SIDE = 6, 8
# Shift the grid by these fractions of a cell each round, so that cell boundaries never stay in one place.
_GRID_OFFSETS = {"x": 0.618, "y": 0.755}


def _with_null_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys("xy", lit(None).cast("double")))


def principal_coordinates(df: DataFrame, vector: str) -> DataFrame:
    """Add ``x`` and ``y`` by projecting each centred vector onto the first two principal components (PCA).

    The covariance matrix is computed in a single pass, and its size depends only on the vector dimension.
    """
    first_row = df.select(vector).first()
    if first_row is None:
        return _with_null_coordinates(df)
    # Shift by one of the vectors to keep the sums numerically stable when the data lies far from the origin.
    offset = np.array(first_row[0])

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(batch.num_rows), as_matrix(batch[vector]) - offset]
        )
        return augmented.T @ augmented

    gram = sum_over_batches(df.select(vector), compute_gram_matrix)
    mean = gram[0, 1:] / gram[0, 0]
    axes = _principal_axes(gram[1:, 1:] / gram[0, 0] - np.outer(mean, mean))
    return with_vector_results(
        df,
        vector,
        lambda matrix: dict(zip("xy", axes @ (matrix - offset - mean).T)),
        _COORDINATES_SCHEMA,
    )


def _principal_axes(covariance: np.ndarray) -> np.ndarray:
    """Return the top two eigenvectors as rows, each signed so that its largest-magnitude element is positive.

    An axis with no variance is all zeros.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    axes = np.zeros((2, len(covariance)))
    for axis, eigenvalue, eigenvector in zip(
        axes, eigenvalues[::-1], eigenvectors.T[::-1]
    ):
        if eigenvalue > _EPSILON * eigenvalues[-1]:
            largest_index = np.argmax(
                np.abs(eigenvector) >= np.abs(eigenvector).max() - _EPSILON
            )
            axis[:] = eigenvector * np.sign(eigenvector[largest_index])
    return axes


def neighbour_map(
    df: DataFrame,
    vector: str,
    neighbours: int = 10,
    seed: int = 0,
    tolerance: float = 0.01,
    max_rounds: int = 50,
    min_recall: float = 0.9,
) -> DataFrame:
    """Add ``x`` and ``y`` from a non-linear, neighbour-preserving embedding. Equal vectors get the same coordinates.

    Each distinct vector is initialized to its PCA coordinates, scaled to an RMS radius of 1. Each step then updates all
    points by stress majorization over the nearest-neighbour graph (Gansner, Koren and North, 2004), at the cost of one
    shuffle of positions. In the first rounds, nearby points also repel each other, which separates unrelated clusters
    that initially overlap. The layout has converged once the mean displacement is at most ``tolerance``. A
    ``RuntimeError`` is raised if that takes more than ``max_rounds`` further rounds of four steps. Distances between
    far-apart clusters are not meaningful.

    ``min_recall`` is the fraction of true nearest neighbours to find; 1 requests all of them.
    """
    points = materialize(
        df.select(
            xxhash64(vector).alias("node"), col(vector).alias("vector")
        ).distinct()
    )
    positions = materialize(principal_coordinates(points, "vector").drop("vector"))
    n_points, rms_radius = positions.agg(
        count("*"), sqrt(avg(expr("x * x + y * y")))
    ).first()
    if rms_radius:
        positions = positions.withColumns(
            {axis: F.round(col(axis) / rms_radius, 6) for axis in "xy"}
        )
        knn_graph = find_nearest_neighbours(
            points, neighbours, min_recall=min_recall, seed=seed
        )
        spacing = n_points**-0.5 / 2
        layout = SpringLayout(knn_graph.lists, n_points * neighbours, spacing)
        positions = positions.join(layout.homes.hint("merge"), "node")
        positions = _relax_layout(
            _separate_groups(positions, layout, spacing), layout, tolerance, max_rounds
        )
    coordinates = positions.select(col("node").alias("_node"), "x", "y")
    return join_skew_aware(
        df.withColumn("_node", xxhash64(vector)), coordinates, ["_node"]
    ).drop("_node")


def _separate_groups(
    positions: DataFrame, layout: SpringLayout, spacing: float
) -> DataFrame:
    """Apply repulsion without pairwise comparisons by doubling each point's distance from its grid cell's centroid.

    Edge attraction then contracts each cluster again, while the doubled distance between clusters remains.
    """
    for round_number in range(1, _PARTING_ROUNDS + 1):
        cell_size = _SQUARE_SIDE * spacing
        grid_cell = array(
            *[
                floor(col(axis) / cell_size + round_number * shift)
                for axis, shift in _GRID_OFFSETS.items()
            ]
        )
        relaxed = layout.relaxed(positions, 1.0, _STEPS_PER_ROUND).withColumn(
            "square", grid_cell
        )
        centroids = relaxed.groupBy("square").agg(
            *[avg(axis).alias(f"centre_{axis}") for axis in "xy"]
        )
        repelled_coords = [
            (2 * col(axis) - col(f"centre_{axis}")).alias(axis) for axis in "xy"
        ]
        positions = join_skew_aware(relaxed, centroids, ["square"]).select(
            "patch", "node", *repelled_coords
        )
    return positions


def _relax_layout(
    positions: DataFrame, layout: SpringLayout, tolerance: float, max_rounds: int
) -> DataFrame:
    """Iterate the layout until it converges.

    The step size decays each round, because two neighbours with different target distances would never converge.
    """
    for round_index in range(max_rounds):
        positions = layout.relaxed(positions, _COOLING**round_index, _STEPS_PER_ROUND)
        if positions.agg(avg("move")).first()[0] <= tolerance:
            return positions
    raise RuntimeError(
        f"The map has not settled after {max_rounds * _STEPS_PER_ROUND} steps."
    )
