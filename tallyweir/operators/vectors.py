"""Vector column utilities and linear algebra over Arrow batches."""

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    desc,
    lit,
    size,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Upper bound on the average number of partial sums merged by one task or by the driver.
_TREE_REDUCE_FAN_IN = 32


def is_valid_vector(df: DataFrame, vector_col: str) -> Column:
    """Return a predicate for vectors that are all finite and have the most common length among those in ``df``."""
    # NaN sorts above infinity, and array_contains without a match returns null only if the array contains a null.
    is_finite = (
        (array_min(vector_col) > -math.inf)
        & (array_max(vector_col) < math.inf)
        & array_contains(vector_col, lit(math.inf).cast("float")).isNotNull()
    )
    length_counts_df = (
        df.where(is_finite).groupBy(size(vector_col).alias("length")).count()
    )
    mode_row = length_counts_df.orderBy(desc("count"), "length").first()
    return (
        coalesce(is_finite & (size(vector_col) == mode_row.length), lit(False))
        if mode_row
        else lit(False)
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of non-null, equal-length vectors to a matrix with one row per vector."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are left unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def truncate_precision(values: np.ndarray) -> np.ndarray:
    """Round to 24 bits relative to the largest magnitude, since a sum's low-order bits vary with partitioning."""
    step = np.ldexp(1.0, np.frexp(np.abs(values).max(initial=0))[1] - 24)
    return np.rint(values / step) * step + 0.0


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    return np.maximum(
        0, (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)
    )


def with_vector_results(
    df: DataFrame,
    vector_col: str,
    compute_fn: Callable[[np.ndarray], Mapping[str, np.ndarray]],
    schema_ddl: str,
) -> DataFrame:
    """Add the ``schema_ddl`` columns by applying ``compute_fn`` to each batch of vectors. Null vectors yield nulls."""
    schema = StructType.fromDDL(schema_ddl)
    result_type = to_arrow_type(schema)

    def compute_batch(vectors: pa.Array) -> pa.Array:
        is_not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
        if not is_not_null.any():
            return pa.nulls(len(vectors), result_type)
        results = compute_fn(as_matrix(vectors.drop_null()))
        columns = [pa.array(results[field.name], field.type) for field in result_type]
        indices = pa.array(np.cumsum(is_not_null) - 1, mask=~is_not_null)
        return pa.StructArray.from_arrays(columns, type=result_type).take(indices)

    return (
        df.withColumn("_results", arrow_udf(compute_batch, schema)(vector_col))
        .select("*", "_results.*")
        .drop("_results")
    )


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    is_large: bool = False,
) -> np.ndarray:
    """Sum the fixed-shape matrices that ``batch_fn`` returns for the batches of a non-empty, materialised DataFrame.

    Each task emits one partial sum. These are tree-reduced until few enough remain to collect to the driver, or down
    to a single one if ``is_large`` is set.
    """

    def make_partition_reducer(
        to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    ) -> Callable:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(to_matrix(batch) for batch in batches if batch.num_rows)
            if isinstance(total, np.ndarray):
                yield pa.record_batch(
                    {
                        "height": pa.array([len(total)]),
                        "cells": as_vectors(total.reshape(1, -1)),
                    }
                )

        return sum_partition

    def merge_partials(batch: pa.RecordBatch) -> np.ndarray:
        return (
            as_matrix(batch["cells"])
            .sum(axis=0)
            .reshape(batch["height"][0].as_py(), -1)
        )

    schema = "height bigint, cells array<double>"
    partials_df, num_partitions = (
        df.mapInArrow(make_partition_reducer(batch_fn), schema),
        df.rdd.getNumPartitions(),
    )
    while num_partitions > (1 if is_large else _TREE_REDUCE_FAN_IN):
        num_partitions = math.ceil(num_partitions / _TREE_REDUCE_FAN_IN)
        partials_df = partials_df.repartition(num_partitions).mapInArrow(
            make_partition_reducer(merge_partials), schema
        )
    return sum(
        merge_partials(batch)
        for batch in partials_df.toArrow().to_batches()
        if batch.num_rows
    )


def mean_vector(df: DataFrame, vector_col: str) -> np.ndarray:
    """Return the mean of a non-empty, materialised vector column, rounded to be stable across partitionings."""

    def count_and_sum(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(batch.num_rows, as_matrix(batch[vector_col]).sum(axis=0))[None]

    sums = sum_over_batches(df.select(vector_col), count_and_sum)[0]
    return truncate_precision(sums[1:] / sums[0])
