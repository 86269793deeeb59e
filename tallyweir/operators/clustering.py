"""Deterministic k-means clustering, independent of input order and partitioning.

MLlib initializes from a partition-dependent sample, runs a single initialization and can return fewer clusters than
requested. This implementation samples seeds by hash over all vectors in several rounds. It then refines multiple
initializations together with Lloyd's algorithm, using one Spark pass per iteration, and selects the lowest-cost run.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log1p, shiftrightunsigned, xxhash64

from tallyweir.operators.ranking import top_rows
from tallyweir.operators.vectors import (
    as_matrix,
    mean_vector,
    squared_distances,
    sum_over_batches,
    with_vector_results,
)
from tallyweir.runtime import materialize

# Number of seeding rounds, and number of candidates sampled per cluster in each round.
_SEEDING_ROUNDS, _OVERSAMPLING = 3, 16
# Tolerance for distance ties, relative to the vector's magnitude, so that BLAS rounding does not affect assignments.
_TIE_TOLERANCE = 1e-13
# Column indices of the cluster sums matrix (one row per cluster). Each is a weighted sum over the cluster's vectors:
# the count, the count reassigned in this iteration, the squared distance to the centre, and the coordinates.
_SIZE = 0
_MOVED = 1
_COST = 2
_COORDINATES = slice(3, None)


@dataclass(frozen=True)
class KMeansModel:
    """A fitted k-means model.

    Vectors are assigned to the nearest of ``centres``; ``means`` and ``sizes`` describe the resulting clusters.
    Coordinates are relative to ``origin``, the mean of the distinct vectors.
    """

    origin: np.ndarray
    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray


def choose_cluster_count(n_vectors: int) -> int:
    """Return the default cluster count: one per 200 vectors, clamped to between 2 and 20."""
    return min(20, max(2, n_vectors // 200))


def cluster_vectors(
    df: DataFrame, vector_col: str, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Add ``cluster_id``, ``cluster_size`` and ``distance`` to the cluster mean. All are null for null vectors.

    Produces ``k`` clusters (default: :func:`choose_cluster_count`), unless there are fewer distinct vectors.
    """
    model = fit_kmeans(df, vector_col, k, seed)

    def assign_clusters(matrix: np.ndarray) -> dict[str, np.ndarray]:
        points = matrix - model.origin
        cluster_ids = _nearest(points, model.centres)
        distances = np.linalg.norm(points - model.means[cluster_ids], axis=1)
        return {
            "cluster_id": cluster_ids,
            "cluster_size": model.sizes[cluster_ids],
            "distance": distances,
        }

    return with_vector_results(
        df,
        vector_col,
        assign_clusters,
        "cluster_id int, cluster_size bigint, distance double",
    )


def fit_kmeans(
    df: DataFrame,
    vector_col: str,
    k: int | None = None,
    seed: int = 0,
    n_init: int = 10,
    tolerance: float = 0.008,
    max_passes: int = 200,
) -> KMeansModel | None:
    """Fit k-means, iterating until at most a ``tolerance`` fraction of vectors is closer to another cluster's mean.

    Vectors are deduplicated and weighted by their count. Returns ``None`` if there are no non-null vectors.
    Raises ``RuntimeError`` if the lowest-cost run has not converged after ``max_passes``.
    """
    vectors_df = df.select(col(vector_col).alias("vector")).dropna()
    distinct_df = materialize(
        vectors_df.groupBy("vector").agg(count("*").alias("weight"))
    )
    n_vectors = distinct_df.agg(F.sum("weight")).first()[0]
    if not n_vectors:
        return None
    k, origin = k or choose_cluster_count(n_vectors), mean_vector(distinct_df, "vector")

    def aggregate_sums(centres: np.ndarray, prev_centres: np.ndarray) -> np.ndarray:
        def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
            points = as_matrix(batch["vector"]) - origin
            weights = batch["weight"].to_numpy()
            return np.vstack(
                [
                    _compute_cluster_sums(points, weights, *run)
                    for run in zip(centres, prev_centres)
                ]
            )

        return sum_over_batches(distinct_df, compute_batch_sums).reshape(
            *centres.shape[:2], -1
        )

    candidates = _sample_seed_candidates(distinct_df, origin, _OVERSAMPLING * k, seed)
    candidate_weights = aggregate_sums(candidates[None], candidates[None])[0, :, _SIZE]
    rng = np.random.default_rng(seed)
    initial_centres = np.array(
        [
            _kmeans_plus_plus(candidates, candidate_weights, k, rng)
            for _ in range(n_init)
        ]
    )
    centres, sums = _run_lloyd(
        aggregate_sums, initial_centres, candidates, tolerance, max_passes
    )
    return KMeansModel(
        origin,
        centres,
        _compute_cluster_means(sums, candidates),
        sums[:, _SIZE].astype(np.int64),
    )


def _sample_seed_candidates(
    distinct_df: DataFrame, origin: np.ndarray, sample_size: int, seed: int
) -> np.ndarray:
    """Sample seed candidates, relative to ``origin``, using k-means|| (Bahmani et al., 2012).

    Each round samples vectors in proportion to their weight times their squared distance to the nearest existing
    candidate, so small but distant clusters are not missed.
    """
    candidates = np.empty((0, len(origin)))
    for round_index in range(_SEEDING_ROUNDS):
        eligible_df = _with_candidate_distance(distinct_df, origin, candidates).filter(
            "remoteness > 0"
        )
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), lit(round_index), "vector"), 11)
            / 2.0**53
        )
        sampling_key = -log1p(-uniform) / (col("weight") * col("remoteness"))
        sampled = (
            top_rows(eligible_df, [sampling_key], sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        if len(sampled):
            candidates = np.unique(
                np.vstack([candidates, as_matrix(sampled) - origin]), axis=0
            )
        if len(sampled) < sample_size:
            break
    return candidates


def _with_candidate_distance(
    distinct_df: DataFrame, origin: np.ndarray, candidates: np.ndarray
) -> DataFrame:
    def compute_min_sq_distance(matrix: np.ndarray) -> dict[str, np.ndarray]:
        points = matrix - origin
        return {
            "remoteness": (
                (points - candidates[_nearest(points, candidates)]) ** 2
            ).sum(axis=1)
        }

    if not len(candidates):
        return distinct_df.withColumn("remoteness", lit(1.0))
    return with_vector_results(
        distinct_df, "vector", compute_min_sq_distance, "remoteness double"
    )


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each centre is the lowest-cost of a few candidates, sampled to favour points far from the existing centres.
    """
    centres = []
    sampling_weights = weights
    min_sq_distances = np.full(len(points), np.inf)
    while len(centres) < k and sampling_weights.sum() > 0:
        candidate_ids = rng.choice(
            len(points),
            size=2 + int(math.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        costs = weights @ np.minimum(
            min_sq_distances[:, None], squared_distances(points, points[candidate_ids])
        )
        centres.append(points[candidate_ids[costs.argmin()]])
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - centres[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances
    return np.array(centres)


def _run_lloyd(
    aggregate_sums: Callable[[np.ndarray, np.ndarray], np.ndarray],
    centres: np.ndarray,
    fallback_points: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm until the lowest-cost run converges, and return that run's centres and cluster sums.

    Runs that converge at a higher cost than the current best are dropped to reduce the work in later passes.
    """
    sums = aggregate_sums(centres, centres)
    for _ in range(max_passes):
        means = np.array(
            [_compute_cluster_means(run_sums, fallback_points) for run_sums in sums]
        )
        next_sums = aggregate_sums(means, centres)
        # Runs that find the same clusters differ only by rounding error, so break ties by taking the first.
        costs = next_sums[:, :, _COST].sum(axis=1)
        best_run = np.argmax(costs <= costs.min() * (1 + 1e-9))
        sizes = sums[:, :, _SIZE]
        converged = sizes.all(axis=1) & (
            next_sums[:, :, _MOVED].sum(axis=1) <= tolerance * sizes.sum(axis=1)
        )
        if converged[best_run]:
            return centres[best_run], sums[best_run]
        centres, sums = means[~converged], next_sums[~converged]
    raise RuntimeError(f"The clusters have not settled after {max_passes} passes.")


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    distances = squared_distances(points, centres)
    min_distances = distances.min(axis=1, keepdims=True)
    tie_margin = _TIE_TOLERANCE * (
        min_distances + (points**2).sum(axis=1, keepdims=True)
    )
    return (distances <= min_distances + tie_margin).argmax(axis=1)


def _compute_cluster_sums(
    points: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    prev_centres: np.ndarray,
) -> np.ndarray:
    ids = _nearest(points, centres)
    moved = ids != _nearest(points, prev_centres)
    costs = ((points - centres[ids]) ** 2).sum(axis=1)
    return np.column_stack(
        [
            np.bincount(ids, weights * term, len(centres))
            for term in [1.0, moved, costs, *points.T]
        ]
    )


def _compute_cluster_means(sums: np.ndarray, fallback_points: np.ndarray) -> np.ndarray:
    """Compute cluster means, reseeding each empty cluster at the fallback point farthest from its nearest mean."""
    non_empty = sums[:, _SIZE] > 0
    means = sums[:, _COORDINATES] / np.where(non_empty, sums[:, _SIZE], 1)[:, None]
    for empty_id in np.flatnonzero(~non_empty):
        means[empty_id] = fallback_points[
            squared_distances(fallback_points, means[non_empty]).min(axis=1).argmax()
        ]
        non_empty[empty_id] = True
    return means
