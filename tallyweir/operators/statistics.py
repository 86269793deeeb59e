"""Correlation, significance tests and linear regression."""

import random
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    covar_pop,
    desc,
    greatest,
    inline,
    lit,
    regr_intercept,
    regr_slope,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tallyweir.functions.distributions import (
    chi_square_tail,
    p_value,
    student_t_two_sided,
)
from tallyweir.operators.crosstabs import crosstab
from tallyweir.operators.joins import cross_join_categories, with_scalar_aggregates
from tallyweir.operators.quantiles import quantile_values
from tallyweir.operators.ranking import sample_rows
from tallyweir.operators.reshaping import create_local_df, variant
from tallyweir.operators.summaries import has_multiple_values
from tallyweir.runtime import materialize

# A fit is treated as perfect if its fraction of unexplained variance is at most this, which is only rounding error.
_PERFECT_FIT_TOLERANCE = 1e-14
_INLIER_TOLERANCE = 1e-9


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each ordered feature pair over its ``n`` complete rows; null if either is constant."""
    cells = []
    for first, second in combinations_with_replacement(features, 2):
        is_complete = col(first).isNotNull() & col(second).isNotNull()
        a, b = (when(is_complete, col(name).cast("double")) for name in (first, second))
        r = when(
            has_multiple_values(a) & has_multiple_values(b),
            try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b))),
        )
        for feature_a, feature_b in dict.fromkeys([(first, second), (second, first)]):
            cells.append(
                variant(feature_a=feature_a, feature_b=feature_b, n=count(a), r=r)
            )
    return df.agg(array(*cells).alias("cells")).select(inline("cells"))


def chi_square_test(df: DataFrame, row: str, column: str) -> DataFrame:
    """Test two categorical columns for independence, with Yates' correction at one degree of freedom.

    Returns one row per contingency table cell, with ``observed``, ``row_share`` and ``expected``. ``chi2``, ``dof``
    and ``p_value`` are repeated on every row.
    """
    cells = materialize(
        crosstab(df, row, column).withColumnRenamed("amount", "observed")
    )
    total, n_cells, n_columns = cells.agg(
        F.sum("observed"), count("*"), count_distinct(column)
    ).first()
    dof = (n_cells // n_columns - 1) * (n_columns - 1) if n_cells else 0
    expected = col("row_total").cast("double") * col("column_total") / lit(total)
    deviation = greatest(
        F.abs(col("observed") - expected) - (0.5 if dof == 1 else 0.0), lit(0.0)
    )
    test_stats = cells.agg(
        F.sum(deviation * deviation / expected).alias("chi2"), lit(dof).alias("dof")
    )
    return with_scalar_aggregates(
        cells.select(row, column, "observed", "row_share", expected.alias("expected")),
        test_stats.withColumn("p_value", p_value(chi_square_tail, "chi2", "dof")),
    )


def fit_ols(df: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Fit an ordinary least squares regression of y on x per group, with a two-sided t-test of the slope.

    All statistics except ``n`` are null for fewer than three points or a constant column. ``t_value`` is null for a
    perfect fit.
    """
    can_fit = (count("*") >= 3) & has_multiple_values(x) & has_multiple_values(y)
    moments = (
        df.dropna(subset=[x, y])
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            when(can_fit, regr_slope(y, x)).alias("slope"),
            when(can_fit, regr_intercept(y, x)).alias("intercept"),
            when(can_fit, stddev_pop(y) / stddev_pop(x)).alias("spread_ratio"),
        )
    )
    dof = col("n") - 2
    r = col("slope") / col("spread_ratio")
    is_perfect_fit = 1 - r * r <= _PERFECT_FIT_TOLERANCE
    slope_se = when(is_perfect_fit, 0.0).when(
        dof > 0, col("spread_ratio") * sqrt((1 - r * r) / dof)
    )
    t = try_divide("slope", slope_se)
    return moments.select(
        *keys,
        "n",
        "slope",
        "intercept",
        slope_se.alias("slope_se"),
        t.alias("t_value"),
        when(is_perfect_fit, 0.0)
        .otherwise(p_value(student_t_two_sided, t, dof))
        .alias("p_value"),
        when(is_perfect_fit, signum(r)).otherwise(r).alias("r"),
    ).withColumn("r_squared", col("r") * col("r"))


def fit_ransac(
    df: DataFrame, key: str, x: str, y: str, trials: int = 100, seed: int = 0
) -> DataFrame:
    """Fit a line that is robust to outliers using RANSAC (Fischler and Bolles, 1981).

    Each candidate line passes through two random rows, and a single pass counts the inliers of all candidates: the
    rows within ``threshold``, the median absolute deviation of y. Every row gets that threshold, the best candidate's
    ``trial_slope`` and ``trial_intercept``, ``is_inlier``, and the least-squares ``slope`` and ``intercept`` refitted
    on the inliers. The last five are null if x is constant. ``key`` must uniquely identify a row.
    """
    points = materialize(df.dropna(subset=[x, y]))
    points = points.withColumn(
        "threshold", lit(_median_absolute_deviation(points, y)).cast("double")
    )
    candidates = _sample_candidate_lines(points, key, x, y, trials, seed)
    residual = col(y) - (col("trial_slope") * col(x) + col("trial_intercept"))
    is_inlier = F.abs(residual) <= col("threshold") + _INLIER_TOLERANCE
    refit_aggregates = [
        regr_slope(y, x).alias("slope"),
        regr_intercept(y, x).alias("intercept"),
    ]
    best_fit = (
        cross_join_categories(points, candidates)
        .filter(is_inlier)
        .groupBy(*candidates.columns)
        .agg(count("*").alias("inliers"), *refit_aggregates)
        .orderBy(desc("inliers"), *candidates.columns)
        .limit(1)
    )
    return with_scalar_aggregates(points, best_fit.drop("inliers")).withColumn(
        "is_inlier", is_inlier
    )


def _median_absolute_deviation(df: DataFrame, value: str) -> float | None:
    median = quantile_values(df, value, [0.5])
    if not median:
        return None
    return quantile_values(
        df.select(F.abs(col(value) - median[0]).alias(value)), value, [0.5]
    )[0]


def _sample_candidate_lines(
    points: DataFrame, key: str, x: str, y: str, trials: int, seed: int
) -> DataFrame:
    """Sample ``trials`` lines, each through two random points with different x, and deduplicate them."""
    sample = sorted(sample_rows(points, [key], 2 * trials, seed).select(x, y).collect())
    if sample and sample[0][x] == sample[-1][x]:
        other_points = points.filter(col(x) != sample[0][x])
        sample = sorted(
            sample
            + sample_rows(other_points, [key], trials, seed).select(x, y).collect()
        )
    lines = set()
    if sample and sample[0][x] != sample[-1][x]:
        rng = random.Random(seed)
        for _ in range(trials):
            x1, y1 = rng.choice(sample)
            x2, y2 = rng.choice([point for point in sample if point[0] != x1])
            slope = (y2 - y1) / (x2 - x1)
            lines.add((slope, y1 - slope * x1))
    return create_local_df(
        points.sparkSession, sorted(lines), "trial_slope double, trial_intercept double"
    )
