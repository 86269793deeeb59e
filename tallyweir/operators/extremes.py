"""Return level estimation by fitting a generalised extreme value (GEV) distribution to annual maxima.

The fit uses L-moments (Hosking, Wallis and Wood 1985), which need no initial values and remain reliable for the few
dozen years of data that most series have.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    lag,
    lit,
    month,
    row_number,
    try_divide,
    when,
    year,
)

from tallyweir.operators.vectors import as_vectors

# The mean is undefined for shapes of -1 or less. At the upper bound, the L-skewness is -1 in double precision.
_SHAPE_RANGE = (-1 + 1e-15, 64.0)
_BISECTION_ITERATIONS = 70
# Shapes within this tolerance of 0 are treated as 0, where the GEV reduces to the Gumbel distribution.
_GUMBEL_SHAPE_TOLERANCE = 1e-8


def yearly_maxima(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, min_days: int
) -> DataFrame:
    """Return the ``maximum`` per series and ``year``, for years with values on at least ``min_days`` distinct days.

    Distinct days are counted with one bitmask per month, so duplicate readings are aggregated before the shuffle.
    """
    day_bit = call_function("shiftleft", lit(1).cast("long"), dayofmonth(date_col))
    by_month = df.dropna(subset=[date_col, value_col]).groupBy(
        *keys, year(date_col).alias("year"), month(date_col)
    )
    monthly_df = by_month.agg(
        bit_count(bit_or(day_bit)).alias("n_days"), F.max(value_col).alias("maximum")
    )
    yearly_df = monthly_df.groupBy(*keys, "year").agg(
        F.sum("n_days").alias("n_days"), F.max("maximum").alias("maximum")
    )
    return yearly_df.filter(col("n_days") >= min_days).drop("n_days")


def return_levels(
    maxima_df: DataFrame, keys: Sequence[str], periods: Mapping[str, float]
) -> DataFrame:
    """Estimate return levels per series from the output of :func:`yearly_maxima`.

    Returns ``n_years``, the highest value (``record``) and one level per return period, given in years. Each level has
    an annual exceedance probability of 1 / period, and is null if the series has fewer than three distinct maxima.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("maximum")
    series_window = Window.partitionBy(*keys)
    # Subtract the smallest maximum to avoid losing precision in the differences below when all values are large.
    ranked_df = maxima_df.withColumns(
        {
            "below": (row_number().over(ordered_window) - 1).cast("double"),
            "excess": col("maximum") - F.min("maximum").over(series_window),
            "is_new": coalesce(
                col("maximum") > lag("maximum").over(ordered_window), lit(True)
            ),
        }
    )
    n = count("*")
    rank = col("below")
    excess = col("excess")
    b0 = avg(excess)
    b1 = try_divide(avg(excess * rank), n - 1)
    b2 = try_divide(avg(excess * rank * (rank - 1)), (n - 1) * (n - 2))
    moments_df = ranked_df.groupBy(*keys).agg(
        n.cast("int").alias("n_years"),
        F.max("maximum").alias("record"),
        (count_if("is_new") >= 3).alias("is_varied"),
        (F.min("maximum") + b0).alias("l1"),
        (2 * b1 - b0).alias("l2"),
        try_divide(6 * b2 - 6 * b1 + b0, 2 * b1 - b0).alias("skewness"),
    )

    def compute_levels(*columns: pa.Array) -> pa.Array:
        l1, l2, skewness = (column.fill_null(0).to_numpy() for column in columns)
        return as_vectors(
            gev_quantiles(l1, l2, skewness, 1 - 1 / np.array(list(periods.values())))
        )

    fitted_df = moments_df.withColumn(
        "levels", arrow_udf(compute_levels, "array<double>")("l1", "l2", "skewness")
    )
    level_cols = [
        when(col("is_varied"), col("levels")[index]).alias(name)
        for index, name in enumerate(periods)
    ]
    return fitted_df.select(*keys, "n_years", "record", *level_cols)


def gev_quantiles(
    l1: np.ndarray, l2: np.ndarray, skewness: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    """Compute one row of quantiles per GEV distribution, given its first two L-moments and its L-skewness."""
    low, high = (np.full(len(l1), bound) for bound in _SHAPE_RANGE)
    for _ in range(_BISECTION_ITERATIONS):
        shape = (low + high) / 2
        is_too_skewed = (
            2
            * _decay_integral(shape, math.log(3))
            / _decay_integral(shape, math.log(2))
            - 3
            > skewness
        )
        low = np.where(is_too_skewed, shape, low)
        high = np.where(is_too_skewed, high, shape)

    log_gammas = np.array(
        [
            (
                math.lgamma(1 + k) / k
                if abs(k) > _GUMBEL_SHAPE_TOLERANCE
                else -np.euler_gamma
            )
            for k in shape
        ]
    )
    growth = _decay_integral(
        shape[:, None], log_gammas[:, None] - np.log(-np.log(probabilities))
    )
    return l1[:, None] + (l2 / _decay_integral(shape, math.log(2)))[:, None] * growth


def _decay_integral(shape: np.ndarray, rate: np.ndarray | float) -> np.ndarray:
    """Compute ``(1 - exp(-shape * rate)) / shape``, whose limit at a shape of 0 is ``rate``."""
    nonzero_shape = np.where(shape == 0, np.finfo(float).tiny ** 0.5, shape)
    return -np.expm1(-nonzero_shape * rate) / nonzero_shape
