"""Outlier detection and scoring."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from tallyweir.operators.joins import join_skew_aware
from tallyweir.operators.quantiles import quantile_values
from tallyweir.operators.summaries import has_multiple_values


def is_iqr_outlier(df: DataFrame, value: str, iqr_multiplier: float = 1.5) -> Column:
    """Return an expression that flags values more than ``iqr_multiplier`` IQRs outside the quartiles of ``df``."""
    quartiles = quantile_values(df, value, [0.25, 0.75])
    if not quartiles:
        return lit(False)
    q1, q3 = quartiles
    return col(value).isNotNull() & ~col(value).between(
        q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
    )


def log_zscore(df: DataFrame, value: str) -> Column:
    """Return an expression for the z-score of ``ln(1 + value)`` among the positive values of ``df``.

    It uses the population standard deviation and suits long-tailed counts. The result is null for non-positive values,
    and for every row if all positive values are equal.
    """
    log_value = when(col(value) > 0, log1p(value))
    mean, stddev = df.agg(
        avg(log_value), when(has_multiple_values(log_value), stddev_pop(log_value))
    ).first()
    return (log_value - lit(mean)) / lit(stddev)


def group_zscore_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    threshold: float,
    min_std: float = 1e-6,
) -> DataFrame:
    """Return the rows more than ``threshold`` sample standard deviations from their group's mean.

    Adds the group's ``n`` (which includes null values), ``mean`` and ``std``, and the row's ``z_score``. Only groups
    whose minimum or maximum is an outlier are joined back to the rows, and there are usually very few of them.
    """

    def z_score(column: str) -> Column:
        return try_divide(col(column) - col("mean"), col("std"))

    outlier_groups = (
        df.groupBy(*keys)
        .agg(
            count("*").alias("n"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("std"),
            F.min(value).alias("_lowest"),
            F.max(value).alias("_highest"),
        )
        .filter(
            (col("std") >= min_std)
            & (greatest(-z_score("_lowest"), z_score("_highest")) > threshold)
        )
        .drop("_lowest", "_highest")
    )
    scored_df = join_skew_aware(df, outlier_groups, keys).withColumn(
        "z_score", z_score(value)
    )
    return scored_df.filter(F.abs("z_score") > threshold)


def outlier_score(
    df: DataFrame, features: Sequence[str], weights: Mapping[str, float] | None = None
) -> Column:
    """Return an expression for a row's standardized Euclidean distance from the mean of ``df``.

    Each feature is scaled by its sample standard deviation. Nulls are treated as 0, and constant features are ignored.
    ``weights`` scale the squared z-scores and default to 1.
    """
    values = {name: coalesce(col(name).cast("double"), lit(0.0)) for name in features}
    moments = df.agg(
        *[
            array(avg(value), when(has_multiple_values(value), stddev_samp(value)))
            for value in values.values()
        ]
    )
    sum_of_squares = lit(0.0)
    for (name, value), (mean, stddev) in zip(values.items(), moments.first()):
        if stddev:
            z = (value - mean) / stddev
            sum_of_squares += (weights or {}).get(name, 1.0) * z * z
    return sqrt(sum_of_squares)
