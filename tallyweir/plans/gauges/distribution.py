"""Reports on the distribution of water levels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweir.operators import histograms, summaries, years
from tallyweir.operators.quantiles import approximate_percentiles
from tallyweir.operators.reshaping import with_overall_group
from tallyweir.plans.gauges.dataset import DAY, LEVEL, LOCATION, read_history

_GROUP_COLUMNS = ["scope", LOCATION]


def _read_levels_with_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_overall_group(
        read_history(spark, data_dir, LEVEL).select(LOCATION, LEVEL),
        LOCATION,
        scope="location",
    )


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute level statistics per location and overall, including exact quartiles, mode, skewness and kurtosis."""
    stats_df = summaries.distribution_shape(
        _read_levels_with_overall(spark, data_dir), LEVEL, _GROUP_COLUMNS
    )
    mm_cols = [
        col(name).alias(f"{name}_mm")
        for name in ("mean", "std", "min", "q1", "median", "q3", "max", "mode")
    ]
    return stats_df.select(
        *_GROUP_COLUMNS, "n", *mm_cols, "skewness", "excess_kurtosis"
    )


def level_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outliers) of the levels, per location and overall."""
    return summaries.box_summary(
        _read_levels_with_overall(spark, data_dir), LEVEL, _GROUP_COLUMNS
    )


def approximate_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles of the levels in a single pass, per location and overall."""
    levels_df = _read_levels_with_overall(spark, data_dir)
    return approximate_percentiles(
        levels_df, LEVEL, percentiles, _GROUP_COLUMNS
    ).withColumnRenamed("estimate", "level_mm")


def density_curve(
    spark: SparkSession, data_dir: str, num_points: int = 200
) -> DataFrame:
    """Estimate a smoothed density curve of the levels, per location and overall."""
    levels_df = _read_levels_with_overall(spark, data_dir)
    return histograms.density_curve(
        levels_df, LEVEL, _GROUP_COLUMNS, num_points
    ).withColumnRenamed("x", "level_mm")


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points and fitted line of a normal Q-Q plot of all levels."""
    return histograms.qq_points(read_history(spark, data_dir), LEVEL).withColumnRenamed(
        LEVEL, "level_mm"
    )


def numeric_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram of every numeric column."""
    return histograms.histogram(read_history(spark, data_dir), bins)


def ridgeline_counts(spark: SparkSession, data_dir: str, bins: int = 80) -> DataFrame:
    """Compute yearly histograms of daily maxima for ridgeline plots, with shared bin edges per location."""
    vectors_df = years.build_year_vectors(
        read_history(spark, data_dir, LOCATION, LEVEL), [LOCATION], DAY, LEVEL
    )
    counts_df = years.ridgeline_counts(vectors_df, [LOCATION], bins)
    return counts_df.select(
        LOCATION,
        "year",
        "bin",
        "n_days",
        col("lo").alias("lo_mm"),
        col("hi").alias("hi_mm"),
    )
