"""Reports on flood episodes, record levels and outlier readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    date_format,
    lit,
    make_date,
    month,
    trunc,
)

from tallyweir.operators import extremes, timeseries
from tallyweir.operators.outliers import group_zscore_outliers
from tallyweir.operators.quantiles import filter_by_quantile
from tallyweir.operators.ranking import extreme_rows, is_at_max, top_groups
from tallyweir.operators.reshaping import explode_variants, variant
from tallyweir.plans.gauges.dataset import (
    DAY,
    LEVEL,
    LOCATION,
    STATION,
    read_history,
    is_flood,
)

SUSPICIOUS_Z_SCORE = 5.1


def find_flood_episodes(readings_df: DataFrame) -> DataFrame:
    """Find each location's runs of consecutive days with a level above the flood threshold."""
    return timeseries.episodes(readings_df.filter(is_flood()), [LOCATION], DAY, LEVEL)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flood episodes of all locations. ``is_longest`` flags the longest overall, including ties."""
    episodes_df = find_flood_episodes(read_history(spark, data_dir, LOCATION)).drop(
        "peak"
    )
    return episodes_df.withColumn("is_longest", is_at_max(episodes_df, "n_days"))


def alert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute level statistics during flood alerts and the longest alert duration, per location."""
    stats_df = timeseries.alert_stats(
        read_history(spark, data_dir, LOCATION), [LOCATION], DAY, LEVEL, is_flood()
    )
    return stats_df.select(
        LOCATION,
        "n_alerts",
        *[
            col(name).alias(f"{name}_mm")
            for name in ("mean", "median", "min", "max", "std")
        ],
        col("longest_days").alias("longest_alert_days"),
    )


def alert_seasonality(
    spark: SparkSession, data_dir: str, num_months: int = 3
) -> DataFrame:
    """Return the calendar months with the most flood alert records for each location."""
    alerts_df = (
        read_history(spark, data_dir, LOCATION, DAY)
        .filter(is_flood())
        .withColumn("month_no", month(DAY))
    )
    month_name = date_format(make_date(lit(2000), "month_no", lit(1)), "MMMM")
    return top_groups(
        alerts_df, ["month_no"], count("*"), num_months, keys=[LOCATION]
    ).select(
        LOCATION,
        "place",
        "month_no",
        month_name.alias("month_name"),
        col("score").alias("n_alerts"),
    )


def zscore_outliers(
    spark: SparkSession, data_dir: str, threshold: float = SUSPICIOUS_Z_SCORE
) -> DataFrame:
    """Find readings that are z-score outliers within their location, or within their location and month.

    ``in_episode`` flags outliers during a flood episode. The others are more likely to be sensor faults.
    """
    readings_df = read_history(spark, data_dir, LOCATION).select(
        LOCATION, STATION, DAY, LEVEL
    )
    scoped_df = explode_variants(
        readings_df,
        variant(scope="location", month=None),
        variant(
            col(DAY).isNotNull(), scope="location_month", month=trunc(DAY, "month")
        ),
    )
    outliers_df = group_zscore_outliers(
        scoped_df, [LOCATION, "month"], LEVEL, threshold
    )
    flagged_df = timeseries.flag_in_intervals(
        outliers_df, find_flood_episodes(readings_df), [LOCATION], DAY, "in_episode"
    )
    stat_cols = [col(name).alias(f"{name}_mm") for name in ("mean", "std")]
    return flagged_df.select(
        "scope", *readings_df.columns, "n", *stat_cols, "z_score", "in_episode"
    )


def extreme_levels(
    spark: SparkSession, data_dir: str, quantile: float = 0.99
) -> DataFrame:
    """Return the readings at or above the given quantile of all water levels."""
    readings_df = read_history(spark, data_dir).select(LOCATION, STATION, DAY, LEVEL)
    return filter_by_quantile(readings_df, LEVEL, quantile).withColumnRenamed(
        "threshold", "threshold_mm"
    )


def record_levels(
    spark: SparkSession, data_dir: str, highs: int = 7, lows: int = 4
) -> DataFrame:
    """Return each location's highest and lowest readings, for comparison with known floods and droughts."""
    readings_df = read_history(spark, data_dir, LOCATION, DAY, LEVEL)
    extremes_df = extreme_rows(
        readings_df,
        LEVEL,
        [asc(DAY), asc_nulls_last(STATION)],
        highs,
        lows,
        keys=[LOCATION],
    )
    return extremes_df.select(LOCATION, "side", "place", STATION, DAY, LEVEL)


def episode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings during a location's flood episodes, including those of stations below the threshold."""
    readings_df = read_history(spark, data_dir, LOCATION).select(
        LOCATION, STATION, DAY, LEVEL
    )
    return timeseries.filter_in_intervals(
        readings_df, find_flood_episodes(readings_df), [LOCATION], DAY
    )


def return_levels(
    spark: SparkSession,
    data_dir: str,
    return_periods: Sequence[int] = (10, 100),
    min_days: int = 300,
) -> DataFrame:
    """Estimate each location's return levels from its annual maxima, for ``return_periods`` given in years.

    Years with levels on fewer than ``min_days`` days are excluded because they may be missing the annual peak.
    """
    maxima_df = extremes.yearly_maxima(
        read_history(spark, data_dir, LOCATION), [LOCATION], DAY, LEVEL, min_days
    )
    levels_df = extremes.return_levels(
        maxima_df, [LOCATION], {f"level_{years}y_mm": years for years in return_periods}
    )
    return levels_df.withColumnRenamed("record", "record_mm")
