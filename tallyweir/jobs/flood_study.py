"""End-to-end flood analysis, from the published gauge file to the result tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc

from tallyweir.operators import timeseries
from tallyweir.operators.outliers import group_zscore_outliers
from tallyweir.operators.years import year_day_matrix
from tallyweir.plans.gauges.calendar import build_complete_year_vectors
from tallyweir.plans.gauges.dataset import (
    DAY,
    LEVEL,
    LOCATION,
    REPORT_DATE,
    STATION,
    is_flood,
)
from tallyweir.plans.gauges.floods import SUSPICIOUS_Z_SCORE, find_flood_episodes
from tallyweir.runtime import run_concurrently
from tallyweir.sources.csv_files import COMMA_CSV, CsvFormat, read_csv
from tallyweir.sources.tables import parquet_copy, write_parquet

_READINGS_SCHEMA = f"{LOCATION} string, {STATION} string, {DAY} date, {LEVEL} double"


def run_flood_study(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    report_date: date = REPORT_DATE,
    dialect: CsvFormat = COMMA_CSV,
) -> DataFrame:
    """Write ``missing_periods``, ``episodes``, ``outliers``, ``year_day_matrix`` and a ``summary`` per location.

    Returns the summary, which is aggregated from the written tables so that it is always consistent with them.
    """
    with parquet_copy(
        read_csv(spark, csv_path, _READINGS_SCHEMA, dialect).dropna(
            subset=[LOCATION, DAY]
        )
    ) as readings:
        missing_periods = timeseries.missing_periods(readings, [LOCATION], DAY)
        matrix = year_day_matrix(
            build_complete_year_vectors(readings, report_date), [LOCATION]
        )
        gaps, (episodes, outliers), _ = run_concurrently(
            spark,
            lambda: write_parquet(missing_periods, f"{output_dir}/missing_periods"),
            lambda: _write_episodes_and_outliers(readings, output_dir),
            lambda: write_parquet(matrix, f"{output_dir}/year_day_matrix"),
        )
        return write_parquet(
            _summarise_locations(readings, gaps, episodes, outliers),
            f"{output_dir}/summary",
        )


def _write_episodes_and_outliers(
    readings: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    episodes = write_parquet(find_flood_episodes(readings), f"{output_dir}/episodes")
    return episodes, write_parquet(
        _monthly_outliers(readings, episodes), f"{output_dir}/outliers"
    )


def _monthly_outliers(readings: DataFrame, episodes: DataFrame) -> DataFrame:
    with_month = readings.withColumn("month", trunc(DAY, "month"))
    outliers = group_zscore_outliers(
        with_month, [LOCATION, "month"], LEVEL, SUSPICIOUS_Z_SCORE
    )
    return timeseries.flag_in_intervals(
        outliers, episodes, [LOCATION], DAY, "in_episode"
    )


def _summarise_locations(
    readings: DataFrame, gaps: DataFrame, episodes: DataFrame, outliers: DataFrame
) -> DataFrame:
    summary = readings.groupBy(LOCATION).agg(
        count("*").alias("n_rows"),
        F.min(DAY).alias("first_date"),
        F.max(DAY).alias("last_date"),
        F.max(LEVEL).alias("peak_level_mm"),
        count_if(is_flood()).alias("alert_rows"),
    )
    outliers_in_episodes = count_if("in_episode").alias("outliers_in_episodes")
    aggregates = [
        gaps.groupBy(LOCATION).agg(
            count_if(col("grain") == "day").alias("missing_days")
        ),
        episodes.groupBy(LOCATION).agg(
            count("*").alias("episodes"), F.max("n_days").alias("longest_episode_days")
        ),
        outliers.groupBy(LOCATION).agg(
            count("*").alias("outliers"), outliers_in_episodes
        ),
    ]
    for aggregate in aggregates:
        summary = summary.join(aggregate, LOCATION, "left")
    count_cols = [
        "missing_days",
        "alert_rows",
        "episodes",
        "longest_episode_days",
        "outliers",
        "outliers_in_episodes",
    ]
    return summary.fillna(0, count_cols).select(
        LOCATION, "n_rows", "first_date", "last_date", "peak_level_mm", *count_cols
    )
