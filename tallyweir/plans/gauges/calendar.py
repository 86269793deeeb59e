"""Calendar-based reports on the gauge series: coverage, gaps, resampling and year comparisons."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    make_date,
    struct,
    year,
)

from tallyweir.operators import timeseries, years
from tallyweir.operators.trends import get_latest_two_years
from tallyweir.plans.gauges.dataset import (
    DAY,
    LEVEL,
    LOCATION,
    REPORT_DATE,
    STATION,
    read_history,
    filter_complete_years,
)

# Default years to compare: the first on record, well-known flood and drought years, and recent years.
NOTABLE_YEARS = (1900, 1910, 1921, 1946, 2016, 2024, 2025)


def build_complete_year_vectors(readings_df: DataFrame, report_date: date) -> DataFrame:
    """Build one vector of daily maxima per location and year, excluding the incomplete current year."""
    return years.build_year_vectors(
        filter_complete_years(readings_df, report_date), [LOCATION], DAY, LEVEL
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's date coverage, to show which stations succeed or overlap each other."""
    return timeseries.coverage_range(
        read_history(spark, data_dir, STATION), [STATION], DAY
    )


def station_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per location, the days on which multiple stations report a level and the spread of those levels.

    Overlapping stations explain duplicate dates. A large spread means that the stations are not interchangeable.
    Readings are deduplicated per station and day by keeping the latest revision, breaking ties by highest level.
    """
    overlap_days_df = (
        read_history(spark, data_dir, LOCATION, STATION, DAY, LEVEL)
        .groupBy(LOCATION, DAY, STATION)
        .agg(F.max(struct("data_production_date", LEVEL))[LEVEL].alias(LEVEL))
        .groupBy(LOCATION, DAY)
        .agg(
            count("*").alias("n_stations"),
            (F.max(LEVEL) - F.min(LEVEL)).alias("spread"),
        )
        .filter("n_stations > 1")
    )
    return overlap_days_df.groupBy(LOCATION).agg(
        count("*").alias("n_days"),
        F.min(DAY).alias("first_date"),
        F.max(DAY).alias("last_date"),
        avg("spread").alias("mean_spread_mm"),
        F.max("spread").alias("max_spread_mm"),
    )


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years, months and days for which a location has no records."""
    return timeseries.missing_periods(
        read_history(spark, data_dir, LOCATION), [LOCATION], DAY
    )


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's series to monthly mean and maximum levels."""
    aggregates = [
        count(LEVEL).alias("n_levels"),
        avg(LEVEL).alias("mean_mm"),
        F.max(LEVEL).alias("max_mm"),
    ]
    monthly_df = timeseries.aggregate_by_period(
        read_history(spark, data_dir, STATION), [STATION], DAY, "month", *aggregates
    )
    return monthly_df.withColumnRenamed("period_start", "month_start")


def daily_grid(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each location's daily maxima on a complete calendar, with gaps flagged, zero-filled and interpolated.

    0 is a valid level, so only ``is_missing`` reliably identifies a gap.
    """
    grid_df = years.build_daily_grid(
        build_complete_year_vectors(
            read_history(spark, data_dir, LOCATION), report_date
        ),
        [LOCATION],
    )
    level = coalesce("level", lit(0.0))
    return grid_df.select(
        LOCATION,
        col("day").alias(DAY),
        "year",
        "day_of_year",
        level.alias("level_mm"),
        col("level").isNull().alias("is_missing"),
        (level == 0).alias("is_zero"),
        col("interpolated").alias("interpolated_mm"),
    )


def year_day_matrix(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return one vector of 366 daily maxima per location and complete year."""
    return years.year_day_matrix(
        build_complete_year_vectors(
            read_history(spark, data_dir, LOCATION), report_date
        ),
        [LOCATION],
    )


def yearly_variability(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE, top_n: int = 5
) -> DataFrame:
    """Return the level's variability per complete year, ranking each location's least and most variable years."""
    readings_df = filter_complete_years(
        read_history(spark, data_dir, LOCATION), report_date
    )
    return years.yearly_variability(
        readings_df, [LOCATION], DAY, LEVEL, top_n
    ).withColumnsRenamed(
        {"n": "n_levels", "max": "max_mm", "std": "std_mm", "daily_std": "daily_std_mm"}
    )


def stable_years(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE, top_n: int = 3
) -> DataFrame:
    """Return each location's most stable complete years, with the min, max and median of their interpolated levels."""
    stable_df = years.most_stable_years(
        build_complete_year_vectors(
            read_history(spark, data_dir, LOCATION), report_date
        ),
        [LOCATION],
        top_n,
    )
    return stable_df.withColumnsRenamed(
        {name: f"{name}_mm" for name in ("std", "min", "max", "median")}
    )


def compare_record_years(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare the years of each location's record low and record high, day by day."""
    record_years_df = years.with_record_years(
        build_complete_year_vectors(
            read_history(spark, data_dir, LOCATION), report_date
        ),
        [LOCATION],
    )
    year_by_column = {"low_year_mm": col("low_year"), "high_year_mm": col("high_year")}
    comparison_df = years.compare_years(
        record_years_df,
        [LOCATION, "low_year", "high_year", "min", "max"],
        year_by_column,
    )
    axis_bounds = [col(bound).alias(f"range_{bound}_mm") for bound in ("min", "max")]
    return comparison_df.select(
        LOCATION, "day_of_year", "low_year", "high_year", *year_by_column, *axis_bounds
    )


def compare_latest_years(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare each location's daily maxima in the dataset's two latest complete years, without interpolation."""
    readings_df = read_history(spark, data_dir, LOCATION).filter(
        col(DAY) < date(report_date.year, 1, 1)
    )
    previous_year, latest_year = get_latest_two_years(
        readings_df.withColumn("year", year(DAY)), "year"
    )
    year_by_column = {"previous_year_mm": previous_year, "latest_year_mm": latest_year}
    # Filter on the date rather than its year, so that predicate pushdown can skip the files of earlier years.
    recent_df = readings_df.filter(
        col(DAY) >= make_date(lit(previous_year), lit(1), lit(1))
    )
    return years.compare_calendar_years(
        recent_df, [LOCATION], DAY, LEVEL, year_by_column, interpolate=False
    )


def compare_chosen_years(
    spark: SparkSession,
    data_dir: str,
    selected_years: int | Collection[int] = (),
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return each location's raw and interpolated daily maxima for one or more years, with shared axis bounds.

    Raise ``ValueError`` if a selected year has no levels at any location or is the incomplete current year. If no years
    are selected, default to those in :data:`NOTABLE_YEARS` that have levels.
    """
    readings_df = filter_complete_years(
        read_history(spark, data_dir, LOCATION, LEVEL), report_date
    )
    if selected_years := (
        [selected_years] if isinstance(selected_years, int) else selected_years
    ):
        readings_df = years.filter_to_years(readings_df, DAY, selected_years)
    else:
        readings_df = readings_df.filter(years.in_years(DAY, NOTABLE_YEARS))
    profiles_df = years.daily_year_profiles(
        years.build_year_vectors(readings_df, [LOCATION], DAY, LEVEL), [LOCATION]
    )
    return profiles_df.withColumnsRenamed(
        {name: f"{name}_mm" for name in ("level", "filled", "axis_min", "axis_max")}
    )
