"""Daily time series operators: coverage, gap detection, resampling and episodes of consecutive days.

``keys`` are the columns that identify a series. Readings are aggregated to at most one row per series and day before
any window function runs, so window partition size is bounded by the date range rather than the number of readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    dayofmonth,
    explode,
    lead,
    least,
    lit,
    month,
    sequence,
    stddev_pop,
    substring_index,
    to_date,
    trunc,
    unix_date,
    when,
    year,
)

from tallyweir.operators.joins import join_skew_aware, join_summaries
from tallyweir.operators.reshaping import explode_variants, variant
from tallyweir.operators.summaries import group_stats

# This bit of the 64-bit mask is always 0, because no day of the month maps to it.
_UNUSED_BIT = 63


def daily_max(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return the maximum value for each series and day present in the input."""
    return (
        df.filter(col(date_col).isNotNull())
        .groupBy(*keys, date_col)
        .agg(F.max(value_col).alias(value_col))
    )


def aggregate_by_period(
    df: DataFrame, keys: Sequence[str], date_col: str, grain: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by series and ``period_start``. ``grain`` is day, week, month, quarter or year."""
    period_start = to_date(date_col) if grain == "day" else trunc(date_col, grain)
    return (
        df.filter(col(date_col).isNotNull())
        .groupBy(*keys, period_start.alias("period_start"))
        .agg(*aggregates)
    )


def _monthly_day_bitmasks(
    df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return one row per series and month, with bit d of ``days`` set if day d has a row.

    Shuffling monthly bitmasks instead of distinct days moves about 1/30 of the rows.
    """
    day_bit = call_function("shiftleft", lit(1).cast("long"), dayofmonth(date_col))
    return df.groupBy(*keys, trunc(date_col, "month")).agg(
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        count(date_col).alias("n_records"),
        bit_or(day_bit).alias("days"),
    )


def coverage_range(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return ``first_date``, ``last_date``, ``n_records`` (non-null dates) and ``n_days`` (distinct) per series."""
    return (
        _monthly_day_bitmasks(df, keys, date_col)
        .groupBy(*keys)
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_records").alias("n_records"),
            coalesce(F.sum(bit_count("days")), lit(0)).alias("n_days"),
        )
    )


def missing_periods(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return the years, months and days missing within each series' date range, as ``grain`` and ISO ``period``.

    For each month with data, generate the periods between its first recorded date and that of the next month with
    data, and keep those that have no rows.
    """
    start, end = col("first_date"), col("end")
    next_start = lead(start).over(Window.partitionBy(*keys).orderBy(start))
    monthly_df = _monthly_day_bitmasks(
        df.filter(col(date_col).isNotNull()), keys, date_col
    )
    year_diff = year(end) - year(start)
    shifted_day_mask = call_function("shiftright", "days", dayofmonth(start))
    intervals_df = explode_variants(
        monthly_df.withColumn("end", coalesce(next_start, "last_date")),
        variant(grain="year", distance=year_diff, seen=0),
        variant(
            grain="month", distance=12 * year_diff + month(end) - month(start), seen=0
        ),
        variant(grain="day", distance=datediff(end, start), seen=shifted_day_mask),
    )
    step, grain = col("step"), col("grain")
    period = (
        when(grain == "day", date_add(start, step).cast("string"))
        .when(
            grain == "month",
            substring_index(add_months(start, step).cast("string"), "-", 2),
        )
        .otherwise(substring_index(add_months(start, 12 * step).cast("string"), "-", 1))
    )
    return (
        intervals_df.filter(col("distance") > 1)
        .withColumn("step", explode(sequence(lit(1), col("distance") - 1)))
        .filter(bit_get("seen", least(step, lit(_UNUSED_BIT))) == 0)
        .select(*keys, "grain", period.alias("period"))
    )


def episodes(
    flagged_df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Group consecutive days into episodes with ``start_date``, ``end_date``, ``n_days`` and the ``peak`` value."""
    intervals_df = daily_max(flagged_df, keys, date_col, value_col).select(
        *keys,
        col(date_col).alias("start_date"),
        col(date_col).alias("end_date"),
        col(value_col).alias("peak")
    )
    return merge_intervals(intervals_df, keys)


def merge_intervals(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals per series. Requires ``start_date``, ``end_date`` and ``peak``."""
    series_window = Window.partitionBy(*keys).orderBy("start_date", "end_date")
    max_previous_end = F.max("end_date").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_gap", datediff("start_date", max_previous_end) > 1
        )
        .withColumn("episode", count_if("after_gap").over(series_window))
        .groupBy(*keys, "episode")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.max("peak").alias("peak"),
        )
        .select(
            *keys,
            "start_date",
            "end_date",
            (datediff("end_date", "start_date") + 1).alias("n_days"),
            "peak"
        )
    )


def alert_stats(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, is_alert: Column
) -> DataFrame:
    """Summarise the alert rows with a non-null date for every series, including series with no alerts.

    The statistics are ``n_alerts``, ``mean``, ``median``, ``min``, ``max``, population ``std`` and ``longest_days``.
    """
    alerts_df = df.filter(is_alert & col(date_col).isNotNull())
    value_stats_df = group_stats(
        alerts_df,
        keys,
        count(value_col).alias("n_alerts"),
        avg(value_col).alias("mean"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
        stddev_pop(value_col).alias("std"),
        medians={"median": value_col},
    )
    longest_df = (
        episodes(alerts_df, keys, date_col, value_col)
        .groupBy(*keys)
        .agg(F.max("n_days").alias("longest_days"))
    )
    stats_df = join_summaries(value_stats_df, longest_df, keys)
    if keys:
        stats_df = join_summaries(df.select(*keys).distinct(), stats_df, keys)
    return stats_df.fillna(0, ["n_alerts", "longest_days"])


def flag_in_intervals(
    df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    flag_col: str,
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true if the row's date falls within one of its series' intervals.

    ``start_date`` and ``end_date`` are inclusive. Intervals are exploded to one row per day, which turns the range
    join into an equi-join that Spark can hash.
    """
    covered_days_df = (
        intervals_df.filter(col("start_date") <= col("end_date"))
        .select(
            *keys,
            explode(sequence(unix_date("start_date"), unix_date("end_date"))).alias(
                date_col
            )
        )
        .select(
            *keys,
            date_from_unix_date(date_col).alias(date_col),
            lit(True).alias(flag_col)
        )
        .distinct()
    )
    return join_skew_aware(df, covered_days_df, [*keys, date_col], "left").fillna(
        False, [flag_col]
    )


def filter_in_intervals(
    df: DataFrame, intervals_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return the rows that :func:`flag_in_intervals` would flag."""
    return (
        flag_in_intervals(df, intervals_df, keys, date_col, "_inside")
        .filter("_inside")
        .drop("_inside")
    )
