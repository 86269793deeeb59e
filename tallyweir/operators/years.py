"""Daily series stored as one vector per year: calendar grids, gap filling, and ranking and comparison of years.

:func:`build_year_vectors` is the step that reduces raw readings to vectors. It pre-aggregates them map-side into blocks
of days, so the shuffle carries about one number per day regardless of how many readings a series has. Downstream steps
operate on one row per series and year.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from datetime import MAXYEAR, MINYEAR, date
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_position,
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    dayofyear,
    desc,
    element_at,
    explode,
    flatten,
    greatest,
    lead,
    least,
    lit,
    make_date,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyweir.functions.bins import equal_width_bin
from tallyweir.functions.columns import ColumnOrName
from tallyweir.operators.joins import join_summaries
from tallyweir.operators.ranking import top_rows
from tallyweir.operators.vectors import as_matrix

DAYS_IN_LEAP_YEAR = 366
# Larger blocks shuffle fewer rows, but each reading is tested against every day in its block.
_BLOCK_DAYS = 16
# Standard deviations are rounded to this many decimals before ranking, so floating-point noise doesn't break ties.
_RANKING_DECIMALS = 9


def build_year_vectors(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return one row per series and ``year`` with data, with its ``lowest`` value and 366 daily maxima as ``levels``.

    Days without a value are null, as is day 366 of a non-leap year.
    """
    day_index = dayofyear(date_col) - 1
    readings_df = df.filter(col(date_col).isNotNull()).select(
        *keys,
        F.year(date_col).alias("year"),
        (day_index / _BLOCK_DAYS).cast("int").alias("_block"),
        (day_index % _BLOCK_DAYS).alias("_slot"),
        col(value_col).cast("double").alias("_value"),
    )
    maxima = array(
        *[
            F.max(when(col("_slot") == slot, col("_value")))
            for slot in range(_BLOCK_DAYS)
        ]
    )
    blocks_df = readings_df.groupBy(*keys, "year", "_block").agg(
        maxima.alias("_maxima"), F.min("_value").alias("lowest")
    )
    # Repartition by series once so that downstream windows and aggregations need no further shuffle.
    partitioned_df = blocks_df.repartition(*keys) if keys else blocks_df
    yearly_df = partitioned_df.groupBy(*keys, "year").agg(
        F.min("lowest").alias("lowest"),
        map_from_entries(collect_list(struct("_block", "_maxima"))).alias("_blocks"),
    )
    block_ids = sequence(lit(0), lit(math.ceil(DAYS_IN_LEAP_YEAR / _BLOCK_DAYS) - 1))
    padded = transform(
        block_ids,
        lambda block: coalesce(try_element_at("_blocks", block), _gap(_BLOCK_DAYS)),
    )
    return yearly_df.select(
        *keys,
        "year",
        "lowest",
        F.slice(flatten(padded), 1, DAYS_IN_LEAP_YEAR).alias("levels"),
    )


def interpolate_gaps(levels: ColumnOrName) -> Column:
    """Linearly interpolate the nulls in equal-length arrays.

    Leading and trailing nulls take the nearest value. All-null arrays are left unchanged.
    """
    return arrow_udf(_interpolate, "array<double>")(levels)


def build_daily_grid(yearly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per calendar ``day`` from each series' first year to its last, with ``year`` and ``day_of_year``.

    Missing days have a null ``level`` and an ``interpolated`` value computed within the same year.
    """
    zipped_levels = arrays_zip(
        col("levels").alias("level"), interpolate_gaps("levels").alias("interpolated")
    )
    daily_df = _fill_missing_years(yearly_df, keys).select(
        *keys,
        "year",
        posexplode(F.slice(zipped_levels, 1, _days_in_year())).alias(
            "days_before", "figures"
        ),
    )
    day = date_add(make_date("year", lit(1), lit(1)), "days_before")
    return daily_df.select(
        *keys,
        day.alias("day"),
        "year",
        (col("days_before") + 1).alias("day_of_year"),
        "figures.*",
    )


def year_day_matrix(yearly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per ``year`` from each series' first to its last, with nulls in ``levels`` filled with 0.

    ``row_no`` numbers the years from newest to oldest. Only the last element of a non-leap year remains null.
    """
    zero_filled = transform(
        F.slice("levels", 1, _days_in_year()), lambda level: coalesce(level, lit(0.0))
    )
    return _fill_missing_years(yearly_df, keys).select(
        *keys,
        "year",
        row_number()
        .over(Window.partitionBy(*keys).orderBy(desc("year")))
        .alias("row_no"),
        concat(zero_filled, _gap(DAYS_IN_LEAP_YEAR - _days_in_year())).alias("levels"),
    )


def ridgeline_counts(yearly_df: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Return yearly histograms of daily maxima: ``n_days`` per non-empty ``bin`` over each series' ``lo`` to ``hi``."""
    series_window = Window.partitionBy(*keys)
    axis_bounds = {
        "lo": F.min(array_min("levels")).over(series_window),
        "hi": F.max(array_max("levels")).over(series_window),
    }
    return (
        yearly_df.withColumns(axis_bounds)
        .select(*keys, "year", *axis_bounds, explode("levels").alias("level"))
        .dropna(subset=["level"])
        .groupBy(
            *keys,
            "year",
            equal_width_bin("level", "lo", "hi", bins).alias("bin"),
            *axis_bounds,
        )
        .agg(count("*").alias("n_days"))
    )


def yearly_variability(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, k: int = 5
) -> DataFrame:
    """Return ``n``, ``max`` and sample ``std`` of readings and ``daily_std`` of daily maxima per series and ``year``.

    ``calm_place`` and ``wild_place`` rank each series' ``k`` years with the lowest and highest ``std``, respectively.
    """
    readings_df = df.dropna(subset=[date_col, value_col])
    reading_stats_df = readings_df.groupBy(*keys, F.year(date_col).alias("year")).agg(
        count("*").alias("n"),
        F.max(value_col).alias("max"),
        stddev_samp(value_col).alias("std"),
    )
    daily_stats_df = build_year_vectors(readings_df, keys, date_col, value_col).select(
        *keys, "year", _welford_stddev(sample=True).alias("daily_std")
    )
    rounded_std = F.round("std", _RANKING_DECIMALS)

    def rank_top_k(order: Column) -> Column:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(order, "year"))
        return when(rounded_std.isNotNull() & (rank <= k), rank)

    return join_summaries(
        reading_stats_df, daily_stats_df, [*keys, "year"]
    ).withColumns(
        {
            "calm_place": rank_top_k(rounded_std.asc_nulls_last()),
            "wild_place": rank_top_k(rounded_std.desc_nulls_last()),
        }
    )


def most_stable_years(
    yearly_df: DataFrame, keys: Sequence[str], k: int = 3, interpolate: bool = True
) -> DataFrame:
    """Return each series' ``k`` years with the lowest population ``std``, ranked by ``place``, with summary statistics.

    The statistics are ``min``, ``max``, the days they first occur (``min_day``, ``max_day``) and the ``median``.
    """
    with_std_df = yearly_df.filter(col("lowest").isNotNull()).withColumn(
        "std", _welford_stddev(sample=False)
    )
    stable_df = top_rows(
        with_std_df, [F.round("std", _RANKING_DECIMALS), col("year")], k, keys
    )
    profiles_df = _maybe_interpolate(stable_df, interpolate).withColumn(
        "ascending", sort_array(array_compact("levels"))
    )
    min_level = array_min("levels")
    max_level = array_max("levels")
    median_index = ((size("ascending") + 1) / 2).cast("int")
    return profiles_df.select(
        *keys,
        "place",
        "year",
        "std",
        min_level.alias("min"),
        array_position("levels", min_level).cast("int").alias("min_day"),
        max_level.alias("max"),
        array_position("levels", max_level).cast("int").alias("max_day"),
        (
            (
                element_at("ascending", median_index)
                + element_at("ascending", -median_index)
            )
            / 2
        ).alias("median"),
    )


def with_record_years(yearly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each series' ``min`` and ``max`` value and the years they first occur (``low_year``, ``high_year``)."""
    series_window = Window.partitionBy(*keys)
    year = col("year")
    max_level = array_max("levels")
    return yearly_df.filter(col("lowest").isNotNull()).withColumns(
        {
            "low_year": min_by(year, struct("lowest", year)).over(series_window),
            "high_year": max_by(year, struct(max_level, -year)).over(series_window),
            "min": F.min("lowest").over(series_window),
            "max": F.max(max_level).over(series_window),
        }
    )


def compare_years(
    yearly_df: DataFrame,
    keys: Sequence[str],
    year_by_column: Mapping[str, Column | int],
    interpolate: bool = True,
) -> DataFrame:
    """Pivot the daily maxima of selected years into columns, with one row per series and ``day_of_year`` 1 to 366.

    ``year_by_column`` maps each output column to its year, either a constant or an expression over columns in
    ``keys``. A column is null if the series has no data for its year.
    """
    selected_df = _maybe_interpolate(
        yearly_df.filter(col("year").isin(*year_by_column.values())), interpolate
    )
    return (
        selected_df.select(
            *keys, "year", posexplode("levels").alias("days_before", "level")
        )
        .groupBy(*keys, (col("days_before") + 1).alias("day_of_year"))
        .agg(
            *[
                F.max(when(col("year") == year, col("level"))).alias(name)
                for name, year in year_by_column.items()
            ]
        )
    )


def compare_calendar_years(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    year_by_column: Mapping[str, int],
    interpolate: bool = True,
) -> DataFrame:
    """Run :func:`compare_years` on raw readings, using the same years for every series.

    Raise ``ValueError`` if no series has data for a requested year.
    """
    readings_df = filter_to_years(df, date_col, year_by_column.values())
    return compare_years(
        build_year_vectors(readings_df, keys, date_col, value_col),
        keys,
        year_by_column,
        interpolate,
    )


def in_years(date_col: str, years: Collection[int]) -> Column:
    """Return a predicate for dates in ``years``. Uses date ranges, which unlike ``year()`` allow predicate pushdown."""
    valid_years = sorted({year for year in years if MINYEAR <= year <= MAXYEAR})
    range_starts, range_ends = (
        [year for year in valid_years if year + step not in valid_years]
        for step in (-1, 1)
    )
    predicates = [
        col(date_col).between(date(first, 1, 1), date(last, 12, 31))
        for first, last in zip(range_starts, range_ends)
    ]
    return reduce(or_, predicates, lit(False))


def filter_to_years(df: DataFrame, date_col: str, years: Collection[int]) -> DataFrame:
    """Return the rows dated in one of ``years``. Raise ``ValueError`` listing any requested years that have no rows."""
    readings_df = df.filter(in_years(date_col, years))
    available_years = {
        year for (year,) in readings_df.select(F.year(date_col)).distinct().collect()
    }
    if missing_years := sorted(set(years) - available_years):
        raise ValueError(f"No series has data for the years {missing_years}.")
    return readings_df


def daily_year_profiles(
    yearly_df: DataFrame, keys: Sequence[str], padding: float = 0.05
) -> DataFrame:
    """Return each year's raw ``level`` and interpolated ``filled`` level for every ``day_of_year`` from 1 to 366.

    All years of a series share ``axis_min`` and ``axis_max``: the range of their levels, extended to include 0 and
    widened on both sides by the fraction ``padding``.
    """
    series_window = Window.partitionBy(*keys)
    low = least(lit(0.0), F.min(array_min("levels")).over(series_window))
    high = greatest(lit(0.0), F.max(array_max("levels")).over(series_window))
    axis_bounds = {
        "axis_min": low - padding * (high - low),
        "axis_max": high + padding * (high - low),
    }
    zipped_levels = arrays_zip(
        col("levels").alias("level"), interpolate_gaps("levels").alias("filled")
    )
    daily_df = yearly_df.withColumns(axis_bounds).select(
        *keys,
        "year",
        *axis_bounds,
        posexplode(zipped_levels).alias("days_before", "figures"),
    )
    return daily_df.select(
        *keys,
        "year",
        (col("days_before") + 1).alias("day_of_year"),
        "figures.*",
        *axis_bounds,
    )


def _gap(n_days: Column | int) -> Column:
    return array_repeat(lit(None).cast("double"), n_days)


def _days_in_year() -> Column:
    return dayofyear(make_date("year", lit(12), lit(31)))


def _fill_missing_years(yearly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add an all-null vector for each year a series skips. Exploding each row up to the next year avoids a join."""
    year = col("year")
    fill_end_year = coalesce(
        lead(year).over(Window.partitionBy(*keys).orderBy(year)) - 1, year
    )
    levels = when(col("_emitted") == year, col("levels")).otherwise(
        _gap(DAYS_IN_LEAP_YEAR)
    )
    return (
        yearly_df.withColumn("_until", fill_end_year)
        .withColumn("_emitted", explode(sequence(year, "_until")))
        .select(*keys, col("_emitted").alias("year"), levels.alias("levels"))
    )


def _maybe_interpolate(yearly_df: DataFrame, interpolate: bool) -> DataFrame:
    return (
        yearly_df.withColumn("levels", interpolate_gaps("levels"))
        if interpolate
        else yearly_df
    )


def _interpolate(vectors: pa.Array) -> pa.Array:
    matrix = as_matrix(vectors)
    day_indices = np.arange(matrix.shape[1])
    for levels, is_missing in zip(matrix, np.isnan(matrix)):
        if not is_missing.all():
            levels[is_missing] = np.interp(
                day_indices[is_missing], day_indices[~is_missing], levels[~is_missing]
            )
    flat_values = pa.array(matrix.ravel(), mask=np.isnan(matrix.ravel()))
    return pa.FixedSizeListArray.from_arrays(flat_values, len(day_indices)).cast(
        pa.list_(pa.float64())
    )


def _welford_stddev(sample: bool) -> Column:
    """Return the standard deviation of a year's non-null levels. Welford's algorithm gives exactly 0 if all are equal."""

    def update(acc: Column, level: Column) -> Column:
        n, delta = acc.n + 1, level - acc.mean
        sum_of_squares = acc.squares + delta * delta * acc.n / n
        return struct(
            n.alias("n"),
            (acc.mean + delta / n).alias("mean"),
            sum_of_squares.alias("squares"),
        )

    def finish(acc: Column) -> Column:
        divisor = acc.n - 1 if sample else acc.n
        return when(divisor > 0, sqrt(acc.squares / divisor))

    initial_state = struct(*[lit(0.0).alias(name) for name in ("n", "mean", "squares")])
    return aggregate(array_compact("levels"), initial_state, update, finish)
