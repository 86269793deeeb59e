"""Tests for year vectors, gap interpolation and year comparisons, using hand-built series and a pandas reference."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyweir.operators import years
from tests.comparison import rows


def series(spark, *readings):
    return spark.createDataFrame(readings, "day date, value double")


def vectors(spark, *readings):
    return years.build_year_vectors(series(spark, *readings), [], "day", "value")


def test_interpolates_gaps_and_fills_edges_with_nearest_value(spark):
    arrays = [
        (1, [None, 2.0, None, None, 8.0, None]),
        (2, [None] * 6),
        (3, [0.0, -1.0, 2.0, 3.0, 4.0, 5.0]),
    ]
    df = spark.createDataFrame(arrays, "id int, levels array<double>").coalesce(1)
    assert rows(df.select("id", years.interpolate_gaps("levels"))) == [
        (1, [2, 2, 4, 6, 8, 8]),
        *arrays[1:],
    ]


@pytest.mark.parametrize(
    "known",
    [
        [(2, 2.0), (5, 8.0)],
        list(enumerate([None, 2.0, None, None, 8.0, None], start=1)),
    ],
)
def test_missing_rows_and_null_values_are_both_treated_as_gaps(spark, known):
    grid = years.build_daily_grid(
        vectors(spark, *[(date(2025, 1, day), value) for day, value in known]), []
    )
    result = rows(
        grid.where("day_of_year <= 6").select("day_of_year", "level", "interpolated")
    )
    assert result == [
        (1, None, 2),
        (2, 2, 2),
        (3, None, 4),
        (4, None, 6),
        (5, 8, 8),
        (6, None, 8),
    ]


def test_interpolation_does_not_cross_year_boundaries(spark):
    grid = years.build_daily_grid(
        vectors(spark, (date(2019, 6, 1), 1.0), (date(2021, 6, 1), 5.0)), []
    )
    assert rows(grid.groupBy("year", "interpolated").count()) == [
        (2019, 1.0, 365),
        (2020, None, 366),
        (2021, 5.0, 365),
    ]


def test_daily_grid_matches_pandas_across_leap_and_century_years(spark):
    rng = np.random.default_rng(0)
    days = [
        date(1899, 1, 1) + timedelta(int(offset))
        for offset in rng.integers(0, 6 * 365, 3000)
    ]
    readings = pd.Series(
        rng.normal(size=len(days) + 1), index=[*days, date(1904, 12, 31)]
    )
    daily_max = (
        readings.groupby(level=0)
        .max()
        .reindex(pd.date_range("1899-01-01", "1904-12-31").date)
    )
    expected = daily_max.groupby(lambda day: day.year).transform(
        lambda year: year.interpolate(limit_direction="both")
    )

    grid = (
        years.build_daily_grid(vectors(spark, *readings.items()), [])
        .orderBy("day")
        .toArrow()
        .to_pandas()
    )
    assert grid.day.tolist() == daily_max.index.tolist()
    np.testing.assert_array_equal(grid.level, daily_max)
    np.testing.assert_allclose(grid.interpolated, expected)


@pytest.mark.parametrize(
    ("interpolate", "first_day", "median"), [(True, 1, 7.0), (False, 2, 4.0)]
)
def test_most_stable_years_ranks_constant_year_first_and_skips_all_null_year(
    spark, interpolate, first_day, median
):
    constant_readings = [(date(2020, 1, day), 0.1) for day in range(1, 30)]
    year_vectors = vectors(
        spark,
        *constant_readings,
        (date(2018, 1, 1), None),
        (date(2019, 1, 2), 1.0),
        (date(2019, 1, 4), 7.0)
    )
    assert rows(years.most_stable_years(year_vectors, [], interpolate=interpolate)) == [
        (1, 2020, 0.0, 0.1, 1, 0.1, 1, 0.1),
        (2, 2019, 3.0, 1.0, first_day, 7.0, 4, median),
    ]


def test_record_low_is_detected_despite_higher_reading_on_same_day(spark):
    readings = [
        (date(2001, 5, 1), 9.0),
        (date(2002, 5, 1), 9.0),
        (date(2002, 5, 1), 1.0),
        (date(2003, 5, 1), 1.0),
    ]
    result = years.with_record_years(vectors(spark, *readings), [])
    assert rows(result.select("low_year", "high_year", "min", "max").distinct()) == [
        (2002, 2001, 1.0, 9.0)
    ]


def test_compare_calendar_years_raises_for_missing_year(spark):
    with pytest.raises(ValueError, match="1910"):
        years.compare_calendar_years(
            series(spark, (date(2025, 1, 1), 1.0)),
            [],
            "day",
            "value",
            {"a": 2025, "b": 1910},
        )
