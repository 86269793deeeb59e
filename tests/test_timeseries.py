"""Tests for gap detection, episodes and calendar coverage, using handcrafted time series."""

import random
from collections import Counter
from datetime import date, timedelta

from pyspark.sql.functions import lit

from tallyweir.operators import timeseries
from tests.comparison import rows


def january(day: int) -> date:
    return date(2025, 1, day)


def series(spark, *readings):
    return spark.createDataFrame(readings, "day date, value double")


def test_missing_year_is_also_reported_at_month_and_day_grain(spark):
    df = series(spark, (date(2019, 12, 31), None), (date(2021, 1, 1), 1.0), (None, 1.0))
    gaps = rows(timeseries.missing_periods(df, [], "day"))
    assert Counter(grain for grain, _ in gaps) == {"year": 1, "month": 12, "day": 366}
    assert {("year", "2020"), ("month", "2020-02"), ("day", "2020-02-29")} <= set(gaps)


def test_episodes_ignore_duplicates_and_split_at_gaps(spark):
    df = series(spark, *[(january(day), float(day)) for day in (1, 2, 2, 3, 5)])
    assert rows(timeseries.episodes(df, [], "day", "value")) == [
        (january(1), january(3), 3, 3.0),
        (january(5), january(5), 1, 5.0),
    ]
    stats = timeseries.alert_stats(df, [], "day", "value", lit(True)).first()
    assert (stats.n_alerts, stats["median"], stats.longest_days) == (5, 2.0, 3)


def test_merges_nested_overlapping_and_adjacent_intervals(spark):
    intervals = [
        (1, 10, 1.0),
        (2, 3, 9.0),
        (5, 6, 2.0),
        (11, 12, 3.0),
        (14, 14, 4.0),
        (14, 14, 5.0),
    ]
    df = spark.createDataFrame(
        [(january(start), january(end), peak) for start, end, peak in intervals],
        "start_date date, end_date date, peak double",
    )
    assert rows(timeseries.merge_intervals(df, [])) == [
        (january(1), january(12), 12, 9.0),
        (january(14), january(14), 1, 5.0),
    ]


def test_row_in_overlapping_intervals_is_returned_once(spark):
    intervals = [
        (january(2), january(4)),
        (january(4), january(5)),
        (january(9), january(8)),
        (None, january(9)),
    ]
    intervals_df = spark.createDataFrame(intervals, "start_date date, end_date date")
    df = series(
        spark, (None, 0.0), *[(january(day), 0.0) for day in (1, 2, 4, 5, 6, 9)]
    )
    assert [
        day.day
        for day, _ in rows(timeseries.filter_in_intervals(df, intervals_df, [], "day"))
    ] == [2, 4, 5]


def test_gaps_and_coverage_match_brute_force(spark):
    rng = random.Random(0)
    start_date = date(1969, 11, 1)
    calendar = [start_date + timedelta(offset) for offset in range(1200)]
    days_by_key = {
        size: set(rng.sample(calendar, size)) for size in (1, 2, 40, 600, 1190, 1200)
    }
    readings = [
        (key, day) for key, days in days_by_key.items() for day in [*days, *days, None]
    ]
    df = spark.createDataFrame([*readings, (0, None)], "key int, day date")

    expected_gaps = set()
    for key, days in days_by_key.items():
        for grain, prefix_len in {"year": 4, "month": 7, "day": 10}.items():
            periods_in_range = {
                str(day)[:prefix_len]
                for day in calendar
                if min(days) <= day <= max(days)
            }
            expected_gaps |= {
                (key, grain, period)
                for period in periods_in_range - {str(day)[:prefix_len] for day in days}
            }
    assert rows(timeseries.missing_periods(df, ["key"], "day")) == sorted(expected_gaps)
    expected_coverage = [
        (key, min(days), max(days), 2 * len(days), len(days))
        for key, days in days_by_key.items()
    ]
    assert rows(timeseries.coverage_range(df, ["key"], "day")) == [
        (0, None, None, 0, 0),
        *expected_coverage,
    ]
