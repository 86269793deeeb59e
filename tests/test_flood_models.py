"""Tests for flood return levels and water level forecasts."""

import itertools
import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyweir.jobs.level_forecast import forecast_levels
from tallyweir.operators.extremes import gev_quantiles
from tallyweir.plans.gauges import floods
from tallyweir.sources.tables import DataFolder, read_table
from tests.comparison import assert_same_rows, rows, run_sql
from tests.made_up_tables import gauge_row

PROBABILITIES = np.array([0.9, 0.99])


@pytest.mark.parametrize("shape", [-0.3, -1e-10, 1e-5, 0.2, 3.0])
def test_gev_quantiles_are_recovered_from_integrated_l_moments(shape):
    def quantile(log_prob: np.ndarray) -> np.ndarray:
        return 500 - 80 * np.expm1(shape * np.log(-log_prob)) / shape

    grid = np.linspace(-80, 5, 100_000)
    log_p = -np.exp(grid)
    p = np.exp(log_p)
    weights = (1, 2 * p - 1, 6 * p * (p - 1) + 1)
    l1, l2, l3 = (
        np.trapezoid(quantile(log_p) * weight * -log_p * p, grid) for weight in weights
    )
    (actual,) = gev_quantiles(
        np.array([l1]), np.array([l2]), np.array([l3 / l2]), PROBABILITIES
    )
    assert actual == pytest.approx(quantile(np.log(PROBABILITIES)), rel=1e-7)


def make_year_rows(
    location: str, year: int, peak: float, n_days: int = 300
) -> list[dict]:
    levels = [peak, *[peak - 50] * (n_days - 1)]
    days = (date(year, 1, 1) + timedelta(days=offset) for offset in itertools.count())
    return [
        gauge_row(day, level, location_code=location)
        for day, level in zip(days, levels)
    ]


def test_return_levels_exclude_incomplete_years_and_are_shift_equivariant(
    spark, data_dir_with
):
    peaks = [-20.0, 0.0, 310.0, 310.0, 900.0]
    series = {
        "low": peaks,
        "high": [peak + 1e9 for peak in peaks],
        "flat": [5.0, 5.0, 7.0],
    }
    yearly_rows = [
        make_year_rows(name, 2000 + n, peak)
        for name, maxima in series.items()
        for n, peak in enumerate(maxima)
    ]
    yearly_rows += [
        make_year_rows(name, 1990, 9999.0, n_days=299) * 2 for name in ("low", "sparse")
    ]
    actual = rows(
        floods.return_levels(spark, data_dir_with(gauge_history=sum(yearly_rows, [])))
    )

    l2 = np.mean([b - a for a, b in itertools.combinations(peaks, 2)]) / 2
    l3 = np.mean([c - 2 * b + a for a, b, c in itertools.combinations(peaks, 3)]) / 3
    (expected,) = gev_quantiles(
        np.array([300.0]), np.array([l2]), np.array([l3 / l2]), PROBABILITIES
    )
    assert [row[:3] for row in actual] == [
        ("flat", 3, 7.0),
        ("high", 5, 1e9 + 900),
        ("low", 5, 900.0),
    ]
    assert actual[0][3:] == (None, None)
    assert np.subtract(actual[1][3:], 1e9) == pytest.approx(expected) and actual[2][
        3:
    ] == pytest.approx(expected)


def test_forecasts_beat_persistence_baseline_without_data_leakage(
    spark, medium_dir, tmp_path
):
    forecasts_df = forecast_levels(spark, medium_dir, str(tmp_path))
    metrics = spark.read.parquet(f"{tmp_path}/errors").filter("scope = 'all'").first()
    assert (
        metrics.n_days > 1000
        and metrics.forecast_error_mm < 0.9 * metrics.previous_error_mm
    )
    consecutive_days_sql = """
        WITH days AS (SELECT location_code, record_date, max(water_level_mm) AS mm FROM gauge_history GROUP BY ALL)
        SELECT a.location_code, a.record_date, a.mm AS actual_mm, b.mm AS previous_mm
        FROM days a JOIN days b ON a.location_code = b.location_code AND a.record_date = b.record_date + 1
        WHERE a.record_date >= DATE '2025-01-01' AND a.mm + b.mm IS NOT NULL"""
    assert_same_rows(
        forecasts_df.drop("forecast_mm").toArrow(),
        run_sql(consecutive_days_sql, medium_dir),
    )

    cutoff_date = date(2025, 6, 1)
    level = col("water_level_mm")
    history_df = read_table(spark, medium_dir, "gauge_history").repartition(5)
    perturbed_df = history_df.withColumn(
        "water_level_mm",
        when(col("record_date") >= cutoff_date, -level).otherwise(level),
    )
    rerun_df = forecast_levels(
        spark, DataFolder(medium_dir, {"gauge_history": perturbed_df})
    )
    before, after = (
        rows(df.filter(col("record_date") <= cutoff_date).drop("actual_mm"))
        for df in (forecasts_df, rerun_df)
    )
    assert before == after


@pytest.mark.parametrize("past", [[], [5.0, 5.0], [5.0, 9.0]])
def test_forecast_is_finite_with_minimal_training_data(spark, data_dir_with, past):
    train_rows = [
        gauge_row(date(2020, 1, day), level, location_code="other")
        for day, level in enumerate(past, 1)
    ]
    test_rows = [gauge_row(date(2025, 1, day), float(day)) for day in (1, 2, 4)]
    ((*key, actual, previous, forecast),) = rows(
        forecast_levels(spark, data_dir_with(gauge_history=train_rows + test_rows))
    )
    assert (key, actual, previous) == (
        ["L1", date(2025, 1, 2)],
        2,
        1,
    ) and math.isfinite(forecast)
