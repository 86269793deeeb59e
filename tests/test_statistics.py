"""Check statistical tests, model fits and chart data that SQL cannot express against brute-force NumPy results."""

import math
from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tallyweir.functions.distributions import chi_square_tail, student_t_two_sided
from tallyweir.operators import histograms, outliers, statistics, summaries
from tallyweir.plans.gauges import distribution
from tallyweir.plans.lexicon import statistics as lexicon_statistics
from tallyweir.plans.lexicon.dataset import LENGTH_BINS, read_entries
from tallyweir.plans.lexicon.distribution import frequency_density
from tallyweir.sources.tables import read_table
from tests.comparison import rows


def levels_by_location(spark, data_dir) -> dict:
    """Return the sorted water levels for each location, and for the whole table under the key ``None``."""
    history_pdf = (
        read_table(spark, data_dir, "gauge_history")
        .toArrow()
        .to_pandas()
        .dropna(subset="water_level_mm")
    )
    groups = {None: history_pdf, **dict(list(history_pdf.groupby("location_code")))}
    return {
        key: np.sort(group.water_level_mm.to_numpy()) for key, group in groups.items()
    }


def read_entries_as_pandas(spark, data_dir) -> pd.DataFrame:
    return read_entries(spark, data_dir).toArrow().to_pandas()


def assert_close_to_true_density(curve: list[tuple], values: np.ndarray) -> None:
    _, x, bandwidths, density = np.array(sorted(curve)).T
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    assert bandwidths == pytest.approx(bandwidth)
    assert x == pytest.approx(
        np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    )
    exact_kde = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    assert density.min() >= 0
    assert np.abs(density - exact_kde).max() < 0.003 * exact_kde.max()


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_density_curves(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    curves = defaultdict(list)
    for _, location, *point in distribution.density_curve(spark, data_dir).collect():
        curves[location].append(point)
    groups = {
        key: values
        for key, values in levels_by_location(spark, data_dir).items()
        if values[0] < values[-1]
    }
    assert curves.keys() == groups.keys()
    for key, values in groups.items():
        assert_close_to_true_density(curves[key], values)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_frequency_density_by_gender(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    frequencies = defaultdict(list)
    curves = defaultdict(list)
    for gender, frequency in (
        read_entries(spark, data_dir)
        .select("gender", "frequency_index")
        .dropna()
        .collect()
    ):
        frequencies[gender].append(frequency)
    for gender, *point in frequency_density(spark, data_dir).collect():
        curves[gender].append(point)
    assert curves and curves.keys() == {
        gender for gender, values in frequencies.items() if len(set(values)) > 1
    }
    for gender, curve in curves.items():
        assert_close_to_true_density(curve, np.sort(frequencies[gender]))


@pytest.mark.parametrize("spike", [30.0, 300.0, 1e6])
def test_density_stays_accurate_when_outliers_coarsen_the_grid(spark, spike):
    values = np.append(np.random.default_rng(0).normal(size=5000), [spike, -spike / 3])
    curve_df = histograms.density_curve(
        spark.createDataFrame(
            [(1, value) for value in values.tolist()], "key int, value double"
        ),
        "value",
        ["key"],
    )
    assert_close_to_true_density(rows(curve_df.drop("key")), values)


def test_approximate_quantiles_are_within_rank_error_bound(spark, medium_dir):
    groups = levels_by_location(spark, medium_dir)
    quantiles = distribution.approximate_quantiles(spark, medium_dir).collect()
    assert len(quantiles) == 7 * len(groups)
    for _, location, percent, n, level in quantiles:
        ranks = np.flatnonzero(groups[location] == level) + 1
        assert n == len(groups[location])
        assert np.abs(ranks - n * percent / 100).min() <= 0.001 * n + 1


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_qq_points(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    levels = levels_by_location(spark, data_dir)[None]
    n = len(levels)
    probabilities = [
        1 - 0.5 ** (1 / n),
        *((np.arange(2, n) - 0.3175) / (n + 0.365)),
        0.5 ** (1 / n),
    ]
    normal_quantiles = [NormalDist().inv_cdf(p) for p in probabilities]
    coefficients = np.tile(np.polyfit(normal_quantiles, levels, 1), (n, 1))
    expected = np.column_stack(
        [np.arange(1, n + 1), levels, normal_quantiles, coefficients]
    )
    np.testing.assert_allclose(
        rows(distribution.qq_points(spark, data_dir)), expected, rtol=1e-9, atol=1e-12
    )


def test_single_qq_point_has_no_fitted_line(spark):
    assert rows(histograms.qq_points(spark.range(5, 6), "id")) == [
        (1, 5, 0.0, None, None)
    ]


def test_skewness_and_kurtosis_are_bias_corrected_and_null_for_constants(spark):
    df = spark.createDataFrame(
        [("a", value) for value in (1.0, 2.0, 4.0, 10.0)] + [("flat", 0.1)] * 7,
        "key string, value double",
    )
    shape_df = summaries.distribution_shape(df, "value", ["key"]).select(
        "key", "q1", "mode", "skewness", "excess_kurtosis"
    )
    assert rows(shape_df) == [
        ("a", 1.75, 1.0, pytest.approx(1.469335), pytest.approx(2.030769)),
        ("flat", 0.1, 0.1, None, None),
    ]


def test_equal_counts_produce_one_bin_and_no_outliers(spark):
    df = spark.createDataFrame([(7,), (7,), (7,), (0,)], "n int")
    assert rows(histograms.log_histogram(df, "n", 50)) == [(0, 7.0, 7.0, 3)]
    assert rows(df.select(outliers.log_zscore(df, "n")).distinct()) == [(None,)]


def test_outlier_score_applies_weights_and_ignores_constant_features(spark):
    df = spark.createDataFrame([(None, 0.1), (2, 0.1), (4, 0.1)], "a int, b double")
    assert rows(df.select("a", outliers.outlier_score(df, ["a", "b"], {"a": 4.0}))) == [
        (None, 2.0),
        (2, 0.0),
        (4, 2.0),
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_gender_by_length_chi_square(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    entries_pdf = read_entries_as_pandas(spark, data_dir)
    bin_indices = np.searchsorted(
        entries_pdf.word_len.quantile([0.25, 0.5, 0.75]),
        entries_pdf.word_len,
        side="right",
    )
    observed = pd.crosstab(np.array(LENGTH_BINS)[bin_indices], entries_pdf.gender)
    expected = (
        observed * 0
        + np.outer(observed.sum(axis=1), observed.sum()) / observed.to_numpy().sum()
    )
    statistic = ((observed - expected) ** 2 / expected).to_numpy().sum()
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)

    cells = lexicon_statistics.gender_length_test(spark, data_dir).collect()
    assert len(cells) == observed.size
    for length_bin, gender, *actual_stats in cells:
        count = observed.loc[length_bin, gender]
        expected_stats = [
            count,
            count / observed.loc[length_bin].sum(),
            expected.loc[length_bin, gender],
            statistic,
            dof,
        ]
        assert actual_stats == pytest.approx(
            [*expected_stats, chi_square_tail(statistic, dof)]
        )


def test_chi_square_applies_continuity_correction_to_2x2_table(spark):
    observations = (
        [("a", "x")] * 12 + [("a", "y")] * 5 + [("b", "x")] * 7 + [("b", "y")] * 16
    )
    result = statistics.chi_square_test(
        spark.createDataFrame(observations, "row string, column string"),
        "row",
        "column",
    ).first()
    assert (result.dof, result.chi2) == (
        1,
        pytest.approx(40 * (abs(12 * 16 - 5 * 7) - 20) ** 2 / (17 * 23 * 19 * 21)),
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    entries_pdf = read_entries_as_pandas(spark, data_dir).dropna(
        subset="frequency_index"
    )
    x = entries_pdf.frequency_index
    y = np.log1p(entries_pdf.num_senses)
    (slope, intercept), covariance = np.polyfit(x, y, 1, cov=True)
    std_error = math.sqrt(covariance[0, 0])
    r = np.corrcoef(x, y)[0, 1]
    expected = [
        len(x),
        slope,
        intercept,
        std_error,
        slope / std_error,
        student_t_two_sided(slope / std_error, len(x) - 2),
        r,
        r * r,
    ]
    assert list(
        lexicon_statistics.polysemy_regression(spark, data_dir).first()
    ) == pytest.approx(expected, rel=1e-8, abs=0)


def test_degenerate_regressions(spark):
    def fit(points):
        return statistics.fit_ols(
            spark.createDataFrame(points, "x double, y double"), "x", "y"
        ).first()

    perfect_fit = fit([(x, 0.3 * x + 0.7) for x in (0.1, 0.2, 0.7, 1.9)])
    assert (perfect_fit.slope, perfect_fit.t_value, perfect_fit.p_value) == (
        pytest.approx(0.3),
        None,
        0.0,
    )
    assert tuple(fit([(0.1, 1.0), (0.1, 2.0), (0.1, 3.0), (None, 4.0)])) == (
        3,
        *[None] * 7,
    )
    assert tuple(fit([(0.0, 1.0), (1.0, 2.0)])) == (2, *[None] * 7)


def test_ransac_ignores_injected_outliers(spark):
    points = [
        (key, float(key), 2.0 * key + 1 if key % 5 else 5000.0) for key in range(200)
    ]
    df = spark.createDataFrame(points, "key int, x double, y double")
    fitted_df = statistics.fit_ransac(df, "key", "x", "y")
    assert all(row.is_inlier == bool(row.key % 5) for row in fitted_df.collect())
    assert tuple(fitted_df.select("slope", "intercept").first()) == pytest.approx(
        (2, 1)
    )
    trial_cols = ["trial_slope", "trial_intercept"]
    assert (
        statistics.fit_ransac(df.repartition(7), "key", "x", "y")
        .select(trial_cols)
        .first()
        == fitted_df.select(trial_cols).first()
    )


def test_ransac_fits_with_one_differing_x_and_returns_null_for_constant_x(spark):
    df = spark.createDataFrame(
        [(key, float(key == 777), 3.0) for key in range(3000)],
        "key int, x double, y double",
    )
    assert (
        statistics.fit_ransac(df, "key", "x", "y", trials=5).first().trial_intercept
        == 3.0
    )
    assert (
        statistics.fit_ransac(df.where("x = 0"), "key", "x", "y").first().is_inlier
        is None
    )


def test_lexicon_robust_regression(spark, medium_dir):
    fit_pdf = lexicon_statistics.robust_line(spark, medium_dir).toArrow().to_pandas()
    deviations = (fit_pdf.y - fit_pdf.y.median()).abs()
    assert fit_pdf.threshold.to_numpy() == pytest.approx(deviations.median())
    assert fit_pdf.is_inlier.equals(
        (fit_pdf.y - fit_pdf.trial_slope * fit_pdf.x - fit_pdf.trial_intercept).abs()
        <= fit_pdf.threshold + 1e-9
    )
    assert (
        fit_pdf.is_inlier.sum() >= 0.95 * (deviations <= fit_pdf.threshold + 1e-9).sum()
    )
    inliers_pdf = fit_pdf[fit_pdf.is_inlier]
    assert [fit_pdf.slope[0], fit_pdf.intercept[0]] == pytest.approx(
        np.polyfit(inliers_pdf.x, inliers_pdf.y, 1), abs=1e-9
    )
