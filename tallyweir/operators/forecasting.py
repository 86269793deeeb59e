"""One-day-ahead forecasts for daily time series, using a single regression model shared by all series.

The forecast is the previous day's value plus a weighted sum of how far lagged values and rolling medians deviate from
it. Positive and negative deviations have separate weights because rivers rise and fall differently, and the medians
help the forecast recover after a spike. The model has no per-series parameters, so it also works for series without
training history. Weights minimise the absolute error, using iteratively reweighted least squares over all examples.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    datediff,
    get,
    greatest,
    least,
    lit,
    reverse,
    shiftright,
    sort_array,
    zeroifnull,
)

from tallyweir.operators.vectors import as_matrix, sum_over_batches
from tallyweir.runtime import materialize

# Lags and rolling median window sizes used as features, in days.
_LAGS = (2, 3)
_MEDIAN_WINDOWS = (3, 7, 30)
# Floor on residuals, as a fraction of the mean absolute change, which keeps the sample weights finite.
_MIN_ERROR = 0.01
_WEIGHT_DIGITS = 6


def build_forecast_features(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return ``actual``, ``previous`` and the feature array ``inputs`` for each day whose previous day has a value.

    ``daily_df`` must have one row per series and day, so each window partition is bounded by the number of days.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    recent = collect_list(value_col).over(window.rowsBetween(-max(_MEDIAN_WINDOWS), -1))
    is_consecutive = datediff(date_col, F.lag(date_col).over(window)) == 1
    history_df = daily_df.select(
        *keys,
        date_col,
        col(value_col).alias("actual"),
        recent.alias("recent"),
        is_consecutive.alias("follows"),
    )
    history_df = (
        history_df.filter("follows")
        .withColumn("recent", reverse("recent"))
        .withColumn("previous", col("recent")[0])
    )

    def rolling_median(size: int) -> Column:
        return sort_array(F.slice("recent", 1, size))[
            shiftright(least(F.size("recent"), lit(size)) - 1, 1)
        ]

    baselines = [
        *(get("recent", lag - 1) for lag in _LAGS),
        *map(rolling_median, _MEDIAN_WINDOWS),
    ]
    deltas = {
        f"gap_{index}": zeroifnull(baseline - col("previous"))
        for index, baseline in enumerate(baselines)
    }
    features = array(
        *[
            clip(delta_col, lit(0.0))
            for delta_col in deltas
            for clip in (greatest, least)
        ]
    )
    return history_df.withColumns(deltas).select(
        *keys, date_col, "actual", "previous", features.alias("inputs")
    )


def fit_forecast(train_df: DataFrame, n_iterations: int = 6) -> Column:
    """Fit the model on rows from :func:`build_forecast_features` and return an expression that predicts ``actual``.

    Each iteration aggregates one small matrix over all training rows. With no training rows, the forecast falls back
    to the previous value.
    """
    changes_df = materialize(
        train_df.select("inputs", (col("actual") - col("previous")).alias("change"))
    )
    mean_abs_change = changes_df.agg(avg(F.abs("change"))).first()[0]
    if not mean_abs_change:
        return col("previous")
    min_residual, weights = float(f"{_MIN_ERROR * mean_abs_change:.3g}"), np.zeros(
        2 * (len(_LAGS) + len(_MEDIAN_WINDOWS))
    )

    def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        features = as_matrix(batch["inputs"])
        target = batch["change"].to_numpy()
        return (
            features.T / np.maximum(np.abs(target - features @ weights), min_residual)
        ) @ np.column_stack([features, target])

    for _ in range(n_iterations):
        equations = sum_over_batches(changes_df, build_normal_equations)
        weights = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-9)[
            0
        ].round(_WEIGHT_DIGITS)
    return sum(
        (
            col("inputs")[index] * weight
            for index, weight in enumerate(weights.tolist())
        ),
        col("previous"),
    )
