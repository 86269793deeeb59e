"""Job that forecasts each location's next daily maximum and evaluates the forecasts on a held-out test period."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallyweir.operators.forecasting import fit_forecast, build_forecast_features
from tallyweir.operators.reshaping import with_overall_group
from tallyweir.operators.timeseries import daily_max
from tallyweir.plans.gauges.dataset import DAY, LEVEL, LOCATION, read_history
from tallyweir.runtime import materialize, new_scratch_path
from tallyweir.sources.tables import write_parquet

log = logging.getLogger(__name__)

TEST_START_DATE = date(2025, 1, 1)


def forecast_levels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_day: date = TEST_START_DATE,
) -> DataFrame:
    """Train on the daily maxima before ``first_test_day`` and forecast each test day whose previous day has a maximum.

    Writes and returns ``forecasts``. Also writes their mean absolute ``errors`` per location and overall, compared with
    a persistence baseline (the previous day's value). To avoid leakage, each forecast uses only data from earlier days.
    """
    output_dir = output_dir or new_scratch_path(spark, "forecast")
    maxima = daily_max(
        read_history(spark, data_dir, LOCATION, LEVEL), [LOCATION], DAY, LEVEL
    )
    features = materialize(build_forecast_features(maxima, [LOCATION], DAY, LEVEL))
    forecast = fit_forecast(features.filter(col(DAY) < first_test_day))
    level_cols = [
        col("actual").alias("actual_mm"),
        col("previous").alias("previous_mm"),
        forecast.alias("forecast_mm"),
    ]
    test_predictions = features.filter(col(DAY) >= first_test_day).select(
        LOCATION, DAY, *level_cols
    )
    forecasts = write_parquet(test_predictions, f"{output_dir}/forecasts")
    for overall_errors in (
        write_parquet(forecast_errors(forecasts), f"{output_dir}/errors")
        .filter("scope = 'all'")
        .collect()
    ):
        log.info("Forecasts: %s", overall_errors.asDict())
    return forecasts


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the mean absolute error of the forecasts and of the persistence baseline, per location and overall."""
    mae_cols = [
        avg(F.abs(col(f"{method}_mm") - col("actual_mm"))).alias(f"{method}_error_mm")
        for method in ("forecast", "previous")
    ]
    grouped = with_overall_group(forecasts, LOCATION, "location").groupBy(
        "scope", LOCATION
    )
    return grouped.agg(count("*").alias("n_days"), *mae_cols)
