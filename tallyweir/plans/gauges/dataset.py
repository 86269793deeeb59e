"""Gauge dataset constants and the transformations from feed records to stored rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tallyweir.functions.bins import threshold_flag
from tallyweir.functions.parsing import plain_decimal
from tallyweir.operators import cleaning
from tallyweir.operators.joins import join_skew_aware
from tallyweir.sources.tables import read_table

LOCATION = "location_code"
STATION = "station_code"
DAY = "record_date"
LEVEL = "water_level_mm"
# Deduplication key. It includes the level, so a revised level counts as a separate reading.
READING_KEY = [STATION, DAY, LEVEL]

DAILY_MAXIMUM_METRIC = "HIXnJ"
FLOOD_LEVEL_MM = 6000
EARLIEST_DAY = date(1900, 1, 1)
# Default as-of date for reports. Its year is still incomplete.
REPORT_DATE = date(2026, 7, 1)

# Maps source API field names to dataset column names.
FIELD_NAMES = {
    "code_site": "location_code",
    "code_station": "station_code",
    "date_obs_elab": "record_date",
    "resultat_obs_elab": "water_level_mm",
    "date_prod": "data_production_date",
    "code_statut": "validation_status_code",
    "libelle_statut": "validation_status",
    "code_methode": "production_method_code",
    "libelle_methode": "production_method",
    "code_qualification": "quality_code",
    "libelle_qualification": "quality_assessment",
    "grandeur_hydro_elab": "metric_code",
}

# Maps the source API's French labels to English, per column.
LABEL_TRANSLATIONS = {
    "validation_status": {
        "Donnée validée": "validated",
        "Donnée brute": "raw",
        "Donnée pré-validée": "pre-validated",
    },
    "quality_assessment": {
        "Bonne": "good",
        "Non qualifiée": "unqualified",
        "Douteuse": "dubious",
    },
    "production_method": {
        "Calculée": "calculated",
        "Mesurée": "measured",
        "Expertisée": "expert-reviewed",
    },
}


def is_flood(level_col: str = LEVEL) -> Column:
    """Return true if the level exceeds the flood threshold. Null levels yield false."""
    return threshold_flag(level_col, FLOOD_LEVEL_MM)


def parse_feed(feed_df: DataFrame) -> DataFrame:
    """Rename the feed columns to English and parse the dates and levels."""
    records_df = cleaning.coerce_datetime(
        cleaning.rename_columns(feed_df, FIELD_NAMES), [DAY], keep_time=False
    )
    return cleaning.coerce_numeric(
        cleaning.coerce_datetime(records_df, ["data_production_date"]), [LEVEL]
    )


def parse_daily_maxima(feed_df: DataFrame) -> DataFrame:
    """Parse the feed with :func:`parse_feed` and filter it to daily maxima."""
    return parse_feed(feed_df).filter(col("metric_code") == DAILY_MAXIMUM_METRIC)


def parse_valid_records(feed_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return the :func:`parse_daily_maxima` records that have a configured station and a valid date."""
    dated_df = parse_daily_maxima(feed_df).filter(col(DAY).isNotNull())
    return join_skew_aware(
        dated_df, stations_df.select(STATION), [STATION], "left_semi"
    )


def standardize(df: DataFrame) -> DataFrame:
    """Convert parsed rows to the published schema: translate labels, add the flood flag and reorder columns."""
    flagged_df = cleaning.map_categories(df, LABEL_TRANSLATIONS).withColumn(
        "flood_alert", is_flood()
    )
    return cleaning.order_columns(flagged_df, [LOCATION, *READING_KEY, "flood_alert"])


def format_reading_key() -> Column:
    """Format the reading key as ``station_YYYY-MM-DD_level`` for logging. The result is null if any part is null."""
    return concat(
        STATION, lit("_"), col(DAY).cast("string"), lit("_"), plain_decimal(LEVEL)
    )


def read_history(spark: SparkSession, data_dir: str, *required_cols: str) -> DataFrame:
    """Read the gauge history, dropping rows with a null in any of ``required_cols``."""
    history_df = read_table(spark, data_dir, "gauge_history")
    return cleaning.split_on_nulls(history_df, required_cols)[0]


def filter_complete_years(df: DataFrame, report_date: date) -> DataFrame:
    """Exclude the year of ``report_date``, which is incomplete and would distort year-over-year comparisons."""
    return df.filter(
        ~col(DAY).between(date(report_date.year, 1, 1), date(report_date.year, 12, 31))
    )
