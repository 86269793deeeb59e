"""Maintain the gauge dataset as a year-partitioned table that accepts late-arriving readings without a full rewrite."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tallyweir.operators.duplicates import deduplicate_by_key
from tallyweir.plans.gauges import dataset
from tallyweir.plans.gauges.dataset import (
    DAY,
    EARLIEST_DAY,
    LEVEL,
    READING_KEY,
    STATION,
)
from tallyweir.runtime import new_scratch_path
from tallyweir.sources.tables import read_table
from tallyweir.sources.yearly_tables import GROUP, MERGE, YEAR, YearlyTable


def gauge_store(spark: SparkSession, table_dir: str) -> YearlyTable:
    """Return the table of readings, partitioned by year and organized by station within each year."""
    return YearlyTable(spark, table_dir, series=STATION, day=DAY)


def read_stored_history(
    spark: SparkSession, table_dir: str, years: Collection[int] | None = None
) -> DataFrame:
    """Read the stored readings, optionally filtered to ``years``, in the gauge history schema that reports expect."""
    return gauge_store(spark, table_dir).read(years).drop(YEAR, GROUP, MERGE)


def update_yearly_store(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Merge the feed in ``data_dir`` into the year-partitioned table and return a summary of each year.

    A new table is initialized from the history in ``data_dir``, including duplicates and nulls. Each missing reading is
    inserted once, however late it arrives, and a revised level counts as a new reading. The merge is idempotent.
    """
    store = gauge_store(spark, table_dir or new_scratch_path(spark, "yearly-store"))
    if not store.exists():
        store.create(read_table(spark, data_dir, "gauge_history"))
    feed_df = read_table(spark, data_dir, "gauge_feed")
    stations_df = read_table(spark, data_dir, "gauge_stations")
    valid_df = dataset.parse_valid_records(feed_df, stations_df).filter(
        col(DAY) >= EARLIEST_DAY
    )
    merge_no = store.merge(
        dataset.standardize(deduplicate_by_key(valid_df, READING_KEY, "feed_seq")),
        READING_KEY,
    )
    return summarise_merge_by_year(store.read(), merge_no)


def summarise_merge_by_year(readings_df: DataFrame, merge_no: int) -> DataFrame:
    """Return per-year counts of pre-merge, inserted and total rows, stations and alerts, plus the maximum level."""
    return readings_df.groupBy(YEAR).agg(
        count_if(col(MERGE) < merge_no).alias("rows_before"),
        count_if(col(MERGE) == merge_no).alias("rows_added"),
        count("*").alias("n_rows"),
        count_distinct(STATION).alias("stations"),
        F.max(LEVEL).alias("max_mm"),
        count_if(dataset.is_flood()).alias("alert_rows"),
    )
