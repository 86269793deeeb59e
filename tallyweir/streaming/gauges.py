"""Streaming jobs that maintain the readings, daily maxima and flood episode tables from landed gauge records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyweir.operators.duplicates import deduplicate_by_key
from tallyweir.operators.joins import filter_new_rows
from tallyweir.operators.timeseries import merge_intervals
from tallyweir.plans.gauges import dataset
from tallyweir.plans.gauges.dataset import DAY, LEVEL, LOCATION, READING_KEY
from tallyweir.plans.gauges.floods import find_flood_episodes
from tallyweir.runtime import materialize
from tallyweir.sources.tables import SCHEMAS, read_parquet
from tallyweir.streaming.landing import Landing
from tallyweir.streaming.targets import INITIAL_BATCH, MergedTable

_MONTH_PARTITION_EXPRS = [f"trunc({DAY}, 'month')"]


def readings_table(spark: SparkSession, target_dir: str) -> MergedTable:
    """Return the readings table, partitioned by month. Appended rows carry their source record's ``feed_seq``."""
    schema = f"{SCHEMAS['gauge_history']}, flood_alert boolean, feed_seq bigint"
    return MergedTable(spark, target_dir, schema, _MONTH_PARTITION_EXPRS)


def append_readings(
    stations_df: DataFrame,
    landing: Landing,
    target_dir: str,
    initial_path: str | None = None,
) -> DataFrame:
    """Append new, deduplicated readings to :func:`readings_table` and return the table in its published format.

    A new table is seeded from the Parquet files at ``initial_path``. Each batch is compared only with the partitions
    for its own months, however old they are. Replaying a batch is a no-op.
    """
    table = readings_table(stations_df.sparkSession, target_dir)
    if initial_path:
        table.merge(
            INITIAL_BATCH,
            read_parquet(stations_df.sparkSession, initial_path, "gauge_history"),
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_df = materialize(
            deduplicate_by_key(
                dataset.parse_valid_records(batch_df, stations_df),
                READING_KEY,
                "feed_seq",
            )
        )
        table.merge(
            batch_id,
            dataset.standardize(
                filter_new_rows(readings_df, table.read(near=readings_df), READING_KEY)
            ),
        )

    landing.drain(stations_df.sparkSession, "gauge_feed", target_dir, append_batch)
    return dataset.standardize(table.read())


def daily_maxima_table(spark: SparkSession, target_dir: str) -> MergedTable:
    """Return the table of daily ``max_level_mm``, ``flood_alert`` and ``n_records`` per location, partitioned by month."""
    schema = f"{LOCATION} string, {DAY} date, n_records bigint, max_level_mm double, flood_alert boolean"
    return MergedTable(
        spark,
        target_dir,
        schema,
        _MONTH_PARTITION_EXPRS,
        [LOCATION, DAY],
        _merge_daily_maxima,
    )


def _merge_daily_maxima(days: DataFrame) -> DataFrame:
    return (
        days.groupBy(LOCATION, DAY)
        .agg(
            F.sum("n_records").alias("n_records"),
            F.max("max_level_mm").alias("max_level_mm"),
        )
        .withColumn("flood_alert", dataset.is_flood("max_level_mm"))
    )


def track_daily_maxima(
    spark: SparkSession, landing: Landing, target_dir: str
) -> DataFrame:
    """Update and return :func:`daily_maxima_table`. The result is independent of record arrival order."""
    table = daily_maxima_table(spark, target_dir)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = _parse_keyed_readings(batch_df).select(
            LOCATION, DAY, lit(1).alias("n_records"), col(LEVEL).alias("max_level_mm")
        )
        table.merge(batch_id, _merge_daily_maxima(daily_df))

    landing.drain(spark, "gauge_feed", target_dir, merge_batch)
    return table.read()


def episodes_table(spark: SparkSession, target_dir: str) -> MergedTable:
    """Return the table of flood episodes and their ``peak`` levels, partitioned by location."""
    schema = (
        f"{LOCATION} string, start_date date, end_date date, n_days int, peak double"
    )
    keys = [LOCATION]
    return MergedTable(
        spark,
        target_dir,
        schema,
        keys,
        keys,
        lambda intervals_df: merge_intervals(intervals_df, keys),
    )


def track_episodes(spark: SparkSession, landing: Landing, target_dir: str) -> DataFrame:
    """Update and return :func:`episodes_table`. A late-arriving reading can extend an episode or merge two."""
    table = episodes_table(spark, target_dir)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, find_flood_episodes(_parse_keyed_readings(batch_df)))

    landing.drain(spark, "gauge_feed", target_dir, merge_batch)
    return table.read()


def _parse_keyed_readings(batch_df: DataFrame) -> DataFrame:
    return dataset.parse_daily_maxima(batch_df).dropna(subset=[LOCATION, DAY])
