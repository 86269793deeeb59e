"""Streaming job that upserts landed loan records into the stored dataset."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators.cleaning import normalize_missing
from tallyweir.plans.loans import dataset
from tallyweir.sources.tables import SCHEMAS
from tallyweir.streaming.landing import Landing
from tallyweir.streaming.targets import INITIAL_BATCH, MergedTable


def loans_table(spark: SparkSession, target_dir: str) -> MergedTable:
    """Return the loans table, with one row per listed item, partitioned by year and media type."""
    schema = f"{SCHEMAS['loan_history']}, feed_seq bigint"
    return MergedTable(
        spark,
        target_dir,
        schema,
        ["year", "media_type"],
        dataset.ITEM_KEY,
        dataset.latest_per_item,
    )


def upsert_loans(
    spark: SparkSession,
    landing: Landing,
    target_dir: str,
    initial_df: DataFrame | None = None,
) -> DataFrame:
    """Repair, clean and upsert the landed records, and return the table. A new table is seeded from ``initial_df``.

    Each row keeps its ``feed_seq``, so the latest record for an item is retained even if records arrive out of order.
    """
    table = loans_table(spark, target_dir)
    if initial_df is not None:
        table.merge(INITIAL_BATCH, initial_df)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stored keys use null for empty fields, so incoming keys must be normalized the same way to match.
        table.merge(batch_id, normalize_missing(dataset.clean_records(batch_df)))

    landing.drain(spark, "loan_feed", target_dir, upsert_batch)
    return table.read().select(*dataset.COLUMNS, "feed_seq")
