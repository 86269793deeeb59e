"""Jobs that convert raw feeds to typed tables and report the rows and values lost in the process."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweir.functions.strings import map_lookup
from tallyweir.operators.profiling import missing_summary
from tallyweir.operators.reshaping import union_sources
from tallyweir.operators.type_inference import apply_types, infer_types
from tallyweir.plans.loans import dataset, ingest
from tallyweir.runtime import new_scratch_path, spread
from tallyweir.sources.csv_files import write_csv
from tallyweir.sources.tables import read_table, write_parquet

FEEDS = ("gauge_feed", "loan_feed")


def clean_loan_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw loan records and return them as one typed table.

    Writes the cleaned ``rows``, the ``unrepairable`` records, and a ``tally`` with raw, dropped and kept row counts per
    media type.
    """
    output_dir = output_dir or new_scratch_path(spark, "clean-loans")
    feed = read_table(spark, data_dir, "loan_feed")
    write_csv(
        dataset.realign_records(feed).filter(col("status") == "unrepairable"),
        f"{output_dir}/unrepairable",
    )
    write_csv(ingest.count_cleaning_outcomes(feed), f"{output_dir}/tally")
    return write_parquet(
        dataset.clean_records(spread(feed, "feed_seq")), f"{output_dir}/rows"
    )


def convert_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """Cast string columns that contain dates or numbers to their inferred types, and write each feed.

    Returns one row per string column, with its ``inferred_type`` and the number of values the cast set to null (``lost``).
    """
    output_dir = output_dir or new_scratch_path(spark, "converted-feeds")

    def convert_feed(table_name: str) -> DataFrame:
        raw = read_table(spark, data_dir, table_name)
        inferred_types = infer_types(raw, order="feed_seq")
        converted = write_parquet(
            apply_types(raw, inferred_types), f"{output_dir}/{table_name}"
        )
        counts_before = missing_summary(raw.select(*inferred_types)).select(
            "column_name", "non_null"
        )
        counts_after = missing_summary(converted.select(*inferred_types)).select(
            "column_name", col("non_null").alias("kept")
        )
        return counts_before.join(counts_after, "column_name").select(
            "column_name",
            map_lookup("column_name", inferred_types).alias("inferred_type"),
            "non_null",
            (col("non_null") - col("kept")).alias("lost"),
        )

    return union_sources(
        {table_name: convert_feed(table_name) for table_name in feeds}, "table_name"
    )
