"""Loan ingestion reports: years to fetch, download results, and repair and cleaning outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallyweir.functions.parsing import parse_whole_number
from tallyweir.operators import profiling
from tallyweir.operators.cleaning import normalize_missing
from tallyweir.operators.incremental import (
    get_latest_partitions,
    find_missing_partitions,
)
from tallyweir.plans.loans import dataset
from tallyweir.plans.loans.dataset import FIELD_NAMES, FIRST_YEAR, MEDIA_TYPES
from tallyweir.sources.paging import Download, OffsetProtocol, read_offset_pages
from tallyweir.sources.tables import read_table

PORTAL_PROTOCOL = OffsetProtocol(
    keys=["dataset_id", "list_year"],
    record_schema=", ".join(f"{field} string" for field in FIELD_NAMES),
)
# The only field requested when checking whether a list exists.
PROBE_FIELD = "annee"


def listed_year() -> Column:
    """Return the year under which the portal lists a record, i.e. its ``annee`` before any repair."""
    return parse_whole_number("annee")


def get_latest_years(history: DataFrame) -> DataFrame:
    """Return the latest stored year for each media type."""
    return get_latest_partitions(history, "media_type", "year", MEDIA_TYPES)


def get_first_missing_years(latest_years: DataFrame) -> dict[str, int]:
    """Map each media type in :func:`get_latest_years` to its next year, or to ``FIRST_YEAR`` if none is stored."""
    return {
        media_type: FIRST_YEAR if year is None else year + 1
        for media_type, year in latest_years.collect()
    }


def plan_years(latest_years: DataFrame, feed: DataFrame) -> DataFrame:
    """Extend the output of :func:`get_latest_years` with the consecutive newer years available in the feed."""
    available_years = feed.select("media_type", listed_year().alias("year"))
    return find_missing_partitions(
        latest_years, available_years, "media_type", "year", FIRST_YEAR
    )


def update_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored year per media type and the consecutive newer years available from the source."""
    latest_years = get_latest_years(read_table(spark, data_dir, "loan_history"))
    return plan_years(latest_years, read_table(spark, data_dir, "loan_feed"))


def offset_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw record from the archived downloads, with the ``outcome`` of its list's download."""
    download = read_offset_pages(
        read_table(spark, data_dir, "loan_pages"), PORTAL_PROTOCOL
    )
    download.check(allow_partial=True)
    return download.records.select(
        "page_id",
        "record_no",
        "dataset_id",
        "media_type",
        "list_year",
        "record.*",
        "outcome",
    )


def incomplete_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lists whose archived download failed or hit the portal's pagination limit, with the next offset."""
    download = read_offset_pages(
        read_table(spark, data_dir, "loan_pages"), PORTAL_PROTOCOL
    )
    return download.unfinished.select(
        *PORTAL_PROTOCOL.keys, "outcome", col("resume_at").alias("next_offset")
    )


def download_to_feed(download: Download) -> DataFrame:
    """Convert downloaded records to the feed schema, assigning ``feed_seq`` in page order."""
    feed_seq = col("page_id") * PORTAL_PROTOCOL.page_size + col("record_no")
    return download.records.select(feed_seq.alias("feed_seq"), "media_type", "record.*")


def repair_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed record with a repair ``status``, realigned if a stray dash shifted its fields right."""
    return dataset.realign_records(read_table(spark, data_dir, "loan_feed")).select(
        "feed_seq", *FIELD_NAMES, "status"
    )


def count_cleaning_outcomes(feed: DataFrame) -> DataFrame:
    """Count raw, repaired, unrepairable, dropped and kept records per media type."""
    flagged = dataset.realign_records(feed).withColumn("kept", dataset.is_complete())
    return flagged.groupBy("media_type").agg(
        count("*").alias("raw_rows"),
        count_if(col("status") == "repaired").alias("repaired_rows"),
        count_if(col("status") == "unrepairable").alias("unrepairable_rows"),
        count_if(~col("kept")).alias("dropped_rows"),
        count_if("kept").alias("kept_rows"),
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed's repair and cleaning outcomes per media type."""
    return count_cleaning_outcomes(read_table(spark, data_dir, "loan_feed"))


def hidden_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing values per stored column, treating blanks, dashes and zero loan counts as missing."""
    history = read_table(spark, data_dir, "loan_history").select(*dataset.COLUMNS)
    normalized = normalize_missing(
        history,
        placeholders=("", dataset.UNKNOWN),
        trim=True,
        zero_is_missing=["nb_loans"],
    )
    return profiling.missing_summary(normalized).select(
        "column_name", "null_count", "null_pct"
    )


def missingness_map(spark: SparkSession, data_dir: str, bands: int = 100) -> DataFrame:
    """Report each column's missing values by position in the stored file, to identify incomplete source batches."""
    return profiling.missingness_map(
        read_table(spark, data_dir, "loan_history"), "row_id", bands
    )
