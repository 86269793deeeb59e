"""Stream readings directly from the gauge API, tracking a separate cursor for each station."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallyweir.functions.parsing import parse_day
from tallyweir.operators.duplicates import deduplicate_by_key
from tallyweir.operators.joins import join_skew_aware, filter_new_rows
from tallyweir.plans.gauges import dataset, ingest
from tallyweir.plans.gauges.dataset import (
    DAY,
    EARLIEST_DAY,
    LOCATION,
    READING_KEY,
    REPORT_DATE,
    STATION,
)
from tallyweir.runtime import materialize, new_scratch_path
from tallyweir.sources.cursor_stream import (
    CursorService,
    read_cursors,
    stream_cursor_pages,
)
from tallyweir.sources.paging import explode_page_records
from tallyweir.sources.replay import build_replay_transport
from tallyweir.sources.tables import SCHEMAS, read_table
from tallyweir.streaming.targets import MergedTable

log = logging.getLogger(__name__)


def service_table(spark: SparkSession, target_dir: str) -> MergedTable:
    """Return the table of readings ingested from the API, each with its source ``page_id`` where available."""
    schema = f"{SCHEMAS['gauge_history']}, flood_alert boolean, page_id bigint"
    return MergedTable(spark, target_dir, schema, [STATION, f"year({DAY})"])


def failed_stations(spark: SparkSession, target_dir: str) -> DataFrame:
    """Return each station whose last request failed and its ``resume_cursor``, even if it has no rows yet."""
    failed_df = read_cursors(spark, f"{target_dir}/journal").filter(
        col("outcome") == "failed"
    )
    return failed_df.select(STATION, col("cursor_date").alias("resume_cursor"))


def follow_service(
    stations_df: DataFrame, service: CursorService, target_dir: str, run_date: date
) -> DataFrame:
    """Append all new readings with a valid date from the API to :func:`service_table`, then stop and return the table.

    Deduplication keeps the first reading in a station's page order. A failed page stops only that station, and the next
    run resumes from that page. After any number of interruptions, the final table matches that of an uninterrupted run.
    """
    spark = stations_df.sparkSession
    table = service_table(stations_df.sparkSession, target_dir)

    def append_batch(pages_df: DataFrame, batch_id: int) -> None:
        readings_df = materialize(
            deduplicate_by_key(
                _extract_dated_readings(pages_df), READING_KEY, "position"
            ).drop("position")
        )
        table.merge(
            batch_id,
            dataset.standardize(
                filter_new_rows(readings_df, table.read(near=readings_df), READING_KEY)
            ),
        )

    stream_df = stream_cursor_pages(
        stations_df, service, f"{target_dir}/journal", EARLIEST_DAY, run_date
    )
    query = (
        stream_df.writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", f"{target_dir}/_progress")
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if n_failed := (failed_df := failed_stations(spark, target_dir)).count():
        path = new_scratch_path(spark, "failed-stations")
        failed_df.write.json(path)
        log.warning(
            "%d stations failed. %s lists them, with the cursors that the next run resumes at.",
            n_failed,
            path,
        )
    return dataset.standardize(table.read())


def follow_recorded_service(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Stream the recorded gauge pages in a data directory into a readings table.

    Return the readings with their labels and page ID, plus the resume cursor for stations that failed.
    """
    pages_df = read_table(spark, data_dir, "gauge_pages")
    target_dir = target_dir or new_scratch_path(spark, "service")
    service = CursorService(
        ingest.SERVICE_PROTOCOL,
        build_replay_transport(
            pages_df, ingest.SERVICE_PROTOCOL, [STATION, "cursor_date"]
        ),
    )
    readings_df = follow_service(
        pages_df.select(STATION), service, target_dir, run_date
    )
    label_cols = ["validation_status", "production_method", "quality_assessment"]
    output_df = readings_df.select(
        *READING_KEY, "flood_alert", LOCATION, *label_cols, "page_id"
    )
    return join_skew_aware(
        output_df, failed_stations(spark, target_dir), [STATION], "left"
    )


def _extract_dated_readings(pages_df: DataFrame) -> DataFrame:
    """Parse the records that have a valid date, overriding each record's station code with the requested station."""
    records_df = explode_page_records(pages_df, ingest.SERVICE_PROTOCOL).filter(
        parse_day("record.date_obs_elab", allow_time=False).isNotNull()
    )
    position = struct("cursor_date", "record_no").alias("position")
    feed_cols = ingest.typed_feed_columns(
        col("record").withField("code_station", col(STATION))
    )
    return dataset.parse_feed(records_df.select(*feed_cols, "page_id", position))
