"""Weekly job that incrementally loads new days into the published gauge dataset."""

import logging
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import replace
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, greatest, lit, struct

from tallyweir.operators.duplicates import deduplicate_by_key
from tallyweir.operators.incremental import with_update_range
from tallyweir.operators.joins import join_skew_aware, join_summaries, filter_new_rows
from tallyweir.operators.ranking import sort_rows
from tallyweir.operators.reshaping import create_local_df
from tallyweir.plans.gauges import dataset, ingest
from tallyweir.plans.gauges.dataset import (
    DAY,
    EARLIEST_DAY,
    READING_KEY,
    REPORT_DATE,
    STATION,
)
from tallyweir.runtime import materialize, new_scratch_path, run_concurrently
from tallyweir.sources.csv_files import COMMA_CSV, CsvFormat, write_csv
from tallyweir.sources.paging import read_cursor_pages
from tallyweir.sources.recording import (
    DEFAULT_CONNECTIONS,
    Transport,
    record_cursor_pages,
)
from tallyweir.sources.tables import parquet_copy, read_table
from tallyweir.sources.versions import (
    DatasetInfo,
    PublishedCsv,
    RefreshResult,
    VersionStore,
    build_manifest,
)

log = logging.getLogger(__name__)

GAUGE_INFO = DatasetInfo(
    title="Daily maximum river levels",
    id="river-gauge-levels",
    licence="CC0-1.0",
    keywords=("hydrology", "floods", "time series"),
    place="France",
    frequency="weekly",
)

# Takes stations with a ``start_date`` and returns raw records, including at least all of theirs from that date onwards.
FeedSource = Callable[[DataFrame], DataFrame]


def landed_feed_source(feed: DataFrame) -> FeedSource:
    """Return a source that serves records that have already landed."""
    return lambda pending_stations: feed


def live_feed_source(
    transport: Transport,
    run_date: date,
    allow_partial: bool = False,
    connections: int = DEFAULT_CONNECTIONS,
) -> FeedSource:
    """Return a source that downloads in ``connections`` tasks and, by default, fails if any station's download fails."""
    protocol = replace(ingest.SERVICE_PROTOCOL, keys=[STATION, "start_date"])

    def download_stations(pending_stations: DataFrame) -> DataFrame:
        pages = record_cursor_pages(
            pending_stations, protocol, transport, run_date, connections=connections
        )
        download = read_cursor_pages(pages, protocol, col("start_date"), run_date)
        download.check(allow_partial)
        return ingest.download_to_feed(download)

    return download_stations


def refresh_gauges(
    source: FeedSource,
    stations: DataFrame,
    dataset_dir: str,
    run_date: date,
    initial_csv: str | None = None,
    lookback_days: int = 0,
    per_station: bool = False,
    info: DatasetInfo = GAUGE_INFO,
    dialect: CsvFormat = COMMA_CSV,
    parsed: DataFrame | None = None,
) -> RefreshResult:
    """Fetch records after the watermark (the last stored day), append the new ones, and publish the next version.

    If ``dataset_dir`` has no version yet, the existing dataset is ``initial_csv``, or empty if there is no such file.
    Nothing is written if an existing dataset is up to date or the source has no new records for it.

    ``lookback_days`` refetches that many stored days and appends each late-arriving or revised reading once. With
    ``per_station``, each station has its own watermark, so stalled or new stations are backfilled.

    ``dialect`` applies to both the initial file and the new version. The existing CSV is parsed at most once. Parsing is
    skipped if the manifest is enough to determine that nothing is new, or if the caller passes its rows as ``parsed``.
    """
    spark = stations.sparkSession
    versions = VersionStore(spark, dataset_dir)
    previous = PublishedCsv(spark, "gauge_history", dataset_dir, initial_csv, dialect)
    history = dataset.standardize(previous.read() if parsed is None else parsed)
    with ExitStack() as stack:
        get_existing = cache(
            lambda: (
                stack.enter_context(parquet_copy(history))
                if parsed is None
                else history
            )
        )
        last_day = versions.latest_manifest().get("coverage", {}).get("last", "unknown")
        if per_station or last_day == "unknown":
            watermarks = (
                get_existing()
                .groupBy([STATION] if per_station else [])
                .agg(F.max(DAY).alias("last_date"))
            )
        else:
            watermarks = create_local_df(
                spark, [(date.fromisoformat(last_day),)], "last_date date"
            )

        pending_stations = materialize(
            _stations_to_fetch(stations, watermarks, run_date, lookback_days)
        )
        records = join_skew_aware(
            dataset.parse_daily_maxima(source(pending_stations)),
            pending_stations,
            [STATION],
        )
        new_rows = dataset.standardize(
            records.filter(col(DAY) >= col("start_date"))
        ).select(*history.columns)
        if lookback_days:
            # Only needed with a lookback: otherwise all fetched days follow the watermark, so no key can already exist.
            dedup_order = struct(
                "data_production_date", *new_rows.drop("data_production_date").columns
            )
            new_rows = filter_new_rows(
                materialize(deduplicate_by_key(new_rows, READING_KEY, dedup_order)),
                get_existing(),
                READING_KEY,
            )
        new_rows = materialize(new_rows)
        n_new_rows = new_rows.count()
        log.info("%d readings are new.", n_new_rows)
        if previous.location() and not n_new_rows:
            return RefreshResult(history, published=None)
        return _publish_version(get_existing().union(new_rows), versions, info, dialect)


def first_load(
    spark: SparkSession, data_dir: str, dataset_dir: str | None = None
) -> DataFrame:
    """Publish the feed in ``data_dir`` as the first version of the gauge dataset, and return the published rows."""
    feed = read_table(spark, data_dir, "gauge_feed")
    stations = read_table(spark, data_dir, "gauge_stations")
    return refresh_gauges(
        landed_feed_source(feed),
        stations,
        dataset_dir or new_scratch_path(spark, "gauges"),
        REPORT_DATE,
    ).rows


def _stations_to_fetch(
    stations: DataFrame, watermarks: DataFrame, run_date: date, lookback_days: int
) -> DataFrame:
    """Return the stations to download and their ``start_date``, given per-station or global ``last_date`` watermarks."""
    watermarks = join_summaries(
        stations.select(STATION), watermarks, watermarks.drop("last_date").columns
    )
    plan = with_update_range(
        watermarks.withColumn("run_date", lit(run_date)),
        "last_date",
        "run_date",
        EARLIEST_DAY,
    )
    start_date = greatest(date_sub("start_date", lookback_days), lit(EARLIEST_DAY))
    return plan.filter("needs_update").select(STATION, start_date.alias("start_date"))


def _publish_version(
    rows: DataFrame, versions: VersionStore, info: DatasetInfo, dialect: CsvFormat
) -> RefreshResult:
    """Write a new version's sorted ``csv`` and ``validation`` report, then commit it by writing the manifest."""
    version = versions.next()
    version_dir = versions.folder(version)

    def write_rows() -> DataFrame:
        return write_csv(
            sort_rows(rows, [DAY, STATION], rows.count()), f"{version_dir}/csv", dialect
        )

    def write_validation() -> Row:
        report, summary = ingest.validate_readings(rows)
        write_csv(report, f"{version_dir}/validation")
        return summary

    written, summary = run_concurrently(rows.sparkSession, write_rows, write_validation)
    versions.commit(
        version,
        build_manifest(
            rows, info, DAY, dialect, (summary.rows, summary.first, summary.last)
        ),
    )
    log.info("Published %s.", version_dir)
    return RefreshResult(written, published=version_dir)
