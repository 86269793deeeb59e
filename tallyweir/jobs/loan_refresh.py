"""Monthly job that upserts newly released yearly lists into the published loans dataset."""

import logging
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweir.plans.loans import dataset, ingest
from tallyweir.plans.loans.dataset import COLUMNS
from tallyweir.runtime import materialize, run_concurrently
from tallyweir.sources.csv_files import COMMA_CSV, CsvFormat, write_csv
from tallyweir.sources.recording import DEFAULT_CONNECTIONS, Transport
from tallyweir.sources.tables import parquet_copy, write_parquet
from tallyweir.sources.versions import (
    DatasetInfo,
    PublishedCsv,
    RefreshResult,
    VersionStore,
    build_manifest,
)
from tallyweir.sources.yearly_lists import YearlyLists

log = logging.getLogger(__name__)

LOAN_INFO = DatasetInfo(
    title="Most borrowed library items per year",
    id="library-loans",
    licence="ODbL-1.0",
    keywords=("libraries", "books", "films", "music"),
    place="France",
    frequency="yearly",
)
QUOTED_CSV = CsvFormat(quote_all=True, keep_empty=False)

# Takes the start year of each media type and returns raw records, including at least all from those years onwards.
FeedSource = Callable[[Mapping[str, int]], DataFrame]


def landed_feed(feed: DataFrame) -> FeedSource:
    """Return a source that serves records that have already landed."""
    return lambda start_years: feed


def live_feed(
    catalogue: DataFrame,
    transport: Transport,
    last_year: int,
    allow_partial: bool = False,
    connections: int = DEFAULT_CONNECTIONS,
) -> FeedSource:
    """Return a source that probes each ``dataset_id`` and ``media_type`` in the catalogue and downloads only new lists."""

    def download_new_lists(start_years: Mapping[str, int]) -> DataFrame:
        years = range(min(start_years.values()), last_year + 1)
        portal = YearlyLists(
            catalogue.select("dataset_id", "media_type"),
            ingest.PORTAL_PROTOCOL,
            transport,
            years,
            connections,
        )
        download = portal.fetch_new(
            "media_type", start_years, ingest.PROBE_FIELD
        ).download
        download.check(allow_partial)
        return ingest.download_to_feed(download)

    return download_new_lists


def refresh_loans(
    spark: SparkSession,
    source: FeedSource,
    dataset_dir: str,
    initial_csv: str | None = None,
    initial_format: CsvFormat = COMMA_CSV,
    info: DatasetInfo = LOAN_INFO,
    separator: str = ",",
    parsed: DataFrame | None = None,
) -> RefreshResult:
    """Fetch and clean the years after the latest stored ones, upsert them, and publish the next version.

    If ``dataset_dir`` has no version yet, the existing dataset is ``initial_csv``, or empty if there is no such file.
    Nothing is written if no new records remain after cleaning. The new version's CSV uses ``separator``, which its
    manifest records along with the ``fetched_years`` of each media type. Pass the existing rows as ``parsed`` to avoid
    reading the CSV again.
    """
    versions = VersionStore(spark, dataset_dir)
    dialect = replace(QUOTED_CSV, separator=separator)
    existing_format = QUOTED_CSV if versions.latest() else initial_format
    previous = PublishedCsv(
        spark, "loan_history", dataset_dir, initial_csv, existing_format
    )
    history = previous.read() if parsed is None else parsed
    with parquet_copy(history) if parsed is None else nullcontext(history) as existing:
        planned_years, new_rows = _fetch_missing_years(source, existing)
        if new_rows.isEmpty():
            log.info("There is nothing to add.")
            return RefreshResult(history.select(*COLUMNS), published=None)
        merged = dataset.latest_per_item(
            existing.unionByName(new_rows, allowMissingColumns=True)
        ).select(*COLUMNS)
        version = versions.next()
        version_dir = versions.folder(version)
        written = write_parquet(merged, f"{version_dir}/parquet")
    _, manifest = run_concurrently(
        spark,
        lambda: write_csv(written, f"{version_dir}/csv", dialect),
        lambda: build_manifest(written, info, "year", dialect),
    )
    versions.commit(version, manifest | {"fetched_years": planned_years})
    log.info("Published %s.", version_dir)
    return RefreshResult(written, published=version_dir)


def _fetch_missing_years(
    source: FeedSource, existing: DataFrame
) -> tuple[dict[str, list[int]], DataFrame]:
    latest_years = materialize(ingest.get_latest_years(existing))
    feed = source(ingest.get_first_missing_years(latest_years))
    planned_years = {
        row.media_type: row.missing_years
        for row in ingest.plan_years(latest_years, feed).collect()
    }
    log.info("Planned years: %s", planned_years)
    year_col = ingest.listed_year()
    predicates = [
        (col("media_type") == media_type) & year_col.isin(years)
        for media_type, years in planned_years.items()
    ]
    return planned_years, materialize(
        dataset.clean_records(feed.filter(reduce(or_, predicates)))
    )
