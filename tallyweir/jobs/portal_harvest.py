"""Download the loan lists released on the portal since the last stored year, then clean and publish them."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct

from tallyweir.jobs.loan_refresh import LOAN_INFO
from tallyweir.operators.joins import join_skew_aware
from tallyweir.plans.loans import dataset, ingest
from tallyweir.plans.loans.dataset import COLUMNS
from tallyweir.plans.loans.ingest import PORTAL_PROTOCOL
from tallyweir.runtime import materialize, new_scratch_path
from tallyweir.sources.csv_files import CsvFormat, format_quoted_record, write_csv
from tallyweir.sources.replay import build_replay_transport
from tallyweir.sources.tables import read_table
from tallyweir.sources.versions import RefreshResult, VersionStore, build_manifest
from tallyweir.sources.yearly_lists import YearlyLists

log = logging.getLogger(__name__)

HARVEST_CSV = CsvFormat(quote_text=True, keep_empty=False)
HARVEST_INFO = replace(
    LOAN_INFO,
    title="Newly released lists of most borrowed library items",
    id="library-loans-new",
)


def harvest_portal(
    portal: YearlyLists, first_years: Mapping[str, int], output_dir: str
) -> RefreshResult:
    """Fetch and clean each media type's lists from its first year up to the first gap, and publish a new version.

    The version contains ``csv``, with text quoted and numbers unquoted, and ``incomplete_lists``, with the offset to
    resume from. Its manifest records the planned years and request counts. Records from incomplete lists are kept, and
    each returned row includes the download ``outcome`` of its list. Nothing is written if no records survive cleaning.
    """
    fetched = portal.fetch_new("media_type", first_years, ingest.PROBE_FIELD)
    stats = {
        "planned_years": fetched.years,
        "probes": fetched.n_probes,
        "page_requests": fetched.n_page_requests,
    }
    log.info("Asked the portal: %s", stats)
    fetched.download.check(allow_partial=True)
    lineage_cols = ["page_id", "record_no", "outcome"]
    cleaned_df = materialize(
        dataset.clean_records(
            fetched.download.records.select(*lineage_cols, "media_type", "record.*"),
            lineage_cols,
        )
    )
    if cleaned_df.isEmpty():
        log.info("There is nothing new.")
        return RefreshResult(cleaned_df, published=None)

    version_store = VersionStore(cleaned_df.sparkSession, output_dir)
    records_df = cleaned_df.select(*COLUMNS)
    version = version_store.next()
    version_dir = version_store.folder(version)
    write_csv(records_df, f"{version_dir}/csv", HARVEST_CSV)
    write_csv(
        fetched.download.unfinished.withColumnRenamed("resume_at", "next_offset"),
        f"{version_dir}/incomplete_lists",
    )
    version_store.commit(
        version, build_manifest(records_df, HARVEST_INFO, "year", HARVEST_CSV) | stats
    )
    log.info("Published %s.", version_dir)
    return RefreshResult(cleaned_df, published=version_dir)


def portal_from_pages(pages_df: DataFrame) -> YearlyLists:
    """Build a portal client that replays recorded pages. Each list takes the media type of its first page."""
    first_pages_df = pages_df.filter(col("page_offset") == 0)
    media_type = min_by(
        "media_type", struct(PORTAL_PROTOCOL.answer().isNull(), "page_id")
    ).alias("media_type")
    lists_df = materialize(
        first_pages_df.groupBy(*PORTAL_PROTOCOL.keys).agg(media_type)
    )
    relabelled_df = join_skew_aware(
        pages_df.drop("media_type"), lists_df, PORTAL_PROTOCOL.keys
    )
    transport = build_replay_transport(
        relabelled_df,
        PORTAL_PROTOCOL,
        [*PORTAL_PROTOCOL.keys, "media_type", "page_offset"],
    )
    return YearlyLists(
        lists_df.select("dataset_id", "media_type"), PORTAL_PROTOCOL, transport
    )


def harvest_recorded_portal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Harvest the years after the loan history in ``data_dir`` by replaying its recorded portal pages.

    Returns the cleaned records, each with its source page and the published ``csv_record``.
    """
    first_years = ingest.get_first_missing_years(
        ingest.get_latest_years(read_table(spark, data_dir, "loan_history"))
    )
    portal = portal_from_pages(read_table(spark, data_dir, "loan_pages"))
    harvested_df = harvest_portal(
        portal, first_years, output_dir or new_scratch_path(spark, "harvest")
    ).rows
    csv_record = format_quoted_record(harvested_df.select(*COLUMNS).schema).alias(
        "csv_record"
    )
    return harvested_df.select("page_id", "record_no", *COLUMNS, "outcome", csv_record)
