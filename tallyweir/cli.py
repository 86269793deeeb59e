"""Command-line interface with one subcommand per batch or streaming job, and one shared by all reports."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyweir import plans
from tallyweir.jobs import (
    annotation,
    circulation,
    corpus,
    cycles,
    feed_cleaning,
    flood_study,
    gauge_refresh,
    level_forecast,
    lexicon,
    loan_refresh,
    portal_harvest,
    reverse_dictionary,
    yearly_store,
)
from tallyweir.jobs.quarantine import quarantine_lexicon
from tallyweir.operators.reshaping import create_local_df
from tallyweir.plans.gauges.ingest import SERVICE_PROTOCOL
from tallyweir.plans.loans.ingest import (
    PORTAL_PROTOCOL,
    get_first_missing_years,
    get_latest_years,
)
from tallyweir.runtime import build_session
from tallyweir.sources.csv_files import COMMA_CSV, CsvFormat, write_csv
from tallyweir.sources.cursor_stream import CursorService
from tallyweir.sources.files import read_json
from tallyweir.sources.recording import DEFAULT_CONNECTIONS, HttpTransport
from tallyweir.sources.tables import DataFolder, read_parquet, read_table, write_parquet
from tallyweir.sources.versions import DatasetInfo, PublishedCsv
from tallyweir.sources.yearly_lists import YearlyLists
from tallyweir.streaming import gauges as gauge_streams
from tallyweir.streaming import loans as loan_streams
from tallyweir.streaming.landing import Landing
from tallyweir.streaming.service import follow_recorded_service, follow_service

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], object]

_GAUGE_URL_FIELDS = "{station_code}, {cursor_date} and {page_size}"
_LOAN_URL_FIELDS = "{dataset_id}, {list_year}, {page_offset}, {page_size} and {fields}"
# Jobs that take one input path and one output directory, each with the help text for its input.
_FILE_JOBS = {
    "flood-study": (flood_study.run_flood_study, "the published gauge CSV"),
    "yearly-store": (yearly_store.update_yearly_store, "a data folder"),
    "forecast-levels": (level_forecast.forecast_levels, "a data folder"),
    "circulation-report": (
        circulation.run_circulation_report,
        "the published CSV of loans",
    ),
    "clean-loan-feed": (feed_cleaning.clean_loan_feed, "a data folder"),
    "convert-feeds": (feed_cleaning.convert_feeds, "a data folder"),
    "ingest-corpus": (corpus.store_corpus, "the exported Latin-1 files"),
    "index-records": (corpus.index_records, "one large exported Latin-1 file"),
    "split-sentences": (corpus.split_corpora, "a data folder"),
    "process-corpus": (corpus.process_corpus, "a data folder"),
    "speaker-lexicons": (corpus.speaker_lexicons, "a data folder"),
    "quarantine-lexicon": (quarantine_lexicon, "a data folder"),
    "enrich-lexicon": (lexicon.enrich_lexicon, "the word list CSV"),
    "lexicon-features": (lexicon.export_features, "a data folder"),
    "reverse-index": (reverse_dictionary.publish_reverse_index, "a data folder"),
    "lemmatise": (annotation.lemmatise_definitions, "a data folder"),
    "tag-definitions": (annotation.tag_definitions, "a data folder"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 0 for success, 1 for failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyweir").setLevel(logging.INFO)
    if options.command == "list":
        for name, report in discover_reports().items():
            print(f"{name:40} {_help_summary(report)}")
        return 0
    try:
        options.run(build_session(options.master), options)
    except Exception:
        log.exception("%s failed.", options.command)
        return 1
    return 0


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the reports in :mod:`tallyweir.plans`, keyed by ``domain.name``. Each takes ``spark`` and ``data_dir``."""
    reports = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        *_, domain, module_name = module_info.name.split(".")
        if module_info.ispkg or module_name == "dataset":
            continue
        for name, func in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_report = list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                is_report
                and func.__module__ == module_info.name
                and not name.startswith("_")
            ):
                reports[f"{domain}.{name}"] = func
    return reports


def _help_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "").replace("%", "%%")


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report and either write the result or show its first rows."""
    report = discover_reports()[options.name]
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(report).parameters.items())[2:]
    }
    if unknown_params := sorted(dict(options.set).keys() - defaults.keys()):
        raise ValueError(
            f"{options.name} has no parameters {unknown_params}, only {list(defaults)}."
        )
    kwargs = _run_date_kwargs(report) | {
        name: _like(defaults[name], text) for name, text in options.set
    }
    versions = [PublishedCsv(spark, table, path) for table, path in options.published]
    if missing_paths := [
        version.path for version in versions if not version.location()
    ]:
        raise FileNotFoundError(f"Nothing is published at {missing_paths}.")
    table_overrides = {version.table: version.read() for version in versions}
    if options.yearly_store:
        table_overrides["gauge_history"] = yearly_store.read_stored_history(
            spark, options.yearly_store, options.years
        )
    elif options.years:
        raise ValueError("--years needs --yearly-store.")
    _write_or_show(
        report(spark, DataFolder(options.data_dir, table_overrides), **kwargs), options
    )


def _compact_store(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the year-partitioned readings table to one file per year and bucket."""
    store = yearly_store.gauge_store(spark, options.table)
    store.create(store.read(), options.buckets)


def _words_ending(spark: SparkSession, options: argparse.Namespace) -> None:
    """Look up words by suffix in a reverse index."""
    _write_or_show(
        reverse_dictionary.find_words_by_suffix(
            spark, options.index, options.ending
        ).orderBy("place"),
        options,
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        {"parquet": write_parquet, "csv": write_csv}[options.format](df, options.output)
    else:
        df.show(truncate=60)


def _today() -> date:
    return datetime.now(UTC).date()


def _run_date_kwargs(func: Callable) -> dict[str, object]:
    """Return keyword arguments that set the run date to today, if ``func`` accepts one."""
    date_kwargs = {
        "report_date": _today(),
        "run_date": _today(),
        "run_dates": (_today(),),
    }
    return {
        name: value
        for name, value in date_kwargs.items()
        if name in inspect.signature(func).parameters
    }


def _like(default: object, text: str) -> object:
    """Parse a setting into the type of its default. Lists are comma-separated, and year lists may include ranges."""
    if default == ():
        year_ranges = [
            [int(year) for year in item.split("-")] for item in text.split(",")
        ]
        return tuple(
            year for bounds in year_ranges for year in range(bounds[0], bounds[-1] + 1)
        )
    if isinstance(default, tuple):
        return tuple(_like(default[0], item) for item in text.split(","))
    if isinstance(default, date):
        return date.fromisoformat(text)
    return int(text) if default is None else type(default)(text)


def _default_csv_format(job: Callable) -> CsvFormat | None:
    parameter = inspect.signature(job).parameters.get("dialect")
    return parameter.default if parameter else None


def _csv_format_from_options(
    default: CsvFormat, options: argparse.Namespace
) -> CsvFormat:
    return replace(
        default, separator=options.separator, multi_line=not options.single_line
    )


def _run_file_job(
    job: Callable, spark: SparkSession, options: argparse.Namespace
) -> None:
    kwargs = _run_date_kwargs(job)
    if default_format := _default_csv_format(job):
        kwargs["dialect"] = _csv_format_from_options(default_format, options)
    job(spark, options.input, options.output, **kwargs)


def _load_dataset_info(
    spark: SparkSession, default: DatasetInfo, path: str | None
) -> DatasetInfo:
    return replace(default, **read_json(spark, path)) if path else default


def _refresh_gauges(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the latest readings to the gauge dataset and publish a new version."""
    if options.url:
        transport = HttpTransport(options.url)
        source = gauge_refresh.live_feed_source(
            transport, options.run_date, options.allow_partial, options.connections
        )
    else:
        source = gauge_refresh.landed_feed_source(
            read_parquet(spark, options.feed, "gauge_feed")
        )
    published = PublishedCsv(
        spark,
        "gauge_history",
        options.dataset,
        options.initial_csv,
        _csv_format_from_options(COMMA_CSV, options),
    )
    refresh = partial(
        gauge_refresh.refresh_gauges,
        source,
        read_parquet(spark, options.stations, "gauge_stations"),
        options.dataset,
        options.run_date,
        initial_csv=options.initial_csv,
        lookback_days=options.lookback_days,
        per_station=options.per_station,
        info=_load_dataset_info(spark, gauge_refresh.GAUGE_INFO, options.info),
        dialect=published.dialect,
    )
    if options.report:
        cycles.run_gauge_cycle(published, refresh, options.report)
    else:
        refresh()


def _refresh_loans(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the latest yearly lists to the loans dataset and publish a new version."""
    if options.url:
        catalogue = _build_catalogue(spark, options)
        transport = HttpTransport(options.url)
        last_year = options.run_date.year
        source = loan_refresh.live_feed(
            catalogue, transport, last_year, options.allow_partial, options.connections
        )
    else:
        source = loan_refresh.landed_feed(
            read_parquet(spark, options.feed, "loan_feed")
        )
    dialect = _csv_format_from_options(CsvFormat(keep_empty=False), options)
    published = PublishedCsv(
        spark, "loan_history", options.dataset, options.initial_csv, dialect
    )
    refresh = partial(
        loan_refresh.refresh_loans,
        spark,
        source,
        options.dataset,
        initial_csv=options.initial_csv,
        initial_format=dialect,
        info=_load_dataset_info(spark, loan_refresh.LOAN_INFO, options.info),
        separator=options.publish_separator,
    )
    if options.report:
        cycles.run_loan_cycle(published, refresh, options.report)
    else:
        refresh()


def _harvest_loans(spark: SparkSession, options: argparse.Namespace) -> None:
    """Probe the portal for years newer than those stored, then clean and publish their lists."""
    if not options.url:
        portal_harvest.harvest_recorded_portal(spark, options.data_dir, options.output)
        return
    first_missing_years = get_first_missing_years(
        get_latest_years(read_table(spark, options.data_dir, "loan_history"))
    )
    years = range(min(first_missing_years.values()), options.run_date.year + 1)
    portal = YearlyLists(
        _build_catalogue(spark, options),
        PORTAL_PROTOCOL,
        HttpTransport(options.url),
        years,
        options.connections,
    )
    portal_harvest.harvest_portal(portal, first_missing_years, options.output)


def _build_catalogue(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not options.list:
        raise ValueError("--url needs at least one --list.")
    return create_local_df(spark, options.list, "dataset_id string, media_type string")


def _follow_service(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream available readings from the gauge service into a table using per-station cursors, then stop."""
    if not options.url:
        follow_recorded_service(
            spark, options.data_dir, options.output, options.run_date
        )
        return
    service = CursorService(
        SERVICE_PROTOCOL, HttpTransport(options.url), connections=options.connections
    )
    follow_service(
        read_table(spark, options.data_dir, "gauge_stations"),
        service,
        options.output,
        options.run_date,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a table from the files in the landing zone, then stop."""
    landing_zone = Landing(options.landing, options.files_per_batch)
    if options.table == "gauge-readings":
        if not options.stations:
            raise ValueError("gauge-readings needs --stations.")
        stations_df = read_parquet(spark, options.stations, "gauge_stations")
        gauge_streams.append_readings(
            stations_df, landing_zone, options.target, options.initial
        )
    elif options.table == "gauge-daily-maxima":
        gauge_streams.track_daily_maxima(spark, landing_zone, options.target)
    elif options.table == "gauge-episodes":
        gauge_streams.track_episodes(spark, landing_zone, options.target)
    else:
        initial_df = (
            read_parquet(spark, options.initial, "loan_history")
            if options.initial
            else None
        )
        loan_streams.upsert_loans(spark, landing_zone, options.target, initial_df)


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyweir", description="Keep datasets current and analyse them on Spark."
    )
    parser.add_argument(
        "--master", help="where Spark runs; leave this to spark-submit on a cluster"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports.")

    def add_command(
        name: str, handler: Command, help_source: Callable | None = None
    ) -> argparse.ArgumentParser:
        summary = _help_summary(help_source or handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    def add_csv_options(subparser: argparse.ArgumentParser, default: CsvFormat) -> None:
        subparser.add_argument(
            "--separator", default=default.separator, help="that of the input CSV"
        )
        subparser.add_argument(
            "--single-line",
            action="store_true",
            help="no value spans lines, so files can be split",
        )

    def add_refresh_command(
        name: str, handler: Command, url_fields: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--feed", help="delivered records, as Parquet")
        source_group.add_argument(
            "--url", help=f"the service's address, with {url_fields} to fill in"
        )
        subparser.add_argument(
            "--dataset", required=True, help="the folder of published versions"
        )
        subparser.add_argument(
            "--initial-csv",
            help="the stored rows to start from if there is no version yet",
        )
        subparser.add_argument("--run-date", type=date.fromisoformat, default=_today())
        subparser.add_argument(
            "--info",
            help="a JSON file with the manifest's title, id, licence, keywords or place",
        )
        subparser.add_argument(
            "--allow-partial",
            action="store_true",
            help="go on although downloads stopped early",
        )
        subparser.add_argument(
            "--connections",
            type=int,
            default=DEFAULT_CONNECTIONS,
            help="downloads to run side by side",
        )
        subparser.add_argument(
            "--report", help="a new folder for an analysis of the published files"
        )
        add_csv_options(subparser, COMMA_CSV)
        return subparser

    def add_service_command(
        name: str, handler: Command, url_fields: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "data_dir",
            help="the folder of input tables, and without --url of the pages",
        )
        subparser.add_argument(
            "output", help="the folder that this and later runs write to"
        )
        subparser.add_argument(
            "--url", help=f"the service's address, with {url_fields} to fill in"
        )
        subparser.add_argument("--run-date", type=date.fromisoformat, default=_today())
        subparser.add_argument(
            "--connections",
            type=int,
            default=DEFAULT_CONNECTIONS,
            help="downloads to run side by side",
        )
        return subparser

    def add_output_options(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument("--output", help="a new folder for the result")
        subparser.add_argument(
            "--format", choices=["parquet", "csv"], default="parquet"
        )

    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "name",
        choices=discover_reports(),
        metavar="NAME",
        help="a name from the list command",
    )
    report_parser.add_argument("data_dir", help="the folder of input tables")
    add_output_options(report_parser)
    report_parser.add_argument(
        "--set", type=_pair, action="append", default=[], metavar="PARAMETER=VALUE"
    )
    report_parser.add_argument(
        "--published",
        type=_pair,
        action="append",
        default=[],
        metavar="TABLE=DATASET_OR_VERSION",
    )
    report_parser.add_argument(
        "--yearly-store",
        help="a table of readings by year, to take for the gauge history",
    )
    report_parser.add_argument(
        "--years",
        type=partial(_like, ()),
        help="the only years to read from it, like 1910,2016-2018",
    )

    compact_parser = add_command("compact-store", _compact_store)
    compact_parser.add_argument("table", help="the folder that yearly-store wrote")
    compact_parser.add_argument(
        "--buckets",
        type=int,
        help="how many there should be; by default that follows from its size",
    )

    gauges_parser = add_refresh_command(
        "refresh-gauges", _refresh_gauges, _GAUGE_URL_FIELDS
    )
    gauges_parser.add_argument(
        "--stations", required=True, help="the configured stations, as Parquet"
    )
    gauges_parser.add_argument(
        "--lookback-days", type=int, default=0, help="stored days to fetch again"
    )
    gauges_parser.add_argument(
        "--per-station",
        action="store_true",
        help="go on from each station's own last day",
    )

    loans_parser = add_refresh_command(
        "refresh-loans", _refresh_loans, _LOAN_URL_FIELDS
    )
    loans_parser.add_argument(
        "--list",
        type=_pair,
        action="append",
        default=[],
        metavar="DATASET_ID=MEDIA_TYPE",
    )
    loans_parser.add_argument(
        "--publish-separator", default=",", help="that of the new version's CSV"
    )

    harvest_parser = add_service_command(
        "harvest-loans", _harvest_loans, _LOAN_URL_FIELDS
    )
    harvest_parser.add_argument(
        "--list",
        type=_pair,
        action="append",
        default=[],
        metavar="DATASET_ID=MEDIA_TYPE",
    )
    add_service_command("follow-service", _follow_service, _GAUGE_URL_FIELDS)

    lookup_parser = add_command("words-ending", _words_ending)
    lookup_parser.add_argument("index", help="the folder that reverse-index wrote")
    lookup_parser.add_argument("ending")
    add_output_options(lookup_parser)

    for name, (job, input_help) in _FILE_JOBS.items():
        subparser = add_command(name, partial(_run_file_job, job), job)
        subparser.add_argument("input", help=input_help)
        subparser.add_argument(
            "output",
            help="a new folder for the results, or that of the table to bring up to date",
        )
        if dialect := _default_csv_format(job):
            add_csv_options(subparser, dialect)

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "table",
        choices=["gauge-readings", "gauge-daily-maxima", "gauge-episodes", "loans"],
    )
    stream_parser.add_argument(
        "landing", help="the folder into which Parquet files are delivered"
    )
    stream_parser.add_argument("target", help="the table's folder")
    stream_parser.add_argument(
        "--initial",
        help="the Parquet rows with which a new table of readings or loans starts",
    )
    stream_parser.add_argument("--stations", help="the configured stations, as Parquet")
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=Landing.files_per_batch
    )
    return parser
