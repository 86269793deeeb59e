"""Gauge ingestion reports: update planning, download results, new records and post-load validation."""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    sqrt,
    struct,
    timestamp_diff,
    to_json,
    try_divide,
    var_pop,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyweir.functions.parsing import parse_day, parse_number
from tallyweir.operators import joins
from tallyweir.operators.incremental import with_update_range
from tallyweir.operators.quantiles import quantile_values
from tallyweir.operators.reshaping import create_local_df, union_all
from tallyweir.operators.summaries import value_counts
from tallyweir.plans.gauges import dataset
from tallyweir.plans.gauges.dataset import (
    DAY,
    EARLIEST_DAY,
    LEVEL,
    LOCATION,
    READING_KEY,
    REPORT_DATE,
    STATION,
)
from tallyweir.runtime import materialize, run_concurrently
from tallyweir.sources.paging import CursorProtocol, Download, read_cursor_pages
from tallyweir.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)

# Read fields as strings so one malformed value cannot fail a page. The level is a variant to keep its JSON type.
SERVICE_PROTOCOL = CursorProtocol(
    keys=[STATION],
    record_schema=", ".join(
        f"{field} {'variant' if field == 'resultat_obs_elab' else 'string'}"
        for field in [*dataset.FIELD_NAMES, "longitude", "latitude"]
    ),
    date_field="date_obs_elab",
)

_VALIDATED_LABEL_COLUMNS = ("validation_status", "quality_assessment")


def update_plan(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2026, 2, 16), REPORT_DATE),
) -> DataFrame:
    """Determine whether a download is due on each run date and its start date, per station and for the dataset."""
    watermarks_df = (
        dataset.read_history(spark, data_dir)
        .groupBy(STATION)
        .agg(F.max(DAY).alias("last_date"))
    )
    stations_df = read_table(spark, data_dir, "gauge_stations").select(
        lit("station").alias("scope"), STATION
    )
    scopes_df = union_all(
        [
            joins.join_null_safe(stations_df, watermarks_df, [STATION], "left"),
            watermarks_df.agg(
                lit("dataset").alias("scope"), F.max("last_date").alias("last_date")
            ),
        ]
    )
    runs_df = scopes_df.select(explode(lit(list(run_dates))).alias("run_date"), "*")
    return with_update_range(runs_df, "last_date", "run_date", EARLIEST_DAY)


def _read_archived_download(
    spark: SparkSession, data_dir: str, run_date: date
) -> Download:
    return read_cursor_pages(
        read_table(spark, data_dir, "gauge_pages"),
        SERVICE_PROTOCOL,
        EARLIEST_DAY,
        run_date,
    )


def cursor_fetch(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return all records from the archived downloads. ``complete`` is false for stations whose download failed."""
    download = _read_archived_download(spark, data_dir, run_date)
    download.check(allow_partial=True)
    return download.records.select(
        "page_id",
        "record_no",
        STATION,
        parse_day("record.date_obs_elab", allow_time=False).alias(DAY),
        parse_number(to_json("record.resultat_obs_elab")).alias(LEVEL),
        (col("outcome") == "complete").alias("complete"),
    )


def failed_downloads(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return each station whose archived download failed, with the cursor to resume from."""
    unfinished_df = _read_archived_download(spark, data_dir, run_date).unfinished
    return unfinished_df.select(STATION, col("resume_at").alias("cursor_date"))


def download_to_feed(download: Download) -> DataFrame:
    """Convert downloaded records to the feed schema."""
    return download.records.select(*typed_feed_columns(col("record")))


def typed_feed_columns(record: Column) -> list[Column]:
    """Return the fields of a page's record struct as columns cast to their feed schema types."""
    string_record = record.withField(
        "resultat_obs_elab", to_json(record.resultat_obs_elab)
    )
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS["gauge_feed"])
        if field.name != "feed_seq"
    ]
    return [
        string_record[field.name].try_cast(field.dataType).alias(field.name)
        for field in fields
    ]


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records not yet stored, including late and revised ones. Keys are compared as typed values."""
    incoming_df = dataset.parse_daily_maxima(
        read_table(spark, data_dir, "gauge_feed")
    ).select("feed_seq", *READING_KEY)
    new_df = joins.filter_new_rows(
        incoming_df, dataset.read_history(spark, data_dir), READING_KEY
    )
    return new_df.withColumn("dedup_key", dataset.format_reading_key())


def preferred_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one reading per location and day, by lowest station priority value and then latest revision."""
    priorities_df = read_table(spark, data_dir, "gauge_stations").select(
        STATION, "priority"
    )
    columns = [LOCATION, *READING_KEY, "data_production_date"]
    history_df = dataset.read_history(spark, data_dir, LOCATION, DAY, LEVEL).select(
        *columns
    )
    readings_df = joins.join_skew_aware(history_df, priorities_df, [STATION], "left")
    # Take the minimum of a sort key struct. Unlike a window, this allows partial aggregation before the shuffle.
    age = timestamp_diff(
        "MICROSECOND", "data_production_date", lit(EARLIEST_DAY).cast("timestamp_ntz")
    )
    max_long = lit(2**63 - 1)
    sort_key = struct(
        coalesce("priority", max_long),
        coalesce(age, max_long),
        col(STATION).isNull(),
        STATION,
        -col(LEVEL),
        LEVEL,
    )
    return (
        readings_df.groupBy(LOCATION, DAY)
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("candidates"))
        .select(LOCATION, DAY, f"best.{STATION}", f"best.{LEVEL}", "candidates")
    )


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per combination of status, method and quality. Useful for spotting untranslated labels."""
    return value_counts(
        dataset.read_history(spark, data_dir), list(dataset.LABEL_TRANSLATIONS)
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`validate_readings` report for the stored dataset."""
    return validate_readings(dataset.read_history(spark, data_dir))[0]


def aggregate_reading_stats(readings_df: DataFrame) -> DataFrame:
    """Materialize counts, moments and min/max per station and label pair, for all validation metrics but quartiles."""
    stats_df = readings_df.groupBy(STATION, *_VALIDATED_LABEL_COLUMNS).agg(
        F.count("*").alias("rows"),
        struct(*[F.count(name).alias(name) for name in readings_df.columns]).alias(
            "filled"
        ),
        F.sum(LEVEL).alias("total"),
        var_pop(LEVEL).alias("variance"),
        F.min(LEVEL).alias("min"),
        F.max(LEVEL).alias("max"),
        count_if(dataset.is_flood()).alias("alerts"),
        F.min(DAY).alias("first"),
        F.max(DAY).alias("last"),
    )
    return materialize(stats_df)


def collect_overview(stats_df: DataFrame) -> Row:
    """Collect dataset-wide counts, level statistics, distinct label counts and the ``first`` and ``last`` dates."""
    n_levels = col("filled")[LEVEL]
    columns = stats_df.select("filled.*").columns
    mean = lit(
        stats_df.agg(try_divide(F.sum("total"), F.sum(n_levels))).first()[0]
    ).cast("double")
    sum_of_squares = n_levels * (
        col("variance") + (try_divide("total", n_levels) - mean) ** 2
    )
    return stats_df.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in ("rows", "alerts")],
        *[F.min(name).alias(name) for name in ("min", "first")],
        *[F.max(name).alias(name) for name in ("max", "last")],
        struct(
            *[zeroifnull(F.sum(col("filled")[name])).alias(name) for name in columns]
        ).alias("filled"),
        struct(
            *[count_distinct(name).alias(name) for name in _VALIDATED_LABEL_COLUMNS]
        ).alias("categories"),
        mean.alias("mean"),
        sqrt(try_divide(F.sum(sum_of_squares), F.sum(n_levels) - 1)).alias("std"),
    ).first()


def validate_readings(readings_df: DataFrame) -> tuple[DataFrame, Row]:
    """Return post-load validation metrics, one row per ``section`` and ``item``, and the underlying overview row.

    Column types are logged. Published versions also record them in their manifest.
    """
    log.info("Column types: %s", dict(readings_df.dtypes))
    stats_df, quartiles = run_concurrently(
        readings_df.sparkSession,
        lambda: aggregate_reading_stats(readings_df),
        lambda: dict(
            zip_longest(
                ["p25", "p50", "p75"],
                quantile_values(readings_df, LEVEL, [0.25, 0.5, 0.75]),
            )
        ),
    )
    overview = collect_overview(stats_df)
    null_counts = {
        name: overview.rows - n_non_null
        for name, n_non_null in overview.filled.asDict().items()
        if n_non_null < overview.rows
    }
    sections = {
        "shape": {"rows": overview.rows, "columns": len(readings_df.columns)},
        "nulls": null_counts,
        "null_pct": {
            name: 100 * count / overview.rows for name, count in null_counts.items()
        },
        "level": {
            "count": overview.filled[LEVEL],
            **{name: overview[name] for name in ("mean", "std", "min", "max")},
            **quartiles,
        },
        "alerts": {
            "count": overview.alerts,
            "pct": 100 * overview.alerts / overview.rows if overview.rows else None,
        },
        "coverage": {
            "span_days": (
                (overview.last - overview.first).days if overview.first else None
            )
        },
        "categories": overview.categories.asDict(),
    }
    metrics = [
        (section, item, amount, None)
        for section, items in sections.items()
        for item, amount in items.items()
    ]
    metrics += [("coverage", item, None, overview[item]) for item in ("first", "last")]
    metrics_df = create_local_df(
        readings_df.sparkSession,
        metrics,
        "section string, item string, amount double, date_value date",
    )
    station_counts_df = (
        stats_df.dropna(subset=[STATION])
        .groupBy(col(STATION).alias("item"))
        .agg(F.sum("rows").alias("amount"))
    )
    return (
        union_all(
            [metrics_df, station_counts_df.withColumn("section", lit("station"))]
        ),
        overview,
    )
