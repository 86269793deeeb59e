"""End-to-end publishing cycles: refresh a dataset, then analyse the published files as downstream consumers read them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when, zeroifnull

from tallyweir.operators import timeseries
from tallyweir.operators.cleaning import any_null, normalize_missing
from tallyweir.operators.joins import join_summaries
from tallyweir.operators.summaries import group_stats
from tallyweir.plans.gauges.dataset import DAY, LEVEL, LOCATION, STATION, is_flood
from tallyweir.runtime import run_concurrently
from tallyweir.sources.tables import parquet_copy, write_parquet
from tallyweir.sources.versions import PublishedCsv, RefreshResult

_PRODUCTION_DATE_COL = "data_production_date"
_YEARLY_LIST_KEYS = ["media_type", "year"]

# A refresh job with every argument bound except ``parsed``, the existing rows.
RefreshFn = Callable[..., RefreshResult]


@contextmanager
def before_and_after(
    published: PublishedCsv, refresh: RefreshFn, *columns: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Run a refresh and yield ``columns`` of the previous and latest versions, valid only inside the ``with`` block.

    Each version is parsed once. The refresh reuses the Parquet copy of the previous version, and that copy is yielded
    as both versions if nothing is published.
    """
    with parquet_copy(published.read()) as existing:
        previous = existing.select(*columns)
        if not refresh(parsed=existing).published:
            yield previous, previous
            return
        with parquet_copy(published.read().select(*columns)) as latest:
            yield previous, latest


def run_gauge_cycle(
    published: PublishedCsv, refresh: RefreshFn, output_dir: str
) -> DataFrame:
    """Run a gauge refresh and report each location's coverage, levels and alerts in the latest version.

    Writes ``station_coverage``, ``missing_periods``, ``alert_stats`` and ``locations``, and returns ``locations``. Its
    ``added_rows`` column is relative to the version before the refresh. Empty strings are treated as null, and null
    locations form their own group.
    """
    with before_and_after(
        published, refresh, LOCATION, STATION, DAY, LEVEL, _PRODUCTION_DATE_COL
    ) as versions:
        previous, latest = map(normalize_missing, versions)
        tables = {
            "station_coverage": timeseries.coverage_range(
                latest, [LOCATION, STATION], DAY
            ),
            "missing_periods": timeseries.missing_periods(latest, [LOCATION], DAY),
            "alert_stats": timeseries.alert_stats(
                latest, [LOCATION], DAY, LEVEL, is_flood()
            ),
        }
        write_tasks = [
            partial(write_parquet, table, f"{output_dir}/{name}")
            for name, table in tables.items()
        ]
        stations, gaps, alerts = run_concurrently(latest.sparkSession, *write_tasks)
        report = group_stats(
            latest,
            [LOCATION],
            count("*").alias("n_rows"),
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
            F.max(_PRODUCTION_DATE_COL).alias("last_produced"),
            avg(LEVEL).alias("mean_mm"),
            F.max(LEVEL).alias("max_mm"),
            count_if(is_flood()).alias("alert_rows"),
            medians={"median_mm": LEVEL},
        )
        for aggregate in (
            previous.groupBy(LOCATION).agg(count("*").alias("previous_rows")),
            stations.groupBy(LOCATION).agg(count(STATION).alias("stations")),
            gaps.groupBy(LOCATION).agg(
                count_if(col("grain") == "day").alias("gap_days")
            ),
            alerts.select(LOCATION, col("longest_days").alias("longest_alert_days")),
        ):
            report = join_summaries(report, aggregate, [LOCATION])
        added_rows = (col("n_rows") - zeroifnull("previous_rows")).alias("added_rows")
        missing_days = when(
            col("first_date").isNotNull(), zeroifnull("gap_days")
        ).alias("missing_days")
        coverage_cols = [
            "n_rows",
            added_rows,
            "stations",
            "first_date",
            "last_date",
            missing_days,
            "last_produced",
        ]
        level_cols = [
            "mean_mm",
            "median_mm",
            "max_mm",
            "alert_rows",
            "longest_alert_days",
        ]
        return write_parquet(
            report.select(LOCATION, *coverage_cols, *level_cols),
            f"{output_dir}/locations",
        )


def run_loan_cycle(
    published: PublishedCsv, refresh: RefreshFn, output_dir: str
) -> DataFrame:
    """Run a loans refresh and compare the latest version with the previous one using :func:`compare_lists`."""
    with before_and_after(published, refresh, "*") as (previous, latest):
        return compare_lists(latest, previous, output_dir)


def compare_lists(latest: DataFrame, previous: DataFrame, output_dir: str) -> DataFrame:
    """Write ``latest`` rows with a null year or author to ``set_aside``, and a report on the valid rows to ``lists``.

    For each media type and year, the report has row and title counts, total loans in both versions and the most
    borrowed title. Empty strings are treated as null, and null loan counts as 0.
    """
    latest = normalize_missing(latest)
    is_rejected = any_null(["year", "author"])
    loans = zeroifnull("nb_loans")
    write_parquet(latest.filter(is_rejected), f"{output_dir}/set_aside")
    title_totals = latest.groupBy(
        *_YEARLY_LIST_KEYS, when(~is_rejected, col("title")).alias("title")
    ).agg(
        count_if(~is_rejected).alias("n_rows"),
        count_if(is_rejected).alias("set_aside"),
        F.sum(when(is_rejected, 0).otherwise(loans)).alias("total_loans"),
    )
    sum_cols = ["n_rows", "set_aside", "total_loans"]
    title_sort_key = when(
        col("title").isNotNull(), struct(-col("total_loans"), "title")
    )
    list_totals = title_totals.groupBy(*_YEARLY_LIST_KEYS).agg(
        *[F.sum(name).alias(name) for name in sum_cols],
        count("title").alias("titles"),
        F.min(title_sort_key)["title"].alias("top_title"),
    )
    previous_totals = (
        normalize_missing(previous)
        .filter(~is_rejected)
        .groupBy(*_YEARLY_LIST_KEYS)
        .agg(F.sum(loans).alias("before"))
    )
    report = join_summaries(list_totals, previous_totals, _YEARLY_LIST_KEYS).select(
        *_YEARLY_LIST_KEYS,
        *sum_cols,
        zeroifnull("before").alias("previous_loans"),
        "titles",
        "top_title",
    )
    return write_parquet(report, f"{output_dir}/lists")
