"""Determine which date ranges and partitions an incremental load needs to fetch, based on the stored data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)


def with_update_range(
    watermarks_df: DataFrame, last_date_col: str, run_date_col: str, default_start: date
) -> DataFrame:
    """Add ``needs_update`` and ``start_date`` based on each row's last stored date and run date.

    A series is up to date if it is loaded through the day before the run. An empty series starts at ``default_start``.
    """
    needs_update = col(last_date_col).isNull() | (
        datediff(run_date_col, last_date_col) > 1
    )
    start_date = coalesce(date_add(last_date_col, 1), lit(default_start))
    return watermarks_df.withColumns(
        {"needs_update": needs_update, "start_date": when(needs_update, start_date)}
    )


def get_latest_partitions(
    stored_df: DataFrame, category_col: str, year_col: str, categories: Sequence[str]
) -> DataFrame:
    """Return one row per configured category with its ``latest_year``, which is null if nothing is stored."""
    latest_structs = [
        struct(
            lit(name).alias(category_col),
            F.max(when(col(category_col) == name, col(year_col))).alias("latest_year"),
        )
        for name in categories
    ]
    return stored_df.agg(array(*latest_structs).alias("latest")).select(
        inline("latest")
    )


def find_missing_partitions(
    latest_df: DataFrame,
    source_df: DataFrame,
    category_col: str,
    year_col: str,
    first_year: int,
) -> DataFrame:
    """Add the consecutive newer years available in the source to the output of :func:`get_latest_partitions`.

    ``source_df`` has one row per source record. ``missing_years`` stops before the first year without records, so a
    late-arriving year is never permanently skipped. ``n_records`` counts the source records in ``missing_years``.
    """
    start_year = coalesce(col("latest_year").cast("long") + 1, lit(first_year))
    year_offset = (
        row_number().over(Window.partitionBy(category_col).orderBy(year_col)) - 1
    )
    missing_df = (
        source_df.groupBy(category_col, year_col)
        .agg(count("*").alias("n_records"))
        .join(latest_df, category_col)
        .filter(col(year_col) >= start_year)
        .withColumn("unbroken", col(year_col) == start_year + year_offset)
        .filter("unbroken")
        .groupBy(category_col)
        .agg(
            sort_array(collect_list(year_col)).alias("missing_years"),
            F.sum("n_records").alias("n_records"),
        )
    )
    return latest_df.join(missing_df, category_col, "left").withColumns(
        {
            "missing_years": coalesce("missing_years", array()),
            "n_records": coalesce("n_records", lit(0)),
        }
    )
