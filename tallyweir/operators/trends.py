"""Year-over-year comparisons."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lag,
    lit,
    try_divide,
    when,
)

from tallyweir.operators.joins import join_null_safe, cross_join_categories
from tallyweir.operators.ranking import filter_to_top_keys, top_rows
from tallyweir.operators.reshaping import union_sources
from tallyweir.runtime import materialize


def get_latest_two_years(df: DataFrame, year_col: str) -> tuple[int, int]:
    """Return the two latest years in the data as (previous, latest). Raise ``ValueError`` if there are fewer."""
    latest_years = [
        row[0]
        for row in df.select(year_col)
        .dropna()
        .distinct()
        .orderBy(desc(year_col))
        .take(2)
    ]
    if len(latest_years) < 2:
        raise ValueError(
            f"A year-over-year comparison needs at least two years, but the data has {len(latest_years)}."
        )
    return latest_years[1], latest_years[0]


def yoy_movers(
    df: DataFrame,
    label_col: str,
    year_col: str,
    value_col: str,
    years: tuple[int, int],
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` gainers and top ``k`` losers between two years, ranked by ``place`` within each ``side``.

    A label's total is 0 in a year without rows. With a baseline of 0, ``rel_change`` is infinite for growth, else 0.
    """

    def sum_for_year(year: int) -> Column:
        return coalesce(F.sum(when(col(year_col) == year, col(value_col))), lit(0))

    change = col("latest") - col("previous")
    zero_base_change = when(col("latest") > 0, math.inf).otherwise(0.0)
    changes_df = (
        df.groupBy(col(label_col).alias("label"))
        .agg(
            sum_for_year(years[0]).alias("previous"),
            sum_for_year(years[1]).alias("latest"),
        )
        .withColumns(
            {
                "abs_change": change,
                "rel_change": coalesce(
                    try_divide(change, "previous"), zero_base_change
                ),
            }
        )
    )
    sort_orders = {"gainers": desc("abs_change"), "losers": asc("abs_change")}
    return union_sources(
        {
            side: top_rows(changes_df, [order, asc_nulls_last("label")], k)
            for side, order in sort_orders.items()
        },
        "side",
    )


def yoy_matrix(
    df: DataFrame, label_col: str, year_col: str, value_col: str, k: int = 50
) -> DataFrame:
    """Return a dense grid of the top ``k`` labels by total value and the years in which any of them has rows.

    Each row has the label's rank (``place``), the year's ``total`` and its ``rel_change`` from the previous year in
    the grid. ``rel_change`` is null for the first year and when the previous total is 0.
    """
    yearly_df = df.groupBy(label_col, year_col).agg(F.sum(value_col).alias("total"))
    top_totals_df = materialize(
        filter_to_top_keys(yearly_df, label_col, F.sum("total"), k)
    )
    grid_df = cross_join_categories(
        top_totals_df.select(label_col, "place").distinct(),
        top_totals_df.select(year_col).distinct(),
    )
    previous_total = lag("total").over(Window.partitionBy(label_col).orderBy(year_col))
    return (
        join_null_safe(
            grid_df, top_totals_df.drop("place"), [label_col, year_col], "left"
        )
        .fillna(0, ["total"])
        .withColumn(
            "rel_change", try_divide(col("total") - previous_total, previous_total)
        )
    )
