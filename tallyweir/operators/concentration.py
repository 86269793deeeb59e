"""Concentration measures: Lorenz curves, Gini coefficients and Pareto tables.

Each function expects one row per key with its total. Keys with equal totals are collapsed into a tie group, so only
distinct totals are sorted. Non-negative integers that sum to S have fewer than sqrt(2S) + 1 distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count_if, desc, lit, try_divide

from tallyweir.operators.joins import join_summaries, with_scalar_aggregates
from tallyweir.operators.ordering import (
    count_values,
    explode_positions,
    with_running_totals,
)
from tallyweir.operators.ranking import order_by_score_desc, top_rows
from tallyweir.runtime import materialize


def _rank_tie_groups(
    totals_df: DataFrame, total_col: str, keys: Sequence[str], descending: bool = False
) -> DataFrame:
    """Return one row per distinct total, with the ``rank`` of its last key and the cumulative ``sum`` at that rank."""
    increments = {"rank": col("copies"), "sum": col("copies") * col(total_col)}
    sort_order = desc(total_col) if descending else asc(total_col)
    return with_running_totals(
        count_values(totals_df, total_col, keys), [sort_order], increments, keys
    )


def _cumulative_share(total_col: str, rank: Column) -> Column:
    """Return the cumulative share of the grand total at a given rank within a tie group."""
    return try_divide(
        col("sum") - (col("rank") - rank) * col(total_col), col("sum_total")
    )


def _first_rank() -> Column:
    return col("rank") - col("copies") + 1


def _compute_gini(ties_df: DataFrame, total_col: str, keys: Sequence[str]) -> DataFrame:
    # The Gini rank weight 2i - n - 1, averaged over the ranks i in a tie group.
    weight = (_first_rank() + col("rank") - col("rank_total") - 1).cast("double")
    coefficient = try_divide(
        F.sum(weight * col("copies") * col(total_col)) / F.max("rank_total"),
        F.max("sum_total"),
    )
    return ties_df.groupBy(*keys).agg(coalesce(coefficient, lit(0.0)).alias("gini"))


def gini(totals_df: DataFrame, total_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the Gini coefficient of each group's totals, or 0 if they sum to 0."""
    return _compute_gini(_rank_tie_groups(totals_df, total_col, keys), total_col, keys)


def lorenz_curve(
    totals_df: DataFrame, total_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the full Lorenz curve per group: 0-based ``point_no``, ``key_share``, ``value_share`` and ``gini``.

    Only the origin is returned for a group whose totals sum to 0.
    """
    ties_df = materialize(_rank_tie_groups(totals_df, total_col, keys))
    gini_df = _compute_gini(ties_df, total_col, keys)
    nonzero_df = join_summaries(ties_df.filter(col("sum_total") != 0), gini_df, keys)
    point_no = col("point_no")
    points_df = explode_positions(
        nonzero_df, _first_rank(), col("rank"), "point_no"
    ).select(
        *keys,
        point_no,
        (point_no / col("rank_total")).alias("key_share"),
        _cumulative_share(total_col, point_no).alias("value_share"),
        "gini",
    )
    return points_df.union(gini_df.select(*keys, lit(0), lit(0.0), lit(0.0), "gini"))


def pareto_table(
    totals_df: DataFrame,
    label_col: str,
    total_col: str,
    k: int = 20,
    head_share: float = 0.01,
) -> DataFrame:
    """Return the top ``k`` totals with their rank (``place``) and cumulative share of the grand total (``cum_share``).

    ``keys_in_head`` counts all keys with a cumulative share of at most ``head_share``, even those outside the top k.
    """
    ties_df = materialize(_rank_tie_groups(totals_df, total_col, (), descending=True))

    def is_in_head(rank: Column) -> Column:
        return _cumulative_share(total_col, rank) <= head_share

    first_rank = _first_rank()
    last_rank = col("rank")
    head_df = explode_positions(
        ties_df.filter(is_in_head(first_rank) | is_in_head(last_rank)),
        first_rank,
        last_rank,
        "at",
    )
    running_total = F.sum(total_col).over(Window.orderBy("place"))
    grand_total = ties_df.agg(F.max("sum_total")).scalar()
    top_df = top_rows(
        totals_df, order_by_score_desc(total_col, label_col), k
    ).withColumn("cum_share", try_divide(running_total, grand_total))
    return with_scalar_aggregates(
        top_df, head_df.agg(count_if(is_in_head(col("at"))).alias("keys_in_head"))
    )
