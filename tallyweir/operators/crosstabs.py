"""Dense cross-tabulations in long format (one row per cell), and flows between categories."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    try_divide,
)

from tallyweir.operators.joins import cross_join_categories
from tallyweir.operators.ordering import with_row_numbers
from tallyweir.operators.ranking import order_by_score_desc, top_groups, top_rows
from tallyweir.operators.reshaping import explode_variants, variant
from tallyweir.runtime import materialize


def crosstab(
    df: DataFrame, row_key: str, column_key: str, weight: Column | None = None
) -> DataFrame:
    """Count rows, or sum ``weight``, for every combination of the observed ``row_key`` and ``column_key`` values.

    Each cell has ``amount`` (0 for unobserved combinations), ``row_total``, ``column_total`` and ``row_share`` (0 if
    the row sums to 0). Null keys are excluded. As with a pivot, ``column_key`` must have low cardinality.
    """
    amount = count("*") if weight is None else F.sum(weight)
    cells_df = materialize(
        df.dropna(subset=[row_key, column_key])
        .groupBy(row_key, column_key)
        .agg(amount.alias("amount"))
    )
    row_totals_df = cells_df.groupBy(row_key).agg(F.sum("amount").alias("row_total"))
    column_totals_df = cells_df.groupBy(column_key).agg(
        F.sum("amount").alias("column_total")
    )
    return (
        cross_join_categories(row_totals_df, column_totals_df)
        .join(cells_df, [row_key, column_key], "left")
        .fillna(0, ["amount"])
        .withColumn("row_share", coalesce(try_divide("amount", "row_total"), lit(0.0)))
    )


def capped_distribution(
    df: DataFrame, count_col: str, cap: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and ``share`` per group for each ``level`` of a count column: 0, 1, ..., ``<cap>+``."""
    conditions = {str(level): col(count_col) == level for level in range(cap)} | {
        f"{cap}+": col(count_col) >= cap
    }
    levels = array(
        *[
            variant(level=level, n_rows=count_if(condition))
            for level, condition in conditions.items()
        ]
    )
    return (
        df.groupBy(*keys)
        .agg(levels.alias("levels"), count(count_col).alias("total"))
        .select(*keys, "total", inline("levels"))
        .select(*keys, "level", "n_rows", try_divide("n_rows", "total").alias("share"))
    )


def top_shares_within(
    df: DataFrame, outer_col: str, inner_col: str, n_outer: int, n_inner: int
) -> DataFrame:
    """Break down the ``n_outer`` largest groups by their ``n_inner`` most frequent inner values.

    Each group has its rank (``outer_place``) and share of all rows (``outer_share``). It has a ``share`` for every
    inner value in any group's top ``n_inner``, which is 0 unless the value is also in its own top ``n_inner``.
    """
    counts_df = materialize(
        df.dropna(subset=[outer_col])
        .groupBy(outer_col, inner_col)
        .agg(count("*").alias("n_rows"))
    )
    top_outer_df = top_groups(counts_df, [outer_col], F.sum("n_rows"), n_outer).select(
        outer_col,
        col("score").alias("outer_rows"),
        col("place").alias("outer_place"),
        (col("score") / counts_df.agg(F.sum("n_rows")).scalar()).alias("outer_share"),
    )
    candidates_df = counts_df.dropna(subset=[inner_col]).join(
        top_outer_df, outer_col, "left_semi"
    )
    top_inner_df = top_rows(
        candidates_df,
        order_by_score_desc("n_rows", inner_col),
        n_inner,
        keys=[outer_col],
    )
    share = coalesce(col("n_rows") / col("outer_rows"), lit(0.0))
    return (
        cross_join_categories(top_outer_df, top_inner_df.select(inner_col).distinct())
        .join(top_inner_df, [outer_col, inner_col], "left")
        .select(
            outer_col, inner_col, "outer_place", "outer_share", share.alias("share")
        )
    )


def cluster_composition(
    df: DataFrame, cluster_col: str, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Count rows per cluster: ``cluster_size``, ``n_<label>`` for each of ``labels``, and ``n_unknown`` for nulls."""
    return df.groupBy(cluster_col).agg(
        count("*").alias("cluster_size"),
        *[count_if(col(label_col) == label).alias(f"n_{label}") for label in labels],
        count_if(col(label_col).isNull()).alias("n_unknown"),
    )


def build_flow_edges(df: DataFrame, stage_cols: Sequence[str]) -> DataFrame:
    """Build the weighted edges of a Sankey diagram from consecutive label columns, which must not contain nulls.

    Node IDs start at 0 in label order. Equal labels map to the same node, even across stages.
    """
    transitions = [
        variant(stage=stage, source_label=col(source), target_label=col(target))
        for stage, (source, target) in enumerate(pairwise(stage_cols), start=1)
    ]
    transitions_df = explode_variants(df, *transitions)
    edges_df = materialize(
        transitions_df.groupBy("stage", "source_label", "target_label").agg(
            count("*").alias("weight")
        )
    )
    labels_df = edges_df.select(
        explode(array("source_label", "target_label")).alias("label")
    ).distinct()
    nodes_df = with_row_numbers(labels_df, [col("label")]).select(
        "label", (col("place") - 1).cast("int")
    )
    return (
        edges_df.join(nodes_df.toDF("source_label", "source_id"), "source_label")
        .join(nodes_df.toDF("target_label", "target_id"), "target_label")
        .select(
            "stage", "source_label", "target_label", "source_id", "target_id", "weight"
        )
    )
