"""Exact and approximate quantiles, with quantile-based filtering and binning."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    get,
    greatest,
    isnan,
    least,
    lit,
    log,
    percentile_approx,
    posexplode,
    signum,
    when,
)

from tallyweir.functions.bins import bin_label, count_edges_reached
from tallyweir.operators.joins import join_skew_aware
from tallyweir.operators.ordering import count_values
from tallyweir.operators.reshaping import union_all
from tallyweir.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Histogram cells per natural-log unit in the first pass, and sub-cells per cell in each refinement. Integers up to this
# value each get their own cell, and three refinements separate any two doubles.
_RESOLUTION = 16384
# Bounds on the natural logarithm of any positive double.
_LOWEST_LOG, _HIGHEST_LOG = -746.0, 710.0


def exact_quantiles(
    df: DataFrame,
    value: str,
    levels: Mapping[str, float],
    keys: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, with one column per entry in ``levels``. Triggers Spark jobs.

    Spark's ``percentile`` holds every distinct value of a group in one task's memory. This function builds a histogram
    instead, and refines only the cells that contain a target rank until its value is known. Input rows are not sorted.
    ``weight`` is the number of observations a row represents. Groups with no values are omitted; without ``keys`` the
    result always has one row.
    """
    positions = {name: _position(level) for name, level in levels.items()}
    observations = df.filter(col(value).isNotNull() & ~isnan(value)).select(
        *keys,
        col(value).cast("double").alias("_value"),
        (lit(1) if weight is None else weight).alias("copies"),
    )
    cells = _find_cells_at_ranks(
        observations, keys, [rank for *ranks, _ in positions.values() for rank in ranks]
    )

    def get_value_at(rank: Column) -> Column:
        return F.max(
            when(rank == col("_first"), col("_lo")).when(
                _contains_rank(rank), col("_hi")
            )
        )

    def interpolate(lower: Column, upper: Column, fraction: Column) -> Column:
        return get_value_at(lower) + (
            get_value_at(upper) - get_value_at(lower)
        ) * F.max(fraction)

    return cells.groupBy(*keys).agg(
        *[interpolate(*position).alias(name) for name, position in positions.items()]
    )


def _position(level: float) -> tuple[Column, Column, Column]:
    """Return the zero-based lower and upper ranks of a quantile, and the interpolation fraction between them.

    Integer arithmetic keeps a rank such as 0.6 * 35 exact, avoiding floating-point error.
    """
    if not 0 <= level <= 1:
        raise ValueError(f"A quantile level must lie from 0 to 1, but is {level}.")
    numerator, denominator = Fraction(level).limit_denominator().as_integer_ratio()
    scaled_rank = f"({numerator} * (_total - 1))"
    return (
        expr(f"{scaled_rank} div {denominator}"),
        expr(f"({scaled_rank} + {denominator - 1}) div {denominator}"),
        expr(f"mod({scaled_rank}, {denominator}) / {denominator}"),
    )


def _find_cells_at_ranks(
    observations: DataFrame, keys: Sequence[str], ranks: Sequence[Column]
) -> DataFrame:
    """Refine each group's histogram until each of ``ranks`` is first or last in its cell, or in a single-value cell."""
    value = col("_value")
    lo = col("_lo")
    hi = col("_hi")
    log_magnitude = least(log(F.abs(value)), lit(_HIGHEST_LOG)) - _LOWEST_LOG
    binned = observations.withColumns(
        {
            "_cell": floor(signum(value) * log_magnitude * _RESOLUTION),
            "_offset": lit(0).cast("long"),
            "_total": lit(None).cast("long"),
        }
    )
    needs_refinement = (lo < hi) & reduce(
        or_, [(col("_first") < rank) & (rank < col("_last")) for rank in ranks]
    )
    resolved_cells = []
    while True:
        cells = materialize(
            _rank_cells(binned, keys).filter(reduce(or_, map(_contains_rank, ranks)))
        )
        resolved_cells.append(cells.filter(~needs_refinement))
        if cells.filter(needs_refinement).isEmpty():
            return union_all(resolved_cells)
        unresolved = join_skew_aware(
            binned.drop("_total"),
            cells.filter(needs_refinement),
            [*keys, "_offset", "_cell"],
        )
        subcell_cols = {
            "_cell": floor((value - lo) / (hi - lo) * _RESOLUTION),
            "_offset": col("_first"),
        }
        binned = materialize(
            count_values(
                unresolved.withColumns(subcell_cols),
                "_value",
                [*keys, *subcell_cols, "_total"],
                col("copies"),
            )
        )


def _rank_cells(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each cell's value range (``_lo``, ``_hi``), rank range (``_first``, ``_last``) and group ``_total``.

    ``_offset`` is the first rank of the parent cell. The window size is bounded by the resolution, not the row count.
    """
    window = Window.partitionBy(*keys, "_offset").orderBy("_cell")
    count = col("copies")
    end_rank = col("_offset") + F.sum(count).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(count).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        binned.groupBy(*keys, "_offset", "_total", "_cell")
        .agg(
            F.sum(count).alias("copies"),
            F.min("_value").alias("_lo"),
            F.max("_value").alias("_hi"),
        )
        .withColumns(
            {
                "_first": end_rank - count,
                "_last": end_rank - 1,
                "_total": coalesce("_total", total),
            }
        )
        .drop("copies")
    )


def _contains_rank(rank: Column) -> Column:
    return rank.between(col("_first"), col("_last"))


def quantile_values(df: DataFrame, value: str, levels: Sequence[float]) -> list[float]:
    """Return the exact quantiles of a column, or an empty list if it has no values. Triggers Spark jobs."""
    row = exact_quantiles(
        df, value, {f"q{index}": level for index, level in enumerate(levels)}
    ).first()
    return [quantile for quantile in row if quantile is not None]


def approximate_percentiles(
    df: DataFrame,
    value: str,
    percents: Sequence[int],
    keys: Sequence[str] = (),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles with a mergeable sketch, returning one row per group and ``percent``.

    ``n`` is the group's non-null count. ``estimate`` is one of the group's values, at most ``rank_error * n`` ranks
    away from the exact percentile.
    """
    estimates = percentile_approx(
        value, [percent / 100 for percent in percents], int(1 / rank_error)
    )
    return (
        df.filter(col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(*keys, "n", posexplode("estimates").alias("number", "estimate"))
        .select(
            *keys, get(lit(list(percents)), "number").alias("percent"), "n", "estimate"
        )
    )


def filter_by_quantile(
    df: DataFrame, value: str, level: float, upper: bool = True
) -> DataFrame:
    """Keep rows at or above a quantile (at or below if ``upper`` is false), and add the quantile as ``threshold``.

    The threshold is computed eagerly and inlined as a literal, which enables predicate pushdown and data skipping.
    """
    threshold = lit(next(iter(quantile_values(df, value, [level])), None)).cast(
        "double"
    )
    condition = col(value) >= threshold if upper else col(value) <= threshold
    return df.filter(condition).withColumn("threshold", threshold)


def named_quantile_bin(df: DataFrame, value: str, labels: Sequence[str]) -> Column:
    """Build an expression for the label of a row's left-closed, equal-frequency bin. Equal values share a bin."""
    edges = quantile_values(
        df, value, [index / len(labels) for index in range(1, len(labels))]
    )
    return bin_label(count_edges_reached(value, edges), labels)


def numbered_quantile_bin(df: DataFrame, value: str, num_bins: int) -> Column:
    """Build an expression for the 1-based index of a row's right-closed quantile bin. Duplicate edges are dropped.

    Nulls are imputed as the minimum minus one. If all values are null, the result is null.
    """
    min_value = df.agg(F.min(value)).first()[0]
    if min_value is None:
        return lit(None).cast("int")
    imputed = coalesce(value, lit(min_value - 1))
    edges = quantile_values(
        df.select(imputed.alias(value)),
        value,
        [index / num_bins for index in range(num_bins + 1)],
    )
    return greatest(
        lit(1), count_edges_reached(imputed, sorted(set(edges)), strictly=True)
    )
