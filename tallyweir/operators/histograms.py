"""Data for distribution charts: histograms, kernel density estimates and Q-Q plots."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    regr_intercept,
    regr_slope,
    sequence,
    signum,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from tallyweir.functions.bins import count_edges_reached, equal_width_bin
from tallyweir.functions.columns import named, numeric_columns
from tallyweir.functions.distributions import with_normal_quantile
from tallyweir.operators.joins import join_skew_aware, with_scalar_aggregates
from tallyweir.operators.ordering import (
    count_values,
    explode_positions,
    with_running_totals,
)
from tallyweir.operators.reshaping import create_local_df
from tallyweir.runtime import materialize, get_shuffle_parallelism

# Kernel truncation radius in bandwidths. At this distance, a Gaussian kernel is 3e-18 of its peak.
_KERNEL_CUTOFF = 9
# Number of cells per bandwidth used to bin values. Finer cells are needed when evaluation points are more than one
# bandwidth apart, because the points may then fall only on the kernels' steep tails.
_CELLS_PER_BANDWIDTH = 10
_FINE_CELLS_PER_BANDWIDTH = 64


def histogram(
    df: DataFrame, bins: int, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute equal-width histograms, including empty bins, for the given columns (default: all numeric columns).

    Returns ``column_name``, 0-based ``bin``, ``bin_lo``, ``bin_hi`` and ``n``. Constant columns use a range of width 1.
    """
    values = {
        name: named(name).cast("double")
        for name in (numeric_columns(df) if columns is None else columns)
    }
    bounds = df.agg(
        *[array(F.min(value), F.max(value)) for value in values.values()]
    ).first()
    bin_rows, bin_ids = [], []
    for col_index, ((name, value), (lo, hi)) in enumerate(zip(values.items(), bounds)):
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges = [lo + i * (hi - lo) / bins for i in range(bins + 1)]
        # Make bin IDs unique across columns so that the counts can be grouped by a single integer key.
        bin_rows += [
            (col_index * bins + i, name, i, *interval)
            for i, interval in enumerate(pairwise(edges))
        ]
        bin_ids.append(
            col_index * bins + equal_width_bin(value, lit(lo), lit(hi), bins)
        )
    schema = "cell int, column_name string, bin int, bin_lo double, bin_hi double"
    binned_df = df.select(explode(array(*bin_ids).cast("array<int>")).alias("cell"))
    return _with_bin_counts(
        create_local_df(df.sparkSession, bin_rows, schema), binned_df, "cell"
    ).drop("cell")


def log_histogram(df: DataFrame, value_col: str, bins: int) -> DataFrame:
    """Compute a histogram of the positive values with log-spaced bins, or a single bin if they are all equal."""
    positive_df = df.filter(col(value_col) > 0)
    lo, hi = positive_df.agg(
        F.min(value_col).cast("double"), F.max(value_col).cast("double")
    ).first()
    bins = 1 if lo == hi else bins
    edges = (
        [] if lo is None else [lo * (hi / lo) ** (i / bins) for i in range(bins + 1)]
    )
    bin_rows = [(i, *interval) for i, interval in enumerate(pairwise(edges))]
    binned_df = positive_df.select(
        count_edges_reached(value_col, edges[1:-1]).alias("bin")
    )
    return _with_bin_counts(
        create_local_df(
            df.sparkSession, bin_rows, "bin int, bin_lo double, bin_hi double"
        ),
        binned_df,
        "bin",
    )


def _with_bin_counts(
    bins_df: DataFrame, binned_df: DataFrame, join_key: str
) -> DataFrame:
    return bins_df.join(
        binned_df.groupBy(join_key).agg(count("*").alias("n")), join_key, "left"
    ).fillna(0, ["n"])


def density_curve(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    n_points: int = 200,
    margin: float = 3.0,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group: ``point_no``, ``x``, ``bandwidth`` and ``density``.

    The bandwidth follows Scott's rule, and the grid extends ``margin`` bandwidths beyond the minimum and maximum.
    Values are binned into narrow cells represented by their mean, and each cell contributes only to nearby points; the
    error stays below 0.3% of the curve's peak. Groups with fewer than two distinct values are omitted.
    """
    values_df = df.filter(col(value_col).isNotNull()).select(
        *keys, col(value_col).cast("double").alias("value")
    )
    bandwidth = col("bandwidth")
    start = col("start")
    step = col("step")
    params_df = (
        values_df.groupBy(*keys)
        .agg(
            count("*").alias("n"),
            (stddev_samp("value") * F.pow(count("*"), -0.2)).alias("bandwidth"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
        .filter((col("lo") < col("hi")) & (bandwidth > 0))
        .withColumn("start", col("lo") - margin * bandwidth)
        .withColumn("step", (col("hi") + margin * bandwidth - start) / (n_points - 1))
        .drop("lo", "hi")
    )
    cell_width = bandwidth / when(step <= bandwidth, _CELLS_PER_BANDWIDTH).otherwise(
        _FINE_CELLS_PER_BANDWIDTH
    )
    cells_df = (
        join_skew_aware(values_df, params_df, keys)
        .groupBy(*params_df.columns, floor((col("value") - start) / cell_width))
        .agg(count("*").alias("mass"), avg("value").alias("centre"))
    )
    # Few values can lie many standard deviations from the mean, so a group's cell count grows only about as the square
    # root of its row count. Its cells fit in one partition, where their contributions sum without another shuffle.
    centre = col("centre")
    radius = _KERNEL_CUTOFF * bandwidth
    first_point = greatest(lit(0), floor((centre - radius - start) / step)).cast("int")
    last_point = least(lit(n_points - 1), ceil((centre + radius - start) / step)).cast(
        "int"
    )
    x = start + col("point_no") * step
    z = (x - centre) / bandwidth
    kernel_sum = coalesce(try_element_at("heights", "point_no"), lit(0.0))
    return (
        cells_df.repartition(get_shuffle_parallelism(df.sparkSession), "n", *keys)
        .withColumn("point_no", explode(sequence(first_point, last_point)))
        .groupBy(*params_df.columns, "point_no")
        .agg(F.sum(col("mass") * exp(-z * z / 2)).alias("height"))
        .groupBy(*params_df.columns)
        .agg(
            map_from_entries(collect_list(struct("point_no", "height"))).alias(
                "heights"
            )
        )
        .withColumn("point_no", explode(sequence(lit(0), lit(n_points - 1))))
        .withColumns(
            {
                "x": x,
                "density": kernel_sum / (col("n") * bandwidth * math.sqrt(2 * math.pi)),
            }
        )
        .select(*keys, "point_no", "x", "bandwidth", "density")
    )


def qq_points(df: DataFrame, value_col: str) -> DataFrame:
    """Compute a normal Q-Q plot: each value's ascending rank (``point_no``), ``normal_quantile`` and the fitted line.

    Plotting positions are Filliben's order statistic medians. They are symmetric, so the upper half is mirrored from
    the lower half to preserve precision in the far tail.
    """
    ties_df = materialize(
        with_running_totals(
            count_values(df, value_col), [col(value_col)], {"seen": col("copies")}
        )
    )
    rank, n = col("point_no"), col("seen_total")
    tail_rank = least(rank, n + 1 - rank)
    probability = when(tail_rank == 1, -expm1(math.log(0.5) / n)).otherwise(
        (tail_rank - 0.3175) / (n + 0.365)
    )
    points_df = (
        explode_positions(
            ties_df, col("seen") - col("copies") + 1, col("seen"), "point_no"
        )
        .withColumn("probability", probability)
        .transform(with_normal_quantile, "probability", "lower_quantile")
        .withColumn(
            "normal_quantile", signum(2 * rank - n - 1) * F.abs("lower_quantile")
        )
        .select("point_no", value_col, "normal_quantile")
    )
    regression_df = points_df.agg(
        regr_slope(value_col, "normal_quantile").alias("slope"),
        regr_intercept(value_col, "normal_quantile").alias("intercept"),
    )
    return with_scalar_aggregates(points_df, regression_df)
