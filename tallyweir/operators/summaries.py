"""Descriptive statistics per group. All medians and quartiles are exact."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    inline,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from tallyweir.functions.bins import equal_width_bin
from tallyweir.operators.joins import (
    join_skew_aware,
    join_summaries,
    with_scalar_aggregates,
)
from tallyweir.operators.quantiles import QUARTILES, exact_quantiles
from tallyweir.operators.ranking import top_rows
from tallyweir.operators.reshaping import create_local_df, variant
from tallyweir.runtime import materialize


def has_multiple_values(value: Column | str) -> Column:
    """Return an aggregate that checks for two or more distinct values. Unlike variance, it has no rounding error."""
    return F.min(value) < F.max(value)


def value_counts(df: DataFrame, keys: Sequence[str], dropna: bool = False) -> DataFrame:
    """Return the count (``n_rows``) and ``share`` of each value or combination of values."""
    counts = (
        (df.dropna(subset=keys) if dropna else df)
        .groupBy(*keys)
        .agg(count("*").alias("n_rows"))
    )
    return counts.withColumn(
        "share", col("n_rows") / counts.agg(F.sum("n_rows")).scalar()
    )


def with_mean_and_median(totals: DataFrame, total: str) -> DataFrame:
    """Add the mean and the median of a table of group totals to each of its rows."""
    median = exact_quantiles(totals, total, {"median_of_totals": 0.5})
    return with_scalar_aggregates(
        with_scalar_aggregates(totals, totals.agg(avg(total).alias("mean_of_totals"))),
        median,
    )


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format: the ``keys``, the column name as ``measure``, and its ``value``."""
    structs = [
        variant(measure=name, value=col(name).cast("double")) for name in measures
    ]
    return df.select(*keys, inline(array(*structs)))


def group_stats(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, medians: Mapping[str, str]
) -> DataFrame:
    """Compute ``aggregates`` and medians per group. ``medians`` maps each output name to its numeric column."""
    unpivoted = unpivot_measures(df, list(dict.fromkeys(medians.values())), keys)
    measure_medians = exact_quantiles(
        unpivoted, "value", {"median": 0.5}, [*keys, "measure"]
    )
    pivoted_medians = measure_medians.groupBy(*keys).agg(
        *[
            F.max(when(col("measure") == column, col("median"))).alias(name)
            for name, column in medians.items()
        ]
    )
    return join_summaries(df.groupBy(*keys).agg(*aggregates), pivoted_medians, keys)


def _summary_aggregates(value: str) -> list[Column]:
    return [
        count(value).alias("n"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]


def describe_numeric(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    levels: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, ``min``, ``max`` and the named quantiles per group."""
    return join_summaries(
        df.groupBy(*keys).agg(*_summary_aggregates(value)),
        exact_quantiles(df, value, levels, keys),
        keys,
    )


def distribution_shape(
    df: DataFrame, value: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Extend :func:`describe_numeric` with the smallest ``mode``, bias-corrected ``skewness`` and ``excess_kurtosis``.

    Moments are computed about the median to avoid losing precision on nearly constant values. The input is scanned
    once, and all statistics are derived from its value counts.
    """
    counts = materialize(df.groupBy(*keys, value).agg(count("*").alias("copies")))
    non_null_counts = counts.dropna(subset=[value])
    quartiles = exact_quantiles(
        non_null_counts, value, QUARTILES, keys, weight=col("copies")
    )
    with_quartiles = (
        join_skew_aware(non_null_counts, quartiles, keys)
        if keys
        else with_scalar_aggregates(non_null_counts, quartiles)
    )
    n = F.sum("copies").cast("double")
    shift, p2, p3, p4 = (
        F.sum(col("copies") * (col(value) - col("median")) ** k) / n
        for k in (1, 2, 3, 4)
    )
    m2 = p2 - shift**2
    m3 = p3 - 3 * shift * p2 + 2 * shift**3
    m4 = p4 - 4 * shift * p3 + 6 * shift**2 * p2 - 3 * shift**4
    skewness = try_divide(m3, m2**1.5) * sqrt(n * (n - 1)) / (n - 2)
    kurtosis = (
        ((n + 1) * (try_divide(m4, m2**2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
    )
    shape_stats = with_quartiles.groupBy(*keys).agg(
        when(n > 1, sqrt(m2 * n / (n - 1))).alias("std"),
        when((n > 2) & has_multiple_values(value), skewness).alias("skewness"),
        when((n > 3) & has_multiple_values(value), kurtosis).alias("excess_kurtosis"),
        *[first(name).alias(name) for name in QUARTILES],
    )
    modes = top_rows(non_null_counts, [desc("copies"), asc(value)], 1, keys).select(
        *keys, col(value).alias("mode")
    )
    n_non_null = F.sum(when(col(value).isNotNull(), col("copies")))
    basic_stats = counts.groupBy(*keys).agg(
        zeroifnull(n_non_null).alias("n"),
        (F.sum(col("copies") * col(value).cast("double")) / n_non_null).alias("mean"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    stats = join_summaries(join_summaries(basic_stats, shape_stats, keys), modes, keys)
    return stats.select(
        *keys,
        "n",
        "mean",
        "std",
        "min",
        "max",
        "skewness",
        "excess_kurtosis",
        *QUARTILES,
        "mode",
    )


def box_summary(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    iqr_factor: float = 1.5,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Compute box plot statistics per group: ``n``, quartiles, whiskers and the outlier count ``n_beyond``.

    The whiskers are the most extreme values within ``iqr_factor`` interquartile ranges of the box. ``tolerance``
    prevents rounding error from turning a value that lies exactly on a fence into an outlier.
    """
    margin = iqr_factor * (col("q3") - col("q1"))
    within_fences = col(value).between(
        col("q1") - margin - tolerance, col("q3") + margin + tolerance
    )
    return (
        join_skew_aware(
            df.select(*keys, value).dropna(subset=[value]),
            exact_quantiles(df, value, QUARTILES, keys),
            keys,
        )
        .groupBy(*keys, *QUARTILES)
        .agg(
            count("*").alias("n"),
            F.min(when(within_fences, col(value))).alias("whisker_lo"),
            F.max(when(within_fences, col(value))).alias("whisker_hi"),
            count_if(~within_fences).alias("n_beyond"),
        )
        .select(*keys, "n", *QUARTILES, "whisker_lo", "whisker_hi", "n_beyond")
    )


def with_equal_width_bin(
    df: DataFrame, value: str, bins: int, right_closed: bool = False
) -> DataFrame:
    """Drop rows with a null value and add a 0-based ``bin``, using equal-width bins from the column's min to max."""
    lo, hi = df.agg(F.min(value), F.max(value)).first()
    bin_index = equal_width_bin(value, lit(lo), lit(hi), bins, right_closed)
    return df.filter(col(value).isNotNull()).withColumn("bin", bin_index)


def binned_response(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """Compute ``n``, ``mean``, ``median`` and sample ``std`` of y per bin of x.

    Bins are equal-width and right-closed. Empty bins are included.
    """
    bin_stats = group_stats(
        with_equal_width_bin(df, x, bins, right_closed=True),
        ["bin"],
        count(y).alias("n"),
        avg(y).alias("mean"),
        stddev_samp(y).alias("std"),
        medians={"median": y},
    )
    all_bins = create_local_df(
        df.sparkSession, [(bin_index,) for bin_index in range(bins)], "bin int"
    )
    return all_bins.join(bin_stats, "bin", "left").fillna(0, ["n"])


def distinct_count_distribution(df: DataFrame, key: str, member: str) -> DataFrame:
    """Return each key's distinct member count as ``n_members``, and the number of keys with that count as ``n_keys``."""
    distinct_counts = materialize(
        df.dropna(subset=[key])
        .groupBy(key)
        .agg(count_distinct(member).alias("n_members"))
    )
    return join_skew_aware(
        distinct_counts,
        distinct_counts.groupBy("n_members").agg(count("*").alias("n_keys")),
        ["n_members"],
    )
