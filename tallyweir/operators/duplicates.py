"""Find, count and remove duplicate rows. All key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    when,
)

from tallyweir.functions.columns import ColumnOrName, named
from tallyweir.operators.joins import join_skew_aware


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_col: ColumnOrName, last: bool = False
) -> DataFrame:
    """Keep the row with the lowest ``order_col`` for each key, or the highest if ``last`` is set.

    ``order_col`` must not be null and should differ between distinct rows of a key. Partial aggregation means each
    task shuffles only one row per key, regardless of how many duplicates it holds.
    """
    agg_func = max_by if last else min_by
    non_key_aggs = [
        agg_func(named(name), order_col).alias(name)
        for name in df.columns
        if name not in keys
    ]
    if not non_key_aggs:
        return df.distinct()
    return (
        df.groupBy(*map(named, keys)).agg(*non_key_aggs).select(*map(named, df.columns))
    )


def count_duplicates(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return a single-row summary of duplicates by the given keys (default: all columns).

    Columns are ``n_rows``, ``duplicate_groups``, ``rows_in_groups`` and ``surplus_rows`` (excludes first occurrences).
    """
    group_sizes_df = df.groupBy(*map(named, keys or df.columns)).agg(
        count("*").alias("_size")
    )
    size, zero = col("_size"), lit(0)
    return group_sizes_df.agg(
        coalesce(F.sum(size), zero).alias("n_rows"),
        count_if(size > 1).alias("duplicate_groups"),
        coalesce(F.sum(when(size > 1, size)), zero).alias("rows_in_groups"),
        coalesce(F.sum(size - 1), zero).alias("surplus_rows"),
    )


def duplicate_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the keys that occur more than once, with their count as ``n_rows`` and any additional aggregates."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("n_rows"), *aggregates)
        .filter(col("n_rows") > 1)
    )


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose key occurs more than once, with the key's count as ``n_rows``."""
    return join_skew_aware(df, duplicate_groups(df, keys), keys)
