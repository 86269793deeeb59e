"""Threshold flags and binning for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    floor,
    get,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from tallyweir.functions.columns import ColumnOrName, as_column


def threshold_flag(value: ColumnOrName, threshold: float) -> Column:
    """Return true if the value is strictly above the threshold, and false otherwise, including for null."""
    value = as_column(value)
    return value.isNotNull() & (value > threshold)


def equal_width_bin(
    value: ColumnOrName,
    lower: ColumnOrName,
    upper: ColumnOrName,
    n_bins: int,
    right_closed: bool = False,
) -> Column:
    """Return the zero-based index among ``n_bins`` equal-width bins from ``lower`` to ``upper``.

    Both bounds are inclusive. If they are equal, every value falls in bin 0.
    """
    value, lower, upper = (
        as_column(column).cast("double") for column in (value, lower, upper)
    )
    position = coalesce(try_divide(n_bins * (value - lower), upper - lower), lit(0.0))
    index = ceil(position) - 1 if right_closed else floor(position)
    return when(
        value.isNotNull(), greatest(lit(0), least(lit(n_bins - 1), index))
    ).cast("int")


def count_edges_reached(
    value: ColumnOrName, edges: Sequence[float], strictly: bool = False
) -> Column:
    """Count the ascending ``edges`` that are <= the value, or < the value if ``strictly``. Null input returns null."""
    value = as_column(value)

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        in_upper_half = value > edges[mid] if strictly else value >= edges[mid]
        return when(in_upper_half, binary_search(mid + 1, high)).otherwise(
            binary_search(low, mid)
        )

    return when(value.isNotNull(), binary_search(0, len(edges)))


def bin_label(index: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the label for a zero-based bin index."""
    return get(lit(list(labels)), index)
