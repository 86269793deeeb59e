"""Running totals and full rankings over groups that are too large for one task.

A window over a whole group runs in a single task, so each group is range-partitioned into consecutive slices instead.
A window over the few per-slice sums gives each slice's offset, and a second window accumulates within each slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnan,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from tallyweir.runtime import materialize, get_shuffle_parallelism

_POSITIONS_PER_CHUNK = 10_000


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    amounts: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of each of ``amounts`` in ``order``, and its group total as ``<name>_total``.

    The slices are Spark's range partitions, which adapt to any distribution. Their bounds come from a sample, so
    the partitioned rows are checkpointed: otherwise a retried stage could choose different bounds.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_position", spark_partition_id()
        )
    )
    # Use a struct as the join key so that null group keys also match.
    sliced_df = partitioned_df.withColumn("_slice", struct(*keys, "_position"))
    group_window = Window.partitionBy(*[col("_slice")[key] for key in keys]).orderBy(
        "_slice._position"
    )
    running_slice_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_row_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    slice_sums, offsets, output_cols = [], {}, []
    for name, amount in amounts.items():
        sum_col = f"_{name}_within"
        offset_col = f"_{name}_before"
        slice_sums.append(F.sum(amount).alias(sum_col))
        offsets[offset_col] = F.sum(sum_col).over(running_slice_window) - col(sum_col)
        offsets[f"{name}_total"] = F.sum(sum_col).over(full_group_window)
        output_cols += [
            (col(offset_col) + F.sum(amount).over(running_row_window)).alias(name),
            f"{name}_total",
        ]

    offsets_df = sliced_df.groupBy("_slice").agg(*slice_sums).withColumns(offsets)
    return sliced_df.join(offsets_df, "_slice").select(*df.columns, *output_cols)


def with_row_numbers(
    df: DataFrame,
    order: Sequence[Column],
    keys: Sequence[str] = (),
    place: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each group in ``order``, and the group size as ``<place>_total``."""
    return with_running_totals(df, order, {place: lit(1)}, keys)


def count_values(
    df: DataFrame, value: str, keys: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Return the frequency of each distinct numeric value per group as ``copies``, excluding null and NaN."""
    frequency = count("*") if weight is None else F.sum(weight)
    return (
        df.filter(col(value).isNotNull() & ~isnan(value))
        .groupBy(*keys, value)
        .agg(frequency.alias("copies"))
    )


def explode_positions(
    ranges_df: DataFrame, first: Column, last: Column, position: str
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, splitting long ranges across tasks."""
    n_partitions = get_shuffle_parallelism(ranges_df.sparkSession)
    chunks_df = ranges_df.withColumn(
        "_chunk", explode(sequence(first, last, lit(_POSITIONS_PER_CHUNK)))
    )
    positions = sequence(
        "_chunk", least(last, col("_chunk") + _POSITIONS_PER_CHUNK - 1)
    )
    return (
        chunks_df.repartition(n_partitions, "_chunk")
        .withColumn(position, explode(positions))
        .drop("_chunk")
    )
