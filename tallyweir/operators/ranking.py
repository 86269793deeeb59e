"""Sorting, top-k selection and sampling.

DataFrames are unordered, so every function takes an explicit ordering. It should break all ties that affect the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from tallyweir.functions.strings import map_lookup
from tallyweir.operators.joins import join_null_safe, join_skew_aware
from tallyweir.operators.ordering import with_row_numbers
from tallyweir.operators.reshaping import explode_variants, variant
from tallyweir.runtime import get_shuffle_parallelism, estimate_num_tasks

# Maximum number of candidate rows, across all partitions, that a single task may merge for a global top-k.
_MAX_MERGED_ROWS = 4_000_000
# Number of hash buckets per group, used to derive the thresholds that pre-filter its extreme rows.
_NUM_BUCKETS = 32
# Top-k results with up to this many keys are broadcast without a size check.
_MAX_KEYS_WITHOUT_SIZE_CHECK = 1000


def sort_rows(df: DataFrame, keys: Sequence[str], n_rows: int = 0) -> DataFrame:
    """Sort ascending with nulls last. If ``n_rows`` is given, use enough tasks to keep the sort in memory.

    Spark never splits equal sort keys across tasks. Breaking ties by input partition ID lets it split a skewed key.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    order = [*map(asc_nulls_last, keys), "_origin"]
    n_tasks = estimate_num_tasks(df.sparkSession, n_rows)
    if n_tasks > get_shuffle_parallelism(df.sparkSession):
        return (
            tagged.repartitionByRange(n_tasks, *order)
            .sortWithinPartitions(*order)
            .drop("_origin")
        )
    return tagged.orderBy(*order).drop("_origin")


def order_by_score_desc(score: str, *labels: str) -> list[Column]:
    """Return the top-k sort order: score descending, then labels ascending by code point with nulls last."""
    return [desc(score), *[asc_nulls_last(label) for label in labels]]


def top_rows(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    keys: Sequence[str] = (),
    place: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows by ``order``, globally or per group, with a 1-based rank in column ``place``.

    Each task keeps only its local top ``k`` before the shuffle, so group size doesn't matter. If ``k`` is too large
    for that, this falls back to a full distributed ranking.
    """
    spark = df.sparkSession
    per_group_limit = int(
        spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > (
        per_group_limit if keys else _MAX_MERGED_ROWS // get_shuffle_parallelism(spark)
    ):
        ranked = with_row_numbers(df, order, keys, place).filter(col(place) <= k)
        return ranked.select(*df.columns, col(place).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    if keys:
        return df.withColumn(place, row_number).filter(col(place) <= k)
    return df.orderBy(*order).limit(k).withColumn(place, row_number)


def extreme_rows(
    df: DataFrame,
    value: str,
    tiebreakers: Sequence[Column],
    top_k: int,
    bottom_k: int,
    keys: Sequence[str],
) -> DataFrame:
    """Return each group's highest and lowest rows by ``value``, with ``side`` and ``place``. Values must not be null.

    Ranking requires a sort, so most rows are filtered out first. Each group's values are hashed into buckets. At least
    k rows reach the k-th highest bucket maximum, so no row below that threshold can be in the top k. The bottom k are
    filtered the same way using the bucket minima.
    """
    value_expr = col(value)
    buckets = df.groupBy(*keys, pmod(F.hash(value_expr), _NUM_BUCKETS)).agg(
        F.max(value_expr).alias("max"), F.min(value_expr).alias("min")
    )
    thresholds = buckets.groupBy(*keys).agg(
        get(sort_array(collect_list("max"), asc=False), top_k - 1).alias("_high_bar"),
        get(sort_array(collect_list("min")), bottom_k - 1).alias("_low_bar"),
    )
    is_high = value_expr >= coalesce("_high_bar", value_expr)
    is_low = value_expr <= coalesce("_low_bar", value_expr)
    candidates = explode_variants(
        join_skew_aware(df, thresholds, keys).filter(is_high | is_low),
        variant(is_high, side="highest", _order=-value_expr),
        variant(is_low, side="lowest", _order=value_expr),
    )
    ranked = top_rows_per_list(
        candidates,
        [col("_order"), *tiebreakers],
        "side",
        {"highest": top_k, "lowest": bottom_k},
        *keys,
    )
    return ranked.select(*df.columns, "side", "place")


def top_groups(
    df: DataFrame,
    labels: Sequence[str],
    score: Column,
    k: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` labels with the highest aggregate ``score``, globally or within each group of ``keys``."""
    scores = df.groupBy(*keys, *labels).agg(score.alias("score"))
    return top_rows(scores, order_by_score_desc("score", *labels), k, keys)


def filter_to_top_keys(
    df: DataFrame, key: str, score: Column, k: int, place: str = "place"
) -> DataFrame:
    """Keep all rows of the ``k`` keys with the highest aggregate ``score``, and add the key's rank as ``place``."""
    top_keys = top_groups(df, [key], score, k).select(key, col("place").alias(place))
    if k <= _MAX_KEYS_WITHOUT_SIZE_CHECK:
        return join_null_safe(df, broadcast(top_keys), [key])
    return join_skew_aware(df, top_keys, [key])


def with_top_rank(
    df: DataFrame, score: str, labels: Sequence[str], k: int
) -> DataFrame:
    """Add ``top_place``: 1 to ``k`` for the highest scores and null otherwise. ``df`` must have one row per label."""
    top_labels = top_rows(df, order_by_score_desc(score, *labels), k, place="top_place")
    return join_null_safe(df, top_labels.select(*labels, "top_place"), labels, "left")


def is_at_max(df: DataFrame, value: str) -> Column:
    """Build an expression that is true for every row of ``df`` where ``value`` equals the column's maximum."""
    return col(value) == df.agg(F.max(value)).scalar()


def sample_rows(df: DataFrame, keys: Sequence[str], size: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer. ``keys`` must be unique.

    Rows are selected by a hash of their key, so a seed gives the same sample regardless of input order or partitioning.
    """
    order = [xxhash64(lit(seed), *keys), *map(col, keys)]
    return top_rows(df, order, size, place="_draw").drop("_draw")


def leaderboards(
    df: DataFrame,
    dimensions: Sequence[str],
    segments: Sequence[str],
    period: str,
    value: str,
    k: int,
) -> DataFrame:
    """Rank each dimension's top ``k`` labels by summed ``value``, per period and all-time, overall and per segment.

    The result has the columns ``period`` (null for all-time), ``scope``, ``segment``, ``dimension``, ``label``,
    ``score`` and ``place``. Input periods must not be null. Null labels are not ranked, and null segments get no
    leaderboard.
    """
    label_variants = [
        variant(col(name).isNotNull(), dimension=name, label=col(name))
        for name in dimensions
    ]
    pre_aggregated = (
        explode_variants(df, *label_variants)
        .groupBy("dimension", "label", period, *segments)
        .agg(F.sum(value).alias(value))
    )
    # Each label now has one row per period and segment combination. Repartition by label so that its exploded rows for
    # all leaderboards are aggregated within one task.
    scoped = explode_variants(
        pre_aggregated.repartition(get_shuffle_parallelism(df.sparkSession), "label"),
        variant(scope="overall", segment=None),
        *[
            variant(col(name).isNotNull(), scope=name, segment=col(name))
            for name in segments
        ],
    )
    leaderboard_rows = explode_variants(
        scoped, variant(**{period: col(period)}), variant(**{period: None})
    )
    return top_groups(
        leaderboard_rows,
        ["label"],
        F.sum(value),
        k,
        keys=[period, "scope", "segment", "dimension"],
    )


def top_rows_per_list(
    scores: DataFrame,
    order: Sequence[Column],
    list_col: str,
    limits: Mapping[str, int],
    *keys: str,
) -> DataFrame:
    """Compute several top-k lists at once. ``list_col`` names each row's list, and ``limits`` gives each list's k."""
    ranked = top_rows(scores, order, max(limits.values()), [list_col, *keys])
    return ranked.filter(col("place") <= map_lookup(list_col, limits, "int"))
