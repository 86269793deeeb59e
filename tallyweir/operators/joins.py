"""Skew-aware joins that broadcast a table only after measuring its size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    every,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DateType,
    NumericType,
    StringType,
    StructField,
)

from tallyweir.functions.columns import named
from tallyweir.operators.reshaping import union_all
from tallyweir.runtime import (
    get_conf_bytes,
    materialize,
    get_shuffle_parallelism,
    estimate_num_tasks,
)

_WORD_BYTES = 8
_SALT_BUCKETS_PER_PARTITION = 8
_SKEW_SAMPLE_FRACTION = 0.01


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | bool = True,
) -> DataFrame:
    """Null-safe inner, left, semi or anti join on same-named keys, with ``also`` as an extra join condition."""
    right_aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    condition = [
        lit(also),
        *(named(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()),
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_scalar_aggregates(df: DataFrame, aggregates_df: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row. They are computed once, as a scalar subquery."""
    aggregates_struct = aggregates_df.select(struct("*")).scalar()
    return (
        df.withColumn("_figures", aggregates_struct)
        .select("*", "_figures.*")
        .drop("_figures")
    )


def join_summaries(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join two aggregates grouped by the same ``keys``, which may be empty for global aggregates."""
    return (
        join_null_safe(left, right, keys, "left")
        if keys
        else with_scalar_aggregates(left, right)
    )


def cross_join_categories(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``categories``, for example to fill in the empty cells of a contingency table.

    Up to ``spark.sql.pivotMaxValues`` categories are attached as a single array in a scalar subquery. Larger lists are
    hashed into buckets of about that size, and each bucket is joined to the rows on a salted key across many tasks.
    """
    spark = df.sparkSession
    category_array = collect_list(struct(*map(named, categories.columns))).alias(
        "_categories"
    )
    n_buckets = math.ceil(
        categories.count() / int(spark.conf.get("spark.sql.pivotMaxValues"))
    )
    if n_buckets <= 1:
        joined_df = df.withColumn(
            "_categories", categories.agg(category_array).scalar()
        )
    else:
        n_salts = get_shuffle_parallelism(spark)
        buckets_df = categories.groupBy(
            _hash_bucket(categories, n_buckets).alias("_bundle")
        ).agg(category_array)
        salted_df = df.select(
            "*",
            _hash_bucket(df, n_salts).alias("_lane"),
            _explode_range(n_buckets).alias("_bundle"),
        )
        joined_df = salted_df.join(
            buckets_df.withColumn("_lane", _explode_range(n_salts)).hint("merge"),
            ["_bundle", "_lane"],
        )
    return joined_df.select(*map(named, df.columns), inline("_categories"))


def join_skew_aware(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, such as an aggregate of ``df``, handling key skew.

    The lookup table is broadcast if its measured size is small enough. Otherwise both sides are shuffled, and skewed
    keys are salted to spread their rows over many tasks. Keys are compared null-safely.
    """
    lookup_df = materialize(lookup_df)
    if _fits_broadcast(lookup_df):
        return join_null_safe(df, broadcast(lookup_df), keys, how)
    return _salted_join(df, lookup_df, keys, how)


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``, keeping duplicates. Keys are compared null-safely.

    If the incoming key hashes are small enough to broadcast, they prefilter the existing table during the scan, so only
    the few matches are processed further. Otherwise the keys of both sides are shuffled into tasks of bounded size.
    """
    existing_keys = existing.select(*keys)
    if _hashes_fit_broadcast(incoming):
        return join_null_safe(
            incoming,
            _filter_by_key_hash(existing_keys, incoming, keys, "left_semi").distinct(),
            keys,
            "left_anti",
        )
    flagged_dfs = [
        incoming.select(*keys, lit(True).alias("_unseen")),
        existing_keys.withColumn("_unseen", lit(False)),
    ]
    all_keys = union_all(flagged_dfs)
    is_new = every("_unseen").alias("_unseen")
    # Repartition before grouping, since map-side aggregation in the scan would hold every key of its input split.
    key_hash = _key_hash(keys, typed_as=all_keys)
    n_tasks = estimate_num_tasks(all_keys.sparkSession, all_keys.count())
    with_salts = all_keys.join(
        broadcast(_find_skewed_keys(all_keys, key_hash)),
        key_hash == col("_heavy_hash"),
        "left",
    )
    partition_id = pmod(
        F.hash(key_hash, spark_partition_id() % col("_salts")), n_tasks
    ).alias("_task")
    partitioned = with_salts.select(
        *keys, "_unseen", "_salts", partition_id
    ).repartitionById(n_tasks, col("_task"))
    partial_flags = (
        partitioned.groupBy("_task", "_salts", *keys)
        .agg(is_new)
        .filter("_unseen OR _salts IS NOT NULL")
    )
    new_keys = partial_flags.groupBy(*keys).agg(is_new).filter("_unseen")
    return join_skew_aware(incoming, new_keys.select(*keys), keys, "left_semi")


def split_by_key_hash(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` into rows that may match an incoming key and rows that cannot, without a shuffle.

    If the incoming key hashes are too large to broadcast, every row is returned as a possible match.
    """
    if not _hashes_fit_broadcast(incoming):
        return existing, existing.limit(0)
    return _filter_by_key_hash(
        existing, incoming, keys, "left_semi"
    ), _filter_by_key_hash(existing, incoming, keys, "left_anti")


def _hashes_fit_broadcast(df: DataFrame) -> bool:
    return df.count() * 2 * _WORD_BYTES <= _get_broadcast_threshold(df.sparkSession)


def _filter_by_key_hash(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = _key_hash(keys, typed_as=incoming)
    return existing.join(
        broadcast(incoming.select(key_hash.alias("_key_hash"))),
        key_hash == col("_key_hash"),
        how,
    )


def _hash_bucket(df: DataFrame, n_buckets: int) -> Column:
    return pmod(F.hash(*map(named, df.columns)), n_buckets)


def _explode_range(end: Column | int) -> Column:
    return explode(sequence(lit(0), lit(end) - 1))


def _key_hash(keys: Sequence[str], typed_as: DataFrame) -> Column:
    """Hash the join keys, cast to their types in ``typed_as``, since equal values of different types hash differently."""
    return xxhash64(
        *[named(key).try_cast(typed_as.schema[key].dataType) for key in keys]
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Measure a frame and compare it with ``spark.sql.autoBroadcastJoinThreshold``. This runs a job."""
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in df.schema),
        lit(_WORD_BYTES).cast("long"),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_broadcast_threshold(
        df.sparkSession
    )


def _estimate_field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, StringType | BinaryType):
        payload = named(field.name)
    elif isinstance(field.dataType, AtomicType):
        return _WORD_BYTES
    else:
        payload = to_json(named(field.name))
    return coalesce(octet_length(payload), lit(0)) + _WORD_BYTES


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def _find_skewed_keys(df: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hash of each skewed key as ``_heavy_hash``, and the number of salt buckets it needs as ``_salts``.

    The row count is divided into equal-sized buckets, and a key is skewed if it overflows one, so there are fewer
    skewed keys than buckets. Counts are estimated from a sample, since they affect only load balance, not correctness.
    """
    key_counts = materialize(
        df.select(key_hash.alias("_heavy_hash"))
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy("_heavy_hash")
        .count()
    )
    n_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_parallelism(df.sparkSession)
    rows_per_bucket = max(
        1.0, (key_counts.agg(F.sum("count")).first()[0] or 0) / n_buckets
    )
    return key_counts.select(
        "_heavy_hash", ceil(col("count") / rows_per_bucket).alias("_salts")
    ).filter("_salts > 1")


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting the keys reported by :func:`_find_skewed_keys`.

    The salt is a hash of the row's numeric and date columns and its input partition ID. This spreads even identical
    rows from different partitions, and stays deterministic when a task is retried.
    """
    key_hash = _key_hash(keys, typed_as=df)
    skewed_keys = _find_skewed_keys(df, key_hash)

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_salts = input_df.join(
            broadcast(skewed_keys), key_hash == col("_heavy_hash"), "left"
        )
        return with_salts.withColumn("_salt", salt).drop("_heavy_hash", "_salts")

    n_salts = coalesce("_salts", lit(1))
    hash_cols = [
        named(field.name)
        for field in df.schema
        if isinstance(field.dataType, NumericType | DateType)
    ]
    salted_df = add_salt(df, pmod(xxhash64(spark_partition_id(), *hash_cols), n_salts))
    replicated_df = add_salt(lookup_df, _explode_range(n_salts))
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")
