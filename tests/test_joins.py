"""Tests for joins and deduplication, with and without broadcast joins and with skewed keys."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tallyweir import runtime
from tallyweir.operators import duplicates, joins
from tallyweir.operators.reshaping import union_sources
from tests.comparison import rows
from tests.task_metrics import recorded_tasks


@pytest.fixture(params=["10MB", "-1"])
def either_strategy(request, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", request.param)


def test_filter_new_rows_compares_typed_keys_null_safely(spark, either_strategy):
    day1, day2 = date(2026, 1, 15), date(2026, 1, 17)
    existing_df = spark.createDataFrame(
        [("A", day1, 5800), ("A", day1, 5800), (None, None, None), ("Z", day1, 0)],
        "s string, d date, v int",
    )
    matching_rows = [("A", day1, 5800.0), (None, None, None), ("Z", day1, -0.0)]
    new_rows = [
        ("A", None, 5800.0),
        ("A", day1, 5801.0),
        ("B", day2, 6100.0),
        ("B", day2, 6100.0),
    ]
    incoming_df = spark.createDataFrame(
        matching_rows + new_rows, "s string, d date, v double"
    )
    assert (
        rows(joins.filter_new_rows(incoming_df, existing_df, ["s", "d", "v"]))
        == new_rows
    )


def test_filter_new_rows_handles_wider_existing_key_type(spark, either_strategy):
    existing_df = spark.createDataFrame([(1.0,), (2.5,), (1e30,)], "v double")
    assert rows(
        joins.filter_new_rows(
            spark.createDataFrame([(1,), (2,)], "v int"), existing_df, ["v"]
        )
    ) == [(2,)]


def test_filter_new_rows_bounds_task_size_without_broadcast(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(runtime, "_ROWS_PER_TASK", 4000)
    existing_df = spark.range(0, 96_000, numPartitions=16).select(
        when(col("id") % 3 > 0, col("id") / 2).alias("v")
    )
    incoming_df = spark.createDataFrame([(None,), (0.5,), (1.5,), (1.5,)], "v double")
    with recorded_tasks(spark) as tasks:
        assert rows(joins.filter_new_rows(incoming_df, existing_df, ["v"])) == [
            (1.5,),
            (1.5,),
        ]
    assert max(task.rows_fetched for task in tasks) < 15_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_each_row_exactly_once(spark, either_strategy, how):
    keys = [None] * 400 + ["hot"] * 500 + [f"k{i}" for i in range(100)]
    df = spark.createDataFrame([(key,) for key in keys], "key string").repartition(8)
    summary_df = df.groupBy("key").count().filter(~col("key").eqNullSafe("k0"))
    key_counts = Counter(keys)
    expected = Counter((key, key_counts[key]) for key in keys if key != "k0") + Counter(
        [("k0", None)] * (how == "left")
    )
    assert (
        Counter(rows(joins.join_skew_aware(df, summary_df, ["key"], how))) == expected
    )


@pytest.mark.parametrize("listed", ["true", "key IS NOT NULL"])
def test_skew_aware_join_spreads_matched_and_unmatched_hot_keys(
    spark, configure, listed
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    df = spark.range(0, 64_000, numPartitions=32).select(
        when(col("id") % 2 == 0, col("id")).alias("key")
    )
    joined_df = joins.join_skew_aware(
        df, df.groupBy("key").count().filter(listed), ["key"], "left"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 64_000
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


@pytest.mark.parametrize("n_categories", [0, 3, 4, 20])
def test_cross_join_categories_is_complete_below_and_above_pivot_limit(
    spark, configure, n_categories
):
    configure("spark.sql.pivotMaxValues", 3)
    keys = [None, "a", "a"]
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    grid_df = joins.cross_join_categories(
        df, spark.range(n_categories).toDF("category")
    )
    assert Counter(rows(grid_df)) == Counter(
        (key, category) for key in keys for category in range(n_categories)
    )


def test_split_by_key_hash_preserves_rows_without_false_negatives(
    spark, either_strategy
):
    existing_df = spark.createDataFrame(
        [(None, 1), ("a", 2), ("a", 3), ("b", 4)], "key string, value int"
    )
    affected_df, unaffected_df = joins.split_by_key_hash(
        existing_df, spark.createDataFrame([(None,), ("a",), ("a",)], ["key"]), ["key"]
    )
    assert rows(affected_df.union(unaffected_df)) == rows(existing_df)
    assert rows(unaffected_df) == (
        []
        if spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
        else [("b", 4)]
    )


def test_deduplicate_by_key_does_not_mix_values_across_rows(spark):
    df = spark.createDataFrame(
        [(2, None, "b"), (1, None, None), (3, "k", "c"), (4, "k", None)],
        "at int, key string, value string",
    )
    assert rows(duplicates.deduplicate_by_key(df, ["key"], "at")) == [
        (1, None, None),
        (3, "k", "c"),
    ]
    assert rows(duplicates.deduplicate_by_key(df, ["key"], "at", last=True)) == [
        (2, None, "b"),
        (4, "k", None),
    ]


def test_duplicates_are_counted_and_listed(spark, either_strategy):
    df = spark.createDataFrame(
        [(None, 1), (None, 1), (None, 2), ("", 1)], "key string, value int"
    )
    assert rows(duplicates.count_duplicates(df)) == [(4, 1, 2, 1)]
    assert rows(duplicates.count_duplicates(df, ["key"])) == [(4, 1, 3, 2)]
    assert rows(duplicates.find_duplicate_rows(df, ["key"])) == [
        (None, 1, 3),
        (None, 1, 3),
        (None, 2, 3),
    ]


def test_union_sources_aligns_columns_by_name(spark):
    sources = {
        "x": spark.createDataFrame([(1, 2)], "a int, b int"),
        "y": spark.createDataFrame([(3,)], "b int"),
    }
    assert rows(union_sources(sources, "source")) == [("x", 1, 2), ("y", None, 3)]
