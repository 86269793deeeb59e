"""Tests for rankings, running totals and quantiles, checked against an in-memory sort."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    spark_partition_id,
)

from tallyweir.operators import concentration, ordering, quantiles, ranking
from tallyweir.plans.corpus import structure
from tallyweir.sources.tables import read_table
from tests.comparison import rows

QUANTILE_LEVELS = {
    "lowest": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "p99": 0.99,
    "highest": 1.0,
}


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    groups=st.lists(
        st.lists(
            st.floats(-1e100, 1e100) | st.sampled_from([0.0, 1.0, 1 + 1e-9]), min_size=1
        ),
        min_size=3,
        max_size=12,
    )
)
def test_exact_quantiles_match_numpy(spark, groups):
    records = [
        (i or None, value)
        for i, group in enumerate(groups)
        for value in [*group, None, float("nan")]
    ]
    result_df = quantiles.exact_quantiles(
        spark.createDataFrame(records, "key int, value double"),
        "value",
        QUANTILE_LEVELS,
        ["key"],
    )
    for (_, *actual), group in zip(rows(result_df), groups, strict=True):
        assert actual == pytest.approx(
            np.quantile(group, list(QUANTILE_LEVELS.values())),
            abs=1e-12 * max(map(abs, group)),
        )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_exact_quantiles_distinguish_adjacent_floats(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    adjacent_floats = [6100 + step * np.spacing(6100.0) for step in range(400)]
    groups = {
        None: [*adjacent_floats, *adjacent_floats, 6100.001, 6100 + 1e-8, -3.0],
        "below zero": [-value for value in adjacent_floats],
    }
    df = spark.createDataFrame(
        [(key, float(v)) for key in groups for v in groups[key]],
        "key string, value double",
    )
    for key, *actual in quantiles.exact_quantiles(
        df, "value", QUANTILE_LEVELS, ["key"]
    ).collect():
        assert (
            actual
            == np.quantile(groups.pop(key), list(QUANTILE_LEVELS.values())).tolist()
        )
    assert not groups


def test_running_totals_spread_clustered_values_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    df = spark.range(16_000).withColumn("value", 6100 + col("id") * 1e-9)
    totals_df = ordering.with_running_totals(df, [col("value")], {"sum": col("id")})
    by_partition = totals_df.withColumn("task", spark_partition_id()).groupBy("task")
    correct_counts = [
        count
        for _, count in by_partition.agg(
            count_if(expr("2 * sum = id * (id + 1)"))
        ).collect()
    ]
    assert sum(correct_counts) == 16_000
    assert max(correct_counts) < 0.25 * 16_000


def test_quantile_at_integer_rank_is_not_interpolated(spark):
    thirds_df = spark.range(36).select((col("id") / 3).alias("value"))
    assert quantiles.quantile_values(thirds_df, "value", [0.2, 0.6]) == [7 / 3, 21 / 3]
    assert quantiles.quantile_values(spark.range(7), "id", [1 / 3, 2 / 3]) == [2, 4]


def test_exact_quantiles_treat_weights_as_frequencies(spark):
    counts_df = spark.createDataFrame([(1, 1), (2, 2), (10, 1)], "value int, n bigint")
    assert rows(
        quantiles.exact_quantiles(counts_df, "value", {"q": 0.75}, weight=col("n"))
    ) == [(4.0,)]


def test_quantile_bins_keep_ties_together(spark):
    df = spark.createDataFrame(
        [(value,) for value in [None, 1, 1, 1, 1, 1, 1, 2, 3]], "value int"
    )
    assert dict(
        df.select("value", quantiles.numbered_quantile_bin(df, "value", 4)).collect()
    ) == {
        None: 1,
        1: 1,
        2: 2,
        3: 2,
    }
    bin_label = quantiles.named_quantile_bin(df, "value", ["a", "b", "c", "d"])
    assert dict(df.select("value", bin_label).collect()) == {
        None: None,
        1: "c",
        2: "d",
        3: "d",
    }


def test_row_numbers_are_consecutive_for_group_spanning_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 9)
    items = [(None if i < 700 else i % 3, i % 5, f"n{i}") for i in range(1000)]
    df = spark.createDataFrame(items, "key int, score int, name string")
    expected = []
    for key in (None, 0, 1, 2):
        group = sorted(
            (item for item in items if item[0] == key),
            key=lambda item: (-item[1], item[2]),
        )
        expected += [
            (*item, rank, len(group)) for rank, item in enumerate(group, start=1)
        ]
    assert set(
        rows(
            ordering.with_row_numbers(
                df, ranking.order_by_score_desc("score", "name"), ["key"]
            )
        )
    ) == set(expected)


def test_explode_positions_splits_large_range_across_partitions(spark):
    positions_df = ordering.explode_positions(
        spark.range(1), lit(1), lit(250_001), "at"
    )
    stats_df = positions_df.withColumn("task", spark_partition_id()).agg(
        F.count("*"), count_distinct("at"), F.max("at"), count_distinct("task")
    )
    assert rows(stats_df) == [(250_001, 250_001, 250_001, 4)]


def test_top_rows_match_below_and_above_window_group_limit(spark, configure):
    df = spark.range(300).select("id", (col("id") % 3).alias("key"))
    below_limit_df = ranking.top_rows(df, [desc("id")], 40, ["key"])
    expected = rows(below_limit_df)
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 10)
    above_limit_df = ranking.top_rows(df, [desc("id")], 40, ["key"])
    assert above_limit_df.dtypes == below_limit_df.dtypes
    assert (
        rows(above_limit_df)
        == expected
        == [(i, i % 3, (299 - i) // 3 + 1) for i in range(180, 300)]
    )


def test_extreme_rows_match_full_sort_with_ties_and_small_groups(spark):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.normal(size=3000),
        None: rng.integers(0, 9, 500),
        "flat": [0] * 50,
        "short": [2, 1],
    }
    items = [
        (key, i, float(value))
        for key, values in groups.items()
        for i, value in enumerate(values)
    ]
    expected = set()
    for key in groups:
        for side, sign, k in (("highest", -1, 7), ("lowest", 1, 4)):
            ranked = sorted(
                (item for item in items if item[0] == key),
                key=lambda item: (sign * item[2], item[1]),
            )
            expected |= {
                (*item, side, rank) for rank, item in enumerate(ranked[:k], start=1)
            }
    df = spark.createDataFrame(items, "key string, id int, value double")
    actual = rows(ranking.extreme_rows(df, "value", [col("id")], 7, 4, ["key"]))
    assert (set(actual), len(actual)) == (expected, len(expected))


def test_sort_rows_puts_nulls_last(spark):
    df = spark.createDataFrame([(None, 1), (2, None), (2, 1), (1, 5)], "a int, b int")
    assert list(map(tuple, ranking.sort_rows(df, ["a", "b"]).collect())) == [
        (1, 5),
        (2, 1),
        (2, None),
        (None, 1),
    ]


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    population_df = spark.range(20_000)
    sampled_rows = rows(ranking.sample_rows(population_df, ["id"], 5000, seed=1))
    assert len(set(sampled_rows)) == 5000
    assert all(
        1100 <= count <= 1400
        for count in np.bincount([row_id // 5000 for (row_id,) in sampled_rows])
    )
    assert sampled_rows == rows(
        ranking.sample_rows(
            population_df.orderBy(desc("id")).repartition(7), ["id"], 5000, seed=1
        )
    )
    assert sampled_rows != rows(
        ranking.sample_rows(population_df, ["id"], 5000, seed=2)
    )
    assert ranking.sample_rows(spark.range(3), ["id"], 5000, seed=1).count() == 3


def test_corpus_sample_returns_full_rows_without_replacement(spark, odd_dir):
    corpus_rows = rows(read_table(spark, odd_dir, "game_texts"))
    sampled_rows = rows(structure.sample(spark, odd_dir, size=20))
    assert len(set(sampled_rows)) == 20 and set(sampled_rows) < set(corpus_rows)
    assert (
        rows(structure.sample(spark, odd_dir, size=len(corpus_rows) + 1)) == corpus_rows
    )


def test_lorenz_curve_and_gini(spark):
    totals_df = spark.createDataFrame(
        [("a", 3), ("a", 1), ("a", 4), ("a", 2), ("zero", 0), ("zero", 0)],
        "key string, total bigint",
    )
    expected_curve = [
        ("a", point, point / 4, share, 0.25)
        for point, share in enumerate([0, 0.1, 0.3, 0.6, 1])
    ]
    assert rows(concentration.lorenz_curve(totals_df, "total", ["key"])) == [
        *expected_curve,
        ("zero", 0, 0, 0, 0),
    ]


def test_pareto_head_size_counts_rows_beyond_top_k(spark):
    totals_df = spark.range(1000).withColumn("total", lit(5))
    assert rows(concentration.pareto_table(totals_df, "id", "total", k=2)) == [
        (0, 5, 1, 0.001, 10),
        (1, 5, 2, 0.002, 10),
    ]
