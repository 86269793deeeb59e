"""Tests for Spark physical plans: column pruning, predicate pushdown and data reduction before shuffles."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyweir.operators.ranking import sort_rows
from tallyweir.plans.corpus import language
from tallyweir.plans.gauges import calendar, distribution, floods, ingest
from tallyweir.plans.lexicon import morphology, statistics
from tallyweir.plans.loans import popularity
from tallyweir.plans.quality import profiles
from tallyweir.runtime import spread


@pytest.fixture(autouse=True)
def static_plans(configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.maxMetadataStringLength", 10_000)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(df: DataFrame) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (floods.alert_stats, {"location_code", "record_date", "water_level_mm"}),
        (calendar.missing_periods, {"location_code", "record_date"}),
        (popularity.author_variants, {"year", "author", "nb_loans"}),
        (language.clean_texts, {"row_id", "text_content"}),
        (morphology.neighbour_density, {"word"}),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, report, columns):
    assert get_scanned_columns(report(spark, small_dir)) == columns


def test_threshold_filters_are_pushed_down(spark, small_dir):
    assert "GreaterThan(water_level_mm,6000.0)" in get_physical_plan(
        floods.alert_episodes(spark, small_dir)
    )
    assert "GreaterThanOrEqual(water_level_mm," in get_physical_plan(
        floods.extreme_levels(spark, small_dir)
    )


def test_year_filters_are_pushed_down_as_date_ranges(spark, small_dir):
    comparison_df = calendar.compare_chosen_years(spark, small_dir, (2022, 2024, 2025))
    pushed_filters = re.search(r"PushedFilters: .*", get_physical_plan(comparison_df))
    for start_year, end_year in ((2022, 2022), (2024, 2025)):
        bounds = f"GreaterThanOrEqual(record_date,{start_year}-01-01),LessThanOrEqual(record_date,{end_year}-12-31)"
        assert bounds in pushed_filters[0]
    assert "GreaterThanOrEqual(record_date,1910-01-01)" in get_physical_plan(
        calendar.compare_chosen_years(spark, small_dir)
    )


@pytest.mark.parametrize(
    "report", [floods.record_levels, popularity.top_lists, popularity.leaderboards]
)
def test_top_k_limit_is_applied_before_shuffle(spark, small_dir, report):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(report(spark, small_dir))
    )


def test_history_is_semi_joined_without_shuffle(spark, small_dir):
    plan = get_physical_plan(ingest.new_rows(spark, small_dir))
    between_join_and_scan = re.search(
        r"LeftSemi(.*?)gauge_history", plan, re.DOTALL
    ).group(1)
    assert "Exchange" not in between_join_and_scan


def test_definitions_are_not_shuffled_when_only_their_count_is_needed(spark, small_dir):
    assert "min_by(definitions" not in get_physical_plan(
        statistics.polysemy_by_gender(spark, small_dir)
    )


def test_daily_grid_uses_two_shuffles_and_one_sort(spark, small_dir):
    plan = get_physical_plan(calendar.daily_grid(spark, small_dir))
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Join")) == (
        2,
        1,
        0,
    )


def test_column_profile_scans_each_table_once(spark, small_dir):
    assert get_physical_plan(profiles.column_profile(spark, small_dir)).count(
        "FileScan"
    ) == len(profiles.DATASETS)


def test_sort_splits_hot_key_across_partitions(spark):
    df = spark.range(0, 40_000, numPartitions=16).select(
        when(col("id") % 10 == 0, col("id")).alias("key")
    )
    assert max(sort_rows(df, ["key"]).rdd.glom().map(len).collect()) < 16_000


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        spread(spark.range(0, 100, numPartitions=1), "id").rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in get_physical_plan(
        spread(spark.range(0, 100, numPartitions=parallelism), "id")
    )


def test_distribution_shape_uses_value_counts_without_rescanning_source(
    spark, small_dir
):
    assert not get_scanned_columns(distribution.distribution_shape(spark, small_dir))
