"""Tests that results are unchanged after executor loss and that temporary copies are cleaned up."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from tallyweir.operators.joins import join_skew_aware
from tallyweir.plans.corpus import structure
from tallyweir.plans.gauges import floods
from tallyweir.plans.loans import concentration, popularity
from tallyweir.sources.tables import parquet_copy
from tests.comparison import assert_same_rows, rows


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when the executor holding them is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def get_input_dir(df: DataFrame) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


@pytest.mark.parametrize(
    "report",
    [
        popularity.branch_titles,
        structure.missingness_map,
        concentration.lorenz_curve,
        floods.zscore_outliers,
    ],
)
def test_report_recomputes_same_rows_after_executor_loss(
    spark, configure, small_dir, report
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    result_df = report(spark, small_dir)
    before = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.toArrow(), before)


def test_salted_join_partitioning_is_stable_after_executor_loss(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(0, 20_000, numPartitions=8).withColumn(
        "key", when(col("id") % 2 == 0, col("id"))
    )
    joined_df = join_skew_aware(df, df.groupBy("key").count(), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    before = rows(joined_df)
    simulate_executor_loss(spark)
    assert rows(joined_df) == before


def test_parquet_copy_survives_executor_loss_and_is_deleted_on_exit(spark):
    with parquet_copy(spark.range(3)) as outer_df:
        with pytest.raises(OSError, match="disk full"), parquet_copy(
            spark.range(5)
        ) as inner_df:
            inner_dir = get_input_dir(inner_df)
            raise OSError("disk full")
        simulate_executor_loss(spark)
        assert not inner_dir.exists()
        assert outer_df.count() == 3
    assert not get_input_dir(outer_df).exists()


def test_parquet_copy_limits_rows_per_partition(spark):
    with parquet_copy(
        spark.range(0, 17_000_000, numPartitions=1).select((col("id") % 2).alias("bit"))
    ) as copy_df:
        partition_stats = (
            copy_df.groupBy(spark_partition_id())
            .agg(count("*").alias("n"), F.sum("bit").alias("ones"))
            .collect()
        )
    assert (
        sum(row.n for row in partition_stats),
        sum(row.ones for row in partition_stats),
    ) == (17_000_000, 8_500_000)
    assert max(row.n for row in partition_stats) <= 2_000_000
