"""Concentration of loans across list entries, titles and authors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyweir.operators import concentration, histograms, summaries
from tallyweir.operators.outliers import is_iqr_outlier, log_zscore
from tallyweir.operators.reshaping import explode_variants, create_local_df, variant
from tallyweir.plans.loans.dataset import read_attributed_loans


def count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of loan counts per media type, including upper percentiles for the long tail."""
    percentiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
    return summaries.describe_numeric(
        read_attributed_loans(spark, data_dir), "nb_loans", ["media_type"], percentiles
    )


def branch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total loans per library branch, with the mean and median across branches."""
    totals = (
        read_attributed_loans(spark, data_dir)
        .groupBy("library")
        .agg(F.sum("nb_loans").alias("loans"))
    )
    return summaries.with_mean_and_median(totals, "loans")


def unusual_counts(
    spark: SparkSession, data_dir: str, z_limit: float = 3.0
) -> DataFrame:
    """Return entries whose loan count is an outlier by the IQR rule or by log-scale z-score."""
    loans = read_attributed_loans(spark, data_dir)
    z_score = log_zscore(loans, "nb_loans")
    flagged = loans.select(
        "row_id",
        "nb_loans",
        is_iqr_outlier(loans, "nb_loans").alias("iqr_outlier"),
        coalesce(F.abs(z_score) > z_limit, lit(False)).alias("z_outlier"),
        z_score.alias("z_score"),
    )
    return flagged.filter(col("iqr_outlier") | col("z_outlier"))


def log_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Return a histogram of the long-tailed loan counts using log-spaced bins."""
    return histograms.log_histogram(
        read_attributed_loans(spark, data_dir), "nb_loans", bins
    )


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full Lorenz curves and Gini coefficients of loans per title and per author."""
    loans = read_attributed_loans(spark, data_dir)
    dimensions = ("title", "author")
    if loans.isEmpty():
        schema = "dimension string, point_no bigint, key_share double, loan_share double, gini double"
        return create_local_df(
            spark, [(name, 0, 0.0, 0.0, 0.0) for name in dimensions], schema
        )
    variants = [variant(dimension=name, label=col(name)) for name in dimensions]
    totals = (
        explode_variants(loans, *variants)
        .groupBy("dimension", "label")
        .agg(F.sum("nb_loans").alias("loans"))
    )
    return concentration.lorenz_curve(totals, "loans", ["dimension"]).withColumnRenamed(
        "value_share", "loan_share"
    )


def yearly_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gini coefficient of loans per title for each year, to track concentration over time."""
    totals = (
        read_attributed_loans(spark, data_dir)
        .groupBy("year", "title")
        .agg(F.sum("nb_loans").alias("loans"))
    )
    return concentration.gini(totals, "loans", ["year"])


def pareto_titles(spark: SparkSession, data_dir: str, places: int = 20) -> DataFrame:
    """Return the most borrowed titles with their cumulative share of all loans."""
    totals = (
        read_attributed_loans(spark, data_dir)
        .groupBy("title")
        .agg(F.sum("nb_loans").alias("loans"))
    )
    return concentration.pareto_table(
        totals, "title", "loans", places, head_share=0.01
    ).select(
        "place",
        "title",
        "loans",
        "cum_share",
        col("keys_in_head").alias("titles_in_first_percent"),
    )
