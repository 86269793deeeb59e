"""Reports on the distributions of frequency, word length and definition size."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators.crosstabs import capped_distribution
from tallyweir.operators.histograms import density_curve, histogram
from tallyweir.operators.ranking import order_by_score_desc, top_rows
from tallyweir.operators.summaries import describe_numeric, unpivot_measures
from tallyweir.operators.text import with_lexical_diversity
from tallyweir.plans.lexicon.dataset import materialize_entries, read_entries
from tallyweir.runtime import materialize


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise frequency, word length, sense count, and definition length and diversity, with exact quartiles."""
    measure_cols = [
        "frequency_index",
        "word_len",
        "num_senses",
        "def_char_len",
        "def_token_len",
        "def_diversity",
    ]
    features_df = with_lexical_diversity(
        read_entries(spark, data_dir), "definitions", prefix="def"
    )
    return describe_numeric(
        unpivot_measures(materialize(features_df.select(*measure_cols)), measure_cols),
        "value",
        ["measure"],
    )


def numeric_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute equal-width histograms of frequency and word length."""
    return histogram(
        materialize_entries(spark, data_dir, "frequency_index", "word_len"), bins
    )


def frequency_density(
    spark: SparkSession, data_dir: str, num_points: int = 200
) -> DataFrame:
    """Estimate a smoothed density curve of frequency per gender, to compare word rarity between genders."""
    gendered_df = materialize_entries(
        spark, data_dir, "gender", "frequency_index"
    ).dropna()
    return density_curve(
        gendered_df, "frequency_index", ["gender"], num_points
    ).withColumnRenamed("x", "frequency_index")


def sense_counts(spark: SparkSession, data_dir: str, cap: int = 8) -> DataFrame:
    """Count words by number of senses, grouping those with ``cap`` or more into one bucket."""
    distribution_df = capped_distribution(
        read_entries(spark, data_dir), "num_senses", cap
    )
    return distribution_df.withColumnsRenamed({"level": "senses", "n_rows": "n_words"})


def most_polysemous(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` words with the most senses."""
    entries_df = read_entries(spark, data_dir).select("word", "gender", "num_senses")
    return top_rows(entries_df, order_by_score_desc("num_senses", "word"), top_n)
