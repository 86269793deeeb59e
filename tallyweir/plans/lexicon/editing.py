"""Reports for lexicon editors: data quality checks, entries to review and lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, lower, when

from tallyweir.functions.strings import (
    empty_to_null,
    is_non_empty,
    null_to_empty,
    strip,
)
from tallyweir.functions.words import is_alphabetic
from tallyweir.operators.duplicates import find_duplicate_rows
from tallyweir.operators.profiling import coverage, describe_categorical, metric_report
from tallyweir.operators.quantiles import filter_by_quantile
from tallyweir.operators.ranking import sample_rows, top_rows
from tallyweir.plans.lexicon import dataset
from tallyweir.plans.lexicon.dataset import GENDERS, read_entries
from tallyweir.sources.tables import read_table


def count_word_list_violations(raw_df: DataFrame) -> DataFrame:
    """Count the rows of a raw word list that have an empty word, and those that duplicate an earlier word."""
    word_counts_df = raw_df.groupBy(strip("word").alias("word")).agg(
        count("*").alias("copies")
    )
    copies, zero = col("copies"), lit(0)
    return metric_report(
        word_counts_df,
        {
            "empty_words": coalesce(F.sum(when(~is_non_empty("word"), copies)), zero),
            "duplicate_words": coalesce(
                F.sum(when(is_non_empty("word"), copies - 1)), zero
            ),
        },
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule violations and field coverage for review before the lexicon is published."""
    raw_df = read_table(spark, data_dir, "lexicon")
    has_lemma = col("base_form").isNotNull()
    has_frequency = col("frequency_index").isNotNull()
    metrics = {
        "entries": count("*"),
        "missing_frequency": count_if(~has_frequency),
        "missing_base_form": count_if(~has_lemma),
        "base_mismatch": count_if(lower("base_form") != lower("word")),
        "non_alphabetic": count_if(~is_alphabetic("word")),
        "transcription_pct": coverage(is_non_empty("phonological_transcription")),
        "base_form_pct": coverage(has_lemma),
        "frequency_pct": coverage(has_frequency),
        "gender_pct": coverage(col("gender").isin(*GENDERS)),
        "reliability_pct": coverage(has_lemma & has_frequency),
        "inflected_pct": coverage(~col("base_form").eqNullSafe(col("word"))),
    }
    return count_word_list_violations(raw_df).union(
        metric_report(dataset.clean_entries(raw_df), metrics)
    )


def field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count, distinct count and most frequent value of gender, lemma and transcription."""
    transcription = empty_to_null("phonological_transcription").alias(
        "phonological_transcription"
    )
    return describe_categorical(
        dataset.materialize_entries(
            spark, data_dir, "gender", "base_form", transcription
        )
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of duplicated words, for review before deduplication drops all but the first."""
    raw_df = read_table(spark, data_dir, "lexicon").withColumn("word", strip("word"))
    return find_duplicate_rows(raw_df.filter(is_non_empty("word")), ["word"])


def entry_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each entry's completeness and flag alphabetic words and likely irregular forms."""
    checks = dataset.quality_check_features()
    return read_entries(spark, data_dir).withColumns(checks).select("word", *checks)


def outlier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's outlier score from its spelling, definition and frequency features."""
    entries_df = read_entries(spark, data_dir).select(
        "word", "definitions", "num_senses", "frequency_index"
    )
    return dataset.with_outlier_score(entries_df).select("word", "outlier_score")


def sample(
    spark: SparkSession, data_dir: str, size: int = 5000, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of exact size, for proofreading and scatter plots."""
    return sample_rows(
        read_entries(spark, data_dir).select("entry_id", "word", "definitions"),
        ["word"],
        size,
        seed,
    )


def rarest_words(
    spark: SparkSession, data_dir: str, quantile: float = 0.1
) -> DataFrame:
    """Return the words whose frequency is at or below the given quantile."""
    entries_df = dataset.materialize_entries(spark, data_dir, "word", "frequency_index")
    return filter_by_quantile(entries_df, "frequency_index", quantile, upper=False)


def suffix_search(
    spark: SparkSession, data_dir: str, suffix: str = "ette", limit: int = 500
) -> DataFrame:
    """Return the first ``limit`` words ending in ``suffix``, with the total match count in ``n_matches``."""
    matches_df = read_entries(spark, data_dir).filter(col("word").endswith(suffix))
    return top_rows(matches_df, [col("entry_id")], limit).select(
        "entry_id",
        "word",
        "base_form",
        "gender",
        "frequency_index",
        null_to_empty("definitions").alias("definitions"),
        matches_df.agg(count("*")).scalar().alias("n_matches"),
    )
