"""Cleaning of the raw word list, and feature definitions shared by the lexicon reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallyweir.functions import words
from tallyweir.functions.parsing import parse_number
from tallyweir.functions.strings import empty_to_null, is_non_empty, strip
from tallyweir.functions.text import sense_count
from tallyweir.operators import spelling
from tallyweir.operators.duplicates import deduplicate_by_key
from tallyweir.operators.outliers import outlier_score
from tallyweir.operators.quantiles import named_quantile_bin, numbered_quantile_bin
from tallyweir.operators.text import with_lexical_diversity
from tallyweir.runtime import materialize, spread
from tallyweir.sources.tables import parquet_copy, read_table

GENDERS = ("m", "f")
LENGTH_BINS = ("short", "medium", "long", "very long")
_FREQUENCY_BINS = 5
_NUM_COMMON_CHARACTERS = 20
_UNUSUAL_SPELLING_PENALTY = 0.5
_OUTLIER_FEATURES = (
    "neighbours",
    "complexity",
    "def_char_len",
    "def_token_len",
    "num_senses",
    "frequency_index",
)


def clean_entries(raw_df: DataFrame) -> DataFrame:
    """Clean and deduplicate by word, keeping the first row in file order, and add ``word_len`` and ``num_senses``.

    Trims the word and lemma, converts an empty lemma or gender to null, and parses the frequency as a number.
    """
    # Count senses before deduplicating so reports that need only the count can prune the definitions before the shuffle.
    trimmed_df = raw_df.withColumns(
        {"word": strip("word"), "num_senses": sense_count("definitions")}
    )
    deduplicated_df = deduplicate_by_key(
        trimmed_df.filter(col("word") != ""), ["word"], "entry_id"
    )
    return spread(deduplicated_df, "word", scan=raw_df).withColumns(
        {
            "gender": empty_to_null("gender"),
            "base_form": empty_to_null(strip("base_form")),
            "frequency_index": parse_number("frequency_index"),
            "word_len": length("word"),
        }
    )


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lexicon table from ``data_dir`` and apply :func:`clean_entries`."""
    return clean_entries(read_table(spark, data_dir, "lexicon"))


def materialize_entries(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Materialize the given entry columns so that multi-pass reports deduplicate only once."""
    return materialize(read_entries(spark, data_dir).select(*columns))


def length_bin(entries_df: DataFrame) -> Column:
    """Return an expression for the label of a word's length quartile within ``entries_df``."""
    return named_quantile_bin(entries_df, "word_len", LENGTH_BINS)


def frequency_bin(entries_df: DataFrame) -> Column:
    """Return an expression for the number of a word's frequency quintile within ``entries_df``."""
    return numbered_quantile_bin(entries_df, "frequency_index", _FREQUENCY_BINS)


def phonetic_features() -> dict[str, Column]:
    """Return expressions for phonetic features estimated from a word's spelling."""
    return {
        "vc_pattern": words.vowel_consonant_pattern("word"),
        "syllables": words.syllable_count("word"),
        "stress": words.stress_position("word"),
    }


def quality_check_features() -> dict[str, Column]:
    """Return expressions for editorial checks: alphabetic spelling, entry completeness and likely irregular forms."""
    completeness_checks = [
        is_non_empty("phonological_transcription"),
        col("base_form").isNotNull(),
        col("gender").isin(*GENDERS),
        col("frequency_index").isNotNull(),
    ]
    penalty = when(
        words.has_special_characters("word"), _UNUSUAL_SPELLING_PENALTY
    ).otherwise(0.0)
    return {
        "is_alpha": words.is_alphabetic("word"),
        "provenance_score": sum(
            when(check, 1.0).otherwise(0.0) for check in completeness_checks
        )
        - penalty,
        "likely_irregular": words.is_irregular_form("word", "base_form"),
    }


def with_spelling_complexity(entries_df: DataFrame) -> DataFrame:
    """Add spelling complexity, treating the definitions' most frequent letters as common. Scans the input twice."""
    common_chars = spelling.most_common_characters(
        entries_df, "definitions", _NUM_COMMON_CHARACTERS
    )
    return spelling.with_spelling_complexity(entries_df, "word", common_chars)


def with_outlier_score(entries_df: DataFrame) -> DataFrame:
    """Add the features that depend on the whole lexicon, and the ``outlier_score`` derived from them."""
    with parquet_copy(entries_df) as staged_df:
        enriched_df = with_lexical_diversity(
            with_spelling_complexity(staged_df), "definitions", prefix="def"
        )
        features_df = materialize(
            enriched_df.join(spelling.count_edit_neighbours(staged_df, "word"), "word")
        )
    return features_df.withColumn(
        "outlier_score", outlier_score(features_df, _OUTLIER_FEATURES)
    )
