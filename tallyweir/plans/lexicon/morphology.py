"""Morphology reports: characters, affixes, compounds, inflections, edit-distance neighbours and phonotactics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, levenshtein, row_number, substring

from tallyweir.functions import words
from tallyweir.operators import spelling
from tallyweir.operators.ranking import order_by_score_desc, top_rows, with_top_rank
from tallyweir.operators.reshaping import union_sources
from tallyweir.operators.summaries import distinct_count_distribution
from tallyweir.plans.lexicon import dataset
from tallyweir.plans.lexicon.dataset import read_entries

AFFIX_SIZES = range(1, 5)
_LONG_WORD_LENGTH = 12


def char_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top characters in words and definitions, all first letters, and the top character n-grams by count."""
    entries_df = read_entries(spark, data_dir)
    sort_order = order_by_score_desc("occurrences", "gram")
    # There is at most one row per Unicode code point, so ranking with an unpartitioned window is safe.
    first_letters_df = entries_df.groupBy(substring("word", 1, 1).alias("gram")).agg(
        count("*").alias("occurrences")
    )
    rankings = {
        "word_chars": top_rows(
            spelling.count_chars(entries_df, "word"), sort_order, 50
        ),
        "definition_chars": top_rows(
            spelling.count_chars(entries_df, "definitions"), sort_order, 30
        ),
        "first_letters": first_letters_df.withColumn(
            "place", row_number().over(Window.orderBy(*sort_order))
        ),
        "word_ngrams": top_rows(
            spelling.count_char_ngrams(entries_df, "word", sizes=range(2, 6)),
            sort_order,
            200,
        ),
    }
    return union_sources(rankings, "list_name").select(
        "list_name", "place", "gram", "occurrences"
    )


def affix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per prefix and suffix of up to four characters."""
    return spelling.count_affixes(read_entries(spark, data_dir), "word", AFFIX_SIZES)


def suffixes_by_gender(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` suffixes for each grammatical gender and suffix length."""
    suffixes_df = spelling.top_suffixes_by_class(
        read_entries(spark, data_dir), "word", "gender", sizes=(2, 3, 4), k=top_n
    )
    return suffixes_df.select(
        "suffix_len", "gender", "place", "suffix", "n_words", "percent"
    )


def inflected_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries whose word differs from its lemma, with the Levenshtein distance between the two."""
    inflected_df = read_entries(spark, data_dir).filter(col("word") != col("base_form"))
    return inflected_df.select(
        "word", "base_form", levenshtein("word", "base_form").alias("edits")
    )


def inflection_counts(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """Count the inflected forms of each lemma, and the number of lemmas with that same count."""
    lemmas_df = distinct_count_distribution(
        read_entries(spark, data_dir), "base_form", "word"
    )
    return with_top_rank(
        lemmas_df, "n_members", ["base_form"], top_n
    ).withColumnsRenamed({"n_members": "n_forms", "n_keys": "lemmas_with_count"})


def neighbour_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word, count the other words in the lexicon at edit distance 1."""
    return spelling.count_edit_neighbours(read_entries(spark, data_dir), "word")


def spelling_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each word's spelling complexity from its consonant clusters and letters that are rare in the definitions."""
    scored_df = dataset.with_spelling_complexity(read_entries(spark, data_dir))
    return scored_df.select(
        "word", "uncommon_letters", "clusters", "consonants", "complexity"
    )


def compound_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hyphenated and long words as possible compounds, and split every word into candidate parts."""
    return read_entries(spark, data_dir).select(
        "word",
        col("word").contains("-").alias("is_hyphenated"),
        (col("word_len") >= _LONG_WORD_LENGTH).alias("is_long"),
        words.compound_parts("word").alias("compound_parts"),
    )


def phonotactics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each word's vowel-consonant pattern, syllable count and stress position from its spelling."""
    features = dataset.phonetic_features()
    return read_entries(spark, data_dir).withColumns(features).select("word", *features)
