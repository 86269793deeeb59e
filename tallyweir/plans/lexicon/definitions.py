"""Text analysis of the definitions: senses, hypernyms, n-grams, collocations and content words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from tallyweir.functions.text import hypernym, letter_tokens
from tallyweir.operators import tagging, text
from tallyweir.operators.joins import join_skew_aware
from tallyweir.operators.lemmas import guess_lemmas
from tallyweir.operators.ranking import (
    order_by_score_desc,
    is_at_max,
    top_rows,
    with_top_rank,
)
from tallyweir.plans.lexicon.dataset import materialize_entries, read_entries
from tallyweir.sources.tables import read_stop_words, read_table

# Allowed part-of-speech (POS) tags for the first and second word of a collocation.
COLLOCATION_TAGS = (("ADJ", "NOUN", "PROPN"), ("NOUN", "PROPN"))


def senses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the definitions into one numbered row per sense and flag the words with the most senses."""
    entries_df = read_entries(spark, data_dir)
    return text.split_senses(entries_df, "definitions").select(
        "word",
        "sense_no",
        "sense",
        "num_senses",
        is_at_max(entries_df, "num_senses").alias("is_most_polysemous"),
    )


def hypernyms(spark: SparkSession, data_dir: str, top_n: int = 50) -> DataFrame:
    """Extract the hypernym from each word's first sense, with its word count and its rank if in the ``top_n``."""
    hypernyms_df = materialize_entries(
        spark, data_dir, "word", hypernym("definitions").alias("hypernym")
    ).dropna()
    counts_df = hypernyms_df.groupBy("hypernym").agg(count("*").alias("n_words"))
    return join_skew_aware(
        hypernyms_df,
        with_top_rank(counts_df, "n_words", ["hypernym"], top_n),
        ["hypernym"],
    )


def top_ngrams(
    spark: SparkSession, data_dir: str, top_n: int = 10, num_examples: int = 2
) -> DataFrame:
    """Return the most frequent word 2-, 3- and 4-grams, with example words and overall statistics per n-gram size."""
    summary_df = text.ngram_summary(
        read_entries(spark, data_dir),
        "word",
        "definitions",
        (2, 3, 4),
        top_n,
        num_examples,
    )
    return summary_df.select(
        "n",
        "place",
        "ngram",
        "occurrences",
        "n_entries",
        "relative_frequency",
        "examples",
        "total_ngrams",
        "distinct_ngrams",
        "mean_per_entry",
        "median_per_entry",
    )


def content_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lemmatised content words across all definitions."""
    stop_words_df = read_stop_words(spark, data_dir, "fr")
    tags_df = read_table(spark, data_dir, "word_tags")
    return text.count_content_terms(
        read_entries(spark, data_dir), "definitions", stop_words_df, tags_df
    )


def lemmatised_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`content_terms`, but infer lemmas for out-of-vocabulary words so their forms are counted together."""
    form_counts_df = text.count_items(
        read_entries(spark, data_dir), letter_tokens("definitions"), "form"
    )
    content_words_df = form_counts_df.join(
        read_stop_words(spark, data_dir, "fr").toDF("form"), "form", "left_anti"
    )
    lemmas_df = guess_lemmas(
        content_words_df, read_table(spark, data_dir, "word_tags")
    ).filter(length("lemma") >= 2)
    agg_exprs = [F.sum("occurrences").alias("occurrences"), count("*").alias("n_forms")]
    return lemmas_df.groupBy(col("lemma").alias("term")).agg(*agg_exprs)


def diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length and lexical diversity of each word's definitions."""
    entries_df = read_entries(spark, data_dir).select("word", "definitions")
    return text.with_lexical_diversity(entries_df, "definitions", prefix="def").drop(
        "definitions"
    )


def collocations(spark: SparkSession, data_dir: str, top_n: int = 50) -> DataFrame:
    """Return the most frequent adjective-noun and noun-noun bigrams."""
    tags_df = read_table(spark, data_dir, "word_tags")
    bigrams_df = text.count_pos_collocations(
        read_entries(spark, data_dir), "definitions", tags_df, *COLLOCATION_TAGS
    )
    return top_rows(
        bigrams_df, order_by_score_desc("occurrences", "bigram"), top_n
    ).select("place", "bigram", "occurrences")


def tagged_collocations(
    spark: SparkSession, data_dir: str, top_n: int = 50
) -> DataFrame:
    """Like :func:`collocations`, but infer POS tags for out-of-vocabulary words so their bigrams are included."""
    tags_df = read_table(spark, data_dir, "word_tags")
    tokens_df = tagging.tag_tokens(
        read_entries(spark, data_dir), "word", "definitions", tags_df
    )
    bigrams_df = tagging.count_tagged_collocations(tokens_df, "word", *COLLOCATION_TAGS)
    return top_rows(
        bigrams_df, order_by_score_desc("occurrences", "bigram"), top_n
    ).select("place", "bigram", "occurrences")
