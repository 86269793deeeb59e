"""Reports on the cleaned corpus: normalised texts, length statistics and vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tallyweir.functions.text import space_tokens
from tallyweir.operators import sentences, text
from tallyweir.operators.histograms import histogram
from tallyweir.operators.ranking import order_by_score_desc, top_rows
from tallyweir.operators.reshaping import explode_variants, union_sources, variant
from tallyweir.operators.summaries import (
    describe_numeric,
    group_stats,
    unpivot_measures,
)
from tallyweir.runtime import materialize, spread
from tallyweir.sources.tables import read_stop_words, read_table


def _load_cleaned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.clean_text(
        spread(read_table(spark, data_dir, "game_texts"), "row_id"), "text_content"
    )


def _load_text_lengths(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Compute text lengths and materialise ``columns``, so that multiple passes clean the corpus only once."""
    return materialize(
        text.with_text_lengths(
            _load_cleaned_texts(spark, data_dir), "cleaned_text"
        ).select(*columns)
    )


def _count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.count_items(
        _load_cleaned_texts(spark, data_dir), space_tokens("cleaned_text"), "token"
    )


def clean_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each text and extract its bracketed stage directions into a separate column."""
    return _load_cleaned_texts(spark, data_dir).select(
        "row_id", "cleaned_text", "paratext"
    )


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return length statistics for the cleaned texts: overall, by record type, and by file and record type."""
    file_name = col("file_name")
    signature = col("signature")
    scoped_df = explode_variants(
        _load_text_lengths(
            spark, data_dir, "file_name", "signature", "char_len", "token_count"
        ),
        variant(scope="all", file_name=None, signature=None),
        variant(
            signature.isNotNull(),
            scope="signature",
            file_name=None,
            signature=signature,
        ),
        variant(
            file_name.isNotNull() & signature.isNotNull(),
            scope="file_signature",
            file_name=file_name,
            signature=signature,
        ),
    )
    group_keys = ["scope", "file_name", "signature"]
    stats_df = group_stats(
        scoped_df,
        group_keys,
        count("*").alias("n_rows"),
        F.sum("char_len").alias("char_sum"),
        avg("char_len").alias("char_mean"),
        F.min("char_len").alias("char_min"),
        F.max("char_len").alias("char_max"),
        F.sum("token_count").alias("token_sum"),
        avg("token_count").alias("token_mean"),
        medians={"char_median": "char_len"},
    )
    return stats_df.select(
        *group_keys,
        "n_rows",
        "char_sum",
        "char_mean",
        "char_median",
        "char_min",
        "char_max",
        "token_sum",
        "token_mean",
    )


def sentence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distributions of tokens per text, sentences per text and words per sentence."""
    measures = ["token_count", "n_sent", "avg_words_per_sent"]
    return describe_numeric(
        unpivot_measures(_load_text_lengths(spark, data_dir, *measures), measures),
        "value",
        ["measure"],
    )


def sentence_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's sentence count and lengths. Learned abbreviations are not treated as sentence boundaries."""
    texts_df = materialize(
        _load_cleaned_texts(spark, data_dir).select(
            lit("game_texts").alias("corpus"), "row_id", "cleaned_text"
        )
    )
    abbreviations = sentences.learn_abbreviations(texts_df, "cleaned_text")
    return sentences.sentence_stats(
        texts_df, "row_id", "cleaned_text", abbreviations
    ).drop("corpus")


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Return a histogram of the number of tokens per cleaned text."""
    return histogram(_load_text_lengths(spark, data_dir, "token_count"), bins).drop(
        "column_name"
    )


def longest_texts(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the texts with the most tokens. These outliers can dominate corpus statistics."""
    lengths_df = text.with_text_lengths(
        _load_cleaned_texts(spark, data_dir), "cleaned_text"
    )
    return top_rows(
        lengths_df.select("row_id", "signature", "token_count"),
        order_by_score_desc("token_count", "row_id"),
        top_n,
    )


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lexical diversity metrics: vocabulary size, type-token ratio and words that occur only once."""
    return text.vocabulary_stats(_count_tokens(spark, data_dir))


def top_tokens(
    spark: SparkSession,
    data_dir: str,
    n_tokens: int = 10_000,
    n_content_words: int = 20,
) -> DataFrame:
    """Return the most frequent tokens, both overall (for a rank-frequency chart) and excluding English stop words."""
    counts_df = materialize(_count_tokens(spark, data_dir))
    content_words_df = counts_df.join(
        read_stop_words(spark, data_dir, "en").toDF("token"), "token", "left_anti"
    )
    order = order_by_score_desc("occurrences", "token")
    rankings = {
        "all": top_rows(counts_df, order, n_tokens),
        "content": top_rows(content_words_df, order, n_content_words),
    }
    return union_sources(rankings, "list_name").select(
        "list_name", "place", "token", "occurrences"
    )
