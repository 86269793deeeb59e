"""Lemmatisation and part-of-speech (POS) tagging of the definitions, including out-of-vocabulary words."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from tallyweir.functions.text import letter_tokens
from tallyweir.operators import lemmas, tagging, text
from tallyweir.operators.joins import join_skew_aware
from tallyweir.operators.ordering import with_row_numbers
from tallyweir.operators.ranking import order_by_score_desc, top_rows
from tallyweir.plans.lexicon.dataset import read_entries
from tallyweir.plans.lexicon.definitions import COLLOCATION_TAGS
from tallyweir.runtime import materialize, new_scratch_path, run_concurrently
from tallyweir.sources.tables import read_table, write_parquet

log = logging.getLogger(__name__)

# Open word classes: the parts of speech that readily accept new words.
OPEN_CLASSES = ("NOUN", "PROPN", "ADJ", "VERB")


def lemmatise_definitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Lemmatise each distinct word in the definitions, predicting out-of-vocabulary lemmas from suffixes.

    Writes and returns ``lemmas``. Also writes the ``accuracy`` of the predictions on in-vocabulary words, compared with
    a baseline that leaves each word unchanged.
    """
    output_dir = output_dir or new_scratch_path(spark, "lemmas")
    word_counts = text.count_items(
        read_entries(spark, data_dir), letter_tokens("definitions"), "form"
    )
    dictionary = read_table(spark, data_dir, "word_tags")
    predictions = write_parquet(
        lemmas.guess_lemmas(word_counts, dictionary), f"{output_dir}/lemmas"
    )
    log.info(
        "Lemmas: %s",
        write_parquet(lemmas.guess_accuracy(predictions), f"{output_dir}/accuracy")
        .first()
        .asDict(),
    )
    return predictions


def tag_definitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hold_out_every: int = 10,
    places: int = 50,
) -> DataFrame:
    """POS-tag every token in the definitions, inferring the tags of out-of-vocabulary words.

    One in every ``hold_out_every`` open-class dictionary forms is flagged ``held_out`` and tagged as out-of-vocabulary.
    Writes and returns ``tokens``. Also writes the holdout ``accuracy``, compared with a most-frequent-tag baseline, and
    the top ``places`` adjective-noun and noun-noun ``collocations`` based on the new tags.
    """
    output_dir = output_dir or new_scratch_path(spark, "tags")
    dictionary = _with_holdout_flag(
        read_table(spark, data_dir, "word_tags").select("form", "pos"), hold_out_every
    )
    tagged = tagging.tag_tokens(
        read_entries(spark, data_dir),
        "word",
        "definitions",
        dictionary.filter("NOT held_out"),
    )
    labelled = join_skew_aware(
        materialize(tagged),
        dictionary.toDF("token", "listed_pos", "held_out"),
        ["token"],
        "left",
    )
    tokens = write_parquet(labelled.fillna(False, ["held_out"]), f"{output_dir}/tokens")

    bigrams = tagging.count_tagged_collocations(tokens, "word", *COLLOCATION_TAGS)
    top_bigrams = top_rows(
        bigrams, order_by_score_desc("occurrences", "bigram"), places
    ).select("place", "bigram", "occurrences")
    accuracy, _ = run_concurrently(
        spark,
        lambda: write_parquet(
            holdout_accuracy(tokens), f"{output_dir}/accuracy"
        ).first(),
        lambda: write_parquet(top_bigrams, f"{output_dir}/collocations"),
    )
    log.info("Tags: %s", accuracy.asDict())
    return tokens.select("word", "token_no", "token", "listed_pos", "held_out", "pos")


def holdout_accuracy(tokens: DataFrame) -> DataFrame:
    """Return one row with the held-out token count, the tagging accuracy and the most-frequent-tag baseline accuracy."""
    n_correct = count_if(col("pos") == col("listed_pos")).alias("n_right")
    by_tag = (
        tokens.filter("held_out")
        .groupBy("listed_pos")
        .agg(count("*").alias("n"), n_correct)
    )
    return by_tag.agg(
        zeroifnull(F.sum("n")).alias("n_held_out"),
        (F.sum("n_right") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("commonest_tag_accuracy"),
    )


def _with_holdout_flag(dictionary: DataFrame, hold_out_every: int) -> DataFrame:
    is_open_class = col("pos").isin(*OPEN_CLASSES)
    numbered = with_row_numbers(dictionary.filter(is_open_class), [col("form")])
    flagged = numbered.select(
        "form", "pos", (col("place") % hold_out_every == 0).alias("held_out")
    )
    return materialize(
        flagged.union(
            dictionary.filter(~is_open_class).withColumn("held_out", lit(False))
        )
    )
