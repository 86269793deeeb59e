"""Sentence segmentation for single-spaced text, using abbreviations learned from corpus statistics.

A word is an abbreviation if it is short and followed by a period far more often than expected by chance (Kiss and
Strunk 2006). All functions process multiple corpora at once, keyed by the ``corpus`` column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    exp,
    explode,
    left,
    lit,
    log,
    octet_length,
    posexplode_outer,
    replace,
    rtrim,
    split,
    substring_index,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tallyweir.functions.strings import empty_to_null
from tallyweir.functions.text import space_tokens
from tallyweir.operators.joins import join_skew_aware
from tallyweir.runtime import materialize

# Up to this many abbreviations are inlined in the query plan as literals; larger sets are joined.
MOST_INLINE_ABBREVIATIONS = 5_000

# Assumed probability that an abbreviation is followed by a period.
_ABBREVIATION_PERIOD_PROB = 0.99
_SENTENCE_BOUNDARY_PATTERN = "(?<=[.!?]) "


def learn_abbreviations(df: DataFrame, text: str, threshold: float = 0.3) -> DataFrame:
    """Return one row per corpus and ``abbreviation``, with ``with_period`` and ``without_period`` counts and ``score``.

    The score is the log-likelihood ratio of two hypotheses: that the word nearly always ends in a period, and that it
    does so at the corpus's base rate. It is multiplied by the number of periods in the token, and decays exponentially
    with the number of other characters and with each occurrence that lacks the final period.
    """
    tokens = df.select("corpus", explode(space_tokens(text)).alias("token"))
    has_period = col("token").endswith(".")
    # Strip the trailing period so both forms of a word share a group, which avoids a self-join of the vocabulary.
    stem = (
        when(has_period, left("token", F.length("token") - 1))
        .otherwise(col("token"))
        .alias("stem")
    )
    count_aggs = [
        count_if(has_period).alias("with_period"),
        count_if(~has_period).alias("without_period"),
    ]
    counts = materialize(tokens.groupBy("corpus", stem).agg(*count_aggs))
    base_rate = F.sum("with_period") / F.sum(col("with_period") + col("without_period"))
    corpus_rates = (
        counts.groupBy("corpus").agg(base_rate.alias("share")).filter("share < 1")
    )

    with_period = col("with_period")
    without_period = col("without_period")
    base_rate = col("share")
    candidates = join_skew_aware(
        counts.filter((with_period > 0) & col("stem").rlike(r"\p{L}\z")),
        corpus_rates,
        ["corpus"],
    )
    llr = 2 * (
        with_period * log(_ABBREVIATION_PERIOD_PROB / base_rate)
        + without_period * log((1 - _ABBREVIATION_PERIOD_PROB) / (1 - base_rate))
    )
    length = F.length(replace("stem", lit(".")))
    score = (
        llr
        * (F.length("stem") + 1 - length)
        * exp(-length)
        * F.pow(length, -without_period)
    )
    abbreviation = concat("stem", lit(".")).alias("abbreviation")
    scored = candidates.select(
        "corpus", abbreviation, "with_period", "without_period", score.alias("score")
    )
    return scored.filter(col("score") >= threshold)


def split_sentences(
    df: DataFrame, key: str, text: str, abbreviations: DataFrame
) -> DataFrame:
    """Split texts into one row per ``sentence``, with ``corpus``, ``key``, a 1-based ``sentence_no`` and ``n_tokens``.

    A sentence ends at the end of the text, or at any token that ends in . ! or ? and is not an abbreviation in its
    corpus. ``key`` must uniquely identify a text within its corpus. Null and empty texts produce no rows.
    """
    segmented = _with_sentences(df, key, text, abbreviations)
    # With a non-outer explode, Spark would infer a non-empty array filter and split every text again to evaluate it.
    exploded = segmented.select(
        "corpus", key, posexplode_outer("_sentences").alias("sentence_no", "sentence")
    )
    numbered = exploded.withColumns(
        {
            "sentence_no": col("sentence_no") + 1,
            "n_tokens": _token_count(col("sentence")),
        }
    )
    return numbered.filter("sentence IS NOT NULL")


def sentence_stats(
    df: DataFrame, key: str, text: str, abbreviations: DataFrame
) -> DataFrame:
    """Compute ``n_sent``, ``avg_words_per_sent`` and ``longest_sentence`` for each text.

    Sentences are defined as in :func:`split_sentences`. Texts with no sentences get zeros.
    """
    token_counts = transform("_sentences", _token_count).alias("_sizes")
    n_sentences = array_size("_sizes")
    n_tokens = aggregate("_sizes", lit(0), lambda total, size: total + size)
    stats = {
        "n_sent": n_sentences,
        "avg_words_per_sent": n_tokens / n_sentences,
        "longest_sentence": array_max("_sizes"),
    }
    lengths_df = _with_sentences(df, key, text, abbreviations).select(
        "corpus", key, token_counts
    )
    return lengths_df.select(
        "corpus", key, *[zeroifnull(stat).alias(name) for name, stat in stats.items()]
    )


def _with_sentences(
    df: DataFrame, key: str, text: str, abbreviations: DataFrame
) -> DataFrame:
    texts = df.select(
        "corpus",
        key,
        split(empty_to_null(text), _SENTENCE_BOUNDARY_PATTERN).alias("_pieces"),
    )
    lookup = abbreviations.select("corpus", "abbreviation")
    inline_rows = lookup.select(concat_ws(" ", *lookup.columns)).take(
        MOST_INLINE_ABBREVIATIONS + 1
    )
    if len(inline_rows) <= MOST_INLINE_ABBREVIATIONS:
        lookup_keys = [entry for (entry,) in inline_rows]
        abbrev_flags = transform(
            "_pieces",
            lambda piece: concat_ws(" ", "corpus", _last_token(piece)).isin(
                lookup_keys
            ),
        )
    else:
        last_tokens = explode(array_distinct(transform("_pieces", _last_token))).alias(
            "abbreviation"
        )
        matches = join_skew_aware(
            texts.select("corpus", key, last_tokens),
            lookup,
            lookup.columns,
            "left_semi",
        )
        matches_per_text = matches.groupBy("corpus", key).agg(
            collect_list("abbreviation").alias("_used")
        )
        texts = texts.join(matches_per_text, ["corpus", key], "left")
        abbrev_flags = transform(
            "_pieces", lambda piece: array_contains("_used", _last_token(piece))
        )

    # Single-spaced text contains no newlines, so a newline is a safe delimiter for true sentence boundaries.
    delimited = zip_with(
        "_pieces",
        abbrev_flags,
        lambda piece, is_abbrev: concat(piece, when(is_abbrev, " ").otherwise("\n")),
    )
    sentences = split(rtrim(array_join(delimited, ""), lit(" \n")), "\n")
    return texts.select("corpus", key, sentences.alias("_sentences"))


def _token_count(sentence: Column) -> Column:
    return octet_length(sentence) - octet_length(replace(sentence, lit(" "))) + 1


def _last_token(piece: Column) -> Column:
    return substring_index(piece, " ", -1)
