"""Text cleaning, text metrics and term counts for a corpus. Texts are always processed in full."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    greatest,
    length,
    lit,
    log,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    try_divide,
    when,
)

from tallyweir.functions import text as T
from tallyweir.functions.strings import WHITESPACE_PATTERN, null_to_empty
from tallyweir.operators.joins import join_skew_aware
from tallyweir.operators.profiling import group_missingness
from tallyweir.operators.ranking import order_by_score_desc, top_rows
from tallyweir.operators.summaries import group_stats
from tallyweir.runtime import materialize

# Stop word lists up to this size are inlined in the query plan as literals; larger ones use an anti join.
MAX_INLINE_STOP_WORDS = 2_000


def audit_text(df: DataFrame, group: str, text: str, source: str) -> DataFrame:
    """Count missing texts, distinct sources, control characters, leading whitespace and bracketed spans per group."""
    span_counts = {
        f"{kind}_spans": T.span_count(text, *brackets)
        for kind, brackets in T.BRACKETS.items()
    }
    metrics = {
        "control_rows": col(text).rlike(T.CONTROL_CHARACTER),
        "leading_space_rows": col(text).rlike(rf"\A{WHITESPACE_PATTERN}"),
    }
    for kind in T.BRACKETS:
        metrics[f"{kind}_rows"] = col(f"{kind}_spans") > 0
        metrics[f"{kind}_spans"] = col(f"{kind}_spans")
    return group_missingness(
        df.withColumns(span_counts), group, text, source, **metrics
    )


def clean_text(df: DataFrame, text: str) -> DataFrame:
    """Add ``cleaned_text``, normalised and lower-cased, and ``paratext``, the stage directions removed from it."""
    return (
        df.withColumn("_normalized", T.normalized(text))
        .withColumns(
            {
                "cleaned_text": T.spoken_text("_normalized"),
                "paratext": T.stage_directions("_normalized"),
            }
        )
        .drop("_normalized")
    )


def with_text_lengths(df: DataFrame, cleaned_text: str) -> DataFrame:
    """Add ``char_len``, ``token_count``, ``n_sent`` and ``avg_words_per_sent`` of a cleaned text, 0 if it is empty."""
    return df.withColumns(
        {
            "char_len": length(cleaned_text),
            "token_count": size(T.space_tokens(cleaned_text)),
            "n_sent": T.sentence_count(cleaned_text),
        }
    ).withColumn(
        "avg_words_per_sent", coalesce(try_divide("token_count", "n_sent"), lit(0.0))
    )


def with_lexical_diversity(df: DataFrame, text: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_char_len``, ``<prefix>_token_len`` and ``<prefix>_diversity``, the type-token ratio."""
    n_tokens = size("_tokens")
    metrics = {
        f"{prefix}_char_len": length(null_to_empty(text)),
        f"{prefix}_token_len": n_tokens,
        f"{prefix}_diversity": size(array_distinct("_tokens"))
        / greatest(lit(1), n_tokens),
    }
    return (
        df.withColumn("_tokens", T.letter_tokens(text))
        .withColumns(metrics)
        .drop("_tokens")
    )


def remove_stop_words(
    df: DataFrame, key: str, text: str, stop_words: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, a copy of a single-spaced text with stop words removed, matched case-insensitively.

    ``stop_words`` has a lower-case column ``word``, and ``key`` must uniquely identify a row. A null text stays null.
    """
    distinct_words = stop_words.select("word").dropna().distinct()
    inline_words = [row.word for row in distinct_words.take(MAX_INLINE_STOP_WORDS + 1)]
    if len(inline_words) <= MAX_INLINE_STOP_WORDS:
        filtered = df.withColumn(
            "_kept",
            F.filter(
                T.space_tokens(text), lambda token: ~lower(token).isin(inline_words)
            ),
        )
    else:
        remaining_tokens = (
            df.select(key, posexplode(T.space_tokens(text)).alias("position", "token"))
            .join(
                distinct_words.toDF("_stop_word"),
                lower("token") == col("_stop_word"),
                "left_anti",
            )
            .groupBy(key)
            .agg(
                sort_array(collect_list(struct("position", "token")))["token"].alias(
                    "_kept"
                )
            )
        )
        filtered = df.join(remaining_tokens, key, "left").select(*df.columns, "_kept")
    return filtered.withColumn(
        output_col, when(col(text).isNotNull(), concat_ws(" ", "_kept"))
    ).drop("_kept")


def count_items(df: DataFrame, items: Column, output_col: str) -> DataFrame:
    """Count each element of an array expression across the whole table, as ``output_col`` and ``occurrences``."""
    return (
        df.select(explode(items).alias(output_col))
        .groupBy(output_col)
        .agg(count("*").alias("occurrences"))
    )


def vocabulary_stats(token_counts: DataFrame) -> DataFrame:
    """Return one row of vocabulary richness metrics from :func:`count_items` output. Ratios are null without tokens."""
    n_tokens = coalesce(F.sum("occurrences"), lit(0))
    n_types = count("*")
    hapax_count = count_if(col("occurrences") == 1)
    return token_counts.agg(
        n_tokens.alias("n_tokens"),
        n_types.alias("vocabulary_size"),
        try_divide(n_types, n_tokens).alias("type_token_ratio"),
        hapax_count.alias("hapax_count"),
        try_divide(hapax_count, n_types).alias("hapax_share"),
    )


def word_ngrams(df: DataFrame, tokens: str, sizes: Sequence[int]) -> DataFrame:
    """Explode a column of token arrays into one row per n-gram, with its size ``n`` and space-joined ``ngram``."""
    last_start = size(tokens) - col("n") + 1
    return (
        df.withColumn("n", explode(lit(list(sizes))))
        .withColumn(
            "_start", explode(when(last_start > 0, sequence(lit(1), last_start)))
        )
        .withColumn("ngram", concat_ws(" ", F.slice(tokens, col("_start"), col("n"))))
        .drop(tokens, "_start")
    )


def ngram_summary(
    df: DataFrame, key: str, text: str, sizes: Sequence[int], k: int, examples: int
) -> DataFrame:
    """Return the ``k`` most frequent word n-grams of each size, with statistics over all n-grams of that size.

    Each n-gram has its ``occurrences``, ``relative_frequency``, the number of entries containing it (``n_entries``)
    and the smallest keys of those entries (``examples``). Entries are looked up only for the top n-grams, so the large
    count aggregation does not have to carry keys.
    """
    tokenised = materialize(df.select(key, T.word_tokens(text).alias("tokens")))
    ngrams = word_ngrams(tokenised, "tokens", sizes)
    counts = ngrams.groupBy("n", "ngram").agg(count("*").alias("occurrences"))
    totals = counts.groupBy("n").agg(
        F.sum("occurrences").alias("total_ngrams"), count("*").alias("distinct_ngrams")
    )
    top_ngrams = materialize(
        top_rows(
            counts, order_by_score_desc("occurrences", "ngram"), k, keys=["n"]
        ).join(totals, "n")
    )

    # Prefilter by substring so that only entries that may contain a top n-gram are exploded a second time.
    phrases = lit([row.ngram for row in top_ngrams.collect()]).cast("array<string>")
    joined_tokens = array(concat_ws(" ", "tokens"))
    has_top_ngram = exists(
        joined_tokens,
        lambda line: exists(phrases, lambda phrase: line.contains(phrase)),
    )
    candidates = word_ngrams(tokenised.filter(has_top_ngram), "tokens", sizes)
    matches = candidates.join(
        broadcast(top_ngrams), ["n", "ngram"], "left_semi"
    ).distinct()
    entry_counts = matches.groupBy("ngram").agg(count("*").alias("n_entries"))
    example_keys = (
        top_rows(matches, [col(key)], examples, keys=["ngram"])
        .groupBy("ngram")
        .agg(
            concat_ws(", ", sort_array(collect_list(key)).cast("array<string>")).alias(
                "examples"
            )
        )
    )
    per_entry_stats = group_stats(
        tokenised.withColumn("n", explode(lit(list(sizes)))).withColumn(
            "found", greatest(lit(0), size("tokens") - col("n") + 1)
        ),
        ["n"],
        avg("found").alias("mean_per_entry"),
        medians={"median_per_entry": "found"},
    )
    return (
        top_ngrams.join(entry_counts, "ngram")
        .join(example_keys, "ngram")
        .join(per_entry_stats, "n")
        .withColumn("relative_frequency", col("occurrences") / col("total_ngrams"))
    )


def count_content_terms(
    df: DataFrame,
    text: str,
    stop_words: DataFrame,
    lemmas: DataFrame,
    min_length: int = 2,
) -> DataFrame:
    """Count lemmatised words, excluding stop words, as ``term`` and ``occurrences``.

    ``stop_words`` has a column ``word``, and ``lemmas`` has one ``lemma`` per ``form``. Tokens are aggregated before
    both joins, so each distinct word is looked up only once.
    """
    return (
        count_items(df, T.letter_tokens(text), "form")
        .join(stop_words.select(col("word").alias("form")), "form", "left_anti")
        .join(lemmas.select("form", "lemma"), "form", "left")
        .withColumn("term", coalesce(lower("lemma"), "form"))
        .filter(length("term") >= min_length)
        .groupBy("term")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def top_tfidf_terms(counts: DataFrame, group: str, n_groups: int, k: int) -> DataFrame:
    """Return each group's ``k`` highest TF-IDF terms as ``top_terms``, given its ``occurrences`` of each ``term``.

    The score is the count times ln(all groups / groups containing the term). Scores are rounded to six decimal places,
    and ties are broken by term in code point order.
    """
    doc_frequencies = counts.groupBy("term").agg(count("*").alias("n_users"))
    score = F.round(col("occurrences") * log(n_groups / col("n_users")), 6)
    scored = join_skew_aware(counts, doc_frequencies, ["term"]).withColumn(
        "score", score
    )
    top_terms = top_rows(scored, order_by_score_desc("score", "term"), k, keys=[group])
    return top_terms.groupBy(group).agg(
        sort_array(collect_list(struct("place", "term")))["term"].alias("top_terms")
    )


def count_pos_collocations(
    df: DataFrame,
    text: str,
    tags: DataFrame,
    first_tags: Sequence[str],
    second_tags: Sequence[str],
) -> DataFrame:
    """Count adjacent word pairs with the given parts of speech, as ``bigram`` and ``occurrences``.

    ``tags`` maps each ``form`` to its ``pos``. Two words are adjacent only if nothing but whitespace separates them.
    """
    bigrams = count_items(df, T.adjacent_letter_tokens(text), "bigram")
    for side, allowed_tags in ((1, first_tags), (-1, second_tags)):
        forms = tags.filter(col("pos").isin(*allowed_tags)).select("form")
        bigrams = bigrams.join(
            forms, substring_index("bigram", " ", side) == col("form"), "left_semi"
        )
    return bigrams


def split_senses(df: DataFrame, definitions: str) -> DataFrame:
    """Explode definitions into one row per ``sense``, with its 1-based ``sense_no`` and the row's ``num_senses``."""
    return (
        df.withColumn("num_senses", T.sense_count(definitions))
        .select("*", posexplode(T.senses(definitions)).alias("sense_no", "sense"))
        .withColumn("sense_no", col("sense_no") + 1)
        .drop(definitions)
    )
