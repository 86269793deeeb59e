"""Lemmatization of out-of-vocabulary words using suffix rules learned from a dictionary.

Each entry yields a rule that replaces the suffix ``old`` with ``new``: the remainders of its form and lemma after their
common prefix. A word takes its rule from the entries that share its longest suffix. Rules are aggregated by suffix
first, so a word is joined to one short list for each of its suffixes rather than to the individual entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    left,
    lit,
    lower,
    sequence,
    struct,
    substr,
)

from tallyweir.functions.words import word_suffixes
from tallyweir.operators.joins import join_skew_aware
from tallyweir.operators.ranking import top_rows
from tallyweir.runtime import materialize


def derive_suffix_rules(dictionary: DataFrame) -> DataFrame:
    """Return each ``form`` with its lowercased ``lemma`` and the suffix rule (``old``, ``new``) that produces it."""
    entries = dictionary.select("form", lower("lemma").alias("lemma"))
    lengths = sequence(lit(0), least(F.length("form"), F.length("lemma")))
    prefix_length = array_max(
        F.filter(lengths, lambda length: left("form", length) == left("lemma", length))
    )
    suffix_cols = {
        name: substr(source, col("_shared") + 1)
        for name, source in (("old", "form"), ("new", "lemma"))
    }
    return (
        entries.withColumn("_shared", prefix_length)
        .withColumns(suffix_cols)
        .drop("_shared")
    )


def guess_lemmas(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``listed``, ``guess`` and ``lemma`` to rows with distinct values of ``form``.

    ``dictionary`` must have one ``lemma`` per ``form``. An entry is a candidate for a word if they share a suffix and
    its rule applies and leaves a non-empty stem. Among the candidates with the longest shared suffix, the most frequent
    rule gives ``guess``, with ties broken by ``old`` and then ``new``. A word with no candidate is left unchanged.
    A word's own entry is excluded, so the guesses for listed words are a leave-one-out test of the rules. ``lemma`` is
    the dictionary lemma if there is one, and ``guess`` otherwise.
    """
    rules = materialize(derive_suffix_rules(dictionary))
    words_with_rules = materialize(words.join(rules, "form", "left"))
    max_length = rules.agg(F.max(F.length("form"))).first()[0] or 0
    suffixes = words_with_rules.select(
        "form",
        "old",
        "new",
        explode(word_suffixes("form", longest=max_length)).alias("ending"),
    )
    candidates = join_skew_aware(
        suffixes, _top_rules_per_suffix(rules), ["ending"]
    ).withColumn("rule", explode("rules"))

    is_own_rule = col("rule.old").eqNullSafe(col("old")) & col("rule.new").eqNullSafe(
        col("new")
    )
    support = col("rule.count") - is_own_rule.cast("int")
    sort_key = struct(-F.length("ending"), -support, "rule.old", "rule.new")
    valid_candidates = candidates.filter(
        (support > 0) & (col("rule.old") != col("form"))
    )
    with_best_rule = words_with_rules.join(
        valid_candidates.groupBy("form").agg(F.min(sort_key).alias("rule")),
        "form",
        "left",
    )
    guess = coalesce(_apply_rule(col("rule"), col("form")), "form")
    output_cols = {
        "listed": col("lemma").isNotNull(),
        "guess": guess,
        "lemma": coalesce("lemma", guess),
    }
    return with_best_rule.select(
        *words.columns, *[column.alias(name) for name, column in output_cols.items()]
    )


def guess_accuracy(guesses: DataFrame) -> DataFrame:
    """Return one row with the count of listed forms and the accuracy of the guesses and of an unchanged-form baseline."""
    prediction_cols = {"guess_accuracy": "guess", "unchanged_accuracy": "form"}
    return guesses.filter("listed").agg(
        count("*").alias("n_listed"),
        *[
            avg((col(column) == col("lemma")).cast("int")).alias(name)
            for name, column in prediction_cols.items()
        ],
    )


def _top_rules_per_suffix(rules: DataFrame) -> DataFrame:
    """Return the most frequent ``rules`` for each suffix, with their counts.

    The top two are kept because excluding a word's own entry can demote the first. Rules that replace the entire suffix
    don't apply to a word consisting only of that suffix, so they are ranked separately.
    """
    rule_suffixes = rules.select(
        "old",
        "new",
        explode(word_suffixes("form", shortest=greatest(F.length("old"), lit(1)))),
    )
    counts = (
        rule_suffixes.toDF("old", "new", "ending")
        .groupBy("ending", "old", "new")
        .count()
    )
    counts = counts.withColumn("is_whole", col("old") == col("ending"))
    top_rules = top_rows(
        counts, [desc("count"), col("old"), col("new")], 2, keys=["ending", "is_whole"]
    )
    return top_rules.groupBy("ending").agg(
        collect_list(struct("old", "new", "count")).alias("rules")
    )


def _apply_rule(rule: Column, word: Column) -> Column:
    return concat(left(word, F.length(word) - F.length(rule.old)), rule.new)
