"""Part-of-speech tagging with a hidden Markov model that needs a dictionary but no tagged corpus.

Tag transitions are counted from consecutive pairs of known (in-dictionary) words. Emission scores for an unknown word
are estimated from known words with the same suffix (Brants 2000), and from the capitalisation and known neighbours of
all its occurrences in the corpus. Both are aggregated over the whole table. Each phrase is then decoded independently.
Scores are fixed-point log probabilities (integer thousandths), so sums don't depend on the order of addition and
results are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    from_json,
    get,
    inline,
    lag,
    least,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallyweir.functions.strings import WHITESPACE_PATTERN, null_to_empty
from tallyweir.functions.words import word_suffixes
from tallyweir.operators.joins import join_skew_aware
from tallyweir.operators.reshaping import union_all
from tallyweir.operators.viterbi import viterbi_decode
from tallyweir.runtime import materialize

MAX_TAGS = 200

_SCORE_SCALE = 1000
_IMPOSSIBLE_SCORE = -(1 << 40)
_MAX_SUFFIX_LENGTH = 5
# Smoothing pseudo-count: the estimate from shorter suffixes weighs as much as this many words with the longer suffix.
_SUFFIX_PRIOR = 8
# Cap on the combined weight of a word's other occurrences, so that local context still matters for frequent words.
_MAX_OTHER_OCCURRENCES = 8
# Sentinel for the start or end of a phrase in a token pair.
_BOUNDARY_TOKEN = ""


@dataclass(frozen=True)
class TagModel:
    """Log-probability scores by tag index. The last row and column of ``transitions`` are the phrase boundary.

    ``shares`` holds the tag priors. ``capitals`` has one row for uncapitalised and one for capitalised tokens, and
    applies only to tokens that don't start a phrase.
    """

    transitions: np.ndarray
    shares: np.ndarray
    capitals: np.ndarray


def tag_tokens(df: DataFrame, key: str, text: str, dictionary: DataFrame) -> DataFrame:
    """Tokenise and tag the texts, returning one row per token: ``key``, 1-based ``token_no``, ``token`` and ``pos``.

    A token is a run of letters in the lower-cased text. ``key`` must uniquely identify a row, and ``dictionary`` has
    one ``pos`` per ``form``. A known token keeps its dictionary tag. An unknown token is assigned one of the
    dictionary's tags, or null if the dictionary is empty. ``is_adjacent`` is true if only whitespace separates a token
    from the previous one. Any other separator, except an apostrophe, ends a phrase.
    """
    tags = sorted(
        tag for (tag,) in dictionary.select("pos").distinct().take(MAX_TAGS + 1)
    )
    if len(tags) > MAX_TAGS:
        raise ValueError(f"The dictionary has more than {MAX_TAGS} parts of speech.")
    tokens = materialize(_tokens(df, key, text))
    if not tags:
        return tokens.select(
            key,
            "token_no",
            "token",
            lit(None).cast("string").alias("pos"),
            "is_adjacent",
        )

    tag_index = (array_position(lit(tags), col("pos")) - 1).cast("int")
    lexicon = materialize(
        dictionary.select(col("form").alias("token"), tag_index.alias("tag"))
    )
    pairs = _count_tagged_pairs(tokens, lexicon, len(tags))
    model = _fit_tag_model(pairs, len(tags))
    scored = join_skew_aware(
        tokens,
        union_all([lexicon, _score_unknown_tokens(pairs, lexicon, model)]),
        ["token"],
    )

    is_phrase_start = (col("before") == _BOUNDARY_TOKEN).alias("opens")
    token_struct = struct(
        "token_no",
        "token",
        "is_adjacent",
        is_phrase_start,
        "has_capital",
        "tag",
        "scores",
    )
    sequences = scored.groupBy(key).agg(
        sort_array(collect_list(token_struct)).alias("_tokens")
    )
    decoded = sequences.withColumn("_path", _decode_tags(model, col("_tokens")))
    exploded = decoded.select(key, inline(arrays_zip("_tokens", "_path")))
    pos = lit(tags)[col("_path")].alias("pos")
    return exploded.select(
        key, "_tokens.token_no", "_tokens.token", pos, "_tokens.is_adjacent"
    )


def count_tagged_collocations(
    tagged: DataFrame, key: str, first_tags: Sequence[str], second_tags: Sequence[str]
) -> DataFrame:
    """Count adjacent token pairs from :func:`tag_tokens` with the given tags, as ``bigram`` and ``occurrences``."""
    window = Window.partitionBy(key).orderBy("token_no")
    prev_token = lag(when(col("pos").isin(*first_tags), col("token"))).over(window)
    bigram = when(
        col("is_adjacent") & col("pos").isin(*second_tags),
        concat(prev_token, lit(" "), "token"),
    )
    return (
        tagged.select(bigram.alias("bigram"))
        .dropna()
        .groupBy("bigram")
        .agg(F.count("*").alias("occurrences"))
    )


def _tokens(df: DataFrame, key: str, text: str) -> DataFrame:
    """Return each token with its phrase predecessor (``before``), end-of-phrase flag (``closes``) and case flag."""
    lowered = lower(null_to_empty(text))
    # U+0130 is the only letter that lower-cases to two characters, which splits a word. Expand it to stay aligned.
    original = replace(null_to_empty(text), lit("İ"), lit("I\N{COMBINING DOT ABOVE}"))
    tokenised = df.select(
        key,
        regexp_extract_all(lowered, lit(r"\p{L}+"), 0).alias("_words"),
        split(lowered, r"\p{L}+").alias("_gaps"),
        regexp_extract_all(original, lit(r"(?=(\p{Lu}?))\p{L}+"), 1).alias("_capitals"),
    )

    def separator_matches(index: Column, pattern: str) -> Column:
        return (
            (index > 0)
            & (index < size("_words"))
            & get("_gaps", index).rlike(rf"\A(?:{pattern})\z")
        )

    def build_token(word: Column, index: Column) -> Column:
        in_phrase_separator = f"{WHITESPACE_PATTERN}+|['’]"
        fields = {
            "token_no": index + 1,
            "token": word,
            "before": when(
                separator_matches(index, in_phrase_separator), get("_words", index - 1)
            ).otherwise(_BOUNDARY_TOKEN),
            "closes": ~separator_matches(index + 1, in_phrase_separator),
            "is_adjacent": separator_matches(index, f"{WHITESPACE_PATTERN}+"),
            "has_capital": coalesce(get("_capitals", index) != "", lit(False)),
        }
        return struct(*[field.alias(name) for name, field in fields.items()])

    return tokenised.select(key, inline(transform("_words", build_token)))


def _count_tagged_pairs(
    tokens: DataFrame, lexicon: DataFrame, n_tags: int
) -> DataFrame:
    """Count (``before``, ``token``) bigrams and attach the tags of known words and phrase boundaries."""
    phrase_ends = tokens.filter("closes").select(
        col("token").alias("before"), lit(_BOUNDARY_TOKEN).alias("token")
    )
    bigrams = union_all([tokens.select("before", "token", "has_capital"), phrase_ends])
    pairs = materialize(bigrams.groupBy("before", "token", "has_capital").count())
    for word_col, tag_col in (("before", "tag_before"), ("token", "tag")):
        pairs = join_skew_aware(
            pairs, lexicon.toDF(word_col, tag_col), [word_col], "left"
        )
        pairs = pairs.withColumn(
            tag_col,
            when(col(word_col) == _BOUNDARY_TOKEN, n_tags).otherwise(col(tag_col)),
        )
    return materialize(pairs)


def _fit_tag_model(pairs: DataFrame, n_tags: int) -> TagModel:
    """Estimate the model from pair counts, with additive smoothing of 0.5 so unseen events have nonzero probability."""
    transition_counts = np.full((n_tags + 1, n_tags + 1), 0.5)
    capital_counts = np.full((2, n_tags), 0.5)
    known_pairs = (
        pairs.dropna(subset=["tag_before", "tag"])
        .groupBy("tag_before", "tag", "has_capital")
        .sum("count")
    )
    for prev_tag, tag, has_capital, count in known_pairs.collect():
        transition_counts[prev_tag, tag] += count
        if max(prev_tag, tag) < n_tags:
            capital_counts[int(has_capital), tag] += count
    tag_counts = transition_counts[:, :-1].sum(axis=0)
    distributions = [
        transition_counts / transition_counts.sum(axis=1, keepdims=True),
        tag_counts / tag_counts.sum(),
        capital_counts / capital_counts.sum(axis=0),
    ]
    return TagModel(
        *[
            np.rint(_SCORE_SCALE * np.log(probs)).astype(np.int64)
            for probs in distributions
        ]
    )


def _score_unknown_tokens(
    pairs: DataFrame, lexicon: DataFrame, model: TagModel
) -> DataFrame:
    """Compute per-tag ``scores`` for each unknown ``token`` from its suffixes and contexts, relative to the priors."""
    n_tags, count = len(model.shares), col("count")

    def lookup_row(matrix: np.ndarray, index: Column) -> Column:
        return coalesce(
            get(from_json(lit(str(matrix.tolist())), "array<array<bigint>>"), index),
            zeros,
        )

    zeros = array_repeat(lit(0).cast("long"), n_tags)
    capital_scores = lookup_row(
        model.capitals,
        when(col("before") != _BOUNDARY_TOKEN, col("has_capital").cast("int")),
    )
    transition_scores = lookup_row(
        model.transitions[:, :-1] - model.shares, col("tag_before")
    )
    left_scores = zip_with(transition_scores, capital_scores, lambda a, b: a + b)
    right_scores = lookup_row(model.transitions[:-1].T, col("tag"))
    contexts = pairs.filter("tag IS NULL").select(
        "token", "count", count.alias("uses"), left_scores.alias("clue")
    )
    contexts = contexts.union(
        pairs.filter("tag_before IS NULL").select(
            "before", "count", lit(0), right_scores
        )
    )
    score_sums = array(*[F.sum(count * col("clue")[tag]) for tag in range(n_tags)])
    unknown_words = materialize(
        contexts.groupBy("token").agg(
            F.sum("uses").alias("uses"), score_sums.alias("evidence")
        )
    )

    weight = least(col("uses") - 1, lit(_MAX_OTHER_OCCURRENCES)) / col("uses")
    scores = [
        F.round(
            _SCORE_SCALE * log(col("by_ending")[tag]) + weight * col("evidence")[tag]
        ).cast("long")
        - int(log_prior)
        for tag, log_prior in enumerate(model.shares)
    ]
    return unknown_words.join(
        _suffix_tag_probabilities(unknown_words, lexicon, n_tags), "token"
    ).select("token", array(*scores).alias("scores"))


def _suffix_tag_probabilities(
    words: DataFrame, lexicon: DataFrame, n_tags: int
) -> DataFrame:
    """Estimate each word's tag probabilities (``by_ending``), interpolating from the empty suffix to the longest."""
    suffix = explode(
        word_suffixes("token", shortest=0, longest=_MAX_SUFFIX_LENGTH)
    ).alias("ending")
    tag_counts = array(*[count_if(col("tag") == tag) for tag in range(n_tags)]).alias(
        "tallies"
    )
    suffix_counts = (
        lexicon.select("tag", suffix)
        .groupBy("ending")
        .agg(tag_counts, F.count("*").alias("total"))
    )
    matches = join_skew_aware(words.select("token", suffix), suffix_counts, ["ending"])

    def interpolate(probs: Column, suffix_stats: Column) -> Column:
        total = suffix_stats.total + _SUFFIX_PRIOR
        return zip_with(
            probs,
            suffix_stats.tallies,
            lambda prob, count: (count + _SUFFIX_PRIOR * prob) / total,
        )

    stats_by_length = sort_array(
        collect_list(struct(length("ending"), "tallies", "total"))
    )
    uniform_prior = array_repeat(lit(1 / n_tags), n_tags)
    return matches.groupBy("token").agg(
        aggregate(stats_by_length, uniform_prior, interpolate).alias("by_ending")
    )


def _decode_tags(model: TagModel, tokens: Column) -> Column:
    def decode(
        start_flags: pa.Array,
        capital_flags: pa.Array,
        tags: pa.Array,
        unknown_scores: pa.Array,
    ) -> pa.Array:
        masks = (
            start_flags.flatten(),
            capital_flags.flatten(),
            tags.flatten().is_valid(),
        )
        is_start, has_capital, is_known = (
            mask.to_numpy(zero_copy_only=False) for mask in masks
        )
        scores = np.full((len(is_known), len(model.shares)), _IMPOSSIBLE_SCORE)
        scores[is_known, tags.flatten().drop_null().to_numpy()] = 0
        scores[~is_known] = (
            unknown_scores.flatten().flatten().to_numpy().reshape(-1, len(model.shares))
        )
        scores[~is_start] += model.capitals[has_capital[~is_start].astype(int)]
        states = viterbi_decode(scores, is_start, model.transitions)
        return pa.ListArray.from_arrays(
            tags.offsets.to_numpy() - tags.offsets[0].as_py(), states
        )

    return arrow_udf(decode, "array<int>")(
        tokens.opens, tokens.has_capital, tokens.tag, tokens.scores
    )
