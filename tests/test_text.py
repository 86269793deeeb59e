"""Tests for the corpus and spelling operators, using handcrafted words and texts."""

from itertools import product

from pyspark.sql.functions import col, concat, lit, repeat

from tallyweir.functions.text import space_tokens, word_tokens
from tallyweir.operators import spelling, text
from tests.comparison import rows
from tests.made_up_tables import ACUTE


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_edit_neighbour_counts_match_brute_force(spark):
    generated_words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("aé🎲", repeat=length)
    ][::2]
    words = [
        *generated_words,
        "chat",
        "chats",
        "chut",
        "hcat",
        "Chat",
        f"e{ACUTE}",
        "e",
        "x" * 400,
        "x" * 401,
    ]
    df = spark.createDataFrame(
        [(word,) for word in [*words, "chat", "", None]], "word string"
    )
    expected = {
        word: sum(one_edit_apart(word, other) for other in words) for word in words
    }
    assert dict(spelling.count_edit_neighbours(df, "word").collect()) == expected


def test_count_chars_counts_code_points(spark):
    df = spark.createDataFrame([("a🎲 a",), ("",), (None,)], "text string")
    assert rows(spelling.count_chars(df, "text")) == [(" ", 1), ("a", 2), ("🎲", 1)]


def test_top_suffixes_are_padded_with_zero_count_suffixes(spark):
    df = spark.createDataFrame(
        [("ab", "m"), ("b", "m"), ("xc", "m"), ("xd", "f"), ("xa", None)],
        "word string, gender string",
    )
    top_suffixes_df = spelling.top_suffixes_by_class(
        df, "word", "gender", [1], k=2
    ).select("gender", "place", "suffix", "n_words", "percent")
    assert rows(top_suffixes_df) == [
        ("f", 1, "d", 1, 100.0),
        ("f", 2, "b", 0, 0.0),
        ("m", 1, "b", 2, 66.67),
        ("m", 2, "c", 1, 33.33),
    ]


def test_vocabulary_stats_ignore_empty_and_null_texts(spark):
    df = spark.createDataFrame([("a b a",), ("",), (None,), ("c",)], "text string")
    assert rows(
        text.vocabulary_stats(text.count_items(df, space_tokens("text"), "token"))
    ) == [(4, 3, 0.75, 2, 2 / 3)]


def test_ngrams_span_punctuation(spark):
    df = spark.createDataFrame(
        [("Été chaud, ça | va",), ("seul",)], "text string"
    ).select(word_tokens("text").alias("tokens"))
    assert rows(text.word_ngrams(df, "tokens", [2, 5])) == [
        (2, "chaud ça"),
        (2, "ça va"),
        (2, "été chaud"),
    ]


def test_long_text_is_counted_without_truncation(spark):
    df = spark.range(1).select(
        "id", concat(repeat(lit("Un mot "), 100_000), lit("{fin} final")).alias("text")
    )
    top_ngram = text.ngram_summary(df, "id", "text", [2], k=1, examples=1).first()
    assert (top_ngram.ngram, top_ngram.occurrences, top_ngram.total_ngrams) == (
        "un mot",
        100_000,
        200_001,
    )
    lengths_df = text.with_text_lengths(
        text.clean_text(df, "text"), "cleaned_text"
    ).select("token_count", "paratext")
    assert rows(lengths_df) == [(200_001, "{fin}")]


def test_short_and_long_stop_word_lists_give_same_result(spark):
    df = spark.createDataFrame(
        [(1, "The cat the, the cat"), (2, "the"), (3, ""), (4, None)],
        "id int, text string",
    )
    short_list_df = spark.createDataFrame([("the",), ("the",)], "word string")
    long_list_df = short_list_df.union(
        spark.range(text.MAX_INLINE_STOP_WORDS).select(col("id").cast("string"))
    )
    for stop_words_df in (short_list_df, long_list_df):
        filtered_df = text.remove_stop_words(
            df, "id", "text", stop_words_df, "kept"
        ).drop("text")
        assert rows(filtered_df) == [(1, "cat the, cat"), (2, ""), (3, ""), (4, None)]
