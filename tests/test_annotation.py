"""Tests for count-based lemmatization, part-of-speech tagging and sentence splitting."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.jobs import annotation
from tallyweir.operators import sentences, text
from tallyweir.operators.lemmas import guess_lemmas
from tallyweir.operators.reshaping import create_local_df
from tallyweir.operators.tagging import tag_tokens, count_tagged_collocations
from tallyweir.operators.viterbi import viterbi_decode
from tallyweir.plans.lexicon.dataset import read_entries
from tallyweir.plans.lexicon.definitions import COLLOCATION_TAGS
from tallyweir.sources.tables import read_table
from tests.comparison import rows, run_sql


def reference_lemma_guess(word: str, dictionary: dict[str, str]) -> str:
    votes = Counter()
    for form, lemma in dictionary.items():
        prefix_len = len(os.path.commonprefix([form, lemma.lower()]))
        common_suffix_len = len(os.path.commonprefix([form[::-1], word[::-1]]))
        old_suffix = form[prefix_len:]
        if (
            form != word
            and common_suffix_len
            and word.endswith(old_suffix)
            and len(old_suffix) < len(word)
        ):
            votes[common_suffix_len, old_suffix, lemma.lower()[prefix_len:]] += 1
    _, old_suffix, new_suffix = min(
        votes, key=lambda rule: (-rule[0], -votes[rule], rule), default=(0, "", "")
    )
    return word.removesuffix(old_suffix) + new_suffix


def test_guess_lemmas_matches_brute_force_reference(spark):
    rng = random.Random(0)

    def random_word(min_len: int, max_len: int) -> str:
        return "".join(rng.choices("aeé\U00010428", k=rng.randint(min_len, max_len)))

    dictionary = {
        stem + random_word(0, 2): (stem + random_word(0, 1)).title()
        for stem in (random_word(0, 3) for _ in range(250))
    }
    words = sorted(
        {*filter(None, dictionary), "z", *(random_word(1, 7) for _ in range(400))}
    )
    entries_df = create_local_df(spark, dictionary.items(), "form string, lemma string")
    result_df = guess_lemmas(
        create_local_df(spark, zip(words), "form string"), entries_df
    )
    guesses = {form: reference_lemma_guess(form, dictionary) for form in words}
    assert rows(result_df) == [
        (form, form in dictionary, guess, dictionary.get(form, guess).lower())
        for form, guess in guesses.items()
    ]


def test_lemma_guesses_beat_identity_baseline(spark, medium_dir, tmp_path):
    annotation.lemmatise_definitions(spark, medium_dir, str(tmp_path))
    metrics = spark.read.parquet(f"{tmp_path}/accuracy").first()
    assert metrics.guess_accuracy > 0.95 > 0.6 > metrics.unchanged_accuracy


@settings(deadline=None)
@given(st.lists(st.integers(1, 5), max_size=5), st.integers(1, 3), st.integers(0, 1000))
def test_viterbi_decode_matches_exhaustive_search(lengths, n_states, seed):
    rng = np.random.default_rng(seed)
    positions = [position for length in lengths for position in range(length)]
    scores = rng.normal(size=(len(positions), n_states))
    transitions = rng.normal(size=(n_states + 1,) * 2)

    def score_path(start: int, path: tuple[int, ...]) -> float:
        transition_score = sum(
            transitions[step] for step in itertools.pairwise([-1, *path, -1])
        )
        return transition_score + sum(
            scores[start + position, state] for position, state in enumerate(path)
        )

    expected = []
    for length in lengths:
        expected += max(
            itertools.product(range(n_states), repeat=length),
            key=lambda path: score_path(len(expected), path),
        )
    assert (
        viterbi_decode(scores, np.array(positions) == 0, transitions).tolist()
        == expected
    )


def test_unknown_tokens_are_tagged_by_context_suffix_and_capitalization(spark):
    known_tags = {
        "le": "DET",
        "l": "DET",
        "qui": "PRON",
        "de": "ADP",
        "paris": "PROPN",
        "chat": "NOUN",
        "dort": "VERB",
    }
    known_tags |= {
        f"{stem}{suffix}": pos
        for stem in "bcdfg"
        for suffix, pos in (("age", "NOUN"), ("eux", "ADJ"))
    }
    training_texts = [
        "le chat qui dort",
        "le bage de Paris",
        "le chat de cage",
        "beux",
        "dage",
    ] * 20
    test_texts = [
        "l'ixo",
        "qui zuv",
        "chat de Wok",
        "chat de wym",
        "zeux",
        "zage",
        None,
        "12 !",
    ]
    texts_df = create_local_df(
        spark, enumerate(test_texts + training_texts), "id int, text string"
    )
    tagged_df = tag_tokens(
        texts_df,
        "id",
        "text",
        create_local_df(spark, known_tags.items(), "form string, pos string"),
    )
    assert dict(
        rows(tagged_df.select("token", "pos"))
    ).items() - known_tags.items() == {
        ("ixo", "NOUN"),
        ("zuv", "VERB"),
        ("wok", "PROPN"),
        ("wym", "NOUN"),
        ("zeux", "ADJ"),
        ("zage", "NOUN"),
    }


def test_empty_dictionary_yields_null_tags(spark):
    texts_df = create_local_df(spark, [(1, "İk b-c")], "id int, text string")
    empty_dictionary_df = create_local_df(spark, [], "form string, pos string")
    assert rows(tag_tokens(texts_df, "id", "text", empty_dictionary_df).drop("id")) == [
        (1, "i", None, False),
        (2, "k", None, False),
        (3, "b", None, True),
        (4, "c", None, False),
    ]


def test_held_out_tagging_is_accurate_and_deterministic(
    spark, configure, medium_dir, tmp_path
):
    tokens_df = annotation.tag_definitions(spark, medium_dir, str(tmp_path))
    metrics = spark.read.parquet(f"{tmp_path}/accuracy").first()
    assert (
        metrics.n_held_out > 1000
        and 1 - metrics.accuracy < (1 - metrics.commonest_tag_accuracy) / 4
    )
    assert tokens_df.filter(
        "pos IS NULL OR (pos <> listed_pos AND NOT held_out)"
    ).isEmpty()
    held_out_sql = """SELECT form FROM word_tags WHERE pos IN ('NOUN', 'PROPN', 'ADJ', 'VERB')
        QUALIFY row_number() OVER (ORDER BY form) % 10 = 0"""
    held_out = set(run_sql(held_out_sql, medium_dir)["form"].to_pylist())
    assert all(
        flag == (token in held_out)
        for token, flag in tokens_df.select("token", "held_out").distinct().collect()
    )
    assert spark.read.parquet(f"{tmp_path}/collocations").count() == 50

    dictionary_tagged_df = (
        spark.read.parquet(f"{tmp_path}/tokens")
        .drop("pos")
        .withColumnRenamed("listed_pos", "pos")
    )
    entries_df = read_entries(spark, medium_dir)
    tags_df = read_table(spark, medium_dir, "word_tags")
    expected_df = text.count_pos_collocations(
        entries_df, "definitions", tags_df, *COLLOCATION_TAGS
    )
    assert rows(
        count_tagged_collocations(dictionary_tagged_df, "word", *COLLOCATION_TAGS)
    ) == rows(expected_df)

    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert rows(annotation.tag_definitions(spark, medium_dir)) == rows(tokens_df)


@pytest.mark.parametrize("most_inline", [0, 100])
def test_abbreviations_are_learned_per_corpus(spark, monkeypatch, most_inline):
    monkeypatch.setattr(sentences, "MOST_INLINE_ABBREVIATIONS", most_inline)
    filler = "nobody has left the old house since the great war came to it"
    lines = [
        "mr. house left. ask mr. new vegas, e.g. now! why? mr.",
        filler,
        filler,
        "it. 3.",
        "",
        None,
    ]
    data = [("game", i, line) for i, line in enumerate(lines)]
    data += [("web", 0, "mr. house"), ("web", 1, "mr mr")]
    texts_df = create_local_df(spark, data, "corpus string, id int, text string")
    abbreviations_df = sentences.learn_abbreviations(texts_df, "text")
    assert rows(abbreviations_df.drop("score")) == [
        ("game", "e.g.", 1, 0),
        ("game", "mr.", 3, 0),
    ]
    assert rows(
        sentences.split_sentences(texts_df, "id", "text", abbreviations_df).filter(
            "id IN (0, 3, 4, 5)"
        )
    ) == [
        ("game", 0, 1, "mr. house left.", 3),
        ("game", 0, 2, "ask mr. new vegas, e.g. now!", 6),
        ("game", 0, 3, "why?", 1),
        ("game", 0, 4, "mr.", 1),
        ("game", 3, 1, "it.", 1),
        ("game", 3, 2, "3.", 1),
        ("web", 0, 1, "mr.", 1),
        ("web", 0, 2, "house", 1),
    ]


def test_split_sentences_without_abbreviations_matches_simple_counts(spark, medium_dir):
    cleaned_df = text.clean_text(
        read_table(spark, medium_dir, "game_texts"), "text_content"
    )
    texts_df = text.with_text_lengths(cleaned_df, "cleaned_text").withColumnRenamed(
        "signature", "corpus"
    )
    empty_abbreviations_df = create_local_df(
        spark, [], "corpus string, abbreviation string"
    )
    grouped = sentences.split_sentences(
        texts_df, "row_id", "cleaned_text", empty_abbreviations_df
    ).groupBy("row_id")
    totals_df = grouped.agg({"sentence_no": "max", "n_tokens": "sum"}).select(
        "row_id", "max(sentence_no)", "sum(n_tokens)"
    )
    assert rows(totals_df) == rows(
        texts_df.filter("n_sent > 0").select("row_id", "n_sent", "token_count")
    )
