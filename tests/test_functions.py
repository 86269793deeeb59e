"""Tests for column functions against known examples and pure-Python reference implementations."""

import math
import random
import statistics
import sys
import time
import unicodedata
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit, repeat

from tallyweir.functions import bins, parsing, strings, text, words
from tallyweir.functions.distributions import (
    chi_square_tail,
    student_t_two_sided,
    with_normal_quantile,
)
from tallyweir.plans.loans.dataset import AUDIENCE_CODES, MOJIBAKE_REPLACEMENTS
from tests.made_up_tables import ACUTE, NO_BREAK_SPACE, REPLACEMENT


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, input_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {input_type}"
        )
        assert dict(input_df.select("value", column_fn("value")).collect()) == cases

    return assert_cases


def test_whitespace_chars_match_unicode_definition():
    separators = {
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)).startswith("Z")
    }
    assert set(strings.WHITESPACE_CHARS) == separators | set("\t\n\x0b\x0c\r\x85")


def test_strip_and_collapse_whitespace(check):
    check(
        strings.strip,
        {
            f"\t a b{NO_BREAK_SPACE}\n": "a b",
            strings.WHITESPACE_CHARS: "",
            "\x1fa": "\x1fa",
            None: None,
        },
    )
    check(
        strings.single_spaced,
        {f"a{strings.WHITESPACE_CHARS}b \tc d": "a b c d", "\n": " "},
    )


def test_translate_label_ignores_case_but_not_whitespace(check):
    cases = {
        "Bonne": "good",
        "BONNE": "good",
        " Bonne": " Bonne",
        "Autre": "Autre",
        "good": "good",
        None: None,
    }
    check(lambda label: strings.translate_label(label, {"Bonne": "good"}), cases)
    check(
        lambda label: strings.translate_label(
            label, {"Bonne": "good"}, ignore_case=False
        ),
        {"BONNE": "BONNE"},
    )


def test_translate_label_handles_overlapping_keys_and_values(check):
    check(
        lambda label: strings.translate_label(label, {"a": "B", "b": "c"}),
        {"a": "B", "B": "c"},
    )


def test_replacements_are_applied_sequentially(check):
    # The mojibake strings are synthetic test data.
    check(
        lambda value: strings.replace_in_order(value, MOJIBAKE_REPLACEMENTS),
        {"fãete": "fête", "garðcon": "garçon", "ãae": "é"},
    )


def test_extract_code_prefers_longest_match(check):
    cases = {" E ": "E", "ABB": "BB", "TP BB": "BB", "E/A": "A", "e": None, None: None}
    check(lambda value: strings.extract_code(value, AUDIENCE_CODES), cases)


def test_parse_numbers(check):
    invalid_cases = dict.fromkeys(
        [None, "", "N/A", "nan", "inf", "1e999", "1,5", "1d", "0x1p3", "1\n", "."]
    )
    check(
        parsing.parse_number,
        {"5800.0": 5800.0, " 1.3e+03 ": 1300.0, "-.5": -0.5, "+7.": 7.0}
        | invalid_cases,
    )
    check(
        parsing.parse_whole_number,
        {"12": 12, " 12.0 ": 12, "-3": -3, "12.5": None, "2147483648": None}
        | invalid_cases,
    )


def test_parse_dates_and_timestamps(check):
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "4870",
            "2026-02-30",
            "2026-1-5",
            "0000-01-01",
            "2026-01-15T24:00:00",
            "2026-01-15Z",
        ]
    )
    check(
        parsing.parse_day,
        {"2026-01-15": date(2026, 1, 15), "2024-02-29 23:59:59": date(2024, 2, 29)}
        | invalid_cases,
    )
    timestamp_cases = {
        "2026-01-15": datetime(2026, 1, 15),
        "2026-03-29T02:30:00Z": datetime(2026, 3, 29, 2, 30),
    }
    check(parsing.parse_time, timestamp_cases | invalid_cases)


def test_parse_time_is_independent_of_session_time_zone(check, configure):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    check(parsing.parse_time, {"2026-03-29T02:30:00Z": datetime(2026, 3, 29, 2, 30)})


def test_plain_decimal_avoids_scientific_notation(check):
    numbers = [5800.0, 0.0, -0.25, 1e7, 12345678.9, -1.5e10, 1e-5, -1.25e-7, 1e22]
    cases = {number: np.format_float_positional(number, trim="0") for number in numbers}
    check(parsing.plain_decimal, cases | {None: None}, "double")


def test_threshold_flags_and_binning(check):
    bounds = lit(0), lit(10)
    check(
        lambda value: bins.threshold_flag(value, 6000),
        {6000.0: False, 6000.5: True, None: False},
        "double",
    )
    check(
        lambda value: bins.equal_width_bin(value, *bounds, 2),
        {0: 0, 5: 1, 10: 1, None: None},
        "int",
    )
    check(
        lambda value: bins.equal_width_bin(value, *bounds, 2, right_closed=True),
        {0: 0, 5: 0, 10: 1},
        "int",
    )
    check(
        lambda value: bins.count_edges_reached(value, [2, 2, 5]),
        {1: 0, 2: 2, 5: 3, None: None},
        "int",
    )
    check(
        lambda value: bins.count_edges_reached(value, [2, 2, 5], strictly=True),
        {2: 0, 5: 2, 6: 3},
        "int",
    )


def test_stage_directions_are_separated_from_spoken_text(check):
    # The dialogue lines, including the malformed ones, are synthetic test data.
    line = '{Tired} It\'s  "LATE" [aside]'
    check(
        text.spoken_text,
        {
            line: "it's late",
            "[a [b] c]": "[a c]",
            "a\x07b\x85c\r\nd": "abc d",
            "[] <open": "[] <open",
        },
    )
    check(
        text.stage_directions,
        {line: "{Tired} [aside]", "{a [b]\nc}": "{a [b]\nc}", "plain": ""},
    )
    check(
        text.normalized,
        {
            f"e{ACUTE}{REPLACEMENT}🎲": "é🎲",
            f"e{REPLACEMENT}{ACUTE}": f"e{ACUTE}",
            "": "",
            None: "",
        },
    )


def test_tokenization_and_sentence_count(check):
    check(text.space_tokens, {"a, b": ["a,", "b"], "": [], None: []})
    check(text.letter_tokens, {"L'Été 2m²": ["l", "été", "m"], None: []})
    check(text.word_tokens, {"L'Été a_2m²": ["l", "été", "a_2m²"]})
    check(
        text.adjacent_letter_tokens,
        {f"Ab  c{NO_BREAK_SPACE}d, e-f g": ["ab c", "c d", "f g"], "a": []},
    )
    check(text.sentence_count, {"": 0, "hi": 1, "hi.": 1, "a.b c?! . d": 3})


def test_senses(check):
    check(text.senses, {f" a |{NO_BREAK_SPACE}|| b c|a": ["a", "b c", "a"], None: []})
    check(text.sense_count, {f" a |{NO_BREAK_SPACE}|| b c|a": 3, "": 0, None: 0})


def test_hypernyms(check):
    cases = {
        "Ce mot désigne une plante qui grimpe.": "plante",
        "SONT les outils; rares": "outils",
        "Botanique: l'arbre à pain": "arbre à pain",
        "Botanique : un arbre": None,
        "Ouest du pays.": None,
        "Rare | est un outil.": None,
        None: None,
    }
    check(text.hypernym, cases)


def test_regexes_run_in_linear_time_on_pathological_input(spark):
    # Both synthetic strings contain many candidate start positions where the match ultimately fails.
    unclosed_brackets = concat(lit("[a] [] "), repeat(lit("[b "), 300_000))
    unterminated_phrases = concat(
        repeat(lit("est un mot "), 100_000), lit("9 est une fin.")
    )
    start_time = time.monotonic()
    result_df = spark.range(1).select(
        text.span_count(unclosed_brackets, "[", "]"),
        text.stage_directions(unclosed_brackets),
        text.hypernym(unterminated_phrases),
    )
    assert tuple(result_df.first()) == (1, "[a]", "fin")
    assert time.monotonic() - start_time < 60


def test_word_shape_features(check):
    check(
        words.is_alphabetic,
        {"porte-clé": True, "-": False, "a b": False, f"e{ACUTE}": False},
    )
    check(words.vowel_consonant_pattern, {"abaca": "VCVCV", "Cœur-Év2": "CCVC-VC2"})
    check(words.syllable_count, {"abaca": 3, "pst": 1, "Œuf": 2})
    check(
        words.stress_position,
        {"abaca": "final", "arts": "penult", "arbrs": "anté-penult", "pst": None},
    )


def test_compound_parts(check):
    cases = {
        "porte--clé": ["porte", "clé"],
        "-": [],
        "motValiseÉtui": ["mot", "Valise", "Étui"],
        "lavande": ["lav", "ande"],
        "l'an 2": ["l", "an", "2"],
        "pst": ["pst"],
    }
    check(words.compound_parts, cases)


def test_irregular_forms(spark):
    cases = [
        ("chats", "chat", False),
        ("chatonnes", "chat", True),
        ("yeux", "oeil", True),
        ("été", "ete", False),
        ("a", None, False),
    ]
    pairs_df = spark.createDataFrame(
        cases, "word string, lemma string, expected boolean"
    )
    assert [
        row[0]
        for row in pairs_df.select(words.is_irregular_form("word", "lemma")).collect()
    ] == [case[2] for case in cases]


def test_normal_quantiles(spark):
    rng = random.Random(0)
    probabilities = [
        0.5,
        0.075,
        1e-300,
        *[10.0**-power for power in range(1, 16)],
        *[rng.random() for _ in range(200)],
    ]
    actual = with_normal_quantile(
        spark.createDataFrame([(p,) for p in probabilities], "p double"), "p", "z"
    ).collect()
    assert [row.z for row in actual] == pytest.approx(
        [statistics.NormalDist().inv_cdf(row.p) for row in actual], rel=1e-14
    )


@pytest.mark.parametrize("x", [0.01, 1.0, 3.84, 20.0, 400.0])
def test_tail_probabilities_match_closed_forms(x):
    assert chi_square_tail(x, 1) == pytest.approx(
        math.erfc(math.sqrt(x / 2)), rel=1e-11, abs=0
    )
    assert chi_square_tail(x, 4) == pytest.approx(
        math.exp(-x / 2) * (1 + x / 2), rel=1e-11, abs=0
    )
    assert student_t_two_sided(x, 1) == pytest.approx(
        2 / math.pi * math.atan(1 / x), rel=1e-11
    )
    assert student_t_two_sided(-x, 2) == pytest.approx(
        1 - x / math.sqrt(2 + x * x), rel=1e-9
    )


def test_tail_probabilities_at_critical_values_and_edge_cases():
    assert chi_square_tail(18.307, 10) == pytest.approx(0.05, abs=1e-5)
    assert student_t_two_sided(2.228, 10) == pytest.approx(0.05, abs=1e-4)
    assert student_t_two_sided(0.0, 5) == chi_square_tail(3.0, 0) == 1.0


@pytest.mark.parametrize("dof", [10**7, 10**9, 10**12])
@pytest.mark.parametrize("t", [0.5, 1.96, 6.0])
def test_student_t_converges_to_normal_for_large_dof(t, dof):
    assert student_t_two_sided(t, dof) == pytest.approx(
        math.erfc(t / math.sqrt(2)), rel=1e-4, abs=0
    )
