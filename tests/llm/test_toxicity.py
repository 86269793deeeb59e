"""Tests for toxicity scoring. All abusive sentences here are synthetic test data."""

import itertools
import math

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyweir.llm.abuse_grammar import Grammar
from tallyweir.llm.sampling import labelled_sample
from tallyweir.llm.tables import read_documents, read_labels
from tallyweir.llm.toxicity import ClauseScorer, drop_toxic, fit_grammar, score_toxicity
from tallyweir.llm.transducers import Arc, ArcTable, Transducer, compose, union
from tests.comparison import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, with_clashing_columns


def finding(text: str, grammar: Grammar | None = None) -> dict:
    return ClauseScorer(grammar or Grammar()).findings(pa.array([text])).to_pylist()[0]


@pytest.fixture(scope="module")
def fitted(spark, medium_dir) -> Grammar:
    """Fit a grammar on the labelled medium dataset, in which insults rarely have a target."""
    return fit_grammar(
        read_documents(spark, medium_dir), read_labels(spark, medium_dir)
    )


def test_best_path_has_maximum_weight():
    def get_arcs(state: int, symbol: int) -> list[Arc]:
        return [
            Arc(
                step, (state + symbol * step) % 3, 1 / (1 + (state + symbol + step) % 4)
            )
            for step in (1, 2)
        ]

    lattice = [
        [(0, 0.9), (1, 0.7)],
        [(2, 1.0)],
        [(1, 0.6), (2, 0.95)],
        [(0, 0.3), (1, 0.8)],
    ]
    paths = []
    for symbols, choices in itertools.product(
        itertools.product(*lattice), itertools.product((0, 1), repeat=4)
    ):
        path = [Arc(None, 0, math.prod(prior for _, prior in symbols))]
        for (symbol, _), choice in zip(symbols, choices):
            path.append(get_arcs(path[-1].state, symbol)[choice])
        if path[-1].state == 1:
            paths.append(
                (
                    math.prod(arc.weight for arc in path),
                    [arc.output for arc in path[1:]],
                )
            )
    weight, outputs = ArcTable(
        Transducer(0, get_arcs, lambda state: state == 1), [0, 1, 2]
    ).best_path(lattice)
    assert (pytest.approx(weight), outputs) in paths and weight == pytest.approx(
        max(paths)[0]
    )


def test_compose_chains_outputs_and_multiplies_weights():
    add_one = Transducer(0, lambda state, symbol: [Arc(symbol + 1, 0, 0.5)])
    double = Transducer(0, lambda state, symbol: [Arc(2 * symbol, 0, 0.25)])
    accept_even = Transducer(
        0, lambda state, symbol: [] if symbol % 2 else [Arc(str(symbol), 0, 0.5)]
    )
    table = ArcTable(compose(union(add_one, double), accept_even), [1, 2, 3])
    assert table.best_path([[(1, 1.0)], [(3, 1.0)]]) == (1 / 16, ["2", "4"])
    assert table.best_path([[(1, 1.0)], [(2, 1.0)]]) == (1 / 64, ["2", "4"])


@pytest.mark.parametrize(
    "text, pattern, is_toxic",
    [
        ("You are an IDIOT.", "insult", True),
        ("What a moron you are", "insult", True),
        ("I’ll find and hurt you!", "threat", True),
        ("I am not angry, but you're a loser", "insult", True),
        ("I told you that you are an idiot", "insult", True),
        ("We said we will hurt you", "threat", True),
        ('Stop it with "he said" already you moron', "insult", True),
        ("No, you idiot!", "insult", True),
        ("I will kill them all.", "threat", True),
        ('He is 6" tall and you are an idiot', "insult", True),
        ('"You idiot!" was all that stood there', "insult reported", False),
        ("Java has a garbage collector.", "insult unaimed", False),
        ("The pig is in the barn.", "insult unaimed", False),
        ("The pig ate them", "insult unaimed", False),
        ("She claimed I said you are an idiot", "insult reported", False),
        ("You are not an idiot.", "insult negated", False),
        ("I will never hurt you", "threat negated", False),
        ("She said that you are an idiot", "insult reported", False),
        ('The note read "we will kill you".', "threat reported", False),
        ("Thank you. Take out the trash", "insult unaimed", False),
        ("You know that the bins are for trash", "insult unaimed", False),
        ("The candle will burn for hours", None, False),
        ("Your skill is a pigment of yours", None, False),
        ("", None, False),
    ],
)
def test_clause_scoring_uses_context(text, pattern, is_toxic):
    actual = finding(text)
    assert (actual["pattern"], actual["score"] >= 0.5) == (pattern, is_toxic)


@pytest.mark.parametrize(
    "text, is_toxic",
    [
        ("Java has a garbage collector.", False),
        ("The pig is in the barn.", False),
        ("You are not an idiot.", False),
        ("She said that you are an idiot", False),
        ("I will never hurt you", False),
        ("You pig!", True),
        ("No, you idiot!", True),
        ("I will kill them all.", True),
        ('He is 6" tall and you are an idiot', True),
    ],
)
def test_fitted_grammar_still_uses_context(fitted, text, is_toxic):
    assert fitted.epithets and (finding(text, fitted)["score"] >= 0.5) == is_toxic


def test_reports_highest_scoring_clause_regardless_of_position():
    assert (
        finding(f"You are no fool. {prose(1, 50_000)}. You idiot! You moron!")["clause"]
        == "you idiot"
    )
    assert (
        finding("word " * 50_000 + "not a fool " * 100 + "and then again you idiot")[
            "pattern"
        ]
        == "insult"
    )


def test_fit_learns_words_and_weights_but_ignores_words_from_duplicates(spark):
    def make_text(doc_id: int) -> str:
        word = "zorblat" + "aeiou"[doc_id % 5] if doc_id % 6 == 0 else "trash"
        return f"{prose(doc_id, 30)} {word} {prose(doc_id, 9)}"

    duplicates = [
        (doc_id, "harmless zorblata bystander") for doc_id in range(600, 720, 6)
    ]
    docs = documents(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(300)),
            *duplicates,
            (None, "x"),
            (1000, None),
        ],
    )
    labels = docs.selectExpr(
        "doc_id", "CASE WHEN doc_id != 6 THEN int(doc_id % 6 = 0) END AS toxic"
    )
    grammar = fit_grammar(docs, labels)
    expected = {
        "zorblatu": True,
        "not zorblatu": False,
        "you trash": False,
        "bystander": False,
    }
    assert {
        text: finding(text, grammar)["score"] >= 0.5 for text in expected
    } == expected


def test_learned_stem_is_longest_common_prefix(spark):
    def make_text(doc_id: int) -> str:
        word = {0: "pathetic", 5: "grumbleto" + "abcdefghijklm"[doc_id % 13]}.get(
            doc_id % 10, "grumbler"
        )
        return f"{prose(doc_id, 30)} {word}"

    duplicates = [(doc_id, "pathetic bystander") for doc_id in range(600, 700, 5)]
    docs = documents(
        spark, [*((doc_id, make_text(doc_id)) for doc_id in range(300)), *duplicates]
    )
    grammar = fit_grammar(
        docs,
        docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic"),
        Grammar(insults={}),
    )
    assert set(grammar.insults) == {"pathetic", "grumbleto*"}
    expected = {
        "pathetic": True,
        "pathway": False,
        "grumbletoz": True,
        "grumbler": False,
        "grumblets": False,
    }
    assert {
        text: finding(text, grammar)["score"] >= 0.5 for text in expected
    } == expected


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (50, "you idiot"), (50, "you idiot")])
    )
    scored_df = score_toxicity(docs, Grammar())
    assert scored_df.columns == docs.columns
    assert sorted(row.score for row in scored_df.collect()) == [0.0] * len(
        EDGE_CASE_ROWS
    ) + [0.95, 0.95]
    assert (
        drop_toxic(docs, Grammar()).collect()
        == docs.filter("NOT doc_id <=> 50").collect()
    )


def test_fit_without_labels_returns_default_grammar(no_docs):
    assert fit_grammar(no_docs, no_docs.selectExpr("doc_id", "1 AS toxic")) == Grammar()
    assert drop_toxic(no_docs, Grammar()).collect() == []


def test_sample_is_unaffected_by_many_duplicate_and_orphaned_labels(spark):
    docs = documents(spark, [(key, f"text {key}") for key in range(100)])
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    extra_labels = spark.range(2_000_000).selectExpr(
        "if(id % 2 = 0, 7, -id) AS doc_id", "1 AS toxic"
    )
    baseline, actual = (
        rows(labelled_sample(docs, labels_df, col("toxic") == 1, 40, "doc_id", "text"))
        for labels_df in (labels, labels.union(extra_labels))
    )
    assert len(baseline) == 40 and actual == baseline
