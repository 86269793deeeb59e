import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyweir.llm.decision_lists import Rule, Threshold, learn_rules
from tallyweir.llm.quality import fit_quality_rules, apply_quality_rules
from tallyweir.llm.reports import quality_verdicts
from tallyweir.llm.sampling import labelled_sample
from tallyweir.llm.tables import read_documents, read_labels
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, with_clashing_columns

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def test_counts_match_reference_without_python_udf_or_shuffle(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "a\n",
        "\n",
        " \r\n",
        "é#\u00a0 ",
        "\U0001f600\v",
    ]
    input_rows = EDGE_CASE_ROWS + [
        (0, "".join(rng.choices(fragments, k=rng.randrange(70)))) for _ in range(300)
    ]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    result_df = apply_quality_rules(
        with_clashing_columns(documents(spark, input_rows)), []
    ).select("text", *columns)
    actual = result_df.collect()
    assert len(actual) == len(input_rows)
    assert [row[1:] for row in actual] == [
        reference_counts(row.text or "") for row in actual
    ]
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_base_rules_at_boundary_values(spark):
    def make_text_with_repeat(n_filler_words: int) -> str:
        return " ".join(["a b c d e", *map(str, range(n_filler_words)), "a b c d e"])

    texts = [
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8 9 10",
        make_text_with_repeat(39),
        make_text_with_repeat(40),
    ]
    result_df = apply_quality_rules(
        documents(spark, list(enumerate(texts))), []
    ).orderBy("doc_id")
    assert [row.base_failed for row in result_df.collect()] == [
        True,
        False,
        True,
        False,
    ]


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Threshold("n_words", True, 30.0),)),
        Rule((Threshold("n_words", True, 20.0),)),
    ]
    result_df = apply_quality_rules(
        documents(spark, [(size, prose(size, size)) for size in (20, 30, 31)]), rules
    )
    actual = [(row.rule, row.kept) for row in result_df.orderBy("doc_id").collect()]
    assert actual == [
        (None, True),
        ("n_words > 20.0", False),
        ("n_words > 30.0", False),
    ]


def test_learn_rules_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(1)

    def generate_examples(size: int) -> tuple[dict, np.ndarray]:
        features = dict(zip("abcd", rng.random((4, size))))
        return features, (features["a"] > 0.6) & (features["b"] <= 0.5) | (
            features["c"] > 0.9
        )

    features, labels = generate_examples(5000)
    rules = learn_rules(features, labels ^ (rng.random(5000) < 0.02))
    features, labels = generate_examples(5000)
    predicted = np.any(
        [
            np.all([cond.holds(features) for cond in rule.thresholds], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predicted == labels).mean() > 0.98
    assert sorted(
        sorted({cond.statistic for cond in rule.thresholds}) for rule in rules[:2]
    ) == [["a", "b"], ["c"]]


def test_constant_feature_yields_no_rules():
    assert learn_rules({"a": np.ones(50)}, np.arange(50) % 2 == 0) == []


def test_learned_rules_generalize_to_unlabelled_documents(spark):
    texts = [
        prose(doc_id, 50).upper() if doc_id % 5 == 0 else prose(doc_id, 50)
        for doc_id in range(200)
    ]
    docs = documents(spark, [*enumerate(texts), (200, None), (None, texts[1])])
    label_rows = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(100)] + [
        (101, None),
        (None, 0),
        (200, 0),
        (5, 1),
    ]
    rules = fit_quality_rules(
        docs, spark.createDataFrame(label_rows, "doc_id bigint, quality int")
    )
    rejected = apply_quality_rules(docs, rules).filter("NOT kept").collect()
    assert {row.doc_id for row in rejected} == set(range(0, 201, 5))
    assert [cond.statistic for rule in rules for cond in rule.thresholds] == [
        "capital_share"
    ]


def test_sample_size_is_bounded_with_duplicate_keys(spark):
    docs = documents(spark, [(min(i, 50), "text") for i in range(300)])
    labels = docs.select("doc_id")
    assert (
        labelled_sample(docs, labels, labels.doc_id > 9, 1000, "doc_id", "text").count()
        == 51
    )
    assert (
        0
        < labelled_sample(
            docs, labels.distinct(), labels.doc_id > 9, 20, "doc_id", "text"
        ).count()
        <= 20
    )


def test_empty_input_yields_no_rules_and_empty_output(spark, no_docs):
    assert (
        fit_quality_rules(no_docs, no_docs.selectExpr("doc_id", "0 AS quality")) == []
    )
    assert apply_quality_rules(no_docs, []).isEmpty()


@pytest.mark.parametrize("seed", range(5))
def test_first_threshold_maximizes_information_gain(monkeypatch, seed):
    monkeypatch.setattr("tallyweir.llm.decision_lists._PRUNING_SHARE", 0)
    rng = np.random.default_rng(seed)
    features = {name: rng.integers(0, 12, 150).astype(float) for name in "abc"}
    labels = features["a"] - features["b"] + rng.normal(0, 3, 150) > 4

    def compute_gain(threshold: Threshold) -> float:
        covered = labels[threshold.holds(features)]
        return (
            covered.sum() * np.log2(covered.mean() / labels.mean())
            if covered.any()
            else 0
        )

    candidates = [
        Threshold(name, above, cut + 0.5)
        for name in "abc"
        for above in (False, True)
        for cut in range(11)
    ]
    first_threshold = learn_rules(features, labels, min_precision=0)[0].thresholds[0]
    assert compute_gain(first_threshold) == pytest.approx(
        max(map(compute_gain, candidates))
    )


def test_report_matches_reference_counts_and_labels(spark, medium_dir):
    texts = dict(read_documents(spark, medium_dir).select("doc_id", "text").collect())
    report = (
        quality_verdicts(spark, medium_dir)
        .join(read_labels(spark, medium_dir), "doc_id", "left")
        .collect()
    )
    assert {row.doc_id: row[1:7] for row in report} == {
        key: reference_counts(text)[:6] for key, text in texts.items()
    }
    label_matches = [
        row.kept == row.quality
        for row in report
        if row.quality is not None and not row.base_failed
    ]
    assert any(row.rule for row in report) and np.mean(label_matches) > 0.95
