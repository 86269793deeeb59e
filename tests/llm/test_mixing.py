import random
from collections import Counter

import pytest

from tallyweir.llm import reports
from tallyweir.llm.mixing import (
    Margin,
    TargetsNotMet,
    calibrate,
    sample_mixture,
    word_count,
)
from tallyweir.llm.tables import read_documents
from tallyweir.llm.topics import fit_topics, term_vector
from tests.llm.corpora import documents, prose

CELLS = [
    ("web", "en", 600),
    ("web", "fr", 100),
    ("books", "en", 100),
    ("books", "fr", 200),
]
UNIFORM_MARGINS = [Margin("source", {"web": 1, "books": 1}), Margin("lang", exponent=0)]


def probabilities(spark, cells, margins, fraction, **options) -> dict:
    df = spark.createDataFrame(cells, "source string, lang string, n bigint")
    return {
        row[: len(margins)]: row.probability
        for row in calibrate(df, margins, "n", fraction, **options).collect()
    }


def test_raking_meets_both_margins_and_preserves_odds_ratio(spark):
    actual = probabilities(spark, CELLS, UNIFORM_MARGINS, 0.2, tolerance=1e-9)
    a, b, c, d = (actual[source, lang] * tokens for source, lang, tokens in CELLS)
    assert [a + b, c + d, a + c, a * d / (b * c)] == pytest.approx([100, 100, 100, 12])


def test_distributed_raking_matches_local_raking(spark):
    local = probabilities(spark, CELLS, UNIFORM_MARGINS, 0.5, tolerance=0.2)
    assert probabilities(
        spark, CELLS, UNIFORM_MARGINS, 0.5, tolerance=0.2, max_local_cells=1
    ) == pytest.approx(local)


@pytest.mark.parametrize("max_local_cells", [1, 100])
def test_local_and_distributed_raking_match_reference(spark, max_local_cells):
    cells = [
        ("web", "en", 600),
        ("web", "fr", 290),
        ("books", "en", 400),
        ("books", "fr", 210),
    ]
    fitted = {(source, lang): float(tokens) for source, lang, tokens in cells}
    for margin in [0, 1] * 100:
        totals = Counter()
        for cell, tokens in fitted.items():
            totals[cell[margin]] += tokens
        fitted = {
            cell: tokens * 150 / totals[cell[margin]] for cell, tokens in fitted.items()
        }
    expected = {
        (source, lang): fitted[source, lang] / tokens for source, lang, tokens in cells
    }
    assert probabilities(
        spark, cells, UNIFORM_MARGINS, 0.2, max_local_cells=max_local_cells
    ) == pytest.approx(expected, rel=1e-4)


def test_small_source_is_fully_sampled_and_shortfall_is_redistributed(spark):
    cells = [
        ("web", "en", 700),
        ("books", "en", 200),
        (None, "en", 20),
        ("spam", "en", 80),
    ]
    actual = probabilities(
        spark,
        cells,
        [Margin("source", {"web": 1, "books": 1, None: 1, "absent": 5})],
        0.3,
    )
    assert actual == pytest.approx({("web",): 0.2, ("books",): 0.7, (None,): 1.0})


def test_warns_on_conflicting_targets(spark):
    margins = [
        Margin("source", {"web": 9, "books": 1}),
        Margin("lang", {"en": 1, "fr": 9}),
    ]
    with pytest.warns(TargetsNotMet):
        probabilities(spark, [("web", "en", 500), ("books", "fr", 500)], margins, 0.5)


def test_sample_matches_target_shares(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "least(id % 10, 2) AS source",
        "least(id % 7, 1) AS lang",
        "id % 3 AS topic",
        "1 + id % 11 AS n",
    )
    margins = [
        Margin("source", exponent=0),
        Margin("lang", {"0": 0.3, "1": 0.7}),
        Margin("topic"),
    ]
    sample = sample_mixture(docs_df, margins, "n", 0.12).toPandas()
    shares = [
        (sample.groupby(margin.column).n.sum() / sample.n.sum()).tolist()
        for margin in margins
    ]
    assert sum(shares, []) == pytest.approx(
        [1 / 3] * 3 + [0.3, 0.7] + [1 / 3] * 3, abs=0.02
    )
    assert sample.n.sum() == pytest.approx(0.12 * 360_000, rel=0.04)


def test_full_sample_keeps_edge_case_rows_except_in_zero_token_cells(odd_docs, no_docs):
    topics = fit_topics(odd_docs.withColumn("terms", term_vector("text")), 4)
    margins = [
        Margin("source", exponent=0.5),
        Margin("lang"),
        Margin(topics.topic(term_vector("text"), "lang")),
    ]
    sample_df = sample_mixture(odd_docs, margins, word_count("text"), 1.0)
    assert sorted(sample_df.columns) == sorted(odd_docs.columns)
    assert Counter(row.doc_id for row in sample_df.collect()) == Counter(
        [3, 3, 3, None, None, 7, 8, 9, -10]
    )
    assert sample_mixture(no_docs, margins, word_count("text"), 0.5).isEmpty()


def test_texts_on_same_subject_share_a_topic_across_languages(spark):
    rng = random.Random(0)
    subjects = [
        "river flood gauge water level bridge".split(),
        "novel author library shelf reader chapter".split(),
    ]
    texts = [
        (
            doc_id,
            f"{prose(doc_id, 30, language)} {' '.join(rng.choices(subjects[doc_id % 2], k=25)).title()}",
            language,
        )
        for doc_id, language in enumerate(
            rng.choices(["north", "south", "east"], k=200)
        )
    ]
    profiles_df = documents(spark, [*texts, (200, "a b c"), (201, None)]).withColumn(
        "terms", term_vector("text")
    )
    topics = fit_topics(profiles_df, 2)
    topic_by_id = dict(
        profiles_df.select("doc_id", topics.topic("terms", "lang")).collect()
    )
    assert (
        dict(
            profiles_df.select("doc_id", topics.topic_of_text("text", "lang")).collect()
        )
        == topic_by_id
    )
    assert [topic_by_id[doc_id] for doc_id in range(202)] == [
        topic_by_id[0],
        1 - topic_by_id[0],
    ] * 100 + [None, None]


def test_report_weights_by_token_count_and_meets_all_three_margins(spark, medium_dir):
    sample = reports.mixture_sample(spark, medium_dir).toPandas().set_index("doc_id")
    lengths = (
        reports.token_lengths(spark, medium_dir).toPandas().set_index("doc_id").n_tokens
    )
    assert sample.n_tokens.equals(lengths[sample.index])

    profiles_df = reports.build_mixture_profiles(read_documents(spark, medium_dir))
    topic = fit_topics(profiles_df, reports.N_TOPICS).topic("terms", "lang")
    cells = (
        calibrate(profiles_df, reports.mixture_margins(topic), "n_tokens", 0.6)
        .toPandas()
        .fillna("none")
    )
    assert set(sample.probability.round(9)) <= set(cells.probability.round(9))
    cells["expected"] = cells.tokens * cells.probability
    assert cells.expected.sum() == pytest.approx(0.6 * lengths.sum(), rel=1e-3)
    for margin, exponent in enumerate([0.5, 0.7, 0.5]):
        totals = (
            cells.groupby(f"value_{margin}")[["tokens", "expected"]]
            .sum()
            .query("expected < 0.99 * tokens")
        )
        scales = totals.expected / totals.tokens**exponent
        assert len(scales) > 1 and scales.max() == pytest.approx(scales.min(), rel=0.01)
