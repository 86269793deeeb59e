import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tallyweir.llm.byte_network import WINDOW_BYTES, ByteNetwork
from tallyweir.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tallyweir.llm.tables import read_documents
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, prose

FOREIGN_TEXTS = [
    "Вчера вечером мы долго гуляли по набережной и разговаривали о книгах.",
    "昨天晚上我们在河边散步，聊了很久关于书的事情。",
    "مشينا مساء أمس طويلا على ضفة النهر وتحدثنا عن الكتب.",
    "Χθες το βράδυ περπατήσαμε πολλή ώρα δίπλα στο ποτάμι και μιλήσαμε για βιβλία.",
    "Eilen illalla kävelimme pitkään joen rannalla ja puhuimme kirjoista.",
    "Wczoraj wieczorem długo spacerowaliśmy nad rzeką i rozmawialiśmy o książkach.",
    "Jana jioni tulitembea kwa muda mrefu kando ya mto na kuzungumza kuhusu vitabu.",
]


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (seed, prose(seed, 40, language), language)
        for seed in range(60)
        for language in SYLLABLES
    ]
    return fit_language_model(
        documents(spark, examples + EDGE_CASE_ROWS),
        max_examples=120,
        steps_per_language=50,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = [rng.normal(size=(width, 256, 2)) for width in (1, 3)]
    network = ByteNetwork(filters, rng.normal(0, 0.3, (4, 3)), np.zeros(3))
    windows = rng.integers(256, size=(6, WINDOW_BYTES), dtype=np.uint8)
    classes = np.arange(6) % 3

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), classes]).mean()

    for parameter, gradient in zip(
        network.parameters(), network.gradients(windows, classes)
    ):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        parameter.flat[max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient.flat[max_index], rel=0.02
        )
        parameter.flat[max_index] -= 1e-3


def test_identifies_language_of_unseen_texts(model):
    expected = [language for language in SYLLABLES for _ in range(50)]
    predictions = model.predict(
        pa.array(
            [prose(1000 + seed, 6, language) for seed, language in enumerate(expected)]
        )
    )
    assert predictions.field("lang_pred").to_pylist() == expected


def test_prediction_does_not_truncate_long_text(model):
    (prediction,) = model.predict(
        pa.array([f"{prose(1, 5000, 'south')} {prose(2, 12_000, 'north')}"])
    ).to_pylist()
    assert prediction["lang_pred"] == "north" and 0.7 < prediction["score"] < 0.9


def test_only_rows_without_letters_are_undetermined(model, odd_docs):
    result_df = identify_language(odd_docs, model)
    result = result_df.collect()
    assert result_df.columns == odd_docs.columns and len(result) == len(EDGE_CASE_ROWS)
    assert {(row.doc_id, row.score) for row in result if row.lang_pred == "und"} == {
        (key, 0) for key in (0, 1, 2, 9)
    }
    assert all(0 <= row.score <= 1 for row in result)


def test_filter_returns_rows_in_requested_languages_unchanged(model, odd_docs):
    assert (
        filter_by_language(odd_docs, model, ["east"], 0.99).collect()
        == odd_docs.filter("lang = 'east'").collect()
    )


def test_model_fitted_on_empty_input_predicts_undetermined(odd_docs, no_docs):
    empty_model = fit_language_model(no_docs)
    assert {
        row.lang_pred for row in identify_language(odd_docs, empty_model).collect()
    } == {"und"}
    assert identify_language(no_docs, empty_model).collect() == []


def test_network_matches_reference_convolution(model):
    network = model.network
    window = np.frombuffer(prose(5, 30).encode()[:WINDOW_BYTES], np.uint8)
    pooled = [
        max(
            0,
            *(
                sum(bank[i, window[start + i], channel] for i in range(len(bank)))
                for start in starts
            ),
        )
        for bank in network.filters
        for starts in [range(WINDOW_BYTES - len(bank) + 1)]
        for channel in range(bank.shape[2])
    ]
    exp_logits = np.exp(np.array(pooled) @ network.weights + network.intercepts)
    assert network.probabilities(window[None])[0] == pytest.approx(
        exp_logits / exp_logits.sum(), rel=1e-4
    )


def test_ties_resolve_to_first_language():
    tied_model = LanguageModel(
        ("east", "north"),
        ByteNetwork([np.zeros((1, 256, 1))], np.zeros((1, 2)), np.zeros(2)),
    )
    assert tied_model.predict(pa.array(["word"])).to_pylist() == [
        {"lang_pred": "east", "score": 0.5}
    ]


def test_training_does_not_truncate_texts(spark):
    digits = "0123456789 " * 500
    examples = [
        (0, digits + prose(seed, 30, lang) + digits, lang)
        for seed in range(5)
        for lang in SYLLABLES
    ]
    preds = fit_language_model(documents(spark, examples)).predict(
        pa.array([prose(9, 30, lang) for lang in SYLLABLES])
    )
    assert preds.field("lang_pred").to_pylist() == list(SYLLABLES)


def test_training_is_invariant_to_duplicates_and_nulls(spark):
    docs_df = documents(
        spark,
        [
            (seed, prose(seed, 9, lang), lang)
            for seed in range(30)
            for lang in SYLLABLES
        ],
    )
    text = when(col("id") % 2 == 0, prose(0, 9, "south")).alias("text")
    skewed_df = docs_df.unionByName(
        spark.range(2_000_000).select(text, lit("south").alias("lang")), True
    )
    expected, actual = (
        fit_language_model(df, max_examples=60, steps_per_language=5)
        for df in (docs_df, skewed_df)
    )
    assert all(
        map(np.array_equal, expected.network.parameters(), actual.network.parameters())
    )


def test_filter_drops_unseen_languages_and_keeps_known_ones(
    spark, small_dir, medium_dir
):
    model = fit_language_model(read_documents(spark, small_dir))
    corpus_df = read_documents(spark, medium_dir)
    foreign_df = documents(spark, list(enumerate(FOREIGN_TEXTS)))
    assert filter_by_language(foreign_df, model).collect() == []
    assert {
        row.lang_pred for row in identify_language(foreign_df, model).collect()
    } <= set(model.languages)
    assert filter_by_language(corpus_df, model).count() >= 0.99 * corpus_df.count()
