"""Tests for main text extraction from HTML. The inline pages are synthetic."""

import html
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence

from tallyweir.llm.html_blocks import ARTICLE, FURNITURE, extract_leaf_blocks
from tallyweir.llm.html_extraction import extract_main_text, fit_block_labeller
from tallyweir.llm.page_examples import labelled_by_markup
from tallyweir.llm.recurrent import SequenceLabeller
from tallyweir.llm.reports import page_texts
from tallyweir.llm.tables import read_pages
from tallyweir.operators.reshaping import create_local_df
from tests.llm.corpora import CLASHING_COLUMNS, prose, with_clashing_columns

PARAGRAPHS = [prose(seed, 40) + "." for seed in range(4)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About us")
    )
    + "</ul>"
)
COMMENT_HTML = f"<p>{prose(9, 50)}.</p>"
LAYOUTS = {
    "landmarks": f"""<header><h2>The Site</h2><nav>{LINKS}</nav></header><main><article><header><h1>Title</h1></header>
        {BODY}<footer>{COMMENT_HTML}</footer></article><section id="comments"><article>{COMMENT_HTML}</article></section></main>
        <aside>{COMMENT_HTML}</aside><footer>{COMMENT_HTML}</footer>""",
    "class names": f"""<body class="sidebar-left"><div class="cookieNotice">{COMMENT_HTML}<button>Accept</button></div>
        <div class="wrap has-sidebar"><div class="post-content"><h1>Title</h1><div class='ad-slot'>{COMMENT_HTML}</div>{BODY}
        <form><label>Your name</label><textarea>Write here.</textarea></form></div>
        <div id=sidebar>{COMMENT_HTML}</div><ol class="comment-list"><li><div class="content">{COMMENT_HTML}</div></ol></div>""",
    "nothing telling": f"<div>{LINKS}</div><div><h1>Title</h1>{BODY}</div><div>{LINKS}</div><div>© The Site</div>",
}


@pytest.fixture(scope="module")
def labeller(spark, small_dir) -> SequenceLabeller:
    return fit_block_labeller(read_pages(spark, small_dir))


def extract_texts(spark, labeller: SequenceLabeller, *pages: str | None) -> list[str]:
    df = create_local_df(spark, enumerate(pages), "page_id int, html string")
    return [
        row.text
        for row in extract_main_text(df, labeller)
        .select("page_id", "text")
        .sort("page_id")
        .collect()
    ]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a &amp;amp; b&#33;&nbsp;&eacute;\n\t c<br>d</p>", ["a &amp; b! é c d"]),
        ("<P>un<B>broken<p>next</DIV> one", ["unbroken", "next one"]),
        (
            '<title>x</title><script>var t="</p>";</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<div title='a > b' data-x=\"<p>\">1 < 2 > 0<div>in</div>out",
            ["1 < 2 > 0", "in", "out"],
        ),
        (
            "<svg/>a<svg><text>b</text></svg><svg-like>c<hr>d<script>never closed",
            ["ac", "d"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>cut <a href=", ["a", "b", "c", "cut"]),
        ("", []),
    ],
)
def test_extracts_leaf_block_texts(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_blocks_record_path_and_link_density():
    menu, first, second = extract_leaf_blocks(
        "<nav><li><a>ab</a>cd</nav><article class='Big-story'><p>one<p>two"
    )
    assert (menu.path.marks, menu.link_share) == ({FURNITURE}, 0.5)
    assert (
        first.path == second.path == (({"<p"}, {"<article", "big", "story"}), {ARTICLE})
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\"&; a",
                "<p",
                "<li>",
                "</div>",
                "<!--",
                "<script",
                "<a ",
                "class",
                "&#",
            ]
        )
    )
)
def test_malformed_html_yields_non_empty_whitespace_normalized_blocks(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in extract_leaf_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "</p><li>", "<a b='", "<!--", "<script ", "<", "&#1", "<p class=has-"],
)
def test_pathological_pages_parse_in_linear_time(piece):
    start = time.process_time()
    extract_leaf_blocks(piece * 100_000)
    assert time.process_time() - start < 5


def test_decodes_numeric_character_references_of_any_length():
    assert (
        extract_leaf_blocks(f"&#{'9' * 5000}; &#{'0' * 5000}65;")[0].text == "\ufffd A"
    )


def random_network() -> tuple[SequenceLabeller, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    network = SequenceLabeller.untrained(n_features=3, n_units=2, seed=0)
    for parameter in network.parameters():
        parameter += rng.normal(0, 0.7, parameter.shape)
    return network, rng.normal(size=(9, 3)), np.array([0, 2, 2, 8, 9])


def test_network_matches_reference_lstm():
    network, features, offsets = random_network()
    logits = np.full(len(features), network.output_bias[0])
    for start, stop in zip(offsets, offsets[1:]):
        for direction, order in enumerate(
            [range(start, stop), reversed(range(start, stop))]
        ):
            hidden = cell = np.zeros(2)
            for row in order:
                gate_inputs = (
                    features[row] @ network.from_inputs[direction]
                    + hidden @ network.from_state[direction]
                )
                gate_inputs += network.gate_biases[direction]
                input_gate, forget_gate, output_gate = 1 / (
                    1 + np.exp(-gate_inputs[:6].reshape(3, 2))
                )
                cell = forget_gate * cell + input_gate * np.tanh(gate_inputs[6:])
                hidden = output_gate * np.tanh(cell)
                logits[row] += hidden @ network.to_output[direction]
    assert network.probabilities(features, offsets) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def test_gradients_match_finite_differences():
    (network, features, offsets), labels = random_network(), np.arange(9) % 2

    def compute_loss() -> float:
        return -np.log(
            np.abs(1 - labels - network.probabilities(features, offsets))
        ).mean()

    for parameter, gradient in zip(
        network.parameters(), network.gradients(features, offsets, labels), strict=True
    ):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(spark, labeller, layout):
    assert extract_texts(spark, labeller, LAYOUTS[layout]) == [
        "\n".join(["Title", *PARAGRAPHS])
    ]


def test_layout_without_semantic_markup_gets_no_markup_labels():
    assert labelled_by_markup(extract_leaf_blocks(LAYOUTS["nothing telling"])) == []


def test_handles_null_empty_and_very_large_pages(spark, labeller):
    large_page = f"<nav>{LINKS}</nav><article>{BODY * 5000}<p>{'x' * 1_000_000}</article><footer>{COMMENT_HTML * 3000}"
    texts = extract_texts(
        spark, labeller, None, "", " \n", f"<nav>{LINKS}</nav>", large_page, large_page
    )
    assert texts == [""] * 4 + ["\n".join([*PARAGRAPHS * 5000, "x" * 1_000_000])] * 2


def test_empty_input_returns_no_rows_and_preserves_other_columns(spark):
    empty_df = with_clashing_columns(
        create_local_df(spark, [], "text int, html string")
    )
    labeller = fit_block_labeller(empty_df)
    result_df = extract_main_text(empty_df, labeller)
    assert (result_df.columns, result_df.collect()) == (
        ["text", "html", *CLASHING_COLUMNS],
        [],
    )
    assert extract_texts(spark, labeller, LAYOUTS["landmarks"]) == [
        "\n".join(["Title", *PARAGRAPHS])
    ]


def test_training_is_invariant_to_partitioning_and_duplicates(
    spark, small_dir, labeller
):
    pages_df = read_pages(spark, small_dir)
    duplicated_df = pages_df.withColumn(
        "copy", explode(sequence(lit(0), col("page_id") % 7))
    ).repartition(5)
    assert all(
        map(
            np.array_equal,
            fit_block_labeller(duplicated_df).parameters(),
            labeller.parameters(),
        )
    )


def expected_article_text(page: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*?)(</article>|$)", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                for block in blocks
            ),
        )
    )


def test_held_out_pages_and_report_match_expected_article_text(
    spark, medium_dir, labeller
):
    pages_df = read_pages(spark, medium_dir)
    articles = {
        row.page_id: expected_article_text(row.html) for row in pages_df.collect()
    }
    assert (
        dict(extract_main_text(pages_df, labeller).select("page_id", "text").collect())
        == articles
    )
    report = {
        row.page_id: (row.text, row.n_chars)
        for row in page_texts(spark, medium_dir).collect()
    }
    assert report == {page_id: (text, len(text)) for page_id, text in articles.items()}
