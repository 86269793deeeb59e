"""Tests for the reports on the provided tables and for the corpus pipeline."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr
from tokenizers import Tokenizer

import corpus_pipeline
from tallyweir.cross_checks import cross_check_sql
from tallyweir.llm import reports
from tallyweir.llm.tables import read_documents, read_labels, tokenizer_path
from tallyweir.sources.tables import table_path, write_parquet
from tests.comparison import assert_same_rows, rows, run_sql
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, with_clashing_columns
from tests.test_failures import simulate_executor_loss

pytestmark = pytest.mark.filterwarnings("ignore::tallyweir.llm.mixing.TargetsNotMet")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_reports_match_tokenizers_library(spark, small_dir):
    word_tok, byte_tok = map(
        Tokenizer.from_file,
        map(tokenizer_path, [reports.WORD_TOKENIZER, reports.BYTE_TOKENIZER]),
    )
    round_trips = []
    lengths = []
    file_entries = []
    offset = 0
    for doc_id, text in rows(read_documents(spark, small_dir).select("doc_id", "text")):
        ids, byte_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for tokenizer in (word_tok, byte_tok)
        )
        round_trips.append(
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(word_tok.decode(ids, False)),
            )
        )
        lengths.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
        file_entries.append(
            (
                doc_id,
                offset,
                len(byte_ids) + 1,
                zlib.crc32(np.array([*byte_ids, 2], "<u4")),
            )
        )
        offset += len(byte_ids) + 1
    assert rows(reports.bpe_round_trip(spark, small_dir)) == round_trips
    assert rows(reports.token_lengths(spark, small_dir)) == lengths
    assert rows(reports.token_file_round_trip(spark, small_dir)) == file_entries


def test_classifier_reports_are_accurate_on_held_out_documents(spark, medium_dir):
    labels_df = read_labels(spark, medium_dir)
    docs_df = read_documents(spark, medium_dir)
    predictions_df = (
        reports.language_predictions(spark, medium_dir)
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    assert predictions_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.98
    scores = (
        reports.toxicity_scores(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        scores[scores.toxic == 0].predicted.mean() < 0.02
        and scores[scores.toxic == 1].predicted.mean() > 0.6
    )


def test_embedding_groups_match_cross_check_sql(spark, small_dir):
    expected = run_sql(cross_check_sql(reports.embedding_groups), small_dir)
    assert_same_rows(reports.embedding_groups(spark, small_dir).toArrow(), expected)


def test_each_stage_takes_effect_and_leaves_other_rows_unchanged(spark, tmp_path):
    clean_rows = [
        (100 + seed, prose(seed, 80, "south"), "south", f"site {seed % 2}")
        for seed in range(10, 90)
    ]
    # The insult is synthetic test data.
    bad_rows = [
        (300, f"{prose(300, 80)}. You idiot.", "north"),
        (301, prose(7, 30_000) + " and more", "north"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, EDGE_CASE_ROWS + clean_rows + bad_rows)
    )
    docs_df = write_parquet(docs_df.drop("odd.name"), table_path(tmp_path, "documents"))
    docs_df.selectExpr("doc_id", "int(doc_id = 300) AS toxic").write.parquet(
        table_path(tmp_path, "labels")
    )

    input_rows, outputs = set(docs_df.collect()), {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = write_parquet(
            stage(spark, docs_df, str(tmp_path)), str(tmp_path / name)
        )
        outputs[name] = docs_df.collect()
    ids = {
        name: {row.doc_id for row in stage_rows} for name, stage_rows in outputs.items()
    }
    assert all(
        input_rows.issuperset(outputs[name]) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert not ids["language_id"] & {0, 1, 2, 9} and ids["near_duplicates"] >= {
        doc_id for doc_id, *_ in clean_rows
    }
    assert ids["language_id"] - ids["toxicity"] == {300}
    assert ids["toxicity"] - ids["near_duplicates"] == {301}
    assert (
        set(outputs["mixing"]) <= set(outputs["near_duplicates"])
        and ids["bpe"] == ids["mixing"]
    )
    assert all(
        row.n_tokens == len(row.token_ids) > 0 and row.decoded for row in outputs["bpe"]
    )


def test_mixing_stage_downsamples_dominant_source(spark, small_dir):
    docs_df = documents(
        spark,
        [
            (seed, prose(seed, 20), "north", f"site {min(seed % 10, 2)}")
            for seed in range(2000)
        ],
    )
    counts = dict(
        corpus_pipeline.mix_sources(spark, docs_df, small_dir)
        .groupBy("source")
        .count()
        .collect()
    )
    assert counts == pytest.approx(
        {"site 0": 200, "site 1": 200, "site 2": 800}, rel=0.08
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.deduplicate, corpus_pipeline.mix_sources]
)
def test_stage_is_deterministic_across_repartitioning_and_executor_loss(
    spark, small_dir, tmp_path, stage
):
    docs_df = read_documents(spark, small_dir)
    expected = stage(spark, docs_df, small_dir).toArrow()
    result_df = stage(
        spark, write_parquet(docs_df.repartition(7), str(tmp_path / "split")), small_dir
    )
    assert 0 < expected.num_rows < docs_df.count()
    assert_same_rows(result_df.toArrow(), expected)
    simulate_executor_loss(spark)
    assert_same_rows(result_df.toArrow(), expected)


def test_detects_toxicity_at_end_of_20_mb_text(spark, small_dir, tmp_path):
    english_df = (
        read_documents(spark, small_dir)
        .where("lang = 'en'")
        .join(read_labels(spark, small_dir), "doc_id")
    )
    paragraph = (
        english_df.where("quality = 1 AND toxic = 0").orderBy("doc_id").first().text
        + "\n"
    )
    # The insult is synthetic test data.
    long_rows = [(1, paragraph * (20_000_000 // len(paragraph)) + "You idiot.")]
    docs_df = write_parquet(documents(spark, long_rows), str(tmp_path / "long"))
    assert corpus_pipeline.filter_languages(spark, docs_df, small_dir).count() == 1
    assert corpus_pipeline.filter_toxicity(spark, docs_df, small_dir).count() == 0


def test_main_prints_row_count_and_output_path_per_stage(
    spark, small_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main([small_dir, str(tmp_path)])
    name, n_rows, path = capsys.readouterr().out.split()
    assert (
        name == "bpe"
        and int(n_rows)
        == spark.read.parquet(path).count()
        == read_documents(spark, small_dir).count()
    )


def test_pipeline_runs_on_empty_tables(spark, no_docs, tmp_path):
    no_docs.write.parquet(table_path(tmp_path, "documents"))
    no_docs.select("doc_id").write.parquet(table_path(tmp_path, "labels"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
