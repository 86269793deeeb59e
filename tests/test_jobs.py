"""End-to-end tests for the batch jobs: outputs, idempotency and failure recovery."""

import csv
import gzip
import json
from datetime import date
from pathlib import Path

import pytest

from tallyweir import runtime
from tallyweir.cli import main
from tallyweir.jobs import (
    circulation,
    corpus,
    flood_study,
    gauge_refresh,
    lexicon,
    loan_refresh,
    quarantine,
)
from tallyweir.plans.gauges import calendar, floods
from tallyweir.sources.csv_files import GZIPPED_CSV, write_csv
from tallyweir.sources.tables import read_table
from tallyweir.sources.versions import VersionStore
from tests.comparison import rows
from tests.made_up_tables import make_df, gauge_record, gauge_row, loan_record, loan_row
from tests.task_metrics import recorded_tasks

RUN_DATE = date(2026, 1, 20)


def read_csv_rows(directory: str) -> list[dict]:
    return [
        row
        for part in sorted(Path(directory).glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def read_manifest(directory: str) -> dict:
    return json.loads(Path(directory, "manifest.json").read_text())


@pytest.fixture
def stations(spark):
    return make_df(
        spark, "gauge_stations", [{"station_code": "S1"}, {"station_code": "S2"}]
    )


@pytest.fixture
def refresh(spark, tmp_path, stations):
    """Return a callable that runs the gauge refresh on two days of history and a small feed."""
    history = [
        gauge_row(None, 1.0),
        gauge_row(date(2026, 1, 15), 5800.0, quality_assessment="Bonne"),
        gauge_row(date(2026, 1, 16), 6100.0),
    ]
    write_csv(make_df(spark, "gauge_history", history), f"{tmp_path}/initial")
    feed = [
        gauge_record(1, "2026-01-15", "5800"),
        gauge_record(2, "2026-01-16", "6150"),
        gauge_record(7, "2026-01-16", "6150.0"),
        gauge_record(3, "2026-01-17", "5900", "S2"),
        gauge_record(4, "2026-01-17", "N/A"),
        gauge_record(5, "2026-01-18", "1", "unlisted"),
        gauge_record(6, "2025-12-24", "300", "S2"),
    ]
    source = gauge_refresh.landed_feed_source(make_df(spark, "gauge_feed", feed))
    return lambda run_date=RUN_DATE, **options: gauge_refresh.refresh_gauges(
        source,
        stations,
        f"{tmp_path}/dataset",
        run_date,
        f"{tmp_path}/initial",
        **options,
    )


def test_gauge_refresh_is_idempotent(refresh):
    first_run = refresh()
    written_rows = [
        (
            row["record_date"],
            row["station_code"],
            row["flood_alert"],
            row["quality_assessment"],
        )
        for row in read_csv_rows(f"{first_run.published}/csv")
    ]
    assert written_rows == [
        ("2026-01-15", "S1", "false", "good"),
        ("2026-01-16", "S1", "true", ""),
        ("2026-01-17", "S1", "false", ""),
        ("2026-01-17", "S2", "false", ""),
        ("", "S1", "false", ""),
    ]
    assert read_manifest(first_run.published)["coverage"] == {
        "column": "record_date",
        "first": "2026-01-15",
        "last": "2026-01-17",
    }
    assert {
        "section": "shape",
        "item": "rows",
        "amount": "5.0",
        "date_value": "",
    } in read_csv_rows(f"{first_run.published}/validation")
    second_run = refresh()
    assert second_run.published is None
    assert (second_run.rows.dtypes, rows(second_run.rows)) == (
        first_run.rows.dtypes,
        rows(first_run.rows),
    )


def test_large_history_is_sorted_with_bounded_task_size(
    spark, stations, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "_ROWS_PER_TASK", 200)
    days = [str(date.fromordinal(730_000 + i * 7 % 3000)) for i in range(3000)]
    feed_df = make_df(
        spark, "gauge_feed", [gauge_record(i, day, "1") for i, day in enumerate(days)]
    )
    with recorded_tasks(spark) as tasks:
        result = gauge_refresh.refresh_gauges(
            gauge_refresh.landed_feed_source(feed_df), stations, str(tmp_path), RUN_DATE
        )
    assert [
        row["record_date"] for row in read_csv_rows(f"{result.published}/csv")
    ] == sorted(days)
    assert 100 < max(task.rows_fetched for task in tasks) < 400


def test_refresh_skips_up_to_date_dataset(refresh, tmp_path):
    assert refresh(run_date=date(2026, 1, 17)).rows.count() == 3
    assert not (tmp_path / "dataset").exists()


def test_lookback_adds_revisions_without_duplicates(refresh):
    levels_df = (
        refresh(lookback_days=5)
        .rows.filter("record_date < '2026-01-17'")
        .select("water_level_mm")
    )
    assert rows(levels_df) == [(5800.0,), (6100.0,), (6150.0,)]


def test_gzipped_version_is_sorted_and_readable_by_next_run(refresh):
    first_run = refresh(lookback_days=5, dialect=GZIPPED_CSV)
    texts = [
        gzip.decompress(part.read_bytes()).decode()
        for part in sorted(Path(first_run.published).glob("csv/part-*"))
    ]
    levels = [
        row["water_level_mm"]
        for text in texts
        for row in csv.DictReader(text.splitlines())
    ]
    assert levels == ["5800.0", "6100.0", "6150.0", "", "5900.0", "1.0"]
    assert read_manifest(first_run.published)["csv"]["compression"] == "gzip"
    second_run = refresh(lookback_days=5)
    assert second_run.published is None and rows(second_run.rows) == rows(
        first_run.rows
    )


def test_per_station_refresh_resumes_from_each_station_watermark(refresh):
    levels_df = (
        refresh(per_station=True)
        .rows.filter("record_date < '2026-01-17'")
        .select("station_code", "water_level_mm")
    )
    assert rows(levels_df) == [("S1", 5800.0), ("S1", 6100.0), ("S2", 300.0)]


def test_failed_refresh_publishes_nothing_and_can_be_retried(
    spark, refresh, tmp_path, monkeypatch
):
    def failing_commit(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(VersionStore, "commit", failing_commit)
        refresh()
    assert VersionStore(spark, f"{tmp_path}/dataset").latest() is None
    assert refresh().rows.count() == 5


def test_empty_initial_load_has_unknown_coverage(spark, empty_dir, tmp_path):
    assert gauge_refresh.first_load(spark, empty_dir, str(tmp_path)).isEmpty()
    assert read_manifest(f"{tmp_path}/v00000001")["coverage"]["first"] == "unknown"


def test_live_gauge_refresh_rejects_partial_downloads_by_default(stations, tmp_path):
    def fake_service(request):
        record = gauge_record(
            0,
            "2026-01-19",
            None,
            request["station_code"],
            resultat_obs_elab=6000.5,
            code_statut=16,
        )
        return (
            (200, json.dumps({"data": [record]}))
            if request["station_code"] == "S1"
            else (503, None)
        )

    with pytest.raises(RuntimeError, match="stopped early"):
        gauge_refresh.refresh_gauges(
            gauge_refresh.live_feed_source(fake_service, RUN_DATE),
            stations,
            str(tmp_path),
            RUN_DATE,
        )
    lenient_source = gauge_refresh.live_feed_source(
        fake_service, RUN_DATE, allow_partial=True
    )
    result = gauge_refresh.refresh_gauges(
        lenient_source, stations, str(tmp_path), RUN_DATE
    )
    assert rows(
        result.rows.select(
            "station_code", "water_level_mm", "flood_alert", "validation_status_code"
        )
    ) == [("S1", 6000.5, True, 16)]


def test_loan_refresh_ingests_consecutive_years_and_is_idempotent(spark, tmp_path):
    history = [
        loan_row(2, 2020, publisher="later"),
        loan_row(1, 2020, publisher="earlier"),
        loan_row(3, None, 'a,"b"\n', author=""),
    ]
    write_csv(make_df(spark, "loan_history", history), f"{tmp_path}/initial")
    feed = [
        loan_record(1, "2020", "stored year"),
        loan_record(3, " 2021", editeur="later"),
        loan_record(2, "2021", editeur="earlier"),
        loan_record(4, "2023", "after a gap"),
        loan_record(5, "2011", media_type="cds"),
    ]
    source = loan_refresh.landed_feed(make_df(spark, "loan_feed", feed))
    first_run, second_run = (
        loan_refresh.refresh_loans(
            spark, source, f"{tmp_path}/dataset", f"{tmp_path}/initial"
        )
        for _ in range(2)
    )
    assert rows(first_run.rows.select("year", "title", "author", "publisher")) == [
        (None, 'a,"b"\n', None, None),
        (2011, "T", "Au", None),
        (2020, "T", "Au", "later"),
        (2021, "T", "Au", "later"),
    ]
    assert read_manifest(first_run.published)["coverage"] == {
        "column": "year",
        "first": "2011",
        "last": "2021",
    }
    assert second_run.published is None
    assert rows(second_run.rows) == rows(first_run.rows)


def test_loan_refresh_reads_from_live_portal(spark, tmp_path):
    def fake_portal(request):
        records = (
            [{"annee": request["list_year"], "nbre_de_prets": 3}]
            if request["list_year"] != 2013
            else []
        )
        return 200, json.dumps({"total_count": len(records), "results": records})

    catalogue_df = spark.createDataFrame(
        [("top-films", "films")], "dataset_id string, media_type string"
    )
    result = loan_refresh.refresh_loans(
        spark,
        loan_refresh.live_feed(catalogue_df, fake_portal, last_year=2014),
        str(tmp_path),
    )
    assert rows(result.rows.select("year", "nb_loans", "media_type")) == [
        (2011, 3, "films"),
        (2012, 3, "films"),
    ]


def test_flood_study_matches_standalone_reports(spark, odd_dir, tmp_path):
    write_csv(read_table(spark, odd_dir, "gauge_history"), f"{tmp_path}/csv")
    summary_df = flood_study.run_flood_study(
        spark, f"{tmp_path}/csv", f"{tmp_path}/study"
    )
    tables = {
        name: spark.read.parquet(f"{tmp_path}/study/{name}")
        for name in ("missing_periods", "episodes", "outliers", "year_day_matrix")
    }
    assert rows(tables["missing_periods"]) == rows(
        calendar.missing_periods(spark, odd_dir)
    )
    assert rows(tables["year_day_matrix"]) == rows(
        calendar.year_day_matrix(spark, odd_dir)
    )
    assert rows(tables["episodes"].drop("peak")) == rows(
        floods.alert_episodes(spark, odd_dir).drop("is_longest")
    )
    assert rows(
        tables["outliers"].select("location_code", "water_level_mm", "in_episode")
    ) == [("L3", 9000.0, True)]
    assert rows(summary_df.filter("location_code = 'L3'")) == [
        ("L3", 40, date(2021, 3, 1), date(2021, 3, 28), 9000.0, 0, 1, 1, 1, 1, 1)
    ]


def test_circulation_report_reconciles_row_counts(spark, tmp_path):
    loans = [
        loan_row(1, 2020),
        loan_row(2, 2020, nb_loans=None, author="-"),
        loan_row(3, 2019),
        loan_row(4, 2021, nb_loans=10),
    ]
    write_csv(
        make_df(
            spark,
            "loan_history",
            [*loans, loan_row(5, None), loan_row(6, 2020, author="")],
        ),
        f"{tmp_path}/csv",
        circulation.SEMICOLON_CSV,
    )
    yearly_df = circulation.run_circulation_report(
        spark, f"{tmp_path}/csv", f"{tmp_path}/report"
    )
    assert rows(yearly_df) == [
        (2019, 1, 7, 7, 2, 8.0, 7.0),
        (2020, 2, 7, 7, 3, 8.0, 7.0),
        (2021, 1, 10, 10, 1, 8.0, 7.0),
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/report/set_aside").select("row_id")
    ) == [(5,), (6,)]
    assert json.loads((tmp_path / "report/row_counts.json").read_text()) == {
        "kept": 4,
        "set_aside": 2,
    }


def test_corpus_ingestion_validates_form_ids(spark, tmp_path):
    # The dialogue lines are synthetic test data.
    texts = [
        {"row_id": row_id, "form_id": form_id, "text_content": ' He said;\r\n"NA" '}
        for row_id, form_id in enumerate(["00ff", "0x1", None])
    ]
    write_csv(
        make_df(spark, "game_texts", texts), f"{tmp_path}/csv", corpus.EXPORTED_CSV
    )
    stored_df = corpus.store_corpus(spark, f"{tmp_path}/csv", str(tmp_path))
    assert rows(stored_df.select("row_id", "form_id_valid")) == [
        (0, True),
        (1, False),
        (2, False),
    ]
    assert rows(read_table(spark, str(tmp_path), "game_texts")) == rows(
        make_df(spark, "game_texts", texts)
    )


def test_lexicon_enrichment_keeps_first_row_per_word(spark, tmp_path, caplog):
    (tmp_path / "words.csv").write_text(
        "word,gender,base_form,phonological_transcription,frequency_index,definitions\n"
        " if ,m,,,0.1,Désigne un arbre. | Bois\nif,f,,,0.3,\n,m,,,,\nlavande,f,lavande,,n/d,\n"
    )
    caplog.set_level("INFO", "tallyweir")
    assert rows(
        lexicon.enrich_lexicon(spark, f"{tmp_path}/words.csv", f"{tmp_path}/out")
    ) == [
        ("if", None, "m", 0.1, 5, 2, "short", 2, "Désigne un arbre. | Bois", "arbre"),
        ("lavande", "lavande", "f", None, 1, 7, "very long", 0, "", None),
    ]
    assert "{'empty_words': 1, 'duplicate_words': 1}" in caplog.text
    assert read_csv_rows(f"{tmp_path}/out/repeated_words") == [
        {"word": "if", "n_rows": "2"}
    ]


def test_cli_runs_reports_and_jobs(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "lexicon.suffix_search" in capsys.readouterr().out
    search_args = [
        "report",
        "lexicon.suffix_search",
        odd_dir,
        "--set",
        "suffix=hut",
        "--set",
        "limit=1",
    ]
    assert main([*search_args, "--output", f"{tmp_path}/found", "--format", "csv"]) == 0
    assert [row["word"] for row in read_csv_rows(f"{tmp_path}/found")] == ["chut"]
    assert (
        main(
            [
                "refresh-loans",
                "--feed",
                f"{odd_dir}/loan_feed.parquet",
                "--dataset",
                f"{tmp_path}/loans",
            ]
        )
        == 0
    )
    assert read_manifest(f"{tmp_path}/loans/v00000001")["frequency"] == "yearly"


def test_cli_fails_on_unreadable_dataset(spark, odd_dir, tmp_path):
    # The corrupt file is synthetic test data.
    (tmp_path / "stored.csv").write_text("<html>Not found</html>\n")
    input_args = [
        "--feed",
        f"{odd_dir}/gauge_feed.parquet",
        "--stations",
        f"{odd_dir}/gauge_stations.parquet",
    ]
    assert (
        main(
            [
                "refresh-gauges",
                *input_args,
                "--dataset",
                f"{tmp_path}/out",
                "--initial-csv",
                f"{tmp_path}/stored.csv",
            ]
        )
        == 1
    )
    assert (
        main(["circulation-report", f"{tmp_path}/stored.csv", f"{tmp_path}/out"]) == 1
    )
    assert not (tmp_path / "out").exists()


def test_reports_read_newly_published_gauge_version(spark, data_dir_with, tmp_path):
    feed = [
        gauge_record(1, "2020-01-01", "6100"),
        gauge_record(2, "2020-01-04", "100", "S2"),
    ]
    data_dir = data_dir_with(
        gauge_feed=feed, gauge_stations=[{"station_code": "S1"}, {"station_code": "S2"}]
    )
    input_args = [
        "--feed",
        f"{data_dir}/gauge_feed.parquet",
        "--stations",
        f"{data_dir}/gauge_stations.parquet",
    ]
    output_args = ["--dataset", f"{tmp_path}/gauges", "--report", f"{tmp_path}/report"]
    assert (
        main(
            [
                "refresh-gauges",
                *input_args,
                *output_args,
                "--separator",
                ";",
                "--single-line",
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/report/locations")) == [
        (
            "L1",
            2,
            2,
            2,
            date(2020, 1, 1),
            date(2020, 1, 4),
            2,
            None,
            3100.0,
            3100.0,
            6100.0,
            1,
            1,
        )
    ]
    report_args = [
        "report",
        "gauges.compare_chosen_years",
        data_dir,
        "--set",
        "chosen=2020-2020",
        "--published",
    ]
    assert (
        main(
            [
                *report_args,
                f"gauge_history={tmp_path}/gauges",
                "--output",
                f"{tmp_path}/years",
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/years"))[1][:5] == (
        "L1",
        2020,
        2,
        None,
        4100.0,
    )
    assert main([*report_args, f"gauge_history={tmp_path}/nowhere"]) == 1


def test_reports_read_newly_published_loan_version(spark, data_dir_with, tmp_path):
    data_dir = data_dir_with(
        loan_feed=[
            loan_record(1, "2011", ' a|"b"\n'),
            loan_record(2, "2011", auteur=""),
        ]
    )
    output_args = [
        "--dataset",
        f"{tmp_path}/loans",
        "--report",
        f"{tmp_path}/report",
        "--publish-separator",
        "|",
    ]
    assert (
        main(["refresh-loans", "--feed", f"{data_dir}/loan_feed.parquet", *output_args])
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/report/lists")) == [
        ("films", 2011, 1, 1, 7, 0, 1, ' a|"b"\n')
    ]
    version_dir = f"{tmp_path}/loans/v00000001"
    assert (
        main(
            [
                "circulation-report",
                f"{version_dir}/csv",
                f"{tmp_path}/circulation",
                "--separator",
                "|",
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/circulation/yearly"))[0][:3] == (
        2011,
        1,
        7,
    )
    report_args = [
        "report",
        "loans.top_items",
        data_dir,
        "--published",
        f"loan_history={version_dir}",
    ]
    assert main([*report_args, "--output", f"{tmp_path}/top"]) == 0
    assert (' a|"b"\n',) in rows(spark.read.parquet(f"{tmp_path}/top").select("title"))


def test_quarantine_preserves_raw_values_and_reports_duplicates(
    spark, data_dir_with, tmp_path
):
    valid_row = {
        "entry_id": 1,
        "word": " l’if ",
        "base_form": "if",
        "frequency_index": "4e-1",
        "definitions": "Arbre",
    }
    invalid_row = valid_row | {
        "entry_id": 2,
        "word": "l’if\t",
        "gender": "M",
        "frequency_index": "0,1",
        "definitions": " | ",
    }
    validation_df = quarantine.quarantine_lexicon(
        spark, data_dir_with(lexicon=[valid_row, invalid_row]), str(tmp_path)
    )
    failed_rules = ["gender", "frequency", "definitions", "repeated"]
    assert rows(validation_df) == [
        (1, "l’if", [], 1, 2, True),
        (2, "l’if", failed_rules, 1, 2, False),
    ]
    assert [row["word"] for row in read_csv_rows(f"{tmp_path}/accepted")] == ["l’if"]
    assert [row["word"] for row in read_csv_rows(f"{tmp_path}/quarantine")] == [
        "l’if\t"
    ]
    assert read_csv_rows(f"{tmp_path}/repeated_words") == [
        {"word": "l’if", "first_entry_id": "1", "entry_id": "2"}
    ]
    assert [
        row["rule"]
        for row in read_csv_rows(f"{tmp_path}/fault_counts")
        if row["n_rows"] == "1"
    ] == failed_rules
