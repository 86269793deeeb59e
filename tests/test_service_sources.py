"""Tests for the two paginated API data sources, using fake services that log every request."""

import json
import uuid
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from tallyweir.cli import main
from tallyweir.jobs.portal_harvest import harvest_portal, harvest_recorded_portal
from tallyweir.operators.reshaping import create_local_df
from tallyweir.plans.gauges.ingest import SERVICE_PROTOCOL
from tallyweir.plans.loans.ingest import PORTAL_PROTOCOL
from tallyweir.sources.cursor_stream import CursorService
from tallyweir.sources.recording import Transport
from tallyweir.sources.replay import build_replay_transport
from tallyweir.sources.tables import read_table
from tallyweir.sources.yearly_lists import YearlyLists
from tallyweir.streaming.service import failed_stations, follow_service
from tallyweir.streaming.targets import MergedTable
from tests.comparison import rows
from tests.made_up_tables import loan_row

FIRST_DAY = date(2026, 1, 1)


class RequestLog:
    """Logs each request to its own file, because Spark tasks run in separate processes."""

    def __init__(self, log_dir: Path):
        self._folder, self._seen = log_dir, set()

    def noting(self, transport: Transport) -> Transport:
        log_dir = self._folder

        def log_and_send(request):
            (log_dir / uuid.uuid4().hex).write_text(json.dumps(request, default=str))
            return transport(request)

        return log_and_send

    def new(self, *columns: str) -> list[tuple]:
        new_files = set(self._folder.iterdir()) - self._seen
        self._seen |= new_files
        return sorted(
            tuple(map(json.loads(file.read_text()).get, columns)) for file in new_files
        )


@pytest.fixture
def requests(tmp_path_factory) -> RequestLog:
    return RequestLog(tmp_path_factory.mktemp("requests"))


def fake_gauge_service(
    last_day: date, failing_cursors: tuple[tuple[str, date], ...] = ()
) -> Transport:
    """Return a transport that serves one reading per station per day, with the day of the month as its level."""

    def handle_request(request):
        if (request["station_code"], request["cursor_date"]) in failing_cursors:
            return 200, '{"data": [{"date_obs_elab": "2026-03-01"'
        days = [
            max(request["cursor_date"], FIRST_DAY) + timedelta(days=n)
            for n in range(request["page_size"])
        ]
        records = [
            {"date_obs_elab": str(day), "resultat_obs_elab": day.day}
            for day in days
            if day <= last_day
        ]
        return 200, json.dumps({"data": records})

    return handle_request


def run_service_stream(
    spark, transport: Transport, target: Path, run_date: date, stations: str = "AB"
) -> list[tuple]:
    service = CursorService(
        SERVICE_PROTOCOL, transport, page_size=2, connections=2, first_batch_pages=1
    )
    readings_df = follow_service(
        create_local_df(spark, zip(stations), "station_code string"),
        service,
        str(target),
        run_date,
    )
    return rows(readings_df.select("station_code", "water_level_mm"))


def expected_daily_readings(stations: str, n_days: int) -> list[tuple]:
    return [(station, day) for station in stations for day in range(1, n_days + 1)]


def test_failed_station_resumes_from_cursor_and_completed_station_on_later_run_date(
    spark, requests, tmp_path
):
    last_day = date(2026, 1, 5)
    failing_cursors = (("B", date(2026, 1, 3)), ("C", date(1900, 1, 1)))
    ingested = run_service_stream(
        spark,
        requests.noting(fake_gauge_service(last_day, failing_cursors)),
        tmp_path,
        date(2026, 2, 1),
        "ABC",
    )
    assert ingested == expected_daily_readings("A", 5) + expected_daily_readings("B", 2)
    assert tuple(rows(failed_stations(spark, str(tmp_path)))) == failing_cursors
    assert (
        len(requests.new("station_code")) == 6
        and len(list((tmp_path / "_progress/commits").glob("[0-9]"))) == 2
    )

    assert run_service_stream(
        spark,
        requests.noting(fake_gauge_service(last_day)),
        tmp_path,
        date(2026, 2, 1),
        "ABC",
    ) == expected_daily_readings("ABC", 5)
    sent_requests = requests.new("station_code", "cursor_date")
    assert sent_requests[:3] == [
        ("B", "2026-01-03"),
        ("B", "2026-01-05"),
        ("C", "1900-01-01"),
    ]
    assert failed_stations(spark, str(tmp_path)).isEmpty()

    next_day_transport = requests.noting(fake_gauge_service(date(2026, 1, 6)))
    assert run_service_stream(
        spark, next_day_transport, tmp_path, date(2026, 2, 2), "ABC"
    ) == expected_daily_readings("ABC", 6)
    assert requests.new("cursor_date") == [("2026-01-06",)] * 3


@pytest.mark.parametrize("is_merged", [False, True])
def test_replayed_batch_does_not_duplicate_requests_or_rows(
    spark, requests, tmp_path, monkeypatch, is_merged
):
    transport = requests.noting(fake_gauge_service(date(2026, 1, 7)))
    original_merge = MergedTable.merge

    def merge_then_fail(table, batch_id, changes_df):
        if batch_id == 0 or is_merged:
            original_merge(table, batch_id, changes_df)
        if batch_id == 1:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(MergedTable, "merge", merge_then_fail)
        run_service_stream(spark, transport, tmp_path, date(2026, 2, 1))
    assert run_service_stream(
        spark, transport, tmp_path, date(2026, 2, 1)
    ) == expected_daily_readings("AB", 7)
    assert set(Counter(requests.new("station_code", "cursor_date")).values()) == {1}


def fake_loans_portal(record_counts: dict[tuple[str, int], int | None]) -> Transport:
    """Return a transport that serves the given number of records for each (dataset, year) list.

    A count of None simulates a timeout. Lists missing from ``record_counts`` are empty.
    """

    def handle_request(request):
        if (
            total := record_counts.get((request["dataset_id"], request["list_year"]), 0)
        ) is None:
            return None, None
        offsets = range(
            request["page_offset"],
            min(total, request["page_offset"] + request["page_size"]),
        )
        records = [
            {"annee": request["list_year"], "nbre_de_prets": offset, "titre": 'a "b"'}
            for offset in offsets
        ]
        return 200, json.dumps({"total_count": total, "results": records})

    return handle_request


def make_yearly_lists(spark, transport: Transport) -> YearlyLists:
    catalogue = [
        ("east", "films"),
        ("west", "films"),
        ("discs", "cds"),
        ("unsorted", None),
    ]
    catalogue_df = create_local_df(
        spark, catalogue, "dataset_id string, media_type string"
    )
    return YearlyLists(
        catalogue_df, PORTAL_PROTOCOL, transport, range(2020, 2030), connections=2
    )


def test_filters_fields_and_limits_are_pushed_down_to_requests(spark, requests):
    portal = make_yearly_lists(
        spark,
        requests.noting(fake_loans_portal({("east", 2028): 250, ("east", 2029): 5})),
    )
    condition = expr("list_year > 2027 AND media_type = 'films' AND http_status = 200")
    pages_df = portal.pages(condition, ["annee", "titre"], limit=130)
    assert requests.new(
        "dataset_id", "list_year", "page_offset", "page_size", "fields"
    ) == [
        ("east", 2028, 0, 100, "annee,titre"),
        ("east", 2028, 100, 30, "annee,titre"),
        ("east", 2029, 0, 100, "annee,titre"),
        ("west", 2028, 0, 100, "annee,titre"),
        ("west", 2029, 0, 100, "annee,titre"),
    ]
    assert pages_df.count() == pages_df.count() == 5 and requests.new() == []

    no_pushdown_df = portal.pages(
        expr("list_year % 10 = 9 AND upper(dataset_id) = 'EAST'")
    )
    assert (
        rows(no_pushdown_df.select("dataset_id", "list_year")) == [("east", 2029)]
        and len(requests.new()) == 42
    )


def test_year_filter_prunes_requests_for_recorded_pages(spark, medium_dir, requests):
    pages_df = read_table(spark, medium_dir, "loan_pages")
    catalogue_df = pages_df.select("dataset_id").distinct()
    year = pages_df.first().list_year
    transport = requests.noting(
        build_replay_transport(
            pages_df, PORTAL_PROTOCOL, [*PORTAL_PROTOCOL.keys, "page_offset"]
        )
    )
    fetched_df = YearlyLists(catalogue_df, PORTAL_PROTOCOL, transport).pages(
        col("list_year") == year, limit=1
    )
    assert requests.new("list_year", "page_size") == [(year, 1)] * catalogue_df.count()
    assert set(rows(fetched_df.select("body").dropna())) <= set(
        rows(pages_df.filter(col("list_year") == year).select("body"))
    )


def test_harvest_stops_probing_at_first_missing_year(spark, requests, tmp_path):
    record_counts = {
        ("east", 2024): 9,
        ("east", 2025): 101,
        ("west", 2025): None,
        ("west", 2026): 1,
        ("east", 2028): 9,
    }
    portal = make_yearly_lists(spark, requests.noting(fake_loans_portal(record_counts)))
    result = harvest_portal(portal, {"films": 2025, "cds": 2026}, str(tmp_path))
    probes = [
        (dataset, year, 0, 1, "annee")
        for dataset in ("east", "west")
        for year in (2025, 2026, 2027)
    ]
    fetches = [
        ("east", 2025, 0, 100, "*"),
        ("east", 2025, 100, 100, "*"),
        ("west", 2026, 0, 100, "*"),
    ]
    sent_requests = requests.new(
        "dataset_id", "list_year", "page_offset", "page_size", "fields"
    )
    assert sent_requests == sorted([("discs", 2026, 0, 1, "annee"), *probes, *fetches])

    manifest = json.loads(Path(result.published, "manifest.json").read_text())
    manifest_values = [
        manifest[key] for key in ("planned_years", "probes", "page_requests", "rows")
    ]
    assert manifest_values == [{"films": [2025, 2026], "cds": []}, 7, 3, 102]
    incomplete_df = spark.read.csv(f"{result.published}/incomplete_lists", header=True)
    assert rows(incomplete_df.select("dataset_id", "list_year", "next_offset")) == [
        ("west", "2025", "0")
    ]
    lines = [
        line
        for file in Path(result.published, "csv").glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert '2026,0,"a ""b""","","","","","","","","films"' in lines


def test_harvest_writes_nothing_without_new_data(spark, data_dir_with, tmp_path):
    body = json.dumps(
        {"total_count": 1, "results": [{"annee": "2021", "nbre_de_prets": "3"}]}
    )
    base_page = {
        "dataset_id": "east",
        "media_type": "films",
        "page_offset": 0,
        "http_status": 200,
        "body": body,
    }
    pages = [base_page | {"page_id": year, "list_year": year} for year in (2020, 2022)]
    data_dir = data_dir_with(loan_history=[loan_row(1, 2020)], loan_pages=pages)
    assert main(["harvest-loans", data_dir, f"{tmp_path}/new"]) == 0
    assert main(["harvest-loans", f"{tmp_path}/absent", f"{tmp_path}/new"]) == 1
    assert not (tmp_path / "new").exists()


def test_recorded_list_uses_media_type_of_first_valid_page(spark, data_dir_with):
    def make_page(
        page_id: int, offset: int, media_type: str, status: int = 200
    ) -> dict:
        body = json.dumps(
            {"total_count": 3, "results": [{"annee": "2011.0", "nbre_de_prets": "n/d"}]}
        )
        request = {
            "dataset_id": "east",
            "list_year": 2011,
            "page_offset": offset,
            "media_type": media_type,
        }
        return request | {"page_id": page_id, "http_status": status, "body": body}

    pages = [
        make_page(1, 0, "cds", 503),
        make_page(2, 0, "films"),
        make_page(3, 0, "imprimes"),
        make_page(4, 100, "cds"),
    ]
    harvested_df = harvest_recorded_portal(spark, data_dir_with(loan_pages=pages))
    expected_record = '2011,"","","","","","","","","","films"'
    assert rows(harvested_df.select("page_id", "outcome", "csv_record")) == [
        (2, "failed", expected_record),
        (4, "failed", expected_record),
    ]
