"""Tests for API pagination, using recorded responses and fake services called from Spark tasks."""

import io
import json
from datetime import date, timedelta
from urllib.error import HTTPError

import pytest
from pyspark.sql.functions import array, col, date_add, lit, struct, to_json

from tallyweir.sources import recording
from tallyweir.sources.paging import (
    CursorProtocol,
    OffsetProtocol,
    read_cursor_pages,
    read_offset_pages,
)
from tests.comparison import rows

CURSOR_PROTOCOL = CursorProtocol(
    keys=["key"], record_schema="day string", date_field="day"
)
OFFSET_PROTOCOL = OffsetProtocol(
    keys=["key"], record_schema="n string", page_size=2, ceiling=8
)
START = date(2026, 1, 1)
RUN_DATE = date(2026, 2, 1)


def test_only_valid_responses_on_cursor_chain_are_read(spark):
    def make_body(*days):
        return json.dumps(
            {"data": [{"day": f"2026-01-{day:02d}", "extra": {}} for day in days]}
        )

    # The truncated and malformed responses are synthetic test data.
    responses = [
        ("a", 1, 503, make_body(8, 9)),
        ("a", 1, 200, make_body(8, 9)[:-1]),
        ("a", 1, 200, make_body(8, 9) + " and more"),
        ("a", 1, 200, make_body(2, 1)),
        ("a", 1, 200, make_body(8, 9)),
        ("a", 2, 200, make_body(8, 9)),
        ("a", 3, 200, make_body(3)),
        ("b", 1, 200, make_body(4, 5)),
        ("c", 1, None, None),
    ]
    pages_df = spark.createDataFrame(
        [
            (page_id, key, date(2026, 1, day), 2, status, body)
            for page_id, (key, day, status, body) in enumerate(responses)
        ],
        "page_id bigint, key string, cursor_date date, page_size int, http_status int, body string",
    )
    download = read_cursor_pages(pages_df, CURSOR_PROTOCOL, START, RUN_DATE)
    actual = rows(download.records.select("page_id", "record_no", "outcome"))
    assert actual == [
        (3, 1, "complete"),
        (3, 2, "complete"),
        (6, 1, "complete"),
        (7, 1, "failed"),
        (7, 2, "failed"),
    ]
    assert rows(download.unfinished) == [
        ("b", date(2026, 1, 6), "failed"),
        ("c", START, "failed"),
    ]
    with pytest.raises(RuntimeError, match="stopped early"):
        download.check()


def test_long_cursor_chain_is_read_to_completion(spark):
    start = date(1900, 1, 1)
    n_days = (RUN_DATE - start).days
    day = date_add(lit(start), col("page_id").cast("int"))
    body = to_json(struct(array(struct(day.alias("day"))).alias("data")))
    page_columns = {
        "key": lit("a"),
        "cursor_date": day,
        "page_size": lit(1),
        "http_status": lit(200),
        "body": body,
    }
    download = read_cursor_pages(
        spark.range(n_days).toDF("page_id").withColumns(page_columns),
        CURSOR_PROTOCOL,
        start,
        RUN_DATE,
    )
    assert rows(download.records.groupBy("outcome").count()) == [("complete", n_days)]


def test_page_with_misaligned_offset_does_not_count_towards_total(spark):
    body = json.dumps({"total_count": 4, "results": [{"n": 1}, {"n": 2}]})
    schema = "page_id bigint, key string, page_offset int, http_status int, body string"
    pages_df = spark.createDataFrame(
        [(1, "a", 0, 200, body), (2, "a", 1, 200, body)], schema
    )
    assert rows(read_offset_pages(pages_df, OFFSET_PROTOCOL).unfinished) == [
        ("a", 2, "failed")
    ]


def test_live_cursor_download_fetches_each_day_exactly_once(spark):
    def fake_service(request):
        last_date = {
            "short": date(2026, 1, 9),
            "current": date(2026, 1, 31),
            "none": date.min,
        }[request["key"]]
        days = [
            request["cursor_date"] + timedelta(days=i)
            for i in range(request["page_size"])
        ]
        return 200, json.dumps(
            {"data": [{"day": str(day)} for day in days if day <= last_date]}
        )

    series_df = spark.createDataFrame(
        [(key, START) for key in ("short", "current", "none")],
        "key string, start_date date",
    )
    pages_df = recording.record_cursor_pages(
        series_df, CURSOR_PROTOCOL, fake_service, RUN_DATE, page_size=3, connections=2
    )
    download = read_cursor_pages(pages_df, CURSOR_PROTOCOL, START, RUN_DATE)
    download.check()
    expected = [
        (key, f"2026-01-{day:02d}")
        for key, n_days in [("current", 31), ("short", 9)]
        for day in range(1, n_days + 1)
    ]
    assert rows(download.records.select("key", "record.day")) == expected
    assert rows(pages_df.groupBy("key").count()) == [
        ("current", 11),
        ("none", 1),
        ("short", 4),
    ]


def test_live_offset_download_reports_complete_failed_and_capped_outcomes(spark):
    def fake_service(request):
        total = {"small": 3, "empty": 0, "broken": 5, "huge": 50}[request["key"]]
        offset = request["page_offset"]
        if request["key"] == "broken" and offset == 2:
            return None, None
        return 200, json.dumps(
            {
                "total_count": total,
                "results": [{"n": n} for n in range(offset, min(total, offset + 2))],
            }
        )

    keys_df = spark.createDataFrame(
        [("small",), ("empty",), ("broken",), ("huge",)], "key string"
    )
    download = read_offset_pages(
        recording.record_offset_pages(
            keys_df, OFFSET_PROTOCOL, fake_service, connections=2
        ),
        OFFSET_PROTOCOL,
    )
    assert rows(download.records.groupBy("key", "outcome").count()) == [
        ("broken", "failed", 2),
        ("huge", "capped", 6),
        ("small", "complete", 3),
    ]
    assert rows(download.unfinished) == [("broken", 2, "failed"), ("huge", 6, "capped")]


@pytest.mark.parametrize(("status", "attempts"), [(503, 3), (404, 1), (None, 3)])
def test_http_transport_retries_only_transient_errors(monkeypatch, status, attempts):
    requested_urls = []

    def failing_urlopen(url, timeout):
        requested_urls.append(url)
        raise HTTPError(url, status, "", None, None) if status else TimeoutError()

    monkeypatch.setattr(recording, "urlopen", failing_urlopen)
    transport = recording.HttpTransport(
        "https://example.invalid/?id={key}&from={cursor_date}", first_pause_seconds=0
    )
    assert transport({"key": "a&b", "cursor_date": START}) == (status, None)
    assert (
        requested_urls
        == ["https://example.invalid/?id=a%26b&from=2026-01-01"] * attempts
    )


def test_trailing_content_after_json_body_fails_download(spark):
    # The malformed responses are synthetic test data.
    body = '{"total_count":1,"results":[{"n":"1"}]}'
    suffixes = ["}garbage", "}", "]}", ',"more":1', ",{}"]
    schema = "page_id bigint, key string, page_offset int, http_status int, body string"
    pages_df = spark.createDataFrame(
        [
            (n, suffix, 0, 200, body + suffix)
            for n, suffix in enumerate([*suffixes, " \n"])
        ],
        schema,
    )
    assert rows(read_offset_pages(pages_df, OFFSET_PROTOCOL).unfinished) == [
        (suffix, 0, "failed") for suffix in sorted(suffixes)
    ]


def test_live_and_replayed_downloads_agree_on_malformed_total_counts(spark):
    total_counts = {"text": "n/d", "infinite": "inf", "list": [9], "padded": " 4 "}

    def fake_service(request):
        return 200, json.dumps(
            {
                "total_count": total_counts[request["key"]],
                "results": [{"n": 1}, {"n": 2}],
            }
        )

    pages_df = recording.record_offset_pages(
        spark.createDataFrame(zip(total_counts), "key string"),
        OFFSET_PROTOCOL,
        fake_service,
        2,
    )
    download = read_offset_pages(pages_df, OFFSET_PROTOCOL)
    download.check()
    assert rows(pages_df.groupBy("key").count()) == [
        ("infinite", 1),
        ("list", 1),
        ("padded", 2),
        ("text", 1),
    ]
    assert rows(download.records.select("page_id").distinct()) == rows(
        pages_df.select("page_id")
    )


def test_undecodable_response_is_recorded_with_null_body(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    monkeypatch.setattr(
        recording, "urlopen", lambda url, timeout: FakeResponse(b"\xff")
    )
    assert recording.HttpTransport("https://example.invalid/")({}) == (200, None)
