"""Tests for the streaming jobs: late and duplicate records, multiple micro-batches, restarts and batch replay."""

import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, date_add, lit

from tallyweir.sources.versions import VersionStore
from tallyweir.streaming.gauges import (
    append_readings,
    readings_table,
    track_daily_maxima,
    track_episodes,
)
from tallyweir.streaming.landing import Landing
from tallyweir.streaming.loans import upsert_loans
from tests.comparison import rows
from tests.made_up_tables import (
    to_arrow_table,
    make_df,
    gauge_record,
    gauge_row,
    loan_record,
    loan_row,
)


class CrashingLandingZone(Landing):
    """Fails the stream after a batch is processed but before its checkpoint commit, so the batch is replayed."""

    def drain(self, spark, feed, target_dir, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("lost the machine")

        with pytest.raises(StreamingQueryException, match="lost the machine"):
            super().drain(spark, feed, target_dir, process_then_crash)


@pytest.fixture
def landing(tmp_path) -> Landing:
    (tmp_path / "landing").mkdir()
    return Landing(f"{tmp_path}/landing", files_per_batch=1)


@pytest.fixture
def target(tmp_path) -> str:
    return f"{tmp_path}/target"


def write_landing_file(landing: Landing, feed: str, *records: dict) -> None:
    pq.write_table(
        to_arrow_table(feed, records), Path(landing.path, f"{uuid.uuid4().hex}.parquet")
    )


def march(day: int) -> date:
    return date(2026, 3, day)


def test_each_reading_is_appended_exactly_once(spark, landing, target, tmp_path):
    stations_df = make_df(spark, "gauge_stations", [{"station_code": "S1"}])
    history_path = f"{tmp_path}/history.parquet"
    pq.write_table(
        to_arrow_table("gauge_history", [gauge_row(march(2), 5800.0)] * 2), history_path
    )
    first_batch = [
        gauge_record(1, "2026-03-02", "5800"),
        gauge_record(2, "2026-03-03", "N/A"),
        gauge_record(3, "2026-03-03", ""),
    ]
    write_landing_file(landing, "gauge_feed", *first_batch)
    append_readings(
        stations_df, CrashingLandingZone(landing.path), target, history_path
    )
    write_landing_file(
        landing,
        "gauge_feed",
        gauge_record(4, "2026-03-03", None),
        gauge_record(5, "2026-03-02", "6100"),
    )
    write_landing_file(
        landing,
        "gauge_feed",
        gauge_record(6, "1910-01-28", "8620"),
        gauge_record(7, "2026-03-04", "1", "unlisted"),
    )
    readings_df = append_readings(stations_df, landing, target, history_path)
    assert rows(
        readings_df.select("feed_seq", "record_date", "water_level_mm", "flood_alert")
    ) == [
        (None, march(2), 5800.0, False),
        (None, march(2), 5800.0, False),
        (2, march(3), None, False),
        (5, march(2), 6100.0, True),
        (6, date(1910, 1, 28), 8620.0, True),
    ]


def test_readings_table_can_start_without_history(spark, landing, target):
    write_landing_file(landing, "gauge_feed", gauge_record(1, "2026-03-02", "5800"))
    assert (
        append_readings(
            make_df(spark, "gauge_stations", [{"station_code": "S1"}]), landing, target
        ).count()
        == 1
    )


def test_replayed_batch_is_counted_once(spark, landing, target):
    write_landing_file(
        landing,
        "gauge_feed",
        gauge_record(1, "2026-03-02", "5800"),
        gauge_record(2, "2026-04-01", None),
    )
    track_daily_maxima(spark, CrashingLandingZone(landing.path), target)
    write_landing_file(landing, "gauge_feed", gauge_record(3, "no date", "1"))
    write_landing_file(
        landing,
        "gauge_feed",
        gauge_record(4, "2026-03-02", "6100"),
        gauge_record(5, "2026-03-02", "100"),
    )
    expected = [
        ("L1", march(2), 3, 6100.0, True),
        ("L1", date(2026, 4, 1), 1, None, False),
    ]
    assert rows(track_daily_maxima(spark, landing, target)) == expected
    assert rows(track_daily_maxima(spark, landing, target)) == expected


def test_failed_merge_is_retried_without_rewriting_other_partitions(
    spark, landing, target, monkeypatch
):
    def fail_commit(*_):
        raise OSError("disk full")

    write_landing_file(
        landing,
        "gauge_feed",
        gauge_record(1, "2026-03-02", "1"),
        gauge_record(2, "2026-04-01", "2"),
    )
    track_daily_maxima(spark, landing, target)
    write_landing_file(landing, "gauge_feed", gauge_record(3, "2026-03-02", "3"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionStore, "commit", fail_commit)
        track_daily_maxima(spark, landing, target)
    assert rows(
        track_daily_maxima(spark, landing, target).select("n_records", "max_level_mm")
    ) == [(1, 2.0), (2, 3.0)]
    version_store = VersionStore(spark, target)
    assert rows(
        spark.read.parquet(
            f"{version_store.folder(version_store.latest())}/rows"
        ).select("record_date")
    ) == [(march(2),)]


def test_late_reading_merges_two_episodes(spark, landing, target):
    write_landing_file(
        landing,
        "gauge_feed",
        gauge_record(1, "2026-03-01", "6100"),
        gauge_record(2, "2026-03-03", "6300"),
    )
    assert rows(track_episodes(spark, landing, target)) == [
        ("L1", march(1), march(1), 1, 6100.0),
        ("L1", march(3), march(3), 1, 6300.0),
    ]
    write_landing_file(
        landing,
        "gauge_feed",
        gauge_record(3, "2026-03-02", "6200"),
        gauge_record(4, "2026-03-03", "100"),
    )
    assert rows(track_episodes(spark, landing, target)) == [
        ("L1", march(1), march(3), 3, 6300.0)
    ]


def test_upsert_keeps_latest_record_regardless_of_arrival_order(spark, landing, target):
    history_df = make_df(
        spark,
        "loan_history",
        [
            loan_row(1, 2020, publisher="stored"),
            loan_row(2, None, ""),
            loan_row(3, None, None, publisher="last"),
        ],
    )
    write_landing_file(landing, "loan_feed", loan_record(9, "2020", editeur="newest"))
    upsert_loans(spark, CrashingLandingZone(landing.path), target, history_df)
    write_landing_file(
        landing,
        "loan_feed",
        loan_record(4, "2020", editeur="older"),
        loan_record(5, "2021"),
        loan_record(6, "s.d."),
    )
    loans_df = upsert_loans(spark, landing, target, history_df)
    assert rows(loans_df.select("year", "publisher", "feed_seq")) == [
        (None, "last", None),
        (2020, "newest", 9),
        (2021, None, 5),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_upsert_replaces_matching_row_and_preserves_other_rows(
    spark, configure, landing, target, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    history_df = make_df(
        spark, "loan_history", [loan_row(1, 2020, None), loan_row(2, 2020, "Another")]
    )
    write_landing_file(landing, "loan_feed", loan_record(7, "2020", title=""))
    assert rows(
        upsert_loans(spark, landing, target, history_df).select("title", "feed_seq")
    ) == [
        (None, 7),
        ("Another", None),
    ]


def test_small_batch_spanning_many_months_writes_only_changed_rows(
    spark, landing, target
):
    def make_records(days: range) -> list[dict]:
        return [
            gauge_record(0, f"{year}-03-{day:02d}", "1")
            for year in range(1950, 2000)
            for day in days
        ]

    write_landing_file(landing, "gauge_feed", *make_records(range(1, 31)))
    track_daily_maxima(spark, landing, target)
    write_landing_file(landing, "gauge_feed", *make_records(range(30, 32)))
    assert rows(
        track_daily_maxima(spark, landing, target).groupBy("n_records").count()
    ) == [(1, 1500), (2, 50)]
    version_store = VersionStore(spark, target)
    assert (
        spark.read.parquet(
            f"{version_store.folder(version_store.latest())}/rows"
        ).count()
        == 100
    )


def test_small_layers_are_compacted_to_limit_layer_count(spark, target):
    table = readings_table(spark, target)
    for batch_id in range(6):
        table.merge(
            batch_id,
            make_df(spark, "gauge_history", [gauge_row(march(batch_id + 1), 1.0)]),
        )
    (layers,) = VersionStore(spark, target).latest_manifest()["parts"].values()
    assert [n_rows for _, n_rows in layers] == [4, 2] and table.read().count() == 6


def test_old_record_does_not_trigger_scan_of_later_years(spark, configure, target):
    table = readings_table(spark, target)
    day = date_add(lit(date(1910, 1, 1)), (col("id") % 40_000).cast("int"))
    table.merge(0, spark.range(400_000).select(day.alias("record_date")))
    configure("spark.sql.adaptive.enabled", False)
    pruned_df = table.read(
        near=make_df(spark, "gauge_history", [gauge_row(date(1910, 1, 28), 8620.0)])
    )
    assert (
        sum(row.record_date == date(1910, 1, 28) for row in pruned_df.collect()) == 10
    )
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    # Parquet skips data in pages of 20,000 rows, and one month may span two pages.
    assert scan.metrics().apply("numOutputRows").value() <= 41_000
