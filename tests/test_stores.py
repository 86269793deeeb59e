"""Tests for the year-partitioned table and the sorted index: their contents and the files they read and write."""

import re
import shutil
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, date_add, lit, when

from tallyweir.cli import main
from tallyweir.jobs.reverse_dictionary import (
    publish_reverse_index,
    find_words_by_suffix,
)
from tallyweir.jobs.yearly_store import gauge_store, update_yearly_store
from tallyweir.plans.gauges.dataset import READING_KEY
from tallyweir.sources.versions import VersionStore
from tests.comparison import rows
from tests.made_up_tables import ACUTE, make_df, gauge_record, gauge_row
from tests.task_metrics import recorded_tasks
from tests.test_physical_plans import get_physical_plan

STORED_ROWS = [
    gauge_row(date(1910, 1, 28), 8620.0),
    gauge_row(date(1910, 1, 28), 8620.0),
    gauge_row(date(2020, 5, 1), None),
    gauge_row(date(2021, 5, 1), 900.0, "S2", validation_status="Donnée brute"),
    gauge_row(None, 1.0, None),
]
FEED_RECORDS = [
    gauge_record(1, "1910-01-28", "8620"),
    gauge_record(2, "1910-01-28", "8630"),
    gauge_record(3, "1910-01-28 10:00:00", "8630.0"),
    gauge_record(4, "2020-05-01", "n/a"),
    gauge_record(5, "2026-01-01", "7", "S2"),
    gauge_record(6, "1899-12-31", "7"),
    gauge_record(7, "2026-01-01", "7", "unlisted"),
]
EXPECTED_REPORT = [
    (None, 1, 0, 1, 0, 1.0, 0),
    (1910, 2, 1, 3, 1, 8630.0, 3),
    (2020, 1, 0, 1, 1, None, 0),
    (2021, 1, 0, 1, 1, 900.0, 0),
    (2026, 0, 1, 1, 1, 7.0, 0),
]


@pytest.fixture
def data_dir(data_dir_with) -> str:
    stations = [{"station_code": "S1"}, {"station_code": "S2"}]
    return data_dir_with(
        gauge_history=STORED_ROWS, gauge_feed=FEED_RECORDS, gauge_stations=stations
    )


def get_data_file_mtimes(root: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in root.glob("v*/rows/year=*/*.parquet")
    }


def get_scanned_partitions(df) -> set[str]:
    return {Path(unquote(urlparse(file).path)).parent.name for file in df.inputFiles()}


def test_merge_adds_files_only_to_partitions_with_new_rows(spark, data_dir, tmp_path):
    root = tmp_path / "the river's table"
    store = gauge_store(spark, str(root))
    store.create(make_df(spark, "gauge_history", STORED_ROWS))
    mtimes_before = get_data_file_mtimes(root)
    assert rows(update_yearly_store(spark, data_dir, str(root))) == EXPECTED_REPORT
    mtimes_after = get_data_file_mtimes(root)
    assert mtimes_before.items() <= mtimes_after.items()
    assert {
        file.parent.name for file in mtimes_after.keys() - mtimes_before.keys()
    } == {"year=1910", "year=2026"}
    history_df = make_df(spark, "gauge_history", STORED_ROWS)
    assert rows(
        store.read().filter("merge_no = 0").select(*history_df.columns)
    ) == rows(history_df)

    assert main(["yearly-store", data_dir, str(root)]) == 0
    assert get_data_file_mtimes(root) == mtimes_after
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("yearly_")
    ]


def test_read_scans_only_requested_year_partitions(spark, tmp_path):
    store = gauge_store(spark, str(tmp_path))
    store.create(make_df(spark, "gauge_history", STORED_ROWS))
    selected_df = store.read([1910, 1999, None])
    assert get_scanned_partitions(selected_df) == {
        "year=1910",
        "year=__HIVE_DEFAULT_PARTITION__",
    }
    assert (
        rows(selected_df.select("year")) == [(None,), (1910,), (1910,)]
        and store.read([1999]).isEmpty()
    )


def test_anti_join_prunes_partitions_and_does_not_shuffle_stored_rows(
    spark, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.maxMetadataStringLength", 10_000)
    store = gauge_store(spark, str(tmp_path))
    store.create(make_df(spark, "gauge_history", STORED_ROWS), n_buckets=3)
    incoming_df = make_df(
        spark, "gauge_history", [*STORED_ROWS[1:3], gauge_row(date(2020, 5, 1), 5.0)]
    )
    with store.unseen(incoming_df, READING_KEY) as new_rows_df:
        plan = get_physical_plan(new_rows_df)
        assert rows(new_rows_df.select(*READING_KEY)) == [("S1", date(2020, 5, 1), 5.0)]
    stored_side_plan = plan[plan.index("ExistingRDD") :]
    assert (
        "LeftAnti" in plan
        and "Exchange" not in stored_side_plan
        and "Bucketed: true" in stored_side_plan
    )
    assert re.search(
        r"PartitionFilters: \[year#\d+ IN \((1910,2020|2020,1910)\)\]", stored_side_plan
    )
    with store.unseen(
        make_df(spark, "gauge_history", STORED_ROWS), READING_KEY
    ) as new_rows_df:
        assert new_rows_df.isEmpty()


def test_skewed_station_is_clustered_per_year_and_spread_across_buckets(
    spark, tmp_path
):
    station = (
        when(col("id") % 3 > 0, "busy")
        .otherwise((col("id") % 31).cast("string"))
        .alias("station_code")
    )
    day = date_add(lit(date(2000, 1, 1)), (col("id") % 7300).cast("int")).alias(
        "record_date"
    )
    gauge_store(spark, str(tmp_path)).create(
        spark.range(30_000).select(station, day), n_buckets=3
    )
    hot_key_buckets = []
    for file in get_data_file_mtimes(tmp_path):
        keys = list(
            zip(
                *pq.ParquetFile(file)
                .read(["station_code", "record_date"])
                .to_pydict()
                .values()
            )
        )
        assert keys == sorted(keys)
        hot_key_buckets += [
            (file.parent.name, re.search(r"_(\d+)\.", file.name)[1])
        ] * ("busy" in dict(keys))
    assert (
        len(hot_key_buckets) == len(dict(hot_key_buckets)) == 20
        and len({bucket for _, bucket in hot_key_buckets}) == 3
    )


def test_bucket_count_and_write_parallelism_scale_with_table_size(spark, tmp_path):
    station = (col("id") % 997).cast("string").alias("station_code")
    day = date_add(lit(date(2000, 1, 1)), (col("id") % 7300).cast("int")).alias(
        "record_date"
    )
    with recorded_tasks(spark) as tasks:
        gauge_store(spark, str(tmp_path)).create(
            spark.range(4_100_000).select(station, day)
        )
    assert VersionStore(spark, str(tmp_path)).latest_manifest()["buckets"] == 3
    assert max(task.rows_fetched for task in tasks) < 1_000_000


def test_restart_completes_interrupted_merge(spark, data_dir, tmp_path, monkeypatch):
    gauge_store(spark, str(tmp_path)).create(
        make_df(spark, "gauge_history", STORED_ROWS)
    )
    with monkeypatch.context() as patch:
        patch.setattr(VersionStore, "commit", lambda *args: None)
        uncommitted_df = make_df(
            spark, "gauge_history", [gauge_row(date(1910, 1, 28), 8630.0)]
        )
        gauge_store(spark, str(tmp_path)).merge(uncommitted_df, READING_KEY)
    # A killed job leaves the output of its completed tasks in this directory.
    stale_task_dir = (
        tmp_path
        / "v00000001/rows/_temporary/0/task_202601010000_0001_m_000000/year=2020"
    )
    stale_task_dir.mkdir(parents=True)
    shutil.copy(
        next(tmp_path.glob("v*/rows/year=2020/*.parquet")),
        stale_task_dir / "part-00000-left_00000.c000.parquet",
    )
    assert rows(update_yearly_store(spark, data_dir, str(tmp_path))) == EXPECTED_REPORT


def test_cli_compacts_table_and_reports_on_selected_years(spark, data_dir, tmp_path):
    table_path = f"{tmp_path}/table"
    output_path = f"{tmp_path}/coverage"
    update_yearly_store(spark, data_dir, table_path)
    store = gauge_store(spark, table_path)
    rows_before = rows(store.read())
    assert main(["compact-store", table_path, "--buckets", "5"]) == 0
    assert (
        rows(store.read()) == rows_before and len(store.read([1910]).inputFiles()) == 1
    )

    report_args = [
        "report",
        "gauges.station_coverage",
        data_dir,
        "--output",
        output_path,
    ]
    assert (
        main([*report_args, "--yearly-store", table_path, "--years", "1910,2025-2026"])
        == 0
    )
    assert rows(
        spark.read.parquet(output_path).select("station_code", "n_records")
    ) == [("S1", 3), ("S2", 1)]


def test_suffix_lookup_matches_endswith_and_prunes_partitions(
    spark, configure, data_dir_with, tmp_path
):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    max_char = "\U0010ffff"
    before_surrogates = "\ud7ff"
    suffixes = [
        "ette",
        "Ette",
        "tte",
        "é",
        f"e{ACUTE}",
        "-t",
        " %",
        "_",
        max_char,
        f"{max_char}z",
        before_surrogates,
        "\uffff",
    ]
    words = sorted(
        {
            stem + suffix
            for stem in ("", "a", "b", "ch", "\U0001f600")
            for suffix in suffixes
        }
        - {" %"}
    )
    data_dir = data_dir_with(
        lexicon=[
            {"entry_id": entry_id, "word": word}
            for entry_id, word in enumerate(words * 2)
        ]
    )
    index_df = publish_reverse_index(spark, data_dir, str(tmp_path), rows_per_part=6)
    assert [word for _, word in rows(index_df.select("place", "word"))] == sorted(
        words, key=lambda word: word[::-1]
    )

    for suffix in [*suffixes, "", "e", "z", "absent", "\0"]:
        matches_df = find_words_by_suffix(spark, str(tmp_path), suffix)
        rank_by_word = dict(matches_df.select("word", "place").collect())
        assert rank_by_word.keys() == {word for word in words if word.endswith(suffix)}
        expected_partitions = {
            f"part={(rank - 1) // 6}" for rank in rank_by_word.values()
        }
        assert get_scanned_partitions(matches_df) == expected_partitions or (
            not expected_partitions and len(get_scanned_partitions(matches_df)) == 1
        )
    plan = get_physical_plan(find_words_by_suffix(spark, str(tmp_path), "tte"))
    assert "GreaterThanOrEqual(reversed_word,ett), LessThan(reversed_word,etu)" in plan


def test_cli_builds_and_searches_index(spark, odd_dir, tmp_path, capsys):
    assert main(["words-ending", f"{tmp_path}/index", "hut"]) == 1
    assert main(["reverse-index", odd_dir, f"{tmp_path}/index"]) == 0
    assert main(["words-ending", f"{tmp_path}/index", "hut"]) == 0
    assert "chut" in capsys.readouterr().out
