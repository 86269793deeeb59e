"""Tests for CSV round trips, dataset versioning and the shared scratch directory."""

import csv
import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyweir import runtime
from tallyweir.jobs.corpus import EXPORTED_CSV
from tallyweir.sources import files
from tallyweir.sources.csv_files import COMMA_CSV, CsvFormat, read_csv, write_csv
from tallyweir.sources.tables import write_parquet
from tallyweir.sources.versions import VersionStore
from tests.comparison import rows

SCHEMA = "a string, b string, id int"


def edge_case_texts() -> list[tuple]:
    """Return rows of synthetic strings that cover common CSV parsing edge cases."""
    rng = random.Random(0)
    fragments = [
        '"',
        '""',
        ",",
        ";",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "\x00",
        "\x1a",
        "\x85",
        "é",
        "ÿ",
        "🎲",
        "NA",
        "null",
        "007",
    ]
    texts = [
        None,
        "",
        *fragments,
        *("".join(rng.choices(fragments, k=4)) for _ in range(600)),
        "long\n" * 300_000,
    ]
    return [(a, b, i) for i, (a, b) in enumerate(zip(texts, reversed(texts)))]


def test_utf8_values_round_trip(spark, tmp_path):
    df = spark.createDataFrame(edge_case_texts(), SCHEMA).select("a", "id", "b")
    write_csv(df, f"{tmp_path}/out")
    assert rows(read_csv(spark, f"{tmp_path}/out", SCHEMA)) == rows(
        df.select("a", "b", "id")
    )


def test_latin1_values_round_trip_with_spark_and_python_readers(spark, tmp_path):
    def to_latin1(text):
        return text.encode("latin-1", "replace").decode("latin-1") if text else None

    expected = {
        (to_latin1(a), to_latin1(b), row_id) for a, b, row_id in edge_case_texts()[1:-1]
    }
    written_df = write_csv(
        spark.createDataFrame(edge_case_texts()[1:-1], SCHEMA).coalesce(1),
        f"{tmp_path}/out",
        EXPORTED_CSV,
    )
    assert set(rows(written_df)) == expected
    with next(tmp_path.glob("out/*.csv")).open(encoding="latin-1", newline="") as file:
        assert {
            (row["a"] or None, row["b"] or None, int(row["id"]))
            for row in csv.DictReader(file, delimiter=";")
        } == expected


@pytest.mark.parametrize(
    "dialect", [COMMA_CSV, CsvFormat(quote_all=True, keep_empty=False)]
)
def test_typed_values_round_trip(spark, tmp_path, dialect):
    data = [
        (None, None, None, None),
        (date(1500, 3, 1), datetime(1899, 3, 29, 2, 30, 0, 123456), 0.1 + 0.2, True),
    ]
    df = spark.createDataFrame(
        data, "day date, time timestamp_ntz, x double, flag boolean"
    )
    assert rows(write_csv(df, f"{tmp_path}/out", dialect)) == data


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "header",
    ["extra,n,form_id", '"extra","N","formID"', "\N{BYTE ORDER MARK}extra,n,form_id"],
)
def test_read_csv_resolves_columns_by_name_and_adds_row_positions(
    spark, tmp_path, header, line_end
):
    path = tmp_path / "in.csv"
    path.write_bytes(line_end.join([header, "x,NA,b", 'y,2,"a,"', ""]).encode())
    dialect = CsvFormat(keep_empty=False, null_token="NA")
    result_df = read_csv(
        spark, str(path), "line bigint, form_id string, n int", dialect, position="line"
    )
    assert rows(result_df) == [(0, "b", None), (1, "a,", 2)]


def test_non_multiline_csv_is_read_in_multiple_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    (tmp_path / "in.csv").write_text(
        "a,b,id\n" + "".join(f'"x,y",,{i}\n' for i in range(500))
    )
    result_df = read_csv(
        spark, f"{tmp_path}/in.csv", SCHEMA, CsvFormat(multi_line=False)
    )
    assert result_df.rdd.getNumPartitions() > 1
    assert rows(result_df) == [("x,y", None, i) for i in range(500)]


def test_missing_ok_ignores_missing_files_but_not_malformed_files(spark, tmp_path):
    assert read_csv(spark, f"{tmp_path}/none.csv", SCHEMA, missing_ok=True).dtypes == [
        ("a", "string"),
        ("b", "string"),
        ("id", "int"),
    ]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_csv(spark, f"{tmp_path}/none.csv", SCHEMA)
    # The malformed files are synthetic test data.
    for i, (content, error_pattern) in enumerate(
        [
            ("a;b;id\n", "absent"),
            ("", "absent"),
            ("a,b,id\nx,y,z\n", "MALFORMED"),
            ("a,b,id\nx\n", "MALFORMED"),
        ]
    ):
        path = tmp_path / f"{i}.csv"
        path.write_text(content)
        with pytest.raises(Exception, match=error_pattern):
            read_csv(spark, str(path), SCHEMA, missing_ok=True).collect()


def test_partitioned_parquet_preserves_rows_and_never_overwrites(spark, tmp_path):
    df = spark.createDataFrame([("x", "y", 1), (None, "z", 2)], SCHEMA)
    assert rows(write_parquet(df, f"{tmp_path}/out", "a")) == rows(df)
    assert list(tmp_path.glob("out/a=x/*.snappy.parquet"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_parquet(df, f"{tmp_path}/out")


def test_uncommitted_version_is_ignored_and_not_reused(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    assert store.latest() is None
    first_version = store.next()
    store.commit(first_version, {"title": "Été"})
    Path(store.folder(store.next())).mkdir()
    assert (store.latest(), store.latest_manifest(), store.next()) == (
        first_version,
        {"title": "Été"},
        "v00000003",
    )
    with pytest.raises(FileExistsError):
        store.commit(first_version, {})


def test_scratch_paths_use_configured_checkpoint_dir():
    def make_stub_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert runtime.new_scratch_path(
        make_stub_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "job"
    ).startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(make_stub_session({}), "job")


@pytest.mark.parametrize("multi_line", [True, False])
def test_row_positions_are_ordered_by_file_name_not_size(
    spark, tmp_path, configure, multi_line
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    for name, numbers in {
        "part 0.csv": range(3),
        "part 1.csv": range(3, 400),
        "part 2.csv": range(400, 410),
    }.items():
        (tmp_path / name).write_text(
            "n\n" + "".join(f"{number}\n" for number in numbers)
        )
    result_df = read_csv(
        spark,
        str(tmp_path),
        "line bigint, n int",
        CsvFormat(multi_line=multi_line),
        position="line",
    )
    positions, numbers = zip(*rows(result_df))
    assert numbers == tuple(range(410)) and len(set(positions)) == 410


def test_version_store_lists_directory_once(spark, tmp_path, monkeypatch):
    listed_paths = []
    original_children = files.children
    monkeypatch.setattr(
        files,
        "children",
        lambda session, path: listed_paths.append(path)
        or original_children(session, path),
    )
    store = VersionStore(spark, str(tmp_path))
    for batch in range(5):
        store.commit(store.next(), {"batch": batch})
        assert store.latest_manifest() == {"batch": batch}
    assert listed_paths == [str(tmp_path)]


def test_version_store_detects_newer_versions_from_another_writer(spark, tmp_path):
    first_store = VersionStore(spark, str(tmp_path))
    second_store = VersionStore(spark, str(tmp_path))
    first_store.commit(first_store.next(), {"run": 1})
    Path(second_store.folder(second_store.next())).mkdir()
    assert (first_store.latest_manifest(), first_store.next()) == (
        {"run": 1},
        "v00000003",
    )
    second_store.commit(second_store.next(), {"run": 2})
    assert (first_store.latest_manifest(), first_store.next()) == (
        {"run": 2},
        "v00000004",
    )
