"""Tests for reading a CSV file in parallel splits and quoting only text fields. Edge-case strings are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyweir.jobs.corpus import EXPORTED_CSV, index_records
from tallyweir.operators.reshaping import create_local_df
from tallyweir.sources.csv_files import (
    LATIN_1,
    CsvFormat,
    read_csv,
    read_csv_in_splits,
    write_csv,
)
from tallyweir.sources.csv_pieces import locate_records
from tallyweir.sources.tables import SCHEMAS, read_table
from tests.comparison import rows

SCHEMA = "id int, a string, b string"
CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    " ",
    "\\",
    "#",
    "é",
    "x",
    '",\n"',
    "7,a,b\n",
    "\0",
]


def edge_case_rows(n_rows: int) -> list[tuple]:
    rng = random.Random(n_rows)
    texts = (
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(6))) or None
        for _ in range(2 * n_rows)
    )
    return [(i, next(texts), next(texts)) for i in range(n_rows)] + [
        (n_rows, "long\n" * 90, None)
    ]


def encode_record(row: tuple, line_end: str = "\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row)
    return (buffer.getvalue().removesuffix("\r\n") + line_end).encode()


@pytest.mark.parametrize(
    ("piece_bytes", "line_end", "mark", "is_closed"),
    [
        (61, "\n", b"", True),
        (200, "\r\n", b"\xef\xbb\xbf", True),
        (1 << 20, "\n", b"\xef\xbb\xbf", False),
    ],
)
def test_records_are_located_across_split_boundaries(
    spark, configure, tmp_path, piece_bytes, line_end, mark, is_closed
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    data = edge_case_rows(80)
    content = mark + encode_record(("ID", "a", "b"), line_end)
    expected = []
    for record_number, row in enumerate(data, 1):
        record = encode_record(
            row, line_end if is_closed or record_number < len(data) else ""
        )
        expected.append(
            (
                *row,
                "one.csv",
                record_number,
                len(content),
                len(record),
                content.count(b"\n") + 1,
            )
        )
        content += record
    (tmp_path / "one.csv").write_bytes(content)
    result_df = read_csv_in_splits(
        spark, f"{tmp_path}/one.csv", SCHEMA, CsvFormat(keep_empty=False), piece_bytes
    )
    assert rows(result_df.select("id", "a", "b", "location.*")) == expected


def test_locate_records_with_single_byte_splits(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(b'a\n"\n""\n"\n\nb')
    assert rows(locate_records(spark, str(tmp_path), piece_bytes=1).drop("file")) == [
        (0, 0, 2, 1, b"a"),
        (1, 2, 7, 2, b'"\n""\n"'),
        (2, 9, 1, 5, b""),
        (3, 10, 1, 6, b"b"),
    ]


def test_parallel_corpus_read_matches_single_task_read(
    spark, configure, medium_dir, tmp_path
):
    write_csv(
        read_table(spark, medium_dir, "game_texts").coalesce(1),
        f"{tmp_path}/csv",
        EXPORTED_CSV,
    )
    (csv_path,) = map(str, (tmp_path / "csv").glob("*.csv"))
    single_task_df = read_csv(spark, csv_path, SCHEMAS["game_texts"], EXPORTED_CSV)
    index_df = index_records(spark, csv_path, f"{tmp_path}/index")
    assert rows(index_df.select("row_id", "text_content")) == rows(
        single_task_df.select("row_id", "text_content")
    )

    configure("spark.sql.files.maxPartitionBytes", "64k")
    parallel_df = read_csv(spark, csv_path, SCHEMAS["game_texts"], EXPORTED_CSV)
    assert rows(parallel_df) == rows(single_task_df)
    assert (
        max(n for _, n in parallel_df.groupBy(spark_partition_id()).count().collect())
        < single_task_df.count() / 4
    )


def test_row_positions_are_independent_of_split_size(spark, configure, tmp_path):
    (tmp_path / "one.csv").write_bytes(
        b"a,b\n" + b"".join(encode_record((a, "b")) for _, a, _ in edge_case_rows(200))
    )
    expected = rows(
        read_csv(spark, f"{tmp_path}/one.csv", "row bigint, a string", position="row")
    )
    configure("spark.sql.files.maxPartitionBytes", "500")
    assert (
        rows(
            read_csv(
                spark, f"{tmp_path}/one.csv", "row bigint, a string", position="row"
            )
        )
        == expected
    )


def test_headers_and_line_numbers_are_handled_per_file(spark, tmp_path):
    for name, body in (
        ("x.csv", '1,"p\nq",\n\n2,r,\n'),
        ("y.csv", "3,s,\n"),
        ("z.csv", ""),
    ):
        (tmp_path / name).write_text(f"id,a,b\n{body}")
    result_df = read_csv_in_splits(spark, str(tmp_path), SCHEMA).select(
        "id", "location.file", "location.first_line"
    )
    assert rows(result_df) == [(1, "x.csv", 2), (2, "x.csv", 5), (3, "y.csv", 2)]


@pytest.mark.parametrize(
    ("body", "message"),
    [('1,"open,\n2,,\n', "never closed"), ('1,,6"\n2"\n', "stray quote")],
)
def test_malformed_quoting_raises(spark, tmp_path, body, message):
    (tmp_path / "one.csv").write_text(f"id,a,b\n{body}")
    with pytest.raises(Exception, match=message):
        read_csv_in_splits(spark, str(tmp_path), SCHEMA).collect()


def read_part_files(directory: Path, encoding: str = "utf-8") -> list[str]:
    return list(
        filter(
            None,
            (
                file.read_bytes().decode(encoding)
                for file in sorted(directory.glob("part-*"))
            ),
        )
    )


def test_quote_text_quotes_strings_but_not_numbers(spark, tmp_path):
    data = [*edge_case_rows(30), (None, "12", None)]
    dialect = CsvFormat(quote_text=True, keep_empty=False)
    df = create_local_df(spark, data, SCHEMA)
    assert rows(write_csv(df, f"{tmp_path}/csv", dialect)) == rows(df)
    expected = io.StringIO()
    csv.writer(expected, quoting=csv.QUOTE_NONNUMERIC, lineterminator="\n").writerows(
        data
    )
    headers, bodies = zip(
        *[content.split("\n", 1) for content in read_part_files(tmp_path / "csv")]
    )
    assert (
        set(headers) == {'"id","a","b"'}
        and len(headers) > 1
        and "".join(bodies) == expected.getvalue()
    )


@pytest.mark.parametrize(
    ("table", "body"), [([], ""), ([(1, "é€", "")], '1;"é?";""\r\n')]
)
def test_quote_text_respects_dialect_and_always_writes_header(
    spark, tmp_path, table, body
):
    dialect = CsvFormat(";", LATIN_1, "\r\n", keep_empty=False, quote_text=True)
    assert write_csv(
        create_local_df(spark, table, SCHEMA), f"{tmp_path}/csv", dialect
    ).count() == len(table)
    assert read_part_files(tmp_path / "csv", LATIN_1) == [f'"id";"a";"b"\r\n{body}']
