"""Helpers for comparing results regardless of row order and running reference queries in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every table in a data directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sorted(zip(*[table[name].to_pylist() for name in sort_columns]), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{dict(zip(sort_columns, actual_row))} instead of {dict(zip(sort_columns, expected_row))}"


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (
        (0,)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _is_close(got: object, wanted: object) -> bool:
    if got == wanted:
        return True
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return (
        isinstance(got, float)
        and wanted is not None
        and math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    )
