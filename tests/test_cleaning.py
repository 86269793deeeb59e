"""Tests for cleaning, type inference and profiling of raw tables."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from tallyweir.operators import cleaning, profiling
from tallyweir.operators.type_inference import infer_and_apply_types, infer_types
from tallyweir.plans.loans.dataset import FIELD_NAMES, realign_records
from tallyweir.plans.quality import profiles
from tallyweir.sources.tables import read_table
from tests.comparison import rows


def test_rename_columns_is_reversible_and_skips_name_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, taken int")
    mapping = {"a": "x", "absent": "y"}
    assert cleaning.rename_columns(df, mapping | {"b": "taken"}).columns == [
        "x",
        "b",
        "taken",
    ]
    assert (
        cleaning.rename_columns(
            cleaning.rename_columns(df, mapping), mapping, inverse=True
        ).columns
        == df.columns
    )


def test_column_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert cleaning.order_columns(df, ["c", "absent"]).columns == ["c", "a", "b"]
    assert cleaning.order_columns(df, ["c", "a"], keep_others=False).columns == [
        "c",
        "a",
    ]


def test_type_coercion_skips_missing_columns_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [("2026-01-15T10:00:00Z", "12.0"), ("not a date", "N/A")],
        "day string, n string",
    )

    def coerce_types(input_df):
        return cleaning.coerce_numeric(
            cleaning.coerce_datetime(input_df, ["day", "absent"], keep_time=False),
            ["n"],
            whole=True,
            fill=0,
        )

    assert (
        rows(coerce_types(df))
        == rows(coerce_types(coerce_types(df)))
        == [(None, 0), (date(2026, 1, 15), 12)]
    )


def test_normalize_missing_converts_sentinel_values_to_null(spark):
    df = spark.createDataFrame(
        [(" - ", math.inf, 0), (" a ", math.nan, 1), ("", 0.0, None)],
        "text string, x double, n int",
    )
    normalized_df = cleaning.normalize_missing(
        df, ("", "-"), trim=True, zero_is_missing=["n"], fill={"n": -1}
    )
    assert rows(normalized_df) == [(None, None, -1), (None, 0.0, -1), ("a", None, 1)]


def test_split_on_nulls_preserves_all_rows(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (None, 2)], "a int, b int")
    assert [rows(split_df) for split_df in cleaning.split_on_nulls(df)] == [
        [(1, 1)],
        [(None, 2), (1, None)],
    ]
    with pytest.raises(ValueError, match="absent: c"):
        cleaning.split_on_nulls(df, ["c"])


def test_realign_records_removes_extra_dash_only_from_shifted_records(spark):
    shifted = ("2020", "7", "T", "-", "Au", "", "-", "Bib", "Cote", "A")
    aligned = ("2021", "7", "T", "-", "Ed", "", "Bib", "Cote", " A", "DVD")
    unrepairable = ("2022", "7", "T", "-", "-", "Au", "Ed", "Ix", "Bib", "Cote")
    assert rows(
        realign_records(
            spark.createDataFrame([shifted, aligned, unrepairable], list(FIELD_NAMES))
        )
    ) == [
        ("2020", "7", "T", "Au", None, "-", "Bib", "Cote", "A", None, "repaired"),
        (*aligned, "aligned"),
        (*unrepairable, "unrepairable"),
    ]


def test_realign_records_is_idempotent(spark, odd_dir):
    realigned_df = realign_records(read_table(spark, odd_dir, "loan_feed")).drop(
        "status"
    )
    assert rows(realign_records(realigned_df).drop("status")) == rows(realigned_df)


def test_type_inference_uses_first_non_null_values_even_in_sparse_columns(spark):
    row_id = col("id")
    df = spark.range(3000).select(
        "id",
        when(row_id < 10, "2019").otherwise("later text").alias("year"),
        when(row_id > 2990, "2026-01-15 10:00:00").alias("sparse"),
        when(row_id == 0, "1").when(row_id == 2999, "").alias("mixed"),
        lit(None).cast("string").alias("nothing"),
    )
    assert infer_types(df, "id") == {
        "year": "number",
        "sparse": "date",
        "mixed": "string",
        "nothing": "string",
    }
    first_and_last_df = infer_and_apply_types(df, "id").where(row_id.isin(0, 2999))
    assert rows(first_and_last_df) == [
        (0, 2019.0, None, "1", None),
        (2999, None, date(2026, 1, 15), "", None),
    ]


def test_profile_columns_handles_arbitrary_column_names(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("a", 2, None), (None, 2, None)],
        "`x.y` string, text int, copies string",
    )
    profile_df = profiling.profile_columns(df).select(
        "column_name", "null_count", "n_distinct", "top_value", "few_values"
    )
    assert rows(profile_df) == [
        ("copies", 3, 1, None, []),
        ("text", 0, 2, None, None),
        ("x.y", 1, 2, "a", ["a"]),
    ]


def test_empty_table_profile_includes_every_column(spark, empty_dir):
    profile_df = profiles.column_profile(spark, empty_dir, ["lexicon"]).drop(
        "table_name", "column_name"
    )
    assert rows(profile_df) == [("string", 0, 0, 0, 0.0, 0, 0, 0.0, None, None, [])] * 6


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approximate_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tables = {
        name: read_table(spark, data_dir, name).toArrow() for name in profiles.DATASETS
    }
    for table, column, non_null_count, estimate in profiles.approximate_distinct_counts(
        spark, data_dir
    ).collect():
        values = tables[table][column].drop_null()
        assert estimate <= non_null_count == len(values)
        assert estimate == pytest.approx(len(values.unique()), rel=0.03)


@pytest.mark.parametrize("table", ["gauge_history", "game_texts"])
def test_missingness_correlation_matches_pandas(spark, medium_dir, table):
    corr_matrix = (
        read_table(spark, medium_dir, table).toArrow().to_pandas().isna().corr()
    )
    pairs = [
        (a, b)
        for i, a in enumerate(corr_matrix.columns)
        for b in corr_matrix.columns[i + 1 :]
    ]
    expected = {
        pair: corr_matrix.loc[pair]
        for pair in pairs
        if abs(corr_matrix.loc[pair]) > 0.5
    }
    actual = profiles.missingness_correlation(spark, medium_dir, [table]).collect()
    assert expected
    assert {(row.column_a, row.column_b): row.r for row in actual} == pytest.approx(
        expected
    )
    assert all(
        row.direction == ("positive" if row.r > 0 else "negative") for row in actual
    )
