"""Column profiles, duplicate counts and missing-value patterns."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyweir.functions.strings import strip
from tallyweir.operators import duplicates, profiling
from tallyweir.operators.cleaning import convert_columns
from tallyweir.operators.reshaping import union_sources
from tallyweir.sources.tables import read_table

DATASETS = ("gauge_history", "loan_history", "game_texts", "lexicon")
# Excluded from profiling because they only record row order within a file.
_ORDER_COLUMNS = ("row_id", "entry_id")
_NATURAL_KEYS = {
    "gauge_history": ["location_code", "record_date"],
    "game_texts": ["signature", "text_content"],
    "lexicon": ["word"],
}


def _read_data_columns(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table).drop(*_ORDER_COLUMNS)


def _union_table_reports(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_sources(
        {
            table: report_fn(_read_data_columns(spark, data_dir, table))
            for table in tables
        },
        "table_name",
    )


def column_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = DATASETS
) -> DataFrame:
    """Profile each column: data type, null, distinct and duplicate counts, and most frequent category."""
    return _union_table_reports(
        spark, data_dir, tables, profiling.profile_columns
    ).select(
        "table_name",
        "column_name",
        "data_type",
        "n_rows",
        "rows_with_null",
        "null_count",
        "null_pct",
        "n_distinct",
        "repeated_values",
        "duplicate_pct",
        "top_value",
        "top_count",
        "few_values",
    )


def approximate_distinct_counts(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = DATASETS
) -> DataFrame:
    """Cheaply estimate each column's cardinality, to distinguish categorical columns from identifiers and free text."""
    return _union_table_reports(
        spark, data_dir, tables, profiling.approximate_distinct_counts
    )


def missingness_correlation(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("gauge_history", "game_texts"),
) -> DataFrame:
    """Find columns whose missingness is positively or negatively correlated, which suggests a common cause."""
    return _union_table_reports(
        spark, data_dir, tables, profiling.missingness_correlation
    )


def duplicate_counts(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = DATASETS
) -> DataFrame:
    """Count duplicate rows and duplicate natural keys in each dataset. ``word`` is trimmed for key comparison."""

    def count_table_duplicates(table: str) -> DataFrame:
        df = _read_data_columns(spark, data_dir, table)
        counts_by_subset = {"all": duplicates.count_duplicates(df)}
        if table in _NATURAL_KEYS:
            counts_by_subset["key"] = duplicates.count_duplicates(
                convert_columns(df, ["word"], strip), _NATURAL_KEYS[table]
            )
        return union_sources(counts_by_subset, "subset")

    return union_sources(
        {table: count_table_duplicates(table) for table in tables}, "table_name"
    )
