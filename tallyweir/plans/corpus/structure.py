"""Profiling reports on the raw corpus: source files, missing values, duplicates and text quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc

from tallyweir.operators import profiling, text
from tallyweir.operators.crosstabs import top_shares_within
from tallyweir.operators.duplicates import duplicate_groups
from tallyweir.operators.ranking import sample_rows, top_rows, with_top_rank
from tallyweir.operators.reshaping import union_sources
from tallyweir.runtime import materialize
from tallyweir.sources.tables import read_table


def head_and_tail(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the first and last rows in file order, as a quick check for a truncated export."""
    texts_df = read_table(spark, data_dir, "game_texts")
    dfs_by_side = {
        "head": top_rows(texts_df, [asc("row_id")], n_rows),
        "tail": top_rows(texts_df, [desc("row_id")], n_rows),
    }
    return union_sources(dfs_by_side, "side")


def sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of full rows, to inspect before deciding how to clean them."""
    return sample_rows(
        read_table(spark, data_dir, "game_texts"), ["row_id"], size, seed
    )


def missingness_map(spark: SparkSession, data_dir: str, bands: int = 100) -> DataFrame:
    """Return the distribution of each column's missing values by position in the file."""
    return profiling.missingness_map(
        read_table(spark, data_dir, "game_texts"), "row_id", bands
    )


def repeated_texts(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the texts duplicated within a record type. Such boilerplate biases corpus statistics."""
    keys = ["signature", "text_content"]
    texts_df = read_table(spark, data_dir, "game_texts").dropna(subset=keys)
    duplicates_df = materialize(
        duplicate_groups(texts_df, keys, F.min("row_id").alias("first_row_id"))
    )
    return with_top_rank(duplicates_df, "n_rows", keys, top_n)


def text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each record type for missing text, control characters, leading whitespace and bracketed stage directions."""
    audit_df = text.audit_text(
        read_table(spark, data_dir, "game_texts"),
        "signature",
        "text_content",
        source="file_name",
    )
    return audit_df.withColumnsRenamed({"non_null": "n_texts", "n_distinct": "n_files"})


def signature_shares(
    spark: SparkSession, data_dir: str, n_files: int = 10, n_signatures: int = 5
) -> DataFrame:
    """Return the largest source files and the share of the top record types within each."""
    shares_df = top_shares_within(
        read_table(spark, data_dir, "game_texts"),
        "file_name",
        "signature",
        n_files,
        n_signatures,
    )
    return shares_df.withColumnsRenamed(
        {"outer_place": "file_place", "outer_share": "file_share"}
    )
