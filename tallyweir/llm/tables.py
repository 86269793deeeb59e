"""Schemas and readers for the corpus tables, and path resolution for tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from tallyweir.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
PAGES_SCHEMA = "page_id bigint, url string, html string"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, one document per row."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``quality`` is 1 if high quality, and ``toxic`` is 1 if toxic."""
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages."""
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "pages"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations, one turn per row."""
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        table_path(data_dir, "conversations")
    )


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
