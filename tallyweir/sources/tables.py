"""Declared schemas of the input tables. Each table is stored in a data directory as ``<name>.parquet``."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweir.runtime import get_conf_bytes, scan_with_settings
from tallyweir.sources.files import temporary_folder

# A full Parquet split can hold over ten million narrow rows, enough to make an aggregation task spill.
_COPY_ROWS_PER_FILE = 2_000_000

SCHEMAS = {
    "gauge_history": """
        location_code string, station_code string, record_date date, water_level_mm double,
        data_production_date timestamp_ntz, validation_status_code int, validation_status string,
        production_method_code int, production_method string, quality_code int, quality_assessment string,
        longitude double, latitude double, metric_code string
    """,
    "gauge_feed": """
        feed_seq bigint, code_site string, code_station string, date_obs_elab string, resultat_obs_elab string,
        date_prod string, code_statut int, libelle_statut string, code_methode int, libelle_methode string,
        code_qualification int, libelle_qualification string, longitude double, latitude double,
        grandeur_hydro_elab string
    """,
    "gauge_pages": "page_id bigint, station_code string, cursor_date date, page_size int, http_status int, body string",
    "gauge_stations": "station_code string, location_code string, priority int",
    "loan_history": """
        row_id bigint, year int, nb_loans int, title string, author string, publisher string, classification string,
        library string, spine_label string, audience string, media_subtype string, media_type string
    """,
    "loan_feed": """
        feed_seq bigint, media_type string, annee string, nbre_de_prets string, titre string, auteur string,
        editeur string, indice string, bib string, cote string, cat_1 string, cat_2 string
    """,
    "loan_pages": """
        page_id bigint, dataset_id string, media_type string, list_year int, page_offset int, http_status int,
        body string
    """,
    "game_texts": """
        row_id bigint, signature string, file_name string, form_id string, editor_id string, text_content string,
        content_source string, name string, topic string, quest string, top_level_path string,
        additional_content string, speaker string
    """,
    "lexicon": """
        entry_id bigint, word string, gender string, base_form string, phonological_transcription string,
        frequency_index string, definitions string
    """,
    "documents": "doc_id bigint, text string",
    "word_tags": "form string, lemma string, pos string",
    "stop_words": "lang string, word string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


@dataclass(frozen=True)
class DataFolder:
    """A data directory with table overrides, e.g. from a published version. Every report accepts one as its path."""

    path: str
    tables: Mapping[str, DataFrame]


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or directory with the declared schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str | DataFolder, table: str
) -> DataFrame:
    """Read a table from a data directory."""
    if isinstance(data_dir, DataFolder):
        return (
            data_dir.tables[table]
            if table in data_dir.tables
            else read_table(spark, data_dir.path, table)
        )
    return read_parquet(spark, table_path(data_dir, table), table)


def read_stop_words(spark: SparkSession, data_dir: str, language: str) -> DataFrame:
    """Read the stop words for a language as a single ``word`` column."""
    return (
        read_table(spark, data_dir, "stop_words")
        .filter(col("lang") == language)
        .select("word")
    )


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write Snappy-compressed Parquet to a new directory and return the written rows."""
    df.write.partitionBy(*partition_by).parquet(path, compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def parquet_copy(df: DataFrame) -> Iterator[DataFrame]:
    """Stage an expensive input, such as parsed CSV, as temporary Parquet on shared storage for repeated scans.

    Each scan benefits from column pruning. Unlike a cache, the copy survives executor loss.
    Each scan task reads at most one file with a bounded row count, regardless of table size.
    """
    spark = df.sparkSession
    size_conf_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    )
    file_per_task_settings = dict.fromkeys(
        size_conf_keys, get_conf_bytes(spark, size_conf_keys[0])
    )
    with temporary_folder(spark) as temp_dir:
        path = f"{temp_dir}/rows"
        df.write.option("maxRecordsPerFile", _COPY_ROWS_PER_FILE).parquet(
            path, compression="zstd"
        )
        yield scan_with_settings(
            spark,
            file_per_task_settings,
            lambda session: session.read.schema(df.schema).parquet(path),
        )
