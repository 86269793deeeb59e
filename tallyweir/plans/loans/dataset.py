"""Constants for the loans dataset, and the transformations from raw feed records to stored rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallyweir.functions.parsing import parse_whole_number
from tallyweir.functions.strings import extract_code
from tallyweir.operators import cleaning
from tallyweir.operators.duplicates import deduplicate_by_key
from tallyweir.sources.tables import read_table

MEDIA_TYPES = ("films", "imprimes", "cds")
FIRST_YEAR = 2011
# Adults, children, babies and all audiences.
AUDIENCE_CODES = ("A", "E", "BB", "TP")
# The portal's placeholder for an unknown value.
UNKNOWN = "-"
# Deduplication key for list entries. A different loan count makes a distinct entry.
ITEM_KEY = ["year", "title", "author", "media_type", "nb_loans"]

# Maps portal field names, in source order, to dataset column names.
FIELD_NAMES = {
    "annee": "year",
    "nbre_de_prets": "nb_loans",
    "titre": "title",
    "auteur": "author",
    "editeur": "publisher",
    "indice": "classification",
    "bib": "library",
    "cote": "spine_label",
    "cat_1": "audience",
    "cat_2": "media_subtype",
}
COLUMNS = [*FIELD_NAMES.values(), "media_type"]
_NUMERIC_COLUMNS = ["year", "nb_loans"]

# Fixes for the portal's mis-encoded accents. Order matters: each replacement applies to the previous result.
MOJIBAKE_REPLACEMENTS = {
    "ãa": "â",
    "ãe": "ê",
    "ãi": "î",
    "ão": "ô",
    "ãu": "û",
    "âe": "é",
    "áa": "à",
    "áe": "è",
    "ðc": "ç",
}


def realign_records(feed: DataFrame) -> DataFrame:
    """Realign raw records whose fields were shifted by a stray dash, and record the outcome in ``status``."""
    return cleaning.repair_misaligned(
        feed, list(FIELD_NAMES), anchor="cat_1", codes=AUDIENCE_CODES, stray=UNKNOWN
    )


def is_complete() -> Column:
    """Return a condition that is true when a realigned record has a parseable year and a non-null loan count."""
    return parse_whole_number("annee").isNotNull() & col("nbre_de_prets").isNotNull()


def clean_records(
    feed: DataFrame, lineage_columns: Sequence[str] = ("feed_seq",)
) -> DataFrame:
    """Convert raw records to the dataset schema, keeping ``lineage_columns``.

    Realigns fields, drops incomplete records, fixes mojibake and casts numeric columns.
    """
    df = cleaning.rename_columns(
        realign_records(feed).filter(is_complete()), FIELD_NAMES
    )
    df = cleaning.fix_mojibake(
        df,
        MOJIBAKE_REPLACEMENTS,
        [name for name in FIELD_NAMES.values() if name not in _NUMERIC_COLUMNS],
    )
    df = cleaning.coerce_numeric(df, _NUMERIC_COLUMNS, whole=True)
    return df.withColumn("audience", extract_code("audience", AUDIENCE_CODES)).select(
        *lineage_columns, *COLUMNS
    )


def latest_per_item(rows: DataFrame) -> DataFrame:
    """Deduplicate by item key, keeping the latest feed record by ``feed_seq``, else the last stored row by ``row_id``.

    Empty strings are converted to null first, so that both forms of a missing value compare equal.
    """
    return deduplicate_by_key(
        cleaning.normalize_missing(rows),
        ITEM_KEY,
        struct("feed_seq", "row_id"),
        last=True,
    )


def read_attributed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored rows used for analysis: those with a year and an author. Null loan counts become 0."""
    valid_df, _ = cleaning.split_on_nulls(
        read_table(spark, data_dir, "loan_history"), ["year", "author"]
    )
    return valid_df.fillna(0, ["nb_loans"])
