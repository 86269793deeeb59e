"""Index the lexicon as a reverse dictionary, sorted by word ending so that rhymes and shared suffixes are adjacent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import reverse

from tallyweir.plans.lexicon.dataset import materialize_entries
from tallyweir.runtime import new_scratch_path
from tallyweir.sources.sorted_index import (
    ROWS_PER_PART,
    read_rows_with_prefix,
    write_sorted_index,
)

_DETAIL_COLUMNS = ("base_form", "gender", "frequency_index", "definitions")


def publish_reverse_index(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Write an index of the entries sorted by reversed word, for suffix lookups.

    The index also stores each entry's lemma, gender, frequency and definitions. It is case- and accent-sensitive.
    """
    entries_df = materialize_entries(
        spark,
        data_dir,
        "word",
        "entry_id",
        reverse("word").alias("reversed_word"),
        *_DETAIL_COLUMNS
    )
    index_dir = index_dir or new_scratch_path(spark, "reverse-index")
    return write_sorted_index(
        entries_df, index_dir, "reversed_word", rows_per_part
    ).drop(*_DETAIL_COLUMNS)


def find_words_by_suffix(spark: SparkSession, index_dir: str, ending: str) -> DataFrame:
    """Return the entries whose word ends with ``ending``, scanning only the index range that can contain them."""
    return read_rows_with_prefix(spark, index_dir, ending[::-1])


def ending_lookup(
    spark: SparkSession, data_dir: str, ending: str = "ette"
) -> DataFrame:
    """Index the lexicon in ``data_dir`` and query the index for all words that end with ``ending``."""
    index_dir = new_scratch_path(spark, "reverse-index")
    publish_reverse_index(spark, data_dir, index_dir)
    return find_words_by_suffix(spark, index_dir, ending).select(
        "place", "word", *_DETAIL_COLUMNS
    )
