"""Jobs that enrich the lexicon with derived features and publish it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweir.functions.strings import is_non_empty, null_to_empty, strip
from tallyweir.functions.text import hypernym
from tallyweir.functions.words import compound_parts
from tallyweir.operators.duplicates import duplicate_groups
from tallyweir.operators.spelling import count_affixes
from tallyweir.plans.lexicon import dataset
from tallyweir.plans.lexicon.editing import count_word_list_violations
from tallyweir.plans.lexicon.morphology import AFFIX_SIZES
from tallyweir.runtime import materialize, new_scratch_path
from tallyweir.sources.csv_files import COMMA_CSV, CsvFormat, read_csv, write_csv
from tallyweir.sources.files import write_json
from tallyweir.sources.tables import SCHEMAS, parquet_copy, write_parquet

log = logging.getLogger(__name__)

FEATURES = [
    "word_len",
    "num_senses",
    "neighbours",
    "complexity",
    "compound_parts",
    "vc_pattern",
    "syllables",
    "stress",
    "is_alpha",
    "likely_irregular",
    "provenance_score",
    "def_char_len",
    "def_token_len",
    "def_diversity",
    "outlier_score",
]


def enrich_lexicon(
    spark: SparkSession, csv_path: str, output_dir: str, dialect: CsvFormat = COMMA_CSV
) -> DataFrame:
    """Sanitise and deduplicate a word list file, add bins, sense counts and hypernyms, and write it to ``csv``.

    Also writes ``repeated_words``, the duplicated words whose later rows are dropped, and ``dropped_rows.json``, the
    dropped row counts.
    """
    with parquet_copy(
        read_csv(spark, csv_path, SCHEMAS["lexicon"], dialect, position="entry_id")
    ) as raw:
        dropped_counts = {
            metric: int(count)
            for metric, count in count_word_list_violations(raw).collect()
        }
        log.info("Rows to be dropped: %s", dropped_counts)
        write_json(spark, f"{output_dir}/dropped_rows.json", dropped_counts)
        words = raw.select(strip("word").alias("word")).filter(is_non_empty("word"))
        write_csv(duplicate_groups(words, ["word"]), f"{output_dir}/repeated_words")
        entries = materialize(dataset.clean_entries(raw))
    enriched = entries.select(
        "word",
        "base_form",
        "gender",
        "frequency_index",
        dataset.frequency_bin(entries).alias("freq_bin"),
        "word_len",
        dataset.length_bin(entries).alias("len_bin"),
        "num_senses",
        null_to_empty("definitions").alias("definitions"),
        hypernym("definitions").alias("hypernym"),
    )
    return write_csv(enriched, f"{output_dir}/csv")


def export_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the entries with all their features to ``parquet`` and ``csv``, and their suffix counts to ``suffixes``.

    Returns each word with its :data:`FEATURES`.
    """
    output_dir = output_dir or new_scratch_path(spark, "lexicon-features")
    feature_cols = {
        "compound_parts": compound_parts("word"),
        **dataset.phonetic_features(),
        **dataset.quality_check_features(),
    }
    features = dataset.with_outlier_score(
        dataset.read_entries(spark, data_dir).withColumns(feature_cols)
    )
    written = write_parquet(features, f"{output_dir}/parquet")
    write_csv(written, f"{output_dir}/csv")
    suffixes = count_affixes(written, "word", AFFIX_SIZES).filter(
        col("side") == "suffix"
    )
    write_csv(
        suffixes.select(col("affix").alias("suffix"), "n_words"),
        f"{output_dir}/suffixes",
    )
    return written.select("word", *FEATURES)
