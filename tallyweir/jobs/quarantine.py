"""Validate every lexicon row against the published field rules and quarantine the rows that fail."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    size,
    struct,
    when,
    zeroifnull,
)

from tallyweir.functions.parsing import parse_number
from tallyweir.functions.strings import (
    WHITESPACE_PATTERN,
    empty_to_null,
    null_to_empty,
    strip,
)
from tallyweir.operators.joins import join_skew_aware
from tallyweir.plans.lexicon.dataset import GENDERS
from tallyweir.runtime import new_scratch_path
from tallyweir.sources.csv_files import write_csv
from tallyweir.sources.tables import parquet_copy, read_table, write_parquet

# Frequency range, in occurrences per million words, within which a word counts as rare.
FREQUENCY_RANGE = (0.002, 0.4)
_VALID_WORD_PATTERN = r"\A[\p{L}\p{M}'’-]++\z"


def quarantine_lexicon(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid lexicon rows to ``accepted`` and invalid rows, with their violations, to ``quarantine``, both as CSV.

    Accepted words and lemmas are trimmed; quarantined rows keep their original values. ``repeated_words`` maps each
    duplicate entry to the word's first entry, and ``fault_counts`` counts the rows that violate each rule. The result,
    also written to ``verdicts``, has each row's ``faults`` and its word's ``first_entry_id`` and count (``copies``).
    """
    output_dir = output_dir or new_scratch_path(spark, "lexicon-quarantine")
    raw_df = read_table(spark, data_dir, "lexicon")
    trimmed_cols = {name: empty_to_null(strip(name)) for name in ("word", "base_form")}
    trimmed_df = raw_df.withColumn("original", struct("*")).withColumns(trimmed_cols)
    word_stats = trimmed_df.dropna(subset=["word"]).groupBy("word")
    word_stats = word_stats.agg(
        F.min("entry_id").alias("first_entry_id"), count("*").alias("copies")
    )
    rules = _rule_violations()
    violations = array_compact(
        array(*[when(is_violated, name) for name, is_violated in rules.items()])
    )
    is_accepted = size("faults") == 0

    with parquet_copy(
        join_skew_aware(trimmed_df, word_stats, ["word"], "left").withColumn(
            "faults", violations
        )
    ) as checked_df:
        write_csv(
            checked_df.filter(is_accepted).select(*raw_df.columns),
            f"{output_dir}/accepted",
        )
        write_csv(
            checked_df.filter(~is_accepted).select("original.*", "faults"),
            f"{output_dir}/quarantine",
        )
        duplicates_df = checked_df.filter(rules["repeated"]).select(
            "word", "first_entry_id", "entry_id"
        )
        write_csv(duplicates_df, f"{output_dir}/repeated_words")
        counts_df = checked_df.agg(
            *[count_if(array_contains("faults", name)).alias(name) for name in rules]
        )
        write_csv(
            counts_df.unpivot([], list(rules), "rule", "n_rows"),
            f"{output_dir}/fault_counts",
        )
        results_df = checked_df.select(
            "entry_id", "word", "faults", "first_entry_id", "copies"
        )
        return write_parquet(
            results_df.withColumn("accepted", is_accepted), f"{output_dir}/verdicts"
        )


def _rule_violations() -> dict[str, Column]:
    return {
        "word": ~null_to_empty("word").rlike(_VALID_WORD_PATTERN),
        "base_form": ~null_to_empty("base_form").rlike(_VALID_WORD_PATTERN),
        "gender": ~null_to_empty("gender").isin("", *GENDERS),
        "transcription": null_to_empty("phonological_transcription").rlike(
            r"[,|\P{ASCII}]"
        ),
        "frequency": ~zeroifnull(parse_number("frequency_index")).between(
            *FREQUENCY_RANGE
        ),
        "definitions": ~null_to_empty("definitions").rlike(f"[^|{WHITESPACE_PATTERN}]"),
        "repeated": col("entry_id") > col("first_entry_id"),
    }
