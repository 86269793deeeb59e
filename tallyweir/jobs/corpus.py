"""Jobs that ingest the corpus from CSV exports and publish the processed text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract_all,
)

from tallyweir.functions.strings import is_non_empty
from tallyweir.operators import sentences, text
from tallyweir.operators.reshaping import union_sources
from tallyweir.runtime import materialize, new_scratch_path, spread
from tallyweir.sources.csv_files import (
    LATIN_1,
    CsvFormat,
    read_csv,
    read_csv_in_splits,
    write_csv,
)
from tallyweir.sources.tables import (
    SCHEMAS,
    parquet_copy,
    read_stop_words,
    read_table,
    table_path,
    write_parquet,
)

EXPORTED_CSV = CsvFormat(separator=";", encoding=LATIN_1, keep_empty=False)
# Maps each free-text table to its ID and text columns.
_CORPORA = {"game_texts": ("row_id", "text_content"), "documents": ("doc_id", "text")}
# Matches a space-delimited token from its first letter to its last.
_TERM_PATTERN = r"\p{L}(?:[^ ]*\p{L})?"


def ingest_corpus(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the multiline, semicolon-delimited Latin-1 CSV files and flag whether each form ID is hexadecimal.

    All content columns are read as strings to preserve leading zeros and values such as ``NA``.
    """
    rows = read_csv(
        spark, csv_path, SCHEMAS["game_texts"], EXPORTED_CSV, position="row_id"
    )
    return rows.withColumn(
        "form_id_valid", coalesce(col("form_id").rlike(r"\A\p{XDigit}+\z"), lit(False))
    )


def store_corpus(spark: SparkSession, csv_path: str, data_dir: str) -> DataFrame:
    """Ingest the CSV exports and write them to the ``game_texts`` table in ``data_dir``."""
    return write_parquet(
        ingest_corpus(spark, csv_path), table_path(data_dir, "game_texts")
    )


def index_records(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Read one large CSV export in parallel and write its rows with their starting byte offsets and line numbers.

    Returns the index with the text column. It lets an editor jump to a record, or a tool read only its byte range.
    """
    rows = read_csv_in_splits(spark, csv_path, SCHEMAS["game_texts"], EXPORTED_CSV)
    flattened = rows.select("*", "location.*").drop("location")
    written = write_parquet(
        flattened, f"{output_dir or new_scratch_path(spark, 'record-index')}/records"
    )
    return written.select(
        "row_id", "record_no", "byte_offset", "n_bytes", "first_line", "text_content"
    )


def process_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each text, add length metrics, remove English stop words, and write the original and new columns as CSV.

    Returns ``row_id`` and the new columns, read back from the written files.
    """
    texts = read_table(spark, data_dir, "game_texts")
    with_lengths = text.with_text_lengths(
        text.clean_text(spread(texts, "row_id"), "text_content"), "cleaned_text"
    )
    stop_words = read_stop_words(spark, data_dir, "en")
    processed = text.remove_stop_words(
        with_lengths, "row_id", "cleaned_text", stop_words, "clean_no_stops"
    )
    written = write_csv(
        processed, f"{output_dir or new_scratch_path(spark, 'corpus')}/csv"
    )
    return written.select(
        "row_id", *[name for name in written.columns if name not in texts.columns]
    )


def split_corpora(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the cleaned game texts and documents into sentences, without breaking at abbreviations.

    Abbreviations are learned from each corpus's own counts and written with their scores to ``abbreviations``.
    Writes and returns ``sentences``.
    """
    output_dir = output_dir or new_scratch_path(spark, "sentences")
    tables = {
        name: spread(
            read_table(spark, data_dir, name).select(*columns).toDF("text_id", "text"),
            "text_id",
        )
        for name, columns in _CORPORA.items()
    }
    cleaned = text.clean_text(union_sources(tables, "corpus"), "text").select(
        "corpus", "text_id", "cleaned_text"
    )
    with parquet_copy(cleaned) as texts:
        abbreviations = write_parquet(
            sentences.learn_abbreviations(texts, "cleaned_text"),
            f"{output_dir}/abbreviations",
        )
        sentence_rows = sentences.split_sentences(
            texts, "text_id", "cleaned_text", abbreviations
        )
        return write_parquet(sentence_rows, f"{output_dir}/sentences")


def speaker_lexicons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Find each speaker's most distinctive terms by TF-IDF, and link speakers to the quests they speak in.

    Writes ``speaker_quests``, an edge list with the line count of each pair. Writes and returns ``speakers``, with
    counts of lines, quests, terms and distinct terms, and the top ``k`` terms. English stop words are excluded.
    """
    output_dir = output_dir or new_scratch_path(spark, "speakers")
    lines = read_table(spark, data_dir, "game_texts").filter(is_non_empty("speaker"))
    speaker_quests = materialize(
        lines.groupBy("speaker", "quest").agg(count("*").alias("n_lines"))
    )
    write_parquet(
        speaker_quests.filter(is_non_empty("quest")), f"{output_dir}/speaker_quests"
    )
    speakers = speaker_quests.groupBy("speaker").agg(
        F.sum("n_lines").alias("n_lines"),
        count_if(is_non_empty("quest")).alias("n_quests"),
    )

    term = explode(regexp_extract_all("cleaned_text", lit(_TERM_PATTERN), 0)).alias(
        "term"
    )
    speaker_terms = text.clean_text(spread(lines, "row_id"), "text_content").select(
        "speaker", term
    )
    term_counts = speaker_terms.groupBy("speaker", "term").agg(
        count("*").alias("occurrences")
    )
    term_counts = materialize(
        term_counts.join(
            read_stop_words(spark, data_dir, "en").toDF("term"), "term", "left_anti"
        )
    )
    term_stats = term_counts.groupBy("speaker").agg(
        F.sum("occurrences").alias("n_terms"), count("*").alias("vocabulary")
    )
    top_terms = text.top_tfidf_terms(term_counts, "speaker", speakers.count(), k)
    report = (
        speakers.join(term_stats, "speaker", "left")
        .join(top_terms, "speaker", "left")
        .fillna(0, ["n_terms", "vocabulary"])
    )
    return write_parquet(
        report.withColumn("top_terms", coalesce("top_terms", array())),
        f"{output_dir}/speakers",
    )
