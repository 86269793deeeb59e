"""Corpus preprocessing pipeline: language and toxicity filtering, near-deduplication, data mixing and tokenization.

Each stage takes the Spark session, the previous stage's output, and the data directory whose tables are used to train
the models. All stages but the last return a subset of their input rows unchanged, including any extra columns. Empty
input produces empty output. No stage truncates long texts, and duplicate rows are treated identically, except that
deduplication keeps only one of them.

When run as a script, it takes a data directory and an output directory, and resumes after the last completed stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct, xxhash64

from tallyweir.llm import bpe
from tallyweir.llm.language_id import fit_language_model, filter_by_language
from tallyweir.llm.mixing import calibrate, sample_cells
from tallyweir.llm.reports import (
    N_TOPICS,
    TOKEN_SHARE,
    WORD_TOKENIZER,
    mixture_margins,
    build_mixture_profiles,
)
from tallyweir.llm.simhash import drop_near_duplicates
from tallyweir.llm.stages import run_stages
from tallyweir.llm.tables import read_documents, read_labels, tokenizer_path
from tallyweir.llm.topics import fit_topics
from tallyweir.llm.toxicity import drop_toxic, fit_grammar
from tallyweir.runtime import build_session, new_scratch_path, spread


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no corpus language, regardless of their own label.

    A text tied between known languages is kept if each scores at least 0.4.
    If the corpus has no labelled documents to train on, only texts without letters are dropped.
    """
    model = fit_language_model(read_documents(spark, sf_dir))
    return (
        filter_by_language(spread(docs), model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts containing a clause with a toxicity score of at least 0.5. Null and empty texts are kept."""
    return drop_toxic(
        spread(docs),
        fit_grammar(read_documents(spark, sf_dir), read_labels(spark, sf_dir)),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of exact and near duplicates. Blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the tokens, flattening the source, language and topic distributions. Null is its own category.

    Null and blank texts have no tokens. They are sampled like the rest of their (source, language, topic) stratum, and
    are dropped if that stratum has no tokens.
    """
    profiles = build_mixture_profiles(docs)
    topic_model = fit_topics(profiles, N_TOPICS)
    cells = calibrate(
        profiles,
        mixture_margins(topic_model.topic("terms", "lang")),
        "n_tokens",
        TOKEN_SHARE,
    )
    # Recomputing each text's topic is cheaper than shuffling the texts to join them with their profiles.
    margins = mixture_margins(topic_model.topic_of_text("text", "lang"))
    packed_df = docs.select(
        "doc_id", "text", "source", "lang", struct("*").alias("row")
    )
    return sample_cells(
        packed_df, margins, cells, keys=["doc_id", xxhash64("text")]
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and decoded text. A null text has no tokens."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    decoded_df = bpe.decode(bpe.encode(spread(docs), tokenizer_file), tokenizer_file)
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return decoded_df.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "decoded"
    )


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    return run_stages(
        spark, STAGES, sf_dir, new_scratch_path(spark, "corpus-pipeline")
    )[-1].rows


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages not yet completed in the output directory, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="a new folder, or that of a run to take up again"
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    options = parser.parse_args(argv)
    settings = {
        "topics": N_TOPICS,
        "token_share": TOKEN_SHARE,
        "tokenizer": tokenizer_path(WORD_TOKENIZER),
    }
    for result in run_stages(
        build_session(options.master),
        STAGES,
        options.data_dir,
        options.output_dir,
        settings,
    ):
        print(f"{result.name:16}{result.n_rows:>16,}  {result.path}")


if __name__ == "__main__":
    main()
