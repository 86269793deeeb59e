"""Reports that run each operator with its production settings on the full tables of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from tallyweir.llm import bpe
from tallyweir.llm.centroids import Clustering, cluster_by_centroids
from tallyweir.llm.embedding_dedup import near_duplicate_vectors
from tallyweir.llm.html_extraction import extract_main_text, fit_block_labeller
from tallyweir.llm.language_id import fit_language_model, identify_language
from tallyweir.llm.mixing import Margin, sample_mixture
from tallyweir.llm.quality import fit_quality_rules, apply_quality_rules
from tallyweir.llm.sampling import in_fold
from tallyweir.llm.sharding import assign_shards, build_shard_table, numbered_shards
from tallyweir.llm.simhash import near_duplicate_groups
from tallyweir.llm.tables import read_documents, read_labels, read_pages, tokenizer_path
from tallyweir.llm.token_counts import count_tokens, token_count
from tallyweir.llm.token_files import read_token_files, write_token_files
from tallyweir.llm.topics import fit_topics, term_vector
from tallyweir.llm.toxicity import fit_grammar, score_toxicity
from tallyweir.runtime import materialize, new_scratch_path, spread
from tallyweir.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
N_TOPICS = 8
TOKEN_SHARE = 0.6


def mixture_margins(topic: Column) -> list[Margin]:
    """Return target marginals: square-root weighting for sources and topics, and milder smoothing for languages."""
    return [
        Margin("source", exponent=0.5),
        Margin("lang", exponent=0.7),
        Margin(topic, exponent=0.5),
    ]


def build_mixture_profiles(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Materialize the per-document features used for mixing: ``n_tokens``, ``terms`` and a ``content`` hash."""
    projected_df = spread(docs.select("doc_id", "lang", "source", "text"))
    n_tokens = token_count("text", tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    feature_cols = {
        "n_tokens": n_tokens,
        "terms": term_vector("text"),
        "content": xxhash64("text"),
    }
    return materialize(projected_df.withColumns(feature_cols).drop("text"))


def shard_placements(
    spark: SparkSession, data_dir: str, n_shards: int = 256
) -> DataFrame:
    """Return each document with the slot its id hashes to and the shard assigned to that slot."""
    return assign_shards(
        read_documents(spark, data_dir), build_shard_table(numbered_shards(n_shards))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and connected component id (Hamming distance up to 4)."""
    return near_duplicate_groups(
        spread(read_documents(spark, data_dir)), shingle_words=4, max_distance=4
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics, whether it is kept, and the learned rule that rejects it, if any."""
    docs = read_documents(spark, data_dir)
    evaluated_df = apply_quality_rules(
        docs, fit_quality_rules(docs, read_labels(spark, data_dir))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def mixture_sample(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a document sample rebalanced by source, language and topic, with the sampling probabilities."""
    profiles = build_mixture_profiles(read_documents(spark, data_dir), tokenizer_dir)
    topics_df = profiles.withColumn(
        "topic", fit_topics(profiles, N_TOPICS).topic("terms", "lang")
    ).drop("terms")
    sample = sample_mixture(
        topics_df,
        mixture_margins(col("topic")),
        "n_tokens",
        TOKEN_SHARE,
        keys=["doc_id", "content"],
    )
    return sample.select("doc_id", "lang", "source", "topic", "n_tokens", "probability")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.decode(
        bpe.encode(spread(read_documents(spark, data_dir)), tokenizer_file),
        tokenizer_file,
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with a quarter of the documents held out."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 4, 2)
    predictions = identify_language(
        spread(docs), fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "lang_pred", "score"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files to shared scratch storage and read back each document's offset and CRC-32."""
    path = new_scratch_path(spark, "token-files")
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(read_documents(spark, data_dir), path, tokenizer_file, end_id=2)
    tokens_df = read_token_files(spark, path, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count (cosine >= 0.9), its group, and whether it is the representative."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def token_lengths(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    counts_df = count_tokens(
        spread(read_documents(spark, data_dir)),
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar trained with the labels of a fifth of the documents held out."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 5, 0)
    scored = score_toxicity(
        spread(docs), fit_grammar(docs, read_labels(spark, data_dir).filter(~held_out))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        "score",
        predicted,
        "pattern",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster (k=40, five iterations), squared distance to the centroid and cluster metrics."""
    result = cluster_by_centroids(
        read_table(spark, data_dir, "embeddings"), k=40, dimensions=64, rounds=5, seed=2
    )
    members = materialize(result.members.select("vec_id", "cluster", "distance"))
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
        "centroid_sha256"
    )
    clusters = (
        Clustering(result.centroids, members)
        .clusters()
        .select("cluster", "cluster_inertia", "inertia", digest)
    )
    return members.join(broadcast(clusters), "cluster").select(
        *members.columns, *clusters.columns[1:]
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its length, extracted by a model trained on the pages' own markup."""
    pages = read_pages(spark, data_dir)
    extracted = extract_main_text(spread(pages), fit_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
