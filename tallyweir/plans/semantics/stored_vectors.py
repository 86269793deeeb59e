"""Reports on a table of precomputed embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyweir.operators.clustering import cluster_vectors
from tallyweir.operators.neighbours import find_nearest_neighbours
from tallyweir.operators.projection import principal_coordinates
from tallyweir.operators.vectors import is_valid_vector
from tallyweir.sources.tables import read_table


def clusters(
    spark: SparkSession, data_dir: str, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return each vector's k-means cluster and distance to its centroid. Both are null for invalid vectors."""
    embeddings = read_table(spark, data_dir, "embeddings")
    masked_df = embeddings.withColumn(
        "embedding", when(is_valid_vector(embeddings, "embedding"), col("embedding"))
    )
    return cluster_vectors(masked_df, "embedding", k, seed).drop("embedding", "label")


def projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid vectors onto their first two principal components, keeping their labels."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return principal_coordinates(
        embeddings.filter(is_valid_vector(embeddings, "embedding")), "embedding"
    ).drop("embedding")


def neighbours(
    spark: SparkSession, data_dir: str, k: int = 15, min_recall: float = 0.9
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each valid vector, with a recall of at least ``min_recall``.

    The measured recall is logged.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    valid_df = embeddings.filter(is_valid_vector(embeddings, "embedding"))
    edges = find_nearest_neighbours(
        valid_df, k, "vec_id", "embedding", min_recall
    ).edges
    return edges.withColumnsRenamed({"node": "vec_id", "other": "neighbour_id"})


def exact_neighbours(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each valid vector."""
    return neighbours(spark, data_dir, k, min_recall=1)
