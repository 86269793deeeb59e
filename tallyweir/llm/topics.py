"""Unsupervised topic assignment by clustering hashed term vectors."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit

from tallyweir.functions.columns import ColumnOrName, as_column
from tallyweir.llm.batches import map_texts, text_chunk_ranges, sanitize_text
from tallyweir.llm.centroids import cluster_by_centroids
from tallyweir.llm.language_id import MAX_LANGUAGES
from tallyweir.llm.terms import hash_words
from tallyweir.operators.vectors import as_vectors, normalize_rows
from tallyweir.runtime import materialize

DIMENSIONS = 64

# Shorter words are mostly stop words and carry little topic signal.
_MIN_TERM_BYTES = 5
_VECTOR_NORM = 1000
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class TopicModel:
    """Per-language mean term vectors, and topic centroids in the mean-centred space.

    Vocabulary varies far more by language than by topic. Without centring, the clusters would just be the languages.
    """

    means: Mapping[str | None, np.ndarray]
    centroids: np.ndarray

    def topic(self, terms: ColumnOrName, language: ColumnOrName) -> Column:
        """Return the id of the topic nearest to a :func:`term_vector`, or null for null. Ties go to the lowest id."""
        return self._column(
            lambda vectors, languages: self._nearest(vectors, languages),
            as_column(terms),
            language,
        )

    def topic_of_text(self, text: ColumnOrName, language: ColumnOrName) -> Column:
        """Compute a text's :func:`term_vector` and :meth:`topic` in one UDF, using one Python worker instead of two."""

        def predict_topics(texts: pa.Array, languages: pa.Array) -> pa.Array:
            vectors = [
                _compute_term_vectors(texts[start:stop])
                for start, stop in text_chunk_ranges(texts, _BATCH_BYTES)
            ]
            return self._nearest(pa.concat_arrays(vectors), languages)

        return self._column(predict_topics, sanitize_text(text), language)

    def _column(
        self, predict_fn: Callable, input_col: Column, language: ColumnOrName
    ) -> Column:
        if not len(self.centroids):
            return lit(None).cast("int")
        return arrow_udf(predict_fn, "int").asNondeterministic()(
            input_col, as_column(language).cast("string")
        )

    def _nearest(self, vectors: pa.Array, languages: pa.Array) -> pa.Array:
        scores = (self.centroids**2).sum(axis=1) - 2 * _centre_by_language(
            vectors, languages, self.means
        ) @ self.centroids.T
        return pa.array(
            scores.argmin(axis=1),
            pa.int32(),
            mask=vectors.is_null().to_numpy(zero_copy_only=False),
        )


def term_vector(text: ColumnOrName) -> Column:
    """Build a fixed-length integer vector by signed feature hashing of all words of five or more bytes.

    Returns null if the text has no such words.
    """
    return map_texts(text, _compute_term_vectors, "array<smallint>", _BATCH_BYTES)


def fit_topics(
    profiles: DataFrame,
    n_topics: int,
    rounds: int = 5,
    key: str = "doc_id",
    terms: str = "terms",
    language: str = "lang",
) -> TopicModel:
    """Cluster the term vectors of all rows with k-means. ``profiles`` is scanned twice, so it should be materialized.

    Null vectors are ignored, a null language forms its own group, and duplicate rows all count. If there are no
    vectors, the model has no topics and predicts null.
    """
    df = profiles.select(
        key, col(terms).alias("terms"), col(language).cast("string").alias("language")
    )
    df = df.filter("terms IS NOT NULL")
    sums = array(*[F.sum(col("terms")[dimension]) for dimension in range(DIMENSIONS)])
    language_totals = (
        df.groupBy("language").agg(sums, F.count("*")).take(MAX_LANGUAGES + 1)
    )
    if len(language_totals) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    means = {lang: np.array(total) // count for lang, total, count in language_totals}

    def centre_vectors(vectors: pa.Array, languages: pa.Array) -> pa.Array:
        return as_vectors(_centre_by_language(vectors, languages, means))

    centred_df = df.select(
        key,
        arrow_udf(centre_vectors, "array<bigint>")("terms", "language").alias("terms"),
    )
    clustering = cluster_by_centroids(
        materialize(centred_df),
        n_topics,
        DIMENSIONS,
        rounds,
        scale=1,
        key=key,
        vector="terms",
    )
    return TopicModel(means, clustering.centroids)


def _compute_term_vectors(texts: pa.Array) -> pa.Array:
    words = hash_words(texts)
    signs = np.where(words.hashes // DIMENSIONS % 2, 1.0, -1.0) * (
        words.lengths >= _MIN_TERM_BYTES
    )
    sums = words.tally(len(texts), DIMENSIONS, signs)
    scaled = as_vectors(np.rint(_VECTOR_NORM * normalize_rows(sums)).astype(np.int16))
    return scaled.take(pa.array(np.arange(len(texts)), mask=~sums.any(axis=1)))


def _centre_by_language(
    vectors: pa.Array, languages: pa.Array, means: Mapping[str | None, np.ndarray]
) -> np.ndarray:
    encoded = languages.dictionary_encode(null_encoding="encode")
    zero_vector = np.zeros(DIMENSIONS, np.int64)
    language_means = np.array(
        [means.get(lang, zero_vector) for lang in encoded.dictionary.to_pylist()]
    )
    matrix = (
        vectors.fill_null(zero_vector.tolist())
        .flatten()
        .to_numpy()
        .reshape(-1, DIMENSIONS)
    )
    return matrix - language_means[encoded.indices.to_numpy()]
