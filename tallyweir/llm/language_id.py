"""Identify the language of texts with a byte-level convolutional network trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallyweir.functions.columns import ColumnOrName
from tallyweir.llm.batches import (
    to_binary_array,
    map_texts,
    sanitize_text,
    with_struct_fields,
)
from tallyweir.llm.byte_network import (
    WINDOW_BYTES,
    ByteNetwork,
    byte_windows,
    train_network,
)
from tallyweir.llm.known_spellings import KnownSpellings, fit_known_spellings
from tallyweir.llm.sampling import distinct_sample

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_CHUNK_BYTES = 1 << 20
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with its language labels and known n-grams. All fields are empty if there was no training data."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None
    spellings: KnownSpellings | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the language with the highest mean probability over each text's windows, and that mean as a score."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.network and has_letters.any():
            windows, text_ids, letter_counts = byte_windows(texts.filter(has_letters))
            weighted_probs = (
                self.network.probabilities(windows) * letter_counts[:, None]
            )
            totals = np.add.reduceat(
                weighted_probs, np.flatnonzero(np.diff(text_ids, prepend=-1))
            )
            labels[has_letters] = np.array(self.languages, object)[
                totals.argmax(axis=1)
            ]
            scores[has_letters] = (totals.max(axis=1) / totals.sum(axis=1)).round(9)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )

    def predict_known(self, texts: pa.Array) -> pa.StructArray:
        """Like :meth:`predict`, but also label texts with too many unknown n-grams as undetermined."""
        is_unknown = np.zeros(len(texts), bool)
        if self.spellings:
            flags = self.spellings.is_foreign(*byte_windows(texts)[:2])
            is_unknown[: len(flags)] = flags
        return self.predict(pc.if_else(is_unknown, "", texts))


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 8000,
    widths: tuple[int, ...] = (2, 3, 4),
    filters_per_language: int = 4,
    steps_per_language: int = 150,
    seed: int = 0,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train on windows from the full length of up to ``max_examples`` texts, stratified evenly by language.

    Texts are deduplicated and sampled by hash. Rows with a null label or no letters are excluded from the sample. For
    each kernel width, the network has ``filters_per_language`` filters per language, with the total clamped to between
    16 and 128.
    """
    labelled_df = docs.select(
        col(label).cast("string").alias("label"), sanitize_text(text).alias("text")
    )
    valid_df = labelled_df.filter(
        col("label").isNotNull() & col("text").rlike(r"\p{L}")
    )
    if not (examples := _collect_training_examples(valid_df, max_examples)):
        return LanguageModel()
    labels, window_buffers = zip(*examples)
    windows = np.frombuffer(b"".join(window_buffers), np.uint8).reshape(
        -1, WINDOW_BYTES
    )
    text_ids = np.repeat(
        np.arange(len(labels)),
        [len(buffer) // WINDOW_BYTES for buffer in window_buffers],
    )
    languages, classes = np.unique(np.array(labels, object), return_inverse=True)
    n_filters = min(max(16, filters_per_language * len(languages)), 128)
    network = train_network(
        windows,
        classes[text_ids],
        widths,
        n_filters,
        steps_per_language * len(languages),
        seed,
    )
    return LanguageModel(
        tuple(languages),
        network,
        fit_known_spellings(windows, text_ids, classes[text_ids]),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: ColumnOrName = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on the full text. No shuffle is needed.

    Each 64-byte window is weighted by its letter count, so the score of a mixed-language text approximates the share
    of its main language. Ties are broken alphabetically. Null texts and texts without letters get ``und`` with a score
    of 0, as do all texts if the model has no languages. Existing columns with these names are replaced, and empty
    input returns an empty DataFrame.
    """
    return with_struct_fields(
        docs, map_texts(text, model.predict, _PREDICTION_SCHEMA, _CHUNK_BYTES)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.4,
    text: ColumnOrName = "text",
) -> DataFrame:
    """Return the rows classified as one of ``languages`` with a score of at least ``min_score``, unchanged.

    ``languages`` defaults to all of the model's languages. Texts in a language unseen in training are dropped
    regardless of score, unless they are too short to detect. Null texts and texts without letters are also dropped.
    The full text is scored, ties are broken as in :func:`identify_language`, and duplicate rows are kept or dropped
    together. Empty input returns an empty DataFrame.
    """
    prediction = map_texts(text, model.predict_known, _PREDICTION_SCHEMA, _CHUNK_BYTES)
    scored_df = docs.select(struct("*").alias("row"), prediction.alias("found"))
    is_target_language = col("found.lang_pred").isin(
        list(model.languages) if languages is None else languages
    )
    return scored_df.filter(
        is_target_language & (col("found.score") >= min_score)
    ).select("row.*")


def _collect_training_examples(
    valid_df: DataFrame, max_examples: int
) -> list[tuple[str, bytes]]:
    """Collect each sampled text's label and concatenated windows. Windowing is memory-heavy, so executors do it."""
    n_languages = valid_df.select("label").distinct().count()
    if n_languages > min(MAX_LANGUAGES, max_examples):
        raise ValueError(
            f"There are more than {min(MAX_LANGUAGES, max_examples)} languages to learn."
        )

    def pack_windows(texts: pa.Array) -> pa.Array:
        windows, text_ids, _ = byte_windows(texts)
        return to_binary_array(
            windows.ravel(),
            WINDOW_BYTES * np.searchsorted(text_ids, np.arange(len(texts) + 1)),
        )

    sample_df = distinct_sample(
        valid_df, max_examples // max(1, n_languages), ["label"]
    )
    return sorted(
        sample_df.select(
            "label", map_texts("text", pack_windows, "binary", _CHUNK_BYTES)
        ).collect()
    )
