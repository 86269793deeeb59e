"""Extract the main text of web pages with a recurrent network that labels each block using whole-page context."""

import itertools
import random
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyweir.functions.columns import ColumnOrName
from tallyweir.llm.batches import map_texts, sizes_to_offsets, sanitize_text
from tallyweir.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    MAIN,
    Block,
    Path,
    extract_leaf_blocks,
)
from tallyweir.llm.page_examples import Example, synthesize_layout, labelled_by_markup
from tallyweir.llm.recurrent import SequenceLabeller
from tallyweir.llm.sampling import distinct_sample
from tallyweir.llm.terms import hash_words

_REGIONS = (MAIN, ARTICLE, FURNITURE)
_PATH_BUCKETS, _WORD_BUCKETS, _SHAPES = 128, 32, 3
N_FEATURES = len(_REGIONS) + _PATH_BUCKETS + _WORD_BUCKETS + _SHAPES
# Weight of a region flag relative to a tag or class name. Names can collide in hash buckets, while flags cannot.
_REGION_WEIGHT = 4
_PAGES_PER_STEP = 32
# During training, long pages are randomly cropped to this many blocks each time they are sampled.
_SEQUENCE_LENGTH = 48
_CHUNK_BYTES = 1 << 20
# Placeholder for a crawl with no usable text, so that the network can still learn from markup and layout.
_FILLER_TEXT = (
    "Some words make a sentence, and some sentences make a paragraph of the page."
)


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = 400,
    n_layouts: int = 1500,
    n_units: int = 12,
    n_steps: int = 300,
    seed: int = 0,
    html: ColumnOrName = "html",
) -> SequenceLabeller:
    """Train a block labeller on a hash-based sample of up to ``max_pages`` distinct pages, labelled by their markup.

    Their text is also used to generate ``n_layouts`` synthetic pages; see :mod:`tallyweir.llm.page_examples`.
    Duplicate, null and empty pages are excluded from the sample. With no pages, only synthetic layouts are used.
    """
    non_empty_df = pages.select(sanitize_text(html).alias("text")).filter(
        col("text") != ""
    )
    parsed = [
        extract_leaf_blocks(page)
        for page in sorted(
            distinct_sample(non_empty_df, max_pages).toArrow()["text"].to_pylist()
        )
    ]
    markup_examples = list(filter(None, map(labelled_by_markup, parsed)))
    texts = [
        block.text for blocks in parsed for block in blocks if block.link_share < 0.5
    ] + [_FILLER_TEXT]

    rng = random.Random(seed)
    lengths = rng.choices([0, 1, 2, 3, 5, 8, 13, 21], k=n_layouts)
    layouts = [
        synthesize_layout(rng.choices(texts, k=length), texts, rng)
        for length in lengths
    ]
    labeller = SequenceLabeller.untrained(N_FEATURES, n_units, seed)
    labeller.train(
        _training_batches(markup_examples + list(filter(None, layouts)), rng), n_steps
    )
    return labeller


def extract_main_text(
    pages: DataFrame,
    labeller: SequenceLabeller,
    html: ColumnOrName = "html",
    result: str = "text",
) -> DataFrame:
    """Add each page's main text: the blocks with a probability of at least 0.5, joined by newlines in page order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. No shuffle is needed.
    Pages are never split, so task memory scales with the longest page. Null or empty pages, and pages without main
    text, produce an empty string. Duplicate rows get identical text. An existing ``result`` column is replaced, and
    empty input returns an empty DataFrame.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        parsed = [extract_leaf_blocks(page) for page in batch.to_pylist()]
        features = block_features(list(itertools.chain.from_iterable(parsed)))
        is_main = iter(
            (
                labeller.probabilities(
                    features, sizes_to_offsets(list(map(len, parsed)))
                )
                >= 0.5
            ).tolist()
        )
        return pa.array(
            [
                "\n".join(block.text for block in blocks if next(is_main))
                for blocks in parsed
            ],
            pa.string(),
        )

    return pages.withColumn(
        result, map_texts(html, extract_batch, "string", _CHUNK_BYTES)
    )


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return one feature row per block: tag path, hashed words, length, link density and terminal punctuation."""
    if not blocks:
        return np.zeros((0, N_FEATURES), np.float32)
    texts, paths, link_densities = zip(*blocks)
    path_ids = {path: i for i, path in enumerate(dict.fromkeys(paths))}
    path_features = np.array(list(map(_path_vector, path_ids)))[
        [path_ids[path] for path in paths]
    ]
    word_counts = hash_words(pa.array(texts)).tally(len(texts), _WORD_BUCKETS)
    n_words = np.maximum(word_counts.sum(axis=1, keepdims=True), 1)
    shape_features = np.array([link_densities, [text[-1] in ".!?" for text in texts]]).T
    return np.hstack(
        [path_features, word_counts / n_words, np.log(n_words) / 2, 2 * shape_features],
        dtype=np.float32,
    )


def _path_vector(path: Path) -> np.ndarray:
    """Encode a path as region flags and hashed names, giving more distant ancestors less weight."""
    vector = np.zeros(len(_REGIONS) + _PATH_BUCKETS, np.float32)
    vector[: len(_REGIONS)] = [
        _REGION_WEIGHT * (region in path.marks) for region in _REGIONS
    ]
    for depth, names in reversed(list(enumerate(path.names))):
        vector[
            [
                len(_REGIONS) + zlib.crc32(name.encode()) % _PATH_BUCKETS
                for name in names
            ]
        ] = 1 / (1 + depth / 2)
    return vector


def _training_batches(
    examples: Sequence[Example], rng: random.Random
) -> Iterator[tuple[np.ndarray, ...]]:
    blocks, labels = zip(*itertools.chain.from_iterable(examples))
    features = block_features(blocks)
    labels = np.array(labels)
    offsets = sizes_to_offsets(list(map(len, examples)))
    while True:
        sequences = []
        for page_idx in rng.choices(range(len(examples)), k=_PAGES_PER_STEP):
            start, stop = offsets[page_idx : page_idx + 2]
            crop_start = max(
                start,
                min(
                    rng.randrange(start - _SEQUENCE_LENGTH, stop),
                    stop - _SEQUENCE_LENGTH,
                ),
            )
            sequences.append(
                np.arange(crop_start, min(crop_start + _SEQUENCE_LENGTH, stop))
            )
        rows = np.concatenate(sequences)
        yield features[rows], sizes_to_offsets(list(map(len, sequences))), labels[rows]
