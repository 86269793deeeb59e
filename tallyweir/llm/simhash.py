"""Near-duplicate text detection with SimHash fingerprints, matched on single-bit wildcard variants of their segments.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs by at
most one bit. Each distinct segment value is indexed once per bit, with that bit as a wildcard, and an equi-join on
these variants finds the values that differ by one bit. Fingerprints with equal or adjacent segment values are then
compared in full.

Indexing values rather than documents avoids join skew: a variant matches at most two values, regardless of how many
duplicates the corpus contains. At the default distance, the index is bounded at 180 million rows.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from tallyweir.functions.columns import ColumnOrName, named
from tallyweir.llm.batches import (
    flatten_strings,
    flatten_lists,
    map_texts,
    chunk_ranges,
    concat_ranges,
)
from tallyweir.llm.components import (
    EDGE_SCHEMA,
    star_edges,
    with_component_ids,
    with_roots,
)
from tallyweir.operators.joins import join_skew_aware
from tallyweir.runtime import materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_CHUNK_BYTES = 1 << 20
_COMPARISON_BATCH_SIZE = 1 << 19
# A tile (pair of blocks) with at least this many comparisons justifies the overhead of its own NumPy calls.
_LARGE_TILE_THRESHOLD = 1 << 14
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Return a text's 64-bit SimHash: a bit is 1 if it is set in more than half of the shingles' XXH64 hashes.

    Words are delimited by ASCII whitespace, and A-Z are lowercased. A shingle is ``shingle_words`` consecutive words
    joined by spaces, weighted by its frequency. A shorter text is a single shingle. A text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return map_texts(
        text,
        functools.partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
        _CHUNK_BYTES,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Fingerprints within ``max_distance`` bits are linked, and ``component_id`` is the smallest key in the connected
    component. Null and blank texts have fingerprint 0 and therefore form one group. Rows with a null key are linked
    normally; a group with only null keys has a null ``component_id``. Other columns are ignored. Empty input gives
    empty output.
    """
    fingerprints = materialize(
        docs.select(col(key).alias("id"), simhash(text, shingle_words).alias("node"))
    )
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("id").alias("first_id")))
    components = with_component_ids(nodes, fingerprint_links(nodes, max_distance)).drop(
        "first_id"
    )
    return join_skew_aware(fingerprints, components, ["node"]).select(
        col("id").alias(key),
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one full row per :func:`near_duplicate_groups` group, keeping the smallest key.

    Null keys sort last, and a row hash breaks ties. Texts are shuffled once, by that hash, which avoids skew even for
    the largest group of duplicates.
    """
    row_hash = xxhash64(
        *[coalesce(named(name).cast("string"), lit("\0")) for name in docs.columns]
    )
    row_id = struct(
        col(key).isNull().alias("no_key"),
        col(key).alias("key"),
        row_hash.alias("content"),
    )
    fingerprints = docs.select(
        row_id.alias("identity"), simhash(text, shingle_words).alias("node")
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("identity").alias("identity"))
    )
    components = with_roots(nodes, fingerprint_links(nodes, max_distance))
    representatives = components.groupBy("root").agg(
        F.min("identity").alias("identity")
    )
    rows = docs.select(
        row_id.alias("identity"), struct("*").alias("row")
    ).dropDuplicates(["identity"])
    return rows.join(representatives, "identity", "left_semi").select("row.*")


def fingerprint_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = 2048
) -> DataFrame:
    """Return edges that give the same connected components as linking all pairs within ``max_distance`` bits.

    The ``node`` column holds the distinct fingerprints. Those that share a segment value are split into blocks of about
    ``block_size``, so a hot value is distributed across many tasks. Each task reduces its matches to star graphs
    instead of emitting all pairs in a group.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"The distance must be between 0 and {_FINGERPRINT_BITS - 1} bits."
        )
    n_segments = max_distance // 2 + 1
    segment_bits = np.array_split(
        np.left_shift(np.int64(1), np.arange(_FINGERPRINT_BITS)), n_segments
    )
    segments = [
        col("node").bitwiseAND(lit(int(np.bitwise_or.reduce(bits))).cast("long"))
        for bits in segment_bits
    ]
    segments_df = fingerprints.select(
        "node", posexplode(array(*segments)).alias("segment", "value")
    )

    value_counts = segments_df.groupBy("segment", "value").count()
    values = materialize(
        value_counts.withColumn("n_blocks", ceil(col("count") / block_size).cast("int"))
    )
    block = pmod(F.hash("node"), "n_blocks").alias("block")
    blocks = segments_df.join(values, ["segment", "value"]).withColumn(
        "cell", struct("segment", "value", block)
    )
    blocks = materialize(
        blocks.groupBy("cell").agg(collect_list("node").alias("nodes"))
    )

    tiles = _candidate_block_pairs(values, segment_bits).join(
        blocks.toDF("cell_a", "a"), "cell_a"
    )
    tiles = tiles.join(blocks.toDF("cell_b", "b"), "cell_b")
    return tiles.select("a", "b").mapInArrow(
        functools.partial(_verify_candidates, max_distance=max_distance), EDGE_SCHEMA
    )


def _candidate_block_pairs(
    values: DataFrame, segment_bits: list[np.ndarray]
) -> DataFrame:
    """Return the pairs of blocks whose segment values are equal or differ by one bit."""
    wildcards = array(
        *[lit(bits.tolist()).cast("array<bigint>") for bits in segment_bits]
    )[col("segment")]
    variants = values.select(
        "segment", "value", "n_blocks", explode(wildcards).alias("wildcard")
    )
    is_set = col("value").bitwiseAND(col("wildcard")) != 0
    variant = col("value").bitwiseOR(col("wildcard")).alias("variant")
    bit_unset_df = variants.filter(~is_set).select(
        "wildcard", variant, "segment", col("n_blocks").alias("n_a")
    )
    bit_set_df = variants.filter(is_set).select(
        "wildcard", variant, col("n_blocks").alias("n_b")
    )
    adjacent_pairs = bit_unset_df.join(bit_set_df, ["variant", "wildcard"]).select(
        "segment", col("variant").bitwiseXOR(col("wildcard")), "n_a", "variant", "n_b"
    )
    equal_pairs = values.filter("count > 1").select(
        "segment", "value", "n_blocks", "value", "n_blocks"
    )
    pairs = adjacent_pairs.union(equal_pairs).toDF(
        "segment", "value_a", "n_a", "value_b", "n_b"
    )
    for side in "ab":
        pairs = pairs.withColumn(
            "block", explode(sequence(lit(0), col(f"n_{side}") - 1))
        )
        pairs = pairs.withColumn(
            f"cell_{side}",
            struct("segment", col(f"value_{side}").alias("value"), "block"),
        )
    return pairs.filter("value_a != value_b OR cell_a.block <= cell_b.block").select(
        "cell_a", "cell_b"
    )


def _verify_candidates(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in tiles:
        n_a, n_b = (
            batch[side].value_lengths().to_numpy().astype(np.int64) for side in "ab"
        )
        is_large = n_a * n_b >= _LARGE_TILE_THRESHOLD
        for left, right in itertools.chain(
            _iter_small_tile_pairs(batch.filter(~is_large)),
            _iter_large_tile_pairs(batch.filter(is_large)),
        ):
            distances = np.bitwise_count((left ^ right).view(np.uint64))
            if distances.min() <= max_distance:
                endpoints = (
                    side[distances <= max_distance]
                    for side in np.broadcast_arrays(left, right)
                )
                yield pa.record_batch(
                    list(star_edges(*endpoints)), names=["node", "parent"]
                )


def _iter_small_tile_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs from many small tiles at a time, as two arrays of equal length."""
    (left, left_offsets), (right, right_offsets) = flatten_lists(
        tiles["a"]
    ), flatten_lists(tiles["b"])
    tile_indices = np.repeat(np.arange(tiles.num_rows), np.diff(left_offsets))
    right_starts = right_offsets[tile_indices]
    n_candidates = np.diff(right_offsets)[tile_indices]
    for start, stop in chunk_ranges(n_candidates, _COMPARISON_BATCH_SIZE):
        counts = n_candidates[start:stop]
        yield np.repeat(left[start:stop], counts), right[
            concat_ranges(right_starts[start:stop], counts)
        ]


def _iter_large_tile_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidates from large tiles as a column and a row vector, so broadcasting avoids materializing the pairs.

    In a large corpus, all tiles take this path.
    """
    for a, b in zip(tiles["a"], tiles["b"]):
        left, right = a.values.to_numpy(), b.values.to_numpy()
        chunk_size = max(1, _COMPARISON_BATCH_SIZE // len(right))
        yield from (
            (left[start : start + chunk_size, None], right)
            for start in range(0, len(left), chunk_size)
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, n_shingles = _hash_shingles(texts, shingle_words)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the number of shingles per text.

    Whitespace is normalized to one space after each word, so every shingle is a slice of the batch's byte buffer.
    """
    data, offsets = flatten_strings(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    extra_spaces = np.flatnonzero(is_space & np.append(True, is_space[:-1]))
    normalized = np.delete(np.where(is_space, np.uint8(32), data), extra_spaces)
    word_starts = np.append(0, np.flatnonzero(normalized == 32) + 1)
    word_offsets = np.searchsorted(
        word_starts, offsets - np.searchsorted(extra_spaces, offsets)
    )

    n_words = np.diff(word_offsets)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    first_words = concat_ranges(word_offsets[:-1], n_shingles)
    starts = word_starts[first_words]
    stops = word_starts[first_words + np.repeat(width, n_shingles)] - 1
    shingles = map(
        normalized.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED))
    return np.fromiter(hashes, "<u8", len(first_words)), n_shingles
