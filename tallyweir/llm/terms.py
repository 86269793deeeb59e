"""Vectorized word tokenization and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweir.llm.batches import flatten_strings

# Lowercases ASCII letters, keeps non-ASCII bytes (which may be part of a letter) and maps all other bytes to 0.
LETTER_BYTE_TABLE = np.uint8(
    [
        byte if byte >= 0x80 else chr(byte).isalpha() * (byte | 0x20)
        for byte in range(256)
    ]
)
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class HashedWords(NamedTuple):
    """Parallel arrays of each word's text index, 16-bit hash and length in bytes."""

    owners: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray

    def tally(
        self, n_texts: int, n_buckets: int, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the word count, or the sum of ``weights`` if given, per text and hash bucket."""
        flat_indices = self.owners * n_buckets + self.hashes % n_buckets
        return np.bincount(flat_indices, weights, n_texts * n_buckets).reshape(
            n_texts, n_buckets
        )


def hash_words(texts: pa.Array) -> HashedWords:
    """Hash each run of letters, ignoring ASCII case. A word's hash is the sum of its byte bigram hashes."""
    data, offsets = flatten_strings(
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    )
    letters = LETTER_BYTE_TABLE[data]
    starts, stops = np.flatnonzero(np.diff(letters > 0)).reshape(-1, 2).T
    bigram_hashes = (
        letters[1:].astype(np.uint32) << 8 | letters[:-1]
    ) * HASH_MULTIPLIER
    word_hashes = np.add.reduceat(
        (bigram_hashes ^ bigram_hashes >> 15) * HASH_MULTIPLIER, starts, dtype=np.uint32
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return HashedWords(text_indices, word_hashes >> 16, stops - starts)
