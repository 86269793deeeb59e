"""Detect texts in unknown languages from their rate of out-of-vocabulary byte n-grams.

A softmax classifier always predicts one of its training languages, and can be confident even when the text is in none
of them. Texts are therefore also checked against the byte 4-grams that occur in the words of those languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyweir.llm.terms import HASH_MULTIPLIER, LETTER_BYTE_TABLE

_HASH_BITS = 22
# Keep each language's most frequent n-grams up to this share of occurrences. The tail may be noise or mislabelled.
_COVERAGE = 0.99
# Places the unknown-language threshold this fraction of the way from the baseline unknown n-gram rate to 1.
_UNKNOWN_RATE_MARGIN = 0.4
_WINDOW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class KnownSpellings:
    """A bitmap of known n-gram hashes, and the unknown n-gram rate above which a text's language counts as unknown."""

    bits: np.ndarray
    limit: float = 1.0

    def is_foreign(self, windows: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Flag each text whose unknown n-gram rate exceeds the limit by more than the sampling noise for its length."""
        unknown, total = (
            np.bincount(text_ids, counts) for counts in self.count(windows)
        )
        return unknown > self.limit * total + np.sqrt(total)

    def count(self, windows: np.ndarray) -> np.ndarray:
        """Return two rows: the unknown and total n-gram counts per window."""
        counts = [np.zeros((2, 0))]
        for hashes, is_in_word in _pieces(windows):
            is_unknown = (
                self.bits.take(hashes >> 3) >> (hashes.astype(np.uint8) & 7) & 1 == 0
            )
            counts.append(
                np.count_nonzero([is_in_word & is_unknown, is_in_word], axis=2)
            )
        return np.hstack(counts)


def fit_known_spellings(
    windows: np.ndarray, text_ids: np.ndarray, classes: np.ndarray
) -> KnownSpellings:
    """Fit on all windows. The baseline is the median per-language unknown rate on a held-out half of the texts."""
    is_held_out = text_ids % 2 == 1
    counts = KnownSpellings(
        _build_known_bitmap(windows[~is_held_out], classes[~is_held_out])
    ).count(windows[is_held_out])
    unknown, total = (
        np.bincount(classes[is_held_out], row, minlength=1) for row in counts
    )
    baseline = np.median(unknown / np.maximum(total, 1))
    return KnownSpellings(
        _build_known_bitmap(windows, classes),
        baseline + _UNKNOWN_RATE_MARGIN * (1 - baseline),
    )


def _build_known_bitmap(windows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    is_known = np.zeros(1 << _HASH_BITS, bool)
    for language in np.unique(classes):
        counts = np.zeros(len(is_known), np.int64)
        for hashes, is_in_word in _pieces(windows[classes == language]):
            np.add.at(counts, hashes[is_in_word], 1)
        if len(sorted_counts := np.sort(counts[counts > 0])):
            is_known |= (
                counts
                >= sorted_counts[
                    np.searchsorted(
                        sorted_counts.cumsum(), (1 - _COVERAGE) * sorted_counts.sum()
                    )
                ]
            )
    return np.packbits(is_known, bitorder="little")


def _pieces(windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of byte 4-gram hashes, with a mask of those inside a single word, including its delimiters."""
    for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
        letters = LETTER_BYTE_TABLE.take(windows[start : start + _WINDOW_BATCH_SIZE])
        ngrams = np.ndarray(
            (len(letters), letters.shape[1] - 3),
            "<u4",
            letters,
            strides=letters.strides,
        )
        yield ngrams * HASH_MULTIPLIER >> 32 - _HASH_BITS, (letters[:, 1:-2] > 0) & (
            letters[:, 2:-1] > 0
        )
