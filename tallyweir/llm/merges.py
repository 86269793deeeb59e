"""Apply BPE merges to batches of words, using an inverted index from symbol pairs to their positions."""

import heapq

import numpy as np
import pyarrow as pa

from tallyweir.llm.batches import to_list_array, flatten_strings, sizes_to_offsets
from tallyweir.llm.pretokens import BYTE_ALPHABET

_GAP = -1
_PAIR_BATCH_SIZE = 1 << 18


class MergeTable:
    """The ranked merges of a BPE model, stored as arrays of token ids."""

    def __init__(self, model: dict):
        if any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ):
            raise ValueError(
                "Models with dropout, subword prefixes or ignore_merges are not supported."
            )
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        if not all(char in vocab and char + suffix in vocab for char in BYTE_ALPHABET):
            raise ValueError("The vocabulary must have a token for every byte.")
        self._byte_ids = np.array([vocab[char] for char in BYTE_ALPHABET], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in BYTE_ALPHABET], np.int32
        )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._rules = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        ranks = np.arange(len(self._rules))
        rank_by_token = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(rank_by_token, self._rules[:, 2], ranks)
        if (rank_by_token[self._rules[:, :2]] >= ranks[:, None]).any():
            raise ValueError(
                "Every merge must rank after the merges that make its two parts."
            )

        keys = _pair_keys(self._rules[:, 0], self._rules[:, 1])
        self._rank_of_key = np.argsort(keys).astype(np.min_scalar_type(len(keys)))
        self._sorted_keys = np.append(keys[self._rank_of_key], np.iinfo(np.int64).max)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. Words must be non-empty byte strings.

        All words are stored in one doubly linked list, separated by sentinels. Each step applies the lowest-ranked
        merge at all of its positions and adds the resulting pairs to the index. New pairs always have a higher rank, so
        the result is the same as encoding each word separately. Stale index entries are discarded when popped.
        """
        symbols, separators = self._lay_out(words)
        prev_pos, next_pos = (
            np.arange(len(symbols), dtype=np.int32) + step for step in (-1, 1)
        )
        index = _PairIndex()
        for start in range(1, len(symbols), _PAIR_BATCH_SIZE):
            index.add(
                *self._ranked(
                    symbols, next_pos, prev_pos[start : start + _PAIR_BATCH_SIZE]
                )
            )
        while index:
            rank, positions = index.pop_lowest()
            left, right, merged = self._rules[rank].tolist()
            positions = positions[
                (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
            ]
            if left == right:
                positions = _drop_overlapping_pairs(np.unique(positions), next_pos)
            if len(positions):
                right_pos = next_pos[positions]
                successors = next_pos[right_pos]
                symbols[positions], symbols[right_pos] = merged, _GAP
                next_pos[positions], prev_pos[successors] = successors, positions
                index.add(
                    *self._ranked(
                        symbols,
                        next_pos,
                        np.concatenate([prev_pos[positions], positions]),
                    )
                )
        is_token = symbols != _GAP
        return to_list_array(symbols[is_token], sizes_to_offsets(is_token)[separators])

    def _lay_out(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_strings(words)
        symbols = self._byte_ids[data]
        last_pos = offsets[1:] - 1
        symbols[last_pos] = self._last_byte_ids[data[last_pos]]
        return np.insert(symbols, offsets, _GAP), offsets + np.arange(len(offsets))

    def _ranked(
        self, symbols: np.ndarray, next_pos: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the pairs starting at ``positions``, and return the ranks and positions of the mergeable ones."""
        keys = _pair_keys(symbols[positions], symbols[next_pos[positions]])
        key_indices = self._sorted_keys.searchsorted(keys)
        has_merge = self._sorted_keys[key_indices] == keys
        return self._rank_of_key[key_indices[has_merge]], positions[has_merge]


class _PairIndex:
    """A priority queue of pending merge ranks, each mapped to the positions of its pair."""

    def __init__(self):
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._active)

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(positions):
            return
        order = ranks.argsort(kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._active)
        return rank, np.concatenate(self._positions.pop(rank))


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of identical symbols, starting from the left."""
    indices = np.arange(len(positions))
    continues_run = next_pos[np.roll(positions, 1)] == positions
    return positions[
        (indices - np.maximum.accumulate(np.where(continues_run, 0, indices))) % 2 == 0
    ]
