"""Batched Viterbi decoding: the highest-scoring state path for many sequences at once (Viterbi 1967)."""

import numpy as np

_MAX_SCORES_PER_BATCH = 1 << 22


def viterbi_decode(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each item's state on the best path through its sequence, breaking ties by lowest state index.

    ``emissions`` holds the scores of the concatenated sequences, with one row per item and one column per state.
    ``transitions[i, j]`` is the score for moving from state i to state j. It has an extra last row for the start of a
    sequence and an extra last column for the end.
    """
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(emissions))
    longest_first = np.argsort(-lengths, kind="stable")
    states = np.empty(len(emissions), np.int32)
    batch_size = max(1, _MAX_SCORES_PER_BATCH // transitions.size)
    for batch_indices in np.split(
        longest_first, range(batch_size, len(starts), batch_size)
    ):
        _decode_batch(
            emissions,
            starts[batch_indices],
            lengths[batch_indices],
            transitions,
            states,
        )
    return states


def _decode_batch(
    emissions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    states: np.ndarray,
) -> None:
    """Decode into ``states`` in place. Sequences must be sorted longest first, so the active ones form a prefix."""
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0))
    ).tolist()
    path_scores = transitions[-1, :-1] + emissions[starts]
    backpointers = [None]
    for step, n_active in enumerate(active_counts[1:], 1):
        candidate_scores = path_scores[:n_active, :, None] + transitions[:-1, :-1]
        backpointers.append(candidate_scores.argmax(axis=1))
        path_scores[:n_active] = (
            candidate_scores.max(axis=1) + emissions[starts[:n_active] + step]
        )
    current_states = (path_scores + transitions[:-1, -1]).argmax(axis=1)
    for step, n_active in reversed(list(enumerate(active_counts))):
        states[starts[:n_active] + step] = current_states[:n_active]
        if step:
            current_states[:n_active] = backpointers[step][
                np.arange(n_active), current_states[:n_active]
            ]
