"""A small byte-level convolutional network in NumPy: filters of several widths, max pooling and a softmax.

A convolution over one-hot bytes is a sum of table lookups, one per filter offset, so no matrix multiplication is
needed before pooling. A batch is a matrix with one window of bytes per row.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweir.llm.batches import flatten_strings

WINDOW_BYTES = 64

_PADDING = ord(" ")
_WINDOW_BATCH_SIZE = 96
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.01


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into fixed-size byte windows, lowercasing ASCII letters and padding with spaces.

    Returns the windows that contain letters, the index of each window's source text, and each window's count of letter
    bytes. All non-ASCII bytes count as letters.
    """
    texts = pc.ascii_lower(texts.cast(pa.string()))
    lengths = pc.binary_length(texts).to_numpy() + 1
    padding = pc.binary_repeat(" ", -lengths % WINDOW_BYTES)
    data, offsets = flatten_strings(
        pc.binary_join_element_wise(" ", texts, padding, "")
    )
    windows = data.reshape(-1, WINDOW_BYTES)
    letter_counts = (
        (windows >= 0x80) | (windows >= ord("a")) & (windows <= ord("z"))
    ).sum(axis=1, dtype=np.uint8)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets) // WINDOW_BYTES)
    return (
        windows[letter_counts > 0],
        text_indices[letter_counts > 0],
        letter_counts[letter_counts > 0],
    )


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. ``filters`` has an (offset, byte, filter) array per width; ``weights`` is (filter, class)."""

    filters: list[np.ndarray]
    weights: np.ndarray
    intercepts: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.weights)), np.float32)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            feature_maps = self._responses(windows[start : start + _WINDOW_BATCH_SIZE])
            pooled[start : start + _WINDOW_BATCH_SIZE] = np.hstack(
                [feature_map.max(axis=0) for feature_map in feature_maps]
            )
        return self._softmax(np.maximum(pooled, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of :meth:`parameters`."""
        feature_maps = self._responses(windows)
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = self._softmax(features)
        logit_grads[np.arange(len(windows)), labels] -= 1
        logit_grads /= len(windows)

        # Max pooling backpropagates each filter's gradient only to the bytes at its maximum activation.
        pooled_grads = np.hsplit(
            logit_grads @ self.weights.T * (features > 0), len(self.filters)
        )
        filter_grads = []
        for bank, feature_map, pooled_grad in zip(
            self.filters, feature_maps, pooled_grads
        ):
            max_positions, n_filters = feature_map.argmax(axis=0), bank.shape[2]
            input_bytes = [
                np.take_along_axis(windows, max_positions + offset, axis=1).astype(
                    np.intp
                )
                for offset in range(len(bank))
            ]
            flat_indices = [
                (byte * n_filters + np.arange(n_filters)).ravel()
                for byte in input_bytes
            ]
            offset_grads = [
                np.bincount(indices, pooled_grad.ravel(), bank[0].size)
                for indices in flat_indices
            ]
            filter_grads.append(np.reshape(offset_grads, bank.shape))
        return [*filter_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters."""
        return [*self.filters, self.weights, self.intercepts]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map of shape (position, window, filter) per filter width."""
        by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for bank in self.filters:
            n_positions = WINDOW_BYTES - len(bank) + 1
            feature_map = bank[0].take(by_position[:n_positions], axis=0)
            for offset in range(1, len(bank)):
                feature_map += bank[offset].take(
                    by_position[offset : offset + n_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights + self.intercepts
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    widths: tuple[int, ...],
    n_filters: int,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train a network with AdamW and class-balanced sampling. ``labels`` must be numbered from 0 without gaps."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = ByteNetwork(
        [
            rng.normal(0, 0.1, (width, 256, n_filters)).astype(np.float32)
            for width in widths
        ],
        rng.normal(0, 0.1, (len(widths) * n_filters, len(class_counts))),
        np.zeros(len(class_counts)),
    )
    moments = [np.zeros((2, *parameter.shape)) for parameter in network.parameters()]
    batches = rng.choice(
        len(labels),
        (steps, _WINDOW_BATCH_SIZE),
        p=1 / class_counts[labels] / len(class_counts),
    )
    for step, batch in enumerate(batches, 1):
        # Randomly truncate some windows to simulate very short texts.
        lengths = rng.integers(WINDOW_BYTES // 8, 4 * WINDOW_BYTES, (len(batch), 1))
        examples = np.where(np.arange(WINDOW_BYTES) < lengths, windows[batch], _PADDING)
        gradients = network.gradients(examples, labels[batch])
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for parameter, gradient, (first_moment, second_moment) in zip(
            network.parameters(), gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            parameter -= learning_rate * (update + _WEIGHT_DECAY * parameter)
    return network
