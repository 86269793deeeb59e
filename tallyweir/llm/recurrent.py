"""A bidirectional LSTM for binary sequence labelling, implemented in NumPy (Hochreiter and Schmidhuber 1997).

Sequences are concatenated into one matrix with one row per item. Each time step processes only the sequences that are
still active, so there is no padding or truncation, and a long sequence adds no cost to the others.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05


@dataclass(frozen=True)
class SequenceLabeller:
    """BiLSTM weights, indexed by direction (forward first). The gate order is input, forget, output, candidate."""

    from_inputs: np.ndarray
    from_state: np.ndarray
    gate_biases: np.ndarray
    to_output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, n_units: int, seed: int) -> "SequenceLabeller":
        """Initialize a network with zero input weights, so that features unseen in training have no effect."""
        rng = np.random.default_rng(seed)
        return cls(
            np.zeros((2, n_features, 4 * n_units)),
            rng.normal(0, 0.1, (2, n_units, 4 * n_units)),
            rng.normal(0, 0.1, (2, 4 * n_units)),
            rng.normal(0, 0.5, (2, n_units)),
            np.zeros(1),
        )

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameter arrays."""
        return [
            self.from_inputs,
            self.from_state,
            self.gate_biases,
            self.to_output,
            self.output_bias,
        ]

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the label probability of each row of ``features`` given its sequence, delimited by ``offsets``."""
        logits = np.full(len(features), self.output_bias[0])
        for direction in (0, 1):
            for rows, *_, state in self._steps(features, offsets, direction):
                logits[rows] += state @ self.to_output[direction]
        return _sigmoid(logits)

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy in parameter order, using backpropagation through time."""
        caches = [
            list(self._steps(features, offsets, direction)) for direction in (0, 1)
        ]
        states = np.zeros((2, len(features), self.to_output.shape[1]))
        for direction, cache in enumerate(caches):
            for rows, *_, state in cache:
                states[direction, rows] = state
        d_logits = (
            _sigmoid(np.einsum("dru,du->r", states, self.to_output) + self.output_bias)
            - labels
        ) / len(labels)

        d_gates = np.zeros((2, len(features), self.gate_biases.shape[1]))
        prev_states = np.zeros_like(states)
        for direction, cache in enumerate(caches):
            d_state_next, d_cell_next = np.zeros((2, len(offsets) - 1, states.shape[2]))
            for rows, gates, prev_cell, prev_state, tanh_cell, _ in reversed(cache):
                (input_gate, forget_gate, output_gate, candidate), n = gates, len(rows)
                d_state = (
                    d_state_next[:n] + d_logits[rows, None] * self.to_output[direction]
                )
                d_cell = d_cell_next[:n] + d_state * output_gate * (1 - tanh_cell**2)
                d_gates[direction, rows] = d_step_gates = np.hstack(
                    [
                        d_cell * candidate * input_gate * (1 - input_gate),
                        d_cell * prev_cell * forget_gate * (1 - forget_gate),
                        d_state * tanh_cell * output_gate * (1 - output_gate),
                        d_cell * input_gate * (1 - candidate**2),
                    ]
                )
                prev_states[direction, rows] = prev_state
                d_state_next[:n], d_cell_next[:n] = (
                    d_step_gates @ self.from_state[direction].T,
                    d_cell * forget_gate,
                )
        d_weights = [features.T @ d_gates, prev_states.transpose(0, 2, 1) @ d_gates]
        return [
            *d_weights,
            d_gates.sum(axis=1),
            d_logits @ states,
            d_logits.sum(keepdims=True),
        ]

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], n_steps: int
    ) -> None:
        """Run one AdamW step per (features, offsets, labels) batch, for up to ``n_steps`` batches."""
        moments = [np.zeros((2, *parameter.shape)) for parameter in self.parameters()]
        for step, batch in zip(range(1, n_steps + 1), batches):
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / n_steps)
            for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
                self.parameters(), self.gradients(*batch), moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                update = (
                    exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-5)
                )
                parameter -= learning_rate * (update + _WEIGHT_DECAY * parameter)

    def _steps(
        self, features: np.ndarray, offsets: np.ndarray, direction: int
    ) -> Iterator[tuple]:
        """Yield per time step: row indices, gates, previous cell and hidden states, tanh(cell) and the hidden state."""
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        starts, stride = (offsets[1:] - 1, -1) if direction else (offsets[:-1], 1)
        n_active = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        starts = starts[longest_first]
        cell = np.zeros((len(lengths), self.to_output.shape[1]))
        state = cell
        input_proj = (
            features @ self.from_inputs[direction] + self.gate_biases[direction]
        )
        for step, n in enumerate(n_active.tolist()):
            rows = starts[:n] + stride * step
            prev_cell = cell[:n]
            prev_state = state[:n]
            preacts = (
                (input_proj[rows] + prev_state @ self.from_state[direction])
                .reshape(n, 4, -1)
                .transpose(1, 0, 2)
            )
            (input_gate, forget_gate, output_gate), candidate = _sigmoid(
                preacts[:3]
            ), np.tanh(preacts[3])
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            state = output_gate * tanh_cell
            yield rows, (
                input_gate,
                forget_gate,
                output_gate,
                candidate,
            ), prev_cell, prev_state, tanh_cell, state


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
