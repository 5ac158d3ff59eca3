"""A NumPy bidirectional LSTM for binary sequence labelling.

The sequences in a batch are concatenated into one matrix, without padding. Timestep t processes
both directions at once: the t-th item from the start and from the end of every sequence that is
long enough.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

from docketry.llm.arrays import sigmoid

_DIRECTIONS = np.array([[0], [1]])


class Example(NamedTuple):
    """A sequence of feature vectors, each with a label: 0, 1, or NaN if unknown."""

    vectors: np.ndarray
    labels: np.ndarray


class BiLstm(NamedTuple):
    """An embedding layer, one LSTM per direction, and a linear layer over all three outputs."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    inputs: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_features: int, embedded: int, hidden: int, seed: int = 0
    ) -> Self:
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        return cls(
            init_weights(num_features, embedded),
            np.zeros(embedded, np.float32),
            init_weights(2, embedded, 4 * hidden),
            init_weights(2, hidden, 4 * hidden),
            np.zeros((2, 1, 4 * hidden), np.float32),
            init_weights(embedded + 2 * hidden, 1),
            np.zeros(1, np.float32),
        )

    def logits(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each row of ``vectors``.

        ``vectors`` holds the concatenated sequences, and ``lengths`` the length of each.
        """
        return (self._read(vectors, lengths) @ self.output + self.output_bias)[:, 0]

    def gradient(
        self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Compute the gradient of the mean log loss using backpropagation through time."""
        cache: list[tuple] = []
        activations = self._read(vectors, lengths, cache)
        d_logits = (
            sigmoid(activations @ self.output + self.output_bias) - labels[:, None]
        )
        d_logits = np.nan_to_num(d_logits) / len(labels)

        embed_dim = self.embedding.shape[1]
        hidden = self.recurrent.shape[1]
        d_embedded, *d_states = np.split(
            d_logits @ self.output.T, [embed_dim, embed_dim + hidden], axis=1
        )
        d_states = np.stack(d_states)
        d_preacts = np.zeros((2, len(vectors), 4 * hidden), activations.dtype)
        prev_states = np.zeros_like(d_states)
        d_state, d_cell = np.zeros((2, 2, len(lengths), hidden), activations.dtype)
        for rows, state, cell, gates, candidate, tanh_cell in reversed(cache):
            active = np.s_[:, : rows.shape[1]]
            input_gate, forget_gate, output_gate = _split_gates(gates)
            d_next_state = d_states[_DIRECTIONS, rows] + d_state[active]
            d_next_cell = d_cell[active] + d_next_state * output_gate * (
                1 - tanh_cell**2
            )
            d_gates = np.dstack(
                [d_next_cell * candidate, d_next_cell * cell, d_next_state * tanh_cell]
            )
            d_step = np.concatenate(
                [
                    d_gates * gates * (1 - gates),
                    d_next_cell * input_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            d_preacts[_DIRECTIONS, rows], prev_states[_DIRECTIONS, rows] = d_step, state
            d_state[active], d_cell[active] = (
                d_step @ self.recurrent.mT,
                d_next_cell * forget_gate,
            )

        embedded = activations[:, :embed_dim]
        d_embedded = (d_embedded + (d_preacts @ self.inputs.mT).sum(axis=0)) * (
            embedded > 0
        )
        return type(self)(
            vectors.T @ d_embedded,
            d_embedded.sum(axis=0),
            embedded.T @ d_preacts,
            prev_states.mT @ d_preacts,
            d_preacts.sum(axis=1, keepdims=True),
            activations.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _read(
        self, vectors: np.ndarray, lengths: np.ndarray, cache: list | None = None
    ):
        """Run the forward pass and concatenate each item's embedding with its two hidden states.

        If ``cache`` is given, the values needed for the backward pass are appended to it.
        """
        hidden = self.recurrent.shape[1]
        embedded = np.maximum(vectors @ self.embedding + self.embedding_bias, 0)
        states = np.zeros((2, len(vectors), hidden), embedded.dtype)
        state, cell = np.zeros((2, 2, len(lengths), hidden), embedded.dtype)
        for rows in _iter_timesteps(lengths):
            state = state[:, : rows.shape[1]]
            cell = cell[:, : rows.shape[1]]
            preacts = (
                embedded[rows] @ self.inputs + state @ self.recurrent + self.gate_bias
            )
            gates = sigmoid(preacts[..., :-hidden])
            candidate = np.tanh(preacts[..., -hidden:])
            input_gate, forget_gate, output_gate = _split_gates(gates)
            next_cell = forget_gate * cell + input_gate * candidate
            tanh_cell = np.tanh(next_cell)
            if cache is not None:
                cache.append((rows, state, cell, gates, candidate, tanh_cell))
            state, cell = output_gate * tanh_cell, next_cell
            states[_DIRECTIONS, rows] = state
        return np.hstack([embedded, *states])


def train(
    model: BiLstm,
    examples: Sequence[Example],
    num_steps: int,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    weight_decay: float = 0.02,
) -> BiLstm:
    """Train a copy of ``model`` with AdamW, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    model = BiLstm(*(weights.copy() for weights in model))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch = [
            examples[index] for index in rng.integers(len(examples), size=batch_size)
        ]
        vectors, labels = map(np.concatenate, zip(*batch, strict=True))
        lengths = np.array([len(example.labels) for example in batch])
        current_lr = learning_rate * (1 - (step - 1) / num_steps)
        grads = model.gradient(vectors, lengths, labels)
        for weights, grad, m, v in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            weights -= current_lr * (update + weight_decay * weights)
    return model


def _iter_timesteps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices for each timestep, longest sequences first."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    bounds = np.stack([ends - lengths[order], ends - 1])
    for step, num_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    ):
        yield bounds[:, :num_active] + [[step], [-step]]


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = gates.shape[2] // 3
    return gates[..., :size], gates[..., size:-size], gates[..., -size:]
