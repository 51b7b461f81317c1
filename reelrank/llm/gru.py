"""A bidirectional GRU for per-byte classification, trained with backpropagation through time.

Windows are byte arrays with shape (step, batch). Both directions run in one loop, the backward one over the
reversed window, so state and gate arrays have a direction axis of size 2.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reelrank.llm.adam import Adam

UPDATE, RESET, CANDIDATE = range(3)


class GruNetwork(NamedTuple):
    """Input and recurrent weights indexed by gate and direction, and output weights indexed by direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> GruNetwork:
        """Create a randomly initialised network."""
        params = (
            rng.normal(0, 0.3, (3, 2, 256, hidden_size)),
            rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size)),
            rng.normal(0, hidden_size**-0.5, (2, hidden_size, n_classes)),
            np.zeros(n_classes),
        )
        params[0][UPDATE] += 1.5
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (class, step, batch)."""
        return self._classify(self._run(windows))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> GruNetwork:
        """Return the gradient of the weighted cross-entropy, using each window's label at all of its positions."""
        cache = []
        states = self._run(windows, cache)
        d_logits = self._classify(states)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits = (d_logits * weights).transpose(1, 2, 0)
        d_logits_by_direction = np.stack([d_logits, d_logits[::-1]])
        d_states = d_logits_by_direction @ self.outputs.swapaxes(1, 2)[:, None]
        d_outputs = (states.swapaxes(2, 3) @ d_logits_by_direction).sum(axis=1)

        hidden_size = states.shape[-1]
        d_inputs = np.zeros_like(self.inputs)
        d_recurrent = np.zeros_like(self.recurrent)
        d_hidden = np.zeros_like(states[:, 0])
        for step, (rows, prev_state, gates, hidden_proj) in reversed(
            list(enumerate(cache))
        ):
            update, reset, candidate = gates
            d_hidden = d_hidden + d_states[:, step]
            d_gates = np.empty_like(gates)
            d_gates[UPDATE] = (
                d_hidden * (prev_state - candidate) * update * (1 - update)
            )
            d_gates[CANDIDATE] = d_hidden * (1 - update) * (1 - candidate**2)
            d_gates[RESET] = d_gates[CANDIDATE] * hidden_proj * reset * (1 - reset)
            np.add.at(
                d_inputs.reshape(-1),
                (rows[..., None] * hidden_size + np.arange(hidden_size)).ravel(),
                d_gates.ravel(),
            )
            d_gates[CANDIDATE] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_gates
            d_hidden = d_hidden * update + (
                d_gates @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)
        return GruNetwork(d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(0, 1)))

    def _run(self, windows: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return hidden states by direction, step and window, saving activations for backpropagation in ``cache``."""
        hidden_size = self.inputs.shape[-1]
        embeddings = self.inputs.reshape(-1, hidden_size)
        row_offsets = 256 * np.arange(6).reshape(3, 2, 1)
        states = np.empty((2, *windows.shape, hidden_size), embeddings.dtype)
        state = np.zeros_like(states[:, 0])
        for step, step_bytes in enumerate(np.stack([windows, windows[::-1]], axis=1)):
            rows = row_offsets + step_bytes
            gates = embeddings.take(rows, axis=0)
            hidden_proj = state @ self.recurrent
            gates[:CANDIDATE] += hidden_proj[:CANDIDATE]
            _scaled_sigmoid_inplace(gates[:CANDIDATE], 1)
            gates[CANDIDATE] += gates[RESET] * hidden_proj[CANDIDATE]
            _scaled_sigmoid_inplace(gates[CANDIDATE], 2)
            gates[CANDIDATE] -= 1
            if cache is not None:
                cache.append((rows, state, gates, hidden_proj[CANDIDATE]))
            state = np.add(
                gates[CANDIDATE],
                gates[UPDATE] * (state - gates[CANDIDATE]),
                out=states[:, step],
            )
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        _, n_steps, batch_size, hidden_size = states.shape
        logits = self.outputs.swapaxes(1, 2) @ states.reshape(
            2, -1, hidden_size
        ).swapaxes(1, 2)
        forward, backward = logits.reshape(2, -1, n_steps, batch_size)
        forward += backward[:, ::-1]
        forward += self.bias[:, None, None]
        forward -= forward.max(axis=0)
        np.exp(forward, out=forward)
        forward /= forward.sum(axis=0)
        return forward


def train_gru(
    windows: np.ndarray,
    loss_mask: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    batch_size: int = 96,
) -> GruNetwork:
    """Train a network on the window positions selected by ``loss_mask``, with class-balanced sampling."""
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels)
    network = GruNetwork.random(hidden_size, len(class_counts), rng)
    optimiser = Adam(network, rate=0.04, steps=steps)
    sampling_weights = 1 / class_counts[labels]
    for batch in rng.choice(
        len(labels), (steps, batch_size), p=sampling_weights / sampling_weights.sum()
    ):
        loss_weights = loss_mask[:, batch] / np.float32(
            max(loss_mask[:, batch].sum(), 1)
        )
        optimiser.descend(
            network.gradients(windows[:, batch], labels[batch], loss_weights)
        )
    return network


def _scaled_sigmoid_inplace(values: np.ndarray, scale: int) -> None:
    """Compute ``scale * sigmoid(scale * x)`` in place. With a scale of 2, this is a cheaper ``tanh(x) + 1``."""
    values *= -scale
    np.exp(values, out=values)
    values += 1
    np.divide(scale, values, out=values)
