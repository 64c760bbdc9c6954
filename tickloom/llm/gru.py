"""A bidirectional GRU that classifies every byte of a window (Cho et al., 2014).

Both directions are computed together: arrays have a direction axis of length 2, and step ``t``
reads byte ``t`` from the start in the forward direction and from the end in the backward one.
"""

from typing import NamedTuple

import numpy as np

PADDING = 256

_VOCAB_SIZE = PADDING + 1
_RESET, _KEEP, _PROPOSAL = 0, 1, 2


class _StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation."""

    state: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


class ByteGru(NamedTuple):
    """The network's weights, or gradients of the same shapes.

    ``inputs`` is (gate, direction and symbol, unit), ``recurrent`` is (gate, direction, unit,
    unit), ``output`` is (direction, label, unit) and ``bias`` is (label, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, units: int, num_labels: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialize a network with small random weights."""
        shapes = (
            (3, 2 * _VOCAB_SIZE, units),
            (3, 2, units, units),
            (2, num_labels, units),
            (num_labels, 1),
        )
        return cls(
            *(rng.normal(0, units**-0.5, shape).astype(np.float32) for shape in shapes)
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Predict (position, label, window) probabilities from (window, position) symbols."""
        symbols = _bidirectional_indices(windows)
        state = self._initial_state(len(windows))
        logits = np.tile(self.bias, (len(symbols), 1, len(windows)))
        for t, step_symbols in enumerate(symbols):
            state = self._step(step_symbols, state).state
            forward, backward = self.output @ state.swapaxes(1, 2)
            logits[t] += forward
            logits[-1 - t] += backward
        return _softmax(logits)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        symbols = _bidirectional_indices(windows)
        states = [self._initial_state(len(windows))]
        caches = []
        for step_symbols in symbols:
            caches.append(self._step(step_symbols, states[-1]))
            states.append(caches[-1].state)
        states = np.array(states)
        step_logits = self.output @ states[1:].swapaxes(2, 3)
        d_logits = _softmax(step_logits[:, 0] + step_logits[::-1, 1] + self.bias)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        valid_mask = windows.T[:, None] != PADDING
        d_logits *= valid_mask / valid_mask.sum()
        d_step_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_state_from_output = d_step_logits.swapaxes(2, 3) @ self.output

        d_input_proj = np.empty(
            (3, *d_state_from_output.shape), d_state_from_output.dtype
        )
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        for t in reversed(range(len(caches))):
            _, (reset, update), hidden_proj, candidate = caches[t]
            d_state += d_state_from_output[t]
            d_gates = d_input_proj[:, t]
            d_gates[_PROPOSAL] = d_state * (1 - update) * (1 - candidate * candidate)
            d_gates[_KEEP] = d_state * (states[t] - candidate) * update * (1 - update)
            d_gates[_RESET] = d_gates[_PROPOSAL] * hidden_proj * reset * (1 - reset)
            d_hidden_proj = d_gates.copy()
            d_hidden_proj[_PROPOSAL] *= reset
            d_recurrent += states[t].swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        units = d_input_proj.shape[-1]
        flat_indices = (symbols[..., None] * units + np.arange(units)).ravel()
        d_inputs = np.array(
            [
                np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
                for grad in d_input_proj
            ]
        )
        return ByteGru(
            d_inputs.reshape(self.inputs.shape).astype(d_input_proj.dtype),
            d_recurrent,
            (d_step_logits @ states[1:]).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _initial_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((2, batch_size, self.inputs.shape[-1]), self.inputs.dtype)

    def _step(self, symbols: np.ndarray, state: np.ndarray) -> _StepCache:
        input_proj = self.inputs.take(symbols, axis=1)
        hidden_proj = state @ self.recurrent
        gates = input_proj[:_PROPOSAL]
        candidate = input_proj[_PROPOSAL]
        gates += hidden_proj[:_PROPOSAL]
        _sigmoid_inplace(gates)
        candidate += gates[_RESET] * hidden_proj[_PROPOSAL]
        np.tanh(candidate, out=candidate)
        next_state = state - candidate
        next_state *= gates[_KEEP]
        next_state += candidate
        return _StepCache(next_state, gates, hidden_proj[_PROPOSAL], candidate)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    num_labels: int,
    units: int,
    steps: int,
    batch_size: int = 32,
    learning_rate: float = 0.03,
) -> ByteGru:
    """Train a network on labelled windows using Adam with linear learning rate decay to zero."""
    rng = np.random.default_rng(0)
    network = ByteGru.untrained(units, num_labels, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=batch_size)
        gradients = network.gradients(windows[batch_indices], labels[batch_indices])
        clip_scale = 1 / max(
            1.0, sum(float((grad * grad).sum()) for grad in gradients) ** 0.5
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * ((clip_scale * grad) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the input embedding index for each (step, direction, window)."""
    forward = windows.T.astype(np.intp, order="C")
    return np.stack([forward, forward[::-1] + _VOCAB_SIZE], axis=1)


def _sigmoid_inplace(values: np.ndarray) -> None:
    """Apply the logistic sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
