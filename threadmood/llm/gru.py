"""A bidirectional GRU that classifies every byte in a window of text.

The cell follows Cho et al. (2014), applied to language identification as in Kocmi and Bojar (2017).
Symbols have shape ``(position, window)``, so each time step is a single matrix multiplication
over a batch of windows.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from threadmood.llm.buffers import runs, text_bytes

WINDOW_BYTES = 64
PAD = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
# Saturates the update gate at exactly zero, so padding leaves the hidden state unchanged.
_CLOSED_GATE_LOGIT = -1e4


class Network(NamedTuple):
    """Model weights. The first axis of every array except ``bias`` is the direction.

    Attributes:
        embedding: ``(2, gate, symbol, hidden)``, each byte's contribution to each gate.
        recurrent: ``(2, gate, hidden, hidden)``, the hidden-to-hidden weights.
        output: ``(2, label, hidden)``.
        bias: ``(label, 1)``.
    """

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _Step(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all bytes as padded ``(window, position)`` symbols, and each window's text index."""
    data, offsets = text_bytes(texts)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = offsets[text_indices] + runs(0, window_counts) * WINDOW_BYTES
    sliding_windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES
    )
    windows = sliding_windows[starts].astype(np.int16)
    windows[
        np.arange(WINDOW_BYTES) >= (offsets[text_indices + 1] - starts)[:, None]
    ] = PAD
    return windows, text_indices


def init_network(
    num_labels: int, hidden_size: int, rng: np.random.Generator
) -> Network:
    """Initialize a network with small random weights."""
    embedding = rng.normal(0, 0.1, (2, 3, PAD + 1, hidden_size))
    # Bias the update gates toward zero so early gradients propagate over many time steps.
    embedding[:, _UPDATE] -= 1.5
    embedding[:, _UPDATE, PAD] = _CLOSED_GATE_LOGIT
    recurrent = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
    )
    output = rng.normal(0, 1 / np.sqrt(hidden_size), (2, num_labels, hidden_size))
    weights = embedding, recurrent, output, np.zeros((num_labels, 1))
    return Network(*(array.astype(np.float32) for array in weights))


def predict_position_probabilities(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return probabilities of shape ``(position, label, window)``, with zeros at padding."""
    passes = (_forward_pass(network, direction, symbols) for direction in (0, 1))
    return _probabilities(network, [_stack_states(steps) for steps in passes], symbols)


def gradient(network: Network, symbols: np.ndarray, labels: np.ndarray) -> Network:
    """Compute the gradient of the mean per-byte cross-entropy by backpropagation through time."""
    passes = [list(_forward_pass(network, direction, symbols)) for direction in (0, 1)]
    states = [_stack_states(steps) for steps in passes]
    logit_grads = _probabilities(network, states, symbols)
    logit_grads[:, labels, np.arange(len(labels))] -= symbols != PAD
    logit_grads /= np.count_nonzero(symbols != PAD)

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = logit_grads.sum(axis=(0, 2))
    for direction, steps in enumerate(passes):
        ordered_grads = _order_by_direction(logit_grads, direction)
        grads.output[direction] = (ordered_grads @ states[direction]).sum(axis=0)
        upstream_grads = ordered_grads.transpose(0, 2, 1) @ network.output[direction]
        gate_grads, grads.recurrent[direction] = _backward_pass(
            network.recurrent[direction], steps, upstream_grads
        )
        flat_symbols = _order_by_direction(symbols, direction).ravel()
        for gate, unit in np.ndindex(3, gate_grads.shape[-1]):
            symbol_grads = np.bincount(
                flat_symbols, gate_grads[:, gate, :, unit].ravel(), PAD + 1
            )
            grads.embedding[direction, gate, :, unit] = symbol_grads
    return grads


class AdamTrainer:
    """Trains a network in place with the Adam optimizer (Kingma and Ba, 2015)."""

    def __init__(self, network: Network):
        self.network, self.steps = network, 0
        self._means, self._squares = ([*map(np.zeros_like, network)] for _ in range(2))

    def step(
        self, symbols: np.ndarray, labels: np.ndarray, learning_rate: float
    ) -> None:
        """Run one optimizer step on a batch of windows with zero-based labels."""
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        grads = gradient(self.network, symbols, labels)
        for weights, grad, first_moment, second_moment in zip(
            self.network, grads, self._means, self._squares
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)


def _order_by_direction(sequence: np.ndarray, direction: int) -> np.ndarray:
    return sequence[::-1] if direction else sequence


def _forward_pass(
    network: Network, direction: int, symbols: np.ndarray
) -> Iterator[_Step]:
    """Run the GRU in one direction. Uses in-place operations, as it runs for every corpus byte."""
    embedding = network.embedding[direction]
    recurrent = network.recurrent[direction]
    state = np.zeros((symbols.shape[1], recurrent.shape[-1]), recurrent.dtype)
    for symbol in _order_by_direction(symbols, direction):
        gates = embedding.take(symbol, axis=1)
        hidden_proj = state @ recurrent
        sigmoid_gates = gates[:_CANDIDATE]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        update, reset, candidate = gates
        candidate += reset * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, candidate - state
        state *= update
        state += prev_state
        yield _Step(prev_state, gates, hidden_proj[_CANDIDATE], state)


def _stack_states(steps: Iterator[_Step]) -> np.ndarray:
    return np.stack([step.state for step in steps])


def _probabilities(network: Network, states: Sequence[np.ndarray], symbols: np.ndarray):
    forward, backward = (
        network.output[direction] @ states[direction].transpose(0, 2, 1)
        for direction in (0, 1)
    )
    logits = forward + backward[::-1] + network.bias
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs *= ((symbols != PAD) / probs.sum(axis=1))[:, None]
    return probs


def _backward_pass(
    recurrent: np.ndarray, steps: Sequence[_Step], upstream_grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate one direction, returning gradients for each step's gates and ``recurrent``."""
    gate_grads = []
    recurrent_grad = np.zeros_like(recurrent)
    carry_grad = 0
    for step, upstream_grad in zip(reversed(steps), upstream_grads[::-1]):
        update, reset, candidate = step.gates
        state_grad = carry_grad + upstream_grad
        candidate_grad = state_grad * update * (1 - candidate**2)
        # The gate activation is g = (1 + tanh(x)) / 2, with derivative 2 g (1 - g).
        update_grad = (
            state_grad * (candidate - step.previous) * 2 * update * (1 - update)
        )
        reset_grad = candidate_grad * step.recalled * 2 * reset * (1 - reset)
        gate_grads.append((update_grad, reset_grad, candidate_grad))
        hidden_proj_grad = np.array([update_grad, reset_grad, candidate_grad * reset])
        recurrent_grad += step.previous.T @ hidden_proj_grad
        carry_grad = state_grad * (1 - update) + (
            hidden_proj_grad @ recurrent.transpose(0, 2, 1)
        ).sum(axis=0)
    return np.array(gate_grads[::-1]), recurrent_grad
