"""NumPy implementation of a bidirectional GRU with attention pooling, backpropagation and Adam.

Inputs have the shape (steps, windows, features). Both directions are computed together: the
first axis of a state is the direction, and the second axis of a weight is the gate (update, reset,
candidate).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    shapes = {
        "input": (2, 3, input_size, hidden_size),
        "state": (2, 3, hidden_size, hidden_size),
        "keys": (2 * hidden_size, hidden_size),
        "query": (hidden_size, 1),
        "output": (2 * hidden_size, 1),
    }
    weights = {
        name: rng.normal(0, shape[-2] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights["offset"] = np.zeros(1)
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardResult(NamedTuple):
    """Per-window logits and the activations cached for the backward pass."""

    logits: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def forward(weights: Weights, inputs: np.ndarray) -> ForwardResult:
    """Run the bidirectional GRU over each window and apply attention pooling to its states."""
    seq_len, batch_size, _ = inputs.shape
    hidden_size = weights["state"].shape[-1]
    state = np.zeros((2, batch_size, hidden_size), inputs.dtype)
    states = np.empty((seq_len, batch_size, 2 * hidden_size), inputs.dtype)
    step_cache = []
    for step in range(seq_len):
        x_t = inputs[[step, -1 - step]]
        input_proj = x_t[:, None] @ weights["input"]
        state_proj = state[:, None] @ weights["state"]
        update, reset = sigmoid(input_proj[:, :2] + state_proj[:, :2]).swapaxes(0, 1)
        candidate = np.tanh(input_proj[:, 2] + reset * state_proj[:, 2])
        step_cache.append((x_t, state, update, reset, state_proj[:, 2], candidate))
        state = state + update * (candidate - state)
        states[step, :, :hidden_size], states[-1 - step, :, hidden_size:] = state

    keys = np.tanh(states @ weights["keys"])
    scores = (keys @ weights["query"])[..., 0]
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,swh->wh", attention, states)
    logits = (pooled @ weights["output"])[:, 0] + weights["offset"]
    return ForwardResult(logits, step_cache, states, keys, attention, pooled)


def backward(
    weights: Weights, cache: ForwardResult, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the logit gradients and return the weight and input gradients."""
    hidden_size = weights["state"].shape[-1]
    d_pooled = d_logits[:, None] * weights["output"].T
    d_attention = np.einsum("swh,wh->sw", cache.states, d_pooled)
    d_scores = cache.attention * (
        d_attention - (cache.attention * d_attention).sum(axis=0)
    )
    d_keys = d_scores[..., None] * weights["query"].T * (1 - cache.keys**2)
    d_states = cache.attention[..., None] * d_pooled + d_keys @ weights["keys"].T
    gradients = {
        "offset": d_logits.sum(keepdims=True),
        "output": cache.pooled.T @ d_logits[:, None],
        "query": cache.keys.reshape(-1, hidden_size).T @ d_scores.reshape(-1, 1),
        "keys": cache.states.reshape(-1, 2 * hidden_size).T
        @ d_keys.reshape(-1, hidden_size),
        "input": np.zeros_like(weights["input"]),
        "state": np.zeros_like(weights["state"]),
    }
    d_inputs = np.zeros(
        (*d_states.shape[:2], weights["input"].shape[2]), d_states.dtype
    )
    d_state = np.zeros_like(cache.steps[0][1])
    for step in reversed(range(len(cache.steps))):
        x_t, state, update, reset, state_proj, candidate = cache.steps[step]
        d_state += (
            d_states[step, :, :hidden_size],
            d_states[-1 - step, :, hidden_size:],
        )
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - state) * update * (1 - update)
        d_reset = d_candidate * state_proj * reset * (1 - reset)
        d_input_proj = np.stack([d_update, d_reset, d_candidate], axis=1)
        d_state_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
        gradients["input"] += x_t[:, None].mT @ d_input_proj
        gradients["state"] += state[:, None].mT @ d_state_proj
        d_x_forward, d_x_reverse = (d_input_proj @ weights["input"].mT).sum(axis=1)
        d_inputs[step] += d_x_forward
        d_inputs[-1 - step] += d_x_reverse
        d_state = d_state * (1 - update) + (d_state_proj @ weights["state"].mT).sum(
            axis=1
        )
    return gradients, d_inputs


class Adam:
    """Updates ``weights`` in place (Kingma and Ba, 2015), with decoupled weight decay."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, lr: float, weight_decay: float) -> None:
        self._steps += 1
        decay_factor = 1 - lr * weight_decay
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] *= decay_factor
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-6)
            )
