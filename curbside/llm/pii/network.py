"""A small bidirectional LSTM in NumPy that computes per-character tag scores for a batch of windows.

Arrays have shape (step, feature, window), so each time step is one matrix product over all windows and each gate is
a contiguous slice. Gates use ``(tanh(z) + 1) / 2``, which equals ``sigmoid(2z)``, so one ``tanh`` call covers them all.

The input gate is coupled to the forget gate (Greff et al., "LSTM: A Search Space Odyssey", 2017). This keeps the cell
state in [-1, 1], so a network trained on short windows behaves consistently on the longer ones used for inference.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

EMBEDDING_DIM = 8
HIDDEN_DIM = 16

Weights = dict[str, np.ndarray]

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}
_FORGET, _OUTPUT, _CANDIDATE = (
    slice(i * HIDDEN_DIM, (i + 1) * HIDDEN_DIM) for i in range(3)
)
_GATES = slice(0, 2 * HIDDEN_DIM)


def init_weights(num_symbols: int, num_tags: int, rng: np.random.Generator) -> Weights:
    """Randomly initialize the weights. Each layer's columns map to the hidden state, symbol embedding and bias."""
    weights = {
        "embedding": rng.normal(0, 0.5, (num_symbols, EMBEDDING_DIM)),
        "tag_bias": np.zeros((num_tags, 1)),
    }
    for direction in _DIRECTIONS:
        weights[direction] = rng.normal(
            0, 0.15, (3 * HIDDEN_DIM, HIDDEN_DIM + EMBEDDING_DIM + 1)
        )
        weights[direction][_FORGET, -1] = np.linspace(0, 1.5, HIDDEN_DIM)
        weights[f"{direction}_tags"] = rng.normal(0, 0.3, (num_tags, HIDDEN_DIM))
    return {name: values.astype(np.float32) for name, values in weights.items()}


def tag_scores(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Run the forward pass on symbols of shape (step, window) and return scores of shape (step, tag, window)."""
    embedded = _embed(weights, symbols)
    scores = np.tile(weights["tag_bias"], (len(symbols), 1, symbols.shape[1]))
    for direction, order in _DIRECTIONS.items():
        tag_weights = weights[f"{direction}_tags"]
        for step_scores, (hidden, *_) in zip(
            scores[order], _steps(weights[direction], embedded[order]), strict=True
        ):
            step_scores += tag_weights @ hidden
    return scores


def tag_scores_with_backward(
    weights: Weights, symbols: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """Return :func:`tag_scores` and a backward function that maps score gradients to weight gradients."""
    embedded = _embed(weights, symbols)
    scores, activations = weights["tag_bias"], {}
    for direction, order in _DIRECTIONS.items():
        steps = [
            [value.copy() for value in step]
            for step in _steps(weights[direction], embedded[order])
        ]
        activations[direction] = [
            np.array(values) for values in zip(*steps, strict=True)
        ]
        scores = (
            scores + weights[f"{direction}_tags"] @ activations[direction][0][order]
        )

    def backpropagate(grad_scores: np.ndarray) -> Weights:
        gradients, grad_embedded = {
            "tag_bias": grad_scores.sum(axis=(0, 2))[:, None]
        }, 0
        for direction, order in _DIRECTIONS.items():
            gradients[f"{direction}_tags"] = _outer_sum(
                grad_scores[order], activations[direction][0]
            )
            grad_hidden = weights[f"{direction}_tags"].T @ grad_scores[order]
            gradients[direction], grad_input = _backprop_through_time(
                weights[direction],
                embedded[order],
                grad_hidden,
                *activations[direction],
            )
            grad_embedded = grad_embedded + grad_input[order]
        num_symbols = len(weights["embedding"])
        columns = [
            np.bincount(symbols.ravel(), grad_embedded[:, i].ravel(), num_symbols)
            for i in range(EMBEDDING_DIM)
        ]
        return gradients | {"embedding": np.column_stack(columns)}

    return scores, backpropagate


def _embed(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        weights["embedding"].take(symbols, axis=0).transpose(0, 2, 1)
    )


def _steps(
    layer: np.ndarray, embedded: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the hidden state, cell state and gates at each time step. The next step overwrites these arrays."""
    inputs, gates, cell, tanh_cell = (
        np.zeros((rows, embedded.shape[2]), layer.dtype)
        for rows in (layer.shape[1], 3 * HIDDEN_DIM, HIDDEN_DIM, HIDDEN_DIM)
    )
    inputs[-1] = 1
    hidden = inputs[:HIDDEN_DIM]
    symbol_embedding = inputs[HIDDEN_DIM:-1]
    sigmoid_gates = gates[_GATES]
    forget_gate = gates[_FORGET]
    output_gate = gates[_OUTPUT]
    candidate = gates[_CANDIDATE]
    for step_input in embedded:
        symbol_embedding[:] = step_input
        np.tanh(np.matmul(layer, inputs, out=gates), out=gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        cell -= candidate
        cell *= forget_gate
        cell += candidate
        np.multiply(output_gate, np.tanh(cell, out=tanh_cell), out=hidden)
        yield hidden, cell, gates


def _backprop_through_time(
    layer: np.ndarray,
    embedded: np.ndarray,
    grad_hidden: np.ndarray,
    hidden: np.ndarray,
    cell: np.ndarray,
    gates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time and return the gradients for the layer weights and the embedded input."""
    tanh_cell = np.tanh(cell)
    dhidden_dcell = gates[:, _OUTPUT] * (1 - tanh_cell**2)
    grad_gates = np.concatenate(
        [
            _previous_states(cell) - gates[:, _CANDIDATE],
            tanh_cell,
            1 - gates[:, _FORGET],
        ],
        axis=1,
    )
    grad_gates[:, _GATES] *= 2 * gates[:, _GATES] * (1 - gates[:, _GATES])
    grad_gates[:, _CANDIDATE] *= 1 - gates[:, _CANDIDATE] ** 2

    recurrent_weights = np.ascontiguousarray(layer[:, :HIDDEN_DIM].T)
    grad_next, grad_cell = 0, 0
    for step in reversed(range(len(gates))):
        grad_state = grad_hidden[step] + grad_next
        grad_cell = grad_cell + grad_state * dhidden_dcell[step]
        grad_gates[step] *= np.concatenate([grad_cell, grad_state, grad_cell])
        grad_next = recurrent_weights @ grad_gates[step]
        grad_cell = grad_cell * gates[step, _FORGET]
    inputs = np.concatenate(
        [_previous_states(hidden), embedded, np.ones_like(hidden[:, :1])], axis=1
    )
    return _outer_sum(grad_gates, inputs), layer[:, HIDDEN_DIM:-1].T @ grad_gates


def _previous_states(states: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros_like(states[:1]), states[:-1]])


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)
