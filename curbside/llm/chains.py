"""Batched inference for linear-chain conditional random fields (CRFs).

``scores`` has one row per position and one column per label, with all sequences concatenated. The score of a label
sequence is the sum of its emission scores and of ``transitions[a, b]`` for each transition from label ``a`` to ``b``.
"""

from __future__ import annotations

import numpy as np

from curbside.llm.texts import segment_positions


class PackedSequences:
    """Variable-length sequences packed in time-major order, so that each time step is one contiguous slice."""

    def __init__(self, lengths: np.ndarray) -> None:
        starts = (np.cumsum(lengths) - lengths)[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self._positions = starts[segment_positions(batch_sizes)] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        self._places = np.empty_like(self._positions)
        self._places[self._positions] = np.arange(len(self._positions))
        self._openings = np.count_nonzero(lengths)
        offsets = (np.cumsum(batch_sizes) - batch_sizes).tolist()
        self._steps = [
            (slice(prev, prev + count), slice(curr, curr + count))
            for prev, curr, count in zip(
                offsets, offsets[1:], batch_sizes[1:].tolist(), strict=False
            )
        ]

    def marginals(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each label at each position, using the forward-backward algorithm."""
        forward, backward, _, _ = self._messages(scores, transitions)
        return _normalize_rows(forward * backward).take(self._places, axis=0)

    def gradients(
        self, scores: np.ndarray, transitions: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the negative log-likelihood with respect to ``scores`` and ``transitions``."""
        forward, backward, emissions, exp_transitions = self._messages(
            scores, transitions
        )
        score_grad = _normalize_rows(forward * backward).take(self._places, axis=0)
        score_grad[np.arange(len(labels)), labels] -= 1

        next_positions = self._positions[self._openings :]
        alpha = forward[self._places[next_positions - 1]]
        weighted_beta = (emissions * backward)[self._openings :]
        normalizers = ((alpha @ exp_transitions) * weighted_beta).sum(
            axis=1, keepdims=True
        )
        transition_grad = exp_transitions * ((alpha / normalizers).T @ weighted_beta)
        np.subtract.at(
            transition_grad, (labels[next_positions - 1], labels[next_positions]), 1
        )
        return score_grad, transition_grad

    def best_labels(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence, using Viterbi decoding. Ties go to the lower label."""
        path_scores = scores[self._positions].astype(np.float64)
        backpointers = np.zeros(path_scores.shape, np.int16)
        for prev, curr in self._steps:
            candidate_scores = path_scores[prev, None, :] + transitions.T
            backpointers[curr] = candidate_scores.argmax(axis=2)
            path_scores[curr] += candidate_scores.max(axis=2)
        labels = path_scores.argmax(axis=1)
        for prev, curr in reversed(self._steps):
            labels[prev] = backpointers[np.arange(curr.start, curr.stop), labels[curr]]
        return labels[self._places]

    def _messages(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        scores = scores.take(self._positions, axis=0)
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(
            np.float64
        )
        exp_transitions = np.exp(transitions - transitions.max(), dtype=np.float64)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        ones = np.ones_like(exp_transitions)
        for prev, curr in self._steps:
            message = forward[prev].dot(exp_transitions) * emissions[curr]
            np.divide(message, message.dot(ones), out=forward[curr])
        for prev, curr in reversed(self._steps):
            message = (backward[curr] * emissions[curr]).dot(exp_transitions.T)
            np.divide(message, message.dot(ones), out=backward[prev])
        return forward, backward, emissions, exp_transitions


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1)))
