"""Sequence tagging of full texts: score overlapping windows, then decode one Viterbi path per text.

The model is a character-level version of Lample et al., "Neural Architectures for Named Entity Recognition", 2016. It
uses BIO tags: 0 is "outside", and kind ``k`` has the tags ``2k + 1`` (begin) and ``2k + 2`` (inside).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from curbside.llm.chains import PackedSequences
from curbside.llm.pii.network import Weights, tag_scores
from curbside.llm.pii.patterns import KINDS, Span
from curbside.llm.texts import map_code_points

NUM_TAGS = 1 + 2 * len(KINDS)

WINDOW_STRIDE = 192
"""Number of characters scored per window."""

CONTEXT_SIZE = 24
"""Number of context characters on each side of a window. These are scored by the adjacent windows."""

# Symbols 0 to 3 are reserved for whitespace, digits, other letters and all other characters.
_ALPHABET = {
    character: 4 + index
    for index, character in enumerate(string.ascii_lowercase + string.punctuation)
}
NUM_SYMBOLS = 4 + len(_ALPHABET)

_INFERENCE_BATCH_SIZE = 512


def encode(text: str) -> np.ndarray:
    """Encode each character as a network input symbol, ignoring letter case and digit values."""
    return map_code_points(text, _encode_character, np.uint8)


@dataclass(frozen=True)
class SpanTagger:
    """A BiLSTM-CRF tagger. ``weights`` holds the network weights and, under ``transitions``, tag transition scores."""

    weights: Weights

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Return the spans on each text's Viterbi path, including spans that cross window boundaries.

        The network scores every character. An upper bound then identifies segments where a span could outscore
        "outside". The best path is "outside" everywhere else, so decoding only those segments is still exact.
        """
        # Pad with spaces so each text starts a new window and does not leak into the next text's context.
        padded = [
            text.ljust(-(-(len(text) + CONTEXT_SIZE) // WINDOW_STRIDE) * WINDOW_STRIDE)
            for text in texts
        ]
        offsets = np.cumsum([0, *map(len, padded)])
        padding = " " * CONTEXT_SIZE
        symbols = encode("".join([padding, *padded, padding]))
        windows = np.lib.stride_tricks.sliding_window_view(
            symbols, WINDOW_STRIDE + 2 * CONTEXT_SIZE
        )[::WINDOW_STRIDE]

        gains = np.concatenate(
            [self._gain_bounds(scores) for scores in self._scores(windows)]
        )
        texts_with_offsets = zip(offsets, texts, strict=False)
        candidates = np.concatenate(
            [
                start + self._doubtful(gains[start : start + len(text)])
                for start, text in texts_with_offsets
            ]
        )
        spans: list[list[Span]] = [[] for _ in texts]
        if len(candidates):
            for start, kind, end in _spans(
                candidates, self._best_tags(windows, candidates)
            ):
                text_index = np.searchsorted(offsets, start, side="right") - 1
                spans[text_index].append(
                    (
                        int(start - offsets[text_index]),
                        int(kind),
                        int(end - offsets[text_index]),
                    )
                )
        return spans

    def _scores(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield window scores in batches of bounded size, excluding the context characters."""
        for batch in np.array_split(windows, -(-len(windows) // _INFERENCE_BATCH_SIZE)):
            yield tag_scores(self.weights, batch.T)[CONTEXT_SIZE:-CONTEXT_SIZE]

    def _gain_bounds(self, scores: np.ndarray) -> np.ndarray:
        """Return an upper bound on each character's score gain over "outside", using the best incoming transition."""
        transitions = self.weights["transitions"]
        scores[:, 1:] += (transitions[:, 1:].max(axis=0) - transitions[0, 0])[:, None]
        return (scores[:, 1:].max(axis=1) - scores[:, 0]).T.ravel()

    def _doubtful(self, gains: np.ndarray) -> np.ndarray:
        """Return the positions in any segment whose total gain, including the best exit transition, is non-negative."""
        exit_scores = self.weights["transitions"][:, 0]
        exit_gain = exit_scores.max() - exit_scores[0]
        if gains.max(initial=-np.inf) + exit_gain < 0:
            return np.zeros(0, np.intp)
        prefix_sums = np.concatenate([[0], np.cumsum(gains, dtype=np.float64)])
        max_segment_gains = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return np.flatnonzero(max_segment_gains + exit_gain >= 0)

    def _best_tags(self, windows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        window_ids, inverse = np.unique(positions // WINDOW_STRIDE, return_inverse=True)
        scores = np.concatenate(list(self._scores(windows[window_ids])), axis=2)[
            positions % WINDOW_STRIDE, :, inverse
        ]
        transitions = self.weights["transitions"]
        segment_starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
        lengths = np.diff(segment_starts, append=len(positions))
        scores[segment_starts] += transitions[0]
        scores[segment_starts + lengths - 1] += transitions[:, 0]
        return PackedSequences(lengths).best_labels(scores, transitions)


def _encode_character(character: str) -> int:
    if character.isspace():
        return 0
    return (
        1
        if character in string.digits
        else _ALPHABET.get(character.lower(), 2 if character.isalpha() else 3)
    )


def _spans(positions: np.ndarray, tags: np.ndarray) -> Iterator[Span]:
    positions = positions[tags > 0]
    tags = tags[tags > 0]
    kinds, is_inside = np.divmod(tags - 1, 2)
    is_start = (
        (is_inside == 0)
        | (np.diff(positions, prepend=-2) > 1)
        | (np.diff(kinds, prepend=-1) != 0)
    )
    return zip(
        positions[is_start],
        kinds[is_start],
        positions[np.roll(is_start, -1)] + 1,
        strict=True,
    )
