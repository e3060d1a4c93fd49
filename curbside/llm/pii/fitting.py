"""Train the PII tagger on a bounded sample of labelled spans."""

from __future__ import annotations

from random import Random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, regexp_replace, size

from curbside.llm.chains import PackedSequences
from curbside.llm.pii.detection import pattern_spans
from curbside.llm.pii.network import init_weights, tag_scores_with_backward
from curbside.llm.pii.patterns import KINDS, Span
from curbside.llm.pii.tagger import NUM_SYMBOLS, NUM_TAGS, SpanTagger, encode
from curbside.llm.pii.variants import generate_hard_negative, augment_span
from curbside.llm.training import Adam, to_sample_candidates, sample_texts

MAX_SAMPLE_TEXTS = 3_000
MAX_SAMPLE_BYTES = 8 << 20
TRAINING_STEPS = 400

_WINDOW_SIZE = 72
_TRAINING_BATCH_SIZE = 48

_Example = tuple[str, list[Span]]


def fit_tagger(
    labelled: DataFrame,
    sample_size: int = MAX_SAMPLE_TEXTS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
) -> SpanTagger:
    """Train on rows of ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end`` (code points, exclusive).

    The sample is balanced between texts with and without spans. Rows with null or empty text or null spans are dropped,
    as are spans that are out of bounds or of an unknown kind. Texts are deduplicated, and other columns are ignored.
    Without any training spans, the tagger detects nothing. Training is deterministic.

    Args:
        labelled: The training examples.
        sample_size: The maximum number of texts collected for training.
        sample_bytes: The maximum number of bytes of text collected.
        steps: The number of gradient steps.
    """
    examples = labelled.select(col("text").cast("string"), "spans").filter(
        "spans IS NOT NULL"
    )
    candidates = to_sample_candidates(
        examples.select("text", (size("spans") > 0).alias("label"))
    )
    return _fit(sample_texts(candidates, examples, sample_size, sample_bytes), steps)


def bootstrap_tagger(
    documents: DataFrame,
    sample_size: int = MAX_SAMPLE_TEXTS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
) -> SpanTagger:
    """Train like :func:`fit_tagger` on a sample of unlabelled ``text``, using pattern matches as weak labels."""
    texts = documents.select(col("text").cast("string"))
    candidates = to_sample_candidates(
        texts.withColumn("label", col("text").rlike("[0-9@]"))
    )
    sample = sample_texts(candidates, texts, sample_size, sample_bytes)
    # The tagger does not distinguish digit values, so its labels must not depend on them either.
    return _fit(
        sample.withColumn("spans", pattern_spans(regexp_replace("text", "[1-9]", "0"))),
        steps,
    )


def _fit(sample: DataFrame, steps: int) -> SpanTagger:
    rows = sample.select(
        "text_hash", make_valid_utf8("text").alias("text"), "spans"
    ).collect()
    sampler = _WindowSampler(
        [
            _build_example(row.text, row.spans)
            for row in sorted(rows, key=lambda row: row.text_hash)
        ]
    )
    weights = init_weights(NUM_SYMBOLS, NUM_TAGS, np.random.default_rng(0)) | {
        "transitions": _initial_transitions()
    }
    weights["tag_bias"][0] = 2 if sampler.kinds else 100
    optimiser = Adam(weights)
    sequences = PackedSequences(np.full(_TRAINING_BATCH_SIZE, _WINDOW_SIZE))
    for step in range(steps if sampler.kinds else 0):
        symbols, tags = sampler.draw(_TRAINING_BATCH_SIZE)
        scores, backpropagate = tag_scores_with_backward(weights, symbols.T)
        scores = scores.transpose(2, 0, 1).reshape(-1, NUM_TAGS)
        score_grad, transition_grad = sequences.gradients(
            scores, weights["transitions"], tags
        )

        # Add a per-character cross-entropy loss, so non-PII text is tagged as outside without relying on transitions.
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        score_grad += (
            exp_scores / exp_scores.sum(axis=1, keepdims=True) - np.eye(NUM_TAGS)[tags]
        )

        score_grad = (
            score_grad.reshape(-1, _WINDOW_SIZE, NUM_TAGS)
            .transpose(1, 2, 0)
            .astype(np.float32, order="C")
        )
        gradients = backpropagate(score_grad) | {"transitions": transition_grad}
        grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients.values()))
        learning_rate = 0.04 * min(1, 2 * (1 - step / steps))
        optimiser.step(
            {
                name: gradient / max(grad_norm, 1)
                for name, gradient in gradients.items()
            },
            learning_rate,
        )
    return SpanTagger(weights)


def _build_example(text: str, spans: list) -> _Example:
    complete = [
        span
        for span in spans
        if span and span.kind in KINDS and None not in (span.start, span.end)
    ]
    return text, [
        (s.start, KINDS.index(s.kind), s.end)
        for s in complete
        if 0 <= s.start < s.end <= len(text)
    ]


def _initial_transitions() -> np.ndarray:
    """Return initial transition scores with a BIO prior: an inside tag follows a begin or inside tag of its kind."""
    transitions = np.zeros((NUM_TAGS, NUM_TAGS), np.float32)
    for inside_tag in range(2, NUM_TAGS, 2):
        transitions[:, inside_tag] = -6
        transitions[inside_tag - 1 : inside_tag + 1, inside_tag] = 0
    return transitions


class _WindowSampler:
    """Samples training windows: original or augmented spans, balanced across kinds, and negative examples."""

    def __init__(self, examples: list[_Example]) -> None:
        self._examples = examples
        self._random = Random(0)
        self._spans: dict[int, list[tuple[_Example, Span]]] = {}
        for example in examples:
            for span in example[1]:
                self._spans.setdefault(span[1], []).append((example, span))
        self.kinds = sorted(self._spans)

    def draw(self, batch_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample a batch, returning symbols of shape (window, step) and their flattened tags."""
        samplers = self._random.choices(
            [self._with_span, self._with_lookalike, self._anywhere],
            [5, 2, 1],
            k=batch_size,
        )
        texts, tags = zip(*(sampler() for sampler in samplers), strict=True)
        return (
            encode("".join(texts)).reshape(batch_size, _WINDOW_SIZE),
            np.array(tags).ravel(),
        )

    def _anywhere(self) -> tuple[str, list[int]]:
        example = self._random.choice(self._examples)
        start = self._random.randrange(len(example[0])) - _WINDOW_SIZE // 2
        return _slice_example(example, start, start + _WINDOW_SIZE)

    def _with_span(self) -> tuple[str, list[int]]:
        example, (start, kind, end) = self._random.choice(
            self._spans[self._random.choice(self.kinds)]
        )
        span_text = example[0][start:end]
        if self._random.random() < 0.7:
            span_text = augment_span(
                KINDS[kind], span_text, self._anywhere()[0], self._random
            )
        tags = [2 * kind + 1] + [2 * kind + 2] * (len(span_text) - 1)
        target = (
            (example, start, end) if self._random.random() < 0.2 else self._any_word()
        )
        return self._in_place_of(*target, span_text, tags)

    def _with_lookalike(self) -> tuple[str, list[int]]:
        hard_negative = generate_hard_negative(self._random)
        return self._in_place_of(
            *self._any_word(), hard_negative, [0] * len(hard_negative)
        )

    def _any_word(self) -> tuple[_Example, int, int]:
        """Pick a random word, extended to cover overlapping spans. Varying the context prevents overfitting to it."""
        text, spans = example = self._random.choice(self._examples)
        position = self._random.randrange(len(text))
        start = text.rfind(" ", 0, position) + 1
        end = text.find(" ", position) % (len(text) + 1)
        for span_start, _, span_end in spans:
            if span_start < end and start < span_end:
                start = min(start, span_start)
                end = max(end, span_end)
        return example, start, end

    def _in_place_of(
        self, example: _Example, start: int, end: int, replacement: str, tags: list[int]
    ) -> tuple[str, list[int]]:
        suffix = self._random.choice(
            (
                "",
                "",
                "",
                ".",
                ",",
                self._random.choice("!#$%&*;?") * self._random.randint(1, 3),
            )
        )
        offset = self._random.randint(0, max(_WINDOW_SIZE - len(replacement), 0))
        before = _slice_example(example, start - offset, start)
        after = _slice_example(example, end, end + _WINDOW_SIZE)
        text = before[0] + replacement + suffix + after[0]
        return (
            text[:_WINDOW_SIZE],
            (before[1] + tags + [0] * len(suffix) + after[1])[:_WINDOW_SIZE],
        )


def _slice_example(example: _Example, start: int, end: int) -> tuple[str, list[int]]:
    """Return a slice of the text and its tags, padding out-of-bounds positions with spaces."""
    text, spans = example
    tags = [0] * (end - start)
    for span_start, kind, span_end in spans:
        for position in range(max(span_start, start), min(span_end, end)):
            tags[position - start] = 2 * kind + 1 + (position > span_start)
    return (" " * -min(start, 0) + text[max(start, 0) : max(end, 0)]).ljust(
        end - start
    ), tags
