"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored per language from its prefixes, suffixes, character trigrams and lexicon membership.
Learned transition weights penalise language switches, and forward-backward computes each word's probabilities given
the whole text (King and Abney, "Labeling the Languages of Words in Mixed-Language Documents", 2013).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, explode, make_valid_utf8, row_number

from curbside.llm.chains import PackedSequences
from curbside.llm.texts import (
    TokenizedTexts,
    decoded,
    map_texts,
    segment_positions,
    split_segments,
    sum_segments,
)
from curbside.llm.training import to_sample_candidates, sample_texts

UNDETERMINED = "und"
MAX_SAMPLE_TEXTS = 4_000
MAX_SAMPLE_BYTES = 8 << 20

MAX_LEXICON_WORDS = 1_000
"""Maximum lexicon size per language. Words are ranked by document frequency in the language's sample."""

_FEATURE_HASH_BITS = 17
_AFFIX_LENGTHS = (1, 2, 3, 4)
_TRAINING_STEPS = 200
_TRAINING_BATCH_SIZE = 48
_RESULT_SCHEMA = "struct<lang: string, score: double, segments: array<struct<lang: string, start: long, end: long>>>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF for language identification. Each matrix has one column per language.

    Attributes:
        languages: Language labels, in column order.
        spelling: Weights of the hashed affix and trigram features.
        lexicon: Sorted hashes of the words across all lexicons.
        listed: Lexicon membership of each of those words, with a final row of zeros for out-of-vocabulary words.
        listing: Weights of the lexicon membership features.
        transitions: Transition weights between languages.
    """

    languages: list[str]
    spelling: np.ndarray
    lexicon: np.ndarray
    listed: np.ndarray
    listing: np.ndarray
    transitions: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Predict the language of every word in a text of any length, without a shuffle.

        Returns:
            A struct of ``lang``, the language with the highest expected word count (ties go to the first); ``score``,
            its expected fraction of the words; and ``segments``, the spans of words in one ``lang`` with ``start`` and
            ``end`` offsets (code points, end-exclusive). Returns ``und``, 0 and no segments if the text is null or has
            no letters, or if the model has no languages.
        """
        return map_texts(
            text,
            lambda texts: self._identify(decoded(texts)),
            _RESULT_SCHEMA,
            chunk_bytes=1 << 20,
        )

    def _identify(self, texts: list[str]) -> list[tuple]:
        unknown = (UNDETERMINED, 0.0, [])
        if not self.languages:
            return [unknown] * len(texts)
        words = TokenizedTexts(texts)
        marginals = PackedSequences(words.counts).marginals(
            _Features(words, self).scores(), self.transitions
        )
        scores = (
            sum_segments(marginals, words.counts) / np.maximum(words.counts, 1)[:, None]
        )
        results = zip(
            texts,
            scores.argmax(axis=1),
            scores.max(axis=1),
            self._segments(words, marginals),
            strict=True,
        )
        return [
            (
                (self.languages[label], min(score, 1.0), segments)
                if any(map(str.isalpha, text))
                else unknown
            )
            for text, label, score, segments in results
        ]

    def _segments(
        self, words: TokenizedTexts, marginals: np.ndarray
    ) -> list[list[tuple]]:
        word_doc_ids = np.repeat(np.arange(len(words.counts)), words.counts)
        run_keys = word_doc_ids * len(self.languages) + marginals.argmax(axis=1)
        first = np.flatnonzero(np.diff(run_keys, prepend=-1))
        last = np.flatnonzero(np.diff(run_keys, append=-1))
        doc_ids, labels = np.divmod(run_keys[first], len(self.languages))
        starts = words.starts[first] - words.text_starts[doc_ids]
        ends = words.ends[last] - words.text_starts[doc_ids]
        segments = zip(
            [self.languages[label] for label in labels],
            starts.tolist(),
            ends.tolist(),
            strict=True,
        )
        return split_segments(
            list(segments), np.bincount(doc_ids, minlength=len(words.counts))
        )


def fit_language_model(
    documents: DataFrame,
    sample_size: int = MAX_SAMPLE_TEXTS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
) -> LanguageModel:
    """Train a word-level language identifier on documents with ``text`` and ``lang`` columns.

    Labels are per document, so the CRF is trained on concatenated passages from different documents, where
    the language of every word is known. Spark takes a sample balanced across languages and builds the lexicons
    from it. The sample is then collected to the driver for training, which is deterministic.

    Rows with a null language or a null or empty text are dropped, and texts are deduplicated per language.
    Other columns are ignored. With no training data, the model always predicts ``und``.

    Args:
        documents: The labelled texts.
        sample_size: Maximum number of texts in the training sample.
        sample_bytes: Maximum size of the training sample, in bytes of text.
    """
    texts = documents.select(
        col("text").cast("string"), col("lang").cast("string").alias("label")
    )
    sample = sample_texts(
        to_sample_candidates(texts), texts.select("text"), sample_size, sample_bytes
    )
    examples: dict[str, list[str]] = {}
    for label, _, text in sorted(
        sample.select("label", "text_hash", make_valid_utf8("text")).collect()
    ):
        examples.setdefault(label, []).append(text)
    languages, count = list(examples), len(examples)

    entries = _lexicon_entries(sample).collect()
    lexicon, rows = np.unique(
        np.array([entry.word for entry in entries], np.int64), return_inverse=True
    )
    membership = np.zeros((len(lexicon) + 1, count), np.float32)
    membership[rows, [languages.index(entry.label) for entry in entries]] = 1
    ngram_weights, lexicon_weights, transitions = (
        np.zeros((size, count), np.float32)
        for size in (1 << _FEATURE_HASH_BITS, count, count)
    )
    model = LanguageModel(
        languages, ngram_weights, lexicon, membership, lexicon_weights, transitions
    )
    if count > 1:
        _train(model, list(examples.values()))
    return model


class _Features:
    """Features for a batch of words, computed once per distinct word."""

    def __init__(self, words: TokenizedTexts, model: LanguageModel) -> None:
        self._model = model
        encoded = pa.array(words.identities().view(np.int64)).dictionary_encode()
        self._kinds = encoded.indices.to_numpy()
        word_hashes = encoded.dictionary.to_numpy()
        word_indices = np.empty(len(word_hashes), np.intp)
        word_indices[self._kinds] = np.arange(len(self._kinds))

        affixes = [
            fn(length, word_indices)
            for fn in (words.prefixes, words.suffixes)
            for length in _AFFIX_LENGTHS
        ]
        self._affixes = _feature_indices(~np.array(affixes))
        self._lengths = (words.ends - words.starts)[word_indices]
        centres = np.repeat(
            words.starts[word_indices], self._lengths
        ) + segment_positions(self._lengths)
        self._trigrams = _feature_indices(words.hash(centres - 1, centres + 2))

        rows = np.searchsorted(model.lexicon, word_hashes)
        self._listed = model.listed[
            np.where(np.append(model.lexicon, 0)[rows] == word_hashes, rows, -1)
        ]

    def scores(self) -> np.ndarray:
        """Return each word's emission score for each language."""
        ngram_weights = self._model.spelling
        scores = sum_segments(ngram_weights.take(self._trigrams, axis=0), self._lengths)
        scores += (
            ngram_weights.take(self._affixes, axis=0).sum(axis=0)
            + self._listed @ self._model.listing
        )
        return scores.take(self._kinds, axis=0)

    def gradients(
        self, score_grad: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate ``score_grad``. Return the active n-gram indices, their gradient and the lexicon gradient."""
        word_grad = _sum_by_group(self._kinds, score_grad, len(self._lengths))
        active_indices, inverse = np.unique(
            np.concatenate([self._trigrams, *self._affixes]), return_inverse=True
        )
        ngram_grad = np.concatenate(
            [
                np.repeat(word_grad, self._lengths, axis=0),
                *[word_grad] * len(self._affixes),
            ]
        )
        return (
            active_indices,
            _sum_by_group(inverse, ngram_grad, len(active_indices)),
            self._listed.T @ word_grad,
        )


def _feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FEATURE_HASH_BITS)).astype(np.intp)


def _sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T]
    )


def _lexicon_entries(sample: DataFrame) -> DataFrame:
    def hash_distinct_words(texts: list[bytes]) -> list[np.ndarray]:
        words = TokenizedTexts(decoded(texts))
        return [
            np.unique(ids)
            for ids in np.split(
                words.identities().view(np.int64), np.cumsum(words.counts[:-1])
            )
        ]

    doc_words = sample.select(
        "label",
        explode(map_texts("text", hash_distinct_words, "array<long>")).alias("word"),
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(desc("count"), "word"))
    ranked = (
        doc_words.groupBy("label", "word")
        .count()
        .filter("count > 2")
        .withColumn("rank", rank)
    )
    return ranked.filter(col("rank") <= MAX_LEXICON_WORDS)


def _train(model: LanguageModel, examples: list[list[str]]) -> None:
    """Fit the model's weights in place with sparse AdaGrad, updating only the features active in each batch."""
    rng = np.random.default_rng(0)
    params = (model.spelling, model.listing, model.transitions)
    squared_grad_sums = [np.full(param.shape, 1.0, np.float32) for param in params]
    for _ in range(_TRAINING_STEPS):
        passages_per_sequence = rng.integers(1, 4, _TRAINING_BATCH_SIZE)
        labels = rng.integers(len(examples), size=passages_per_sequence.sum())
        words = TokenizedTexts(
            [_sample_passage(examples[label], rng) for label in labels]
        )
        features = _Features(words, model)
        batch = PackedSequences(sum_segments(words.counts, passages_per_sequence))
        word_labels = np.repeat(labels, words.counts)
        score_grad, transition_grad = batch.gradients(
            features.scores(), model.transitions, word_labels
        )
        active_indices, ngram_grad, lexicon_grad = features.gradients(score_grad)
        updates = (
            (active_indices, ngram_grad, 0.08),
            (..., lexicon_grad, 0.08),
            (..., transition_grad, 0.4),
        )
        for param, squared_grad_sum, (rows, gradient, lr) in zip(
            params, squared_grad_sums, updates, strict=True
        ):
            squared_grad_sum[rows] += gradient**2
            param[rows] -= lr * gradient / np.sqrt(squared_grad_sum[rows])


def _sample_passage(texts: list[str], rng: np.random.Generator) -> str:
    """Sample a short passage from a random text, trimmed to word boundaries if it contains spaces."""
    text = texts[rng.integers(len(texts))]
    length = rng.integers(20, 300)
    start = rng.integers(max(len(text) - length, 0) + 1)
    passage = f" {text[:length + 1]} " if start == 0 else text[start : start + length]
    return passage[passage.find(" ") + 1 : passage.rfind(" ")] or passage
