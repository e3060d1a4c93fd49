"""Toxicity scoring with multiple-instance learning.

A document is a bag of sentences and is toxic if any of them is. A logistic model scores each sentence, and the scores
combine by noisy-or, ``1 - (1 - p1)(1 - p2)…`` (Viola, Platt and Zhang, "Multiple Instance Boosting", 2005). Training
uses only document labels, but the fitted model identifies the offending sentences, and a single toxic sentence is not
diluted by a long document.

Toxic labels that the text does not explain are modelled by a *leak* term, an extra factor in the product. Sentences
with none of the model's terms score 0, so length alone does not raise a clean text's score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    greatest,
    inline,
    least,
    lit,
    ln,
    octet_length,
    sign,
)

from curbside.llm.texts import (
    TokenizedTexts,
    decoded,
    map_texts,
    split_segments,
    sum_segments,
)
from curbside.llm.training import (
    Adam,
    to_sample_candidates,
    sample_texts,
    deduplicate_sample,
)

MAX_SAMPLE_TEXTS = 16_000
MAX_SAMPLE_BYTES = 48 << 20
MAX_TERMS = 5_000

_SENTENCE_END_PATTERN = re.compile(r"[.!?\n。！？](?:(?<=[\n。！？])\s*|\s+)")
_STEM_LENGTH = 5
_BIGRAM_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_TERMS_PER_WORD = 3
_TRAINING_STEPS = 400
_L1_PENALTY = 0.6
_MIN_EVIDENCE = 3.0

# Terms with at least this fraction of the top term's log-likelihood ratio are exempt from the L1 penalty.
# The threshold grows with the number of labelled texts and is clipped to these bounds.
_STRONG_SHARE, _STRONG_BOUNDS = 0.25, (12.0, 40.0)

# A stem is counted once per distinct word form, up to this many times per text.
_MAX_FORMS = 3

# Minimum effect size. In a large sample even very common words are significant, but too weak to explain a label.
_MIN_RATE_RATIO = 2.0

# With a higher bias, a term could flag a sentence with a near-zero weight and so avoid the L1 penalty.
_MAX_BIAS = -3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted noisy-or toxicity model.

    Attributes:
        terms: Hashed words, stems and bigrams.
        weights: Each term's contribution to the log-odds of a sentence that contains it.
        bias: Intercept of the sentence log-odds.
        leak: Negative log-probability that a text with only harmless sentences is labelled clean.
    """

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def assess(self, text: Column | str, threshold: float = 0.5) -> Column:
        """Score a whole text of any length, without a shuffle.

        Returns:
            A struct of ``score``, the probability that the text is toxic, and ``offending``, the ``start``, ``end``
            (code points, exclusive) and ``score`` of the sentences that reach ``threshold``. If the text reaches it
            but no sentence does, the highest-scoring sentence is listed, with ties going to the first. Nulls and
            texts without words score 0.
        """
        result_ddl = "struct<score: double, offending: array<struct<start: long, end: long, score: double>>>"
        return map_texts(
            text, lambda texts: self._assess(_Sentences(texts), threshold), result_ddl
        )

    def _assess(self, sentences: _Sentences, threshold: float) -> list[tuple]:
        sentence_ids, term_ids = sentences.occurrences(self.terms)
        hazards = np.zeros(len(sentences.starts))
        hazards[sentence_ids] = np.logaddexp(
            0,
            self.bias + np.bincount(sentence_ids, self.weights[term_ids])[sentence_ids],
        )
        total_hazards = sum_segments(hazards, sentences.counts) + self.leak * (
            sentences.counts > 0
        )
        scores = -np.expm1(-total_hazards)
        sentence_scores = -np.expm1(-hazards)
        results = [(score, []) for score in scores.tolist()]
        offsets = np.cumsum(sentences.counts) - sentences.counts
        for text_idx in np.flatnonzero((scores >= threshold) & (sentences.counts > 0)):
            probs = sentence_scores[
                offsets[text_idx] : offsets[text_idx] + sentences.counts[text_idx]
            ]
            offending = (
                np.flatnonzero(probs >= threshold)
                if probs.max() >= threshold
                else probs.argmax(keepdims=True)
            )
            for idx in offsets[text_idx] + offending:
                results[text_idx][1].append(
                    (sentences.starts[idx], sentences.ends[idx], sentence_scores[idx])
                )
        return results


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = MAX_SAMPLE_TEXTS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a sentence-level model from documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic``).

    Spark draws a class-balanced sample and selects the terms whose rates differ most between the classes. Only the
    occurrences of those terms are collected to the driver, where the fit reweights the classes to their true
    proportions.

    Labels other than 0 and 1, null ids, and null or empty texts are dropped. Exact and near-duplicate texts count once
    per label. Other columns are ignored. Without toxic examples, the model flags nothing.

    Args:
        documents: Training documents. Unlabelled ones are ignored.
        labels: Document-level toxicity labels.
        sample_size: Maximum number of texts in the training sample.
        sample_bytes: Maximum bytes of text in the training sample.
        max_terms: Maximum number of terms in the model.
    """
    texts = documents.select("doc_id", col("text").cast("string"))
    targets = (
        labels.select("doc_id", col("toxic").try_cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    sample = sample_texts(
        to_sample_candidates(texts).join(targets, "doc_id"),
        texts.select("text"),
        sample_size,
        sample_bytes,
    )
    sample = deduplicate_sample(sample)
    terms, llr = _select_discriminative_terms(sample, max_terms)

    def build_bags(chunk: list[bytes]) -> list[list[list[int]]]:
        sentences = _Sentences(chunk)
        sentence_ids, term_ids = sentences.occurrences(terms)
        matched_sentences, term_counts = np.unique(sentence_ids, return_counts=True)
        bag_sizes = np.diff(
            np.searchsorted(matched_sentences, np.cumsum(sentences.counts)), prepend=0
        )
        return split_segments(split_segments(term_ids.tolist(), term_counts), bag_sizes)

    bags = sample.select(
        "text_hash",
        "label",
        "weight",
        map_texts("text", build_bags, "array<array<int>>").alias("bag"),
    )
    weights, bias, leak = _fit_noisy_or(
        bags.toArrow().sort_by("label").sort_by("text_hash"), llr
    )
    return ToxicityModel(terms[weights != 0], weights[weights != 0], bias, leak)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, preserving all columns. Null texts are kept."""
    return documents.filter(model.assess("text", threshold)["score"] < threshold)


class _Sentences:
    """Sentence spans and hashed terms for a batch of texts. Sentences without words are dropped."""

    def __init__(self, texts: list[bytes]) -> None:
        words = TokenizedTexts(decoded(texts))
        splits = np.union1d(
            [match.end() for match in _SENTENCE_END_PATTERN.finditer(words.joined)],
            words.text_starts,
        )
        lengths = np.diff(np.searchsorted(words.starts, splits))
        starts = splits[:-1][lengths > 0]
        ends = splits[1:][lengths > 0]
        lengths = lengths[lengths > 0]
        text_bounds = np.append(words.text_starts, len(words.joined))
        self.counts = np.diff(np.searchsorted(starts, text_bounds))
        text_starts = np.repeat(text_bounds[:-1], self.counts)
        text_ends = np.repeat(text_bounds[1:] - 1, self.counts)
        self.starts = starts - text_starts
        self.ends = np.minimum(ends, text_ends) - text_starts

        # The last word of a sentence has no successor, so its bigram hash equals its word hash.
        word_hashes = words.identities()
        next_hashes = np.roll(word_hashes, -1)
        next_hashes[np.cumsum(lengths) - 1] = 0
        stem_hashes = np.where(
            words.ends - words.starts > _STEM_LENGTH,
            words.prefixes(_STEM_LENGTH),
            word_hashes,
        )
        terms = [
            word_hashes,
            stem_hashes,
            word_hashes + next_hashes * _BIGRAM_HASH_MULTIPLIER,
        ]
        self._terms = np.column_stack(terms).view(np.int64)
        self._sentence_of_word = np.repeat(np.arange(len(lengths)), lengths)
        self._word_counts = words.counts

    def term_uses(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct terms and their counts: 1, or for a stem its capped number of word forms."""
        results = []
        for text_terms in np.split(self._terms, np.cumsum(self._word_counts[:-1])):
            terms, (_, first_indices) = np.unique(text_terms), np.unique(
                text_terms[:, 0], return_index=True
            )
            form_counts = np.bincount(
                np.searchsorted(terms, text_terms[first_indices, 1]),
                minlength=len(terms),
            )
            results.append((terms, form_counts.clip(1, _MAX_FORMS)))
        return results

    def occurrences(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, index into ``terms``) matches as two parallel arrays."""
        term_ids = pc.index_in(pa.array(self._terms.ravel()), pa.array(terms))
        matches = pc.indices_nonzero(term_ids.is_valid()).to_numpy().astype(np.int64)
        stride = max(len(terms), 1)
        flat_indices = (
            self._sentence_of_word[matches // _TERMS_PER_WORD] * stride
            + term_ids.drop_null().to_numpy()
        )
        return np.divmod(np.unique(flat_indices), stride)


def _select_discriminative_terms(
    sample: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the terms that best separate toxic from clean texts, ranked by log-likelihood ratio (LLR).

    Under the null hypothesis, a rare term follows the sample's class split by bytes, and a common term its split by
    text count. Each term is tested against the closest split between those two.

    Returns:
        The top terms and their LLRs, negated for terms associated with clean texts.
    """
    size = octet_length("text")
    base_rates = sample.agg(
        avg("label"), F.sum(size * col("label")) / F.sum(size)
    ).first()
    if base_rates[0] in (None, 0, 1):
        return np.zeros(0, np.int64), np.zeros(0)

    toxic = col("toxic")
    uses = col("uses")
    texts = col("texts")
    term_uses = map_texts(
        "text",
        lambda chunk: _Sentences(chunk).term_uses(),
        "term array<long>, uses array<long>",
    )
    text_terms = sample.select("label", term_uses.alias("found")).select(
        "label", "found.*"
    )
    counts = text_terms.select("label", inline(arrays_zip("term", "uses"))).groupBy(
        "term"
    )
    counts = counts.agg(F.sum(uses * col("label")), F.sum(uses), F.count("*")).toDF(
        "term", "toxic", "uses", "texts"
    )

    expected_rate = least(
        greatest(toxic / uses, lit(min(base_rates))), lit(max(base_rates))
    )
    class_stats = [(toxic, expected_rate), (uses - toxic, 1 - expected_rate)]
    llr = sum(
        count * ln(greatest(count, lit(1)) / uses / prior)
        for count, prior in class_stats
    )
    rates = [count / prior for count, prior in class_stats]
    is_informative = (
        (texts > 1)
        & (llr > _MIN_EVIDENCE)
        & (greatest(*rates) > _MIN_RATE_RATIO * least(*rates))
    )
    ranked = counts.filter(is_informative).orderBy(llr.desc(), "term").limit(max_terms)
    top_terms = ranked.select(
        "term", (llr * sign(toxic / uses - expected_rate)).alias("evidence")
    ).toArrow()
    return top_terms["term"].to_numpy(), top_terms["evidence"].to_numpy()


def _fit_noisy_or(bags: pa.Table, llr: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Return the weights, bias and leak that maximise the L1-penalised likelihood of the labels.

    A ``bag`` lists the term indices of each sentence with at least one term. The penalty applies to terms with a low
    absolute LLR, so a toxic bag is explained by the terms it shares with other toxic bags rather than by an incidental
    rare word.
    """
    is_toxic = bags["label"].to_numpy() == 1
    if not is_toxic.any():
        return np.zeros(len(llr)), 0.0, 0.0
    sample_weights = (
        bags["weight"].to_numpy() / bags["weight"].to_numpy()[is_toxic].mean()
    )
    sentences = pc.list_flatten(bags["bag"])
    bag_ids, sentence_ids = (
        pc.list_parent_indices(arr.combine_chunks()).to_numpy()
        for arr in (bags["bag"], sentences)
    )
    term_ids = pc.list_flatten(sentences).to_numpy()

    llr_threshold = np.clip(_STRONG_SHARE * llr.max(initial=0), *_STRONG_BOUNDS)
    penalty = _L1_PENALTY * np.maximum(llr_threshold / np.abs(llr) - 1, 0)
    weights = np.clip(llr / 10, 0, 5)
    bias = np.array([-3.0])
    log_leak = np.array([-4.0])
    optimiser = Adam({"weights": weights, "bias": bias, "log_leak": log_leak})
    for step in range(_TRAINING_STEPS):
        has_active_term = np.bincount(sentence_ids, weights[term_ids] != 0) > 0
        hazards = np.logaddexp(0, bias + np.bincount(sentence_ids, weights[term_ids]))
        bag_hazards = np.clip(
            np.exp(log_leak)
            + np.bincount(bag_ids, hazards * has_active_term, len(bags)),
            1e-12,
            50,
        )
        bag_grad = sample_weights * np.where(is_toxic, -1 / np.expm1(bag_hazards), 1)
        sentence_grad = bag_grad[bag_ids] * -np.expm1(-hazards)
        weight_grad = np.bincount(term_ids, sentence_grad[sentence_ids], len(weights))

        # Orthant-wise update: a zero weight moves only if its gradient exceeds its penalty; sign flips are clipped to 0.
        orthant = np.where(
            weights != 0,
            np.sign(weights),
            -np.sign(weight_grad) * (np.abs(weight_grad) > penalty),
        )
        gradients = {
            "weights": (weight_grad + orthant * penalty) * np.abs(orthant),
            "bias": sentence_grad @ has_active_term,
            "log_leak": bag_grad.sum() * np.exp(log_leak),
        }
        optimiser.step(gradients, 0.2 * (1 - step / _TRAINING_STEPS))
        weights[weights * orthant <= 0] = 0
        np.minimum(bias, _MAX_BIAS, out=bias)
    return weights, float(bias[0]), float(np.exp(log_leak[0]))
