"""Shared classifier training utilities: bounded sampling of labelled texts and an optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, octet_length, xxhash64

from curbside.llm.texts import TokenizedTexts, decoded, map_texts
from curbside.operators.frames import local_frame
from curbside.workspace import materialize

_MINHASH_SIZE = 8
# One odd multiplier per shingle position, so the hash depends on word order.
_SHINGLE_HASH_MULTIPLIERS = (
    0x2545F4914F6CDD1D,
    0x5851F42D4C957F2D,
    0x14057B7EF767814F,
    0x27BB2EE687B0B0FD,
)


def sample_texts(
    candidates: DataFrame, texts: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Draw a stratified sample of distinct texts, splitting the row and byte limits equally between labels.

    Sampling is by text hash, so the result is independent of partitioning and duplicates count once. Only hashes are
    shuffled; the selected ones are broadcast to fetch their texts.

    Args:
        candidates: ``text_hash`` (the ``xxhash64`` of a text), its ``size`` in bytes and its ``label``. Rows with a
            null label or an empty or null text are dropped.
        texts: The rows to fetch from, with a ``text`` column and no ``text_hash``, ``label`` or ``weight``.
        max_texts: Maximum number of texts in the sample. Must be at least the number of distinct labels.
        max_bytes: Maximum sample size in bytes, exceeded by at most one text per label.

    Returns:
        A materialized DataFrame with the columns of ``texts`` plus ``text_hash``, ``label`` and ``weight``, the number
        of distinct texts with that label that the row represents.
    """
    candidates = candidates.where("label IS NOT NULL AND size > 0").select(
        "text_hash", "size", "label"
    )
    candidates = materialize(candidates.distinct(), "sample-offers")
    counts = dict(candidates.groupBy("label").count().limit(max_texts + 1).collect())
    if len(counts) > max_texts:
        raise ValueError(
            f"there are more labels than the {max_texts} texts that the sample may hold"
        )
    num_labels = max(len(counts), 1)
    quota = max_texts // num_labels

    # Prefilter each label to about twice its quota, so the number of hashes collected does not grow with the input.
    label_type = candidates.schema["label"].dataType.simpleString()
    counts_df = local_frame(
        candidates.sparkSession, counts.items(), f"label {label_type}, offered long"
    )
    is_candidate = is_bottom_k_candidate(col("text_hash"), quota, col("offered"))
    prefiltered = candidates.join(broadcast(counts_df), "label").where(is_candidate)
    selected = []
    for label, group in (
        prefiltered.toArrow().to_pandas().sort_values("text_hash").groupby("label")
    ):
        hashes = group["text_hash"][
            group["size"].cumsum() - group["size"] < max_bytes / num_labels
        ].head(quota)
        selected += [
            (text_hash, label, counts[label] / len(hashes)) for text_hash in hashes
        ]
    selected = local_frame(
        candidates.sparkSession,
        selected,
        f"text_hash long, label {label_type}, weight double",
    )

    sample = texts.withColumn("text_hash", xxhash64("text")).join(
        broadcast(selected), "text_hash"
    )
    return materialize(sample.dropDuplicates(["text_hash", "label"]), "sample")


def deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Remove near-duplicate texts within each label, so they do not count as independent evidence.

    Matching is approximate, using a bottom-k MinHash signature of four-word shingles. A text is dropped if more than
    half of its signature appears in the signatures of texts with a lower ``text_hash``.
    """

    def compute_minhash(texts: list[bytes]) -> list[np.ndarray]:
        words = TokenizedTexts(decoded(texts))
        word_hashes = words.identities().view(np.int64)
        shingles = sum(
            np.roll(word_hashes, -offset) * factor
            for offset, factor in enumerate(_SHINGLE_HASH_MULTIPLIERS)
        )
        shingles_by_text = np.split(shingles, np.cumsum(words.counts[:-1]))
        return [
            np.unique(hashes[: 1 - len(_SHINGLE_HASH_MULTIPLIERS)])[:_MINHASH_SIZE]
            for hashes in shingles_by_text
        ]

    signatures = sample.select(
        "label",
        "text_hash",
        explode(map_texts("text", compute_minhash, "array<long>")).alias("run"),
    )
    signatures = signatures.toArrow().to_pandas().sort_values("text_hash")
    overlap = (
        signatures.duplicated(["label", "run"]).groupby(signatures["text_hash"]).mean()
    )
    duplicates = local_frame(
        sample.sparkSession, zip(overlap.index[overlap > 0.5]), "text_hash long"
    )
    return sample.join(broadcast(duplicates), "text_hash", "anti")


def is_bottom_k_candidate(hash_col: Column, k: int, count: Column | int) -> Column:
    """Return whether a 64-bit hash could be among the ``k`` lowest of ``count``. About twice as many pass."""
    return (hash_col / 2.0**64 + 0.5) * count < 2 * k + 50


def to_sample_candidates(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the ``text_hash`` and ``size`` columns that :func:`sample_texts` expects."""
    return texts.withColumns(
        {"text_hash": xxhash64("text"), "size": octet_length("text")}
    ).drop("text")


class Adam:
    """Gradient descent with per-weight step sizes (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights = weights
        self._mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self._square = {name: np.zeros_like(values) for name, values in weights.items()}
        self._steps = 0

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        """Apply one gradient update to the weights."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment = self._mean[name]
            second_moment = self._square[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.02 * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.98**self._steps)) + 1e-8
            self.weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
