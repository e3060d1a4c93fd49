"""Tests for shared operator helpers: text batching, prefix sums, sampling and linear-chain inference."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unhex

from curbside.llm.chains import PackedSequences
from curbside.llm.ordering import with_prefix_sum
from curbside.llm.texts import TokenizedTexts, decoded, map_texts
from curbside.llm.training import to_sample_candidates, sample_texts
from curbside.operators.frames import local_frame
from tests.llm.support import apply_to_texts, with_conflicting_columns
from tests.support import sort_rows, collect_sorted_rows


def test_map_texts_preserves_row_order_when_batching_by_length(spark, dice):
    texts = [None, *("x" * dice.randrange(30) for _ in range(50))]
    lengths = apply_to_texts(
        spark,
        lambda text: map_texts(text, lambda chunk: list(map(len, chunk)), "int", 40),
        texts,
    )
    assert lengths == [len(text or "") for text in texts]


def test_map_texts_handles_invalid_utf8(spark):
    invalid_utf8 = unhex(lit("61ff62")).cast("string")
    assert (
        spark.range(1).select(map_texts(invalid_utf8, decoded, "string")).first()[0]
        == "a�b"
    )


def test_token_hash_ignores_position_and_case():
    tokens = TokenizedTexts(["Élan, vital", "", "12 élan élans"])
    token_hashes = tokens.identities()
    prefix_hashes = tokens.prefixes(4)
    assert tokens.counts.tolist() == [2, 0, 2]
    assert token_hashes[0] == token_hashes[2] != token_hashes[3]
    assert prefix_hashes[0] == prefix_hashes[3] != prefix_hashes[1]


def test_prefix_sum_spans_blocks_with_null_groups_and_ties(spark, dice):
    rows = [
        (
            dice.choice(["hot", "hot", "a", None]),
            dice.randrange(20),
            dice.choice([None, 1, 5]),
        )
        for _ in range(150)
    ]
    df = with_conflicting_columns(
        local_frame(spark, rows, "g string, place int, amount int")
    )
    result_df = with_prefix_sum(
        df, ["g"], ["place", "amount"], col("amount"), "before", block_bits=3
    )
    totals, expected = {}, []
    for group, position, amount in sort_rows(rows):
        expected.append((group, position, amount, totals.get(group, 0)))
        totals[group] = totals.get(group, 0) + (amount or 0)
    assert result_df.columns == [*df.columns, "before"]
    assert (
        collect_sorted_rows(result_df.select("g", "place", "amount", "before"))
        == expected
    )


def test_sample_respects_limits_and_stratifies_by_label(spark):
    df = spark.range(3_000).selectExpr(
        "lpad(id % 1000, 10, '0') AS text",
        "if(id % 1000 < 5, 'rare', 'usual') AS label",
    )

    def get_sample_stats(max_texts: int, max_bytes: int) -> list[tuple]:
        sample = sample_texts(
            to_sample_candidates(df), df.select("text"), max_texts, max_bytes
        )
        return collect_sorted_rows(
            sample.groupBy("label").agg(count("*"), F.round(F.sum("weight")))
        )

    assert get_sample_stats(40, 10**6) == [("rare", 5, 5), ("usual", 20, 995)]
    assert get_sample_stats(40, 140) == [("rare", 5, 5), ("usual", 7, 995)]


def test_chain_inference_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5, 3])
    transitions = rng.normal(size=(3, 3))
    scores = rng.normal(size=(lengths.sum(), 3))
    labels = rng.integers(3, size=lengths.sum())
    marginals = np.zeros_like(scores)
    best_labels = []
    expected_transition_grad = np.zeros((3, 3))
    for indices in np.split(np.arange(len(scores)), np.cumsum(lengths)[:-1]):
        paths = [np.array(path, int) for path in product(range(3), repeat=len(indices))]
        path_weights = np.exp(
            [
                scores[indices, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        best_labels += paths[path_weights.argmax()].tolist()
        for path, probability in zip(
            paths, path_weights / path_weights.sum(), strict=True
        ):
            marginals[indices, path] += probability
            np.add.at(expected_transition_grad, (path[:-1], path[1:]), probability)
        for pair in pairwise(labels[indices]):
            expected_transition_grad[pair] -= 1

    sequences = PackedSequences(lengths)
    score_grad, transition_grad = sequences.gradients(scores, transitions, labels)
    assert sequences.best_labels(scores, transitions).tolist() == best_labels
    assert sequences.marginals(scores, transitions) == pytest.approx(marginals)
    assert score_grad == pytest.approx(marginals - np.eye(3)[labels])
    assert transition_grad == pytest.approx(expected_transition_grad)
