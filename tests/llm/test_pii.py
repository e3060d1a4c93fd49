"""Tests for PII detection and redaction. All addresses, card numbers and phone numbers are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.llm.chains import PackedSequences
from curbside.llm.pii import (
    SpanTagger,
    bootstrap_tagger,
    find_personal_data,
    fit_tagger,
    network,
    redact,
)
from curbside.llm.pii.patterns import match_patterns
from curbside.llm.pii.tagger import (
    CONTEXT_SIZE,
    WINDOW_STRIDE,
    NUM_SYMBOLS,
    NUM_TAGS,
    encode,
)
from curbside.operators.frames import local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    documents,
    generate_text,
    with_conflicting_columns,
)

PLAIN_PII = {
    "email": "ann.lee7@mail.example.org",
    "ip": "192.0.2.17",
    "card": "4111111111111111",
    "phone": "+1 (202) 555-0143",
}
OBFUSCATED_PII = [
    ("email", "bako [at] example [dot] org"),
    ("email", "josé.bako@example.org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("card", "4111.1111.1111.1111"),
    ("phone", "(202) 555-0143"),
]


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    candidates = [
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        (match.start(), kind, match.end())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, rng.randint(0, 40))} {pii} {generate_text(rng, 30)}"
        for pii in [*PLAIN_PII.values(), ""] * 20
    ]
    return bootstrap_tagger(
        with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS, texts[0]]))
    )


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                *PLAIN_PII.values(),
                *"@.- +(\né٣a0",
                "a@b.-",
                "255",
                "256",
                "0001",
                ".1",
                "0" * 6,
            ]
        )
    )
)
def test_patterns_match_reference_implementation(fragments):
    assert match_patterns("".join(fragments)) == reference_spans("".join(fragments))


def test_patterns_scan_long_character_runs_in_linear_time():
    assert (
        match_patterns(
            "a" * 500_000 + " @ " + "1" * 500_000 + " " + "9" * 5_000 + ".1.1.1"
        )
        == []
    )


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in network.init_weights(5, 3, rng).items()
    }
    symbols = rng.integers(5, size=(7, 4))
    output_gradient = rng.normal(size=(7, 3, 4))
    scores, backpropagate = network.tag_scores_with_backward(weights, symbols)
    assert scores == pytest.approx(network.tag_scores(weights, symbols))
    gradients = backpropagate(output_gradient)
    for name, values in weights.items():
        perturbation = 1e-6 * rng.normal(size=values.shape)
        score_delta = (
            network.tag_scores(weights | {name: values + perturbation}, symbols)
            - scores
        )
        assert (score_delta * output_gradient).sum() == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-3
        )


@pytest.mark.parametrize("share_outside", [0.3, 0.6, 0.8])
def test_pruned_search_matches_full_viterbi_decoding(dice, share_outside):
    rng = np.random.default_rng(2)
    text = generate_text(dice, 150, "ba 12 @ x ( zu")
    weights = network.init_weights(NUM_SYMBOLS, NUM_TAGS, rng) | {
        "transitions": rng.normal(0, 0.05, (NUM_TAGS, NUM_TAGS))
    }
    padded = encode(" " * CONTEXT_SIZE + text + " " * (WINDOW_STRIDE + CONTEXT_SIZE))
    windows = [
        padded[start : start + WINDOW_STRIDE + 2 * CONTEXT_SIZE, None]
        for start in range(0, len(text), WINDOW_STRIDE)
    ]
    scores = np.concatenate(
        [
            network.tag_scores(weights, window)[CONTEXT_SIZE:-CONTEXT_SIZE, :, 0]
            for window in windows
        ]
    )
    scores = scores[: len(text)]
    weights["tag_bias"][0] = np.quantile(
        scores[:, 1:].max(axis=1) - scores[:, 0], share_outside
    )
    scores[:, 0] += weights["tag_bias"][0]
    scores[0] += weights["transitions"][0]
    scores[-1] += weights["transitions"][:, 0]
    expected_kinds = (
        PackedSequences(np.array([len(text)])).best_labels(
            scores, weights["transitions"]
        )
        - 1
    ) // 2

    actual_kinds = np.full(len(text), -1)
    for start, kind, end in SpanTagger(weights).tag(["another text", text])[1]:
        actual_kinds[start:end] = kind
    assert actual_kinds.tolist() == expected_kinds.tolist()
    assert -1 == expected_kinds.min() < expected_kinds.max()


def test_tagger_detects_plain_and_obfuscated_pii(spark, tagger):
    cases = [*PLAIN_PII.items(), *OBFUSCATED_PII]
    actual = apply_to_texts(
        spark,
        lambda text: find_personal_data(text, tagger),
        [f"😀 bako {pii} ritu" for _, pii in cases],
    )
    expected = [
        [(kind, 7, 7 + len(pii), pii in PLAIN_PII.values(), True)]
        for kind, pii in cases
    ]
    expected[cases.index(OBFUSCATED_PII[1])].append(
        ("email", 7 + len("josé"), 7 + len(OBFUSCATED_PII[1][1]), True, False)
    )
    assert [[tuple(span) for span in spans] for spans in actual] == expected


def test_spans_are_not_split_at_window_boundaries(tagger, dice):
    filler, (_, pii) = generate_text(dice, 200), OBFUSCATED_PII[0]
    offsets = range(WINDOW_STRIDE - len(pii) - 2, WINDOW_STRIDE + 2)
    spans = tagger.tag([f"{filler[:offset]} {pii} {filler}" for offset in offsets])
    assert spans == [[(offset + 1, 0, offset + 1 + len(pii))] for offset in offsets]


def test_redaction_preserves_non_pii_text(spark, tagger, dice):
    long_text = generate_text(dice, 60_000)
    clean_texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "On 2022-04-05 11:13:56 ba 4111111111111112 ko 1,234,567,890 at 999.1.1.1",
    ]
    redactions = {
        f"{long_text} {PLAIN_PII['ip']}": f"{long_text} [IP]",
        "ba +4111 1111 1117 ko (202) 555-0143.": "ba [PHONE] ko [PHONE].",
    }
    assert apply_to_texts(
        spark, lambda text: redact(text, tagger), [*clean_texts, *redactions]
    ) == [*clean_texts, *redactions.values()]


def test_tagger_learns_from_labelled_spans(spark, dice):
    rows = [
        (
            f"ba #{n}# {generate_text(dice, 9)}",
            [("phone", 3, 14), ("other", 0, 1), None],
        )
        for n in range(10**8, 10**8 + 20)
    ]
    labelled_df = local_frame(
        spark,
        [*rows, (None, None)],
        "text string, spans array<struct<kind string, start int, end int>>",
    )
    tagger = fit_tagger(with_conflicting_columns(labelled_df), steps=100)
    assert apply_to_texts(
        spark, lambda text: redact(text, tagger), ["ko #202555014# tu"]
    ) == ["ko [PHONE] tu"]


def test_patterns_apply_without_training_data(spark):
    tagger = bootstrap_tagger(documents(spark, []))
    assert apply_to_texts(
        spark, lambda text: redact(text, tagger), [PLAIN_PII["card"], "ba"]
    ) == ["[CARD]", "ba"]
    assert (
        apply_to_texts(spark, lambda text: find_personal_data(text, tagger), []) == []
    )
