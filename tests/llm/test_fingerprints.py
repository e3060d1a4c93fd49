"""Tests for quartile digests and their differences against pure-Python reference implementations."""

import math
import zlib
from itertools import combinations

from curbside.llm.fingerprints import (
    MAX_DISTANCE,
    digest_difference,
    digest_likeness,
    quartile_digest,
)
from curbside.operators.frames import local_frame
from tests.llm.support import EDGE_CASE_TEXTS, apply_to_texts, generate_text

MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xCC9E2D51)


def plain_digest(text: str | None) -> str:
    data, counts = (text or "").encode(), [0] * 256
    padded = bytes(4) + data
    for offset, current_byte in enumerate(data):
        for (a, b), multiplier in zip(
            combinations(padded[offset : offset + 4], 2), MULTIPLIERS, strict=True
        ):
            counts[((a << 16 | b << 8 | current_byte) * multiplier % 2**32) >> 24] += 1
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    body = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    ratios = [16 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]]
    return (
        bytes(
            [zlib.crc32(data) % 256, int(math.log(len(data) + 1, 1.3)), *ratios]
        ).hex()
        + f"{int(body, 4):0128x}"
    )


def reference_difference(left: str, right: str) -> int:
    pairs = list(zip(bytes.fromhex(left), bytes.fromhex(right), strict=True))
    checksum_diff, *header_diffs = (abs(a - b) for a, b in pairs[:4])
    body_diff = sum(
        (0, 1, 2, 6)[abs((a >> bit & 3) - (b >> bit & 3))]
        for a, b in pairs[4:]
        for bit in (0, 2, 4, 6)
    )
    return min(
        bool(checksum_diff)
        + sum(d if d < 2 else 12 * d - 11 for d in header_diffs)
        + body_diff,
        MAX_DISTANCE,
    )


def apply_to_pairs(spark, function, pairs) -> list:
    return [
        row[0]
        for row in local_frame(spark, pairs, "a string, b string")
        .select(function("a", "b"))
        .collect()
    ]


def test_digest_matches_reference_implementation(spark, dice):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        *(generate_text(dice, num_words) for num_words in (3, 50, 8_000)),
    ]
    assert apply_to_texts(spark, quartile_digest, texts) == list(
        map(plain_digest, texts)
    )
    assert plain_digest(None) == "0" * 136
    assert apply_to_texts(spark, quartile_digest, []) == []


def test_difference_matches_reference_implementation(spark, dice):
    digests = [
        plain_digest(generate_text(dice, num_words))
        for num_words in (0, 1, 60, 60, 80, 900)
    ]
    pairs = [(left, right) for left in digests for right in digests]
    expected = [reference_difference(*pair) for pair in pairs]
    assert apply_to_pairs(spark, digest_difference, [*pairs, (None, digests[0])]) == [
        *expected,
        None,
    ]
    assert {0, MAX_DISTANCE} < set(expected)


def test_similarity_decreases_as_more_text_is_replaced(spark, dice):
    text = generate_text(dice, 400)
    replacement = generate_text(dice, 800)
    variants = [
        text[:n] + replacement[: len(text) - n]
        for n in (len(text), len(text) - 50, len(text) // 2, 0)
    ]
    digests = apply_to_texts(spark, quartile_digest, variants)
    identical, minor_edit, half_replaced, fully_replaced = apply_to_pairs(
        spark, digest_likeness, [(digests[0], digest) for digest in digests]
    )
    assert 1 == identical > minor_edit > half_replaced > fully_replaced >= 0
