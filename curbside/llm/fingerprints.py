"""Quartile digests: fixed-size, locality-sensitive text fingerprints.

A five-byte window slides over the text. Six triplets from each window are hashed into buckets, and the digest stores
only the quartile of each bucket's count, along with the text length (Oliver, Cheng and Chen, "TLSH: A Locality
Sensitive Hash", 2013). This module uses a custom hash function, so its digests are incompatible with other tools.

A digest is 136 hexadecimal digits: one byte each for a checksum, the length code and the two quartile ratios, then two
bits per bucket.
"""

from __future__ import annotations

import math
import zlib
from itertools import combinations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    conv,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    shiftright,
    sign,
    substring,
    transform,
    when,
    zip_with,
)

from curbside.llm.texts import map_texts

NUM_BUCKETS = 256
WINDOW_SIZE = 5
MAX_DISTANCE = 600
"""Distances are capped at this value. Unrelated digests score 420 or more."""

_HEADER_DIGITS = 8
_LENGTH_STEP = 1.3
_SLICE_BYTES = 1 << 14
_LOW_BITS_MASK = 0x55555555

# Each triplet is the last byte of the window plus the two earlier bytes at these offsets.
_TRIPLET_OFFSETS = np.array(list(combinations(range(WINDOW_SIZE - 1), 2))).T
# One odd multiplier per offset pair, so that the same bytes at different offsets hash to different buckets.
_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xCC9E2D51], np.uint32
)[:, None]


def quartile_digest(text: Column | str) -> Column:
    """Compute a deterministic digest of the full text. Null is treated as an empty string.

    There is no minimum length: the input is left-padded with zero bytes, and an empty string gives all zeros. Long
    texts are processed in chunks to bound memory use.
    """
    return map_texts(text, lambda texts: [_digest(data) for data in texts], "string")


def digest_difference(first: Column | str, second: Column | str) -> Column:
    """Return the distance between two digests, from 0 (identical) to ``MAX_DISTANCE``; null if either is null.

    Each bucket adds the absolute difference of its quartile codes, or 6 for opposite extremes. The length code and each
    quartile ratio add 1 for the first unit of difference and 12 for each additional unit. A checksum mismatch adds 1.
    """

    def header_diff(index: int) -> Column:
        return F.abs(
            _number(first, lit(2 * index + 1), 2)
            - _number(second, lit(2 * index + 1), 2)
        )

    def parse_body(digest: Column | str) -> Column:
        positions = sequence(
            lit(_HEADER_DIGITS + 1), lit(_HEADER_DIGITS + NUM_BUCKETS // 2), lit(8)
        )
        return transform(positions, lambda position: _number(digest, position, 8))

    header = sign(header_diff(0)).cast("long")
    for diff in map(header_diff, (1, 2, 3)):
        header += greatest(diff, 12 * diff - 11)
    total = aggregate(
        zip_with(parse_body(first), parse_body(second), _bucket_distance),
        header,
        lambda acc, x: acc + x,
    )
    return when(
        isnotnull(first) & isnotnull(second), least(total, lit(MAX_DISTANCE))
    ).cast("int")


def digest_likeness(first: Column | str, second: Column | str) -> Column:
    """Return the similarity of two digests, from 0 to 1 (identical); null if either is null."""
    return 1.0 - digest_difference(first, second) / float(MAX_DISTANCE)


def _number(digest: Column | str, position: Column, num_digits: int) -> Column:
    return conv(substring(digest, position, num_digits), 16, 10).cast("long")


def _bucket_distance(first: Column, second: Column) -> Column:
    """Sum the distances between the sixteen pairs of two-bit codes packed in two 32-bit words."""
    low = first.bitwiseXOR(second).bitwiseAND(_LOW_BITS_MASK)
    high = shiftright(first.bitwiseXOR(second), 1).bitwiseAND(_LOW_BITS_MASK)
    both = low.bitwiseAND(high)
    # Where both bits differ, the codes are either 1 and 2, or 0 and 3.
    middle = both.bitwiseAND(first.bitwiseXOR(shiftright(first, 1)))
    return (
        bit_count(low)
        + 2 * bit_count(high)
        + 3 * bit_count(both)
        - 5 * bit_count(middle)
    )


def _digest(data: bytes) -> str:
    counts = _bucket_counts(data)
    quartiles = np.sort(counts)[NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    codes = np.searchsorted(quartiles, counts).astype(np.uint8)
    body = codes[0::4] << 6 | codes[1::4] << 4 | codes[2::4] << 2 | codes[3::4]
    lower, median, upper = quartiles.tolist()
    ratios = [16 * quartile // max(upper, 1) for quartile in (lower, median)]
    header = bytes(
        [zlib.crc32(data) & 0xFF, int(math.log(len(data) + 1, _LENGTH_STEP)), *ratios]
    )
    return (header + body.tobytes()).hex()


def _bucket_counts(data: bytes) -> np.ndarray:
    padded = np.frombuffer(bytes(WINDOW_SIZE - 1) + data, np.uint8)
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for start in range(0, len(data), _SLICE_BYTES):
        chunk = padded[start : start + _SLICE_BYTES + WINDOW_SIZE - 1].astype(np.uint32)
        windows = np.ndarray(
            (WINDOW_SIZE, len(chunk) - WINDOW_SIZE + 1),
            np.uint32,
            chunk,
            strides=chunk.strides * 2,
        )
        triplets = windows[_TRIPLET_OFFSETS[0]]
        triplets <<= 8
        triplets |= windows[_TRIPLET_OFFSETS[1]]
        triplets <<= 8
        triplets |= windows[-1]
        triplets *= _MULTIPLIERS
        triplets >>= 24
        counts += np.bincount(triplets.ravel(), minlength=NUM_BUCKETS)
    return counts
