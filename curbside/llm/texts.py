"""Utilities for applying vectorised Python functions to a text column in size-bounded chunks."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from curbside.llm.columns import as_column

CHUNK_BYTES = 1 << 19
"""Approximate input size per kernel call, which bounds its working memory. A single text may exceed it."""

# Spark sends 64 MB Arrow batches by default, and both the JVM and Python buffer several times that per core.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"

_HASH_BASE = 0x9E3779B97F4A7C15
_SEPARATOR_SYMBOL = 1


def map_texts(
    text: Column | str,
    kernel: Callable[[list[bytes]], Sequence],
    result_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF that maps a list of UTF-8 texts to one ``result_ddl`` value per text.

    Only the text column is sent to Python, with nulls replaced by empty texts. Texts are chunked by similar length,
    which benefits kernels that process all their texts in lockstep.

    Lowers the session's Arrow batch size unless it has been set explicitly. This does not affect results.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_SIZE)
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null(b"")
        sizes = pc.binary_length(texts).to_numpy()
        order = np.argsort(sizes, kind="stable")
        chunk_ids = np.cumsum(sizes[order] + 1, dtype=np.int64) // chunk_bytes
        chunks = np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1)
        values = [
            pa.array(kernel(texts.take(chunk).to_pylist()), arrow_type)
            for chunk in chunks
        ]
        return pa.concat_arrays(values).take(np.argsort(order))

    return arrow_udf(apply_kernel, result_type)(
        as_column(text).cast("string").cast("binary")
    )


def decoded(texts: Sequence[bytes]) -> list[str]:
    """Decode UTF-8 texts, substituting the replacement character for invalid bytes."""
    return [text.decode(errors="replace") for text in texts]


def map_code_points(text: str, func: Callable[[str], int], dtype: type) -> np.ndarray:
    """Map each code point of a text to a number, calling ``func`` once per distinct character."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(codes)
    distinct_codes = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup_table.take(codes)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each item's zero-based index within its segment: lengths 2, 0, 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of rows. Empty segments sum to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[non_empty], axis=0
    )
    return sums


def split_segments(items: list, lengths: np.ndarray) -> list[list]:
    """Split a list into consecutive segments of the given lengths."""
    ends = np.cumsum(lengths).tolist()
    return [
        items[end - length : end]
        for end, length in zip(ends, lengths.tolist(), strict=True)
    ]


class TokenizedTexts:
    """Word offsets and hashes for a batch of texts. A word is a run of Unicode letters and marks, hashed in lower case.

    Attributes:
        joined: The concatenated texts, with a newline before and after each.
        text_starts: Start offset of each text in ``joined``.
        starts: Start offset of each word in ``joined``.
        ends: Exclusive end offset of each word.
        counts: Number of words in each text.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self.joined = "\n".join(["", *texts, ""])
        self._symbols = map_code_points(self.joined, _word_symbol, np.uint32)
        is_word_char = self._symbols != _SEPARATOR_SYMBOL
        word_bounds = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = word_bounds[0::2].copy()
        self.ends = word_bounds[1::2].copy()
        text_bounds = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.text_starts = text_bounds[:-1]
        self.counts = np.diff(np.searchsorted(self.starts, text_bounds))

        # Polynomial rolling hash modulo 2**64: prefix sums give the hash of any substring in constant time.
        self._prefix = np.zeros(len(self.joined) + 1, np.uint64)
        np.cumsum(
            _powers(_HASH_BASE, len(self.joined)) * self._symbols, out=self._prefix[1:]
        )
        self._unshift = _powers(
            pow(_HASH_BASE, -1, 1 << 64), len(self.joined), first=_HASH_BASE
        )

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return 64-bit hashes of substrings of ``joined``. All non-word characters are treated as equal."""
        return (
            self._prefix.take(ends) - self._prefix.take(starts)
        ) * self._unshift.take(starts)

    def identities(self) -> np.ndarray:
        """Hash each whole word, including its leading and trailing separators."""
        return self.hash(self.starts - 1, self.ends + 1)

    def prefixes(
        self, length: int, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Hash word prefixes with their leading separator. Words shorter than ``length`` get the whole-word hash."""
        starts = self.starts[selection]
        ends = self.ends[selection]
        return self.hash(starts - 1, np.minimum(starts + length, ends + 1))

    def suffixes(
        self, length: int, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Hash word suffixes with their trailing separator. Words shorter than ``length`` get the whole-word hash."""
        starts = self.starts[selection]
        ends = self.ends[selection]
        return self.hash(np.maximum(ends - length, starts - 1), ends + 1)


def _word_symbol(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SEPARATOR_SYMBOL
    )


def _powers(base: int, count: int, first: int = 1) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = first
    return np.cumprod(factors, out=factors)
