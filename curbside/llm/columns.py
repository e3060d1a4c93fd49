"""Column helpers for operators that preserve arbitrary input columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    ln,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a word: one or more characters other than ASCII whitespace."""


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return coalesce(regexp_count(as_column(text), lit(WORD_PATTERN)), lit(0)).cast(
        "long"
    )


def hash_to_exponential(*cols: Column) -> Column:
    """Hash columns to a deterministic Exp(1) sample. The result is finite and positive, even for null inputs."""
    uniform = (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / float(1 << 52)
    return -ln(uniform)
