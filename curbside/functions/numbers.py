"""Numeric parsing and formatting."""

from __future__ import annotations

import sys
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    overlay,
    repeat,
    rpad,
    rtrim,
    signum,
    substring_index,
    translate,
    when,
)

from curbside.functions.text import matches_fully

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def parse_number(text: Column, type_name: str) -> Column:
    """Parse a string as ``int``, ``bigint`` or ``double``, returning null if it is malformed or out of range.

    A plain cast is too lenient for source data: it accepts surrounding whitespace, ``NaN``, ``Infinity`` and ``1d``.
    """
    number = text.try_cast(type_name)
    if type_name == "double":
        return when(
            matches_fully(text, DECIMAL_PATTERN)
            & (F.abs(number) <= sys.float_info.max),
            number,
        )
    return when(matches_fully(text, INTEGER_PATTERN), number)


def cents(amount: Column) -> Column:
    """Convert an amount to whole cents as a decimal for exact sums, rounding half away from zero. Null becomes 0.

    Amounts over 25 integer digits become 10^27 cents with the same sign, which overflows :func:`sum_cents`.
    """
    exact_cents = amount.try_cast("decimal(27,2)") * 100
    overflow_sentinel = signum(amount.try_cast("double")).cast("decimal(1,0)") * lit(
        Decimal(10**27)
    )
    return coalesce(exact_cents, overflow_sentinel, lit(0)).cast("decimal(28,0)")


def sum_cents(amount_cents: Column) -> Column:
    """Sum :func:`cents` values as a bigint. Overflow returns null so that one extreme amount cannot fail a stream."""
    return F.sum(amount_cents).try_cast("bigint")


def text_cents(text: Column) -> Column:
    """Parse an amount string as whole cents. Non-numeric strings return 0."""
    return cents(when(matches_fully(text, DECIMAL_PATTERN), text))


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad an integer with zeros to ``width``. Longer values are not truncated."""
    digits = number.cast("string")
    return (
        when(number < 0, format_string(f"%0{width}d", number))
        .when(length(digits) < width, lpad(digits, width, "0"))
        .otherwise(digits)
    )


def plain_decimal(number: Column) -> Column:
    """Format a double in its shortest form, with at least one decimal place and no scientific notation."""
    text = number.cast("string")
    digits = rtrim(translate(substring_index(text, "E", 1), "-.", ""), lit("0"))
    decimal_pos = substring_index(text, "E", -1).try_cast("int") + 1
    padded = rpad(digits, greatest(length(digits), decimal_pos + 1), "0")
    large_form = overlay(padded, lit("."), decimal_pos + 1, 0)
    small_form = concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
    sign = when(number < 0, "-").otherwise("")
    fixed_notation = concat(
        sign, when(decimal_pos > 0, large_form).otherwise(small_form)
    )
    return when(text.contains("E"), fixed_notation).otherwise(text)
