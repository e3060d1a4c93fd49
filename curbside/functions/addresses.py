"""Validate IPv4 addresses and convert between integer and dotted-decimal formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    shiftleft,
    shiftright,
    split_part,
    when,
)

from curbside.functions.text import matches_fully

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_OCTET_SHIFTS = (24, 16, 8, 0)


def is_valid_ipv4(text: Column) -> Column:
    """Check whether a string is four dot-separated octets (0 to 255) without leading zeros."""
    return matches_fully(text, r"\.".join([_OCTET_PATTERN] * 4))


def address_number(text: Column) -> Column:
    """Parse a dotted-decimal IPv4 address as an unsigned integer, or return null if it is invalid."""
    octets = (
        split_part(text, lit("."), lit(position)).try_cast("bigint")
        for position in range(1, 5)
    )
    return when(is_valid_ipv4(text), sum(map(shiftleft, octets, _OCTET_SHIFTS)))


def address_text(number: Column) -> Column:
    """Format a signed or unsigned 32-bit integer as a dotted-decimal IPv4 address in big-endian order."""
    octets = [
        shiftright(number, shift).bitwiseAND(255).cast("string")
        for shift in _OCTET_SHIFTS
    ]
    return when(number.isNotNull(), concat_ws(".", *octets))


def to_unsigned_int32(number: Column) -> Column:
    """Reinterpret a signed 32-bit integer as unsigned."""
    return number.cast("bigint").bitwiseAND(0xFFFFFFFF)
