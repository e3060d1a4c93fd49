"""Strict string validation and SQL quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_filled(text: Column) -> Column:
    """Check whether a string is non-blank, meaning it is not null and contains a character above U+0020."""
    return text.isNotNull() & text.rlike(r"[^\x00-\x20]")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def quote_name(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_literal(text: str | None) -> str:
    """Escape and quote a string as a SQL literal, for statements that do not support parameter binding."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
