"""Parse CSV lines and JSON strings into columns. Each is parsed once, and malformed input never fails the job."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    isnull,
    lit,
    size,
    transform,
    when,
)

from curbside.functions.numbers import parse_number
from curbside.functions.records import csv_fields
from curbside.functions.text import empty_to_null, quote_name
from curbside.operators.frames import with_column_computed_once

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = f"end_{secrets.token_hex(8)}"


def with_csv_fields(
    lines: DataFrame, line: Column, field_types: Mapping[str, str]
) -> DataFrame:
    """Parse a CSV line into the columns declared in ``field_types``. Empty and unparseable fields are null.

    ``is_complete`` indicates whether the line has the expected field count. If so, ``bad_column`` names the
    leftmost numeric field that failed to parse.
    """
    columns, parse_errors = {}, []
    for index, (name, type_name) in enumerate(field_types.items()):
        text = get("_fields", index)
        if type_name == "string":
            columns[name] = empty_to_null(text)
        else:
            columns[name] = parse_number(text, type_name)
            parse_errors.append(when(isnull(name) & get("_filled", index), name))
    # The lambda also excludes the parsing from whole-stage code generation, which would produce a single method too
    # large for the JVM to compile and take more than twice as long.
    non_empty_flags = transform("_fields", lambda field: field != "")
    parsed_df = with_column_computed_once(
        lines, "_fields", csv_fields(line)
    ).withColumns(columns | {"_filled": non_empty_flags})
    is_complete = size("_filled") == len(field_types)
    bad_column = when(is_complete, coalesce(*parse_errors, lit(None).cast("string")))
    return parsed_df.withColumns(
        {"is_complete": is_complete, "bad_column": bad_column}
    ).drop("_fields", "_filled")


def with_json_object(
    df: DataFrame, text: Column, fields: Iterable[str] | None, field_type: str
) -> DataFrame:
    """Add ``object``: a struct of ``fields``, or a map of all fields if None. Null unless the text is one JSON object.

    Spark's JSON functions stop after the first value, so they accept ``{"a":1} junk``. Wrapping the text in an array
    makes them validate all of it in the same pass. The array's second element is a sentinel with a random key, so
    input that closes the array itself cannot forge it.
    """
    if fields is None:
        object_type = f"map<string, {field_type}>"
        parsed_object = get("_values", 0)
    else:
        object_type = f"struct<{', '.join(f'{quote_name(name)} {field_type}' for name in [*fields, _END_SENTINEL])}>"
        parsed_object = get("_values", 0).dropFields(_END_SENTINEL)
    wrapped_json = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":0}}]'))
    is_single_object = (size("_values") == 2) & get("_values", 1)[
        _END_SENTINEL
    ].isNotNull()
    parsed_df = df.withColumn(
        "_values", from_json(wrapped_json, f"array<{object_type}>", _STRICT_JSON)
    )
    return with_column_computed_once(
        parsed_df, "object", when(is_single_object, parsed_object)
    ).drop("_values")
