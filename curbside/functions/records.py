"""CSV line parsing and JSON variant type handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    create_map,
    lit,
    regexp_extract_all,
    replace,
    schema_of_variant,
    split,
    substring,
    transform,
    try_element_at,
    when,
)

# A field ends at the next comma outside double quotes. An unterminated quote extends to the end of the line.
_CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'


def csv_fields(line: Column) -> Column:
    """Split a CSV line on unquoted commas and remove double quotes. Whitespace is not trimmed."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN))
    unquoted_fields = transform(raw_fields, lambda field: replace(field, lit('"')))
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def json_kind(value: Column) -> Column:
    """Return a JSON variant's type: bigint, double, string, boolean, array or struct. Null input returns null."""
    types_by_prefix = {
        "BIG": "bigint",
        "DEC": "double",
        "DOU": "double",
        "STR": "string",
        "BOO": "boolean",
        "ARR": "array",
        "OBJ": "struct",
    }
    type_map = create_map(
        *(lit(item) for pair in types_by_prefix.items() for item in pair)
    )
    return try_element_at(type_map, substring(schema_of_variant(value), 1, 3))


def cast_variant(value: Column, type_name: str) -> Column:
    """Cast a JSON variant to ``string``, ``bigint`` or ``double``, returning null if its type is incompatible."""
    compatible_types = ["bigint", "double"] if type_name == "double" else [type_name]
    return when(json_kind(value).isin(compatible_types), value.try_cast(type_name))
