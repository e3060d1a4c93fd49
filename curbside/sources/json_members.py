"""Parse the top-level members of JSON objects with an unknown schema and map them to typed columns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bool_and,
    coalesce,
    col,
    explode,
    left,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    reverse,
    schema_of_variant_agg,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from curbside.functions.numbers import parse_number, plain_decimal
from curbside.sources.parsing import with_json_object

FIELD, KIND = "json_field", "json_kind"
"""Column metadata keys for the name and type of the source JSON field."""

# Parsed as text, the string "3" and the number 3 are identical, so first insert a marker after each opening quote.
_STRING_MARKER = "s"
_STRING_BODY = r'((?:[^"\\]++|\\.)*+")'

# Matches a quoted field name in a variant schema string, or a type that must be translated to column DDL.
_VARIANT_TYPE = re.compile(
    r"`(?:[^`]|``)*`|\bOBJECT<>|\bOBJECT<|\bDECIMAL\(\d+,\d+\)|\bVOID\b(?!:)"
)
_COLUMN_TYPES = {
    "OBJECT<>": "VARIANT",
    "OBJECT<": "STRUCT<",
    "DECIMAL": "DOUBLE",
    "VOID": "VARIANT",
}


def with_json_members(
    df: DataFrame, text: Column, ignored_fields: Collection[str] = ()
) -> DataFrame:
    """Add ``members``, a map from field name to ``kind`` and ``text``; null unless the input is a single JSON object.

    ``kind`` is bigint, double, string, boolean, array or struct, or null for a JSON null. ``text`` is the value itself
    for strings and JSON for other types. Duplicate keys keep their last value, and ``ignored_fields`` are excluded.
    """
    marked_json = regexp_replace(text, f'"{_STRING_BODY}', f'"{_STRING_MARKER}$1')
    keys = map_keys("object")
    entries = map_entries("object")
    last_per_key = F.filter(
        entries,
        lambda entry, i: array_position(reverse(keys), entry["key"]) == size(keys) - i,
    )
    deduplicated = when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        last_per_key
    )
    included = F.filter(
        deduplicated,
        lambda entry: ~entry["key"].isin(
            [_STRING_MARKER + name for name in ignored_fields]
        ),
    )
    members = transform(
        included,
        lambda entry: struct(
            substr(entry["key"], lit(2)), _parse_member(entry["value"])
        ),
    )
    parsed_df = with_json_object(df, marked_json, None, "string")
    return parsed_df.withColumn("members", map_from_entries(members)).drop("object")


def widest_json_type(json_type: Column) -> Column:
    """Aggregate JSON types to a common type: bigint with double widens to double, and any other mix to string."""
    is_numeric = bool_and(json_type.isin("bigint", "double"))
    return (
        when(F.min(json_type) == F.max(json_type), F.max(json_type))
        .when(is_numeric, "double")
        .otherwise("string")
    )


def infer_new_columns(
    df: DataFrame, known_fields: Collection[str], reserved_names: Collection[str]
) -> list[StructField]:
    """Infer a typed column for each field in ``members``, across all rows, that is not in ``known_fields``.

    A column takes its field's name. If that is in ``reserved_names`` or is not a safe lowercase SQL identifier, it is
    sanitised and given a hash suffix. Nested fields and array elements with mixed types become variants.
    """
    members_df = df.select(explode("members").alias("field", "value")).filter(
        ~col("field").isin(list(known_fields))
    )
    nested_value = when(
        col("value.kind").isin("array", "struct"), try_parse_json("value.text")
    )
    profile_df = members_df.groupBy("field").agg(
        widest_json_type(col("value.kind")), schema_of_variant_agg(nested_value)
    )
    columns = []
    for field, json_type, variant_schema in sorted(profile_df.collect()):
        name = field
        if not re.fullmatch("[a-z][a-z0-9_]{0,63}", field) or field in reserved_names:
            stem = re.sub("[^a-z0-9]+", "_", field.lower())[:32].strip("_")
            name = f"field_{stem}_{hashlib.sha256(field.encode()).hexdigest()[:8]}"
        column_type = (
            _parse_nested_type(variant_schema)
            if json_type in ("array", "struct")
            else DataType.fromDDL(json_type)
        )
        columns.append(
            StructField(name, column_type, metadata={FIELD: field, KIND: json_type})
        )
    return columns


def member_as(column: StructField) -> Column:
    """Cast a ``members`` entry to its column from :func:`infer_new_columns`; null if it is missing or incompatible."""
    member = try_element_at("members", lit(column.metadata[FIELD]))
    json_type = column.metadata[KIND]
    value = (
        try_parse_json(member["text"])
        if json_type in ("array", "struct")
        else member["text"]
    )
    if json_type == "string":
        compact_json = _drop_null_members(to_json(try_parse_json(value)))
        value = coalesce(when(member["kind"] != "string", compact_json), value)
    else:
        value = when(
            member["kind"].isin(
                json_type, "bigint" if json_type == "double" else json_type
            ),
            value,
        )
    return value.try_cast(column.dataType).alias(column.name, metadata=column.metadata)


def serialise_member(column: StructField) -> Column:
    """Serialise a member column: strings unchanged, other types as JSON with sorted keys and no null members."""
    if column.metadata[KIND] in ("array", "struct"):
        return _drop_null_members(to_json(column.name))
    value = col(column.name)
    return (
        plain_decimal(value)
        if column.metadata[KIND] == "double"
        else value.cast("string")
    )


def _parse_member(marked: Column) -> Column:
    first_char = left(marked, lit(1))
    json_type = (
        when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "struct")
        .when(first_char == "[", "array")
        .when(marked.isin("true", "false"), "boolean")
        .when(parse_number(marked, "bigint").isNotNull(), "bigint")
        .when(marked.isNotNull(), "double")
    )
    unmarked = regexp_replace(marked, f'"{_STRING_MARKER}{_STRING_BODY}', '"$1')
    text = (
        when(first_char == _STRING_MARKER, substr(marked, lit(2)))
        .when(first_char.isin("{", "["), unmarked)
        .otherwise(marked)
    )
    return struct(json_type.alias("kind"), text.alias("text"))


def _parse_nested_type(variant_schema: str) -> DataType:
    ddl = _VARIANT_TYPE.sub(
        lambda match: _COLUMN_TYPES.get(match[0].partition("(")[0], match[0]),
        variant_schema,
    )
    return _to_parquet_compatible_type(DataType.fromDDL(ddl))


def _to_parquet_compatible_type(data_type: DataType) -> DataType:
    """Use a variant for any struct whose field names differ only in case, as they are ambiguous as Parquet columns."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parquet_compatible_type(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    if len({name.lower() for name in data_type.names}) < len(data_type.names):
        return DataType.fromDDL("variant")
    return StructType(
        [
            StructField(field.name, _to_parquet_compatible_type(field.dataType))
            for field in data_type
        ]
    )


def _drop_null_members(compact_json: Column) -> Column:
    string_pattern = r'"(?:[^"\\]++|\\.)*+"'
    null_member_pattern = (
        rf"(?<=\{{)(?:{string_pattern}:null,?)++|,{string_pattern}:null"
    )
    return regexp_replace(
        compact_json, f"{null_member_pattern}|({string_pattern})", "$1"
    )
