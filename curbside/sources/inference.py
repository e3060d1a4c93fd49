"""Type inference over all input values, per file or per field, to detect schema drift before loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    size,
    when,
)

from curbside.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from curbside.functions.records import csv_fields
from curbside.functions.text import empty_to_null, is_filled, matches_fully
from curbside.functions.times import parse_timestamp
from curbside.operators.frames import with_column_computed_once
from curbside.operators.joins import null_safe_join
from curbside.sources.json_members import widest_json_type, with_json_members
from curbside.sources.text_files import extract_file_headers

# One bit per candidate type, narrowest first. A bitwise AND over a column gives the types that fit all its values.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def infer_csv_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in each file, given all its lines with the header first.

    Blank lines, repeated headers and lines with the wrong field count are skipped. The result has ``file_name``,
    ``position`` (1-based), ``column_name``, ``inferred_type`` and ``filled``, the number of non-empty values.
    """
    headers = extract_file_headers(lines).withColumn(
        "width", size(csv_fields(col("header")))
    )
    profile_df = _profile_columns(
        split_data_lines(lines, headers).filter(size("fields") == col("width")),
        ["file_name"],
    )
    columns_df = headers.select(
        "file_name", posexplode(csv_fields(col("header"))).alias("index", "column_name")
    )
    return columns_df.join(profile_df, ["file_name", "index"], "left").select(
        "file_name",
        (col("index") + 1).alias("position"),
        "column_name",
        coalesce("inferred_type", lit("string")).alias("inferred_type"),
        coalesce("filled", lit(0)).alias("filled"),
    )


def split_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Drop lines that are blank or equal to their file's header, and split the rest into ``fields``."""
    line = col("line_text")
    data_lines = null_safe_join(lines, headers, ["file_name"]).filter(
        is_filled(line) & (line != col("header"))
    )
    return with_column_computed_once(data_lines, "fields", csv_fields(line))


def infer_typed_columns(
    fields_df: DataFrame, column_names: Sequence[str]
) -> list[Column]:
    """Convert ``fields`` to named columns, each cast to the narrowest type that fits all its values."""
    inferred_types = dict(
        _profile_columns(fields_df, []).select("index", "inferred_type").collect()
    )

    def cast_field(index: int) -> Column:
        text = empty_to_null(get("fields", index))
        type_name = inferred_types.get(index, "string")
        return (
            parse_timestamp(text)
            if type_name == "timestamp"
            else text.try_cast(type_name)
        )

    return [cast_field(index).alias(name) for index, name in enumerate(column_names)]


def infer_json_schema(lines: DataFrame) -> DataFrame:
    """Infer the type of every top-level field, however rare, from the lines that are JSON objects.

    Integers mixed with doubles widen to double; any other mix of types falls back to string. The result has ``field``,
    ``inferred_type``, and counts of the objects in which the field is ``present`` and ``filled`` (non-null).
    """
    fields_df = with_json_members(lines, col("line_text")).select(
        explode("members").alias("field", "value")
    )
    counts_df = fields_df.groupBy("field", "value.kind").count()
    json_type = col("kind")
    return counts_df.groupBy("field").agg(
        widest_json_type(json_type).alias("inferred_type"),
        F.sum("count").alias("present"),
        F.sum(when(json_type.isNotNull(), col("count")).otherwise(0)).alias("filled"),
    )


def _profile_columns(fields_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    values_df = fields_df.select(
        *group_by, posexplode("fields").alias("index", "value")
    ).filter(col("value") != "")
    type_mask = bit_and(_compatible_type_mask(col("value")))
    compatible_types = [
        when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    narrowest_type = coalesce(*compatible_types, lit("string"))
    return values_df.groupBy(*group_by, "index").agg(
        narrowest_type.alias("inferred_type"), count("*").alias("filled")
    )


def _compatible_type_mask(value: Column) -> Column:
    bits = _TYPE_BITS
    integer_mask = (
        when(
            value.try_cast("bigint").between(-(2**31), 2**31 - 1),
            bits["int"] | bits["bigint"] | bits["double"],
        )
        .when(value.try_cast("bigint").isNotNull(), bits["bigint"] | bits["double"])
        .otherwise(bits["double"])
    )
    return (
        when(matches_fully(value, INTEGER_PATTERN), integer_mask)
        .when(matches_fully(value, DECIMAL_PATTERN), bits["double"])
        .when(parse_timestamp(value).isNotNull(), bits["timestamp"])
        .otherwise(0)
    )
