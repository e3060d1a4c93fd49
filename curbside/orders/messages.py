"""The order message format: the key is the order id and the value is a JSON object.

All functions support both batch and streaming DataFrames, and never fail on malformed content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, substring, when

from curbside.functions.addresses import address_text
from curbside.functions.numbers import DECIMAL_PATTERN, plain_decimal, zero_pad
from curbside.functions.text import empty_to_null, is_filled, matches_fully
from curbside.functions.times import (
    to_compact_timestamp,
    format_millis,
    parse_timestamp,
)
from curbside.operators.frames import with_column_computed_once
from curbside.sources.parsing import with_json_object

# Order status codes. They are compared as strings, so 3 and "3" are equivalent.
OPEN, CANCELLED, CLOSED, DONE = "0", "1", "2", "3"

BODY_FIELDS = {
    "orderId": "body_id",
    "userId": "user_id",
    "orderTime": "order_time",
    "ip": "ip",
    "orderMoney": "order_money",
    "orderStatus": "order_status",
}
"""Mapping from a message's JSON field names to column names."""

ORDER_COLUMNS = (
    "order_id",
    "topic",
    "msg_partition",
    "msg_offset",
    "msg_time",
    "user_id",
    "order_time",
    "ip",
    "order_money",
    "order_status",
    "ts",
    "day",
)

MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")


def decode_key() -> Column:
    """Return the message key as an untrimmed string."""
    return col("msg_key").cast("string")


def has_key() -> Column:
    """Check whether a message has a non-blank key."""
    return is_filled(decode_key())


def with_body_fields(messages: DataFrame, *columns: str) -> DataFrame:
    """Parse each value once, and add ``is_object`` and the requested :data:`BODY_FIELDS` columns as strings.

    Requesting ``order_time`` also adds ``ts``, the parsed timestamp or null if invalid. Other fields are only
    checked for well-formedness, which is cheaper than extracting them.
    """
    requested_fields = {
        name: column for name, column in BODY_FIELDS.items() if column in columns
    }
    field_exprs = [
        f"object.{name} AS {column}" for name, column in requested_fields.items()
    ]
    parsed_df = with_json_object(
        messages, col("msg_value").cast("string"), requested_fields, "string"
    )
    parsed_df = parsed_df.selectExpr(
        *messages.columns, "object IS NOT NULL AS is_object", *field_exprs
    )
    if "order_time" in columns:
        return with_column_computed_once(
            parsed_df, "ts", parse_timestamp(col("order_time"), millis=True)
        )
    return parsed_df


def timed_events(messages: DataFrame, *columns: str) -> DataFrame:
    """Filter to messages with a valid order time, adding that time as ``ts`` along with the requested fields."""
    return with_body_fields(messages, "order_time", *columns).dropna(subset="ts")


def with_order_fields(messages: DataFrame, recover_keys: bool = False) -> DataFrame:
    """Add the body fields, ``day`` (the first ten characters of the order time) and ``order_id``.

    The order id is the message key. With ``recover_keys``, a keyless message falls back to the id in its body and
    is flagged as ``recovered``.
    """
    body_cols = [
        column
        for column in BODY_FIELDS.values()
        if recover_keys or column in ORDER_COLUMNS
    ]
    derived_cols = {
        "order_id": decode_key(),
        "day": empty_to_null(substring("order_time", 1, 10)),
    }
    if recover_keys:
        derived_cols |= {
            "order_id": when(has_key(), decode_key()).otherwise(col("body_id")),
            "recovered": ~has_key(),
        }
    return with_body_fields(messages, *body_cols).withColumns(derived_cols)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message into an order row, without deduplicating or filtering."""
    return with_order_fields(messages).select(*ORDER_COLUMNS)


def encode_records(records: DataFrame) -> DataFrame:
    """Serialize order records to ``msg_key`` and ``msg_value`` bytes. Fields with a null input are omitted.

    The JSON is built by concatenation: its values need no escaping, and ``to_json`` would write large amounts in
    scientific notation.
    """
    string_fields = {
        "orderId": col("order_id"),
        "userId": concat(col("user_group").cast("string"), zero_pad(col("user_no"), 8)),
        "orderTime": col("order_time"),
        "ip": address_text(col("ip_number")),
    }
    numeric_fields = {
        "orderMoney": plain_decimal(col("order_money")),
        "orderStatus": col("order_status").cast("string"),
    }
    json_members = [
        concat(lit(f'"{name}":"'), value, lit('"'))
        for name, value in string_fields.items()
    ]
    json_members += [
        concat(lit(f'"{name}":'), value) for name, value in numeric_fields.items()
    ]
    timestamped_df = records.withColumn("order_time", format_millis(col("created_ms")))
    order_id = concat(
        to_compact_timestamp(col("order_time")), zero_pad(col("seq_no"), 6)
    )
    return timestamped_df.withColumn("order_id", order_id).select(
        "record_id",
        col("order_id").cast("binary").alias("msg_key"),
        concat(lit("{"), concat_ws(",", *json_members), lit("}"))
        .cast("binary")
        .alias("msg_value"),
    )


def faulty_messages(messages: DataFrame) -> DataFrame:
    """Return the distinct raw messages that fail validation, with the first failed check as ``fault``."""
    amount = col("order_money")
    checks = {
        "no_value": col("msg_value").isNotNull(),
        "malformed": col("is_object"),
        "no_key": has_key(),
        "key_mismatch": col("body_id") == decode_key(),
        "bad_time": col("ts").isNotNull(),
        "bad_money": matches_fully(amount, DECIMAL_PATTERN)
        & (amount.try_cast("double") >= 0),
        "bad_status": col("order_status").isin(OPEN, CANCELLED, CLOSED, DONE),
    }
    fault = coalesce(
        *(when(~is_valid.eqNullSafe(True), name) for name, is_valid in checks.items())
    )
    invalid_df = (
        with_body_fields(messages, *BODY_FIELDS.values())
        .withColumn("fault", fault)
        .dropna(subset="fault")
    )
    return invalid_df.select(
        *MESSAGE_ID_COLUMNS, "fault", "msg_key", "msg_value"
    ).distinct()
