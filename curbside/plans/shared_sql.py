"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each dataset is exposed as a view of the same name."""


def parse_timestamp_sql(expr: str, millis: bool = False) -> str:
    """Return SQL that parses a string as a timestamp, yielding null for malformed or invalid values."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d" + (
        r"\.\d{3}" if millis else ""
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMP) END"


def is_not_blank_sql(expr: str) -> str:
    """Return a SQL predicate that checks whether a string contains a character above U+0020 (space)."""
    return rf"coalesce(regexp_matches({expr}, '[^\x00-\x20]'), false)"


def json_object_sql(expr: str) -> str:
    """Return SQL that yields the string if it is a valid JSON object, and null otherwise."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def deduplicate_rides_sql(source_table: str) -> str:
    """Return SQL that selects the latest record per order and partition, breaking ties by highest line number."""
    return f"""
        SELECT * FROM (
            SELECT *, epoch(departed)::BIGINT AS ts FROM (
                SELECT *, nullif(concat_ws('-', year, month, day), '') AS partitionpath,
                    {parse_timestamp_sql("departure_time")} AS departed
                FROM {source_table} WHERE order_id IS NOT NULL))
        QUALIFY row_number() OVER (
            PARTITION BY order_id, partitionpath ORDER BY ts DESC NULLS LAST, line_no DESC) = 1"""


INTEGER = r"[+-]?\d+"
DECIMAL = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"

PARTITION_DATE = (
    "CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END"
)

RIDES = f"rides AS ({deduplicate_rides_sql('ride_orders')})"

MESSAGES = f"""
    bodies AS (
        SELECT *, decode(msg_key) AS key, decode(msg_value) AS value, {json_object_sql("decode(msg_value)")} AS body
        FROM order_messages),
    fields AS (
        SELECT *, body ->> 'orderId' AS body_id, body ->> 'userId' AS user_id, body ->> 'orderTime' AS order_time,
            body ->> 'ip' AS ip, body ->> 'orderMoney' AS order_money, body ->> 'orderStatus' AS order_status
        FROM bodies),
    messages AS MATERIALIZED (
        SELECT *, {parse_timestamp_sql("order_time", millis=True)} AS ts, nullif(left(order_time, 10), '') AS day,
            CASE WHEN regexp_full_match(order_money, '{DECIMAL}')
                THEN try_cast(order_money AS DECIMAL(28, 10)) END AS amount,
            coalesce(round(amount * 100)::BIGINT, 0) AS cents,
            CASE WHEN regexp_full_match(ip || '.', '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])[.]){{4}}')
                THEN list_reduce(string_split(ip, '.')::BIGINT[], lambda high, low: high * 256 + low) END AS address
        FROM fields)"""

ORDERS = f"""{MESSAGES},
    stored_orders AS (
        SELECT *, key AS order_id FROM messages WHERE {is_not_blank_sql("key")}
        QUALIFY row_number() OVER (
            PARTITION BY key, day ORDER BY ts DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1)"""

ORDER_COLUMNS = """order_id, topic, msg_partition, msg_offset, msg_time, user_id, order_time, ip, order_money,
    order_status, ts, day"""
