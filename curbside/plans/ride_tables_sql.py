"""DuckDB SQL reference queries for :mod:`curbside.plans.ride_tables`."""

from curbside.plans.shared_sql import (
    DECIMAL,
    PARTITION_DATE,
    INTEGER,
    RIDES,
    is_not_blank_sql,
    parse_timestamp_sql,
    deduplicate_rides_sql,
)
from curbside.sources.datasets import RIDE_FIELDS


def _cast_field_sql(expr: str, type_name: str) -> str:
    if type_name == "string":
        return f"nullif({expr}, '')"
    pattern = DECIMAL if type_name == "double" else INTEGER
    cast_expr = f"try_cast({expr} AS {type_name})"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}::DOUBLE) THEN {cast_expr} END"


_FIELD_EXPRESSIONS = {
    name: f"fields[{position}]" for position, name in enumerate(RIDE_FIELDS, 1)
}
_TYPED_FIELDS = ", ".join(
    f'{_cast_field_sql(_FIELD_EXPRESSIONS[name], type_name)} AS "{name}"'
    for name, type_name in RIDE_FIELDS.items()
)
_PARSE_ERROR_CASES = " ".join(
    f"WHEN {expr} <> '' AND \"{name}\" IS NULL THEN '{name}'"
    for name, expr in _FIELD_EXPRESSIONS.items()
)
_NON_PARTITION_FIELDS = [
    name for name in RIDE_FIELDS if name not in ("year", "month", "day")
]
_TABLE_COLUMNS = ", ".join([*_NON_PARTITION_FIELDS, "partitionpath", "ts"])

_SPLIT_LINES = """
    split_lines AS MATERIALIZED (
        SELECT *,
            first_value(line_text) OVER file AS header,
            row_number() OVER file = 1 AS is_header,
            string_split(array_to_string(list_transform(
                string_split(line_text, '"'), lambda piece, i: if(i % 2 = 1, replace(piece, ',', chr(1)), piece)
            ), ''), chr(1)) AS fields
        FROM ride_csv_lines
        WINDOW file AS (PARTITION BY file_name ORDER BY line_no))"""

_DELIVERY = f"""{_SPLIT_LINES},
    typed AS (SELECT *, {_TYPED_FIELDS} FROM split_lines WHERE NOT is_header AND {is_not_blank_sql("line_text")}),
    checked AS (
        SELECT *, CASE WHEN len(fields) = 23 THEN CASE {_PARSE_ERROR_CASES} END END AS bad_column,
            CASE WHEN len(fields) <> 23 THEN 'field_count' WHEN bad_column IS NOT NULL THEN 'bad_number'
                WHEN order_id IS NULL THEN 'missing_key' END AS reason
        FROM typed),
    accepted AS (SELECT * FROM checked WHERE reason IS NULL),
    delivered AS ({deduplicate_rides_sql("accepted")})"""

RIDE_TABLE_OVERWRITE = f"WITH {RIDES} SELECT {_TABLE_COLUMNS} FROM rides"

RIDE_CSV_LOAD = f"WITH {_DELIVERY} SELECT {_TABLE_COLUMNS} FROM delivered"

RIDE_CSV_STREAM_INGEST = f"""
    WITH {_DELIVERY}
    SELECT order_id, partitionpath, ts, product_id, pre_total_fee, start_dest_distance FROM delivered"""

RIDE_CSV_REJECTS = f"""
    WITH {_DELIVERY}
    SELECT line_no, file_name, reason, bad_column, line_text FROM checked WHERE reason IS NOT NULL"""

RIDE_DELIVERY_SUMMARY = f"""
    WITH {_DELIVERY}
    SELECT file_name, count(line_no) - count(reason) AS accepted,
        count(*) FILTER (reason = 'field_count') AS field_count,
        count(*) FILTER (reason = 'bad_number') AS bad_number, count(*) FILTER (reason = 'missing_key') AS missing_key,
        min(filed) FILTER (reason IS NULL) AS first_date, max(filed) FILTER (reason IS NULL) AS last_date
    FROM (SELECT DISTINCT file_name FROM ride_csv_lines)
        LEFT JOIN (SELECT *, {PARTITION_DATE} AS filed FROM checked) USING (file_name)
    GROUP BY file_name"""

RIDE_CORRECTIONS_UPSERT = f"""
    WITH {RIDES}, {_DELIVERY}
    SELECT d.order_id, d.partitionpath, d.departure_time, d.pre_total_fee, d.start_dest_distance,
        if(r.order_id IS NULL, 'inserted', 'updated') AS outcome
    FROM delivered d LEFT JOIN rides r
        ON d.order_id = r.order_id AND d.partitionpath IS NOT DISTINCT FROM r.partitionpath
    UNION ALL
    SELECT r.order_id, r.partitionpath, r.departure_time, r.pre_total_fee, r.start_dest_distance, 'kept'
    FROM rides r ANTI JOIN delivered d
        ON d.order_id = r.order_id AND d.partitionpath IS NOT DISTINCT FROM r.partitionpath"""

RIDE_BULK_DELETE = f"""
    WITH {RIDES}
    SELECT r.order_id, r.partitionpath, departure_time, pre_total_fee
    FROM rides r ANTI JOIN ride_deletes d
        ON d.order_id = r.order_id AND nullif(d.partitionpath, '') IS NOT DISTINCT FROM r.partitionpath"""

RIDE_TABLE_REPAIR = f"""
    WITH {RIDES}
    SELECT order_id,
        if(ts IS NULL, rides.partitionpath, concat_ws('-', year(departed), month(departed), day(departed)))
            AS partitionpath,
        rides.partitionpath AS old_partitionpath, departure_time, pre_total_fee,
        count(*) OVER (PARTITION BY order_id) - 1 AS dropped
    FROM rides QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC NULLS LAST, line_no DESC) = 1"""

RIDE_DELETE_AUDIT = f"""
    WITH {RIDES},
    asked AS (SELECT order_id, nullif(partitionpath, '') AS path, count(*) AS requests FROM ride_deletes GROUP BY 1, 2)
    SELECT asked.order_id, path AS partitionpath, requests,
        CASE WHEN count(rides.order_id) = 0 THEN 'unknown_key'
            WHEN bool_or(rides.partitionpath IS NOT DISTINCT FROM path) THEN 'deletes'
            ELSE 'other_partition' END AS outcome
    FROM asked LEFT JOIN rides ON asked.order_id = rides.order_id GROUP BY 1, 2, 3"""

RIDE_PARTITION_EXPIRY = f"""
    WITH {RIDES}
    SELECT *, if(ride_date < DATE '2022-02-21', 0, rows_before) AS rows_after
    FROM (SELECT partitionpath, {PARTITION_DATE} AS ride_date, count(*) AS rows_before FROM rides GROUP BY ALL)"""

RIDE_CSV_INFER_TYPES = f"""
    WITH {_SPLIT_LINES},
    cells AS (
        SELECT file_name, is_header, {is_not_blank_sql("line_text")} AND line_text <> header AS is_data, len(fields) AS width,
            unnest(fields) AS text, generate_subscripts(fields, 1)::INT AS position
        FROM split_lines)
    SELECT h.file_name, h.position, h.text AS column_name,
        CASE WHEN count(v.text) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(v.text, '{INTEGER}') AND try_cast(v.text AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(v.text, '{INTEGER}') AND try_cast(v.text AS BIGINT) IS NOT NULL)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(v.text, '{DECIMAL}')) THEN 'double'
            WHEN bool_and({parse_timestamp_sql("v.text")} IS NOT NULL) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
        count(v.text) AS filled
    FROM cells h LEFT JOIN (SELECT * FROM cells WHERE is_data AND text <> '') v USING (file_name, position, width)
    WHERE h.is_header
    GROUP BY 1, 2, 3"""
