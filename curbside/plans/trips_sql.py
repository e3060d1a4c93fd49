"""DuckDB SQL equivalents of the queries in :mod:`curbside.plans.trips`."""

from curbside.plans.shared_sql import json_object_sql

_COLUMNS = (
    "uuid, partitionpath, ts, driver, rider, fare, begin_lat, begin_lon, commit_time"
)


def _snapshot_sql(condition: str = "true") -> str:
    return f"""(
        SELECT {_COLUMNS} FROM winners WHERE {condition}
        QUALIFY commit_time = max(commit_time) OVER (PARTITION BY uuid, partitionpath) AND operation = 'upsert')"""


def _trip_join_condition(left: str, right: str) -> str:
    return f"{left}.uuid = {right}.uuid AND {left}.partitionpath IS NOT DISTINCT FROM {right}.partitionpath"


def _json_field_sql(name: str, sql_type: str) -> str:
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    type_matches = f"json_type(body, '{name}') IN ({json_types[sql_type]})"
    return (
        f"CASE WHEN {type_matches} THEN try_cast(body ->> '{name}' AS {sql_type}) END"
    )


_DEDUPLICATED_CHANGES = """
    changes AS (SELECT * REPLACE (nullif(partitionpath, '') AS partitionpath) FROM trip_changes),
    winners AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY uuid, partitionpath, commit_time) AS received FROM changes
        QUALIFY row_number() OVER (
            PARTITION BY uuid, partitionpath, commit_time ORDER BY ts DESC NULLS LAST, change_id DESC) = 1)"""

_VERSIONS = f"""{_DEDUPLICATED_CHANGES},
    versions AS (
        SELECT *, lead(commit_time) OVER trip AS valid_to, lead(operation) OVER trip AS ended_by FROM winners
        WINDOW trip AS (PARTITION BY uuid, partitionpath ORDER BY commit_time) QUALIFY operation = 'upsert'),
    held AS (
        SELECT * FROM versions JOIN (SELECT DISTINCT commit_time AS instant FROM changes)
            ON commit_time <= instant AND (valid_to IS NULL OR instant < valid_to))"""

_OBJECTS = f"objects AS MATERIALIZED (SELECT line_no, {json_object_sql('line_text')} AS body FROM trip_json_lines)"

_DELIVERED = f"""{_OBJECTS},
    parsed AS (
        SELECT line_no, {_json_field_sql("uuid", "VARCHAR")} AS uuid,
            nullif({_json_field_sql("partitionpath", "VARCHAR")}, '') AS partitionpath, {_json_field_sql("ts", "BIGINT")} AS ts,
            {_json_field_sql("driver", "VARCHAR")} AS driver, {_json_field_sql("rider", "VARCHAR")} AS rider,
            {_json_field_sql("fare", "DOUBLE")} AS fare, {_json_field_sql("begin_lat", "DOUBLE")} AS begin_lat,
            {_json_field_sql("begin_lon", "DOUBLE")} AS begin_lon, '20220411030000000' AS commit_time
        FROM objects),
    delivered AS (
        SELECT {_COLUMNS} FROM parsed WHERE uuid <> ''
        QUALIFY row_number() OVER (PARTITION BY uuid, partitionpath ORDER BY ts DESC NULLS LAST, line_no DESC) = 1)"""

_RECENT = f"""{_DEDUPLICATED_CHANGES},
    live AS {_snapshot_sql()},
    recent AS (SELECT commit_time, count(*) AS live_rows FROM live GROUP BY 1 ORDER BY 1 DESC LIMIT 50)"""

TRIP_JSON_INSERT = f"WITH {_DELIVERED} SELECT * FROM delivered"

TRIP_JSON_UPDATE = f"""
    WITH {_DEDUPLICATED_CHANGES}, {_DELIVERED}
    SELECT * FROM delivered
    UNION ALL SELECT stored.* FROM {_snapshot_sql()} stored ANTI JOIN delivered ON {_trip_join_condition("stored", "delivered")}"""

TRIP_JSON_REJECTS = f"""
    WITH {_OBJECTS}
    SELECT line_no, line_text, if(body IS NULL, 'not_an_object', 'missing_key') AS reason
    FROM objects JOIN trip_json_lines USING (line_no) WHERE coalesce({_json_field_sql("uuid", "VARCHAR")}, '') = ''"""

TRIP_JSON_INFER_SCHEMA = f"""
    WITH {_OBJECTS},
    members AS (SELECT unnest(map_entries(body::JSON::MAP(VARCHAR, JSON)), recursive := true) FROM objects),
    kinds AS (
        SELECT key AS field,
            CASE WHEN json_type(value) LIKE '%BIGINT' AND try_cast(value AS BIGINT) IS NOT NULL THEN 'bigint'
                WHEN json_type(value) IN ('UBIGINT', 'DOUBLE') THEN 'double'
                WHEN json_type(value) = 'VARCHAR' THEN 'string' WHEN json_type(value) = 'OBJECT' THEN 'struct'
                ELSE nullif(lower(json_type(value)), 'null') END AS kind
        FROM members)
    SELECT field,
        CASE WHEN min(kind) = max(kind) THEN min(kind) WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
        count(*) AS present, count(kind) AS filled
    FROM kinds GROUP BY field"""

TRIP_COMMIT_REPLAY = f"WITH {_DEDUPLICATED_CHANGES} SELECT * FROM {_snapshot_sql()}"

TRIP_STREAM_REPLICA = TRIP_COMMIT_REPLAY

TRIP_MERGE_ON_READ_FILTER = f"{TRIP_COMMIT_REPLAY} WHERE fare BETWEEN 20 AND 50"

TRIP_OVERWRITE_THEN_UPDATE = f"""WITH {_DEDUPLICATED_CHANGES} SELECT * FROM {_snapshot_sql("commit_time >= '20220403093020419'")}"""

TRIP_AS_OF = f"""WITH {_DEDUPLICATED_CHANGES} SELECT * FROM {_snapshot_sql("commit_time <= '20220405111356850'")}"""

TRIP_AS_OF_PREVIEW = (
    f"{TRIP_AS_OF} ORDER BY commit_time DESC, uuid, partitionpath NULLS FIRST LIMIT 5"
)

TRIP_EVENT_TIME_MERGE = f"""
    WITH {_DEDUPLICATED_CHANGES},
    since_last_delete AS (
        SELECT * FROM winners QUALIFY commit_time > coalesce(
            max(commit_time) FILTER (operation = 'delete') OVER (PARTITION BY uuid, partitionpath), ''))
    SELECT {_COLUMNS} FROM since_last_delete
    QUALIFY row_number() OVER (PARTITION BY uuid, partitionpath ORDER BY ts DESC NULLS LAST, commit_time DESC) = 1"""

TRIP_DELETE_AND_COUNT = f"""
    WITH {_DEDUPLICATED_CHANGES}
    SELECT uuid, partitionpath, count(*) OVER () AS rows_before, greatest(count(*) OVER () - 2, 0) AS rows_after
    FROM {_snapshot_sql()} ORDER BY uuid, partitionpath NULLS FIRST LIMIT 2"""

TRIP_TOP_FARES = f"""
    WITH {_DEDUPLICATED_CHANGES}
    SELECT (row_number() OVER (ORDER BY fare DESC, commit_time DESC, uuid, partitionpath NULLS FIRST))::INT AS position,
        driver, rider, fare, begin_lat, begin_lon, partitionpath, commit_time
    FROM {_snapshot_sql()} WHERE fare BETWEEN 20 AND 50 QUALIFY position <= 20"""

TRIP_INCREMENTAL_FARES = f"""
    WITH {_RECENT}
    SELECT commit_time, fare, begin_lon, begin_lat, ts FROM live
    WHERE fare > 20 AND commit_time > (SELECT min(commit_time) FROM recent)"""

TRIP_COMMIT_LIST = f"""
    WITH {_RECENT}
    SELECT commit_time, (row_number() OVER (ORDER BY commit_time DESC))::INT AS position, live_rows,
        commit_time = min(commit_time) OVER () AS is_begin
    FROM recent"""

TRIP_CHANGE_FEED = f"""
    WITH {_DEDUPLICATED_CHANGES}
    SELECT coalesce(o.uuid, n.uuid) AS uuid, coalesce(o.partitionpath, n.partitionpath) AS partitionpath,
        CASE WHEN o.uuid IS NULL THEN 'insert' WHEN n.uuid IS NULL THEN 'delete' ELSE 'update' END AS change,
        o.fare AS old_fare, n.fare AS new_fare, o.commit_time AS old_commit_time, n.commit_time AS new_commit_time
    FROM {_snapshot_sql("commit_time <= '20220403093020419'")} o
    FULL JOIN {_snapshot_sql("commit_time <= '20220407020133592'")} n ON {_trip_join_condition("o", "n")}
    WHERE o.commit_time IS DISTINCT FROM n.commit_time"""

TRIP_VERSION_HISTORY = f"""
    WITH {_VERSIONS}
    SELECT uuid, partitionpath,
        (row_number() OVER (PARTITION BY uuid, partitionpath ORDER BY commit_time))::INT AS version,
        commit_time AS valid_from, valid_to, ended_by, ts, fare
    FROM versions"""

TRIP_STALE_WRITES = f"""
    WITH {_VERSIONS}
    SELECT n.uuid, n.partitionpath, n.commit_time, o.commit_time AS replaced_commit_time, n.ts, o.ts AS replaced_ts
    FROM versions o JOIN versions n ON {_trip_join_condition("o", "n")} AND o.valid_to = n.commit_time
    WHERE n.ts < o.ts OR (n.ts IS NULL AND o.ts IS NOT NULL)"""

TRIP_TABLE_STORAGE = f"""
    WITH {_DEDUPLICATED_CHANGES}
    SELECT w.partitionpath, count(*) AS stored_rows, count(l.uuid) AS live_rows
    FROM winners w LEFT JOIN {_snapshot_sql()} l ON {_trip_join_condition("w", "l")} AND w.commit_time = l.commit_time GROUP BY 1"""

TRIP_COMMIT_STATS = f"""
    WITH {_DEDUPLICATED_CHANGES},
    steps AS (
        SELECT *, lag(operation, 1, 'delete') OVER (PARTITION BY uuid, partitionpath ORDER BY commit_time) AS last
        FROM winners)
    SELECT *, sum(inserted - deleted) OVER (ORDER BY commit_time)::BIGINT AS rows_after
    FROM (
        SELECT commit_time, sum(received)::BIGINT AS received, (sum(steps.received) - count(*))::BIGINT AS merged_away,
            count(*) FILTER (operation = 'upsert' AND last = 'delete') AS inserted,
            count(*) FILTER (operation = 'upsert' AND last = 'upsert') AS updated,
            count(*) FILTER (operation = 'delete' AND last = 'upsert') AS deleted,
            count(*) FILTER (operation = 'delete' AND last = 'delete') AS missed
        FROM steps GROUP BY commit_time)"""

TRIP_INCREMENTAL_TOTALS = f"""
    WITH {_VERSIONS}
    SELECT instant AS commit_time, driver, count(*) AS trips,
        coalesce(sum(round(fare::VARCHAR::DECIMAL(28, 10) * 100)), 0)::BIGINT AS fare_cents
    FROM held GROUP BY 1, 2"""

TRIP_ROLLBACK = f"""
    WITH {_DEDUPLICATED_CHANGES}
    SELECT n.uuid, n.partitionpath, n.ts, n.driver, n.rider, n.fare, o.uuid IS NULL AS recovered
    FROM {_snapshot_sql("commit_time <> '20220406220745318'")} n LEFT JOIN {_snapshot_sql()} o ON {_trip_join_condition("o", "n")}"""

TRIP_HISTORY_CLEANUP = f"""
    WITH {_VERSIONS}
    SELECT uuid, partitionpath, commit_time, fare, count(*)::INT AS snapshots FROM held
    WHERE instant IN (SELECT DISTINCT commit_time FROM changes ORDER BY 1 DESC LIMIT 3) GROUP BY ALL"""
