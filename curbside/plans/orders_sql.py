"""DuckDB reference queries for the exact results of :mod:`curbside.plans.orders`."""

from curbside.plans.shared_sql import MESSAGES, ORDER_COLUMNS, ORDERS, is_not_blank_sql

ORDER_MESSAGE_DECODE = f"WITH {MESSAGES} SELECT {ORDER_COLUMNS} FROM (SELECT *, key AS order_id FROM messages)"

ORDER_MESSAGE_ENCODE = """
    SELECT record_id, strftime(epoch_ms(created_ms), '%Y%m%d%H%M%S%g') || printf('%06d', seq_no) AS msg_key,
        concat(
            '{"orderId":"' || msg_key || '"',
            ',"userId":"' || user_group || printf('%08d', user_no) || '"',
            ',"orderTime":"' || strftime(epoch_ms(created_ms), '%Y-%m-%d %H:%M:%S.%g') || '"',
            ',"ip":"' || ((ip_number >> 24) & 255) || '.' || ((ip_number >> 16) & 255) || '.'
                || ((ip_number >> 8) & 255) || '.' || (ip_number & 255) || '"',
            ',"orderMoney":' || order_money,
            ',"orderStatus":' || order_status,
            '}') AS msg_value
    FROM order_records"""

ORDER_MESSAGE_FAULTS = f"""
    WITH {MESSAGES}
    SELECT DISTINCT msg_partition, msg_offset,
        CASE WHEN value IS NULL THEN 'no_value' WHEN body IS NULL THEN 'malformed'
            WHEN NOT {is_not_blank_sql("key")} THEN 'no_key' WHEN body_id IS DISTINCT FROM key THEN 'key_mismatch'
            WHEN ts IS NULL THEN 'bad_time' WHEN amount IS NULL OR amount < 0 THEN 'bad_money'
            WHEN coalesce(order_status, '') NOT IN ('0', '1', '2', '3') THEN 'bad_status' END AS fault
    FROM messages WHERE fault IS NOT NULL"""

ORDER_KEY_RECOVERY = f"""
    WITH {MESSAGES},
    keyed AS (SELECT *, NOT {is_not_blank_sql("key")} AS recovered, if(recovered, body_id, key) AS order_id FROM messages)
    SELECT order_id, day, recovered, msg_partition, msg_offset, order_status FROM keyed WHERE {is_not_blank_sql("order_id")}
    QUALIFY row_number() OVER (
        PARTITION BY order_id, day ORDER BY ts DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1"""

ORDER_DAILY_REVENUE = f"""
    WITH {ORDERS}
    SELECT day, order_status, count(*) AS orders, count(DISTINCT user_id) AS users, sum(cents)::BIGINT AS revenue_cents
    FROM stored_orders WHERE ts IS NOT NULL GROUP BY ALL"""

ORDER_DOUBLE_COUNTS = f"""
    WITH {ORDERS},
    dated AS (SELECT * FROM stored_orders WHERE ts IS NOT NULL)
    SELECT day, count(*) AS orders, count(*) FILTER (ts < last_ts) AS superseded,
        sum(if(ts < last_ts, cents, 0))::BIGINT AS superseded_cents
    FROM dated JOIN (SELECT order_id, max(ts) AS last_ts FROM dated GROUP BY 1) USING (order_id) GROUP BY day"""

ORDER_TABLE_COMPACTION = f"""
    WITH {ORDERS} SELECT order_id, day, msg_partition, msg_offset, order_time, order_status FROM stored_orders"""

ORDER_INCREMENTAL_PULL = f"""
    WITH {ORDERS},
    stamped AS (SELECT *, strftime(msg_time, '%Y%m%d%H0000000') AS commit_time FROM stored_orders),
    recent AS (SELECT DISTINCT commit_time FROM stamped ORDER BY 1 DESC LIMIT 50)
    SELECT order_id, day, commit_time, msg_partition, msg_offset, order_status FROM stamped
    WHERE commit_time > (SELECT min(commit_time) FROM recent)"""

ORDER_INCREMENTAL_EXPORT = f"""
    WITH {MESSAGES},
    pulls AS (
        SELECT pull_date, lag(pull_date) OVER (ORDER BY pull_date) AS previous
        FROM (SELECT DISTINCT msg_time::DATE AS pull_date FROM messages)
        WHERE pull_date NOT BETWEEN DATE '2022-04-02' AND DATE '2022-04-04')
    SELECT pull_date, key AS order_id, day, strftime(msg_time, '%Y%m%d%H0000000') AS commit_time, msg_partition,
        msg_offset, order_status
    FROM pulls JOIN messages ON msg_time::DATE <= pull_date WHERE {is_not_blank_sql("key")}
    QUALIFY coalesce(msg_time::DATE > previous, true) AND row_number() OVER (
        PARTITION BY pull_date, key, day ORDER BY ts DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1"""

ORDER_OFFSET_GAPS = """
    SELECT msg_partition, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
        msg_offset - lag(msg_offset) OVER log - 1 AS missing, lag(msg_time) OVER log AS time_before,
        msg_time AS time_after
    FROM order_messages WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset) QUALIFY missing > 0"""

ORDER_LATENESS = f"""
    WITH {MESSAGES},
    timed AS (SELECT DISTINCT msg_partition, msg_offset, msg_time, ts FROM messages WHERE ts IS NOT NULL),
    measured AS (
        SELECT *, epoch_ms(max(ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset)) - epoch_ms(ts) AS behind
        FROM timed)
    SELECT msg_partition, count(*) AS messages, count(*) FILTER (behind > 0) AS out_of_order,
        count(*) FILTER (msg_time::DATE > ts::DATE) AS after_midnight, max(behind) AS max_behind_ms,
        max(epoch_ms(msg_time) - epoch_ms(ts)) AS max_delay_ms
    FROM measured GROUP BY msg_partition"""

ORDER_DAY_COMPLETENESS = f"""
    WITH {MESSAGES}
    SELECT ts::DATE AS order_date, count(*) AS deliveries, wait_hours,
        count(*) FILTER (msg_time >= ts::DATE + to_hours(24 + wait_hours)) AS outstanding
    FROM (SELECT ts, msg_time, unnest([0, 1, 6, 24, 48, 72]) AS wait_hours FROM messages WHERE ts IS NOT NULL)
    GROUP BY order_date, wait_hours"""

ORDER_STATUS_TRANSITIONS = f"""
    WITH {MESSAGES},
    run_starts AS (
        SELECT * FROM messages WHERE {is_not_blank_sql("key")} AND ts IS NOT NULL AND order_status IS NOT NULL
        QUALIFY order_status IS DISTINCT FROM
            lag(order_status) OVER (PARTITION BY key ORDER BY ts, msg_partition, msg_offset)),
    pairs AS (
        SELECT lag(order_status) OVER history AS from_status, order_status AS to_status,
            epoch_ms(ts) - epoch_ms(lag(ts) OVER history) AS millis
        FROM run_starts WINDOW history AS (PARTITION BY key ORDER BY ts, msg_partition, msg_offset))
    SELECT from_status, to_status, count(*) AS moves, avg(millis) AS mean_ms, max(millis) AS max_ms
    FROM pairs WHERE from_status IS NOT NULL GROUP BY ALL"""

ORDER_LINKED_ACCOUNTS = f"""
    WITH RECURSIVE {MESSAGES},
    sightings AS MATERIALIZED (SELECT DISTINCT user_id, address FROM messages WHERE user_id IS NOT NULL),
    spread AS (
        SELECT user_id, address, user_id AS label, true AS moved FROM sightings
        UNION ALL
        SELECT user_id, address, lowest, bool_or(lowest < label) OVER () FROM (
            SELECT *, min(offered) OVER (PARTITION BY user_id) AS lowest FROM (
                SELECT *, if(address IS NULL, label, min(label) OVER (PARTITION BY address)) AS offered
                FROM spread WHERE moved))),
    members AS (SELECT user_id, min(label) AS group_id FROM spread GROUP BY user_id)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM members"""
