"""DuckDB reference queries for the exact results of :mod:`curbside.plans.order_streams`."""

from curbside.plans.shared_sql import MESSAGES, ORDER_COLUMNS, ORDERS, is_not_blank_sql

_EVENTS_CTE = f"{MESSAGES}, order_events AS (SELECT DISTINCT ON (msg_value) * FROM messages WHERE ts IS NOT NULL)"

ORDER_STREAM_UPSERT = f"WITH {ORDERS} SELECT {ORDER_COLUMNS} FROM stored_orders"

ORDER_SEND_AND_INGEST = """
    SELECT strftime(ts, '%Y-%m-%d') AS day, count(*) AS orders, min(ts) AS first_order, max(ts) AS last_order
    FROM (SELECT DISTINCT epoch_ms(created_ms) AS ts, seq_no FROM order_records) GROUP BY 1"""

ORDER_STREAM_RESTART = f"""
    WITH {ORDERS}
    SELECT day, count(*) AS orders, count(*) FILTER (order_status = '0') AS open_orders, max(msg_time) AS last_arrival
    FROM stored_orders GROUP BY day"""

ORDER_STREAM_CONSOLE = (
    f"WITH {MESSAGES} SELECT key, value FROM messages WHERE {is_not_blank_sql('key')}"
)

ORDER_STREAM_STATUS_TOTALS = f"""
    WITH {MESSAGES}
    SELECT order_status, count(*) AS deliveries, max(msg_time) AS last_arrival FROM messages GROUP BY 1"""

ORDER_STREAM_FROM_LATEST = """
    SELECT DISTINCT msg_partition, msg_offset, decode(msg_key) AS order_id FROM order_messages
    QUALIFY coalesce(
        msg_offset > max(msg_offset) FILTER (msg_time < TIMESTAMP '2022-04-04') OVER (PARTITION BY msg_partition),
        true)"""

ORDER_STREAM_WINDOW_REVENUE = f"""
    WITH {_EVENTS_CTE}
    SELECT date_trunc('hour', ts) AS window_start, count(*) AS events, count(*) FILTER (order_status = '0') AS opened,
        count(*) FILTER (order_status = '1') AS cancelled, count(*) FILTER (order_status = '3') AS done,
        sum(if(order_status = '3', cents, 0))::BIGINT AS revenue_cents
    FROM order_events GROUP BY 1"""

ORDER_STREAM_AREA_REVENUE = f"""
    WITH {_EVENTS_CTE},
    ranges AS (SELECT *, first_ip::BIGINT & 4294967295 AS low, last_ip::BIGINT & 4294967295 AS high FROM ip_ranges),
    placed AS (
        SELECT ts, cents, area FROM order_events LEFT JOIN ranges ON address BETWEEN low AND high
        WHERE order_status = '3' QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY high - low, range_id) = 1)
    SELECT ts::DATE AS order_date, area, count(*) AS done, sum(cents)::BIGINT AS revenue_cents
    FROM placed GROUP BY ALL"""

ORDER_STREAM_SESSIONS = f"""
    WITH {_EVENTS_CTE},
    gaps AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS after_gap
        FROM order_events WHERE user_id IS NOT NULL),
    numbered AS (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM gaps)
    SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
        count(*) FILTER (order_status = '0') AS opened
    FROM numbered GROUP BY user_id, number"""

ORDER_STREAM_BURSTS = f"""
    WITH {_EVENTS_CTE},
    windowed AS (
        SELECT user_id, body_id, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
        FROM order_events WHERE order_status = '0' AND user_id IS NOT NULL)
    SELECT user_id, window_start, count(DISTINCT body_id) AS orders FROM windowed GROUP BY ALL
    HAVING count(DISTINCT body_id) >= 5"""

ORDER_STREAM_TIMEOUTS = f"""
    WITH {_EVENTS_CTE},
    marked AS (
        SELECT *, min(ts) FILTER (order_status = '0') OVER (PARTITION BY body_id) AS opened_at
        FROM order_events WHERE body_id IS NOT NULL),
    spans AS (
        SELECT body_id AS order_id, opened_at,
            min(ts) FILTER (order_status IN ('1', '2', '3') AND ts >= opened_at) AS ended_at
        FROM marked GROUP BY 1, 2)
    SELECT * FROM spans WHERE coalesce(ended_at, (SELECT max(ts) FROM order_events)) > opened_at + INTERVAL 30 MINUTE"""
