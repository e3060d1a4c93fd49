"""DuckDB SQL reference queries for the exact results of :mod:`curbside.plans.ride_analyses`."""

from curbside.plans.shared_sql import PARTITION_DATE, RIDES, parse_timestamp_sql


def _has_valid_coordinates(prefix: str) -> str:
    return f"abs({prefix}_lng) <= 180 AND abs({prefix}_lat) <= 90 AND NOT ({prefix}_lng = 0 AND {prefix}_lat = 0)"


def _pagerank_iteration_sql(number: int) -> str:
    return f"""
    rank_{number} AS MATERIALIZED (
        SELECT x, y, departures,
            0.15 / n + 0.85 * (coalesce(arriving, 0)
                + (SELECT coalesce(sum(score), 0) FROM rank_{number - 1} WHERE departures = 0) / n) AS score
        FROM cells LEFT JOIN (
            SELECT to_x AS x, to_y AS y, sum(score / departures) AS arriving
            FROM routes JOIN rank_{number - 1} r ON from_x = r.x AND from_y = r.y GROUP BY 1, 2) USING (x, y))"""


_ROUTES = f"""{RIDES},
    routes AS MATERIALIZED (
        SELECT city_id, pre_total_fee,
            floor(100 * starting_lng)::INT AS from_x, floor(100 * starting_lat)::INT AS from_y,
            floor(100 * dest_lng)::INT AS to_x, floor(100 * dest_lat)::INT AS to_y
        FROM rides WHERE {_has_valid_coordinates("starting")} AND {_has_valid_coordinates("dest")})"""

RIDE_QUALITY_CHECKS = f"""
    WITH dated AS (
        SELECT *, pre_total_fee AS fee, start_dest_distance AS metres,
            ({parse_timestamp_sql("departure_time")})::DATE AS departed, {PARTITION_DATE} AS filed
        FROM ride_orders),
    counts AS (
        SELECT count(*) AS checked,
            count(*) FILTER (order_id IS NULL) AS missing_key,
            count(*) FILTER (coalesce(product_id, -1) NOT BETWEEN 1 AND 4) AS unknown_product,
            count(*) FILTER (coalesce(type, -1) NOT IN (0, 1)) AS unknown_type,
            count(*) FILTER (coalesce(traffic_type, -1) NOT IN (0, 1, 2, 3, 4, 5, 6, 302)) AS unknown_traffic,
            count(*) FILTER (fee IS NULL OR fee < 0 OR (floor(fee) IN (15, 30, 50) AND fee > floor(fee)))
                AS fee_in_no_band,
            count(*) FILTER (metres IS NULL OR metres < 0 OR metres = 50001
                OR (floor(metres) IN (10000, 20000, 30000, 50000) AND metres > floor(metres))) AS distance_in_no_band,
            count(*) FILTER (departed IS NULL) AS invalid_departure,
            count(*) FILTER (filed IS NULL) AS invalid_date,
            count(*) FILTER (departed <> filed) AS date_mismatch
        FROM dated)
    SELECT check_name, checked, failed FROM counts UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE (checked))))"""

RIDE_CROSS_PARTITION_ORDERS = f"""
    WITH {RIDES}
    SELECT order_id, partitionpath, count(*) OVER (PARTITION BY order_id) AS copies,
        row_number() OVER (PARTITION BY order_id ORDER BY ts DESC NULLS LAST, line_no DESC) = 1 AS keep
    FROM rides QUALIFY copies > 1"""

RIDE_FARE_OUTLIERS = f"""
    WITH {RIDES},
    priced AS (
        SELECT order_id, partitionpath, product_id, floor(start_dest_distance / 1000)::BIGINT AS km, pre_total_fee
        FROM rides WHERE product_id IS NOT NULL AND pre_total_fee IS NOT NULL AND start_dest_distance > 0),
    medians AS (
        SELECT product_id, km, list(pre_total_fee ORDER BY pre_total_fee)[(count(*) + 1) // 2] AS median_fee
        FROM priced GROUP BY ALL)
    SELECT priced.*, median_fee, if(pre_total_fee > 3 * median_fee, 'high', 'low') AS side
    FROM priced JOIN medians USING (product_id, km)
    WHERE pre_total_fee > 3 * median_fee OR pre_total_fee * 3 < median_fee"""

RIDE_HOURLY_DEMAND = f"""
    WITH {RIDES}
    SELECT *, total / sum(total) OVER (PARTITION BY city_id) AS share,
        (rank() OVER (PARTITION BY city_id ORDER BY total DESC))::INT AS busy_rank
    FROM (
        SELECT city_id, isodow(departed)::INT AS weekday, hour(departed)::INT AS hour, count(*) AS total,
            count(*) FILTER (type = 1) AS booked
        FROM rides WHERE departed IS NOT NULL GROUP BY ALL)"""

RIDE_DAILY_TREND = f"""
    WITH {RIDES},
    days AS (
        SELECT city_id, departed::DATE AS ride_date, count(*) AS total
        FROM rides WHERE departed IS NOT NULL GROUP BY ALL)
    SELECT d.city_id, d.ride_date, d.total, sum(e.total) FILTER (d.ride_date - e.ride_date < 7)::BIGINT AS total_7d,
        d.total / sum(e.total) FILTER (d.ride_date - e.ride_date = 7) AS week_ratio
    FROM days d JOIN days e ON d.city_id IS NOT DISTINCT FROM e.city_id AND d.ride_date - e.ride_date BETWEEN 0 AND 7
    GROUP BY 1, 2, 3"""

RIDE_PICKUP_WAITS = f"""
    WITH {RIDES},
    waits AS (
        SELECT city_id, product_id, epoch({parse_timestamp_sql("arrive_time")})::BIGINT - ts AS wait FROM rides WHERE type = 0)
    SELECT city_id, product_id, count(*) AS rides, avg(wait) AS mean_wait,
        list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_wait,
        list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_wait
    FROM waits WHERE wait >= 0 GROUP BY ALL"""

RIDE_PEAK_LOAD = f"""
    WITH {RIDES},
    spans AS (
        SELECT city_id, departed, departed + to_minutes(try_cast(normal_time AS INT)) AS ended FROM rides
        WHERE city_id IS NOT NULL AND regexp_full_match(normal_time, '[0-9]{{1,4}}') AND ended > departed),
    steps AS (
        SELECT city_id, departed AS moment, 1 AS change FROM spans UNION ALL SELECT city_id, ended, -1 FROM spans),
    loads AS (SELECT *, sum(change) OVER (PARTITION BY city_id ORDER BY moment)::BIGINT AS under_way FROM steps)
    SELECT city_id, moment::DATE AS ride_date, under_way AS peak, moment AS peak_time FROM loads WHERE change = 1
    QUALIFY row_number() OVER (PARTITION BY city_id, moment::DATE ORDER BY under_way DESC, moment) = 1"""

RIDE_TOP_ROUTES = f"""
    WITH {_ROUTES}
    SELECT city_id,
        (row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, from_x, from_y, to_x, to_y))::INT AS position,
        from_x, from_y, to_x, to_y, count(*) AS total, avg(pre_total_fee) AS mean_fee
    FROM routes WHERE city_id IS NOT NULL GROUP BY city_id, from_x, from_y, to_x, to_y QUALIFY position <= 10"""

RIDE_PICKUP_HOTSPOTS = f"""
    WITH RECURSIVE {RIDES},
    cells AS (
        SELECT city_id, floor(100 * starting_lng)::INT AS cell_x, floor(100 * starting_lat)::INT AS cell_y,
            count(*) AS pickups
        FROM rides WHERE city_id IS NOT NULL AND {_has_valid_coordinates("starting")} GROUP BY ALL),
    busy AS MATERIALIZED (
        SELECT * FROM cells WINDOW city AS (PARTITION BY city_id)
        QUALIFY pickups * count(*) OVER city >= 2 * sum(pickups) OVER city),
    reached AS (
        SELECT *, cell_x AS x, cell_y AS y, pickups AS there FROM busy
        UNION
        SELECT r.city_id, r.cell_x, r.cell_y, r.pickups, b.cell_x, b.cell_y, b.pickups
        FROM reached r JOIN busy b ON b.city_id = r.city_id AND abs(b.cell_x - r.x) <= 1 AND abs(b.cell_y - r.y) <= 1)
    SELECT city_id, cell_x, cell_y, pickups, min([x, y])[1] AS hotspot_x, min([x, y])[2] AS hotspot_y,
        sum(there)::BIGINT AS hotspot_pickups
    FROM reached GROUP BY ALL"""

RIDE_ZONE_RANK = f"""
    WITH {_ROUTES},
    cells AS MATERIALIZED (
        SELECT x, y, sum(departs) AS departures, count(*) OVER () AS n
        FROM (SELECT from_x AS x, from_y AS y, 1 AS departs FROM routes UNION ALL SELECT to_x, to_y, 0 FROM routes)
        GROUP BY x, y),
    rank_0 AS (SELECT x, y, departures, 1 / n AS score FROM cells),
    {",".join(map(_pagerank_iteration_sql, range(1, 21)))}
    SELECT x AS cell_x, y AS cell_y, score FROM rank_20"""
