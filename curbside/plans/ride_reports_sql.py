"""DuckDB SQL reference queries for :mod:`curbside.plans.ride_reports`."""

from collections.abc import Mapping, Sequence

from curbside.functions.labels import Band
from curbside.plans.shared_sql import PARTITION_DATE, RIDES, deduplicate_rides_sql
from curbside.rides import codes


def _code_to_label_sql(code_expr: str, labels: Mapping[int, str]) -> str:
    when_clauses = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in labels.items()
    )
    return f"CASE {code_expr} {when_clauses} END"


def _band_predicate_sql(column: str, band: Band) -> str:
    return (
        f"{column} > {band.low}"
        if band.high is None
        else f"{column} BETWEEN {band.low} AND {band.high}"
    )


def _band_label_sql(column: str, bands: Sequence[Band]) -> str:
    when_clauses = " ".join(
        f"WHEN {_band_predicate_sql(column, band)} THEN '{band.name}'" for band in bands
    )
    return f"CASE {when_clauses} ELSE 'none' END"


def _band_totals_sql(column: str, bands: Sequence[Band]) -> str:
    agg_exprs = ", ".join(
        f'sum(if({_band_predicate_sql(column, band)}, 1, 0))::BIGINT AS "{band.name}"'
        for band in bands
    )
    return f"SELECT {agg_exprs} FROM rides"


def _unpivot_bands_sql(column: str, bands: Sequence[Band]) -> str:
    return f"({_band_totals_sql(column, bands)}) UNPIVOT INCLUDE NULLS (total FOR label IN (COLUMNS(*)))"


_PRODUCT = _code_to_label_sql("product_id", codes.PRODUCT_NAMES)
_TIMELINESS = _code_to_label_sql("type", codes.TIMELINESS_NAMES)
_TRAFFIC = f"""CASE WHEN rides.traffic_type IS NOT NULL
    THEN coalesce({_code_to_label_sql("rides.traffic_type", codes.TRAFFIC_NAMES)}, '{codes.UNKNOWN_TRAFFIC}') END"""
_SQL_TRAFFIC = f"coalesce({_code_to_label_sql('traffic_type', codes.SQL_TRAFFIC_NAMES)}, '{codes.UNKNOWN_TRAFFIC}')"
_WEEKDAY = _code_to_label_sql("isodow(departed)", codes.WEEKDAY_NAMES)

_PRODUCT_AND_TIMELINESS = f"""
    SELECT 'product' AS report, product_id AS code, {_PRODUCT} AS label, count(*) AS total
    FROM rides GROUP BY product_id
    UNION ALL SELECT 'timeliness', type, {_TIMELINESS}, count(*) FROM rides GROUP BY type"""

REPORT_PRODUCT = f"WITH {RIDES} SELECT {_PRODUCT} AS order_type, count(*) AS total FROM rides GROUP BY product_id"

REPORT_TIMELINESS = f"WITH {RIDES} SELECT {_TIMELINESS} AS order_realtime, count(*) AS total FROM rides GROUP BY type"

REPORT_TRAFFIC = f"""
    WITH {RIDES} SELECT {_TRAFFIC} AS traffic_type, count(*) AS total FROM rides GROUP BY rides.traffic_type"""

REPORT_PRICE = f"WITH {RIDES} {_band_totals_sql('pre_total_fee', codes.PRICE_BANDS)}"

REPORT_DISTANCE = (
    f"WITH {RIDES} {_band_totals_sql('start_dest_distance', codes.DISTANCE_BANDS)}"
)

REPORT_WEEKDAY = (
    f"WITH {RIDES} SELECT {_WEEKDAY} AS week, count(*) AS total FROM rides GROUP BY 1"
)

_SIX_REPORTS = f"""{_PRODUCT_AND_TIMELINESS}
    UNION ALL SELECT 'traffic', traffic_type, {_TRAFFIC}, count(*) FROM rides GROUP BY traffic_type
    UNION ALL SELECT 'weekday', NULL, {_WEEKDAY}, count(*) FROM rides GROUP BY 3
    UNION ALL SELECT 'price', NULL, label, total FROM {_unpivot_bands_sql("pre_total_fee", codes.PRICE_BANDS)}
    UNION ALL SELECT 'distance', NULL, label, total FROM {_unpivot_bands_sql("start_dest_distance", codes.DISTANCE_BANDS)}"""

RIDE_REPORTS_RUN = f"WITH {RIDES} {_SIX_REPORTS}"

_REMAINING_RIDES = f"""
    rides AS (
        SELECT r.* FROM ({deduplicate_rides_sql("ride_orders")}) r ANTI JOIN ride_deletes d
            ON d.order_id = r.order_id AND nullif(d.partitionpath, '') IS NOT DISTINCT FROM r.partitionpath)"""

RIDE_REPORTS_REFRESH = f"WITH {_REMAINING_RIDES} {_SIX_REPORTS}"

_FOUR_REPORTS = f"""{_PRODUCT_AND_TIMELINESS}
    UNION ALL SELECT 'traffic', traffic_type, {_SQL_TRAFFIC}, count(*) FROM rides GROUP BY traffic_type
    UNION ALL SELECT 'price', NULL, replace(label, '+', '_'), total
    FROM {_unpivot_bands_sql("pre_total_fee", codes.PRICE_BANDS)}"""

RIDE_SQL_REPORTS_RUN = f"WITH {RIDES} {_FOUR_REPORTS}"

RIDE_CATALOG_SYNC = f"""
    SELECT 'published' AS stage, * FROM ({RIDE_SQL_REPORTS_RUN})
    UNION ALL SELECT 'changed', * FROM (WITH {_REMAINING_RIDES} {_FOUR_REPORTS})"""

RIDE_REPORT_CUBE = f"""
    WITH {RIDES}
    SELECT grouping(product_id, type, traffic_type)::INT AS rolled_up, product_id, type, traffic_type,
        count(*) AS total, sum(pre_total_fee) AS fee_total
    FROM rides GROUP BY CUBE (product_id, type, traffic_type) HAVING count(*) > 0"""

RIDE_PRICE_BY_DISTANCE = f"""
    WITH {RIDES}
    SELECT *, total / sum(total) OVER (PARTITION BY distance_band) AS share
    FROM (
        SELECT {_band_label_sql("start_dest_distance", codes.DISTANCE_BANDS)} AS distance_band,
            {_band_label_sql("pre_total_fee", codes.PRICE_BANDS)} AS price_band, count(*) AS total
        FROM rides GROUP BY ALL)"""

RIDE_DATE_RANGE_REPORT = f"""
    WITH {RIDES}
    SELECT ride_date, product_id, count(*) AS total, sum(pre_total_fee) AS fee_total
    FROM (SELECT *, {PARTITION_DATE} AS ride_date FROM rides)
    WHERE ride_date BETWEEN DATE '2022-03-07' AND DATE '2022-03-13'
    GROUP BY ALL"""
