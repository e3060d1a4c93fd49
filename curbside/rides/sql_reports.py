"""Four of the operational reports as SQL statements, for querying the ride table through the catalog.

They differ from the DataFrame reports in their traffic labels, which also treat a null code as unknown, and in naming
the top price band ``100_``. Downstream consumers rely on both differences.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from curbside.functions.labels import Band
from curbside.rides import codes


def _count_by_code(
    column: str,
    label_column: str,
    labels: Mapping[int, str],
    default_label: str | None = None,
) -> str:
    when_clauses = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in labels.items()
    )
    else_value = f"'{default_label}'" if default_label else "NULL"
    return f"""
        SELECT code, CASE code {when_clauses} ELSE {else_value} END AS {label_column}, count(*) AS total
        FROM (SELECT {column} AS code FROM IDENTIFIER(:rides))
        GROUP BY code"""


def _count_in_band(band: Band) -> str:
    predicate = (
        f"> {band.low}" if band.high is None else f"BETWEEN {band.low} AND {band.high}"
    )
    return (
        f"sum(if(pre_total_fee {predicate}, 1, 0)) AS `{band.name.replace('+', '_')}`"
    )


STATEMENTS = {
    "product": _count_by_code("product_id", "order_type", codes.PRODUCT_NAMES),
    "timeliness": _count_by_code("type", "order_type", codes.TIMELINESS_NAMES),
    "traffic": _count_by_code(
        "traffic_type", "traffic_type", codes.SQL_TRAFFIC_NAMES, codes.UNKNOWN_TRAFFIC
    ),
    "price": f"SELECT {', '.join(map(_count_in_band, codes.PRICE_BANDS))} FROM IDENTIFIER(:rides)",
}
"""The SQL statement for each report. The ``rides`` parameter is the table name."""


def run_sql_reports(spark: SparkSession, table_name: str) -> dict[str, DataFrame]:
    """Run the SQL reports over a view or catalog table, such as ``rides`` or ``fleet.rides``."""
    return {
        name: spark.sql(statement, args={"rides": table_name})
        for name, statement in STATEMENTS.items()
    }
