"""The six operational reports and cross-tabulations of their dimensions.

Reports read *facts*: the six dimensions and a ``total``. Facts can be one row per ride, from :func:`build_ride_facts`,
or pre-aggregated, which lets all reports share a single table scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping_id,
    lit,
    raise_error,
    when,
)

from curbside.functions.labels import Band, band_label, label
from curbside.functions.times import epoch_seconds, weekday_of
from curbside.operators.frames import union_all
from curbside.rides import codes
from curbside.rides.shaping import partition_date
from curbside.session import run_concurrently
from curbside.table import COMMIT_TIME, TableSpec, VersionedTable
from curbside.table.files import partition_label
from curbside.workspace import cached, write_and_read

REPORT_COLUMNS = (
    "product_id",
    "type",
    "traffic_type",
    "pre_total_fee",
    "start_dest_distance",
    "departure_time",
)
DIMENSIONS = (
    "product_id",
    "type",
    "traffic_type",
    "price_band",
    "distance_band",
    "weekday",
)

PARTITION_TOTALS = TableSpec(
    "partition_totals", key=("partitionpath", *DIMENSIONS), nullable_key=True
)
"""Ride facts aggregated per partition; see :func:`refresh_totals`."""

_LAST_AGGREGATED_COMMIT_KEY = "counted_ride_commit"


def build_ride_facts(rides: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Project each ride onto the report dimensions. Invalid timestamps and values outside all bands become null."""
    return rides.select(*passthrough_columns, *REPORT_COLUMNS).select(
        *passthrough_columns,
        "product_id",
        "type",
        "traffic_type",
        band_label(col("pre_total_fee"), codes.PRICE_BANDS).alias("price_band"),
        band_label(col("start_dest_distance"), codes.DISTANCE_BANDS).alias(
            "distance_band"
        ),
        weekday_of(epoch_seconds(col("departure_time"))).alias("weekday"),
        lit(1).alias("total"),
    )


def product_report(facts: DataFrame, strict: bool = False) -> DataFrame:
    """Count rides by product line. An unknown code gets a null label, or fails the job if ``strict``."""
    return _count_by_code(
        facts,
        "product_id",
        label(col("code"), codes.PRODUCT_NAMES, strict=strict),
        "order_type",
    )


def timeliness_report(facts: DataFrame, strict: bool = False) -> DataFrame:
    """Count real-time and booked rides. An unknown code gets a null label, or fails the job if ``strict``."""
    return _count_by_code(
        facts,
        "type",
        label(col("code"), codes.TIMELINESS_NAMES, strict=strict),
        "order_realtime",
    )


def traffic_report(facts: DataFrame) -> DataFrame:
    """Count rides by traffic type. Each unknown code gets its own row."""
    label_expr = label(col("code"), codes.TRAFFIC_NAMES, codes.UNKNOWN_TRAFFIC)
    return _count_by_code(facts, "traffic_type", label_expr, "traffic_type")


def price_report(facts: DataFrame) -> DataFrame:
    """Count rides by price band, as one row with a column per band. The counts are null for empty input."""
    return _band_report(facts, "price_band", codes.PRICE_BANDS)


def distance_report(facts: DataFrame) -> DataFrame:
    """Count rides by distance band, as one row with a column per band. The counts are null for empty input."""
    return _band_report(facts, "distance_band", codes.DISTANCE_BANDS)


def weekday_report(facts: DataFrame, strict: bool = False) -> DataFrame:
    """Count rides by departure weekday. Invalid timestamps are grouped under null, or fail the job if ``strict``."""
    label_expr = label(col("weekday"), codes.WEEKDAY_NAMES)
    if strict:
        label_expr = coalesce(
            label_expr, raise_error("a ride has an invalid departure_time")
        )
    return _aggregate_totals(facts, "weekday").select(label_expr.alias("week"), "total")


def run_reports(
    spark: SparkSession,
    table_path: str,
    output_path: str,
    strict: bool = False,
    totals_path: str | None = None,
) -> dict[str, DataFrame]:
    """Write each of the six reports to ``<output_path>/<name>`` and return them by name.

    A single scan of one snapshot aggregates the facts by all dimensions. Only that small summary is cached, and it is
    unpersisted once the reports are written. If ``totals_path`` is set, the aggregates are stored there between runs,
    and each run scans only the partitions that have changed.
    """
    rides = VersionedTable(spark, table_path)
    if totals_path is None:
        facts = build_ride_facts(rides.snapshot())
    else:
        facts = refresh_totals(
            rides, VersionedTable(spark, totals_path, PARTITION_TOTALS)
        )
    with cached(_aggregate_totals(facts, *DIMENSIONS)) as summary_df:
        reports = {
            "product": product_report(summary_df, strict),
            "timeliness": timeliness_report(summary_df, strict),
            "traffic": traffic_report(summary_df),
            "price": price_report(summary_df),
            "distance": distance_report(summary_df),
            "weekday": weekday_report(summary_df, strict),
        }
        write_actions = [
            partial(write_and_read, df, f"{output_path}/{name}")
            for name, df in reports.items()
        ]
        return dict(zip(reports, run_concurrently(spark, write_actions), strict=True))


def refresh_totals(rides: VersionedTable, totals: VersionedTable) -> DataFrame:
    """Re-aggregate the partitions that changed since the last refresh and return the facts for the whole table."""
    head = rides.version()
    last_commit = totals.progress(_LAST_AGGREGATED_COMMIT_KEY)
    changed_partitions = (
        head.differing_partitions(rides.timeline.load(last_commit))
        if last_commit
        else None
    )
    facts = _aggregate_totals(
        build_ride_facts(rides.read(head, changed_partitions), "partitionpath"),
        *PARTITION_TOTALS.key,
    )
    if last_commit:
        unchanged_df = totals.snapshot().filter(
            ~partition_label(rides.spec).isin(sorted(changed_partitions))
        )
        facts = facts.unionByName(unchanged_df.drop(COMMIT_TIME))
    return totals.read(
        totals.overwrite(facts, progress={_LAST_AGGREGATED_COMMIT_KEY: head.sequence})
    )


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union any of the reports above into a long-format table of ``report``, ``code``, ``label`` and ``total``."""

    def to_long_format(name: str, df: DataFrame) -> DataFrame:
        if "total" not in df.columns:
            df = df.unpivot([], None, "label", "total")
        code = col("code") if "code" in df.columns else lit(None).cast("int")
        (label_column,) = set(df.columns) - {"code", "total"}
        return df.select(
            lit(name).alias("report"),
            code.alias("code"),
            col(label_column).alias("label"),
            "total",
        )

    return union_all(to_long_format(name, df) for name, df in reports.items())


def report_cube(rides: DataFrame) -> DataFrame:
    """Count rides and sum fees by every subset of product, timeliness and traffic type.

    ``rolled_up`` is the grouping ID (4, 2 and 1 for omitted dimensions), which distinguishes subtotals from null codes.
    """
    dimensions = ("product_id", "type", "traffic_type")
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    aggregated_df = rides.groupBy(*dimensions).agg(*_ride_and_fee_aggregates())
    sums = [F.sum(name).alias(name) for name in ("total", "fee_total")]
    cube_df = aggregated_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"), *sums
    )
    return cube_df.select("rolled_up", *dimensions, "total", "fee_total")


def price_by_distance(facts: DataFrame) -> DataFrame:
    """Count rides by distance and price band, with shares within each distance band. Null bands become ``none``."""
    counts_df = _aggregate_totals(facts, "distance_band", "price_band").fillna("none")
    return counts_df.withColumn(
        "share", col("total") / F.sum("total").over(Window.partitionBy("distance_band"))
    )


def date_range_report(
    table: VersionedTable, start_date: date, end_date: date
) -> DataFrame:
    """Count rides and sum fees by partition date and product. Out-of-range partitions are pruned before listing."""
    ride_date = partition_date(col("partitionpath"))
    rides = table.snapshot(
        partitions=table.partitions(ride_date.between(start_date, end_date))
    )
    totals_df = rides.groupBy("partitionpath", "product_id").agg(
        *_ride_and_fee_aggregates()
    )
    return totals_df.select(
        ride_date.alias("ride_date"), "product_id", "total", "fee_total"
    )


def _ride_and_fee_aggregates() -> list[Column]:
    return [count("*").alias("total"), F.sum("pre_total_fee").alias("fee_total")]


def _aggregate_totals(facts: DataFrame, *dimensions: str | Column) -> DataFrame:
    return facts.groupBy(*dimensions).agg(F.sum("total").alias("total"))


def _count_by_code(
    facts: DataFrame, dimension: str, label_expr: Column, label_column: str
) -> DataFrame:
    """Aggregate by code before adding labels, so codes that share a label are not merged."""
    return _aggregate_totals(facts, col(dimension).alias("code")).select(
        "code", label_expr.alias(label_column), "total"
    )


def _band_report(facts: DataFrame, dimension: str, bands: Sequence[Band]) -> DataFrame:
    band_counts = {
        band.name: when(col(dimension) == band.name, col("total")).otherwise(0)
        for band in bands
    }
    return facts.agg(*(F.sum(total).alias(name) for name, total in band_counts.items()))
