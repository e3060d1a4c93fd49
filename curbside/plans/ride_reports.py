"""Operational ride reports."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbside.functions.text import quote_name, quote_sql_literal
from curbside.plans.ride_tables import create_ride_table
from curbside.rides import reports
from curbside.rides.loading import RIDE_TABLE, load_export
from curbside.rides.shaping import deduplicate_rides
from curbside.rides.sql_reports import run_sql_reports
from curbside.sources.datasets import RIDE_DELETES, RIDE_ORDERS
from curbside.table import Storage, VersionedTable
from curbside.workspace import create_scratch_folder, write_and_read


def ride_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six operational reports on a single ride table snapshot and union the results."""
    output_path = create_scratch_folder(spark, "reports").path
    return reports.union_reports(
        reports.run_reports(spark, create_ride_table(spark, data_dir).path, output_path)
    )


def ride_reports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the six reports after applying deletes, scanning only the affected partitions."""
    ride_table = create_ride_table(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "reports")
    totals_table = VersionedTable(
        spark, scratch_dir / "totals", reports.PARTITION_TOTALS
    )
    reports.refresh_totals(ride_table, totals_table)
    ride_table.delete(RIDE_DELETES.read(spark, data_dir))
    return reports.union_reports(
        reports.run_reports(
            spark,
            ride_table.path,
            scratch_dir / "reports",
            totals_path=totals_table.path,
        )
    )


def ride_sql_reports_run(
    spark: SparkSession, data_dir: str, sql_name: str = "rides"
) -> DataFrame:
    """Register the ride table as ``sql_name``, run the four SQL reports and union the results."""
    return reports.union_reports(
        run_sql_reports(spark, create_ride_table(spark, data_dir).register(sql_name))
    )


def ride_catalog_sync(
    spark: SparkSession, data_dir: str, database: str = "fleet", name: str = "rides"
) -> DataFrame:
    """Run the SQL reports against a persistent catalog entry, before and after committing the delete requests.

    The table is merge-on-read, so the second stage reads uncompacted changes through the same entry.
    """
    scratch_dir = create_scratch_folder(spark, "catalog")
    spec = replace(RIDE_TABLE, storage=Storage.MERGE_ON_READ)
    table = load_export(
        RIDE_ORDERS.read(spark, data_dir), name, scratch_dir / "rides", spec
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} LOCATION {quote_sql_literal(scratch_dir / 'database')}"
    )
    sql_name = table.publish_as(f"{database}.{name}")

    def materialize_reports(stage: str) -> DataFrame:
        reports_df = reports.union_reports(run_sql_reports(spark, sql_name))
        return write_and_read(
            reports_df.select(lit(stage).alias("stage"), "*"), scratch_dir / stage
        )

    published_df = materialize_reports("published")
    table.delete(RIDE_DELETES.read(spark, data_dir))
    return published_df.union(materialize_reports("changed"))


def report_product(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count rides by product line. If ``strict`` is set, an unknown code fails the job."""
    return reports.product_report(_read_ride_facts(spark, data_dir), strict).drop(
        "code"
    )


def report_timeliness(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count real-time and pre-booked rides. If ``strict`` is set, an unknown code fails the job."""
    return reports.timeliness_report(_read_ride_facts(spark, data_dir), strict).drop(
        "code"
    )


def report_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by traffic type."""
    return reports.traffic_report(_read_ride_facts(spark, data_dir)).drop("code")


def report_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the ride count for each of the five price bands."""
    return reports.price_report(_read_ride_facts(spark, data_dir))


def report_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the ride count for each of the five distance bands."""
    return reports.distance_report(_read_ride_facts(spark, data_dir))


def report_weekday(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count rides by departure weekday. If ``strict`` is set, an invalid timestamp fails the job."""
    return reports.weekday_report(_read_ride_facts(spark, data_dir), strict)


def ride_report_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube over product, timeliness and traffic type, including all subtotals and the grand total."""
    return reports.report_cube(deduplicate_rides(RIDE_ORDERS.read(spark, data_dir)))


def ride_price_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate rides by price and distance band, including rides that match no band."""
    return reports.price_by_distance(_read_ride_facts(spark, data_dir))


def ride_date_range_report(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2022, 3, 7),
    last: date = date(2022, 3, 13),
) -> DataFrame:
    """Aggregate ride counts and fees by day and product, pruning partitions outside the date range."""
    return reports.date_range_report(create_ride_table(spark, data_dir), first, last)


def _read_ride_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.build_ride_facts(
        deduplicate_rides(RIDE_ORDERS.read(spark, data_dir))
    )
