"""Repair orders that corrections left duplicated across partitions or in the wrong partition of the ride table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    day,
    first,
    isnull,
    lit,
    month,
    row_number,
    struct,
    when,
    year,
)

from curbside.functions.times import date_of
from curbside.operators.joins import null_safe_join
from curbside.rides.loading import RIDE_TABLE
from curbside.rides.shaping import RIDE_KEY_COLUMNS, RIDE_ORDERING_COLUMNS
from curbside.table import COMMIT_TIME, DELETED, Commit, TableSpec, VersionedTable
from curbside.workspace import materialize, materialize_with_count

NUMBERED_RIDE_TABLE = replace(RIDE_TABLE, order=RIDE_ORDERING_COLUMNS)
"""Ride table spec that stores ``line_no``, which also breaks ties between an order's rides across partitions."""


def repair_rides(table: VersionedTable) -> Commit:
    """Deduplicate orders across partitions and move each to its departure date's partition, in one commit.

    The latest ride per order is kept, based on the table's ordering columns. If it has no valid departure time, it
    stays in its current partition. No commit is written if the table needs no repair.

    Ranking reads only the key and ordering columns. An order has at most one ride per partition, so the window stays
    small even for a placeholder id.
    """
    head = table.version()
    rides = table.read(head).drop(COMMIT_TIME)
    order_window = Window.partitionBy("order_id").orderBy(_rank(table.spec).desc())
    repair_plan = rides.select(
        *RIDE_KEY_COLUMNS,
        (row_number().over(order_window) == 1).alias("stays"),
        first(_expected_partition_path()).over(order_window).alias("target"),
    )
    # A duplicate already in the target partition needs no delete: upserting the retained ride overwrites it.
    misplaced, misplaced_count = materialize_with_count(
        repair_plan.filter("NOT partitionpath <=> target"), "misplaced-rides"
    )
    if not misplaced_count:
        return head
    rides_to_move = null_safe_join(
        rides, misplaced.filter("stays").drop("stays"), RIDE_KEY_COLUMNS
    )
    upserts = rides_to_move.withColumn("partitionpath", col("target")).drop("target")
    tombstones = misplaced.select(*RIDE_KEY_COLUMNS, lit(True).alias(DELETED))
    return table.upsert(
        materialize(
            upserts.unionByName(tombstones, allowMissingColumns=True), "ride-moves"
        )
    )


def repair_report(table: VersionedTable, before: Commit, after: Commit) -> DataFrame:
    """Return the rides after a repair, each with its ``old_partitionpath`` and the number of duplicates ``dropped``."""
    old_partition = F.max(_rank(table.spec))["partitionpath"].alias("old_partitionpath")
    orders_before = (
        table.read(before)
        .groupBy("order_id")
        .agg(old_partition, (count("*") - 1).alias("dropped"))
    )
    return table.read(after).join(orders_before, "order_id")


def _rank(spec: TableSpec) -> Column:
    return struct(*spec.order, "partitionpath")


def _expected_partition_path() -> Column:
    departure_date = date_of(col("ts"))
    partition_path = concat_ws(
        "-", year(departure_date), month(departure_date), day(departure_date)
    )
    return when(isnull("ts"), col("partitionpath")).otherwise(partition_path)
