"""Reports on the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from curbside.functions.numbers import text_cents, sum_cents
from curbside.orders.messages import OPEN
from curbside.sources.batches import BatchFolder
from curbside.table import Commit, VersionedTable


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate order count, distinct users and revenue in cents by day and current status."""
    return (
        orders.dropna(subset="ts")
        .groupBy("day", "order_status")
        .agg(
            count("*").alias("orders"),
            count_distinct("user_id").alias("users"),
            sum_cents(text_cents(col("order_money"))).alias("revenue_cents"),
        )
    )


def daily_orders(orders: DataFrame) -> DataFrame:
    """Return the total and open order counts and the latest message arrival time per day."""
    return orders.groupBy("day").agg(
        count("*").alias("orders"),
        count_if(col("order_status") == OPEN).alias("open_orders"),
        F.max("msg_time").alias("last_arrival"),
    )


def superseded_orders(orders: DataFrame) -> DataFrame:
    """Count each day's orders that also appear in a later partition, and sum their double-counted revenue.

    An update after midnight goes to the next day's partition and leaves the earlier row in place. An order has at
    most one row per day, so each window partition is small.
    """
    dated = orders.dropna(subset="ts")
    flagged = dated.withColumn(
        "superseded", col("day") < F.max("day").over(Window.partitionBy("order_id"))
    )
    return flagged.groupBy("day").agg(
        count("*").alias("orders"),
        count_if("superseded").alias("superseded"),
        sum_cents(text_cents(when(col("superseded"), col("order_money")))).alias(
            "superseded_cents"
        ),
    )


def publish_daily_revenue(
    table: VersionedTable, commit: Commit, output: BatchFolder
) -> None:
    """Idempotently publish the daily revenue report for one table version, without blocking writers."""
    report = daily_revenue(table.read(commit)).select(
        lit(commit.sequence).alias("table_version"), "*"
    )
    output.add(report, commit.instant)
