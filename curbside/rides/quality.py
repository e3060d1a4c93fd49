"""Data quality checks for ride rows that would distort the reports."""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from curbside.functions.labels import band_label
from curbside.functions.text import quote_name
from curbside.functions.times import date_of, epoch_seconds, try_make_date
from curbside.operators.quantiles import exact_quantiles, value_counts
from curbside.rides import codes
from curbside.rides.shaping import (
    RIDE_KEY_COLUMNS,
    RIDE_ORDERING_COLUMNS,
    parse_ride_lines,
)
from curbside.sources.text_files import drop_headers
from curbside.workspace import materialize


def run_quality_checks(orders: DataFrame) -> DataFrame:
    """Count the rows that fail each check in one pass over a raw export. A row can fail multiple checks."""

    def is_unknown_code(column: str, known_codes: Iterable[int]) -> Column:
        return col(column).isNull() | ~col(column).isin(*known_codes)

    departure_date = col("departed")
    partition_date = col("filed")
    checks = {
        "missing_key": col("order_id").isNull(),
        "unknown_product": is_unknown_code("product_id", codes.PRODUCT_NAMES),
        "unknown_type": is_unknown_code("type", codes.TIMELINESS_NAMES),
        "unknown_traffic": is_unknown_code("traffic_type", codes.TRAFFIC_NAMES),
        "fee_in_no_band": band_label(col("pre_total_fee"), codes.PRICE_BANDS).isNull(),
        "distance_in_no_band": band_label(
            col("start_dest_distance"), codes.DISTANCE_BANDS
        ).isNull(),
        "invalid_departure": departure_date.isNull(),
        "invalid_date": partition_date.isNull(),
        "date_mismatch": departure_date != partition_date,
    }
    with_dates = orders.withColumns(
        {
            "departed": date_of(epoch_seconds(col("departure_time"))),
            "filed": try_make_date(col("year"), col("month"), col("day")),
        }
    )
    counts = with_dates.agg(
        count("*").alias("checked"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )
    return counts.unpivot("checked", list(checks), "check_name", "failed").select(
        "check_name", "checked", "failed"
    )


def summarise_delivery(lines: DataFrame) -> DataFrame:
    """Count accepted and rejected lines per input file, with the partition date range of its accepted rides.

    Files containing only a header or blank lines are included with zero counts.
    """
    reason = col("reason")
    reject_reasons = ("field_count", "bad_number", "missing_key")
    partition_date = when(
        reason.isNull(), try_make_date(col("year"), col("month"), col("day"))
    )
    counts = (
        parse_ride_lines(drop_headers(lines))
        .groupBy("file_name")
        .agg(
            count_if(reason.isNull()).alias("accepted"),
            *(count_if(reason == name).alias(name) for name in reject_reasons),
            F.min(partition_date).alias("first_date"),
            F.max(partition_date).alias("last_date"),
        )
    )
    return (
        lines.select("file_name")
        .distinct()
        .join(counts, "file_name", "left")
        .fillna(0, ["accepted", *reject_reasons])
    )


def summarise_columns(rides: DataFrame) -> DataFrame:
    """Profile each column per partition: its type, non-null count and, for numeric columns, its sum as ``total``."""

    def profile_column(field: StructField) -> Column:
        column = col(quote_name(field.name))
        total = (
            F.sum(column.cast("double"))
            if isinstance(field.dataType, NumericType)
            else lit(None).cast("double")
        )
        name = lit(field.name).alias("column_name")
        data_type = lit(field.dataType.simpleString()).alias("column_type")
        return struct(
            name, data_type, count(column).alias("filled"), total.alias("total")
        )

    profiles = array(
        *(
            profile_column(field)
            for field in rides.schema
            if field.name != "partitionpath"
        )
    )
    return (
        rides.groupBy("partitionpath")
        .agg(profiles.alias("columns"))
        .select("partitionpath", inline("columns"))
    )


def find_cross_partition_orders(rides: DataFrame) -> DataFrame:
    """Return the rides of orders duplicated across partitions, flagging the latest per order with ``keep``.

    An order has at most one ride per partition, so the window stays small even for a placeholder id.
    """
    order_window = Window.partitionBy("order_id").orderBy(
        *map(desc, RIDE_ORDERING_COLUMNS)
    )
    copy_count = count("*").over(
        order_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    flagged = rides.select(
        *RIDE_KEY_COLUMNS,
        copy_count.alias("copies"),
        (row_number().over(order_window) == 1).alias("keep"),
    )
    return flagged.filter("copies > 1")


def fare_outliers(rides: DataFrame, factor: float = 3) -> DataFrame:
    """Return rides priced more than ``factor`` times above or below the median for their product and 1 km bucket."""
    group_cols = ["product_id", "km"]
    priced_rides = rides.dropna(subset=["product_id", "pre_total_fee"]).filter(
        "start_dest_distance > 0"
    )
    km = floor(col("start_dest_distance") / 1000).alias("km")
    priced_rides = materialize(
        priced_rides.select(*RIDE_KEY_COLUMNS, "product_id", km, "pre_total_fee"),
        "priced-rides",
    )
    medians = exact_quantiles(
        value_counts(priced_rides, group_cols, "pre_total_fee"),
        group_cols,
        {"median_fee": Fraction(1, 2)},
    )
    fee = col("pre_total_fee")
    median = col("median_fee")
    outlier_side = when(fee > median * factor, "high").when(
        fee * factor < median, "low"
    )
    with_medians = priced_rides.join(materialize(medians, "median-fees"), group_cols)
    return with_medians.select(
        *priced_rides.columns, median, outlier_side.alias("side")
    ).filter("side is not null")
