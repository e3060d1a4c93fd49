"""Ride demand and concurrency metrics per city. Each function expects one row per ride."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    max_by,
    percentile_approx,
    rank,
    sequence,
    stack,
    struct,
    timestamp_seconds,
    unix_date,
)

from curbside.functions.times import (
    SECONDS_PER_DAY,
    date_of,
    epoch_day,
    epoch_seconds,
    hour_of,
    weekday_of,
)
from curbside.operators.frames import with_column_computed_once
from curbside.operators.joins import null_safe_join
from curbside.operators.quantiles import exact_quantiles, value_counts
from curbside.rides.shaping import duration_minutes
from curbside.workspace import materialize

_REAL_TIME, _BOOKED = 0, 1


def hourly_demand(rides: DataFrame) -> DataFrame:
    """Count rides by city, weekday and hour, with each group's share and rank within its city."""
    departure = col("ts")
    by_hour = rides.dropna(subset="ts").groupBy(
        "city_id",
        weekday_of(departure).alias("weekday"),
        hour_of(departure).alias("hour"),
    )
    counts = by_hour.agg(
        count("*").alias("total"), count_if(col("type") == _BOOKED).alias("booked")
    )
    city_window = Window.partitionBy("city_id")
    return counts.withColumns(
        {
            "share": col("total") / F.sum("total").over(city_window),
            "busy_rank": rank().over(city_window.orderBy(desc("total"))),
        }
    )


def count_daily_rides(rides: DataFrame) -> DataFrame:
    """Count rides by city and departure date. Days without rides have no row."""
    by_date = rides.dropna(subset="ts").groupBy(
        "city_id", date_of(col("ts")).alias("ride_date")
    )
    return by_date.agg(count("*").alias("total"))


def daily_trend(rides: DataFrame) -> DataFrame:
    """Return daily ride counts per city with a rolling seven-day total and a week-over-week ratio."""
    date_window = Window.partitionBy("city_id").orderBy(unix_date("ride_date"))
    return count_daily_rides(rides).withColumns(
        {
            "total_7d": F.sum("total").over(date_window.rangeBetween(-6, 0)),
            "week_ratio": col("total")
            / F.sum("total").over(date_window.rangeBetween(-7, -7)),
        }
    )


def pickup_waits(rides: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 wait in seconds for real-time rides, per city and product."""
    group_cols = ["city_id", "product_id"]
    wait_seconds = epoch_seconds(col("arrive_time")) - col("ts")
    waits = (
        rides.filter(col("type") == _REAL_TIME)
        .withColumn("wait", wait_seconds)
        .filter("wait >= 0")
    )
    counts = materialize(value_counts(waits, group_cols, "wait"), "wait-counts")
    means = counts.groupBy(*group_cols).agg(
        F.sum("count").alias("rides"),
        (F.sum(col("value").cast("double") * col("count")) / F.sum("count")).alias(
            "mean_wait"
        ),
    )
    quantiles = exact_quantiles(
        counts, group_cols, {"median_wait": Fraction(1, 2), "p90_wait": Fraction(9, 10)}
    )
    return null_safe_join(means, quantiles, group_cols)


def peak_load(rides: DataFrame) -> DataFrame:
    """Find peak concurrent rides per city and date, measured at departures, and when the peak first occurs.

    Rides are split at midnight so that each day can be aggregated independently. Each segment emits +1 at its start
    and -1 at its end. Events are pre-aggregated per second, so the running sum covers at most 86,401 rows per day.
    """
    start = col("ts")
    end = col("end")
    midnight = col("day") * SECONDS_PER_DAY
    intervals = with_column_computed_once(
        rides.select("city_id", "ts", "normal_time"),
        "end",
        start + duration_minutes() * 60,
    ).dropna()
    segments = intervals.withColumn(
        "day", explode(sequence(epoch_day(start), epoch_day(end - 1)))
    )
    start_event = greatest(start, midnight), lit(1), start >= midnight
    end_event = least(end, midnight + SECONDS_PER_DAY), lit(-1), lit(False)
    events = stack(lit(2), *start_event, *end_event).alias(
        "second", "change", "departs"
    )
    deltas_per_second = (
        segments.select("city_id", date_of(midnight).alias("ride_date"), events)
        .groupBy("city_id", "ride_date", "second")
        .agg(F.sum("change").alias("change"), bool_or("departs").alias("departs"))
    )
    running_window = (
        Window.partitionBy("city_id", "ride_date")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    concurrency = deltas_per_second.withColumn(
        "load", F.sum("change").over(running_window)
    ).filter("departs")
    first_peak = max_by("second", struct("load", -col("second")))
    return concurrency.groupBy("city_id", "ride_date").agg(
        F.max("load").alias("peak"), timestamp_seconds(first_peak).alias("peak_time")
    )


def approximate_quantiles(
    rides: DataFrame,
    percents: tuple[int, ...] = (25, 50, 75, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate fee and distance quantiles per city from mergeable sketches, within 1 / ``accuracy`` in rank."""

    def quantile_summary(column: str) -> Column:
        estimates = percentile_approx(
            column, [percent / 100 for percent in percents], accuracy
        )
        return struct(count(column).alias("n"), estimates.alias("estimates"))

    measures = quantile_summary("pre_total_fee").alias("fee"), quantile_summary(
        "start_dest_distance"
    ).alias("distance")
    summaries = (
        rides.groupBy("city_id")
        .agg(*measures)
        .unpivot("city_id", None, "measure", "summary")
    )
    flattened = summaries.select("city_id", "measure", "summary.*")
    pairs = explode(map_from_arrays(lit(list(percents)), "estimates")).alias(
        "percent", "estimate"
    )
    return flattened.select("*", pairs).select(
        "city_id", "measure", "percent", "n", "estimate"
    )
