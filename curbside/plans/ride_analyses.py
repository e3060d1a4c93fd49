"""Data quality checks, demand and geospatial analyses, and predictions for rides."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from curbside.functions.times import date_of
from curbside.rides import demand, places, quality
from curbside.rides.prediction import (
    BOOKING_COLUMNS,
    RideModel,
    filter_valid_bookings,
    forecast_week,
)
from curbside.rides.shaping import RIDE_KEY_COLUMNS, deduplicate_rides, duration_minutes
from curbside.sources.datasets import RIDE_ORDERS
from curbside.workspace import materialize, create_scratch_folder

FIRST_PREDICTED_DAY = date(2022, 3, 28)
"""Models are trained on rides before this date and score the remaining rides."""


def ride_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported rows that would break reports, fall between buckets or land in the wrong partition."""
    return quality.run_quality_checks(RIDE_ORDERS.read(spark, data_dir))


def ride_cross_partition_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders duplicated across date partitions, and flag the record to keep."""
    return quality.find_cross_partition_orders(_read_current_rides(spark, data_dir))


def ride_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fare outliers among rides of the same product and distance."""
    return quality.fare_outliers(_read_current_rides(spark, data_dir))


def ride_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each city's demand by weekday and hour."""
    return demand.hourly_demand(_read_current_rides(spark, data_dir))


def ride_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ride counts per city, with a rolling seven-day total and week-over-week change."""
    return demand.daily_trend(_read_current_rides(spark, data_dir))


def ride_pickup_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pickup wait times for on-demand rides, by city and product."""
    return demand.pickup_waits(_read_current_rides(spark, data_dir))


def ride_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent rides per city and day."""
    return demand.peak_load(_read_current_rides(spark, data_dir))


def ride_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fee and distance quantiles per city, for reviewing bucket boundaries."""
    return demand.approximate_quantiles(_read_current_rides(spark, data_dir))


def ride_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's ten busiest routes between grid cells."""
    return places.top_routes(_read_current_rides(spark, data_dir))


def ride_pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each city's adjacent high-demand grid cells into pickup hotspots."""
    return places.pickup_hotspots(_read_current_rides(spark, data_dir))


def ride_zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grid cells by their centrality in the ride flow graph."""
    return places.zone_rank(_read_current_rides(spark, data_dir))


def ride_pickup_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose eight pickup stand locations per city by clustering its pickup points."""
    return places.pickup_stands(_read_current_rides(spark, data_dir))


def ride_fare_model(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_PREDICTED_DAY,
    model_path: str | None = None,
) -> DataFrame:
    """Train on rides before ``first_day``, and predict fares for the rest from booking-time features."""
    return _train_and_predict(
        _read_current_rides(spark, data_dir),
        col("pre_total_fee"),
        "predicted_fee",
        first_day,
        model_path,
    )


def ride_duration_model(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_PREDICTED_DAY,
    model_path: str | None = None,
) -> DataFrame:
    """Train on rides before ``first_day``, and predict durations for the rest from booking-time features."""
    return _train_and_predict(
        _read_current_rides(spark, data_dir),
        duration_minutes(),
        "predicted_minutes",
        first_day,
        model_path,
    )


def ride_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_PREDICTED_DAY,
    weeks: int = 7,
) -> DataFrame:
    """Forecast one week of daily ride counts per city from the preceding weeks, and include the actual counts."""
    return forecast_week(_read_current_rides(spark, data_dir), first_day, weeks)


def _read_current_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_rides(RIDE_ORDERS.read(spark, data_dir))


def _train_and_predict(
    rides: DataFrame, target: Column, name: str, first_day: date, path: str | None
) -> DataFrame:
    model_input = filter_valid_bookings(rides).select(
        *RIDE_KEY_COLUMNS, *BOOKING_COLUMNS, target.alias("target")
    )
    bookings = materialize(model_input, "bookings")
    is_holdout = date_of(col("ts")) >= first_day
    path = path or create_scratch_folder(rides.sparkSession, "ride-model") / "model"
    model = RideModel.train(bookings.filter(~is_holdout), col("target"), path)
    return model.estimate(bookings.filter(is_holdout).drop("target"), name).select(
        *RIDE_KEY_COLUMNS, name
    )
