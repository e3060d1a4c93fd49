"""Ride price and duration prediction, and demand forecasting."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    trim,
    upper,
    when,
)

from curbside.functions.times import hour_of
from curbside.operators.models import FeatureSpec, LinearModel, train
from curbside.rides.demand import count_daily_rides
from curbside.workspace import materialize

_BOOKING_CODES = ("product_id", "product_level", "combo_type")

BOOKING_COLUMNS = ("city_id", "ts", "start_dest_distance", *_BOOKING_CODES)
"""Input columns of a :class:`RideModel`, all available at booking time."""

_DISTANCE_KNOTS_KM = (1, 2, 4, 8, 16, 32, 64, 128, 256)

# Log predictions are clipped to this magnitude so that exp() returns a finite, positive double.
_LOG_RANGE = 700.0

# Prior strength: at this many rides, a city's weekday distribution has the same weight as the global one.
_WEEKDAY_PRIOR_RIDES = 20_000


def filter_valid_bookings(rides: DataFrame) -> DataFrame:
    """Keep the rides with the inputs required for prediction: a valid departure time and a positive distance."""
    return rides.dropna(subset="ts").filter("start_dest_distance > 0")


@dataclass(frozen=True)
class RideModel:
    """Predicts a positive target, such as a ride's fee or duration, from :data:`BOOKING_COLUMNS`.

    Tariffs and traffic scale a base value that grows with distance, so the model is log-linear: one factor per
    city, code and hour, multiplied by a distance curve. The log transform also reduces the effect of high outliers.
    """

    logarithm: LinearModel

    @classmethod
    def train(cls, rides: DataFrame, target: Column, path: str) -> RideModel:
        """Fit the model on rides with a positive ``target`` and save it to a new directory."""
        estimator = LinearRegression(regParam=1e-4)
        return cls(
            train(
                rides.filter(target > 0),
                _booking_features(),
                log(target),
                estimator,
                path,
            )
        )

    @classmethod
    def load(cls, path: str) -> RideModel:
        """Load a saved model."""
        return cls(LinearModel.load(SparkSession.active(), path))

    def estimate(self, rides: DataFrame, output_col: str) -> DataFrame:
        """Add a finite, positive prediction as ``output_col``. Null and unseen categories are supported."""
        clipped = greatest(least(output_col, lit(_LOG_RANGE)), lit(-_LOG_RANGE))
        return self.logarithm.score(rides, _booking_features(), output_col).withColumn(
            output_col, exp(clipped)
        )


def forecast_week(rides: DataFrame, first_day: date, weeks: int) -> DataFrame:
    """Forecast each city's daily rides for the week starting on ``first_day``, using only the preceding ``weeks``.

    The weekly total extrapolates the city's trend, damped by its uncertainty. It is allocated to days using the
    city's weekday distribution, which is shrunk towards the global distribution for cities with few rides.
    ``actual`` is the observed count for the day.
    """
    if weeks < 3:
        raise ValueError("telling a trend from noise takes three weeks or more")
    day_index = datediff("ride_date", lit(first_day - timedelta(weeks=weeks)))
    counts = (
        count_daily_rides(rides)
        .dropna(subset="city_id")
        .filter(day_index.between(0, 7 * weeks + 6))
    )
    counts = materialize(
        counts.withColumns({"week": floor(day_index / 7), "slot": day_index % 7}),
        "daily-rides",
    )
    history = counts.filter(col("week") < weeks)

    def totals_by(column: str, size: int) -> Column:
        return array(
            *(
                F.sum(when(col(column) == value, col("total")).otherwise(0))
                for value in range(size)
            )
        )

    (global_weekday_totals,) = history.agg(totals_by("slot", 7)).first()
    prior = [
        _WEEKDAY_PRIOR_RIDES * total / sum(global_weekday_totals) if total else 0.0
        for total in global_weekday_totals
    ]
    city_totals = history.groupBy("city_id").agg(
        F.sum("total").alias("rides"),
        totals_by("week", weeks).alias("weekly"),
        totals_by("slot", 7).alias("slots"),
    )
    city_weekdays = city_totals.withColumn(
        "coming", _extrapolate_damped_trend(col("weekly"), weeks)
    ).select("*", posexplode("slots").alias("slot", "slot_rides"))
    weekday_share = (col("slot_rides") + lit(prior)[col("slot")]) / (
        col("rides") + _WEEKDAY_PRIOR_RIDES
    )
    forecasts = city_weekdays.select(
        "city_id",
        date_add(lit(first_day), "slot").alias("ride_date"),
        (col("coming") * weekday_share).alias("forecast"),
    )
    actuals = counts.select("city_id", "ride_date", col("total").alias("actual"))
    return forecasts.join(actuals, ["city_id", "ride_date"], "left").fillna(
        {"actual": 0}
    )


def _booking_features() -> FeatureSpec:
    categorical_cols = {name: col(name) for name in _BOOKING_CODES}
    return FeatureSpec(
        categories=categorical_cols | {"hour": hour_of(col("ts"))},
        number=log("start_dest_distance") - math.log(1000),
        knots=[math.log(km) for km in _DISTANCE_KNOTS_KM],
        resolution=math.log(2) / 3,
        group=upper(trim("city_id")),
    )


def _extrapolate_damped_trend(counts: Column, size: int) -> Column:
    """Extrapolate a count series one step along its least-squares line, damped by the slope's uncertainty."""
    offsets = [index - (size - 1) / 2 for index in range(size)]
    sum_of_squares = sum(offset**2 for offset in offsets)
    mean = sum(counts[index] for index in range(size)) / size
    slope = (
        sum(counts[index] * offset for index, offset in enumerate(offsets))
        / sum_of_squares
    )
    # Under Poisson noise a count's variance is about its mean, so the slope's variance is mean / sum_of_squares.
    damping_factor = slope**2 / (slope**2 + 4 * mean / sum_of_squares)
    return greatest(mean + slope * damping_factor * (size + 1) / 2, lit(0.0))
