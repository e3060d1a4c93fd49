"""Cancellation probability model for new orders."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    hypot,
    lit,
    ln,
    struct,
    substring,
    unix_seconds,
)

from curbside.functions.numbers import parse_number
from curbside.functions.times import hour_of
from curbside.operators.models import FeatureSpec, LinearModel, train
from curbside.orders.messages import CANCELLED, timed_events

# Amounts are asinh-scaled: roughly linear up to this value and logarithmic above it.
_LARGE_AMOUNT = 500
_MONEY_KNOTS = (200, 1_000)


def order_outcomes(messages: DataFrame) -> DataFrame:
    """Return each order's first event (``ts``, ``user_id``, ``order_money``) and whether it was ``cancelled``."""
    events = timed_events(
        messages, "body_id", "user_id", "order_money", "order_status"
    ).dropna(subset="body_id")
    orders = events.groupBy(col("body_id").alias("order_id")).agg(
        F.min(struct("ts", "msg_value", "user_id", "order_money")).alias("first"),
        (count_if(col("order_status") == CANCELLED) > 0).alias("cancelled"),
    )
    return orders.select(
        "order_id", "first.ts", "first.user_id", "first.order_money", "cancelled"
    )


@dataclass(frozen=True)
class CancellationModel:
    """A logistic regression on user group, hour and amount, all of which are known when the order is placed."""

    log_odds: LinearModel

    @classmethod
    def train(cls, outcomes: DataFrame, path: str) -> CancellationModel:
        """Train on the output of :func:`order_outcomes` and save the model to a new folder."""
        estimator = LogisticRegression(regParam=0.003, tol=1e-4, family="binomial")
        return cls(
            train(
                outcomes,
                _order_features(),
                col("cancelled").cast("double"),
                estimator,
                path,
            )
        )

    @classmethod
    def load(cls, path: str) -> CancellationModel:
        """Load a saved model."""
        return cls(LinearModel.load(SparkSession.active(), path))

    def score(self, orders: DataFrame) -> DataFrame:
        """Add the ``probability`` of cancellation. Handles null fields and unseen users."""
        scored_df = self.log_odds.score(orders, _order_features(), "probability")
        return scored_df.withColumn("probability", 1 / (1 + exp(-col("probability"))))


def _order_features() -> FeatureSpec:
    amount = F.abs(parse_number(col("order_money"), "double"))
    categories = {
        "user_group": substring("user_id", 1, 1),
        "hour": hour_of(unix_seconds("ts")),
        "has_money": amount.isNotNull(),
    }
    knots = [math.asinh(knot / _LARGE_AMOUNT) for knot in _MONEY_KNOTS]
    scaled = amount / _LARGE_AMOUNT
    # Spark's built-in asinh squares its argument, which overflows for the largest doubles.
    return FeatureSpec(
        categories,
        ln(scaled + hypot(scaled, lit(1.0))),
        knots,
        resolution=10 / _LARGE_AMOUNT,
    )
