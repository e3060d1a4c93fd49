"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbside.plans import (
    order_streams,
    orders,
    ride_analyses,
    ride_reports,
    ride_tables,
    trips,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by function name."""
    return {
        name: function
        for module in (
            ride_tables,
            ride_reports,
            ride_analyses,
            trips,
            orders,
            order_streams,
        )
        for name, function in vars(module).items()
        if _is_plan(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _is_plan(function: object) -> bool:
    return (
        inspect.isfunction(function)
        and inspect.signature(function).return_annotation == "DataFrame"
    )
