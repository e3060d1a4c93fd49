"""Spark session utilities. Jobs receive an existing session; only the CLI and the tests create one."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide skewed partitions that need splitting.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site of every column expression doubles the JVM calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A session not launched by spark-submit belongs to a local tool, so disable the UI and the progress bar.
_QUIET_SETTINGS = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}

# Number of active :func:`default_settings` contexts using each (session, setting) pair.
_setting_ref_counts: Counter[tuple[str, str]] = Counter()
_setting_lock = Lock()


def create_session(
    app_name: str = "curbside",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a session or return the active one. Unspecified settings come from ``spark-submit``."""
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    builder = SparkSession.builder.appName(app_name).config(
        map=_SETTINGS | ({} if is_spark_submit else _QUIET_SETTINGS)
    )
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", shuffle_partitions)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, skipping any that are already set explicitly on the session.

    The settings are visible to other threads sharing the session, so use this only for those that cannot affect
    results. When contexts overlap, a setting keeps its first value until the last context exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    acquired_settings = []
    try:
        with _setting_lock:
            for name, value in settings.items():
                if not _setting_ref_counts[session_id, name]:
                    if spark.conf.get(name, None) is not None:
                        continue
                    spark.conf.set(name, value)
                _setting_ref_counts[session_id, name] += 1
                acquired_settings.append(name)
        yield
    finally:
        with _setting_lock:
            for name in acquired_settings:
                _setting_ref_counts[session_id, name] -= 1
                if not _setting_ref_counts[session_id, name]:
                    del _setting_ref_counts[session_id, name]
                    spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order once all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
