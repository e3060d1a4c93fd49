"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from curbside.session import is_local
from curbside.storage import Folder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scratch_tables: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Make a fresh folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return Folder(spark, _get_checkpoint_dir(spark)).create_temporary(purpose)


def materialize(rows: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics
    for deciding whether to use a broadcast join.
    """
    folder = create_scratch_folder(rows.sparkSession, purpose)
    materialized_df = write_and_read(rows, folder / "rows")
    _scratch_tables[materialized_df] = folder
    return materialized_df


def materialize_with_count(
    rows: DataFrame, purpose: str = "stage"
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    materialized_df, metrics = materialize_with_metrics(rows, purpose, count=count("*"))
    return materialized_df, metrics["count"]


def materialize_with_metrics(
    rows: DataFrame, purpose: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return the named aggregates, computed over all rows during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return materialize(observed_df, purpose), observation.get


def drop_materialized(df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by :func:`materialize`. It must not be read afterwards.

    Iterative jobs call this to clean up earlier iterations. It is a no-op for any other DataFrame.
    """
    if folder := _scratch_tables.pop(df, None):
        folder.remove("rows")


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to ``path``, which must not exist yet, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor memory and disk within the context, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach"
    )
