"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, stack
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def split_by_boundaries(
    df: DataFrame, value: Column, boundaries: Sequence
) -> list[DataFrame]:
    """Split rows into ranges of a non-null value. Boundaries are ascending, inclusive lower bounds."""
    conditions = [
        lit(True),
        *(value >= boundary for boundary in boundaries),
        lit(False),
    ]
    return [df.where(start & ~end) for start, end in pairwise(conditions)]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def local_frame(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata tuples and a DDL schema, without launching any tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``, ignoring their case."""
    existing = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name in existing for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan that would leave at least half the cores idle. Use before expensive per-row work.

    Spark splits files down to a few megabytes to occupy every core, so only an input smaller than that is shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    With ``withColumn``, predicate pushdown inlines the expression into every filter, which would parse the
    same text many times. A one-row ``stack`` acts as an optimization barrier.
    """
    return df.select("*", stack(lit(1), value).alias(name))
