"""Null-safe and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from curbside.operators.frames import unused_column_names
from curbside.workspace import materialize

MIN_SHARE_ROWS = 10_000
"""Keys with at most this many rows are not worth salting."""


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``left`` and ``right`` with null-safe equality on the join keys. ``how`` is inner, left, semi or anti.

    No broadcast is forced; Spark broadcasts ``right`` only if it is small enough. Otherwise adaptive query execution
    splits skewed partitions. That requires both sides to be shuffled for the join itself, which is not the case
    in a plain join to an aggregate. The null-safe comparison forces that shuffle.
    """
    aliases = {name: f"_other_{name}" for name in on}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
    total: int | None = None,
    largest: int | None = None,
) -> DataFrame:
    """Perform a :func:`null_safe_join`, salting hot keys to distribute their rows across tasks.

    A key is hot if it has more rows than an average shuffle partition, and it gets one salt per partition's worth of
    rows. Each of its rows is assigned one salt, and its matches in ``right`` are replicated for every salt. There are
    fewer hot keys than shuffle partitions, which bounds the list that is collected and broadcast.

    Args:
        left: The large side. Counting rescans it, so it should be materialized unless the counts are provided.
        right: The side with few rows per key.
        on: The join key columns.
        salt_by: A column of ``left`` that varies within a key. Its hash picks the salt, so retries are deterministic.
        how: Inner, left, semi or anti.
        counts: Optional precomputed row ``count`` per key. Using estimates does not affect the result.
        total: Optional sum of those counts.
        largest: Optional maximum of those counts. A low value skips hot key detection.
    """
    spark = left.sparkSession
    total = left.count() if total is None else total
    rows_per_salt = max(
        total / int(spark.conf.get("spark.sql.shuffle.partitions")), MIN_SHARE_ROWS
    )
    if (largest or total) <= rows_per_salt:
        return null_safe_join(left, right, on, how)

    (salt_col,) = unused_column_names(left, "salt")
    counts = left.groupBy(*on).count() if counts is None else counts
    salt_counts = counts.select(
        *on, ceil(col("count") / rows_per_salt).cast("int").alias(salt_col)
    )
    hot_keys = salt_counts.filter(col(salt_col) > 1).toArrow()
    if not hot_keys.num_rows:
        return null_safe_join(left, right, on, how)

    hot_keys_df = broadcast(spark.createDataFrame(hot_keys, salt_counts.schema))
    left, right = (
        null_safe_join(side, hot_keys_df, on, "left") for side in (left, right)
    )
    num_salts = coalesce(salt_col, lit(1))
    left = left.withColumn(salt_col, pmod(xxhash64(salt_by), num_salts).cast("int"))
    right = materialize(
        right.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))), "salted"
    )
    return null_safe_join(left, right, [*on, salt_col], how).drop(salt_col)
