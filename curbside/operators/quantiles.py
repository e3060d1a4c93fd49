"""Exact quantiles per group, without collecting a group's values into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    floor,
    log1p,
    signum,
    struct,
    when,
)

# Log-scale buckets, each with a relative width of about 0.1%. This requires no statistics on the data, preserves
# sort order, and gives a bounded number of buckets over the whole range of doubles.
_BUCKETS_PER_LOG_UNIT = 1024


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count occurrences of each non-null value per group. Returns the group columns, ``value`` and ``count``."""
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, col(value_col).alias("value"))
        .count()
    )


def exact_quantiles(
    counts: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute each named quantile q per group, as the value at rank ceil(q * n) among the group's n sorted values.

    Bucket totals identify the bucket containing each target rank, and only those buckets are sorted. ``counts``
    comes from :func:`value_counts` and is read twice. Null group keys are treated like any other key.
    """
    value = col("value")
    bucket = floor(
        signum(value) * log1p(F.abs(value.cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )
    counts = counts.select(
        struct(*group_cols).alias("group"), bucket.alias("bucket"), "value", "count"
    )

    def preceding_count(partition_cols: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("count").over(window) - col("count")

    def contains_quantile(quantile: Fraction) -> Column:
        """Check whether the quantile's rank falls in the interval (``below``, ``below + count``]."""
        scaled_rank = col("n") * quantile.numerator
        scaled_below = col("below") * quantile.denominator
        return (scaled_below < scaled_rank) & (
            scaled_rank <= scaled_below + col("count") * quantile.denominator
        )

    bucket_totals = counts.groupBy("group", "bucket").agg(F.sum("count").alias("count"))
    ranked_buckets = bucket_totals.withColumns(
        {
            "below": preceding_count(["group"], "bucket"),
            "n": F.sum("count").over(Window.partitionBy("group")),
        }
    )
    target_buckets = ranked_buckets.filter(
        array_contains(array(*map(contains_quantile, quantiles.values())), True)
    ).drop("count")
    candidates = counts.join(target_buckets, ["group", "bucket"])
    ranked_values = candidates.withColumn(
        "below", col("below") + preceding_count(["group", "bucket"], "value")
    )
    agg_exprs = [
        F.min(when(contains_quantile(quantile), value)).alias(name)
        for name, quantile in quantiles.items()
    ]
    return ranked_values.groupBy("group").agg(*agg_exprs).select("group.*", *quantiles)
