"""Latest-row-per-key deduplication and top-N selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the latest row per key, ranked by ``order_by`` descending with nulls last. Null keys compare equal.

    Spark plans this with a partial ``WindowGroupLimit`` before the shuffle, so each input task emits at most one
    row per key and hot keys do not cause skew. Unlike ``max_by`` over a struct, it also lets unused columns be
    pruned from the scan.
    """
    window = Window.partitionBy(*key_cols).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def top_n_with_position(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` with a 1-based ``position`` column, without a full sort."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("position", row_number().over(Window.orderBy(*order_by)))
