"""Running aggregates over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, shiftright

BLOCK_BITS = 16
"""Each block spans ``2**BLOCK_BITS`` consecutive positions."""


def with_prefix_max(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    value: Column,
    output_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows of the same group, or null for the group's first row.

    A window over the whole group would run in a single task. Instead, each block of positions gets its own window,
    and only the block maxima are scanned sequentially. ``position_col`` must be an integer that is unique within
    the group, and the group columns must be non-null. ``df`` is read twice.
    """
    df = df.withColumns(
        {"_block": shiftright(position_col, block_bits), "_value": value}
    )
    block_cols = [*group_cols, "_block"]

    def preceding_max(partition_cols: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("_value").over(window)

    block_maxima = df.groupBy(*block_cols).agg(F.max("_value").alias("_value"))
    block_prefix_df = block_maxima.select(
        *block_cols, preceding_max(group_cols, "_block").alias("_carried")
    )
    local_prefix_df = df.withColumn("_within", preceding_max(block_cols, position_col))
    joined_df = local_prefix_df.join(block_prefix_df, block_cols).withColumn(
        output_col, greatest("_within", "_carried")
    )
    return joined_df.drop("_block", "_value", "_within", "_carried")
