"""Prefix sums and row numbers over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from curbside.operators.frames import unused_column_names
from curbside.workspace import materialize

BLOCK_BITS = 16
"""Limits each window partition to ``2 ** BLOCK_BITS`` rows."""


def with_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add the exclusive prefix sum of an integer ``amount`` within each group, starting at 0.

    An amount of 1 gives zero-based row numbers. Null keys form their own group, and a null amount counts as 0.
    Ties in ``order_by`` are broken arbitrarily, and tied rows are distributed across tasks like any others.

    Rows are range-partitioned, sorted and materialized, then summed in blocks; only the block totals are scanned
    sequentially. ``df`` is read twice, so pass a materialized table or a cheap transformation of one.
    """
    position_col, amount_col, block_col = unused_column_names(
        df, "position", "amount", "block"
    )
    indexed = df.withColumns(
        {amount_col: amount.cast("long"), position_col: monotonically_increasing_id()}
    )
    sort_keys = [*group_by, *order_by, position_col]
    sorted_df = indexed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    materialized = materialize(
        sorted_df.withColumn(position_col, monotonically_increasing_id()), "sorted"
    )
    materialized = materialized.withColumn(
        block_col, shiftright(position_col, block_bits)
    )

    def sum_preceding(partition_by: Sequence[Column | str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(amount_col).over(window), lit(0))

    # Add an offset row to each block with the total of the preceding blocks. Its null position sorts first.
    block_totals = materialized.groupBy(*group_by, block_col).agg(
        F.sum(amount_col).alias(amount_col)
    )
    block_offsets = block_totals.withColumn(
        amount_col, sum_preceding(group_by, block_col)
    )
    summed = materialized.unionByName(block_offsets, allowMissingColumns=True)
    summed = summed.withColumn(
        output_col, sum_preceding([*group_by, block_col], position_col)
    )
    return summed.filter(col(position_col).isNotNull()).drop(
        position_col, amount_col, block_col
    )
