"""State change detection over each key's ordered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from curbside.workspace import materialize

HOT_KEY_THRESHOLD = 100_000
"""Keys with at least this many rows are processed in blocks to limit skew."""


def hot_keys(keys_df: DataFrame, min_rows: int = HOT_KEY_THRESHOLD) -> DataFrame | None:
    """Return the values of the ``key`` column that have at least ``min_rows`` rows, or None if there are none."""
    hot_keys_df = materialize(
        keys_df.groupBy("key").count().filter(col("count") >= min_rows).select("key"),
        "hot-keys",
    )
    return None if hot_keys_df.isEmpty() else hot_keys_df


def state_changes(
    df: DataFrame,
    order_cols: Sequence[str],
    hot_keys_df: DataFrame | None,
    block_levels: Sequence[Sequence[Column]],
) -> DataFrame:
    """Detect state changes per key by collapsing each run of equal states and pairing it with the previous run.

    Most keys need a single window. Hot keys are first reduced block by block, from fine to coarse: changes inside
    a block are final, and at most three rows per block need to be compared with other blocks.

    Args:
        df: Rows with ``key``, a non-null ``state`` and ``order_cols``. Duplicate rows do not affect the result.
        order_cols: The columns that order each key's rows.
        hot_keys_df: The keys to process in blocks, from :func:`hot_keys`. The choice does not affect the result.
        block_levels: Partition expressions for each level. Each block must be a contiguous range of rows.

    Returns:
        One row per change: the first row of the new run, with the first row of the prior run as struct ``previous``.
    """
    columns = ["key", "state", *order_cols]
    df = df.select(*columns)
    null_cols = {
        "previous": when(lit(False), struct("state", *order_cols)),
        "_parked": lit(None).cast("bigint"),
    }
    if hot_keys_df is None:
        df = df.withColumns(null_cols)
    else:
        skewed_df = (
            df.join(hot_keys_df, "key", "semi").distinct().withColumns(null_cols)
        )
        for block_exprs in block_levels:
            skewed_df = _collapse_runs(skewed_df, order_cols, block_exprs)
        df = (
            df.join(hot_keys_df, "key", "anti")
            .withColumns(null_cols)
            .unionByName(skewed_df)
        )
    return (
        _collapse_runs(df, order_cols, [])
        .filter(col("previous").isNotNull())
        .select(*columns, "previous")
    )


def _collapse_runs(
    df: DataFrame, order_cols: Sequence[str], block_exprs: Sequence[Column]
) -> DataFrame:
    """Collapse the runs within each block, and set ``previous`` wherever it does not depend on other blocks.

    A block's first row may continue a run from the previous block, so its first two rows stay unresolved. Its last
    row is needed by the next block. The rest are salted with the block's hash (``_parked``) to avoid skew.
    """
    window = Window.partitionBy("key", "_parked", *block_exprs).orderBy(*order_cols)
    is_unresolved = col("previous").isNull()
    continues_run = is_unresolved & lag("state").over(window).eqNullSafe(col("state"))
    run_starts = (
        df.withColumn("_continues", continues_run)
        .filter(~col("_continues"))
        .drop("_continues")
    )
    preceding_run = lag(struct("state", *order_cols)).over(window)
    if not block_exprs:
        return run_starts.withColumn("previous", coalesce("previous", preceding_run))
    previous = coalesce("previous", when(row_number().over(window) > 2, preceding_run))
    is_finalized = previous.isNotNull() & lead("state").over(window).isNotNull()
    salt = coalesce("_parked", when(is_finalized, xxhash64(*block_exprs)))
    return run_starts.withColumns({"previous": previous, "_parked": salt})
