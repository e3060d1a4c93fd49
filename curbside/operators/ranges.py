"""Range lookups over numeric ranges that may be nested or overlapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from curbside.workspace import materialize

_BLOCK_BITS = 16


def index_ranges(ranges: DataFrame) -> DataFrame:
    """Index 32-bit ranges (``first``, ``last``, ``range_id``, ``value``) by the fixed-size blocks they overlap.

    The index has at most 65,536 rows. Each lists its ranges sorted by ascending width, then by id.
    """
    first, last = col("first"), col("last")
    blocks = sequence(shiftright(first, _BLOCK_BITS), shiftright(last, _BLOCK_BITS))
    candidate = struct(
        (last - first).alias("width"), "range_id", "first", "last", "value"
    )
    exploded_df = ranges.filter(first <= last).select(
        explode(blocks).alias("_block"), candidate.alias("candidate")
    )
    index_df = exploded_df.groupBy("_block").agg(
        sort_array(collect_list("candidate")).alias("_candidates")
    )
    return materialize(index_df, "range-index")


def with_narrowest_range(
    df: DataFrame, lookup_key: Column, index_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the value of the narrowest range containing ``lookup_key``, or null if no range matches.

    This is an equi-join with at most one match per row, so it also works on streams.
    """
    df = df.withColumn("_number", lookup_key).withColumn(
        "_block", shiftright("_number", _BLOCK_BITS)
    )
    matches = F.filter(
        "_candidates",
        lambda candidate: col("_number").between(candidate["first"], candidate["last"]),
    )
    joined_df = df.join(index_df, "_block", "left").withColumn(
        output_col, get(matches, 0)["value"]
    )
    return joined_df.drop("_number", "_block", "_candidates")
