"""The merge rules of a table, as plain DataFrame transformations.

A *log* here is a DataFrame with the table's columns, ``COMMIT_TIME`` and ``DELETED``, and at most one row per
identity and commit. Even for a hot key in skewed input, a window over the log holds only one row per commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, struct, when, xxhash64

from curbside.operators.latest import latest_per_key
from curbside.table.spec import COMMIT_TIME, DELETED, Precedence, TableSpec

VALID_TO = "_valid_to"
"""Column holding the instant at which a row version was replaced or deleted; null while it is current."""


def deduplicate_changes(
    changes_df: DataFrame, spec: TableSpec, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Keep the highest-ranked change per identity, or per identity and commit if ``COMMIT_TIME`` is present.

    ``tiebreak`` columns break ties on the table's ordering columns and are then dropped. Without them, a row hash
    is used so that a retried task selects the same row.
    """
    group_cols = (
        [*spec.identity, COMMIT_TIME]
        if COMMIT_TIME in changes_df.columns
        else spec.identity
    )
    tiebreak_cols = tiebreak or [xxhash64("*")]
    return latest_per_key(changes_df, group_cols, [*spec.order, *tiebreak_cols]).drop(
        *tiebreak
    )


def get_latest_changes(
    log_df: DataFrame, spec: TableSpec, has_tombstones: bool = True
) -> DataFrame:
    """Return the latest accepted change for each identity, which may be a tombstone."""
    if spec.precedence is Precedence.EVENT and not has_tombstones:
        return latest_per_key(log_df, spec.identity, [*spec.order, COMMIT_TIME])
    return latest_per_key(
        _drop_stale_upserts(log_df, spec), spec.identity, [COMMIT_TIME]
    )


def compact_log(
    log_df: DataFrame, spec: TableSpec, has_tombstones: bool = True
) -> DataFrame:
    """Compact the newest segment of a log without changing the result of merging it with older segments.

    Tombstones are retained because they mask older rows. Under event precedence, the latest tombstone is retained
    even when followed by an upsert, which could otherwise be outranked by a row from before the deletion.
    """
    latest_df = get_latest_changes(log_df, spec, has_tombstones)
    if spec.precedence is Precedence.COMMIT or not has_tombstones:
        return latest_df
    return latest_df.filter(~col(DELETED)).unionByName(
        latest_per_key(log_df.filter(DELETED), spec.identity, [COMMIT_TIME])
    )


def with_validity_intervals(log_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return every row version that was ever live, with ``VALID_TO`` marking the end of its validity interval."""
    commit_window = Window.partitionBy(*spec.identity).orderBy(COMMIT_TIME)
    intervals_df = _drop_stale_upserts(log_df, spec).withColumn(
        VALID_TO, lead(COMMIT_TIME).over(commit_window)
    )
    return intervals_df.filter(~col(DELETED))


def is_valid_at(instant: str) -> Column:
    """Return a predicate matching the rows of :func:`with_validity_intervals` that are live as of an instant."""
    return (col(COMMIT_TIME) <= instant) & (
        col(VALID_TO).isNull() | (col(VALID_TO) > instant)
    )


def _drop_stale_upserts(log_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop upserts that rank below the row stored when they arrive. A deletion resets the comparison."""
    if spec.precedence is Precedence.COMMIT:
        return log_df

    def cumulative_window(*group_cols: str):
        return (
            Window.partitionBy(*group_cols)
            .orderBy(COMMIT_TIME)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    sort_key = when(~col(DELETED), struct(*spec.order))
    return (
        log_df.withColumn(
            "_deletions", count_if(DELETED).over(cumulative_window(*spec.identity))
        )
        .withColumn(
            "_leads",
            sort_key
            == F.max(sort_key).over(cumulative_window(*spec.identity, "_deletions")),
        )
        .filter(col(DELETED) | col("_leads"))
        .drop("_deletions", "_leads")
    )
