"""Streaming detection of order timeouts, with support for arbitrarily late messages.

An order's timeout status depends on all of its open and end events, and the number of events per order is unbounded.
They are therefore stored as table rows and aggregated, rather than held as a list in streaming state.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    substring,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.text import matches_fully
from curbside.operators.joins import null_safe_join
from curbside.orders.messages import CANCELLED, CLOSED, DONE, OPEN, timed_events
from curbside.session import run_concurrently
from curbside.streaming.runner import Batch, StreamSettings, start_batches
from curbside.streaming.sinks import upsert_batch
from curbside.table import DELETED, Storage, TableSpec, VersionedTable
from curbside.workspace import cached, drop_materialized, materialize

_EVENTS_TABLE = TableSpec(
    "order_marks",
    ("order_id", "ts", "opens"),
    partition="shelf",
    storage=Storage.MERGE_ON_READ,
)
_TIMEOUT_STATUS_TABLE = TableSpec(
    "order_verdicts", ("order_id",), partition="state", storage=Storage.MERGE_ON_READ
)

_OVERDUE, _PENDING = "overdue", "pending"
_MAX_EVENT_TIME_KEY = "newest_order_time"
_HOUR_PREFIX_LENGTH = 10
_NUM_HASH_PARTITIONS = 256


class OverdueOrders:
    """Tracks orders that did not end within ``limit_minutes`` of opening, in tables stored under ``path``.

    Timeouts for open orders are measured against the maximum event time seen. Each batch re-evaluates its own orders
    and all pending ones, so a late message can either trigger or retract a timeout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        limit_minutes: int = 30,
        keep_versions: int | None = None,
    ) -> None:
        self._marks = VersionedTable(
            spark, f"{path}/marks", _EVENTS_TABLE, keep_versions
        )
        self._verdicts = VersionedTable(
            spark, f"{path}/verdicts", _TIMEOUT_STATUS_TABLE, keep_versions
        )
        self._limit_millis = limit_minutes * 60_000

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a streaming query that updates timeout statuses from order messages."""
        return start_batches(messages, self.update, settings)

    def read(self) -> DataFrame:
        """Return the overdue orders with ``opened_at`` and ``ended_at``, which is null while they are open."""
        return self._verdicts.snapshot(partitions=[_OVERDUE]).select(
            "order_id", "opened_at", "ended_at"
        )

    def update(self, messages: DataFrame, batch: Batch) -> None:
        """Process one micro-batch. A replay after a crash writes only to the tables that have not committed it."""
        status = col("order_status")
        is_open = when(
            status.isin(OPEN, CANCELLED, CLOSED, DONE), status == OPEN
        ).alias("opens")
        timestamped = timed_events(messages, "body_id", "order_status")
        with cached(
            timestamped.select(col("body_id").alias("order_id"), "ts", is_open)
        ) as events:
            deduped = deduplicate_events(events.dropna())
            (batch_max_ms,) = events.agg(unix_millis(F.max("ts"))).first()
            max_event_ms = max(
                {batch_max_ms, self._verdicts.progress(_MAX_EVENT_TIME_KEY)} - {None},
                default=None,
            )
            event_history = materialize(
                self._with_earlier_marks(deduped), "order-marks"
            )
            changes = self._changed_verdicts(event_history, max_event_ms)
            upsert_statuses = partial(
                upsert_batch,
                self._verdicts,
                changes,
                batch,
                {_MAX_EVENT_TIME_KEY: max_event_ms},
            )
            upsert_events = partial(
                upsert_batch,
                self._marks,
                deduped.withColumn("shelf", _partition_key()),
                batch,
            )
            run_concurrently(messages.sparkSession, [upsert_statuses, upsert_events])
            drop_materialized(event_history)

    def _with_earlier_marks(self, events: DataFrame) -> DataFrame:
        """Union the batch's events with the stored events of its orders and of all pending orders.

        Duplicates do not affect the result, so stored events are read without merging.
        """
        incoming = events.withColumn("earlier", lit(False))
        head = self._marks.timeline.head()
        if head is None or self._verdicts.timeline.head() is None:
            return incoming
        pending = self._verdicts.snapshot(partitions=[_PENDING])
        order_ids = events.select("order_id").union(pending.select("order_id"))
        id_ranges = (
            order_ids.groupBy(_partition_key())
            .agg(F.min("order_id"), F.max("order_id"))
            .collect()
        )
        partitions, min_ids, max_ids = (
            zip(*id_ranges, strict=True) if id_ranges else ((), [""], [""])
        )
        candidates = self._marks.log(head, partitions).filter(
            col("order_id").between(min(min_ids), max(max_ids))
        )
        existing = null_safe_join(
            candidates, order_ids.distinct(), ["order_id"], "semi"
        )
        return incoming.unionByName(
            existing.withColumn("earlier", lit(True)).select(*incoming.columns)
        )

    def _changed_verdicts(
        self, events: DataFrame, max_event_ms: int | None
    ) -> DataFrame:
        """Return the changes that upsert each order into its current state partition and delete it from any other."""
        ts, opened_at = col("ts"), col("opened_at")
        open_events = events.filter("opens").groupBy("order_id")
        open_events = open_events.agg(
            F.min(ts).alias("opened_at"), bool_or("earlier").alias("seen_before")
        )
        end_events = events.filter("NOT opens").select("order_id", "ts").distinct()
        # An inner join lets Spark split the end events of a skewed key; the union adds back unmatched open events.
        valid_end_events = null_safe_join(end_events, open_events, ["order_id"]).filter(
            ts >= opened_at
        )
        combined = open_events.unionByName(valid_end_events, allowMissingColumns=True)
        orders = combined.groupBy("order_id", "opened_at", "seen_before").agg(
            F.min(ts).alias("ended_at")
        )
        duration_ms = coalesce(
            unix_millis("ended_at"), lit(max_event_ms)
        ) - unix_millis(opened_at)
        new_state = when(duration_ms > self._limit_millis, _OVERDUE).when(
            col("ended_at").isNull(), _PENDING
        )
        changes = orders.withColumn("state", explode(lit([_OVERDUE, _PENDING])))
        changes = changes.withColumn(DELETED, ~new_state.eqNullSafe(col("state")))
        return changes.filter(~col(DELETED) | col("seen_before")).drop("seen_before")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep each order's earliest open event and distinct end events, using partial aggregation before the shuffle."""
    end_ts = when(~col("opens"), col("ts"))
    return (
        events.groupBy("order_id", "opens", end_ts)
        .agg(F.min("ts").alias("ts"))
        .select("order_id", "ts", "opens")
    )


def _partition_key() -> Column:
    """Return the order id's creation-hour prefix as the partition key, or a hash bucket if it has no such prefix."""
    hour = substring("order_id", 1, _HOUR_PREFIX_LENGTH)
    is_hour = matches_fully(hour, "20[0-9]{2}(0[1-9]|1[0-2])[0-3][0-9][0-2][0-9]")
    return when(is_hour, hour).otherwise(
        pmod(xxhash64("order_id"), _NUM_HASH_PARTITIONS).cast("string")
    )
