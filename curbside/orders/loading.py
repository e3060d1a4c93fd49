"""Ingestion jobs for the order table, which is keyed by order id and partitioned by day."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.text import is_filled
from curbside.operators.latest import latest_per_key
from curbside.orders.messages import (
    MESSAGE_ID_COLUMNS,
    ORDER_COLUMNS,
    has_key,
    with_body_fields,
    with_order_fields,
)
from curbside.session import run_concurrently
from curbside.streaming.runner import Batch, StreamSettings, start_batches
from curbside.streaming.sinks import upsert_batch
from curbside.table import (
    COMMIT_TIME,
    Commit,
    Precedence,
    Storage,
    TableSpec,
    VersionedTable,
)
from curbside.workspace import cached

ORDER_TABLE = TableSpec(
    "orders",
    key=("order_id",),
    order=("ts", *MESSAGE_ID_COLUMNS),
    partition="day",
    storage=Storage.MERGE_ON_READ,
    precedence=Precedence.EVENT,
)
"""The latest order time takes precedence even across commits, so the table does not depend on batch boundaries."""


def keyed_orders(messages: DataFrame, recover_keys: bool = False) -> DataFrame:
    """Decode messages that have an order id. See :func:`curbside.orders.messages.with_order_fields` for key recovery."""
    orders = with_order_fields(messages, recover_keys).filter(
        is_filled(col("order_id"))
    )
    return orders.select(*ORDER_COLUMNS, *(["recovered"] if recover_keys else []))


def keyless_messages(messages: DataFrame, recover_keys: bool = False) -> DataFrame:
    """Return the raw messages that :func:`keyed_orders` filters out."""
    keyless_df = messages.filter(~has_key())
    if recover_keys:
        return (
            with_body_fields(keyless_df, "body_id")
            .filter(~is_filled(col("body_id")))
            .select(*messages.columns)
        )
    return keyless_df


def get_latest_orders(messages: DataFrame) -> DataFrame:
    """Return the latest order records, deduplicated by the same key and ordering as the order table."""
    return latest_per_key(
        keyed_orders(messages), ORDER_TABLE.identity, ORDER_TABLE.order
    )


def load_messages(
    table: VersionedTable,
    messages: DataFrame,
    recover_keys: bool = False,
    commit_time: Column | None = None,
) -> Commit:
    """Upsert a stored range of messages as a backfill. Messages without an id are quarantined.

    Writes a single commit or, if ``commit_time`` assigns an instant to each order row, one commit per instant.
    """
    orders = keyed_orders(messages, recover_keys)
    if commit_time is None:
        write_orders = partial(table.upsert, orders)
    else:
        write_orders = partial(
            table.replay, orders.withColumn(COMMIT_TIME, commit_time)
        )
    write_quarantine = partial(
        table.quarantine("keyless").add, keyless_messages(messages, recover_keys)
    )
    commit, _ = run_concurrently(table.spark, [write_orders, write_quarantine])
    return commit


def start_ingest(
    messages: DataFrame,
    settings: StreamSettings,
    table: VersionedTable,
    recover_keys: bool = False,
    after_batch: Callable[[Batch], None] | None = None,
) -> StreamingQuery:
    """Stream messages into the order table, one commit per micro-batch. Messages without an id are quarantined.

    The query is stateless and has no watermark; the table resolves late and duplicate messages. ``after_batch`` is
    called after a batch is written, before Spark commits it to the checkpoint.
    """

    def ingest_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            write_quarantine = partial(
                table.quarantine("keyless").add,
                keyless_messages(batch_df, recover_keys),
                batch.name,
            )
            write_orders = partial(
                upsert_batch, table, keyed_orders(batch_df, recover_keys), batch
            )
            run_concurrently(table.spark, [write_quarantine, write_orders])
        if after_batch:
            after_batch(batch)

    return start_batches(messages, ingest_batch, settings)
