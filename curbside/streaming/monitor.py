"""Progress monitoring and graceful shutdown for the session's streaming queries."""

from __future__ import annotations

import json
import logging
import signal
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from threading import Event
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

_POLL_SECONDS = 0.1
_REPORT_FORMAT = "%s batch %d took in %d rows in %d ms, backlog %s"
_LOG = logging.getLogger(__name__)


class BatchReport(NamedTuple):
    """Metrics for a completed micro-batch. ``backlog`` is the number of messages still unprocessed, if known."""

    query_name: str
    batch_id: int
    intake: int
    duration_ms: int
    backlog: int | None


REPORT_SCHEMA = "query_name string, batch_id bigint, intake bigint, duration_ms bigint, backlog bigint"


class StreamMonitor:
    """Reports each micro-batch of the given queries once. Pass ``spark.streams.active`` to monitor all active queries.

    For Kafka sources, the backlog is computed from offsets. For other sources, ``produced_counters`` can map a query
    name to a function that returns the number of messages made available to it in the current run.
    """

    def __init__(
        self,
        queries: Iterable[StreamingQuery],
        produced_counters: Mapping[str, Callable[[], int]] | None = None,
    ) -> None:
        self._queries = {query.name or str(query.id): query for query in queries}
        self._offered = produced_counters or {}
        self._last_batch: dict[str, int] = {}
        self._taken: dict[str, int] = {}

    def running(self) -> list[str]:
        """Return the names of the monitored queries that are still active."""
        return sorted(name for name, query in self._queries.items() if query.isActive)

    def poll(self) -> list[BatchReport]:
        """Return reports for the batches completed since the last poll."""
        return [
            report
            for name, query in self._queries.items()
            for report in self._new_batches(name, query)
        ]

    def watch(self, stop_event: Event | None = None) -> Iterator[BatchReport]:
        """Yield batch reports until any query terminates or ``stop_event`` is set. Query failures are re-raised."""
        stop_event = stop_event or Event()
        while self._queries and not stop_event.wait(_POLL_SECONDS):
            terminated = self._queries.keys() - set(self.running())
            yield from self.poll()
            if terminated:
                for name in terminated:
                    self._queries.pop(name).awaitTermination()
                return

    def _new_batches(self, name: str, query: StreamingQuery) -> Iterator[BatchReport]:
        last_progress = query.lastProgress
        if last_progress is None or last_progress.batchId <= self._last_batch.get(
            name, -1
        ):
            return
        for entry in query.recentProgress:
            progress = json.loads(entry.json)
            if "addBatch" not in progress["durationMs"] or progress[
                "batchId"
            ] <= self._last_batch.get(name, -1):
                continue
            self._last_batch[name] = progress["batchId"]
            self._taken[name] = self._taken.get(name, 0) + progress["numInputRows"]
            count_produced = self._offered.get(name)
            backlog = (
                count_produced() - self._taken[name]
                if count_produced
                else offset_backlog(progress["sources"])
            )
            duration_ms = progress["durationMs"]["triggerExecution"]
            yield BatchReport(
                name,
                progress["batchId"],
                progress["numInputRows"],
                duration_ms,
                backlog,
            )


def await_and_log(*queries: StreamingQuery) -> None:
    """Log each micro-batch until any query terminates or a stop signal arrives, then stop all queries gracefully.

    Installs SIGINT and SIGTERM handlers while waiting, so it must be called from the main thread.
    """
    monitor = StreamMonitor(queries)
    _LOG.info("running: %s", ", ".join(monitor.running()))
    with _trap_stop_signals() as stop_requested:
        try:
            for report in monitor.watch(stop_requested):
                _LOG.info(_REPORT_FORMAT, *report)
        finally:
            for query in queries:
                stop_between_batches(query)
    for report in monitor.poll():
        _LOG.info(_REPORT_FORMAT, *report)


def stop_between_batches(query: StreamingQuery) -> None:
    """Stop the query after its in-flight micro-batch completes, so that no work is lost."""

    def get_last_trigger_time() -> str | None:
        progress = query.lastProgress
        return progress.timestamp if progress else None

    initial_trigger_time = get_last_trigger_time()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_trigger_time() == initial_trigger_time
    ):
        time.sleep(_POLL_SECONDS / 10)
    query.stop()


@contextmanager
def _trap_stop_signals() -> Iterator[Event]:
    """Yield an event that is set on the first SIGINT or SIGTERM. Later signals go to the original handlers."""
    stop_requested = Event()
    original_handlers = {
        signum: signal.getsignal(signum) for signum in (signal.SIGINT, signal.SIGTERM)
    }

    def request_stop_and_restore_handlers(*_) -> None:
        stop_requested.set()
        for signum, handler in original_handlers.items():
            signal.signal(signum, handler)

    for signum in original_handlers:
        signal.signal(signum, request_stop_and_restore_handlers)
    try:
        yield stop_requested
    finally:
        request_stop_and_restore_handlers()


def offset_backlog(sources: list[dict]) -> int | None:
    """Return the total consumer lag of the Kafka sources in a progress report, or None if there are none."""
    lags = [
        latest_offset - source["endOffset"].get(topic, {}).get(partition, 0)
        for source in sources
        if source["description"].startswith("Kafka")
        for topic, partitions in source["latestOffset"].items()
        for partition, latest_offset in partitions.items()
    ]
    return sum(lags) if lags else None
