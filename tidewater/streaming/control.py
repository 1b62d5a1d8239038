"""Run streaming queries to completion, resume them, and stop them without loss.

A query started here always has a checkpoint folder: its offsets and state
live there, so a run that is stopped, or whose executors are lost, is resumed
by starting the same query on the same folder.
"""

from __future__ import annotations

import signal
import threading
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewater.sources.streams import path_exists

# How often the stop marker is looked for, in seconds.
MARKER_POLL_SECONDS = 5


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything the source holds now, in as many micro-batches as it needs, then end."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


class StopRequest:
    """Set by a termination signal or by the stop marker; the job drains and ends once set."""

    def __init__(self) -> None:
        self._event = threading.Event()

    def set(self, *_args) -> None:
        self._event.set()

    def is_set(self) -> bool:
        return self._event.is_set()

    def install(self) -> None:
        """Turn SIGTERM into a stop request (only possible on the main thread)."""
        if threading.current_thread() is threading.main_thread():
            signal.signal(signal.SIGTERM, self.set)


def run_until_marker(
    spark: SparkSession,
    make_writer: Callable[[], DataStreamWriter],
    checkpoint: str,
    marker: str,
    poll_seconds: float = MARKER_POLL_SECONDS,
    interval: str = "3 seconds",
    request: StopRequest | None = None,
) -> None:
    """Run a query on a fixed interval until ``marker`` exists or SIGTERM arrives, then drain and end.

    The marker is looked for every ``poll_seconds``. On a stop, the running
    query is stopped and the same query is run once more on the same
    checkpoint with an available-now trigger, which finishes every file that
    had arrived; a batch cut short by the stop is replayed from its
    offsets, so nothing is lost or repeated. Returns when that run ends.
    """
    request = request or StopRequest()
    request.install()
    if path_exists(spark, marker):
        request.set()
    if not request.is_set():
        query = make_writer().option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
        while query.isActive and not request.is_set():
            if query.awaitTermination(poll_seconds):
                break
            if path_exists(spark, marker):
                request.set()
        query.stop()
        if query.exception() is not None:
            raise query.exception()
    run_available(make_writer(), checkpoint)
