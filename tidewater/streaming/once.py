"""Process every row of a stream once, however late it comes and however often it is resent.

A watermark would forget old keys and drop rows that are late, first copies
included. Here the keys seen so far are a table in shared storage,
partitioned by the hour of the row's own time. A trigger opens only the hours
that its rows fall in, and the parts that triggers add to an hour are merged as
they pile up, so its cost follows its rows, not the stream's age.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.sources.tables import RECORD_KEY
from tidewater.streaming.parts import SlotTable
from tidewater.streaming.sinks import computed_once

HOUR = "seen_hour"


@dataclass
class SeenKeys:
    """The keys of all rows that a job has taken, by hour of the column ``at``.

    Copies of a row must carry the same time.
    """

    path: str
    keys: tuple[str, ...]
    at: str
    _table: SlotTable | None = field(default=None, repr=False)

    def take_new(self, rows: DataFrame, epoch_id: int, handle: Callable[[DataFrame], None] = lambda new: None) -> DataFrame:
        """The rows whose key no other trigger has taken, one per key; they count as taken from now on.

        A retried trigger ignores what it took before, so it gets the same
        rows again. ``handle`` gets them while the executors keep them, so it
        may use them several times. Their keys are written last, as Spark
        forgets kept rows once a table that they were computed from changes.
        """
        own_hour = F.coalesce(F.date_format(self.at, "yyyy-MM-dd-HH"), F.lit("none")).alias(HOUR)
        if self._table is None:
            self._table = SlotTable(self.path, HOUR, ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in self.keys))
        hours = [row[0] for row in rows.select(own_hour).distinct().collect()]
        seen = self._table.read(rows.sparkSession, hours, epoch_id)
        with computed_once(rows.dropDuplicates(list(self.keys)).join(seen, list(self.keys), "left_anti")) as new:
            handle(new)
            self._table.add(new.select("*", own_hour), hours, epoch_id)
        return new


def each_once(stream: DataFrame, run: str, keys: tuple[str, ...], at: str, handle: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """Give ``handle`` the rows of every trigger whose key no earlier trigger held, with the trigger's number."""
    seen = SeenKeys(f"{run}/seen", keys, at)
    return stream.writeStream.foreachBatch(lambda rows, epoch_id: seen.take_new(rows, epoch_id, lambda new: handle(new, epoch_id)))


def each_line_once(stream: DataFrame, run: str, handle: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """As ``each_once``, for lines."""
    return each_once(stream, run, ("line_id",), "arrived_at", handle)


def each_record_once(stream: DataFrame, run: str, handle: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """As ``each_once``, for message records."""
    return each_once(stream, run, tuple(RECORD_KEY), "timestamp", handle)
