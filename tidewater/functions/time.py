"""Micro-batch and sliding-window arithmetic on timestamp columns.

A micro-batch of interval ``I`` is ``floor(epoch_micros / I)``: intervals are
aligned to the epoch. A sliding window of ``W`` with slide ``S`` (both whole
multiples of ``I``) has ``w = W / I`` and ``s = S / I`` batches; slide ``k``
covers batches ``(k + 1) * s - w`` to ``(k + 1) * s - 1``. With the usual 12 s
window, 6 s slide and 3 s batch that is batches ``2k - 2`` to ``2k + 1``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value: str | Column, divisor: int) -> Column:
    """Exact integer floor division of a BIGINT column by a positive constant."""
    value = _col(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def batch_id(ts: str | Column, interval_seconds: float = 3) -> Column:
    """Epoch-aligned micro-batch number of a timestamp."""
    return floor_div(F.unix_micros(_col(ts)), int(round(interval_seconds * MICROS_PER_SECOND)))


def batch_start(batch: str | Column, interval_seconds: float = 3) -> Column:
    """Start instant of a micro-batch."""
    micros = _col(batch) * F.lit(int(round(interval_seconds * MICROS_PER_SECOND)))
    return F.timestamp_micros(micros)


@dataclass(frozen=True)
class SlidingWindow:
    """A window of ``window_batches`` batches that moves ``slide_batches`` at a time."""

    window_batches: int = 4
    slide_batches: int = 2

    def __post_init__(self) -> None:
        if self.window_batches <= 0 or self.slide_batches <= 0:
            raise ValueError("window and slide must be positive numbers of batches")

    @classmethod
    def of_seconds(cls, window: float, slide: float, interval: float) -> SlidingWindow:
        """Build from durations; both must be whole multiples of the batch interval."""
        w, s = window / interval, slide / interval
        if w != int(w) or s != int(s):
            raise ValueError("window and slide must be whole multiples of the batch interval")
        return cls(int(w), int(s))

    def first_slide(self, batch: str | Column) -> Column:
        """First slide whose window holds the batch: ``floor(b / s)``."""
        return floor_div(_col(batch), self.slide_batches)

    def last_slide(self, batch: str | Column) -> Column:
        """Last slide whose window holds the batch: ``floor((b + w) / s) - 1``."""
        return floor_div(_col(batch) + F.lit(self.window_batches), self.slide_batches) - F.lit(1)

    def slides(self, batch: str | Column) -> Column:
        """Array of every slide whose window holds the batch."""
        return F.sequence(self.first_slide(batch), self.last_slide(batch))

    def horizon(self, max_batch: str | Column) -> Column:
        """Last complete slide of a finite replay: ``floor(max_batch / s)``."""
        return floor_div(_col(max_batch), self.slide_batches)

    def pane(self, batch: str | Column) -> Column:
        """Slide at which a batch enters the window."""
        return self.first_slide(batch)

    def leaving_slide(self, batch: str | Column) -> Column:
        """First slide whose window no longer holds the batch."""
        return self.last_slide(batch) + F.lit(1)


DEFAULT_WINDOW = SlidingWindow(4, 2)
