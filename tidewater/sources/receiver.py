"""A streaming source of text lines from raw connection byte streams, with real offsets.

Each file in the source folder holds the bytes of one connection, appended as
they arrive. A micro-batch reads, for every file, the bytes between the last
committed position and the end of its last complete line; lines end in
``\\n``, ``\\r\\n`` or a lone ``\\r`` and are decoded as UTF-8, each invalid
byte run becoming U+FFFD. A file with a sibling ``<name>.closed`` marker is
finished, so its last line counts even without a terminator.

Offsets are byte positions per file, kept in the query's checkpoint, so a
restarted query neither loses nor repeats a line. Files are read on the
executors, one partition per file with new bytes; the driver only lists the
folder and looks at the tail of each grown file to find its last terminator.
Paths are read with Python's file API: a local or mounted shared folder.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Suffix of the marker that says a connection has ended.
CLOSED_SUFFIX = ".closed"
# Bytes read per step when looking backwards for the last terminator.
TAIL_STEP = 1 << 16
# Bytes of a connection read into memory at a time.
READ_STEP = 1 << 20
# A line terminator in raw bytes.
TERMINATOR = re.compile(rb"\r\n|\r|\n")

SCHEMA = "connection string, offset bigint, line string"


def _last_line_end(path: str, size: int, closed: bool) -> int:
    """Position just after the last complete line of the first ``size`` bytes."""
    if closed:
        return size
    with open(path, "rb") as f:
        end = size
        while end > 0:
            start = max(0, end - TAIL_STEP)
            f.seek(start)
            block = f.read(end - start)
            for i in range(len(block) - 1, -1, -1):
                b = block[i]
                pos = start + i
                if b == 0x0A:
                    return pos + 1
                if b == 0x0D:
                    # A \r as the very last byte may still be followed by \n: its line waits for the next byte.
                    if pos + 1 < size:
                        return pos + 1
            end = start
    return 0


def lines_of(read: Callable[[int], bytes], start: int, end: int) -> Iterator[tuple[int, str]]:
    """(offset, text) of each line in the bytes from ``start`` to ``end``, the last one with or without terminator.

    ``read(n)`` gives the next ``n`` bytes. They are read in steps, so memory
    is bounded by the step and the longest line.
    """
    held = b""
    while start + len(held) < end:
        data = held + read(min(READ_STEP, end - start - len(held)))
        complete = start + len(data) >= end
        pos = 0
        for m in TERMINATOR.finditer(data):
            if m.end() == len(data) and data.endswith(b"\r") and not complete:
                break  # the \n of this terminator may be in the next step
            yield start + pos, data[pos:m.start()].decode("utf-8", "replace")
            pos = m.end()
        start, held = start + pos, data[pos:]
    if held:
        yield start, held.decode("utf-8", "replace")


@dataclass
class FileRange(InputPartition):
    """New bytes of one connection file: [start, end)."""

    name: str
    path: str
    start: int
    end: int


class LineReceiverReader(DataSourceStreamReader):
    def __init__(self, folder: str) -> None:
        self.folder = folder

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        out = {}
        for name in sorted(os.listdir(self.folder)):
            path = os.path.join(self.folder, name)
            if name.startswith((".", "_")) or name.endswith(CLOSED_SUFFIX) or not os.path.isfile(path):
                continue
            closed = os.path.exists(path + CLOSED_SUFFIX)
            out[name] = _last_line_end(path, os.path.getsize(path), closed)
        return out

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        parts = []
        for name, stop in sorted(end.items()):
            begin = int(start.get(name, 0))
            if stop > begin:
                path = os.path.join(self.folder, name)
                parts.append(FileRange(name, path, begin, int(stop)))
        return parts

    def read(self, partition: FileRange) -> Iterator[tuple]:
        with open(partition.path, "rb") as f:
            f.seek(partition.start)
            for offset, text in lines_of(f.read, partition.start, partition.end):
                yield (partition.name, offset, text)

    def commit(self, end: dict) -> None:
        pass


class LineReceiverSource(DataSource):
    """``spark.readStream.format("line_receiver").load(folder)``: connection, offset, line."""

    @classmethod
    def name(cls) -> str:
        return "line_receiver"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LineReceiverReader(self.options["path"])


def line_receiver_stream(spark: SparkSession, folder: str):
    """Register the source and stream the lines of the connection files in ``folder``."""
    spark.dataSource.register(LineReceiverSource)
    return spark.readStream.format(LineReceiverSource.name()).load(folder)
