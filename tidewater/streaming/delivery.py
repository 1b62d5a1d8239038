"""Hand a stream's rows to a writer that the caller supplies, once per share of each trigger.

The writer runs on the workers. A trigger's rows are dealt into shares by a
digest of their keys, so a trigger that is repeated has the same shares, and a
ledger in shared storage says which of them were delivered before. Workers
reach the ledger through Arrow's file systems, by the same path as Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 64
_SHARE = "_share"


class PartitionWriter(Protocol):
    """Writes one share of a trigger to a target outside Spark.

    ``delivery`` names the share. A share is delivered again only if its worker
    was lost before the ledger knew that it had been closed, or while a slow
    worker's share is tried elsewhere too. A target that keeps the name with
    the rows can then tell that it has them.
    """

    def open(self, delivery: str) -> None: ...

    def write(self, rows: pa.RecordBatch) -> None: ...

    def close(self, error: BaseException | None) -> None:
        """Complete the share, or give it up because of ``error``."""


class TableFiles:
    """Appends to a folder of Parquet files; each delivery is one file, which appears when it is complete."""

    def __init__(self, path: str) -> None:
        self.path = path

    def open(self, delivery: str) -> None:
        self._files, folder = FileSystem.from_uri(self.path)
        self._files.create_dir(folder, recursive=True)
        self._final = f"{folder}/{delivery}.parquet"
        self._unfinished = f"{folder}/_{delivery}-{uuid.uuid4().hex}"  # readers skip names that begin with _
        self._writer = None

    def write(self, rows: pa.RecordBatch) -> None:
        if self._writer is None:
            self._writer = pq.ParquetWriter(self._unfinished, rows.schema, filesystem=self._files)
        self._writer.write_batch(rows)

    def close(self, error: BaseException | None) -> None:
        if self._writer is None:
            return
        self._writer.close()
        if error is None and not _exists(self._files, self._final):
            self._files.move(self._unfinished, self._final)
        else:
            self._files.delete_file(self._unfinished)


def _exists(files: FileSystem, path: str) -> bool:
    return files.get_file_info(path).type != FileType.NotFound


def deliver_once(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], make_writer: Callable[[], PartitionWriter], ledger: str, epoch_id: int, shares: int = SHARES) -> None:
    """Give the ``columns`` of a trigger's rows to one new writer per share that the ledger does not hold.

    ``keys`` identify a row and decide its share. All shares are tried before
    a failure ends the trigger; when it runs again, only those that failed are
    written. ``shares`` must not change between attempts.
    """

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = FileSystem.from_uri(ledger)
        writer, entry = None, ""
        try:
            for batch in batches:
                if writer is None:
                    name = f"{epoch_id}-{batch.column(_SHARE)[0].as_py()}"
                    entry = f"{folder}/{name}"
                    if _exists(files, entry):
                        return
                    writer = make_writer()
                    writer.open(name)
                writer.write(batch.select(list(columns)))
        except BaseException as error:
            if writer is not None:
                writer.close(error)
            raise
        if writer is not None:
            writer.close(None)
            files.create_dir(folder, recursive=True)
            files.open_output_stream(entry).close()
        yield from ()

    share = F.pmod(F.xxhash64(*keys), F.lit(shares)).cast("int")
    dealt = rows.select(*columns, share.alias(_SHARE)).repartitionById(shares, F.col(_SHARE))
    dealt.mapInArrow(deliver, f"{_SHARE} int").write.format("noop").mode("overwrite").save()
