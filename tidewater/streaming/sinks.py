"""Sinks for ``foreachBatch``: idempotent per-batch writes, versioned snapshots, JDBC appends.

A micro-batch may run twice: after a failure Spark replays the batch with the
same id. Every sink here either tolerates that by construction (it overwrites
what that batch id wrote before) or says plainly that it does not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.streams import list_children, path_exists, remove

# Partition column that records which micro-batch wrote a row.
EPOCH = "epoch"
# Partition column that records which query wrote a row.
WRITER = "writer"
# Folder prefix of one version of a snapshot table.
VERSION_PREFIX = "v="


def overwrite_epoch(df: DataFrame, path: str, epoch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch under ``partition_by`` and ``epoch=<epoch_id>``, replacing what it wrote before.

    Dynamic partition overwrite replaces only the partitions this batch
    writes, so a retried batch leaves exactly one copy of its rows and other
    batches are untouched.
    """
    (
        df.withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, EPOCH)
        .parquet(path)
    )


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What all triggers wrote with ``overwrite_epoch``; no rows if none wrote any."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    names = [field.split()[0] for field in schema.split(", ")]
    return spark.read.schema(schema).parquet(path).select(*names)


def read_partitions(spark: SparkSession, path: str, schema: str, column: str, values: Iterable[object]) -> DataFrame:
    """As ``read_parts``, of some partitions of the outermost partition column only; no other folder is opened."""
    there = set(list_children(spark, path))
    folders = [f"{path}/{column}={value}" for value in values if f"{column}={value}" in there]
    if not folders:
        return spark.createDataFrame([], schema)
    names = [field.split()[0] for field in schema.split(", ")]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*names)


def summed_parts(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Partial counts of all triggers added up per key; every other column of ``schema`` is summed."""
    parts = read_parts(spark, path, schema)
    return parts.groupBy(*keys).agg(*(F.sum(c).cast("bigint").alias(c) for c in parts.columns if c not in keys))


def preview(df: DataFrame, by: str, order: Sequence[Column], rows: int = 10) -> None:
    """Print the first rows of every batch in ``df`` under a header, as a console preview.

    ``by`` names the batch. Only the rows that are printed reach the driver,
    one partition at a time.
    """
    ranked = df.withColumn("_place", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("_place") <= rows)
    shown = [c for c in df.columns if c != by]
    current = None
    for row in ranked.orderBy(by, "_place").toLocalIterator():
        if row[by] != current:
            current = row[by]
            print(f"----- {by} {current}: {', '.join(shown)}")
        print(*(row[c] for c in shown), sep=" | ")


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """Keep a trigger's result on the executors while it is written and shown."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@dataclass
class SnapshotTable:
    """A keyed table kept as one complete version per micro-batch.

    Version ``v=<epoch>`` is written from the newest complete version before
    it and the batch's rows, and committed by the ``_SUCCESS`` marker of the
    write. A retried batch rebuilds the same version from the same inputs,
    so merging a batch twice leaves the table as it was.
    """

    path: str
    keep: int | None = 2
    _written: list[int] = field(default_factory=list, repr=False)

    def versions(self, spark: SparkSession) -> list[int]:
        """Committed versions, oldest first."""
        out = []
        for name in list_children(spark, self.path):
            if name.startswith(VERSION_PREFIX) and path_exists(spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[len(VERSION_PREFIX):]))
        return sorted(out)

    def latest(self, spark: SparkSession, before: int | None = None) -> int | None:
        """Newest committed version, or the newest older than ``before``."""
        vs = [v for v in self.versions(spark) if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, spark: SparkSession, version: int | None = None, schema: str | None = None) -> DataFrame | None:
        """A version of the table (the newest by default), or None when there is none."""
        v = self.latest(spark) if version is None else version
        if v is None:
            return None
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(f"{self.path}/{VERSION_PREFIX}{v}")

    def write(self, df: DataFrame, version: int) -> None:
        """Write one version, then drop versions this table wrote earlier in this run beyond the newest ``keep``.

        Versions from before a restart stay: this run did not make them.
        """
        df.write.mode("overwrite").parquet(f"{self.path}/{VERSION_PREFIX}{version}")
        if version not in self._written:
            self._written.append(version)
        spark = df.sparkSession
        while self.keep is not None and len(self._written) > self.keep:
            remove(spark, f"{self.path}/{VERSION_PREFIX}{self._written.pop(0)}")

    def merge(self, batch: DataFrame, epoch_id: int, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Write version ``epoch_id`` as ``combine(previous version, batch)``."""
        spark = batch.sparkSession
        self.write(combine(self.read(spark, self.latest(spark, before=epoch_id)), batch), epoch_id)


@dataclass
class JdbcTarget:
    """A database table reached through Spark's JDBC writer.

    Credentials and driver come from the caller in ``properties``; rows are
    sent as bound parameters in batches of ``batch_size`` from every
    partition in parallel, so no value is ever spliced into SQL text.
    """

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict)
    batch_size: int = 1000
    column_types: str | None = None

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "dbtable": self.table, "batchsize": str(self.batch_size), **self.properties}
        if self.column_types:
            opts["createTableColumnTypes"] = self.column_types
        return opts

    def append(self, df: DataFrame) -> None:
        """Append every row, duplicates included. A retried batch appends again."""
        df.write.format("jdbc").options(**self.options()).mode("append").save()


@dataclass
class FileTarget:
    """A Parquet table in a shared folder, appended to by micro-batches."""

    path: str

    def append(self, df: DataFrame) -> None:
        """Append every row, duplicates included. A retried batch appends again."""
        df.write.mode("append").parquet(self.path)

    def append_once(self, df: DataFrame, writer: str, epoch_id: int) -> None:
        """Append a micro-batch so that a retry of the same batch id by the same ``writer`` adds nothing twice.

        Each writer, such as a query with a checkpoint of its own, has its own
        partitions, so several may append to one table.
        """
        overwrite_epoch(df.withColumn(WRITER, F.lit(writer)), self.path, epoch_id, [WRITER])

    def read(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        return spark.read.parquet(self.path).select(*columns)
