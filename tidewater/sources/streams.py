"""Streaming readers of the inputs, and replay of stored tables as arriving drops.

A stream reads its input with the same fixed schema as the stored-table
readers, so the live and the replayed form of a job see the same columns.
Files are the durable, replayable source: a stream's checkpoint records which
files it has read, so a restart neither loses nor re-reads a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.tables import SCHEMAS, table_path


# Files that a trigger takes at most, so that a backlog is worked off in bounded steps.
FILES_PER_TRIGGER = 200


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, and its parent folders, at ``path``."""
    p, fs = _hadoop_path(spark, path)
    fs.create(p, True).close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder and what it holds; callers pass only folders they wrote themselves."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Stream the Parquet files of input ``name`` under ``folder``.

    ``<folder>/<name>.parquet`` may be a folder of part files or a single
    file next to other tables; a folder that holds no such entry is read as
    a landing folder whose every Parquet file belongs to the input.
    """
    reader = spark.readStream.schema(schema or SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    stored = table_path(folder, name)
    if is_directory(spark, stored):
        return reader.parquet(stored)
    if path_exists(spark, stored):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))
    return reader.parquet(folder.rstrip("/"))


def time_cuts(df: DataFrame, ts: str, drops: int, align_seconds: float) -> list:
    """``drops - 1`` instants that split the span of ``ts`` into equal parts, aligned to ``align_seconds``.

    Only the minimum and maximum of ``ts`` reach the driver.
    """
    if drops <= 1:
        return []
    bounds = df.agg(F.unix_micros(F.min(ts)).alias("lo"), F.unix_micros(F.max(ts)).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return []
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    step = int(align_seconds * 1_000_000)
    cuts = []
    for i in range(1, drops):
        at = lo + (hi - lo) * i // drops
        cuts.append((at // step) * step)
    return sorted(set(c for c in cuts if lo < c <= hi))


def drop_filters(ts: str, cuts: Sequence[int]) -> list[Column]:
    """One predicate per drop: ``ts`` before the first cut, between cuts, from the last cut on."""
    t = F.unix_micros(F.col(ts))
    edges: list[int | None] = [None, *cuts, None]
    preds = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        pred = F.lit(True)
        if lo is not None:
            pred = pred & (t >= F.lit(lo))
        if hi is not None:
            pred = pred & (t < F.lit(hi))
        preds.append(pred)
    return preds


def land_drop(df: DataFrame, landing: str) -> None:
    """Append one drop of rows to a landing folder as new Parquet files."""
    df.write.mode("append").parquet(landing)
