"""Corrections of published word counts when files land late.

A batch's counts are published with the first file that brings lines of it.
Every later file that adds to the batch yields one correction per word: the
count before it and the count after it. Consumers overwrite what they hold and
never need the whole batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.functions.time import batch_id
from tidewater.operators.words import split_words
from tidewater.session import job_folder
from tidewater.sources.streams import read_stream
from tidewater.sources.tables import read_lines
from tidewater.streaming.control import run_available
from tidewater.streaming.jobs import LINE_BATCH_SECONDS
from tidewater.streaming.once import SeenKeys
from tidewater.streaming.parts import KeyedState
from tidewater.streaming.sinks import computed_once, overwrite_epoch, read_parts

PUBLISHED = "batch_id bigint, word string, cnt bigint"
FIRST_DROPS = "batch_id bigint, drop struct<landed_at: timestamp, drop_id: bigint>"
CORRECTIONS = "drop_id bigint, batch_id bigint, word string, prev_cnt bigint, cnt bigint"


def correct_counts(drops: DataFrame, lines: DataFrame, run: str) -> DataStreamWriter:
    """Publish and correct counts as ``drops``, a stream of (drop_id, line_id, landed_at), land.

    A trigger may hold several files, which apply in order of their landing;
    files of later triggers land later. ``lines`` is where a line's text and
    time are looked up. Counts are kept below ``run/published``, corrections
    below ``run/corrections``.
    """
    seen = SeenKeys(f"{run}/seen", ("line_id",), "arrived_at")
    published = KeyedState(f"{run}/published", PUBLISHED, lambda rows: rows.groupBy("batch_id", "word").agg(F.sum("cnt").cast("bigint").alias("cnt")))
    firsts = KeyedState(f"{run}/firsts", FIRST_DROPS, lambda rows: rows.groupBy("batch_id").agg(F.min("drop").alias("drop")))
    texts = lines.select("line_id", "arrived_at", "line").distinct()

    def correct(listed: DataFrame, epoch_id: int) -> None:
        landed = listed.groupBy("drop_id").agg(F.max("landed_at").alias("landed_at"))
        first_listed = listed.select("line_id", "drop_id").join(landed, "drop_id").groupBy("line_id").agg(F.min(F.struct("landed_at", "drop_id")).alias("drop"))
        seen.take_new(first_listed.join(texts, "line_id"), epoch_id, lambda new: publish(new, epoch_id))

    def publish(new: DataFrame, epoch_id: int) -> None:
        spark = new.sparkSession
        new = new.withColumn("batch_id", batch_id("arrived_at", LINE_BATCH_SECONDS))
        firsts.add(new.select("batch_id", "drop"), epoch_id)
        counts = split_words(new, keep=["drop", "batch_id"], pos=None).groupBy("drop", "batch_id", "word").agg(F.count(F.lit(1)).alias("added"))
        with computed_once(counts):
            earlier = Window.partitionBy("batch_id", "word").orderBy("drop").rowsBetween(Window.unboundedPreceding, -1)
            before = published.read(spark, epoch_id).withColumnRenamed("cnt", "known")
            raised = counts.withColumn("own", F.sum("added").over(earlier)).join(before, ["batch_id", "word"], "left")
            raised = raised.withColumn("prev_cnt", F.coalesce("known", F.lit(0)) + F.coalesce("own", F.lit(0)))
            late = raised.join(firsts.read(spark).withColumnRenamed("drop", "first"), "batch_id").where(F.col("drop") != F.col("first"))
            overwrite_epoch(late.select("drop.drop_id", "batch_id", "word", "prev_cnt", (F.col("prev_cnt") + F.col("added")).alias("cnt")), f"{run}/corrections", epoch_id)
            published.add(counts.select("batch_id", "word", F.col("added").alias("cnt")), epoch_id)

    return drops.writeStream.foreachBatch(correct)


def late_file_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The published per-batch word counts that each landed file changes: drop_id, batch_id, word, prev_cnt, cnt."""
    run = job_folder(spark, "late_file_corrections")
    run_available(correct_counts(read_stream(spark, folder, "line_drops"), read_lines(spark, folder), run), f"{run}/checkpoint")
    return read_parts(spark, f"{run}/corrections", CORRECTIONS)
