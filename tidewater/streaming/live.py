"""Live forms of the batch, window and fan-out jobs on Structured Streaming.

The micro-batch of a row is computed from its arrival time, as in the stored
replay, not from the trigger that happened to read it: a trigger may hold
several 3 s batches, and a 3 s batch may be split over two triggers. Per-batch
results are therefore written as partial counts per trigger, each under its
own epoch partition, and summed when read; the sum equals the stored-replay
result whatever the trigger timing and the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.functions.time import DEFAULT_WINDOW, SlidingWindow, batch_id, floor_div
from tidewater.operators import windows
from tidewater.operators.batches import fill_series, running_sum
from tidewater.operators.words import count_words, word_count
from tidewater.plans.messages import RECORD_BATCH_SECONDS, labels_and_words, value_tokens
from tidewater.plans.queue import QUEUE_BATCH_SECONDS
from tidewater.sources.streams import list_children, path_exists, touch
from tidewater.streaming.jobs import BATCH_BLOCK, LINE_BATCH_SECONDS
from tidewater.streaming.once import each_line_once, each_record_once
from tidewater.streaming.sinks import computed_once, overwrite_epoch, preview, read_partitions, read_parts, summed_parts

BATCH_COUNTS = "batch_id bigint, word string, cnt bigint"
SLIDE_COUNTS = "slide_id bigint, word string, cnt bigint"


def text_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Newline-delimited text files landing in ``folder``, one row per line: line."""
    return spark.readStream.text(folder).withColumnRenamed("value", "line")


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP socket: line, arrived_at. Not replayable, so not for exactly-once jobs."""
    return (
        spark.readStream.format("socket").option("host", host).option("port", port).option("includeTimestamp", True)
        .load().select(F.col("value").alias("line"), F.col("timestamp").alias("arrived_at"))
    )


def kafka_options(servers: Iterable[str], topics: Iterable[str], group: str | None = None,
                  extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source for a subscription to ``topics``.

    Offsets are kept in the query's checkpoint; the group id, when given,
    only names the consumer for broker-side monitoring.
    """
    opts = {"kafka.bootstrap.servers": ",".join(servers), "subscribe": ",".join(topics), "startingOffsets": "earliest"}
    if group:
        opts["kafka.group.id"] = group
    opts.update(extra or {})
    return opts


def kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Records of a Kafka subscription, in the same schema as the stored ``topic_records``."""
    return spark.readStream.format("kafka").options(**options).load().select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )


def _frequent_first(item: str = "word") -> list:
    return [F.desc("cnt"), F.col(item)]


def batch_word_counts(stream: DataFrame, run: str, interval_seconds: float = LINE_BATCH_SECONDS) -> DataStreamWriter:
    """Word count per micro-batch of arrival time, below ``run/counts``; each batch's first words are printed."""
    return transform_batches(stream, run, lambda lines, keys: word_count(lines, keys=keys), interval_seconds)


def transform_batches(
    stream: DataFrame, run: str, fn: Callable[[DataFrame, list[str]], DataFrame], interval_seconds: float = LINE_BATCH_SECONDS
) -> DataStreamWriter:
    """Apply a caller's function to all batches of a trigger in one job, and print every batch's result.

    ``fn(lines, keys)`` must treat ``keys`` as grouping columns and return
    them with word and cnt, so that batches do not mix.
    """

    def write(lines: DataFrame, epoch_id: int) -> None:
        with computed_once(fn(lines.withColumn("batch_id", batch_id("arrived_at", interval_seconds)), ["batch_id"])) as counts:
            store_batches(counts, f"{run}/counts", epoch_id)
            preview(counts, "batch_id", _frequent_first())

    return each_line_once(stream, run, write)


def transform_each_batch(stream: DataFrame, run: str, fn: Callable[[DataFrame], DataFrame], interval_seconds: float = LINE_BATCH_SECONDS) -> DataStreamWriter:
    """Call ``fn`` once per micro-batch, with the lines of that batch only, and keep its (word, cnt) rows.

    For live triggers, which hold a batch or two: every batch is a Spark job of its own.
    """

    def write(lines: DataFrame, epoch_id: int) -> None:
        lines = lines.withColumn("batch_id", batch_id("arrived_at", interval_seconds)).persist()
        try:
            for (batch,) in sorted(lines.select("batch_id").distinct().collect()):
                result = fn(lines.where(F.col("batch_id") == batch).drop("batch_id")).withColumn("batch_id", F.lit(batch))
                preview(result, "batch_id", _frequent_first())
                overwrite_epoch(result, f"{run}/counts", epoch_id, ["batch_id"])
        finally:
            lines.unpersist()

    return each_line_once(stream, run, write)


def store_batches(counts: DataFrame, path: str, epoch_id: int) -> None:
    """Keep a trigger's per-batch counts in partitions of neighbouring batches."""
    overwrite_epoch(counts.withColumn("block", floor_div("batch_id", BATCH_BLOCK)), path, epoch_id, ["block"])


def batches_between(spark: SparkSession, path: str, low: int, high: int) -> DataFrame:
    """The stored counts of batches ``low`` to ``high``, read from the partitions that hold them only."""
    blocks = range(low // BATCH_BLOCK, high // BATCH_BLOCK + 1)
    return read_partitions(spark, path, BATCH_COUNTS, "block", blocks).where(F.col("batch_id").between(low, high))


def read_batch_word_counts(spark: SparkSession, run: str) -> DataFrame:
    """Per-batch word counts over all triggers: batch_id, word, cnt."""
    return summed_parts(spark, f"{run}/counts", BATCH_COUNTS, ["batch_id", "word"])


def _store_and_print_slides(counts: DataFrame, path: str, epoch_id: int, window: SlidingWindow) -> None:
    """Store a trigger's batch counts and print the windows that they change, with what all triggers brought for them."""
    with computed_once(counts):
        store_batches(counts, path, epoch_id)
        _print_slides(counts.select("batch_id").distinct(), path, window)


def _print_slides(own: DataFrame, path: str, window: SlidingWindow) -> None:
    spark = own.sparkSession
    low, high = own.agg(F.min("batch_id"), F.max("batch_id")).first()
    if low is None:
        return
    changed = own.select(F.explode(window.slides("batch_id")).alias("slide_id")).distinct()
    near = batches_between(spark, path, low - window.window_batches, high + window.window_batches)
    slides = windows.window_sum(near, ["word"], window=window, last=F.lit(high // window.slide_batches))
    preview(slides.join(changed, "slide_id", "left_semi"), "slide_id", _frequent_first())


def window_word_counts(stream: DataFrame, run: str, window: SlidingWindow = DEFAULT_WINDOW) -> DataStreamWriter:
    """Keep per-batch word counts, of which windows are sums, and print every window that changes."""

    def write(lines: DataFrame, epoch_id: int) -> None:
        counts = word_count(lines.withColumn("batch_id", batch_id("arrived_at", LINE_BATCH_SECONDS)))
        _store_and_print_slides(counts, f"{run}/counts", epoch_id, window)

    return each_line_once(stream, run, write)


def record_window_counts(stream: DataFrame, run: str, topics: Iterable[str], window: SlidingWindow = DEFAULT_WINDOW) -> DataStreamWriter:
    """As ``window_word_counts``, for the values of message records by record time."""

    def write(recs: DataFrame, epoch_id: int) -> None:
        tokens = value_tokens(recs.withColumn("batch_id", batch_id("timestamp", RECORD_BATCH_SECONDS)), ["batch_id"])
        _store_and_print_slides(count_words(tokens, ["batch_id"]), f"{run}/counts", epoch_id, window)

    return each_record_once(stream.where(F.col("topic").isin(list(topics))), run, write)


def window_rows_counts(stream: DataFrame, run: str, window: SlidingWindow = DEFAULT_WINDOW) -> DataStreamWriter:
    """Put every raw line into each window that holds it, then count words per window: ``run/slides``."""

    def write(lines: DataFrame, epoch_id: int) -> None:
        rows = windows.with_slides(lines.withColumn("batch_id", batch_id("arrived_at", LINE_BATCH_SECONDS)), window, None)
        with computed_once(word_count(rows, keys=("slide_id",))) as counts:
            overwrite_epoch(counts, f"{run}/slides", epoch_id)
            preview(counts, "slide_id", _frequent_first())

    return each_line_once(stream, run, write)


LABEL_COUNTS = "batch_id bigint, branch string, item string, cnt bigint"


def labels_and_word_counts(stream: DataFrame, run: str, topics: Iterable[str]) -> DataStreamWriter:
    """Both outputs of one subscription from the same micro-batch: key labels and value words per batch.

    Each record yields its key label and its value's tokens; one aggregation
    per trigger counts both branches, below ``run/counts``.
    """

    def write(recs: DataFrame, epoch_id: int) -> None:
        counts = labels_and_words(recs.withColumn("batch_id", batch_id("timestamp", RECORD_BATCH_SECONDS)), ["batch_id"])
        with computed_once(counts):
            overwrite_epoch(counts, f"{run}/counts", epoch_id)
            for branch in ("label", "word"):
                preview(counts.where(F.col("branch") == branch), "batch_id", _frequent_first("item"))

    return each_record_once(stream.where(F.col("topic").isin(list(topics))), run, write)


def read_labels_and_word_counts(spark: SparkSession, run: str) -> DataFrame:
    """batch_id, branch, item, cnt summed over the triggers that wrote them."""
    return summed_parts(spark, f"{run}/counts", LABEL_COUNTS, ["batch_id", "branch", "item"])


def dataset_sums(stream: DataFrame, out: str) -> DataStreamWriter:
    """Sum and count of the queued values each trigger took, with the batch of their queue time.

    Read one dataset file per trigger (``maxFilesPerTrigger=1``) for the
    one-at-a-time queue; read all pending files for the per-batch sum.
    """
    def write(df: DataFrame, epoch_id: int) -> None:
        sums = df.groupBy(batch_id("enqueued_at", QUEUE_BATCH_SECONDS).alias("batch_id")).agg(
            F.sum(F.col("value").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n"),
            F.min("dataset_id").alias("first_dataset"),
        )
        overwrite_epoch(sums, out, epoch_id)

    return stream.writeStream.foreachBatch(write)


def trigger_word_counts(stream: DataFrame, out: str) -> DataStreamWriter:
    """Word count of each trigger's lines, nothing carried over: the batch is the trigger itself.

    With ``trigger(processingTime="5 seconds")`` on the line-receiver source this is a
    word count per 5 s batch of receive time, as the batch boundary is the moment of reading.
    """
    return stream.writeStream.foreachBatch(
        lambda df, epoch_id: overwrite_epoch(word_count(df, keys=()), out, epoch_id)
    )


CLOSED_STATE = "word string, cnt bigint, since bigint"
# Turns that a trigger's number leaves free for closing slides by hand before the next trigger.
TURNS_PER_TRIGGER = 1000


@dataclass
class IncrementalWindow:
    """A sliding-window word count carried from slide to slide, as an inverse-function reduce keeps it.

    Each trigger stores its per-batch word counts, then closes the slides
    whose last batch has passed in one job: the slide before them seeds the
    range, each batch adds its counts at the slide it enters and
    ``leaving_sign`` times them at the slide it leaves, and a running sum per
    word gives every slide's counts. ``leaving_sign=-1`` is a true inverse, so
    words that left stay at 0 unless ``evict`` drops words not above zero;
    ``+1`` adds leaving counts again.

    Late lines do not reopen slides. What they add to closed ones is stored
    beside them and summed when read: with a true inverse, the counts of the
    windows that hold a late batch, and zeros for a word that is now known
    earlier than before.
    Every turn is written under its own number and committed by an empty file
    that names its last slide, so a retried trigger replaces its own. The last
    closed slide, the state that the next turn starts from, is kept in
    ``state_partitions`` partitions, with the slide since which each word is known.
    """

    path: str
    window: SlidingWindow = DEFAULT_WINDOW
    leaving_sign: int = -1
    evict: bool = False
    state_partitions: int = 2
    show: bool = False

    def commits(self, spark: SparkSession, before: int | None = None) -> list[tuple[int, int]]:
        """(turn, last closed slide) of every committed turn (before one), oldest first."""
        named = [tuple(map(int, name.split("_"))) for name in list_children(spark, f"{self.path}/closed") if name[0].isdigit()]
        return sorted(c for c in named if before is None or c[0] < before)

    def close_through(self, spark: SparkSession, last: int, turn: int | None = None, own: DataFrame | None = None) -> None:
        """Close all open slides up to ``last``, and add to closed ones what a trigger's ``own`` batch counts bring for them."""
        done = self.commits(spark, turn)
        if turn is None:
            turn = done[-1][0] + 1 if done else 0
        if not done:
            lowest = read_parts(spark, f"{self.path}/counts", BATCH_COUNTS).agg(F.min("batch_id")).first()[0]
            if lowest is None or lowest // self.window.slide_batches > last:
                return
            closed, seed, late = lowest // self.window.slide_batches - 1, spark.createDataFrame([], CLOSED_STATE), None
        else:
            closed = done[-1][1]
            seed = read_partitions(spark, f"{self.path}/state", CLOSED_STATE, "turn", [done[-1][0]])
            late = None if own is None else own.where(self.window.pane("batch_id") <= closed)
            if late is not None and late.isEmpty():
                late = None
        if late is None and last <= closed:
            return
        if late is not None:
            seed = self._add_late(late, seed, closed, turn)
        if last > closed:
            self._close(seed, closed, last, turn)
        else:
            self._keep(seed, turn)
        touch(spark, f"{self.path}/closed/{turn}_{max(last, closed)}")

    def _add_late(self, late: DataFrame, seed: DataFrame, closed: int, turn: int) -> DataFrame:
        """Store what late batches add to the slides up to ``closed``; returns the state after it."""
        spark, end = late.sparkSession, F.lit(closed).cast("bigint")
        known = late.groupBy("word").agg(F.min(self.window.pane("batch_id")).alias("start"))
        if self.leaving_sign != -1:
            added = windows.window_incremental(late, ["word"], end, window=self.window, leaving_sign=self.leaving_sign)
        else:
            added = windows.window_sum(late, ["word"], window=self.window, last=end)
            if not self.evict:
                until = F.coalesce(F.col("since") - 1, end)
                # A row becomes many, so the few rows are spread over the session's partition count first.
                spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
                earlier = known.join(seed, "word", "left").where(F.col("start") <= until).repartition(spread, "word")
                zeros = earlier.select(F.explode(F.sequence("start", until)).alias("slide_id"), "word", F.lit(0).cast("bigint").alias("cnt"))
                added = added.unionByName(zeros)
        self._write(added, "added", turn)
        written = read_partitions(spark, f"{self.path}/added", SLIDE_COUNTS, "turn", [turn])
        if self.show:
            preview(written.withColumnRenamed("cnt", "added"), "slide_id", [F.desc("added"), F.col("word")])
        at_end = written.where(F.col("slide_id") == end).select("word", "cnt", F.lit(None).cast("bigint").alias("since"))
        first_known = known.select("word", F.lit(0).cast("bigint").alias("cnt"), F.col("start").alias("since"))
        state = seed.unionByName(at_end).unionByName(first_known).groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"), F.min("since").alias("since"))
        return state.where(F.col("cnt") > 0) if self.evict else state

    def _keep(self, state: DataFrame, turn: int) -> None:
        self._write(state.repartition(self.state_partitions, "word"), "state", turn)

    def _close(self, seed: DataFrame, closed: int, last: int, turn: int) -> None:
        """Write the slides after ``closed`` up to ``last``, and the state at ``last``."""
        spark, w, s = seed.sparkSession, self.window.window_batches, self.window.slide_batches
        # Batches that enter at one of these slides, or leave at it.
        per_batch = batches_between(spark, f"{self.path}/counts", (closed + 1) * s - w, last * s + s - 1)
        enter = per_batch.select(self.window.pane("batch_id").alias("slide_id"), "word", F.col("cnt").alias("delta"))
        leave = per_batch.select(
            self.window.leaving_slide("batch_id").alias("slide_id"), "word", (F.lit(self.leaving_sign) * F.col("cnt")).alias("delta")
        )
        moved = enter.unionByName(leave).where(F.col("slide_id").between(closed + 1, last)).withColumn("since", F.col("slide_id"))
        before = seed.select(F.lit(closed).cast("bigint").alias("slide_id"), "word", F.col("cnt").alias("delta"), "since")
        summed = moved.unionByName(before).groupBy("slide_id", "word").agg(F.sum("delta").cast("bigint").alias("delta"), F.min("since").alias("since"))
        keep = F.col("cnt") > 0 if self.evict else None
        # Each is read several times below, and would be counted anew from the stored batches every time.
        with computed_once(summed), computed_once(running_sum(summed, "slide_id", "delta", "cnt", ["word"])) as totals:
            slides = fill_series(totals, ["word"], "slide_id", "cnt", F.lit(last), keep).where(F.col("slide_id") > closed)
            self._write(slides.select("word", "cnt", "slide_id"), "slides", turn)
            written = read_partitions(spark, f"{self.path}/slides", SLIDE_COUNTS, "turn", [turn])
            since = totals.groupBy("word").agg(F.min("since").alias("since"))
            self._keep(written.where(F.col("slide_id") == last).select("word", "cnt").join(since, "word"), turn)
        if self.show:
            preview(written, "slide_id", _frequent_first())

    def _write(self, rows: DataFrame, place: str, turn: int) -> None:
        writer = rows.withColumn("turn", F.lit(turn).cast("bigint")).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("turn").parquet(f"{self.path}/{place}")

    def writer(self, stream: DataFrame, interval_seconds: float = LINE_BATCH_SECONDS) -> DataStreamWriter:
        """Store each trigger's counts, close the slides whose last batch has passed, and correct those that it changes."""

        def write(lines: DataFrame, epoch_id: int) -> None:
            with computed_once(word_count(lines.withColumn("batch_id", batch_id("arrived_at", interval_seconds)))) as own:
                store_batches(own, f"{self.path}/counts", epoch_id)
                newest = own.agg(F.max("batch_id")).first()[0]
                if newest is not None:
                    self.close_through(lines.sparkSession, newest // self.window.slide_batches - 1, epoch_id * TURNS_PER_TRIGGER, own)

        return each_line_once(stream, self.path, write)

    def result(self, spark: SparkSession) -> DataFrame:
        """Every closed slide with what late lines added to it: slide_id, word, cnt."""
        # Whole folders are chosen, not rows: a join on the turn would send all rows of a turn to one task.
        turns = [turn for turn, _ in self.commits(spark)]
        stored = lambda place: read_partitions(spark, f"{self.path}/{place}", SLIDE_COUNTS, "turn", turns)
        if not path_exists(spark, f"{self.path}/added"):
            return stored("slides")
        return stored("slides").unionByName(stored("added")).groupBy("slide_id", "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
