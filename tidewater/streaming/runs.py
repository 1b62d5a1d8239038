"""Streaming runs of the per-batch, window, since-start and queue jobs over stored tables.

Each function reads its input table as a stream with a fixed schema, runs
the live job with an available-now trigger on a new checkpoint folder under
the session's ``spark.checkpoint.dir``, prints what the job prints per batch,
and returns what the job wrote, read back as a DataFrame. The stored-replay
forms of the same jobs are in ``tidewater.plans``; both give the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.functions.time import DEFAULT_WINDOW, SlidingWindow, batch_id, floor_div
from tidewater.operators import windows
from tidewater.operators.batches import batch_range, running_agg
from tidewater.operators.words import split_words
from tidewater.plans import approx
from tidewater.plans.lines import batched_lines, count_tokens_of_lines
from tidewater.plans.messages import DEFAULT_TOPICS, records
from tidewater.plans.queue import QUEUE_BATCH_SECONDS, running_totals_of
from tidewater.session import job_folder
from tidewater.sources.streams import read_stream
from tidewater.streaming import jobs, live
from tidewater.streaming.control import run_available
from tidewater.streaming.jobs import LINE_BATCH_SECONDS
from tidewater.streaming.once import each_line_once
from tidewater.streaming.sinks import SnapshotTable, computed_once, overwrite_epoch, preview, read_parts, summed_parts


def _run(spark: SparkSession, folder: str, job: str, make_writer: Callable[[DataFrame, str], DataStreamWriter], table: str = "line_feed") -> str:
    """Run a job over a whole stored table; returns the folder that holds its results."""
    run = job_folder(spark, job)
    run_available(make_writer(read_stream(spark, folder, table), run), f"{run}/checkpoint")
    return run


def _last_slide(spark: SparkSession, folder: str, window: SlidingWindow) -> F.Column:
    """Windows after the last complete slide of the finite input are not reported."""
    return windows.horizon(batched_lines(spark, folder, columns=("line_id", "arrived_at")), window)


# ---------------------------------------------------------------- per batch


def socket_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word count per 3 s batch of the line stream, previewed batch by batch: batch_id, word, cnt."""
    return live.read_batch_word_counts(spark, _run(spark, folder, "socket_word_count", live.batch_word_counts))


def transform_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch word count written as one function from lines to counts: batch_id, word, cnt."""
    count = lambda stream, run: live.transform_batches(stream, run, count_tokens_of_lines)
    return live.read_batch_word_counts(spark, _run(spark, folder, "transform_word_count", count))


def kafka_labels_and_word_count(spark: SparkSession, folder: str, topics: Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Key labels and value words of one subscription, both from the same micro-batches: batch_id, branch, item, cnt."""
    count = lambda stream, run: live.labels_and_word_counts(stream, run, list(topics))
    return live.read_labels_and_word_counts(spark, _run(spark, folder, "kafka_labels_and_word_count", count, "topic_records"))


# ---------------------------------------------------------------- windows


def window_word_count(spark: SparkSession, folder: str, window: SlidingWindow = DEFAULT_WINDOW) -> DataFrame:
    """Word counts per 12 s window sliding every 6 s, summed from stored batch counts: slide_id, word, cnt."""
    run = _run(spark, folder, "window_word_count", lambda stream, run: live.window_word_counts(stream, run, window))
    return windows.window_sum(live.read_batch_word_counts(spark, run), ["word"], window=window, last=_last_slide(spark, folder, window))


def window_rows_word_count(spark: SparkSession, folder: str, window: SlidingWindow = DEFAULT_WINDOW) -> DataFrame:
    """Raw lines put into every window that holds them, then counted per window: slide_id, word, cnt."""
    run = _run(spark, folder, "window_rows_word_count", lambda stream, run: live.window_rows_counts(stream, run, window))
    counts = summed_parts(spark, f"{run}/slides", live.SLIDE_COUNTS, ["slide_id", "word"])
    return counts.where(F.col("slide_id") <= _last_slide(spark, folder, window))


def kafka_window_word_count(
    spark: SparkSession, folder: str, topics: Iterable[str] = DEFAULT_TOPICS, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Word counts of message values per 12 s window of record time sliding every 6 s: slide_id, word, cnt."""
    topics = list(topics)
    count = lambda stream, run: live.record_window_counts(stream, run, topics, window)
    counts = live.read_batch_word_counts(spark, _run(spark, folder, "kafka_window_word_count", count, "topic_records"))
    last = windows.horizon(records(spark, folder, topics, columns=[]), window)
    return windows.window_sum(counts, ["word"], window=window, last=last)


def window_word_count_filtered(
    spark: SparkSession, folder: str, state_partitions: int = 2, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Window counts carried slide to slide with words not above zero evicted: slide_id, word, cnt."""
    run = job_folder(spark, "window_word_count_filtered")
    return _carried(spark, folder, live.IncrementalWindow(run, window, -1, True, state_partitions, show=True))


def window_busy_words(
    spark: SparkSession, folder: str, condition: Callable[[F.Column, F.Column], F.Column] = lambda word, cnt: cnt > 2, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Window counts of words that meet a caller's condition; others are forgotten and start anew: slide_id, word, cnt."""
    counts = live.read_batch_word_counts(spark, _run(spark, folder, "window_busy_words", live.batch_word_counts))
    return windows.window_kept(counts, condition, _last_slide(spark, folder, window), window=window)


SOURCE_LINES = "source string, batch_id bigint, lines bigint"


def source_peak_load(spark: SparkSession, folder: str, width: int = 200) -> DataFrame:
    """After every 3 s batch, each source's load, and its highest and lowest of the last ``width`` batches.

    A source has a load, if only 0, from its first batch to the last one of
    all. Returns source, batch_id, lines, peak, low and peak_batch, the latest
    batch with the peak.
    """

    def count(stream: DataFrame, run: str) -> DataStreamWriter:
        def write(lines: DataFrame, epoch_id: int) -> None:
            load = lines.groupBy("source", batch_id("arrived_at", LINE_BATCH_SECONDS).alias("batch_id")).agg(F.count(F.lit(1)).alias("lines"))
            overwrite_epoch(load, f"{run}/load", epoch_id)

        return each_line_once(stream, run, write)

    load = summed_parts(spark, f"{_run(spark, folder, 'source_peak_load', count)}/load", SOURCE_LINES, ["source", "batch_id"])
    edges = load.select("source", "batch_id").unionByName(load.select("source").distinct().withColumn("batch_id", load.agg(F.max("batch_id")).scalar()))
    series = batch_range(edges, partition_by=["source"]).join(load, ["source", "batch_id"], "left").withColumn("lines", F.coalesce("lines", F.lit(0)).cast("bigint"))
    latest = F.struct(F.col("lines").alias("peak"), F.col("batch_id").alias("peak_batch"))
    found = windows.trailing_reduce(series, ["source"], "batch_id", width, {"top": (latest, windows.LARGEST), "low": (F.col("lines"), windows.SMALLEST)})
    return found.select("source", "batch_id", "lines", "top.peak", "low", "top.peak_batch")


def window_incremental_stream(spark: SparkSession, folder: str, window: SlidingWindow = DEFAULT_WINDOW) -> DataFrame:
    """Window counts carried slide to slide and corrected by late lines; words that left stay with 0: slide_id, word, cnt."""
    return _carried(spark, folder, live.IncrementalWindow(job_folder(spark, "window_incremental_stream"), window))


def _carried(spark: SparkSession, folder: str, state: live.IncrementalWindow) -> DataFrame:
    """Run an incremental window over the whole line table, up to the slide of its last batch."""
    run_available(state.writer(read_stream(spark, folder, "line_feed")), f"{state.path}/checkpoint")
    last = batched_lines(spark, folder, columns=("line_id", "arrived_at")).agg(F.max("batch_id")).first()[0]
    if last is not None:
        state.close_through(spark, last // state.window.slide_batches)
    return state.result(spark)


# ---------------------------------------------------------------- since start


def running_word_count_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals per source since the start: source, word, cnt."""
    run = _run(spark, folder, "running_word_count_by_source", lambda stream, run: jobs.running_counts(stream, run, ["source"]))
    return jobs.emitted_totals(spark, run, ["source"])


# ---------------------------------------------------------------- queue

QUEUE_SUMS = "batch_id bigint, total bigint, n bigint"


def _queue_sums(stream: DataFrame, run: str) -> DataStreamWriter:
    """Sum and number of the queued values of each 4 s batch, printed batch by batch."""

    def write(df: DataFrame, epoch_id: int) -> None:
        sums = df.groupBy(batch_id("enqueued_at", QUEUE_BATCH_SECONDS).alias("batch_id")).agg(
            F.sum(F.col("value").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n")
        )
        with computed_once(sums):
            overwrite_epoch(sums, f"{run}/sums", epoch_id)
            preview(sums, "batch_id", [F.col("total")])

    return stream.writeStream.foreachBatch(write)


def queue_batch_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of all queued datasets pending in each 4 s batch: batch_id, total, n."""
    run = _run(spark, folder, "queue_batch_sum", _queue_sums, "queue_datasets")
    return summed_parts(spark, f"{run}/sums", QUEUE_SUMS, ["batch_id"])


def queue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Running total after every 4 s batch, empty ones included, from the stored per-batch sums."""
    run = _run(spark, folder, "queue_running_total", _queue_sums, "queue_datasets")
    sums = summed_parts(spark, f"{run}/sums", QUEUE_SUMS, ["batch_id"])
    return running_totals_of(sums.select("batch_id", F.coalesce("total", F.lit(0)).alias("total")))


# ---------------------------------------------------------------- per-word state merged per trigger


def _each_batch_of_tokens(stream: DataFrame, run: str, handle: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """Give ``handle`` the tokens (batch_id, word) of every trigger's new lines."""

    def write(lines: DataFrame, epoch_id: int) -> None:
        handle(split_words(lines.withColumn("batch_id", batch_id("arrived_at", LINE_BATCH_SECONDS)), keep=["batch_id"], pos=None), epoch_id)

    return each_line_once(stream, run, write)


def _snapshot(spark: SparkSession, table: SnapshotTable, schema: str) -> DataFrame:
    got = table.read(spark)
    return spark.createDataFrame([], schema) if got is None else got


def merge_first_seen(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Keep each word's earliest batch and its count there; counts add when both sides hold that batch."""
    if old is None:
        return new
    o, n = old.alias("o"), new.alias("n")
    first = F.least("o.batch_id", "n.batch_id")
    return o.join(n, "word", "full_outer").select(
        first.alias("batch_id"),
        "word",
        (
            F.when(F.col("o.batch_id") == first, F.col("o.cnt")).otherwise(F.lit(0))
            + F.when(F.col("n.batch_id") == first, F.col("n.cnt")).otherwise(F.lit(0))
        ).cast("bigint").alias("cnt"),
    )


def new_words_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's first 3 s batch and its count there, with seen words kept in a durable table: batch_id, word, cnt."""

    def find(stream: DataFrame, run: str) -> DataStreamWriter:
        def write(tokens: DataFrame, epoch_id: int) -> None:
            per_batch = tokens.groupBy("word", "batch_id").agg(F.count(F.lit(1)).alias("cnt"))
            firsts = per_batch.groupBy("word").agg(F.min("batch_id").alias("batch_id"), F.min_by("cnt", "batch_id").cast("bigint").alias("cnt"))
            SnapshotTable(f"{run}/first").merge(firsts.select("batch_id", "word", "cnt"), epoch_id, merge_first_seen)

        return _each_batch_of_tokens(stream, run, write)

    run = _run(spark, folder, "new_words_per_batch", find)
    return _snapshot(spark, SnapshotTable(f"{run}/first"), live.BATCH_COUNTS)


def decayed_word_count(spark: SparkSession, folder: str, half_life_batches: float = 200) -> DataFrame:
    """Per-word score halving every ``half_life_batches`` batches, folded trigger by trigger: word, score, cnt.

    Each trigger stores every word's score as of the trigger's newest batch
    ``B``: the sum of ``n(b) * d ** (B - b)`` over its batches, which is the
    fold ``s(b) = d * s(b - 1) + n(b)``. When read, all parts are aged to the
    newest batch of all.
    """
    decay = F.lit(2.0 ** (-1.0 / half_life_batches))

    def fold(stream: DataFrame, run: str) -> DataStreamWriter:
        def write(tokens: DataFrame, epoch_id: int) -> None:
            newest = tokens.agg(F.max("batch_id")).first()[0]
            if newest is not None:
                weight = F.pow(decay, (F.lit(newest) - F.col("batch_id")).cast("double"))
                scores = tokens.groupBy("word").agg(F.sum(weight).alias("score"), F.count(F.lit(1)).alias("cnt"))
                overwrite_epoch(scores.withColumn("as_of", F.lit(newest).cast("bigint")), f"{run}/scores", epoch_id)

        return _each_batch_of_tokens(stream, run, write)

    parts = read_parts(spark, f"{_run(spark, folder, 'decayed_word_count', fold)}/scores", "word string, score double, cnt bigint, as_of bigint")
    newest = parts.agg(F.max("as_of")).scalar()
    aged = parts.withColumn("score", F.col("score") * F.pow(decay, (newest - F.col("as_of")).cast("double")))
    return aged.groupBy("word").agg(F.sum("score").alias("score"), F.sum("cnt").cast("bigint").alias("cnt"))


# ---------------------------------------------------------------- sketches


def _add_cells(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Add a trigger's count-min cells into the sketch; the sketch never has more than depth x width rows."""
    both = new if old is None else old.unionByName(new)
    return both.groupBy("row", "col").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def _add_words(old: DataFrame | None, new: DataFrame) -> DataFrame:
    return (new if old is None else old.unionByName(new)).distinct()


def approx_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running word totals from a count-min sketch kept across triggers: word, est_cnt.

    Each trigger adds its cells into a durable sketch of fixed size and its
    words into the exact set of words seen; estimates are the smallest of a
    word's cells, never below its count.
    """

    def sketch(stream: DataFrame, run: str) -> DataStreamWriter:
        def write(tokens: DataFrame, epoch_id: int) -> None:
            SnapshotTable(f"{run}/sketch").merge(approx.count_min_table(tokens), epoch_id, _add_cells)
            SnapshotTable(f"{run}/words").merge(tokens.select("word").distinct(), epoch_id, _add_words)

        return _each_batch_of_tokens(stream, run, write)

    run = _run(spark, folder, "approx_word_totals", sketch)
    table, seen = SnapshotTable(f"{run}/sketch").read(spark), SnapshotTable(f"{run}/words").read(spark)
    if table is None or seen is None:
        return spark.createDataFrame([], "word string, est_cnt bigint")
    return approx.count_min_estimates(seen, table)


def approx_distinct_words_per_window(spark: SparkSession, folder: str, window: SlidingWindow = DEFAULT_WINDOW) -> DataFrame:
    """Estimated distinct words per sliding window from HLL sketches kept per batch: slide_id, est_distinct.

    Each trigger stores one sketch per 3 s batch it read; a batch that two
    triggers share has two sketches, which a union merges exactly. A window
    unions the sketches of its batches, so the state per batch is one sketch
    whatever the number of words.
    """

    def sketch(stream: DataFrame, run: str) -> DataStreamWriter:
        def write(tokens: DataFrame, epoch_id: int) -> None:
            sketches = tokens.groupBy("batch_id").agg(F.hll_sketch_agg("word", approx.HLL_LG_K).alias("sketch"))
            overwrite_epoch(sketches, f"{run}/sketches", epoch_id)

        return _each_batch_of_tokens(stream, run, write)

    run = _run(spark, folder, "approx_distinct_words_per_window", sketch)
    slid = windows.with_slides(read_parts(spark, f"{run}/sketches", "batch_id bigint, sketch binary"), window, _last_slide(spark, folder, window))
    return slid.groupBy("slide_id").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("est_distinct"))


def heavy_hitters_per_window(
    spark: SparkSession, folder: str, share: float = 0.01, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Words holding at least ``share`` of a sliding window's tokens, with bounded state per batch.

    Each trigger keeps, per 3 s batch, only the words with at least
    ``share / 2`` of that trigger's tokens of the batch (at most ``2 / share``
    words) and the batch's token count. A word with ``share`` of a window
    has ``share`` of some part of one of its batches, so it is kept there;
    what is dropped is under ``share / 2`` of each part, so estimates fall
    short by less than ``share / 2`` of the window. Returns slide_id, word, est_cnt.
    """
    half = share / 2

    def keep(stream: DataFrame, run: str) -> DataStreamWriter:
        def write(tokens: DataFrame, epoch_id: int) -> None:
            counts = tokens.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("cnt"))
            totals = counts.groupBy("batch_id").agg(F.sum("cnt").cast("bigint").alias("_n"))
            overwrite_epoch(totals, f"{run}/totals", epoch_id)
            candidates = counts.join(totals, "batch_id").where(F.col("cnt") >= F.lit(half) * F.col("_n"))
            overwrite_epoch(candidates.select("batch_id", "word", "cnt"), f"{run}/candidates", epoch_id)

        return _each_batch_of_tokens(stream, run, write)

    run = _run(spark, folder, "heavy_hitters_per_window", keep)
    last = _last_slide(spark, folder, window)
    estimates = windows.window_sum(read_parts(spark, f"{run}/candidates", live.BATCH_COUNTS), ["word"], window=window, last=last)
    batch_tokens = summed_parts(spark, f"{run}/totals", "batch_id bigint, _n bigint", ["batch_id"])
    window_tokens = windows.window_sum(batch_tokens, [], "_n", window=window, last=last)
    return (
        estimates.join(window_tokens, "slide_id")
        .where(F.col("cnt") >= F.lit(half) * F.col("_n"))
        .select("slide_id", "word", F.col("cnt").alias("est_cnt"))
    )


# ---------------------------------------------------------------- event time


def event_time_window_word_count(
    spark: SparkSession, folder: str, delay_seconds: float = 600, window_seconds: int = 12, slide_seconds: int = 6
) -> DataFrame:
    """Sliding-window word counts by send time with a watermark that advances every 3 s batch.

    A batch's watermark is the largest send time of all earlier batches minus
    ``delay_seconds``; a line counts in a window only if the window ends after
    that watermark. Each trigger stores the largest send time of every batch
    it read, and its counts per batch and window; the watermark is applied
    when they are read, so it does not depend on the order in which lines
    reached the job. Returns window_start, word, cnt.
    """
    slide_us = slide_seconds * 1_000_000
    per_window = window_seconds // slide_seconds

    def count(stream: DataFrame, run: str) -> DataStreamWriter:
        def write(lines: DataFrame, epoch_id: int) -> None:
            sent = lines.where(F.col("sent_at").isNotNull()).withColumn("batch_id", batch_id("arrived_at", LINE_BATCH_SECONDS))
            overwrite_epoch(sent.groupBy("batch_id").agg(F.max(F.unix_micros("sent_at")).alias("max_sent")), f"{run}/batch_max", epoch_id)
            first = floor_div(F.unix_micros("sent_at"), slide_us)
            windowed = sent.select("batch_id", "line", F.explode(F.sequence(first - F.lit(per_window - 1), first)).alias("w"))
            counts = split_words(windowed, keep=["batch_id", "w"], pos=None).groupBy("batch_id", "w", "word").agg(F.count(F.lit(1)).alias("cnt"))
            overwrite_epoch(counts, f"{run}/counts", epoch_id)

        return each_line_once(stream, run, write)

    run = _run(spark, folder, "event_time_window_word_count", count)
    newest = read_parts(spark, f"{run}/batch_max", "batch_id bigint, max_sent bigint").groupBy("batch_id").agg(F.max("max_sent").alias("max_sent"))
    marks = running_agg(newest, "batch_id", "max_sent", "seen", how="max", exclusive=True).select(
        "batch_id", (F.col("seen") - F.lit(int(delay_seconds * 1_000_000))).alias("watermark")
    )
    counts = read_parts(spark, f"{run}/counts", "batch_id bigint, w bigint, word string, cnt bigint").join(marks, "batch_id", "left")
    open_windows = F.col("watermark").isNull() | ((F.col("w") + F.lit(per_window)) * F.lit(slide_us) > F.col("watermark"))
    summed = counts.where(open_windows).groupBy("w", "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    return summed.select(F.timestamp_micros(F.col("w") * F.lit(slide_us)).alias("window_start"), "word", "cnt")
