"""Word-count jobs over the received line stream, in their stored-replay form.

Each function takes the session and the folder holding the input tables and
returns a DataFrame; nothing is collected. Lines are replayed once per
``line_id`` (replays after a restart are identical copies) and cut into 3 s
micro-batches by arrival time. The live forms of the same jobs are in
``tidewater.streaming``; both share the operators used here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import DEFAULT_WINDOW, SlidingWindow, batch_id
from tidewater.operators import state, windows
from tidewater.operators.batches import fill_series, tumbling_batches as assign_batches
from tidewater.operators.words import count_words, split_words as tokenize, word_count
from tidewater.sources.tables import distinct_lines, read_lines

# Micro-batch interval of the line jobs, in seconds.
LINE_BATCH_SECONDS = 3


# Columns of a line that word counts need; copies are dropped on these alone.
TEXT_COLUMNS = ("line_id", "arrived_at", "line")
# Columns of a line that the jobs use.
LINE_COLUMNS = ("line_id", "source", "sent_at", "arrived_at", "line")


def batched_lines(
    spark: SparkSession,
    folder: str,
    interval_seconds: float = LINE_BATCH_SECONDS,
    columns: tuple[str, ...] = LINE_COLUMNS,
) -> DataFrame:
    """Distinct lines with their micro-batch: ``columns`` (which must hold line_id and arrived_at) and batch_id.

    Copies of a line are identical rows, so they are dropped as repeated rows
    of just the columns a job reads; the scan and the shuffle carry nothing more.
    """
    lines = distinct_lines(read_lines(spark, folder).select(*columns))
    return lines.withColumn("batch_id", batch_id("arrived_at", interval_seconds))


def batch_tokens(spark: SparkSession, folder: str, keys: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """One row per token occurrence of the distinct lines: ``keys``, word."""
    columns = TEXT_COLUMNS + tuple(k for k in keys if k not in TEXT_COLUMNS and k != "batch_id")
    return tokenize(batched_lines(spark, folder, columns=columns), keep=list(keys), pos=None)


def split_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every input row's tokens with their positions: line_id, pos, word."""
    return tokenize(read_lines(spark, folder).select("line_id", "line"))


def tumbling_batches(spark: SparkSession, folder: str, interval_seconds: float = LINE_BATCH_SECONDS) -> DataFrame:
    """Every input row's micro-batch and its bounds: line_id, batch_id, batch_start, batch_end."""
    return assign_batches(read_lines(spark, folder), "arrived_at", interval_seconds)


def socket_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word count per 3 s micro-batch, nothing carried over: batch_id, word, cnt."""
    return word_count(batched_lines(spark, folder, columns=TEXT_COLUMNS), keys=("batch_id",))


def count_tokens_of_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """The per-batch function of ``transform_word_count``: lines to (keys, word, cnt)."""
    return word_count(lines, keys=tuple(keys))


def transform_batches(
    lines: DataFrame, fn: Callable[[DataFrame, list[str]], DataFrame], batch: str = "batch_id"
) -> DataFrame:
    """Apply a per-batch dataset function to every batch of a replay at once.

    ``fn(df, keys)`` must treat ``keys`` as extra grouping columns, so one call
    over the whole replay equals one call per batch.
    """
    return fn(lines, [batch])


def transform_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch word count written as a dataset-to-dataset function: batch_id, word, cnt."""
    return transform_batches(batched_lines(spark, folder, columns=TEXT_COLUMNS), count_tokens_of_lines)


def batch_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """First ``n`` word counts of each batch by count, then word: batch_id, rank, word, cnt."""
    ranked = windows.top_n(socket_word_count(spark, folder), ["batch_id"], n)
    return ranked.select("batch_id", "rank", "word", "cnt")


def distinct_words_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tokens and token occurrences per batch: batch_id, distinct_words, tokens."""
    return socket_word_count(spark, folder).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("distinct_words"), F.sum("cnt").cast("bigint").alias("tokens")
    )


def new_words_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Each token's first batch and its count there: batch_id, word, cnt."""
    return state.first_seen(socket_word_count(spark, folder), ["word"])


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences of every token over the whole stream: word, cnt."""
    return count_words(batch_tokens(spark, folder, ()), [])


def running_word_count_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals per source, spelled as stored: source, word, cnt."""
    return count_words(batch_tokens(spark, folder, ("source",)), ["source"])


def last_batch(lines: DataFrame) -> Column:
    """Largest batch number of a replay, as a scalar subquery."""
    return lines.agg(F.max("batch_id")).scalar()


def running_state_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every known token's running total after every batch up to the last: batch_id, word, cnt."""
    lines = batched_lines(spark, folder, columns=TEXT_COLUMNS)
    per_batch = word_count(lines, keys=("batch_id",))
    return state.running_state(per_batch, ["word"], last_batch(lines))


def decayed_word_count(spark: SparkSession, folder: str, half_life_batches: float = 200) -> DataFrame:
    """Per-token score halving every ``half_life_batches`` batches, as of the last batch: word, score, cnt."""
    lines = batched_lines(spark, folder, columns=TEXT_COLUMNS)
    per_batch = word_count(lines, keys=("batch_id",))
    return state.decayed_totals(per_batch, ["word"], last_batch(lines), half_life_batches)


def window_rows(spark: SparkSession, folder: str, window: SlidingWindow = DEFAULT_WINDOW) -> DataFrame:
    """Raw lines of each slide's window: slide_id, line_id, line."""
    return windows.window_rows(batched_lines(spark, folder, columns=TEXT_COLUMNS), window, keep=("line_id", "line"))


def window_word_count(spark: SparkSession, folder: str, window: SlidingWindow = DEFAULT_WINDOW) -> DataFrame:
    """Token counts over each 12 s window sliding every 6 s: slide_id, word, cnt.

    Counts are reduced per batch first, then each batch's counts are added
    into the slides that hold it.
    """
    lines = batched_lines(spark, folder, columns=TEXT_COLUMNS)
    per_batch = word_count(lines, keys=("batch_id",))
    return windows.window_sum(per_batch, ["word"], window=window, last=windows.horizon(lines, window))


def window_rows_word_count(spark: SparkSession, folder: str, window: SlidingWindow = DEFAULT_WINDOW) -> DataFrame:
    """Window the raw lines first, then count tokens per slide: slide_id, word, cnt."""
    rows = windows.window_rows(batched_lines(spark, folder, columns=TEXT_COLUMNS), window, keep=("line",))
    return word_count(rows, keys=("slide_id",))


def word_count_by_source_window(
    spark: SparkSession, folder: str, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Sliding-window token counts per source: slide_id, source, word, cnt."""
    lines = batched_lines(spark, folder, columns=(*TEXT_COLUMNS, "source"))
    per_batch = word_count(lines, keys=("batch_id", "source"))
    return windows.window_sum(per_batch, ["source", "word"], window=window, last=windows.horizon(lines, window))


def _window_deltas(spark: SparkSession, folder: str, window: SlidingWindow, leaving_sign: int) -> tuple[DataFrame, Column]:
    lines = batched_lines(spark, folder, columns=TEXT_COLUMNS)
    per_batch = word_count(lines, keys=("batch_id",))
    last = windows.horizon(lines, window)
    return windows.window_deltas(per_batch, ["word"], last, window=window, leaving_sign=leaving_sign), last


def window_incremental(spark: SparkSession, folder: str, window: SlidingWindow = DEFAULT_WINDOW) -> DataFrame:
    """Window counts kept with a true inverse and no filter; words that left stay at 0."""
    deltas, last = _window_deltas(spark, folder, window, -1)
    return fill_series(deltas, ["word"], "slide_id", "cnt", last).select("slide_id", "word", "cnt")


def window_incremental_additive(spark: SparkSession, folder: str, window: SlidingWindow = DEFAULT_WINDOW) -> DataFrame:
    """Window counts whose inverse adds the leaving counts, so they never fall."""
    deltas, last = _window_deltas(spark, folder, window, +1)
    return fill_series(deltas, ["word"], "slide_id", "cnt", last).select("slide_id", "word", "cnt")


def window_word_count_filtered(
    spark: SparkSession, folder: str, window: SlidingWindow = DEFAULT_WINDOW, state_partitions: int | None = None
) -> DataFrame:
    """Incremental window counts with words whose count is not above zero evicted.

    ``state_partitions`` hash-partitions the per-word state the way the live
    job holds it; by default the session decides.
    """
    deltas, last = _window_deltas(spark, folder, window, -1)
    if state_partitions:
        deltas = deltas.repartition(state_partitions, "word")
    kept = fill_series(deltas, ["word"], "slide_id", "cnt", last, keep=F.col("cnt") > 0)
    return kept.select("slide_id", "word", "cnt")


def window_update_deltas(spark: SparkSession, folder: str, window: SlidingWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per slide, only the words whose window count changed: slide_id, word, cnt, delta."""
    deltas, _ = _window_deltas(spark, folder, window, -1)
    return windows.changed_only(deltas, ["word"])


def top_words_per_window(
    spark: SparkSession, folder: str, n: int = 10, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """The ``n`` most frequent words of each window: slide_id, rank, word, cnt."""
    ranked = windows.top_n(window_word_count(spark, folder, window), ["slide_id"], n)
    return ranked.select("slide_id", "rank", "word", "cnt")


def trending_words(
    spark: SparkSession, folder: str, minimum: int = 5, factor: float = 3, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Words whose window count jumped against the previous, non-overlapping window."""
    lag = window.window_batches // window.slide_batches
    return windows.jumped(window_word_count(spark, folder, window), ["word"], lag, minimum, factor)
