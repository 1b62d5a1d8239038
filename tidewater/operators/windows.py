"""Sliding windows over micro-batches, on stored replays.

A row of batch ``b`` belongs to the slides ``floor(b / s)`` to
``floor((b + w) / s) - 1``. Instead of copying raw rows into each window,
counts are exploded over those slides and summed; partial aggregation runs
before the shuffle, so the copy costs only a few column values per row.

The incremental forms keep what a stateful stream with an inverse function
emits: a signed delta per key at the slide a batch enters and at the slide it
leaves, summed along the slides. That also yields zero counts for keys that
have left, which a plain windowed aggregate never produces.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import DEFAULT_WINDOW, SlidingWindow, floor_div
from tidewater.operators.batches import fill_series, running_agg, running_sum


def horizon(df: DataFrame, window: SlidingWindow = DEFAULT_WINDOW, batch: str = "batch_id") -> Column:
    """Last complete slide of a finite replay, as a scalar subquery."""
    return df.agg(window.horizon(F.max(batch))).scalar()


def with_slides(df: DataFrame, window: SlidingWindow, last: Column | None, batch: str = "batch_id") -> DataFrame:
    """Copy each row to every slide whose window holds its batch, up to slide ``last``."""
    out = df.withColumn("slide_id", F.explode(window.slides(batch)))
    return out if last is None else out.where(F.col("slide_id") <= last)


def window_rows(
    rows: DataFrame, window: SlidingWindow = DEFAULT_WINDOW, keep: Sequence[str] = ("line_id", "line"),
    batch: str = "batch_id",
) -> DataFrame:
    """Every raw row of each slide's window: slide_id, ``keep``."""
    last = horizon(rows, window, batch)
    return with_slides(rows.select(batch, *keep), window, last, batch).select("slide_id", *keep)


def window_sum(
    weighted: DataFrame,
    keys: Sequence[str],
    value: str = "cnt",
    window: SlidingWindow = DEFAULT_WINDOW,
    last: Column | None = None,
    batch: str = "batch_id",
) -> DataFrame:
    """Sum ``value`` per slide and key over each window: slide_id, keys, value.

    ``last`` drops slides after it; by default the horizon of ``weighted``.
    Keys absent from a window give no row.
    """
    if last is None:
        last = horizon(weighted, window, batch)
    return (
        with_slides(weighted.select(batch, *keys, value), window, last, batch)
        .groupBy("slide_id", *keys)
        .agg(F.sum(value).cast("bigint").alias(value))
    )


def window_deltas(
    per_batch: DataFrame,
    keys: Sequence[str],
    last: Column,
    value: str = "cnt",
    window: SlidingWindow = DEFAULT_WINDOW,
    leaving_sign: int = -1,
    batch: str = "batch_id",
) -> DataFrame:
    """Net change of each key's window total per slide, and the total after it.

    Each batch adds its value at the slide it enters and ``leaving_sign`` times
    it at the slide it leaves; ``-1`` is a true inverse, ``+1`` an inverse that
    adds. Returns slide_id, keys, ``delta`` and ``value``, the running total,
    for every slide up to ``last`` at which a key has a delta.
    """
    enter = per_batch.select(window.pane(batch).alias("slide_id"), *keys, F.col(value).alias("delta"))
    leave = per_batch.select(
        window.leaving_slide(batch).alias("slide_id"), *keys, (F.lit(leaving_sign) * F.col(value)).alias("delta")
    )
    deltas = (
        enter.unionByName(leave)
        .where(F.col("slide_id") <= last)
        .groupBy("slide_id", *keys)
        .agg(F.sum("delta").cast("bigint").alias("delta"))
    )
    return running_sum(deltas, "slide_id", "delta", value, list(keys))


def window_incremental(
    per_batch: DataFrame,
    keys: Sequence[str],
    last: Column,
    value: str = "cnt",
    window: SlidingWindow = DEFAULT_WINDOW,
    leaving_sign: int = -1,
    batch: str = "batch_id",
) -> DataFrame:
    """Each key's window total at every slide from its first to ``last``.

    With a true inverse (``leaving_sign=-1``) keys that leave stay at 0; with an
    adding inverse (``+1``) totals never fall. The output has one row per key
    and slide, so its size is keys times slides.
    """
    deltas = window_deltas(per_batch, keys, last, value, window, leaving_sign, batch)
    return fill_series(deltas, list(keys), "slide_id", value, last).select("slide_id", *keys, value)


def window_kept(
    per_batch: DataFrame, condition: Callable[[Column, Column], Column], last: Column,
    key: str = "word", value: str = "cnt", window: SlidingWindow = DEFAULT_WINDOW, batch: str = "batch_id",
) -> DataFrame:
    """Window totals of keys that meet ``condition(key, total)``; a key that fails it is forgotten and starts anew.

    A kept key's total is what entered at this slide and at the one before; any
    other key starts with what enters now. Whether a key is kept at a slide
    thus depends on one bit, whether it was kept before. Each slide either
    sets that bit, passes it on, or turns it over, so the last slide that set
    it and the number of turns since then give its value. Both are running
    aggregates in blocks of slides: a key seen at every slide of a long stream
    is spread over many tasks. The window must be two slides long. Returns
    slide_id, key and value for every slide up to ``last`` at which a key is kept.
    """
    if window.window_batches != 2 * window.slide_batches:
        raise ValueError("keys can be forgotten only in windows of two slides")
    entering = per_batch.groupBy(key, window.pane(batch).alias("slide_id")).agg(F.sum(value).cast("bigint").alias("_new"))
    # What enters also counts at the next slide, and is gone at the one after that.
    shifted = entering.select(key, F.posexplode(F.array("_new", "_new", F.lit(0).cast("bigint"))).alias("_age", "_n"), "slide_id")
    slides = shifted.groupBy(key, (F.col("slide_id") + F.col("_age")).alias("slide_id")).agg(
        F.coalesce(F.sum(F.when(F.col("_age") == 0, F.col("_n"))), F.lit(0)).cast("bigint").alias("_new"),
        F.coalesce(F.sum(F.when(F.col("_age") == 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("_old"),
    ).where(F.col("slide_id") <= last)
    fresh = (F.col("_new") > 0) & F.coalesce(condition(F.col(key), F.col("_new")), F.lit(False))
    carried = F.coalesce(condition(F.col(key), F.col("_new") + F.col("_old")), F.lit(False))
    slides = slides.withColumn("_fresh", fresh).withColumn("_carried", carried).withColumn("_turn", (F.col("_fresh") & ~F.col("_carried")).cast("bigint"))
    slides = running_agg(slides, "slide_id", "_turn", "_turns", [key], exclusive=True).withColumn("_turns", F.coalesce("_turns", F.lit(0)))
    setting = F.when(F.col("_fresh") == F.col("_carried"), F.col("slide_id") * 4 + F.col("_fresh").cast("int") * 2 + F.col("_turns") % 2)
    slides = running_agg(slides.withColumn("_set", setting), "slide_id", "_set", "_before", [key], how="max", exclusive=True)
    before = F.coalesce((F.floor(F.col("_before") / 2) + F.col("_before") + F.col("_turns")) % 2, F.col("_turns") % 2) == 1
    kept = slides.withColumn("_kept", F.when(before, F.col("_carried")).otherwise(F.col("_fresh")))
    kept = kept.select(key, "slide_id", F.struct((F.col("_new") + F.when(before, F.col("_old")).otherwise(0)).alias("n"), F.col("_kept").alias("kept")).alias(value))
    held = fill_series(kept, [key], "slide_id", value, last, F.col(f"{value}.kept"))
    return held.select("slide_id", key, F.col(f"{value}.n").cast("bigint").alias(value))


@dataclass(frozen=True)
class Reduction:
    """A function that combines values and has no inverse, such as a maximum."""

    over_rows: Callable[[Column], Column]
    of_two: Callable[[Column, Column], Column]


LARGEST = Reduction(F.max, F.greatest)
SMALLEST = Reduction(F.min, F.least)


def trailing_reduce(
    series: DataFrame, keys: Sequence[str], order: str, width: int, reductions: Mapping[str, tuple[Column, Reduction]]
) -> DataFrame:
    """Add to every row each reduction over the last ``width`` steps of its key.

    ``series`` has a row for every step from a key's first to its last. Steps
    are cut into blocks of ``width``. Running values from both ends of each
    block give any window in two lookups, the end of one block and the start of
    the next, so the cost does not depend on the width.
    """
    block = floor_div(F.col(order), width)
    rows = series.withColumn("_block", block)
    up = Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    named = {name: (value, r, f"_to_end_{name}") for name, (value, r) in reductions.items()}
    rows = rows.select("*", *(r.over_rows(value).over(up).alias(name) for name, (value, r, _) in named.items()), *(r.over_rows(value).over(down).alias(end) for value, r, end in named.values()))
    # The rest of the block in which a window begins; a key's first rows have windows that begin with the key.
    first = rows.groupBy(*keys).agg(F.min(order).alias("_first"))
    begins = rows.select(*keys, F.col(order).alias("_begin"), *(end for _, _, end in named.values()))
    ends = rows.drop(*(end for _, _, end in named.values())).join(first, list(keys)).withColumn("_begin", F.greatest(F.col(order) - (width - 1), "_first"))
    found = ends.join(begins, [*keys, "_begin"])
    crosses = floor_div(F.col("_begin"), width) < F.col("_block")
    return found.select(*series.columns, *(F.when(crosses, r.of_two(F.col(name), F.col(end))).otherwise(F.col(name)).alias(name) for name, (_, r, end) in named.items()))


def changed_only(deltas: DataFrame, keys: Sequence[str], value: str = "cnt") -> DataFrame:
    """Rows of ``window_deltas`` whose total changed: what an update-mode sink receives."""
    return deltas.where(F.col("delta") != 0).select("slide_id", *keys, value, "delta")


def top_n(
    counts: DataFrame, group: Sequence[str], n: int = 10, value: str = "cnt", tie: str = "word"
) -> DataFrame:
    """The first ``n`` rows per group by ``value`` descending, then ``tie`` ascending.

    A ``row_number() <= n`` filter lets Spark keep only ``n`` rows per group in
    each task before the shuffle.
    """
    order = Window.partitionBy(*group).orderBy(F.col(value).desc(), F.col(tie).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))


def jumped(
    counts: DataFrame,
    keys: Sequence[str],
    lag_slides: int,
    minimum: int = 5,
    factor: float = 3,
    value: str = "cnt",
) -> DataFrame:
    """Keys whose window count reached ``minimum`` and ``factor`` times its count ``lag_slides`` earlier."""
    prev = counts.select(
        (F.col("slide_id") + F.lit(lag_slides)).alias("slide_id"), *keys, F.col(value).alias("prev_cnt")
    )
    joined = counts.join(prev, ["slide_id", *keys], "left").withColumn(
        "prev_cnt", F.coalesce(F.col("prev_cnt"), F.lit(0)).cast("bigint")
    )
    hit = (F.col(value) >= F.lit(minimum)) & (F.col(value) >= F.lit(factor) * F.col("prev_cnt"))
    ratio = F.when(F.col("prev_cnt") == 0, F.lit(None)).otherwise(F.col(value) / F.col("prev_cnt"))
    return joined.where(hit).select("slide_id", *keys, value, "prev_cnt", ratio.cast("double").alias("ratio"))
