"""Forecast each frequent word's count in the next sliding window.

The history of a word is its count in each of the last ``history`` slides of
the 12 s / 6 s window (zero where it did not occur). Holt's linear
exponential smoothing runs over that short, fixed-length series with
``aggregate`` on an array column, so the forecast stays inside the JVM and
each word's state is a bounded array, whatever the volume of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import DEFAULT_WINDOW, SlidingWindow, batch_id
from tidewater.operators import windows
from tidewater.operators.words import word_count
from tidewater.plans.lines import LINE_BATCH_SECONDS
from tidewater.sources.tables import distinct_lines, read_lines

# Slides of history each forecast looks at.
HISTORY_SLIDES = 20
# Smoothing of the level and of the trend.
LEVEL_ALPHA = 0.5
TREND_BETA = 0.3


def holt_forecast(series: Column, alpha: float = LEVEL_ALPHA, beta: float = TREND_BETA) -> Column:
    """One-step-ahead forecast of Holt's linear method over an array of counts.

    Level starts at the first value and trend at 0; each later value ``y``
    updates ``level' = a*y + (1-a)*(level + trend)`` and
    ``trend' = b*(level' - level) + (1-b)*trend``. The forecast is
    ``level + trend``, not below 0.
    """
    first = series[0].cast("double")
    init = F.struct(first.alias("level"), F.lit(0.0).alias("trend"))

    def step(acc: Column, y: Column) -> Column:
        level = F.lit(alpha) * y.cast("double") + F.lit(1 - alpha) * (acc["level"] + acc["trend"])
        trend = F.lit(beta) * (level - acc["level"]) + F.lit(1 - beta) * acc["trend"]
        return F.struct(level.alias("level"), trend.alias("trend"))

    rest = F.slice(series, 2, F.size(series))
    final = F.aggregate(rest, init, step)
    return F.greatest(final["level"] + final["trend"], F.lit(0.0))


def forecast_next_window(
    counts: DataFrame,
    last: Column,
    history: int = HISTORY_SLIDES,
    min_total: int = 20,
    key: str = "word",
) -> DataFrame:
    """Forecast ``cnt`` at slide ``last + 1`` for keys with at least ``min_total`` in the history.

    ``counts`` holds slide_id, ``key``, cnt, with no row where the count is
    0. Returns key, slide_id (the forecast slide), history_total, last_cnt,
    mean_cnt and forecast.
    """
    recent = counts.where((F.col("slide_id") > last - F.lit(history)) & (F.col("slide_id") <= last))
    per_key = recent.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("slide_id", "cnt"))).alias("_by_slide"),
        F.sum("cnt").cast("bigint").alias("history_total"),
    ).where(F.col("history_total") >= F.lit(min_total))
    slides = F.sequence(F.col("_last") - F.lit(history - 1), F.col("_last"))
    series = F.transform(slides, lambda s: F.coalesce(F.element_at(F.col("_by_slide"), s), F.lit(0).cast("bigint")))
    with_series = per_key.withColumn("_last", last).withColumn("_series", series)
    return with_series.select(
        key,
        (F.col("_last") + F.lit(1)).alias("slide_id"),
        "history_total",
        F.element_at("_series", -1).cast("bigint").alias("last_cnt"),
        (F.col("history_total") / F.lit(float(history))).alias("mean_cnt"),
        holt_forecast(F.col("_series")).alias("forecast"),
    )


def word_count_forecast(
    spark: SparkSession,
    folder: str,
    history: int = HISTORY_SLIDES,
    min_total: int = 20,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Each frequent word's forecast count in the window after the last complete one."""
    arrived = read_lines(spark, folder).select("line_id", "arrived_at", "line").withColumn("batch_id", batch_id("arrived_at", LINE_BATCH_SECONDS))
    last = windows.horizon(arrived, window)
    # Older lines are in no window of the history, so they are dropped before copies are looked for.
    recent = arrived.where(window.last_slide("batch_id") > last - F.lit(history))
    per_batch = word_count(distinct_lines(recent), keys=("batch_id",))
    counts = windows.window_sum(per_batch, ["word"], window=window, last=last)
    return forecast_next_window(counts, last, history, min_total)
