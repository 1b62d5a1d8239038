"""Jobs over a queue of integer datasets, cut into 4 s micro-batches.

A dataset is read whole in the batch in which it was queued; either every
pending dataset is taken per batch, or one dataset per batch in queue order.
Sums are 64-bit; ``queue_batch_sum_int_wrapped`` also reports the 32-bit
wrap-around an ``Int`` reduce would have shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import DEFAULT_WINDOW, SlidingWindow, batch_id, floor_div
from tidewater.operators import batches, windows
from tidewater.sources.tables import read_queue

# Micro-batch interval of the queue jobs, in seconds.
QUEUE_BATCH_SECONDS = 4
# Queue-order buckets for numbering datasets: one minute of enqueue time each.
ORDER_BUCKET_MICROS = 60_000_000
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def batched_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Queued elements with the micro-batch of their dataset: batch_id, dataset_id, value."""
    return read_queue(spark, folder).select(
        batch_id("enqueued_at", QUEUE_BATCH_SECONDS).alias("batch_id"), "dataset_id", "value"
    )


def queue_batch_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and element count of all datasets pending in each batch: batch_id, total, n."""
    return batched_elements(spark, folder).groupBy("batch_id").agg(
        F.sum(F.col("value").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n")
    )


def wrap_int32(total: str) -> F.Column:
    """A 64-bit sum reduced to 32-bit two's complement."""
    return (F.pmod(F.col(total) + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)).cast("int")


def queue_batch_sum_int_wrapped(spark: SparkSession, folder: str) -> DataFrame:
    """Exact batch sum, its 32-bit wrap-around and whether they differ: batch_id, total, total32, overflowed."""
    sums = (
        batched_elements(spark, folder)
        .where(F.col("value").isNotNull())
        .groupBy("batch_id")
        .agg(F.sum(F.col("value").cast("bigint")).alias("total"))
    )
    return sums.select(
        "batch_id", "total", wrap_int32("total").alias("total32")
    ).withColumn("overflowed", F.col("total32").cast("bigint") != F.col("total"))


def running_totals_of(per_batch: DataFrame) -> DataFrame:
    """Dense running totals of per-batch sums (batch_id, total): every batch from the first to the last."""
    dense = batches.batch_range(per_batch).join(per_batch, "batch_id", "left").withColumn(
        "total", F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    )
    return batches.running_sum(dense, "batch_id", "total", "running").select("batch_id", "total", "running")


def queue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Running total after every batch from the first to the last, empty ones included."""
    per_batch = batched_elements(spark, folder).groupBy("batch_id").agg(
        F.coalesce(F.sum(F.col("value").cast("bigint")), F.lit(0)).alias("total")
    )
    return running_totals_of(per_batch)


def queue_window_sum(spark: SparkSession, folder: str, window: SlidingWindow = DEFAULT_WINDOW) -> DataFrame:
    """Sum and element count over the last four batches, every two batches: slide_id, total, n."""
    per_batch = batched_elements(spark, folder).groupBy("batch_id").agg(
        F.sum(F.col("value").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n")
    )
    last = windows.horizon(per_batch, window)
    slid = windows.with_slides(per_batch, window, last)
    return slid.groupBy("slide_id").agg(
        F.sum("total").cast("bigint").alias("total"), F.sum("n").cast("bigint").alias("n")
    )


def queue_one_at_a_time_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's sum when one dataset is taken per batch: seq, dataset_id, total, n.

    ``seq`` is the dataset's place in queue order (enqueue time, then id). It
    is numbered within one-minute buckets of enqueue time plus the count of
    earlier buckets, so no single task sorts the whole queue.
    """
    per_dataset = read_queue(spark, folder).groupBy("dataset_id").agg(
        F.first("enqueued_at").alias("enqueued_at"),
        F.sum(F.col("value").cast("bigint")).alias("total"),
        F.count(F.lit(1)).alias("n"),
    )
    bucket = floor_div(F.unix_micros("enqueued_at"), ORDER_BUCKET_MICROS)
    numbered = batches.sequence_number(per_dataset, ["enqueued_at", "dataset_id"], bucket)
    return numbered.select("seq", "dataset_id", "total", "n")


def queue_value_quantiles_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of each batch's values: batch_id, n, p50, p99.

    Both are values of the batch; small batches are exact.
    """
    q = (
        batched_elements(spark, folder)
        .where(F.col("value").isNotNull())
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("value", [0.5, 0.99], QUANTILE_ACCURACY).alias("p"),
        )
    )
    return q.select("batch_id", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p99"))
