"""Assign rows to micro-batches and reason about batch series.

A replayed stream carries its arrival time as data, so the micro-batch of a
row is a pure function of that column: results do not depend on how a live
run happened to cut its triggers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import batch_id, batch_start, floor_div
from tidewater.operators.ordered import next_order

# Batches per block when a running sum runs over a long series of batches.
SERIES_BLOCK = 4096


def tumbling_batches(
    df: DataFrame, ts: str = "arrived_at", interval_seconds: float = 3, keep: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Every row with its batch number and the batch's start and end."""
    b = batch_id(ts, interval_seconds)
    return df.select(
        *keep,
        b.alias("batch_id"),
        batch_start(b, interval_seconds).alias("batch_start"),
        batch_start(b + F.lit(1), interval_seconds).alias("batch_end"),
    )


def batch_range(df: DataFrame, batch: str = "batch_id", partition_by: Sequence[str] = ()) -> DataFrame:
    """Every batch number from the first to the last present, per ``partition_by``.

    The output size is the length of the series, which depends on the time
    span covered, not on how many rows arrived.
    """
    bounds = df.groupBy(*partition_by).agg(F.min(batch).alias("_lo"), F.max(batch).alias("_hi"))
    blocks = bounds.withColumn("_block", F.explode(F.sequence(floor_div("_lo", SERIES_BLOCK), floor_div("_hi", SERIES_BLOCK)))).repartition("_block", *partition_by)
    start = F.col("_block") * F.lit(SERIES_BLOCK)
    steps = F.sequence(F.greatest("_lo", start), F.least("_hi", start + F.lit(SERIES_BLOCK - 1)))
    return blocks.select(*partition_by, F.explode(steps).alias(batch))


def fill_series(
    sparse: DataFrame,
    keys: Sequence[str],
    step: str,
    value: str,
    last: Column,
    keep: Column | None = None,
) -> DataFrame:
    """Repeat a step function's value for every step until it changes or ``last``.

    ``sparse`` holds one row per key and step at which ``value`` is defined;
    each row is copied to every later step up to the key's next row, or up to
    ``last`` for the key's final row. Rows past ``last`` are dropped, and so
    are segments whose value fails ``keep``.
    """
    kept = next_order(sparse.where(F.col(step) <= last), keys, step, "_next", SERIES_BLOCK)
    end = F.coalesce(F.col("_next") - F.lit(1), last)
    segments = kept.select(*keys, value, F.col(step).alias("_from"), end.alias("_to"))
    if keep is not None:
        segments = segments.where(keep)
    # Each segment becomes many rows. Adaptive execution sizes partitions by the
    # small segment table and would leave the whole expansion to a few tasks, so
    # the segments get the session's full partition count, hashed on key and start.
    spread = int(sparse.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segments = segments.repartition(spread, *keys, "_from")
    return segments.select(*keys, F.explode(F.sequence("_from", "_to")).alias(step), value)


def running_agg(
    series: DataFrame,
    order: str,
    value: str,
    name: str,
    partition_by: Sequence[str] = (),
    how: str = "sum",
    exclusive: bool = False,
    block: int | None = None,
) -> DataFrame:
    """Running sum or max of ``value`` along ``order`` within ``partition_by``.

    With ``exclusive`` a row sees only the rows before it (NULL for the first).
    The series is cut into blocks of ``block`` consecutive ``order`` values
    (``SERIES_BLOCK`` by default); each block runs its own window and is combined with the total of the blocks before
    it, so no single task has to hold a whole long series.
    """
    fn = {"sum": F.sum, "max": F.max}[how]
    upto = -1 if exclusive else Window.currentRow
    with_block = series.withColumn("_block", floor_div(F.col(order), block or SERIES_BLOCK))
    in_block = Window.partitionBy(*partition_by, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, upto)
    local = with_block.withColumn("_local", fn(value).over(in_block))
    block_totals = with_block.groupBy(*partition_by, "_block").agg(fn(value).alias("_bt"))
    before = Window.partitionBy(*partition_by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_totals.select(*partition_by, "_block", fn("_bt").over(before).alias("_carry"))
    joined = local.join(carry, [*partition_by, "_block"])
    if how == "sum":
        combined = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
        if exclusive:
            combined = F.when(F.col("_local").isNull() & F.col("_carry").isNull(), F.lit(None)).otherwise(combined)
    else:
        combined = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.withColumn(name, combined).drop("_block", "_local", "_carry")


def running_sum(
    series: DataFrame, order: str, value: str, name: str, partition_by: Sequence[str] = (), block: int | None = None
) -> DataFrame:
    """Running sum of ``value`` along ``order`` within ``partition_by``, as BIGINT."""
    out = running_agg(series, order, value, name, partition_by, "sum", block=block)
    return out.withColumn(name, F.col(name).cast("bigint"))


def sequence_number(
    df: DataFrame, order: Sequence[str], bucket: Column, name: str = "seq"
) -> DataFrame:
    """0-based place of each row in a global order, without a single-task sort.

    Rows are grouped into ordered buckets (``bucket`` must not decrease along
    ``order``); each bucket numbers its own rows and adds the row count of the
    buckets before it.
    """
    with_bucket = df.withColumn("_bucket", bucket)
    within = Window.partitionBy("_bucket").orderBy(*order)
    numbered = with_bucket.withColumn("_rn", F.row_number().over(within) - F.lit(1))
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # Rows in all earlier buckets, summed block by block rather than in one ordered task.
    offsets = running_agg(counts, "_bucket", "_n", "_off", exclusive=True).select(
        "_bucket", F.coalesce(F.col("_off"), F.lit(0)).alias("_off")
    )
    return (
        numbered.join(offsets, "_bucket")
        .withColumn(name, (F.col("_rn") + F.col("_off")).cast("bigint"))
        .drop("_bucket", "_rn", "_off")
    )


def empty_batches(
    df: DataFrame, ts: str = "arrived_at", interval_seconds: float = 3
) -> DataFrame:
    """Batches between the first and the last with data in which no row arrived."""
    present = df.select(batch_id(ts, interval_seconds).alias("batch_id")).distinct()
    everything = batch_range(present)
    return everything.join(present, "batch_id", "left_anti").select(
        "batch_id", batch_start("batch_id", interval_seconds).alias("batch_start")
    )
