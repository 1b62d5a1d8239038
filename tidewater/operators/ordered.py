"""Order-dependent operators over long ordered keys, such as log offsets.

A topic partition of a message log can hold billions of offsets, too many for
one window task. These operators cut the order into ranges of
``RANGE_SIZE`` consecutive values, work inside each range in parallel, and
carry only one summary row per range across range edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import floor_div

# Consecutive order values handled by one window partition.
RANGE_SIZE = 1 << 20


def gaps(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Holes between consecutive distinct ``order`` values per key: keys, gap_start, gap_end, missing."""
    distinct = df.select(*keys, order).distinct().withColumn("_range", floor_div(F.col(order), RANGE_SIZE))
    inside = Window.partitionBy(*keys, "_range").orderBy(order)
    local = distinct.select(*keys, F.col(order).alias("_a"), F.lead(order).over(inside).alias("_b"))
    ranges = distinct.groupBy(*keys, "_range").agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"))
    across = Window.partitionBy(*keys).orderBy("_range")
    edges = ranges.select(*keys, F.col("_hi").alias("_a"), F.lead("_lo").over(across).alias("_b"))
    pairs = local.unionByName(edges).where(F.col("_b").isNotNull() & (F.col("_b") > F.col("_a") + 1))
    return pairs.select(
        *keys,
        (F.col("_a") + 1).alias("gap_start"),
        (F.col("_b") - 1).alias("gap_end"),
        (F.col("_b") - F.col("_a") - 1).cast("bigint").alias("missing"),
    )


def running_max_before(
    df: DataFrame, keys: Sequence[str], order: str, value: str, name: str, range_size: int = RANGE_SIZE
) -> DataFrame:
    """Add the largest ``value`` among rows with a smaller ``order`` per key (NULL for the first)."""
    ranged = df.withColumn("_range", floor_div(F.col(order), range_size))
    inside = Window.partitionBy(*keys, "_range").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(inside))
    summary = ranged.groupBy(*keys, "_range").agg(F.max(value).alias("_rmax"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_range", F.max("_rmax").over(before).alias("_carry"))
    return (
        local.join(carry, [*keys, "_range"])
        .withColumn(name, F.greatest("_local", "_carry"))
        .drop("_range", "_local", "_carry")
    )


def last_before(
    df: DataFrame, keys: Sequence[str], order: str, value: str, name: str, range_size: int = RANGE_SIZE
) -> DataFrame:
    """Add the ``value`` of the nearest earlier row (by ``order``, per key) where it is not NULL.

    Within each range a window finds it; the first rows of a range take it
    from the newest earlier range that has one, carried as one row per range.
    """
    ranged = df.withColumn("_range", floor_div(F.col(order), range_size))
    inside = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.last(value, ignorenulls=True).over(inside))
    summary = ranged.where(F.col(value).isNotNull()).groupBy(*keys, "_range").agg(
        F.max_by(value, order).alias("_rlast")
    )
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Every range takes the newest value of the ranges before it, also a range with none of its own.
    ranges = ranged.select(*keys, "_range").distinct()
    carried = (
        ranges.join(summary, [*keys, "_range"], "left")
        .select(
            *keys, "_range",
            F.last("_rlast", ignorenulls=True).over(before).alias("_carry"),
        )
    )
    return (
        local.join(carried, [*keys, "_range"], "left")
        .withColumn(name, F.coalesce("_local", "_carry"))
        .drop("_range", "_local", "_carry")
    )


def next_order(df: DataFrame, keys: Sequence[str], order: str, name: str, range_size: int = RANGE_SIZE) -> DataFrame:
    """Add the next larger ``order`` value of the same key (NULL for the last), like ``lead``.

    The last row of a range takes the first value of the next range that has
    rows, carried as one row per range.
    """
    ranged = df.withColumn("_range", floor_div(F.col(order), range_size))
    local = ranged.withColumn("_local", F.lead(order).over(Window.partitionBy(*keys, "_range").orderBy(order)))
    firsts = ranged.groupBy(*keys, "_range").agg(F.min(order).alias("_first"))
    carried = firsts.select(
        *keys, "_range", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_range")).alias("_carry")
    )
    return (
        local.join(carried, [*keys, "_range"])
        .withColumn(name, F.coalesce("_local", "_carry"))
        .drop("_range", "_local", "_carry")
    )
