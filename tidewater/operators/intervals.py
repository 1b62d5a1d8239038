"""Intervals of activity per key, and each row's nearest earlier partner.

Both work in slots of time first and carry little across the slots' borders,
so a key that holds a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import MICROS_PER_SECOND, floor_div

# Seconds of start time whose intervals of one key are first merged by themselves.
SLOT_SECONDS = 3600


def merge_intervals(rows: DataFrame, keys: Sequence[str], pause_seconds: float, sums: Sequence[str]) -> DataFrame:
    """Merge intervals (first_at, last_at) of a key that are no more than ``pause_seconds`` apart; ``sums`` add up.

    A slot leaves at most as many intervals as have room between pauses, so
    the second step, over all slots of a key, meets few rows.
    """
    slot = floor_div(F.unix_micros("first_at"), SLOT_SECONDS * MICROS_PER_SECOND)
    merged = _merge(rows.withColumn("_slot", slot), [*keys, "_slot"], pause_seconds, sums)
    return _merge(merged, keys, pause_seconds, sums).select(*keys, "first_at", "last_at", *sums)


def _merge(rows: DataFrame, keys: Sequence[str], pause_seconds: float, sums: Sequence[str]) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    reached = F.max(F.unix_micros("last_at")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.unix_micros("first_at") - reached > int(pause_seconds * MICROS_PER_SECOND))
    numbered = rows.withColumn("_begins", begins.cast("int")).withColumn("_number", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = numbered.groupBy(*keys, "_number").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), *(F.sum(c).cast("bigint").alias(c) for c in sums))
    return merged.drop("_number")


def nearest_before(rows: DataFrame, keys: Sequence[str], at: str, is_partner: Column, partner: Column, order: Sequence[str], span_seconds: float, name: str, slots: int = 8) -> DataFrame:
    """For each row that is no partner: the last ``partner`` with its keys at most ``span_seconds`` before it.

    A partner at the same instant counts as before. ``order`` ranks partners
    of the same instant. The span is cut into ``slots``; each slot hands its
    last partner to those that follow within the span, so a key's rows are
    ordered slot by slot. Rows whose keys are null have none.
    """
    width = max(int(span_seconds * MICROS_PER_SECOND) // slots, 1)
    micros = F.unix_micros(at)
    rows = rows.select("*", is_partner.alias("_partner"), F.when(is_partner, F.struct(micros.alias("_at"), partner.alias("_it"))).alias("_this"), floor_div(micros, width).alias("_slot"))
    place = [F.col(at), F.desc("_partner"), *order]
    earlier = Window.partitionBy(*keys, "_slot").orderBy(*place).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn("_near", F.last("_this", ignorenulls=True).over(earlier)).where(~F.col("_partner"))
    last = rows.where(F.col("_partner")).groupBy(*keys, "_slot").agg(F.max_by("_this", F.struct(*([F.col(at)] + [F.col(c) for c in order]))).alias("_far"))
    carried = last.select(*keys, "_far", F.explode(F.sequence(F.col("_slot") + 1, F.col("_slot") + slots + 1)).alias("_slot"))
    carried = carried.groupBy(*keys, "_slot").agg(F.max_by("_far", F.col("_far._at")).alias("_far"))
    found = local.join(carried, [*keys, "_slot"], "left").withColumn("_best", F.coalesce("_near", "_far"))
    close = micros - F.col("_best._at") <= int(span_seconds * MICROS_PER_SECOND)
    return found.withColumn(name, F.when(close, F.col("_best._it"))).drop("_partner", "_this", "_slot", "_near", "_far", "_best")
