"""Per-key state folded batch by batch, on stored replays.

A state fold that only adds is a running sum, so its value after any batch is
a windowed cumulative sum per key. Where the fold emits every known key after
every batch, the sparse running totals are filled forward to the last batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.batches import fill_series, running_sum


def running_totals(per_batch: DataFrame, keys: Sequence[str], value: str = "cnt", batch: str = "batch_id") -> DataFrame:
    """Each key's total after each batch in which it changed: batch, keys, value.

    The running sum runs in blocks of batches, so a key present in every
    batch of a long stream is spread over many tasks.
    """
    return running_sum(per_batch.select(batch, *keys, value), batch, value, value, list(keys)).select(batch, *keys, value)


def running_state(
    per_batch: DataFrame, keys: Sequence[str], last: Column, value: str = "cnt", batch: str = "batch_id"
) -> DataFrame:
    """Each key's total after every batch from its first to ``last``, absent batches included."""
    totals = running_totals(per_batch, keys, value, batch)
    return fill_series(totals, list(keys), batch, value, last).select(batch, *keys, value)


def first_seen(per_batch: DataFrame, keys: Sequence[str], value: str = "cnt", batch: str = "batch_id") -> DataFrame:
    """The first batch of each key and its value in that batch."""
    return per_batch.groupBy(*keys).agg(
        F.min(batch).alias(batch), F.min_by(F.col(value), F.col(batch)).alias(value)
    ).select(batch, *keys, value)


def decayed_totals(
    per_batch: DataFrame,
    keys: Sequence[str],
    last: Column,
    half_life_batches: float = 200,
    value: str = "cnt",
    batch: str = "batch_id",
) -> DataFrame:
    """Exponentially decayed score per key as of batch ``last``.

    Folding ``s(b) = d * s(b - 1) + n(b)`` with ``d = 2 ** (-1 / half_life)``
    over every batch equals ``sum(n(b) * d ** (last - b))``, which is one
    aggregation with no ordering. Returns keys, ``score`` and the plain total.
    """
    decay = 2.0 ** (-1.0 / half_life_batches)
    weight = F.pow(F.lit(decay), (last - F.col(batch)).cast("double"))
    return per_batch.groupBy(*keys).agg(
        F.sum(F.col(value) * weight).cast("double").alias("score"),
        F.sum(value).cast("bigint").alias(value),
    )
