"""The live incremental window equals its stored-replay form, slide for slide, across triggers.

The first 40 minutes of the smallest line table arrive in three drops of
arrival time; the live window closes slides as batches pass and is flushed
to the last slide at the end.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions.time import DEFAULT_WINDOW, batch_id
from tidewater.operators import windows
from tidewater.operators.batches import fill_series
from tidewater.operators.words import word_count
from tidewater.session import job_folder
from tidewater.sources.streams import drop_filters, land_drop, read_stream, time_cuts
from tidewater.sources.tables import distinct_lines, read_lines
from tidewater.streaming.control import run_available
from tidewater.streaming.live import IncrementalWindow


def _first_minutes(spark, folder, minutes=40):
    lines = read_lines(spark, folder)
    start = lines.agg(F.min("arrived_at")).first()[0]
    return lines.where(F.col("arrived_at") < F.lit(start + dt.timedelta(minutes=minutes)))


def _table_form(lines, sign, evict):
    batched = distinct_lines(lines.select("line_id", "arrived_at", "line")).withColumn("batch_id", batch_id("arrived_at", 3))
    per_batch = word_count(batched, keys=("batch_id",))
    last = windows.horizon(batched, DEFAULT_WINDOW)
    deltas = windows.window_deltas(per_batch, ["word"], last, leaving_sign=sign)
    keep = F.col("cnt") > 0 if evict else None
    return fill_series(deltas, ["word"], "slide_id", "cnt", last, keep).select("slide_id", "word", "cnt")


@pytest.mark.parametrize("sign,evict", [(-1, False), (+1, False), (-1, True)])
def test_live_incremental_window_equals_table(spark, small, sign, evict):
    run = job_folder(spark, "test-live-incremental")
    lines = _first_minutes(spark, small)
    live = IncrementalWindow(f"{run}/window", leaving_sign=sign, evict=evict)
    first, second, third = drop_filters("arrived_at", time_cuts(lines, "arrived_at", 3, 3))
    late = F.pmod("line_id", F.lit(7)) == 3
    # The last portion brings lines of the first one that its slides were written without.
    for portion in (first & ~late, second, third | (first & late)):
        land_drop(lines.where(portion), f"{run}/landing")
        run_available(live.writer(read_stream(spark, f"{run}/landing", "line_feed")), f"{run}/ckpt")
    horizon = lines.agg(F.max(batch_id("arrived_at", 3))).first()[0] // DEFAULT_WINDOW.slide_batches
    live.close_through(spark, horizon)
    got = sorted(map(tuple, live.result(spark).collect()))
    want = sorted(map(tuple, _table_form(lines, sign, evict).collect()))
    assert got == want


def test_live_labels_and_word_counts_equal_table(spark, small):
    from tidewater.plans.messages import DEFAULT_TOPICS, kafka_labels_and_word_count
    from tidewater.sources.tables import read_records
    from tidewater.streaming.live import labels_and_word_counts, read_labels_and_word_counts

    run = job_folder(spark, "test-live-labels")
    records = read_records(spark, small)
    for made in drop_filters("timestamp", time_cuts(records, "timestamp", 2, 3)):
        land_drop(records.where(made), f"{run}/landing")
        writer = labels_and_word_counts(read_stream(spark, f"{run}/landing", "topic_records"), run, DEFAULT_TOPICS)
        run_available(writer, f"{run}/ckpt")
    got = sorted(map(tuple, read_labels_and_word_counts(spark, run).collect()))
    want = sorted(map(tuple, kafka_labels_and_word_count(spark, small).select("batch_id", "branch", "item", "cnt").collect()))
    assert got == want
