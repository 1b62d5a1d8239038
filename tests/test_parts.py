"""Tables that triggers add to: merged parts hold every trigger once, and stay few."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.session import job_folder
from tidewater.sources.streams import list_children
from tidewater.streaming import parts
from tidewater.streaming.once import SeenKeys


def summed(rows):
    return rows.groupBy("k").agg(F.sum("n").cast("bigint").alias("n"))


def test_state_merges_old_parts_and_counts_every_trigger_once(spark, monkeypatch):
    monkeypatch.setattr(parts, "FAN_IN", 3)
    path = job_folder(spark, "test-state")
    state = parts.KeyedState(path, "k string, n bigint", summed)
    for epoch in range(14):
        rows = spark.createDataFrame([("all", 1), ("all", 1), (f"k{epoch % 4}", epoch)], "k string, n bigint").coalesce(1)
        state.add(rows, epoch)
        if epoch in (3, 9):
            state = parts.KeyedState(path, "k string, n bigint", summed)  # a restart, which repeats the last trigger
            state.add(rows, epoch)
    want = {"all": 28, **{f"k{i}": sum(range(i, 14, 4)) for i in range(4)}}
    assert dict(map(tuple, state.read(spark).collect())) == want
    assert dict(map(tuple, state.read(spark, before=13).collect()))["all"] == 26
    assert len(parts.PartFolder(path).current(spark)) <= 6


def test_a_trigger_opens_only_its_own_hours(spark, monkeypatch):
    monkeypatch.setattr(parts, "FAN_IN", 3)
    seen = SeenKeys(job_folder(spark, "test-hours") + "/seen", ("line_id",), "arrived_at")
    opened, read = [], parts.read_folders
    monkeypatch.setattr(parts, "read_folders", lambda spark, folders, schema: read(spark, opened.append(folders) or folders, schema))
    line = lambda i, hour: (i, dt.datetime(2026, 3, 2, hour))
    take = lambda epoch, *lines: sorted(r[0] for r in seen.take_new(spark.createDataFrame(list(lines), "line_id bigint, arrived_at timestamp"), epoch).collect())
    for epoch in range(9):
        assert take(epoch, line(epoch, 8), line(epoch, 8), line(100 + epoch, 9)) == [epoch, 100 + epoch]
    assert take(9, line(3, 8), line(50, 8)) == [50]
    opened = [folders for folders in opened if folders]
    assert all("seen_hour=2026-03-02-08/" in folder for folder in opened[-1])
    assert len(opened[-1]) <= 5 and len(list_children(spark, f"{seen.path}/seen_hour=2026-03-02-08")) <= 9
