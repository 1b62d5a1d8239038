"""Streaming jobs: restarts lose and repeat nothing, retried batches change nothing, the stop marker drains.

Inputs are the smallest tables, or rows the tests build from them; copies of
lines made here stand for replays after a restart.
"""

from __future__ import annotations

import datetime as dt
import math
import threading
import time

import pytest
from pyspark.sql import functions as F
from tidewater.plans import forecast, lines
from tidewater.plans.sql import load
from tidewater.session import job_folder
from tidewater.sources.streams import land_drop, read_stream, touch
from tidewater.sources.tables import read_lines
from tidewater.streaming import jobs
from tidewater.streaming.control import run_available
from tidewater.streaming.once import SeenKeys
from tidewater.streaming.sinks import FileTarget, JdbcTarget


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_running_word_count_stream_equals_table(spark, small):
    assert _rows(jobs.running_word_count(spark, small)) == _rows(lines.running_word_count(spark, small))


def test_copies_after_a_restart_land_once(spark, small):
    run = job_folder(spark, "test-land-restart")
    all_lines = read_lines(spark, small)
    bounds = all_lines.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    cut = bounds[0] + (bounds[1] - bounds[0]) / 2
    first = all_lines.where(F.col("arrived_at") < F.lit(cut))
    # Made up for the test: after the restart every line of the first drop arrives again, as a replay would.
    second = all_lines.where(F.col("arrived_at") >= F.lit(cut)).unionByName(first)
    for drop in (first, second):
        land_drop(drop, f"{run}/landing")
        run_available(jobs.land_lines(read_stream(spark, f"{run}/landing", "line_feed"), run), f"{run}/checkpoint")
    landed = spark.read.parquet(f"{run}/landed")
    assert landed.count() == landed.select("line_id").distinct().count()
    want = all_lines.where(F.col("line").isNotNull()).select("line_id").distinct().count()
    assert landed.count() == want
    quarantined = spark.read.parquet(f"{run}/quarantine")
    assert quarantined.where(F.col("reason") != "null_line").count() == 0
    assert quarantined.count() == all_lines.where(F.col("line").isNull()).select("line_id").distinct().count()


def test_retried_trigger_takes_the_same_rows(spark, small):
    seen = SeenKeys(job_folder(spark, "test-seen") + "/seen", ("line_id",), "arrived_at")
    lines_ = read_lines(spark, small)
    everything = lines_.select("line_id").distinct().count()
    assert seen.take_new(lines_, 0).count() == everything
    assert seen.take_new(lines_, 0).count() == everything
    assert seen.take_new(lines_, 1).count() == 0


def test_retried_sensor_batch_adds_nothing_and_writers_keep_apart(spark, small):
    target = FileTarget(job_folder(spark, "test-sensor") + "/sensor")
    rows = jobs.sensor_rows(read_lines(spark, small))
    target.append_once(rows, "one", 3)
    once = target.read(spark, ["id", "ts", "reading"]).count()
    target.append_once(rows, "one", 3)
    assert target.read(spark, ["id", "ts", "reading"]).count() == once == rows.count()
    target.append_once(rows.limit(5), "other", 3)
    assert target.read(spark, ["id"]).count() == once + 5
    assert target.read(spark, ["id"]).where(F.col("id").contains("'")).count() >= rows.where(F.col("id").contains("'")).count()


def test_stop_marker_ends_the_stream_after_draining(spark, small):
    run = job_folder(spark, "test-stop")
    landing, marker = f"{run}/landing", f"{run}/control/stop/word-pairs"
    land_drop(read_lines(spark, small), landing)
    threading.Timer(4.0, lambda: touch(spark, marker)).start()
    start = time.monotonic()
    got = jobs.word_pairs_until_stopped(spark, landing, marker, f"{run}/job", poll_seconds=1, interval="1 second")
    assert time.monotonic() - start < 120
    want = jobs.split_words(read_lines(spark, small).dropDuplicates(["line_id"]), keep=["line_id"])
    assert _rows(got.select("line_id", "pos", "word")) == _rows(want)
    assert got.where(F.col("cnt") != 1).count() == 0


def test_jdbc_target_passes_caller_credentials_and_batches():
    target = JdbcTarget("jdbc:example://db/metrics", "sensor", {"user": "writer", "password": "made-up"}, 500)
    opts = target.options()
    assert opts["dbtable"] == "sensor" and opts["batchsize"] == "500"
    assert opts["user"] == "writer" and opts["password"] == "made-up"


def _holt(series, alpha=forecast.LEVEL_ALPHA, beta=forecast.TREND_BETA):
    level, trend = float(series[0]), 0.0
    for y in series[1:]:
        new_level = alpha * y + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
    return max(level + trend, 0.0)


def test_holt_forecast_matches_brute_force(spark):
    series = [[5, 7, 9, 11], [0, 0, 0, 12], [10, 0, 10, 0, 10], [3], [9, 1]]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(series)], "i int, s array<bigint>")
    got = dict(df.select("i", forecast.holt_forecast(F.col("s")).alias("f")).collect())
    for i, s in enumerate(series):
        assert math.isclose(got[i], _holt(s), rel_tol=1e-9, abs_tol=1e-9)


def test_forecast_uses_only_recent_slides(spark, small):
    got = forecast.word_count_forecast(spark, small, history=5, min_total=1)
    assert got.where(F.col("forecast") < 0).count() == 0
    assert got.select("slide_id").distinct().count() <= 1


def test_queue_one_dataset_per_trigger(spark, small):
    from tidewater.plans.queue import queue_one_at_a_time_sum
    from tidewater.sources.tables import read_queue
    from tidewater.streaming import live

    run = job_folder(spark, "test-queue")
    queue = read_queue(spark, small)
    firsts = [r[0] for r in queue.select("dataset_id").distinct().orderBy("dataset_id").limit(3).collect()]
    for d in firsts:
        land_drop(queue.where(F.col("dataset_id") == d).coalesce(1), f"{run}/landing")
    stream = read_stream(spark, f"{run}/landing", "queue_datasets", max_files_per_trigger=1)
    run_available(live.dataset_sums(stream, f"{run}/out"), f"{run}/ckpt")
    got = spark.read.parquet(f"{run}/out")
    assert got.select("epoch").distinct().count() == len(firsts)
    want = queue_one_at_a_time_sum(spark, small).where(F.col("dataset_id").isin(firsts))
    assert sorted((r[0], r[1], r[2]) for r in got.select("first_dataset", "total", "n").collect()) == sorted(
        (r[0], r[1], r[2]) for r in want.select("dataset_id", "total", "n").collect()
    )


def test_kafka_options_name_the_subscription():
    from tidewater.streaming.live import kafka_options

    opts = kafka_options(["b1:9092", "b2:9092"], ["wordstream", "audit-lines"], "word-count")
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["subscribe"] == "wordstream,audit-lines" and opts["kafka.group.id"] == "word-count"
