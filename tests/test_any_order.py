"""Streaming jobs give the same rows however their input is portioned and ordered.

The stored table is dealt into part files by a digest of the line or record,
so each file mixes early and late rows; two files make a trigger.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.plans import lines, messages, quality, queue
from tidewater.session import job_folder
from tidewater.sources import streams
from tidewater.sources.tables import read_table
from tidewater.streaming import jobs, live, runs
from tidewater.streaming.control import run_available

START = dt.datetime(2026, 3, 2, 8, 0, 0)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def dealt(spark, small):
    """A folder whose tables have six part files each, without regard to time."""
    folder = job_folder(spark, "test-any-order")
    for name, key in (("line_feed", "line_id"), ("topic_records", "offset"), ("queue_datasets", "dataset_id")):
        read_table(spark, small, name).repartition(6, F.xxhash64(key)).write.parquet(f"{folder}/{name}.parquet")
    return folder


STORED = {
    "running_word_count": (jobs.running_word_count, lines.running_word_count),
    "kafka_running_key_counts": (jobs.kafka_running_key_counts, messages.kafka_running_key_counts),
    "running_word_count_by_source": (runs.running_word_count_by_source, lines.running_word_count_by_source),
    "socket_word_count": (runs.socket_word_count, lines.socket_word_count),
    "kafka_labels_and_word_count": (runs.kafka_labels_and_word_count, messages.kafka_labels_and_word_count),
    "window_word_count": (runs.window_word_count, lines.window_word_count),
    "window_rows_word_count": (runs.window_rows_word_count, lines.window_word_count),
    "window_word_count_filtered": (runs.window_word_count_filtered, lines.window_word_count),
    "window_incremental_stream": (runs.window_incremental_stream, lines.window_incremental),
    "kafka_window_word_count": (runs.kafka_window_word_count, messages.kafka_window_word_count),
    "queue_running_total": (runs.queue_running_total, queue.queue_running_total),
    "new_words_per_batch": (runs.new_words_per_batch, lines.new_words_per_batch),
    "event_time_window_word_count": (runs.event_time_window_word_count, quality.event_time_window_word_count),
}


@pytest.mark.parametrize("name", STORED)
def test_small_triggers_equal_the_stored_table(spark, small, dealt, monkeypatch, name):
    monkeypatch.setattr(streams.read_stream, "__defaults__", (2, None))
    streamed, stored = STORED[name]
    assert rows(streamed(spark, dealt)) == rows(stored(spark, small))


def test_word_state_and_landing(spark, small, dealt, monkeypatch):
    whole = {job: rows(job(spark, small)) for job in (jobs.word_state_upsert, jobs.land_line_feed, jobs.land_topic_records)}
    monkeypatch.setattr(streams.read_stream, "__defaults__", (2, None))
    for job, want in whole.items():
        assert rows(job(spark, dealt)) == want


def line(line_id, seconds, text):
    return (line_id, "made-up", 1, line_id, None, START + dt.timedelta(seconds=seconds), text)


def feed(spark, run, portions, make_writer):
    for portion in portions:
        streams.land_drop(spark.createDataFrame(portion, streams.SCHEMAS["line_feed"]).coalesce(1), f"{run}/landing")
        run_available(make_writer(streams.read_stream(spark, f"{run}/landing", "line_feed")), f"{run}/checkpoint")


def test_first_copy_three_hours_late_counts(spark):
    run = job_folder(spark, "test-late")
    portions = [[line(1, 11_000, "a a"), line(2, 11_001, "b")], [line(3, 5, "a"), line(1, 11_000, "a a")]]
    feed(spark, run, portions, lambda stream: jobs.running_counts(stream, run))
    assert rows(jobs.summed_parts(spark, f"{run}/counts", "word string, cnt bigint", ["word"])) == [("a", 3), ("b", 1)]


def test_late_line_corrects_closed_slides(spark):
    first = int(START.replace(tzinfo=dt.timezone.utc).timestamp()) // 6
    window = live.IncrementalWindow(job_folder(spark, "test-correct"), evict=True)
    feed(spark, window.path, [[line(1, 7, "w"), line(2, 20, "x")], [line(3, 1, "w")]], window.writer)
    window.close_through(spark, first + 3)
    assert [(s - first, c) for s, w, c in rows(window.result(spark)) if w == "w"] == [(0, 1), (1, 2), (2, 1)]


def test_late_line_writes_only_what_it_changes(spark):
    first = int(START.replace(tzinfo=dt.timezone.utc).timestamp()) // 6
    window = live.IncrementalWindow(job_folder(spark, "test-late-slides"))
    on_time = [line(1, 1, "old"), line(2, 901, "young"), line(3, 1800, "old")]
    feed(spark, window.path, [on_time, [line(4, 601, "old young new")]], window.writer)
    window.close_through(spark, first + 300)
    added = live.read_parts(spark, f"{window.path}/added", live.SLIDE_COUNTS)
    at = lambda word: sorted((r.slide_id - first, r.cnt) for r in added.where(F.col("word") == word).collect() if r.cnt or word == "old")
    assert at("old") == at("young") == at("new") == [(100, 1), (101, 1)]
    # Zeros only where a word was not known before: until it was first seen, or to the last closed slide.
    zeros = {r.word: r["count"] for r in added.where("cnt = 0").groupBy("word").count().collect()}
    assert zeros == {"young": 50, "new": 200}
    got = {(s - first, w): c for s, w, c in rows(window.result(spark))}
    assert len(got) == 301 + 201 + 201
    assert [got[s, "young"] for s in (100, 101, 102, 149, 150, 151, 152)] == [1, 1, 0, 0, 1, 1, 0]


def test_rows_of_one_turn_are_read_by_several_tasks(spark):
    window = live.IncrementalWindow(job_folder(spark, "test-spread"))
    feed(spark, window.path, [[line(n, 6 * n, f"w{n}") for n in range(40)]], window.writer)
    assert len(window.commits(spark)) == 1
    assert window.result(spark).select(F.spark_partition_id()).distinct().count() > 1


def test_closing_slides_reads_the_stored_batches_once(spark, monkeypatch):
    read, seen = live.batches_between, spark.sparkContext.accumulator(0)

    def noted(word):
        seen.add(1)
        return word

    monkeypatch.setattr(live, "batches_between", lambda *where: read(*where).withColumn("word", F.udf(noted)("word")))
    window = live.IncrementalWindow(job_folder(spark, "test-once"))
    feed(spark, window.path, [[line(n, 6 * n, f"w{n}") for n in range(40)]], window.writer)
    assert 40 < seen.value <= 80  # each word enters a window and leaves it


def test_function_is_called_once_per_batch(spark):
    run, seen = job_folder(spark, "test-each"), []

    def count(batch):
        seen.append(sorted(r.line_id for r in batch.collect()))
        return lines.count_tokens_of_lines(batch, [])

    feed(spark, run, [[line(1, 0, "a"), line(2, 4, "a b"), line(3, 2, "a")]], lambda stream: live.transform_each_batch(stream, run, count))
    assert seen == [[1, 3], [2]]
    assert sorted(r[1:] for r in rows(live.read_batch_word_counts(spark, run))) == [("a", 1), ("a", 2), ("b", 1)]


def test_no_rows_give_no_rows(spark, tmp_path):
    for name in ("line_feed", "topic_records", "queue_datasets"):
        spark.createDataFrame([], streams.SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    jobs_ = [runs.socket_word_count, runs.transform_word_count, runs.kafka_labels_and_word_count, runs.queue_batch_sum, runs.approx_distinct_words_per_window, runs.heavy_hitters_per_window, runs.event_time_window_word_count]
    for job in jobs_:
        assert job(spark, str(tmp_path)).collect() == [], job.__name__
