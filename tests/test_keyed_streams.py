"""Keyed streaming jobs: late, repeated and reordered records; deliveries that fail half-way."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tidewater.plans import messages
from tidewater.session import job_folder
from tidewater.sources import streams
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming import delivery, jobs, keyed, parts
from tidewater.streaming.control import run_available
from tidewater.streaming.sinks import read_parts

START = dt.datetime(2026, 3, 2, 8)


def record(topic, partition, offset, seconds, key, value="x"):
    binary = lambda text: None if text is None else bytearray(text.encode())
    return (binary(key), binary(value), topic, partition, offset, START + dt.timedelta(seconds=seconds), 0)


def run_in_portions(spark, monkeypatch, job, records, portions, seed, **options):
    """The job's rows when shuffled records arrive in several files, one per trigger."""
    monkeypatch.setattr(streams.read_stream, "__defaults__", (1, None))
    monkeypatch.setattr(parts, "FAN_IN", 2)
    records = records + records[::3]  # made up for the test: a third of all records is read twice
    random.Random(seed).shuffle(records)
    folder = job_folder(spark, "test-portions")
    for k in range(portions):
        spark.createDataFrame(records[k::portions], SCHEMAS["topic_records"]).coalesce(1).write.mode("append").parquet(f"{folder}/topic_records.parquet")
    return sorted((tuple(r) for r in job(spark, folder, **options).collect()), key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_latest_value_and_tombstones_in_any_order(spark, monkeypatch, seed):
    records = [
        record("wordstream", 0, 1, 90, "a", "old"), record("wordstream", 0, 5, 10, "a", "new"),
        record("wordstream", 0, 2, 0, "gone", "x"), record("wordstream", 0, 7, 0, "gone", None), record("wordstream", 0, 3, 99, "gone", "y"),
        record("wordstream", 1, 4, 0, "gone", ""), record("wordstream", 0, 8, 0, None, "no key"), record("audit-lines", 0, 9, 0, "a", "other topic"),
    ]
    got = run_in_portions(spark, monkeypatch, keyed.kafka_latest_by_key, records, 5, seed)
    assert [(r[1], bytes(r[2]), r[3], r[5], r[6]) for r in got] == [(0, b"a", 5, "new", 2), (1, b"gone", 4, "", 1)]


def test_late_record_joins_two_sessions(spark, monkeypatch):
    at = lambda seconds: START + dt.timedelta(seconds=seconds)
    records = [record("wordstream", 0, 1, 0, "k", "a b"), record("wordstream", 1, 1, 600, "k", None), record("wordstream", 0, 2, 4000, "k"), record("wordstream", 0, 3, 4301, "k")]
    apart = run_in_portions(spark, monkeypatch, keyed.kafka_key_sessions, records, 2, 1)
    assert sorted(r[1:] for r in apart) == [(at(0), at(0), 1, 2), (at(600), at(600), 1, 0), (at(4000), at(4000), 1, 1), (at(4301), at(4301), 1, 1)]
    late = [record("wordstream", 0, 9, 300, "k", "late"), record("wordstream", 0, 10, 4001, "k", "late")]
    joined = run_in_portions(spark, monkeypatch, keyed.kafka_key_sessions, records + late, 5, 2)
    assert sorted(r[1:] for r in joined) == [(at(0), at(600), 3, 3), (at(4000), at(4301), 3, 3)]


def plain_matches(records, span):
    originals = [r for r in records if r[2] == "wordstream" and r[0] is not None]
    rows = []
    for r in (r for r in records if r[2] == "wordstream-retry"):
        near = [(o[5], o[3], o[4]) for o in originals if o[0] == r[0] and dt.timedelta(0) <= r[5] - o[5] <= dt.timedelta(seconds=span)]
        at, partition, offset = max(near, default=(None, None, None))
        rows.append((r[3], r[4], r[5], partition, offset, at, None if at is None else (r[5] - at) // dt.timedelta(milliseconds=1)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize(("seed", "portions"), [(3, 1), (4, 4)])
def test_retries_meet_their_latest_original(spark, monkeypatch, seed, portions):
    rng = random.Random(seed)
    records = [record(rng.choice(["wordstream", "wordstream-retry"]), rng.randrange(2), k, rng.randrange(0, 4000, 10), rng.choice(["hot", "hot", "b", None])) for k in range(250)]
    got = run_in_portions(spark, monkeypatch, keyed.kafka_retry_match, records, portions, seed, span_seconds=120)
    assert got == plain_matches(records, 120)


class Failing(delivery.TableFiles):
    """Made up for the test: breaks off in the middle of some shares until a file says that all is well."""

    def __init__(self, path, well):
        super().__init__(path)
        self.well = well

    def open(self, name):
        self.name = name
        with open(f"{self.well}-opened", "a") as log:
            log.write(f"{name}\n")
        super().open(name)

    def write(self, rows):
        super().write(rows)
        if not os.path.exists(self.well) and int(self.name.split("-")[1]) % 2:
            raise OSError("broken off")


def test_half_delivered_trigger_adds_nothing_twice(spark, odd, tmp_path):
    run, target, well = job_folder(spark, "test-delivery"), f"{tmp_path}/table", f"{tmp_path}/well"
    export = lambda: run_available(jobs.export_readings(streams.read_stream(spark, odd, "topic_records"), run, lambda: Failing(target, well)), f"{run}/checkpoint")
    with pytest.raises(Exception, match="broken off"):
        export()
    half = spark.read.schema(jobs.SENSOR_ROWS).parquet(target).count()
    open(well, "w").close()
    opened = open(f"{well}-opened").read().split()
    export()
    parsed = messages.kafka_metrics_parse(spark, odd)
    want = sorted(map(tuple, parsed.where("parsed").select("device", "event_ms", "reading").collect()))
    assert sorted(map(tuple, spark.read.schema(jobs.SENSOR_ROWS).parquet(target).collect())) == want
    assert 0 <= half < len(want)
    again = open(f"{well}-opened").read().split()[len(opened) :]
    assert len(again) == len(set(again))
    assert read_parts(spark, f"{run}/quarantine", "offset bigint, reason string").count() == parsed.where("not parsed").count() > 0


def test_metrics_parse_keeps_what_does_not_parse(spark, small):
    assert sorted(map(tuple, jobs.kafka_metrics_parse(spark, small).collect())) == sorted(map(tuple, messages.kafka_metrics_parse(spark, small).collect()))
