"""Golden cases with expected values worked out by hand.

Every input here is made up for the test: a few lines in numbered 3 s
batches, seven small integer datasets, five message records and one line for
the sensor export. Each case writes its tables to a scratch folder and runs
the same folder-based jobs and operators as production.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import threading
import time

import pytest
from pyspark.sql import functions as F

from tidewater.functions.text import split_tokens
from tidewater.operators import state, windows
from tidewater.operators.batches import fill_series
from tidewater.operators.words import word_count
from tidewater.plans import messages, queue
from tidewater.session import job_folder
from tidewater.sources.streams import land_drop, touch
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming import jobs

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Made-up lines by 3 s batch; batches 3 and 5 to 8 are empty.
BATCHED_LINES = {0: "a b a", 1: "b c", 2: "a", 4: "c c", 9: "b"}


def _write(spark, tables: dict) -> str:
    folder = tempfile.mkdtemp(prefix="tidewater-golden-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _line_rows(batches: dict[int, str]) -> list[tuple]:
    return [
        (b, "socket:test:7070", 1, i + 1, None, EPOCH + dt.timedelta(seconds=3 * b + 1), line)
        for i, (b, line) in enumerate(sorted(batches.items()))
    ]


def _as_map(rows, key="word", value="cnt"):
    return {r[key]: r[value] for r in rows}


def _by_slide(df):
    out: dict[int, dict[str, int]] = {}
    for r in df.collect():
        out.setdefault(r["slide_id"], {})[r["word"]] = r["cnt"]
    return out


# ---------------------------------------------------------------- F1 tokens


@pytest.mark.parametrize(
    "line,tokens",
    [
        ("a b a", ["a", "b", "a"]),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        (" ", []),
        ("a\tb", ["a\tb"]),
        ("A a,", ["A", "a,"]),
        ("你好 世界", ["你好", "世界"]),
        (None, None),
    ],
)
def test_tokens(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_tokens("line")).first()[0] == tokens


# ---------------------------------------------------------------- F2 batches and windows


@pytest.fixture(scope="module")
def per_batch(spark):
    rows = [(b, line) for b, line in BATCHED_LINES.items()]
    return word_count(spark.createDataFrame(rows, "batch_id bigint, line string"), keys=("batch_id",))


def test_per_batch_counts(per_batch):
    got = {}
    for r in per_batch.collect():
        got.setdefault(r["batch_id"], {})[r["word"]] = r["cnt"]
    assert got == {0: {"a": 2, "b": 1}, 1: {"b": 1, "c": 1}, 2: {"a": 1}, 4: {"c": 2}, 9: {"b": 1}}


def test_running_state_fills_empty_batches(per_batch):
    got = {}
    for r in state.running_state(per_batch, ["word"], F.lit(9)).collect():
        got.setdefault(r["batch_id"], {})[r["word"]] = r["cnt"]
    assert got[1] == {"a": 2, "b": 2, "c": 1}
    assert got[3] == {"a": 3, "b": 2, "c": 1}
    for b in range(4, 9):
        assert got[b] == {"a": 3, "b": 2, "c": 3}
    assert got[9] == {"a": 3, "b": 3, "c": 3}


def test_window_rows_and_counts(spark, per_batch):
    rows = spark.createDataFrame([(b, b, line) for b, line in BATCHED_LINES.items()], "batch_id bigint, line_id bigint, line string")
    slid = windows.window_rows(rows, keep=("line",))
    tokens = slid.select("slide_id", F.explode(split_tokens("line")).alias("word")).groupBy("slide_id").count()
    assert _as_map(tokens.collect(), "slide_id", "count") == {0: 5, 1: 6, 2: 3, 3: 2, 4: 1}
    assert _by_slide(windows.window_sum(per_batch, ["word"], last=F.lit(4))) == {
        0: {"a": 2, "b": 2, "c": 1}, 1: {"a": 3, "b": 2, "c": 1}, 2: {"a": 1, "c": 2}, 3: {"c": 2}, 4: {"b": 1},
    }


@pytest.mark.parametrize(
    "sign,evict,expected",
    [
        (-1, False, {2: {"a": 1, "b": 0, "c": 2}, 3: {"a": 0, "b": 0, "c": 2}, 4: {"a": 0, "b": 1, "c": 0}}),
        (-1, True, {2: {"a": 1, "c": 2}, 3: {"c": 2}, 4: {"b": 1}}),
        (+1, False, {2: {"a": 5, "b": 4, "c": 4}, 3: {"a": 6, "b": 4, "c": 4}, 4: {"a": 6, "b": 5, "c": 6}}),
    ],
)
def test_incremental_windows(per_batch, sign, evict, expected):
    deltas = windows.window_deltas(per_batch, ["word"], F.lit(4), leaving_sign=sign)
    got = _by_slide(fill_series(deltas, ["word"], "slide_id", "cnt", F.lit(4), F.col("cnt") > 0 if evict else None))
    assert got[0] == {"a": 2, "b": 2, "c": 1}
    assert got[1] == {"a": 3, "b": 2, "c": 1}
    assert {k: got[k] for k in (2, 3, 4)} == expected


# ---------------------------------------------------------------- F3 queue


def _queue_rows(seconds_apart: int) -> list[tuple]:
    return [
        (d, EPOCH + dt.timedelta(seconds=d * seconds_apart), pos, pos + 1)
        for d in range(7) for pos in range(5)
    ]


def test_one_dataset_per_batch(spark):
    folder = _write(spark, {"queue_datasets": _queue_rows(4)})
    assert sorted(r["total"] for r in queue.queue_batch_sum(spark, folder).collect()) == [15] * 7
    assert [r["total"] for r in queue.queue_one_at_a_time_sum(spark, folder).orderBy("seq").collect()] == [15] * 7


def test_all_queued_before_the_first_batch(spark):
    folder = _write(spark, {"queue_datasets": _queue_rows(0)})
    assert [tuple(r) for r in queue.queue_batch_sum(spark, folder).select("total", "n").collect()] == [(105, 35)]


def test_empty_batches_give_no_sum_row(spark):
    folder = _write(spark, {"queue_datasets": _queue_rows(8)})
    got = queue.queue_batch_sum(spark, folder).collect()
    assert len(got) == 7 and all(r["batch_id"] % 2 == 0 for r in got)


# ---------------------------------------------------------------- F4 messages


def test_message_labels_and_tokens(spark):
    at = EPOCH + dt.timedelta(seconds=1)
    # Made-up records: a NULL key, a NULL value, a value with an invalid byte, and a record of another topic.
    records = [
        (b"k1", b"a b", "t1", 0, 0, at, 0),
        (None, b"a", "t1", 0, 1, at, 0),
        (b"k2", None, "t1", 0, 2, at, 0),
        (b"k1", b"a\xff", "t1", 0, 3, at, 0),
        (b"k3", b"z", "t2", 0, 0, at, 0),
    ]
    folder = _write(spark, {"topic_records": records})
    labels = {r["offset"]: r["label"] for r in messages.kafka_key_labels(spark, folder, ["t1"]).collect()}
    assert labels == {0: "KEY====>k1", 1: "KEY====>null", 2: "KEY====>k2", 3: "KEY====>k1"}
    counts = {(r["branch"], r["item"]): r["cnt"] for r in messages.kafka_labels_and_word_count(spark, folder, ["t1"]).collect()}
    assert counts == {
        ("label", "KEY====>k1"): 2, ("label", "KEY====>null"): 1, ("label", "KEY====>k2"): 1,
        ("word", "a"): 2, ("word", "b"): 1, ("word", "a\ufffd"): 1,
    }


# ---------------------------------------------------------------- F5 sensor rows


def test_sensor_rows_keep_apostrophes(spark):
    folder = _write(spark, {"line_feed": _line_rows({0: "a a it's"}), "sensor": []})
    got = sorted(tuple(r) for r in jobs.sensor_export(spark, folder).collect())
    assert got == [("a", 1607527992000, 70), ("a", 1607527992000, 70), ("it's", 1607527992000, 70)]


# ---------------------------------------------------------------- F6 restart and stop


def test_resume_reads_only_new_files(spark):
    folder = _write(spark, {"line_feed": _line_rows(BATCHED_LINES)})
    cut = EPOCH + dt.timedelta(seconds=3 * 4)
    got = _as_map(jobs.running_word_count_restart(spark, folder, cut=cut).collect())
    assert got == {"a": 3, "b": 3, "c": 3}


def test_fresh_state_counts_only_its_own_files(spark):
    folder = _write(spark, {"line_feed": _line_rows({4: "c c", 9: "b"})})
    assert _as_map(jobs.running_word_count(spark, folder).collect()) == {"b": 1, "c": 2}


def test_drain_on_marker_and_keep_running_without_it(spark):
    run = job_folder(spark, "golden-stop")
    landing, marker = f"{run}/landing", f"{run}/control/stop/word-pairs"
    for row in _line_rows(BATCHED_LINES):
        land_drop(spark.createDataFrame([row], SCHEMAS["line_feed"]), landing)
    result = {}
    worker = threading.Thread(
        target=lambda: result.setdefault(
            "pairs", jobs.word_pairs_until_stopped(spark, landing, marker, f"{run}/job", poll_seconds=1, interval="1 second")
        )
    )
    worker.start()
    time.sleep(6)
    assert worker.is_alive()
    touch(spark, marker)
    worker.join(timeout=120)
    assert not worker.is_alive()
    pairs = result["pairs"].collect()
    assert len(pairs) == 9 and all(r["cnt"] == 1 for r in pairs)
    assert sorted(r["word"] for r in pairs) == sorted("a b a b c a c c b".split())
