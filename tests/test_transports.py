"""The word count over all transports equals the counts of each, however their rows are portioned."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import table_folder
from tests.test_receiver import brute_force_lines
from tidewater.plans import lines, messages, receiver
from tidewater.session import job_folder
from tidewater.sources import streams
from tidewater.sources.tables import RECEIVER_CHUNK_SCHEMA, SCHEMAS, read_table
from tidewater.streaming import transports

START = datetime(2026, 3, 2, 8, tzinfo=timezone.utc)
TABLES = {"line_feed": "line_id", "receiver_chunks": "chunk_seq", "topic_records": "offset"}


def tokens(line: str) -> list[str]:
    return [""] if line == "" else line.rstrip(" ").split(" ") if line.rstrip(" ") else []


def test_inner_lines_and_the_rest_hold_every_line_once(spark):
    # Byte strings made up for the test, cut anywhere, also inside terminators and characters.
    rng, rows = random.Random(5), []
    for conn in range(400):
        data = b"".join(rng.choice([b"\r", b"\n", b"\r\n", b"a", b" ", "é".encode(), b"\xff"]) for _ in range(rng.randrange(40)))
        cuts = sorted(rng.randrange(len(data) + 1) for _ in range(rng.randrange(5)))
        for seq, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(data)])):
            rows.append((conn, seq, "e", START + timedelta(seconds=seq), bytearray(data[a:b])))
    chunks = spark.createDataFrame(rows, RECEIVER_CHUNK_SCHEMA)
    cut = receiver.take_inner_lines(chunks)
    inner = cut.select("conn_id", F.explode("inner").alias("line"), "received_at")
    assert inner.count() > 400
    found = inner.unionByName(receiver.receiver_lines_of(cut.drop("inner")).select("conn_id", "line", "received_at"))
    whole = receiver.receiver_lines_of(chunks).select("conn_id", "line", "received_at")
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, whole.collect()))


@pytest.mark.parametrize("folder,files", [("sf0.001", 3), ("odd", 1)])
def test_counts_of_each_transport(spark, monkeypatch, folder, files):
    monkeypatch.setattr(streams.read_stream, "__defaults__", (1, None))
    path, dealt = table_folder(folder), job_folder(spark, "test-transports")
    for name, key in TABLES.items():
        read_table(spark, path, name).repartition(files, F.xxhash64(key)).write.parquet(f"{dealt}/{name}.parquet")
    got = [r.asDict() for r in transports.unified_word_count(spark, dealt).collect()]
    assert all(r["cnt"] == r["feed_cnt"] + r["receiver_cnt"] + r["topic_cnt"] for r in got)
    of = lambda column: {(r["batch_id"], r["word"]): r[column] for r in got if r[column]}
    assert of("feed_cnt") == {(r.batch_id, r.word): r.cnt for r in lines.socket_word_count(spark, path).collect()}
    subscribed = messages.kafka_labels_and_word_count(spark, path).where("branch = 'word'")
    assert of("topic_cnt") == {(r.batch_id, r["item"]): r.cnt for r in subscribed.collect()}
    received = Counter()
    for _, _, text, _, at in brute_force_lines(pd.read_parquet(f"{path}/receiver_chunks.parquet")):
        micros = pd.Timestamp(at).value // 1000
        received.update((micros // 3_000_000, word) for word in tokens(text))
    assert of("receiver_cnt") == dict(received)


def test_transports_without_data_hold_nothing_up(spark):
    folder = job_folder(spark, "test-one-transport")
    for name in TABLES:
        rows = [(1, "s", 1, 1, None, START, "a a b")] if name == "line_feed" else []
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    got = sorted(tuple(r)[1:] for r in transports.unified_word_count(spark, folder).collect())
    assert got == [("a", 2, 2, 0, 0), ("b", 1, 1, 0, 0)]
