"""The line-receiver source: lines cut across arrivals come out whole, once, as the stored reassembly gives them.

Connection files are built by the test from the chunks of the smallest
tables; each file is written in two parts, the second after a first read.
"""

from __future__ import annotations

import io
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.plans.receiver import receiver_lines
from tidewater.sources import receiver
from tidewater.sources.receiver import CLOSED_SUFFIX, line_receiver_stream
from tidewater.sources.tables import read_chunks
from tidewater.streaming.live import trigger_word_counts


def _connection_bytes(spark, folder):
    rows = read_chunks(spark, folder).select("conn_id", "chunk_seq", "payload").collect()
    data: dict[int, list] = {}
    for conn, seq, payload in rows:
        data.setdefault(conn, []).append((seq, bytes(payload)))
    return {c: b"".join(p for _, p in sorted(parts)) for c, parts in data.items()}


def _run(spark, query):
    q = query.start()
    q.processAllAvailable()
    q.stop()


@pytest.mark.parametrize("step", [1, 2, 3, 100])
def test_lines_of_reads_in_steps(monkeypatch, step):
    monkeypatch.setattr(receiver, "READ_STEP", step)
    read = lambda data: list(receiver.lines_of(io.BytesIO(data).read, 10, 10 + len(data)))
    assert read(b"a\r\nb\rc\n\r\r\nd") == [(10, "a"), (13, "b"), (15, "c"), (17, ""), (18, ""), (20, "d")]
    assert read(b"\xff\xfex\n") == [(10, "\ufffd\ufffdx")]


def test_every_cut_of_the_bytes_gives_the_same_lines(tmp_path):
    data = b"x\nab\r\ncd\n\r\rlong line\r\r\nend"
    path = str(tmp_path / "conn-1")
    want = [(0, "x"), (2, "ab"), (6, "cd"), (9, ""), (10, ""), (11, "long line"), (21, ""), (23, "end")]
    for first in range(len(data) + 1):
        for second in range(first, len(data) + 1):
            reader, at, got = receiver.LineReceiverReader(str(tmp_path)), {}, []
            for size, closed in ((first, False), (second, False), (len(data), True)):
                with open(path, "wb") as f:
                    f.write(data[:size])
                end = {"conn-1": receiver._last_line_end(path, size, closed)}
                for part in reader.partitions(at, end):
                    got += [(offset, text) for _, offset, text in reader.read(part)]
                at = end
            assert got == want, (first, second)


def test_source_lines_equal_stored_reassembly(spark, small):
    conns = _connection_bytes(spark, small)
    spool = tempfile.mkdtemp(prefix="tidewater-conns-")
    work = tempfile.mkdtemp(prefix="tidewater-recv-")
    for conn, data in conns.items():
        with open(os.path.join(spool, f"conn-{conn}"), "wb") as f:
            f.write(data[: len(data) // 2])
    stream = line_receiver_stream(spark, spool)
    query = (
        stream.writeStream.format("parquet").option("path", f"{work}/lines")
        .option("checkpointLocation", f"{work}/ckpt").trigger(processingTime="1 second")
    )
    _run(spark, query)
    for conn, data in conns.items():
        with open(os.path.join(spool, f"conn-{conn}"), "ab") as f:
            f.write(data[len(data) // 2:])
        open(os.path.join(spool, f"conn-{conn}{CLOSED_SUFFIX}"), "wb").close()
    _run(spark, query)
    got = spark.read.parquet(f"{work}/lines")
    numbered = got.select(
        F.regexp_extract("connection", r"conn-(\d+)", 1).cast("bigint").alias("conn_id"),
        F.row_number().over(Window.partitionBy("connection").orderBy("offset")).cast("bigint").alias("line_no"),
        "line",
    )
    want = receiver_lines(spark, small).select("conn_id", "line_no", "line")
    assert sorted(map(tuple, numbered.collect())) == sorted(map(tuple, want.collect()))


def test_trigger_word_counts_sum_to_the_lines_tokens(spark, small):
    conns = _connection_bytes(spark, small)
    spool = tempfile.mkdtemp(prefix="tidewater-conns-")
    work = tempfile.mkdtemp(prefix="tidewater-recv-")
    for conn, data in conns.items():
        with open(os.path.join(spool, f"conn-{conn}"), "wb") as f:
            f.write(data)
        open(os.path.join(spool, f"conn-{conn}{CLOSED_SUFFIX}"), "wb").close()
    writer = trigger_word_counts(line_receiver_stream(spark, spool), f"{work}/counts")
    _run(spark, writer.option("checkpointLocation", f"{work}/ckpt").trigger(processingTime="1 second"))
    got = spark.read.parquet(f"{work}/counts").groupBy("word").agg(F.sum("cnt").alias("cnt"))
    lines = receiver_lines(spark, small)
    from tidewater.operators.words import word_count

    want = word_count(lines, keys=())
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
