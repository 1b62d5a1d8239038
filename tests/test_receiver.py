"""Line reassembly from raw receiver bytes, against decoding each whole connection in Python."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pandas as pd
import pytest

from tests.conftest import table_folder
from tidewater.plans import receiver
from tidewater.sources.tables import RECEIVER_CHUNK_SCHEMA

FOLDERS = ["sf0.001", "odd"]


def brute_force_lines(chunks: pd.DataFrame) -> list[tuple]:
    """Join each connection's bytes, decode them whole and cut the text into lines."""
    out = []
    for conn, g in chunks.sort_values(["conn_id", "chunk_seq"]).groupby("conn_id"):
        data = b"".join(bytes(p) for p in g["payload"])
        starts, pos = [], 0
        for p in g["payload"]:
            starts.append(pos)
            pos += len(p)
        times = list(g["received_at"])

        def at(byte: int):
            idx = max(i for i, s in enumerate(starts) if s <= byte and (len(g["payload"].iloc[i]) > 0))
            return times[idx]

        line_no, begin = 0, 0
        for m in re.finditer(rb"\r\n|\r|\n", data):
            line_no += 1
            out.append((conn, line_no, data[begin:m.start()].decode("utf-8", "replace"), g["endpoint"].iloc[0], at(m.start())))
            begin = m.end()
        if begin < len(data):
            line_no += 1
            out.append((conn, line_no, data[begin:].decode("utf-8", "replace"), g["endpoint"].iloc[0], times[-1]))
    return out


def _ts(v):
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if v.tzinfo is None:
        v = v.replace(tzinfo=timezone.utc)
    return v.astimezone(timezone.utc)


@pytest.mark.parametrize("folder", FOLDERS)
def test_lines_match_whole_stream_decoding(spark, folder):
    path = table_folder(folder)
    chunks = pd.read_parquet(f"{path}/receiver_chunks.parquet")
    expected = sorted((c, n, l, e, _ts(t)) for c, n, l, e, t in brute_force_lines(chunks))
    got = sorted((r.conn_id, r.line_no, r.line, r.endpoint, _ts(r.received_at)) for r in receiver.receiver_lines(spark, path).collect())
    assert got == expected


def test_chunk_edges_inside_characters_and_crlf(spark):
    # Made-up connection bytes: a CRLF and a two-byte character split across chunks.
    t = [datetime(2026, 3, 2, 8, 0, i, tzinfo=timezone.utc) for i in range(5)]
    rows = [
        (1, 0, "h:1", t[0], b"ab\r"),
        (1, 1, "h:1", t[1], b"\ncd\xc3"),
        (1, 2, "h:1", t[2], b"\xa9\r\r"),
        (1, 3, "h:1", t[3], b""),
        (1, 4, "h:1", t[4], b"\nx\xff"),
    ]
    df = spark.createDataFrame(rows, RECEIVER_CHUNK_SCHEMA)
    got = [(r.line_no, r.line, r.received_at.second) for r in receiver.receiver_lines_of(df).orderBy("line_no").collect()]
    assert got == [(1, "ab", 0), (2, "cd\u00e9", 2), (3, "", 2), (4, "x\ufffd", 4)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_connection_summary(spark, folder):
    path = table_folder(folder)
    chunks = pd.read_parquet(f"{path}/receiver_chunks.parquet")
    lines = brute_force_lines(chunks)
    got = {r.conn_id: r for r in receiver.receiver_connection_summary(spark, path).collect()}
    for conn, g in chunks.groupby("conn_id"):
        data = b"".join(bytes(p) for p in g.sort_values("chunk_seq")["payload"])
        text = data.decode("utf-8", "replace")
        r = got[conn]
        assert r.chunks == len(g)
        assert r.bytes == len(data)
        assert r.lines == sum(1 for x in lines if x[0] == conn)
        assert r.invalid == text.count("\ufffd") - data.count("\ufffd".encode())
        assert r.unterminated == (len(data) > 0 and data[-1:] not in (b"\n", b"\r"))
