"""Archives read back give the payloads that were written; damaged ones say so."""

import glob
import hashlib
import os

import pytest

from tidewater.llm import warc


def test_round_trip_with_segments_and_repeats(spark, tmp_path):
    long = "".join(f"<p>{k}</p>\r\n\r\nWARC/1.1\r\n" for k in range(400))
    rows = [(1, "http://a/ b\r\nX: y", "same"), (2, None, "same"), (3, "u", "same"), (4, "u", None), (5, "u", ""), (6, "u", long), (7, "u", "é" * 3000), (None, "u", "same"), (6, "u", long), (8, "u", "one")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, refers_to string")
    path = str(tmp_path / "archive")
    warc.write_archives(pages.repartition(3), path, segment_bytes=1000)
    found = warc.read_pages(spark, path).collect()
    assert len(found) == len(rows) and all(r.intact for r in found)
    text = {str(i or ""): (t or "").encode() for i, _, t in rows}
    for r in found:
        payload = text[r.page_id]
        assert (r.payload_digest, r.payload_bytes) == (warc.bare_digest(payload), len(payload))
        assert r.payload is None if r.kind == "revisit" else bytes(r.payload) == payload
    kinds = sorted((r.page_id, r.kind, r.refers_to or "") for r in found if r.page_id in ("1", "2", "3", "4", "5", "8"))
    assert kinds == [("1", "revisit", "3"), ("2", "revisit", "3"), ("3", "response", ""), ("4", "revisit", "5"), ("5", "response", ""), ("8", "response", "")]


def test_missing_segment(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame([(1, "u", "word " * 900)], "page_id long, url string, html string").coalesce(1), path, segment_bytes=1000)
    name = next(f for f in glob.glob(path + "/part-*") if os.path.getsize(f))
    data = open(name, "rb").read()
    records = [(fields, block) for fields, block in warc.parse_records(data)]
    assert [f.get("WARC-Segment-Number") for f, _ in records] == [str(k) for k in range(1, len(records) + 1)]
    cut = tmp_path / "cut"
    cut.mkdir()
    second = data.index(b"WARC/1.1\r\nWARC-Type: continuation")
    third = data.index(b"WARC/1.1\r\nWARC-Type: continuation", second + 1)
    (cut / "part-0").write_bytes(data[:second] + data[third:])
    assert [(r.page_id, r.intact, r.payload) for r in warc.read_pages(spark, str(cut)).collect()] == [("1", False, None)]


def test_chunks():
    for payload in (b"", b"a", b"x" * 10_000):
        assert warc.unchunked(warc.chunked(payload, 999)) == payload
    assert warc.unchunked(b"3;note=1\r\nabc\r\n0\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        warc.unchunked(b"9\r\nabc")
    assert warc.bare_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and len(hashlib.sha1(b"").digest()) == 20
