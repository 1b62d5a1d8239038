"""WARC archives of web pages: written and read as Spark jobs.

The writer stores each page as an HTTP response in chunked transfer coding,
cuts long records into segments, and stores repeated payloads once: the other
pages' records only refer to it. The reader takes archives apart, groups
continuation records by the record they continue, puts them in order, checks
the total length, and undoes the chunks.

Archives are plain WARC 1.1 files. Spark's text writer makes them, with the
record end of the format as its line separator, so they can be written to any
storage that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_corpus
from tidewater.session import job_folder

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
RECORDS_PER_FILE = 5000  # with the segment size, this bounds a file, which a task reads whole
BATCH_BYTES = 4 << 20
END = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def bare_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC digests are written, without its label."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in HTTP's chunked transfer coding."""
    parts = [b"%x\r\n%b\r\n" % (len(part), part) for part in (payload[k : k + size] for k in range(0, len(payload), size))]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        if len(parts[-1]) != size:
            raise ValueError("the last chunk is cut short")
        at = line + 4 + size


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """A record up to its end mark, which the file writer adds."""
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + END + block


def page_records(row_id: int, page_id: object, url: str | None, payload: bytes, refers_to: object, segment_bytes: int) -> Iterator[bytes]:
    """The record of one page, or its segments."""
    own = f"<urn:page:{'' if page_id is None else page_id}:{row_id}>"
    target = re.sub(r"\s", lambda c: f"%{ord(c[0]):02X}", url) if url else None
    about = [("WARC-Target-URI", target), ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha1:{bare_digest(payload)}"), ("WARC-Payload-Length", len(payload))]
    if refers_to is not None:
        yield _record([("WARC-Type", "revisit"), ("WARC-Record-ID", own), *about, ("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")], b"")
        return
    block = HTTP_HEAD + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record([("WARC-Type", "response"), ("WARC-Record-ID", own), *about, ("Content-Type", "application/http; msgtype=response")], block)
        return
    cuts = range(0, len(block), segment_bytes)
    for number, k in enumerate(cuts, 1):
        total = ("WARC-Segment-Total-Length", len(block) if number == len(cuts) else None)
        if number == 1:
            head = [("WARC-Type", "response"), ("WARC-Record-ID", own), *about, ("Content-Type", "application/http; msgtype=response")]
        else:
            head = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"{own[:-1]}:{number}>"), ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Segment-Origin-ID", own)]
        yield _record([*head, ("WARC-Segment-Number", number), total], block[k : k + segment_bytes])


def repeated_payloads(pages: DataFrame, id_col: str, body_col: str) -> DataFrame:
    """(id, refers_to) of each page whose payload a page with a larger id has too: it refers to the largest."""
    digests = pages.select(F.col(id_col).alias("id"), F.sha1(F.coalesce(body_col, F.lit("")).cast("binary")).alias("digest")).where("id is not null")
    shared = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least")).where("least < refers_to")
    return digests.join(shared, "digest").where("id < refers_to").select("id", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write the pages as WARC files into the new folder ``path``.

    A null body is an empty one; a null URL is left out. Every row gets a
    record of its own, also rows with a null or repeated id. The list of
    repeated payloads is stored first, so that Spark knows its size when it
    plans the join: a small list is sent to the pages, a large one is not.
    """
    spark = pages.sparkSession
    repeats = f"{path}-repeats"
    repeated_payloads(pages, id_col, body_col).write.parquet(repeats)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(body_col, F.lit("")).alias("body"))
    rows = rows.join(spark.read.parquet(repeats), "id", "left").select(F.monotonically_increasing_id(), "id", "url", "body", "refers_to")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size = [], 0
        for batch in batches:
            for row_id, page_id, url, body, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                for record in page_records(row_id, page_id, url, body.encode(), refers_to, segment_bytes):
                    made.append(record)
                    size += len(record)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])
                    made, size = [], 0
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    written = rows.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    written.write.option("lineSep", END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


RECORD_FIELDS = {
    "record_id": "WARC-Record-ID",
    "kind": "WARC-Type",
    "origin_id": "WARC-Segment-Origin-ID",
    "segment": "WARC-Segment-Number",
    "total_length": "WARC-Segment-Total-Length",
    "refers_to": "WARC-Refers-To",
    "digest": "WARC-Payload-Digest",
    "payload_length": "WARC-Payload-Length",
}


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive."""
    at = 0
    while at < len(data):
        if not data.startswith(b"WARC/", at):
            raise ValueError(f"no record starts at byte {at}")
        head = data.index(END, at)
        fields = dict(line.split(": ", 1) for line in data[at:head].decode().split("\r\n")[1:])
        stop = head + 4 + int(fields["Content-Length"])
        yield fields, data[head + 4 : stop]
        at = stop + 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per WARC record below ``path``: the fields above as text, and the block."""
    names = [*RECORD_FIELDS, "block"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for fields, block in parse_records(content.as_py()):
                    rows.append((*(fields.get(name) for name in RECORD_FIELDS.values()), block))
                    size += len(block)
                    if size > BATCH_BYTES:
                        yield _record_batch(rows, names)
                        rows, size = [], 0
                if rows:
                    yield _record_batch(rows, names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(f"{name} string" for name in RECORD_FIELDS) + ", block binary")


def _record_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string()] * (len(names) - 1) + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)


def http_payload(blocks: Column | str) -> Column:
    """Payload, digest and length of an HTTP response given as the list of its parts."""

    def payloads(column: pa.Array) -> pa.Array:
        found = []
        for parts in column:
            if not parts.is_valid:
                found.append((None, None, None))
                continue
            head, _, body = b"".join(parts.as_py()).partition(END)
            body = unchunked(body) if b"\r\ntransfer-encoding: chunked" in head.lower() else body
            found.append((body, bare_digest(body), len(body)))
        kinds = [pa.binary(), pa.string(), pa.int64()]
        columns = zip(*found) if found else [[], [], []]
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["payload", "digest", "length"])

    return F.arrow_udf(payloads, "payload binary, digest string, length long")(blocks)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: (page_id, kind, refers_to, payload, payload_digest, payload_bytes, intact).

    Segments are joined by the record they continue, in the order of their
    numbers; only segmented records are shuffled. ``intact`` is false, and the
    payload null, if segments are missing or the length differs from the
    stated total; it is also false if the payload does not have the stated
    digest. A revisit has no payload of its own: digest and length are those
    stated for the page that it refers to.
    """
    records = read_records(spark, path)
    segmented = F.col("segment").isNotNull()
    head = F.struct("record_id", "kind", "refers_to", "digest", "payload_length")
    whole = records.where(~segmented).select(head.alias("head"), F.when(F.col("kind") != "revisit", F.array("block")).alias("blocks"), F.lit(True).alias("complete"))
    parts = (
        records.where(segmented)
        .groupBy(F.coalesce("origin_id", "record_id").alias("origin"))
        .agg(
            F.min(F.when(F.col("kind") != "continuation", head)).alias("head"),
            F.sort_array(F.collect_list(F.struct(F.col("segment").cast("int").alias("number"), "block"))).alias("parts"),
            F.max(F.col("total_length").cast("long")).alias("total"),
        )
    )
    in_order = F.col("parts.number") == F.sequence(F.lit(1), F.size("parts"))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, part: n + F.octet_length(part["block"]))
    complete = F.coalesce(in_order & (length == F.col("total")) & F.col("head").isNotNull(), F.lit(False))
    joined = parts.select("head", F.when(complete, F.col("parts.block")).alias("blocks"), complete.alias("complete"))
    pages = whole.unionByName(joined).select("head.*", "complete", http_payload("blocks").alias("http"))
    stated = F.regexp_replace("digest", "^sha1:", "")
    return pages.select(
        F.regexp_extract("record_id", r"^<urn:page:([^:]*):", 1).alias("page_id"),
        "kind",
        F.regexp_extract("refers_to", r"^<urn:page:([^:>]*)>$", 1).alias("refers_to"),
        F.col("http.payload").alias("payload"),
        F.coalesce("http.digest", stated).alias("payload_digest"),
        F.coalesce("http.length", F.col("payload_length").cast("long")).alias("payload_bytes"),
        (F.col("complete") & F.coalesce(F.col("http.digest") == stated, F.lit(True))).alias("intact"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages under the session's shared folder, and list what the archives hold."""
    path = job_folder(spark, "warc")
    write_archives(read_corpus(spark, folder, "pages"), path)
    number = lambda name: F.when(F.col(name) != "", F.col(name)).cast("long").alias(name)
    return read_pages(spark, path).select(number("page_id"), "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), number("refers_to"), "intact")
