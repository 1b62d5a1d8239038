"""Removal of passages that stand earlier in the corpus, found with suffix arrays.

A byte is removed if a string of ``length`` bytes around it also starts
earlier: in a document with a smaller id, or further up in the same one.

No machine can sort the suffixes of a large corpus, so Spark first brings
together what can be equal. Every string of ``length`` bytes has an anchor: the
16 bytes in it with the smallest hash. Equal strings have equal anchors, so
only text around anchors that occur twice is compared, anchor by anchor. There
a suffix array puts equal strings side by side; the nearest earlier positions
before and after a suffix in that order are its longest previous matches, and
those of at least ``length`` bytes mark it as repeated.

Copies of whole documents are settled by a digest before all that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import prefix_hashes, range_hashes, ranges_to_mask, rolling_hashes, text_blocks, window_minima
from tidewater.llm.filters import KeySet, bits_for, sent_to_all
from tidewater.llm.tables import read_corpus, whole_texts
from tidewater.session import job_folder

LENGTH = 100
ANCHOR_BYTES = 16
CHUNK_BYTES = 1 << 20
STRETCHES_AT_ONCE = 200_000  # in which a task looks for equal ones before it sends them on
GROUP_STRETCHES = 200_000  # stretches around one anchor, beyond which they are shared out
CROWDED_ANCHORS = 1_000_000  # rows of such anchors that may be sent to every task


def anchored_stretches(data: np.ndarray, offsets: np.ndarray, prefix: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same anchor: their first start, their number, the anchor's hash."""
    grams = rolling_hashes(prefix, ANCHOR_BYTES)
    minima = window_minima(grams, length - ANCHOR_BYTES + 1)
    inside = np.ones(len(minima), bool)  # the string ends in its own text
    for end in offsets[1:-1].tolist():
        inside[max(end - length + 1, 0) : end] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    anchor = minima[starts]
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    return starts[first], np.diff(np.concatenate((first, [len(starts)]))), grams[anchor[first]]


def beginnings_ranked(text: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix by its first ``length`` bytes; equal beginnings have equal ranks.

    Ranks of short beginnings are paired into ranks of longer ones until the
    length is reached. Behind the end of the text, zero bytes are read.
    """
    padded = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    known = min(length, 8)
    words = np.zeros(len(text), np.uint64)
    for k in range(known):
        words = words << np.uint64(8) | padded[k : k + len(text)]
    rank = np.unique(words, return_inverse=True)[1]
    while known < length:
        step = min(known, length - known)
        later = np.concatenate((rank[step:] + 1, np.zeros(min(step, len(rank)), rank.dtype)))
        rank = np.unique(rank.astype(np.uint64) << np.uint64(32) | later.astype(np.uint64), return_inverse=True)[1]
        known += step
    return rank


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For every place the nearest place before it with a smaller value, or -1.

    All places jump at once along the answers found so far.
    """
    found = np.arange(-1, len(values) - 1)
    todo = np.arange(1, len(values))
    while len(todo := todo[(found[todo] >= 0) & (values[found[todo]] > values[todo])]):
        found[todo] = found[found[todo]]
    return found


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the ascending ``starts`` have a longest previous match of at least ``length`` bytes.

    Only the given starts count as earlier positions.
    """
    rank = beginnings_ranked(text, length)[starts]
    order = np.lexsort((starts, rank))
    rank, position = rank[order], starts[order]
    before = previous_smaller(position)
    after = len(position) - 1 - previous_smaller(position[::-1])[::-1]  # len(position) if there is none
    ends = np.concatenate((rank, [-1]))  # for the places -1 and len(position)
    found = np.zeros(len(starts), bool)
    found[order] = (ends[before] == rank) | (ends[after] == rank)
    return found


def _stretch_batch(anchor: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray, text: list[bytes | None]) -> pa.RecordBatch:
    arrays = [pa.array(anchor.view(np.int64)), pa.array(doc), pa.array(start), pa.array(count), pa.array(text, pa.binary())]
    return pa.RecordBatch.from_arrays(arrays, ["anchor", "doc", "start", "count", "stretch"])


STRETCH = "anchor long, doc long, start long, count long, stretch binary"


def _anchors(docs: DataFrame, originals: KeySet, length: int) -> DataFrame:
    """(anchor, times) of the anchors that occur more than once."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(originals.holds(batch.column(0).to_numpy(zero_copy_only=False))))
            for _, _, data, offsets in text_blocks(batch.column(1)):
                found = anchored_stretches(data, offsets, prefix_hashes(data), length)[2]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["anchor"])

    return docs.mapInArrow(anchors, "anchor long").groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1")


def _stretches(docs: DataFrame, originals: KeySet, repeated: KeySet, length: int) -> DataFrame:
    """The text around repeated anchors.

    Of equal stretches that a task reads together only the first is sent on;
    the others are known to be repeated and have no text. A stretch met again at
    its own place comes from a repeated row and is dropped.
    """

    def firsts_only(parts: list[tuple[np.ndarray, ...]], texts: list[bytes | None]) -> pa.RecordBatch:
        anchor, doc, start, count, digest = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((start, doc, digest))
        before, after = order[:-1], order[1:]
        equal = digest[after] == digest[before]
        same_place = equal & (doc[after] == doc[before]) & (start[after] == start[before])
        again = after[equal & ~same_place]
        anchor[again] = doc[again].view(np.uint64)  # nothing is left to compare, so these rows may go anywhere
        for k in again.tolist():
            texts[k] = None
        kept = np.ones(len(doc), bool)
        kept[after[same_place]] = False
        return _stretch_batch(anchor, doc, start, count, texts).filter(pa.array(kept))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, texts = [], []
        for batch in batches:
            batch = batch.filter(pa.array(originals.holds(batch.column(0).to_numpy(zero_copy_only=False))))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, data, offsets in text_blocks(batch.column(1)):
                prefix = prefix_hashes(data)
                start, count, anchor = anchored_stretches(data, offsets, prefix, length)
                kept = repeated.holds(anchor)
                start, count, anchor = start[kept], count[kept], anchor[kept]
                stop = start + count + length - 1
                row = np.searchsorted(offsets, start, side="right") - 1
                raw = data.tobytes()
                texts += [raw[a:b] for a, b in zip(start.tolist(), stop.tolist())]
                parts.append((anchor, ids[first + row], start - offsets[row], count, range_hashes(prefix, start, stop)))
            if len(texts) >= STRETCHES_AT_ONCE:
                yield firsts_only(parts, texts)
                parts, texts = [], []
        if texts:
            yield firsts_only(parts, texts)

    return docs.mapInArrow(stretches, STRETCH)


def _repeats_among(batch: pa.Table, length: int) -> pa.RecordBatch:
    """Byte ranges (doc, start, end) of the strings in these stretches that an earlier one holds too."""
    known = batch.filter(pc.is_null(batch.column("stretch")))
    doc, start, count = (known.column(c).to_numpy() for c in ("doc", "start", "count"))
    ranges = [(doc, start, start + count + length - 1)]
    batch = batch.filter(pc.is_valid(batch.column("stretch"))).sort_by([("doc", "ascending"), ("start", "ascending")]).combine_chunks()
    if not len(batch):
        return pa.RecordBatch.from_arrays([pa.array(c) for c in ranges[0]], ["doc", "start", "end"])
    anchor, doc, start, count, share, shares = (batch.column(c).to_numpy() for c in ("anchor", "doc", "start", "count", "share", "shares"))
    _, _, data, offsets = next(text_blocks(batch.column("stretch"), 1 << 40))
    prefix = prefix_hashes(data)
    _, first, same = np.unique(range_hashes(prefix, offsets[:-1], offsets[1:]) + share.astype(np.uint64), return_index=True, return_inverse=True)
    earlier = first[same]
    copy = (doc[earlier] != doc) | (start[earlier] != start)  # at the same place it is the same row, read twice
    ranges.append((doc[copy], start[copy], start[copy] + count[copy] + length - 1))

    _, which, times = np.unique(anchor[first], return_inverse=True, return_counts=True)
    compared = np.sort(first[times[which] > 1])  # stretches with the same anchor, but not the same text
    if len(compared):
        row = np.repeat(np.arange(len(compared)), count[compared])
        inner = np.arange(len(row)) - np.repeat(np.cumsum(count[compared]) - count[compared], count[compared])
        at = offsets[compared][row] + inner
        digest = rolling_hashes(prefix, length)[at]
        slot = (digest >> np.uint64(44)).astype(np.int64)
        own = np.bincount(slot, minlength=1 << 20)[slot] > 1  # a string with a digest of its own equals no other
        if shares.max() > 1:
            own &= digest % shares[compared][row].astype(np.uint64) == share[compared][row].astype(np.uint64)
        row, inner, at = row[own], inner[own], at[own]
        needed = ranges_to_mask(at, at + length, len(data))
        place = np.cumsum(needed) - 1
        found = repeated_starts(data[needed], place[at], length)
        row, at = compared[row[found]], start[compared][row[found]] + inner[found]
        if len(row):
            edge = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1))))
            last = np.concatenate((edge[1:], [len(row)])) - 1
            ranges.append((doc[row[edge]], at[edge], at[last] + length))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*ranges)], ["doc", "start", "end"])


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, starts, ends): the byte ranges to remove from each document that has any, ascending and apart.

    A null text is empty. Documents with a null id are not compared. Rows that
    repeat an id must repeat the text too; they count as one document.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "repeated-passages")
    docs = whole_texts(docs).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null and text is not null")

    digests = docs.select("doc", F.octet_length("text").cast("long").alias("size"), F.md5(F.col("text").cast("binary")).alias("digest")).where(F.col("size") >= length)
    digests.write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    firsts = digests.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    originals = KeySet(firsts.select("first"), "first", bits_for(digests.count()))
    copies = digests.join(firsts.where("first < last"), "digest").where("doc > first").select("doc", F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))

    _anchors(docs, originals, length).write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")
    stretches = _stretches(docs, originals, KeySet(anchors, "anchor", bits_for(anchors.count())), length)
    crowded = anchors.where(F.col("times") > GROUP_STRETCHES).select("anchor", F.ceil(F.col("times") / F.lit(GROUP_STRETCHES)).alias("parts"))
    parts = F.when(F.col("stretch").isNotNull(), F.col("parts"))
    shared = stretches.join(sent_to_all(crowded, CROWDED_ANCHORS), "anchor", "left").withColumn("shares", F.coalesce(parts, F.lit(1)).cast("long")).drop("parts")
    dealt = shared.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).repartition("anchor", "share").sortWithinPartitions("anchor", "share")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Take whole anchors together until they fill a chunk."""
        held, size = [], 0
        for batch in batches:
            anchor, share = batch.column(0).to_numpy(), batch.column(6).to_numpy()
            if held and size > CHUNK_BYTES:
                last = held[-1]
                same = (anchor == last.column(0)[-1].as_py()) & (share == last.column(6)[-1].as_py())
                end = int(np.argmin(same)) if not same.all() else len(anchor)
                held.append(batch.slice(0, end))
                if end == len(anchor):
                    continue
                yield _repeats_among(pa.Table.from_batches(held), length)
                held, size, batch = [], 0, batch.slice(end)
            held.append(batch)
            size += batch.nbytes
        if held:
            yield _repeats_among(pa.Table.from_batches(held), length)

    found = dealt.select("anchor", "doc", "start", "count", "stretch", "shares", "share").mapInArrow(compare, "doc long, start long, end long")
    ranges = found.unionByName(copies).groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges"))
    return ranges.select(F.col("doc").alias(id_col), _joined("ranges").alias("joined")).select(id_col, "joined.starts", "joined.ends")


def _joined(ranges: str) -> Column:
    """Sorted ranges with those that touch or overlap made one."""

    def join_rows(column: pa.Array) -> pa.Array:
        rows = []
        for row in column:
            pairs = np.array([(r["start"], r["end"]) for r in row.as_py()], np.int64).reshape(-1, 2)
            reach = np.maximum.accumulate(pairs[:, 1])
            new = np.flatnonzero(np.concatenate(([True], pairs[1:, 0] > reach[:-1])))
            rows.append({"starts": pairs[new, 0].tolist(), "ends": reach[np.concatenate((new[1:], [len(pairs)])) - 1].tolist()})
        return pa.array(rows, pa.struct([("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))]))

    return F.arrow_udf(join_rows, "starts array<long>, ends array<long>")(ranges)


def without_ranges(text: Column | str, starts: Column | str, ends: Column | str, whole_characters: bool = False) -> Column:
    """The text's bytes outside the ranges; without ranges (null) all of them. Null text is empty.

    With ``whole_characters``, a character that a range covers in part stays,
    so the bytes are valid text again.
    """

    def cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        kept = []
        for text, first, last in zip(texts, starts, ends):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            if first.is_valid:
                first, last = first.as_py(), last.as_py()
                if whole_characters:
                    first = [next(k for k in range(at, len(raw) + 1) if k == len(raw) or raw[k] & 0xC0 != 0x80) for at in first]
                    last = [next(k for k in range(at, -1, -1) if k == len(raw) or raw[k] & 0xC0 != 0x80) for at in last]
                raw = b"".join(raw[a:b] for a, b in zip([0, *last], [*first, len(raw)]))
            kept.append(raw)
        return pa.array(kept, pa.binary())

    # Called nondeterministic, it is not run again for a filter on its result.
    return F.arrow_udf(cut, "binary").asNondeterministic()(text, starts, ends)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that stand earlier are removed."""
    docs = read_corpus(spark, folder, "documents")
    cut = docs.select("doc_id", "text").join(repeated_ranges(docs), "doc_id", "left")
    removed = F.aggregate(F.zip_with("ends", "starts", lambda b, a: b - a), F.lit(0).cast("long"), lambda n, k: n + k)
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.array_size("starts"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2(without_ranges("text", "starts", "ends"), 256).alias("kept_sha256"),
    )
