"""Exact similarity join of documents on the Jaccard index of their word shingles.

A document is the set of its distinct five-word shingles, as 64-bit hashes in
one fixed order: those of no other set first, then rare ones. Two sets that are
similar enough must share one of the first shingles of both, so only those are
indexed. A set with enough shingles of its own is similar to no other and is
not indexed at all.

* Index lists are skipped by position: how many of their first shingles two
  sets share bounds their overlap, and most pairs are dropped by that count
  without looking at the sets.
* Sets that are highly similar to many others would fill long lists. They are
  gathered into groups, cut into blocks by size, and compared block by block:
  the overlaps of a whole block follow from one matrix product over the
  shingles that its sets share. Blocks whose sizes are too far apart are
  skipped, and a set already linked to another through others needs no link
  of its own.

Documents with equal sets count as one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import SPACED_WORD, gram_hashes, list_column, lower_ascii, mix, text_blocks, word_hashes, word_spans
from tidewater.llm.filters import KeySet, bits_for
from tidewater.llm.graph import connected_components
from tidewater.llm.tables import read_corpus, whole_texts
from tidewater.session import job_folder

SHINGLE_WORDS = 5
PERCENT = 80
COMMON = 48  # sets that share a shingle, from which on it comes last in the order
BLOCK_SETS = 1024
COUNTED = np.uint64(1 << 63)  # shingles with a lower hash are counted; the others come last too
_COLUMNS_AT_ONCE = 4096


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of (first row, distinct shingle hashes, border of each row's hashes), ascending within a row.

    A text with fewer words than a shingle has one shingle of all its words; one without words has none.
    """
    for first, _, data, offsets in text_blocks(texts):
        data = lower_ascii(data)
        starts, ends, border = word_spans(data, offsets, SPACED_WORD)
        hashes = word_hashes(data, starts, ends)
        grams = gram_hashes(hashes, words)
        rows, sizes = [], np.zeros(len(border), np.int64)
        for k, (a, b) in enumerate(zip(border, border[1:])):
            if b - a >= words:
                rows.append(np.unique(grams[a : b - words + 1]))
            else:
                rows.append(gram_hashes(hashes[a:b], max(b - a, 1)))
            sizes[k + 1] = len(rows[-1])
        yield first, np.concatenate(rows), np.cumsum(sizes)


def _set_keys(grams: np.ndarray, border: np.ndarray) -> np.ndarray:
    """One 64-bit key per set; the empty set has 0."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)))))
    size = np.diff(border).astype(np.uint64)
    return np.where(size > 0, mix(total[border[1:]] - total[border[:-1]] + size), 0).astype(np.uint64)


def summaries(docs: DataFrame) -> DataFrame:
    """(doc, size, key) of every document's set."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, grams, border in shingle_sets(batch.column(1)):
                arrays = [batch.column(0)[first : first + len(border) - 1], pa.array(np.diff(border)), pa.array(_set_keys(grams, border).view(np.int64))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc", "size", "key"])

    return docs.mapInArrow(summarise, "doc long, size long, key long")


def _originals(known: DataFrame) -> KeySet:
    """The first document of every distinct set, by a mark made of the set's key and the document's id."""
    firsts = known.where("size > 0").groupBy("key").agg(F.min("doc").alias("doc"))
    marks = firsts.select(F.col("key").bitwiseXOR(F.col("doc")).bitwiseXOR(F.shiftrightunsigned("doc", 26)).alias("mark"))
    return KeySet(marks, "mark", bits_for(known.count()))


def _new_sets(batches: Iterator[pa.RecordBatch], originals: KeySet) -> Iterator[tuple[np.ndarray, int]]:
    """Each distinct set once, with its key: at its first document, so that copies in other tasks do not count again."""
    seen = {0}
    for batch in batches:
        docs = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for first, grams, border in shingle_sets(batch.column(1)):
            keys, here = _set_keys(grams, border), docs[first : first + len(border) - 1]
            for k in np.flatnonzero(originals.holds(keys ^ here ^ (here >> np.uint64(26)))).tolist():
                if (key := int(keys[k])) not in seen:
                    seen.add(key)
                    yield grams[border[k] : border[k + 1]], key


def _gathered(parts: Iterator[tuple[np.ndarray, ...]], names: list[str], rows: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Batches of about ``rows`` rows from many small column pieces."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)
            held, size = [], 0
    if size:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)


def _shared_shingles(docs: DataFrame, originals: KeySet) -> DataFrame:
    """(shingle, sets) of the counted shingles in more than one set."""

    def low_half(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = ((grams[: np.searchsorted(grams, COUNTED)].view(np.int64),) for grams, _ in _new_sets(batches, originals))
        yield from _gathered(parts, ["shingle"])

    counted = docs.mapInArrow(low_half, "shingle long").groupBy("shingle").agg(F.count("*").alias("sets"))
    return counted.where("sets > 1")


def _first_shingles(docs: DataFrame, originals: KeySet, shared: KeySet, common: KeySet) -> DataFrame:
    """The index: (shingle, key, size, late) of the first shingles of every set that other sets may have.

    ``late`` marks shingles that are common or not counted, which come last in the order.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[np.ndarray, ...]]:
            for grams, key in _new_sets(batches, originals):
                n = len(grams)
                counted = np.searchsorted(grams, COUNTED)
                low = grams[:counted]
                low = low[shared.holds(low)]
                length = n - -(-PERCENT * n // 100) + 1 - (counted - len(low))  # its own shingles take the first places
                if length <= 0:
                    continue
                late = common.holds(low)
                early = low[~late][:length]
                rest = np.concatenate((low[late], grams[counted:]))[: length - len(early)]
                found = np.concatenate((early, rest)).view(np.int64)
                yield found, np.full(len(found), key, np.uint64).view(np.int64), np.full(len(found), n), np.arange(len(found)) >= len(early)

        yield from _gathered(parts(), ["shingle", "key", "size", "late"])

    return docs.mapInArrow(index, "shingle long, key long, size long, late boolean")


def _least_overlap(a: Column, b: Column) -> Column:
    """The overlap from which sets of these sizes are similar: 100 o >= PERCENT (a + b - o)."""
    return F.ceil(PERCENT * (a + b) / F.lit(100 + PERCENT))


def _pairs_by_position(index: DataFrame) -> DataFrame:
    """(a, b) of sets that share enough of their early first shingles."""
    early = index.where(~F.col("late")).select("shingle", "key", "size")
    other = early.select("shingle", F.col("key").alias("b"), F.col("size").alias("size_b"))
    near = (F.col("key") < F.col("b")) & (100 * F.least("size", "size_b") >= PERCENT * F.greatest("size", "size_b"))
    met = early.join(other, "shingle").where(near).groupBy(F.col("key").alias("a"), "b").agg(F.count("*").alias("met"), F.first("size").alias("size"), F.first("size_b").alias("size_b"))
    after_first = F.floor(PERCENT * F.greatest("size", "size_b") / F.lit(100)) + 1  # shingles behind the first ones, at most
    return met.where(F.col("met") >= _least_overlap(F.col("size"), F.col("size_b")) - after_first).select("a", "b")


def _groups(index: DataFrame) -> DataFrame:
    """(key, grouping) of the sets that share late first shingles, directly or through others."""
    late = index.where("late").select("shingle", "key")
    lists = late.groupBy("shingle").agg(F.min("key").alias("least"), F.count("*").alias("sets")).where("sets > 1")
    links = late.join(lists, "shingle").where("key <> least").select(F.col("key").alias("a"), F.col("least").alias("b")).distinct()
    return connected_components(links).select(F.col("node").alias("key"), F.col("component").alias("grouping"))


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc, key, grams) of the documents ``wanted`` (doc, key)."""
    chosen = KeySet(wanted, "doc")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(chosen.holds(batch.column(0).to_numpy(zero_copy_only=False))))
            for first, grams, border in shingle_sets(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[first : first + len(border) - 1], list_column(grams.view(np.int64), np.diff(border))], ["doc", "grams"])

    return docs.mapInArrow(sets, "doc long, grams array<long>").join(wanted, "doc").select("key", "grams")


def linked_in_blocks(one: list[np.ndarray], other: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Indices (i, j) of all similar pairs between two lists of sets.

    Only shingles in several sets count for an overlap. They are the columns
    of a matrix with a row per set, and the products of rows are the overlaps.
    """
    sizes = np.array([len(s) for s in [*one, *other]])
    shingles, column, times = np.unique(np.concatenate([*one, *other]), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    kept = times > 1
    number = np.cumsum(kept) - 1
    row, column = row[kept[column]], number[column[kept[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(one), len(other)), np.float32)
    for k in range(0, int(kept.sum()), _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [k, k + _COLUMNS_AT_ONCE])
        dense = np.zeros((len(sizes), min(_COLUMNS_AT_ONCE, int(kept.sum()) - k)), np.float32)
        dense[row[a:b], column[a:b] - k] = 1
        overlap += dense[: len(one)] @ dense[len(one) :].T
    union = sizes[: len(one), None] + sizes[None, len(one) :] - overlap
    return np.nonzero(100 * overlap.astype(np.float64) >= PERCENT * union)


def _spanning(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what all the given ones connect, one fewer than nodes in each component."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent.setdefault(up, up)
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        rx, ry = root(x), root(y)
        if rx != ry:
            parent[rx] = ry
            kept.append((x, y))
    return kept


def _links_in_groups(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b) links that connect the similar sets of each group.

    A group of any size is dealt into blocks of about BLOCK_SETS sets, and
    every pair of blocks is a unit of work of its own.
    """
    blocks = groups.groupBy("grouping").agg(F.ceil(F.count("*") / F.lit(BLOCK_SETS)).cast("int").alias("blocks"))
    dealt = groups.join(blocks, "grouping").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    cells = dealt.join(sets, "key").select(
        "grouping", "key", "grams", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")
    ).select("grouping", "key", "grams", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = table.column("key").to_numpy()
        grams = table.column("grams").combine_chunks()
        values, at = grams.values.to_numpy(), grams.offsets.to_numpy()
        sets_here = [values[i:j] for i, j in zip(at, at[1:])]
        in_low = table.column("block").to_numpy() == table.column("low").to_numpy()
        low = np.flatnonzero(in_low)
        high = low if table.column("low")[0] == table.column("high")[0] else np.flatnonzero(~in_low)
        if not len(low) or not len(high):
            kept = []
        else:
            i, j = linked_in_blocks([sets_here[k] for k in low], [sets_here[k] for k in high])
            kept = _spanning(keys[low[i]], keys[high[j]])
        return pa.table({"a": pa.array([x for x, _ in kept], pa.int64()), "b": pa.array([y for _, y in kept], pa.int64())})

    return cells.groupBy("grouping", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id): documents linked by similar shingle sets, directly or through others.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. A null, empty or blank text has no shingles and no links. Rows
    with a null id are left out; rows that repeat an id must repeat the text
    too and give one row. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "jaccard-join")
    docs = whole_texts(docs).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    summaries(docs).distinct().write.parquet(f"{folder}/summaries")
    known = spark.read.parquet(f"{folder}/summaries")

    originals = _originals(known)
    _shared_shingles(docs, originals).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    common = shared.where(F.col("sets") >= COMMON)
    filters = [KeySet(keys, "shingle", bits_for(keys.count())) for keys in (shared, common)]
    _first_shingles(docs, originals, *filters).distinct().write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")

    _pairs_by_position(index).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    _groups(index).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).unionByName(groups.select("key")).distinct()
    wanted = known.join(keys, "key").groupBy("key").agg(F.min("doc").alias("doc"))
    wanted.write.parquet(f"{folder}/wanted")
    _sets_of(docs, spark.read.parquet(f"{folder}/wanted")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    both = pairs.join(sets.select(F.col("key").alias("a"), F.col("grams").alias("one")), "a").join(sets.select(F.col("key").alias("b"), F.col("grams").alias("other")), "b")
    overlap = F.size(F.array_intersect("one", "other"))
    similar = both.where(100 * overlap >= PERCENT * (F.size("one") + F.size("other") - overlap)).select("a", "b")
    components = connected_components(similar.unionByName(_links_in_groups(groups, sets)))

    named = known.join(components.withColumnRenamed("node", "key"), "key", "left").withColumn("class", F.coalesce("component", "key"))
    least = named.where("size > 0").groupBy("class").agg(F.min("doc").alias("least"), F.count("*").alias("docs")).where("docs > 1")
    return named.join(least, "class", "left").select(
        F.col("doc").alias(id_col), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.coalesce("least", "doc")).otherwise(F.col("doc")).alias("component_id")
    )


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near copies."""
    return near_duplicates(read_corpus(spark, folder, "documents"))
