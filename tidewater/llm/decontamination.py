"""Benchmark decontamination with Aho-Corasick automata.

Test items are normalised to lower-case words and cut into windows of ten
words. All windows of all items form one automaton, which reads each
document's normalised text once; the words it finds are traced back to their
bytes in the original text. A test set whose automaton would not fit a worker
is searched for in several turns, each with some of the windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import ALNUM_WORD, list_column, lower_ascii, ranges_to_mask, text_blocks, word_spans
from tidewater.llm.tables import read_corpus, whole_texts
from tidewater.session import job_folder

WINDOW_WORDS = 10
# Bytes of windows in one automaton, which takes about 45 times as many in memory.
PATTERN_BYTES = 4 << 20
_BLANK = 0x20

_automata: dict[int, ahocorasick.Automaton] = {}


def normalised(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each text as `` word word ... `` with single blanks; between texts stand two.

    Patterns have single blanks, so none matches across two texts.
    """
    texts = len(offsets) - 1
    row = np.repeat(np.arange(texts), np.diff(offsets))
    padded = np.full(len(data) + 2 * texts, _BLANK, np.uint8)
    padded[np.arange(len(data)) + 2 * row + 1] = np.where(ALNUM_WORD[data], data, _BLANK)
    keep = padded != _BLANK
    keep[1:] |= padded[:-1] != _BLANK
    keep[offsets[:-1] + 2 * np.arange(texts)] = True
    return padded[keep]


def item_windows(text: str | None, words: int = WINDOW_WORDS) -> set[bytes]:
    """The item's windows as patterns; an item with fewer words is one window, one without words has none."""
    data = lower_ascii(np.frombuffer((text or "").encode(), np.uint8))
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), ALNUM_WORD)
    found = [data[a:b].tobytes() for a, b in zip(starts, ends)]
    return {b" " + b" ".join(found[k : k + words]) + b" " for k in range(max(len(found) - words + 1, min(len(found), 1)))}


def _automaton(patterns: dict[bytes, list[int]]) -> ahocorasick.Automaton | None:
    """Built once per Python worker. Bytes are given as Latin-1 text, so positions count bytes."""
    if not patterns:
        return None
    key = hash(frozenset((p, *k) for p, k in patterns.items()))
    if key not in _automata:
        _automata.clear()
        automaton = ahocorasick.Automaton()
        for pattern, items in patterns.items():
            automaton.add_word(pattern.decode("latin-1"), (pattern.count(b" ") - 1, items))
        automaton.make_automaton()
        _automata[key] = automaton
    return _automata[key]


def _patterns(items: DataFrame, words: int, turn: int, turns: int) -> tuple[list[object], dict[bytes, list[int]]]:
    """Ids of the items, and of each window that this turn searches for the places of its items among them."""
    names, patterns = [], {}
    for row in items.toLocalIterator():
        known = len(names)
        for window in item_windows(row["text"], words):
            if turns == 1 or zlib.crc32(window) % turns == turn:
                if known == len(names):
                    names.append(row["id"])
                patterns.setdefault(window, []).append(known)
    return names, patterns


def _hits(data: np.ndarray, offsets: np.ndarray, range_of: np.ndarray, names: list[object], automaton: ahocorasick.Automaton | None) -> tuple[np.ndarray, list[set]]:
    """Which words of a block lie in a window, and the items found in each text."""
    found: list[set] = [set() for _ in offsets[1:]]
    if automaton is None:
        return np.zeros(range_of[-1], bool), found
    text = normalised(data, offsets)
    word_ends = np.flatnonzero((text[1:] == _BLANK) & (text[:-1] != _BLANK)) + 1  # the blank after each word
    matches = [(at, n, which) for at, (n, which) in automaton.iter(text.tobytes().decode("latin-1"))]
    last = np.searchsorted(word_ends, np.array([m[0] for m in matches], np.int64))
    length = np.array([m[1] for m in matches], np.int64)
    row = np.searchsorted(range_of, last, side="right") - 1
    for k, (_, _, which) in zip(row.tolist(), matches):
        found[k].update(names[i] for i in which)
    return ranges_to_mask(last - length + 1, last + 1, int(range_of[-1])), found


def _runs(hit: np.ndarray, range_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last words of the maximal runs of hit words, which end with their text, and each run's text."""
    edge = np.zeros(len(hit) + 1, bool)
    edge[range_of] = True
    first = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate(([False], hit[:-1]))))
    last = np.flatnonzero(hit & (edge[1:] | ~np.concatenate((hit[1:], [False]))))
    return first, last, np.searchsorted(range_of, first, side="right") - 1


def _report(ids: pa.Array, hit: np.ndarray, items: pa.Array, spans: tuple[np.ndarray, np.ndarray, np.ndarray], offsets: np.ndarray) -> pa.RecordBatch:
    starts, ends, range_of = spans
    first, last, of_run = _runs(hit, range_of)
    runs, base, hits = np.bincount(of_run, minlength=len(ids)), offsets[of_run], np.concatenate(([0], np.cumsum(hit)))
    columns = [
        ids, pa.array(np.diff(range_of)), pa.array(np.diff(hits[range_of])), items,
        list_column((starts[first] - base).astype(np.int32), runs), list_column((ends[last] - base).astype(np.int32), runs),
    ]
    return pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_hit", "item_ids", "span_starts", "span_ends"])


def find_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text", words: int = WINDOW_WORDS) -> DataFrame:
    """Where test items occur: (doc_id, n_words, n_hit, item_ids, span_starts, span_ends), one row per document.

    A word is hit if it lies in any occurrence of a window. Spans are the
    maximal runs of hit words, in bytes of the original text. Null and empty
    texts have no words. Item ids may repeat; a null id names no item, but its
    text still counts. Windows go to every task in turns of at most about
    ``PATTERN_BYTES``, so test sets may have any size.
    """
    item_type = "string" if items.schema[item_id].dataType.simpleString() == "string" else "bigint"
    kind = pa.list_(pa.string() if item_type == "string" else pa.int64())
    found_type = f"array<{item_type}>"
    schema = f"id {docs.schema[doc_id].dataType.simpleString()}, n_words bigint, n_hit bigint, item_ids {found_type}, span_starts array<int>, span_ends array<int>"
    docs = whole_texts(docs).select(F.col(doc_id).alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id).alias("id"), F.col(text_col).alias("text"))
    turns = 1 + words * (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PATTERN_BYTES
    if turns > 1:
        return _find_in_turns(docs, items, words, turns, schema, found_type, kind).withColumnRenamed("id", doc_id)
    names, patterns = _patterns(items, words, 0, 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(patterns)
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                data = lower_ascii(data)
                spans = word_spans(data, offsets, ALNUM_WORD)
                hit, found = _hits(data, offsets, spans[2], names, automaton)
                named = pa.array([sorted(x for x in f if x is not None) for f in found], kind)
                yield _report(batch.column(0)[first:end], hit, named, spans, offsets)

    return docs.mapInArrow(scan, schema).withColumnRenamed("id", doc_id)


def _find_in_turns(docs: DataFrame, items: DataFrame, words: int, turns: int, schema: str, found_type: str, kind: pa.DataType) -> DataFrame:
    """Each turn stores the runs of hit words in the texts that have any; the report joins them to the documents.

    Texts are named by two digests, so equal texts share what was found.
    """
    path = f"{job_folder(docs.sparkSession, 'decontamination')}/hits"
    docs = docs.withColumn("key", F.struct(F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two")))
    found_schema = f"one bigint, two bigint, items {found_type}, firsts array<int>, lasts array<int>"

    def scan_with(names: list[object], patterns: dict[bytes, list[int]]):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(patterns)
            for batch in batches:
                for first, end, data, offsets in text_blocks(batch.column(2)):
                    data = lower_ascii(data)
                    range_of = word_spans(data, offsets, ALNUM_WORD)[2]
                    hit, found = _hits(data, offsets, range_of, names, automaton)
                    begins, lasts, of_run = _runs(hit, range_of)
                    runs = np.bincount(of_run, minlength=end - first)
                    some = pa.array(runs > 0)
                    base = range_of[of_run]
                    columns = [
                        batch.column(0)[first:end], batch.column(1)[first:end], pa.array([sorted(x for x in f if x is not None) for f in found], kind),
                        list_column((begins - base).astype(np.int32), runs), list_column((lasts - base).astype(np.int32), runs),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["one", "two", "items", "firsts", "lasts"]).filter(some)

        return scan

    for turn in range(turns):
        found = docs.select("key.one", "key.two", "text").mapInArrow(scan_with(*_patterns(items, words, turn, turns)), found_schema)
        found.dropDuplicates(["one", "two"]).write.mode("append").parquet(path)
    hits = docs.sparkSession.read.schema(found_schema).parquet(path).groupBy(F.struct("one", "two").alias("key")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.flatten(F.collect_list("firsts")).alias("firsts"), F.flatten(F.collect_list("lasts")).alias("lasts")
    )

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                spans = word_spans(lower_ascii(data), offsets, ALNUM_WORD)
                part = batch.slice(first, end - first)
                base = np.repeat(spans[2][:-1], np.diff(part.column(3).offsets.to_numpy()))
                hit = ranges_to_mask(part.column(3).flatten().to_numpy() + base, part.column(4).flatten().to_numpy() + base + 1, len(spans[0]))
                yield _report(part.column(0), hit, part.column(2), spans, offsets)

    none = lambda column: F.coalesce(column, F.array().cast(hits.schema[column].dataType)).alias(column)
    return docs.join(hits, "key", "left").select("id", "text", none("items"), none("firsts"), none("lasts")).mapInArrow(report, schema)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark, and a digest of the items found."""
    found = find_items(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
