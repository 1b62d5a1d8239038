"""Log-likelihood of documents under a recurrent language model of the corpus.

A word's probability is that of its class after all words before it in the
document, times the word's share of its class. The network predicts classes;
the shares come from exact word counts over all training documents.

The most frequent words have a class each, others share one with the words
that end alike. A discount taken from every known word of a class is the
probability of unknown ones.

Counts of frequent words, a table of fixed size, go to every task. All other
words of a document are joined with the counts of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import SPACED_WORD, lower_ascii, text_blocks, word_hashes, word_spans
from tidewater.llm.recurrent import END, Network, Trainer, log_probabilities, side_by_side
from tidewater.llm.tables import read_corpus, whole_texts
from tidewater.session import job_folder

SINGLE_WORDS = 31  # most frequent words with a class of their own
ENDINGS = 95  # most frequent word endings with a class
CLASSES = 1 + SINGLE_WORDS + ENDINGS + 1  # END first, all other words last
FREQUENT_WORDS = 1 << 19
SLOTS = 1 << 22
TRAINING_ROUNDS = 8  # each with its own share of the training documents
END_WORD = 1  # stands for the end of a text among the word hashes
STREAM_TOKENS = 1 << 21


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (first row, word hashes, word endings, borders of the rows' words)."""
    for first, _, data, offsets in text_blocks(texts):
        data = lower_ascii(data)
        starts, ends, border = word_spans(data, offsets, SPACED_WORD)
        before = np.where(ends - starts > 1, data[ends - 2], 0) if len(ends) else ends
        yield first, word_hashes(data, starts, ends), before.astype(np.int32) * 256 + data[ends - 1], border


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, times) over the column ``text``, with the end of each text as a word."""

    def added_up(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        words, endings, times = (np.concatenate(c) for c in zip(*held))
        word, at, same = np.unique(words, return_index=True, return_inverse=True)
        total = np.bincount(same, weights=times).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(endings[at]), pa.array(total)], ["word", "ending", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, words, endings, border in _words(batch.column(0)):
                texts = len(border) - 1
                held.append((words, endings, np.full(len(words), 1)))
                held.append((np.array([END_WORD], np.uint64), np.zeros(1, np.int32), np.array([texts])))
                size += len(words)
            if size >= STREAM_TOKENS:
                yield added_up(held)
                held, size = [], 0
        if held:
            yield added_up(held)

    counted = docs.select("text").mapInArrow(count, "word long, ending int, times long")
    return counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("times").alias("times")).where("times > 0")


@dataclass
class WordTable:
    """What every task knows of the words: a bounded table, and totals of each class."""

    tokens: int
    words: int
    discount: float
    frequent_words: np.ndarray  # hashes, the most frequent first, and their counts
    frequent_times: np.ndarray
    single: np.ndarray  # hashes of the words with a class of their own, ascending, and those classes
    single_class: np.ndarray
    class_of_ending: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    slots: np.ndarray | None = None

    def classes(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        found = self.class_of_ending[endings]
        if len(self.single):
            at = np.minimum(np.searchsorted(self.single, words), len(self.single) - 1)
            found = np.where(self.single[at] == words, self.single_class[at], found)
        return found

    def frequent(self, words: np.ndarray) -> np.ndarray:
        """Counts of the words in the table, 0 for all others."""
        if not len(self.frequent_words):
            return np.zeros(len(words), np.int64)
        if self.slots is None:  # each task builds its own; of two words in one slot the more frequent stays
            self.slots = np.zeros(SLOTS, np.int32)
            self.slots[(self.frequent_words & np.uint64(SLOTS - 1))[::-1]] = np.arange(len(self.frequent_words))[::-1]
        at = self.slots[words & np.uint64(SLOTS - 1)]
        return np.where(self.frequent_words[at] == words, self.frequent_times[at], 0)


def summarise(counts: DataFrame) -> WordTable:
    """Collect the frequent words and the totals of word endings: never more than a fixed number of rows."""
    tokens, words, once, twice = counts.agg(F.sum("times"), F.count("*"), F.count(F.when(F.col("times") == 1, 1)), F.count(F.when(F.col("times") == 2, 1))).first()
    top = counts.select("word", "ending", "times").orderBy(F.desc("times"), "word").limit(FREQUENT_WORDS).toArrow()
    hashes, ending, times = (top.column(c).to_numpy() for c in ("word", "ending", "times"))
    hashes = hashes.astype(np.int64).view(np.uint64)

    word_rows = np.flatnonzero(hashes != END_WORD)[:SINGLE_WORDS]
    ending_tokens, ending_words = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
    for code, total, kinds in counts.where(F.col("word") != END_WORD).groupBy("ending").agg(F.sum("times"), F.count("*")).toLocalIterator():
        ending_tokens[code], ending_words[code] = total, kinds
    np.subtract.at(ending_tokens, ending[word_rows], times[word_rows])
    np.subtract.at(ending_words, ending[word_rows], 1)
    class_of_ending = np.full(1 << 16, CLASSES - 1, np.int16)
    class_of_ending[np.argsort(-ending_tokens, kind="stable")[:ENDINGS]] = np.arange(1 + SINGLE_WORDS, CLASSES - 1)
    class_tokens = np.bincount(class_of_ending, weights=ending_tokens, minlength=CLASSES)
    class_words = np.bincount(class_of_ending, weights=ending_words, minlength=CLASSES)
    class_tokens[1 : 1 + len(word_rows)], class_words[1 : 1 + len(word_rows)] = times[word_rows], 1
    class_tokens[END], class_words[END] = times[hashes == END_WORD].sum(), 1
    order = np.argsort(hashes[word_rows])
    return WordTable(
        tokens or 0, words, once / (once + 2 * twice) if once and twice else 0.5, hashes, times, hashes[word_rows][order], (order + 1).astype(np.int16), class_of_ending, class_tokens, class_words
    )


def _streams(batches: Iterator[pa.RecordBatch], table: WordTable, column: int) -> Iterator[np.ndarray]:
    """Class streams of many texts each."""
    parts, size = [], 0
    for batch in batches:
        for _, words, endings, border in _words(batch.column(column)):
            parts.append(np.insert(table.classes(words, endings), border[1:], END))
            size += len(parts[-1])
            if size >= STREAM_TOKENS:
                yield np.concatenate([np.zeros(1, np.int16), *parts])
                parts, size = [], 0
    if parts:
        yield np.concatenate([np.zeros(1, np.int16), *parts])


def training_shares(docs: DataFrame) -> list[DataFrame]:
    """The documents of each round: every one is in a single share, and copies of a text are spread over all.

    Documents without an id are dealt by their text.
    """
    dealt = F.pmod(F.xxhash64("doc", F.when(F.col("doc").isNull(), F.col("text"))), F.lit(TRAINING_ROUNDS))
    return [docs.where(dealt == turn) for turn in range(TRAINING_ROUNDS)]


def train(docs: DataFrame, table: WordTable) -> Network:
    """Adjust one network on all partitions at once and average the weights, round by round.

    Over all rounds the network learns from every document once.
    """
    net = Network.new((table.class_tokens + 0.5) / (table.class_tokens + 0.5).sum())
    for share in training_shares(docs):
        start = net

        def adjust(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer = Trainer(start.with_weights(start.flat()))
            tokens = 0
            for stream in _streams(batches, table, 0):
                trainer.learn(stream)
                tokens += len(stream)
            if tokens:
                yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([trainer.net.flat().astype(np.float64).tolist()])], ["tokens", "weights"])

        parts = share.select("text").mapInArrow(adjust, "tokens long, weights array<double>").select("tokens", F.posexplode("weights"))
        means = parts.groupBy("pos").agg((F.sum(F.col("col") * F.col("tokens")) / F.sum("tokens")).alias("weight")).collect()  # one row per weight
        if means:
            flat = np.zeros(len(means))
            for pos, weight in means:
                flat[pos] = weight
            net = start.with_weights(flat)
    return net


SCORES = "doc long, n_tokens long, n_known long, base double, score double, word long, times int, unknown double"


def _partial_scores(docs: DataFrame, table: WordTable, net: Network) -> DataFrame:
    """One row per document with what the task can tell, and one per other word whose count it must look up."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = np.log10(np.maximum(table.class_tokens, 1))
        held: list[tuple[np.ndarray, ...]] = []
        size = 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, words, endings, border in _words(batch.column(1)):
                held.append((ids[first : first + len(border) - 1], words, table.classes(words, endings), np.diff(border)))
                size += len(words)
                if size >= STREAM_TOKENS:
                    yield from _score_texts(held, table, net, share)
                    held, size = [], 0
        if held:
            yield from _score_texts(held, table, net, share)

    return docs.mapInArrow(score, SCORES)


def _score_texts(held: list[tuple[np.ndarray, ...]], table: WordTable, net: Network, share: np.ndarray) -> Iterator[pa.RecordBatch]:
    ids, words, classes, size = (np.concatenate(c) for c in zip(*held))
    stop = np.cumsum(size)
    stream = np.concatenate((np.zeros(1, np.int16), np.insert(classes, stop, END)))
    ends = stop + np.arange(1, len(stop) + 1)
    streams = int(np.clip(len(stream) // (size.max() + 1), 16, 1024))
    side, place = side_by_side(stream, ends, streams)
    by_class = log_probabilities(net, side).ravel()[place].astype(np.float64) / np.log(10)

    row = np.repeat(np.arange(len(ids)), size)
    count = table.frequent(words)
    seen = count > 0
    base, inner = np.log10(count + 1.0), np.where(seen, np.log10(np.maximum(count - table.discount, 1e-9)), 0) - share[classes]
    single = (classes > END) & (classes <= len(table.single))
    inner[single] = 0
    total = lambda values, of=row: np.bincount(of, weights=values, minlength=len(ids))
    whole = np.repeat(np.arange(len(ids)), size + 1)
    ended = table.class_tokens[END]
    rows = len(ids)
    none = pa.nulls(rows)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(ids), pa.array(size + 1), pa.array((total(seen) + (ended > 0)).astype(np.int64)), pa.array(total(base * seen) + np.log10(ended + 1)), pa.array(total(by_class, whole) + total(inner)),
            none.cast(pa.int64()), none.cast(pa.int32()), none.cast(pa.float64()),
        ],
        [part.split()[0] for part in SCORES.split(", ")],
    )
    other = np.flatnonzero(~seen)
    order = other[np.lexsort((words[other], row[other]))]
    new = np.flatnonzero(np.concatenate(([True], (words[order][1:] != words[order][:-1]) | (row[order][1:] != row[order][:-1])))) if len(order) else order
    at, times = order[new], np.diff(np.append(new, len(order)))
    unknown = np.log10(np.maximum(table.discount * table.class_words[classes[at]], 0.5))
    none = pa.nulls(len(at))
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids[row[at]]), *[none.cast(pa.int64())] * 2, *[none.cast(pa.float64())] * 2, pa.array(words[at].view(np.int64)), pa.array(times.astype(np.int32)), pa.array(unknown)],
        [part.split()[0] for part in SCORES.split(", ")],
    )


def score_documents(docs: DataFrame, held_out: str = "held_out", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score): log10 likelihoods of every text.

    The model learns from the rows whose boolean column ``held_out`` is not
    true. ``base_score`` is that of single words with one added to every
    count. A null or empty text has one token, its end. Ids must be unique:
    rows that share one, or have none, are scored as one document.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "language-model")
    docs = whole_texts(docs).select(F.col(id_col).cast("long").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    known = docs.where(~F.col("held_out"))
    count_words(known).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    table = summarise(counts)
    _partial_scores(docs.select("doc", "text"), table, train(known, table)).write.parquet(f"{folder}/partial")
    partial = spark.read.parquet(f"{folder}/partial")

    looked_up = partial.where("word is not null").join(counts.select("word", F.col("times").alias("count")), "word", "left")
    is_known = F.col("count").isNotNull()
    rare = looked_up.select(
        "doc",
        F.when(is_known, F.col("times")).otherwise(0).cast("long").alias("n_known"),
        (F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("base"),
        (F.col("times") * F.when(is_known, F.log10(F.col("count") - table.discount)).otherwise(F.col("unknown"))).alias("score"),
    )
    whole = partial.where("word is null").select("doc", "n_tokens", "n_known", "base", "score")
    scored = whole.unionByName(rare.withColumn("n_tokens", F.lit(0).cast("long"))).groupBy("doc").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")))
    return scored.select(
        F.col("doc").alias(id_col),
        "n_tokens",
        "n_known",
        F.lit(table.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(table.tokens + table.words + 1))).alias("base_score"),
        "score",
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of six sevenths of them; the others show how well it generalises."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    scores = score_documents(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
