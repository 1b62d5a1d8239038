"""Ranked lexical search: the best documents for each of many queries.

Documents are scored with integer BM25, so results are equal on every machine.
One pass over the texts keeps, for each document, how often the queries' terms
occur in it. A second pass works on blocks of those documents: for each query,
bitmaps of its terms give every document a mask of the terms that it holds.
Documents with equal masks share a highest possible score, so whole masks are
taken in falling order of that score, until no mask left can reach the best
documents found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.arrays import ALNUM_WORD, list_column, lower_ascii, text_blocks, word_hashes, word_spans
from tidewater.llm.tables import read_corpus, whole_texts
from tidewater.session import job_folder

TOP = 10
# Bytes of query text that are sent to every task at once; more queries are searched in several turns.
QUERY_BYTES = 2 << 20
# Cells (query terms times documents) that one block may have.
BLOCK_CELLS = 1 << 23
# Tasks' best documents are merged in this many shares per query before the last merge.
SHARES = 64


@dataclass(frozen=True)
class Queries:
    """Queries as term numbers, with how often each term stands in the query."""

    hashes: np.ndarray  # of the distinct terms, ascending; a term's number is its place
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        found = [np.zeros(0, np.uint64) for _ in texts]
        for first, end, data, offsets in text_blocks(pa.array(texts, pa.string())):
            hashes, range_of = term_hashes(data, offsets)
            for k in range(first, end):
                found[k] = hashes[range_of[k - first] : range_of[k - first + 1]]
        distinct = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
        counted = [np.unique(np.searchsorted(distinct, f), return_counts=True) for f in found]
        return cls(distinct, [c[0] for c in counted], [c[1] for c in counted])


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the terms in a block of texts, and each text's range among them."""
    data = lower_ascii(data)
    starts, ends, range_of = word_spans(data, offsets, ALNUM_WORD)
    return word_hashes(data, starts, ends), range_of


def query_term_counts(docs: DataFrame, queries: Queries) -> DataFrame:
    """(id, n, terms, counts): each document's number of terms, and its counts of the queries' terms."""
    known = queries.hashes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                hashes, range_of = term_hashes(data, offsets)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = np.flatnonzero(known[place] == hashes)
                row = np.searchsorted(range_of, hit, side="right") - 1
                pairs, counts = np.unique(row * len(known) + place[hit], return_counts=True)
                sizes = np.bincount(pairs // len(known), minlength=end - first)
                columns = [
                    batch.column(0)[first:end],
                    pa.array(np.diff(range_of)),
                    list_column((pairs % len(known)).astype(np.int32), sizes),
                    list_column(counts.astype(np.int64), sizes),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "id bigint, n bigint, terms array<int>, counts array<bigint>")


def term_weight(n_docs: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def impacts(sizes: np.ndarray, counts: np.ndarray, per_doc: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What one unit of weight adds to a document's score, for every (document, term) count."""
    length = np.array([25 + 75 * n * n_docs // n_terms for n in sizes.tolist()], np.int64)  # Python's integers do not overflow
    return 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, per_doc))


def best_of_block(ids: np.ndarray, gains: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge a block's best documents for one query into ``best``, its (scores, ids) so far.

    ``gains`` holds what each query term (row) adds to each document (column)
    per unit of weight. Scores fall; equal scores are in order of id.
    """
    held = np.packbits(gains > 0, axis=0).T
    masks = np.zeros((len(ids), -(-held.shape[1] // 8) * 8), np.uint8)
    masks[:, : held.shape[1]] = held
    masks = masks.view(np.uint64)
    distinct, mask_of = np.unique(masks[:, 0] if masks.shape[1] == 1 else masks, axis=0, return_inverse=True)
    bits = np.unpackbits(distinct.reshape(len(distinct), -1).view(np.uint8), axis=1)[:, : len(weights)]
    highest = bits.astype(np.int64) @ (weights * gains.max(axis=1))
    reach = highest[mask_of.ravel()]
    order = np.argsort(-reach, kind="stable")
    reach = reach[order]
    done, step = 0, 4 * top
    while done < len(order):
        least = max(int(best[0][top - 1]) if len(best[0]) == top else 1, 1)
        end = min(done + step, int(np.searchsorted(-reach, -least, side="right")))
        if end <= done:
            break
        # Documents of one mask stay together: all of them can reach the same score.
        end = int(np.searchsorted(-reach, -reach[end - 1], side="right"))
        some = order[done:end]
        scores = weights @ gains[:, some]
        some, scores = some[scores >= least], scores[scores >= least]
        scores, names = np.concatenate((best[0], scores)), np.concatenate((best[1], ids[some]))
        first = np.lexsort((names, -scores))[:top]
        best = scores[first], names[first]
        done, step = end, 2 * step
    return best


def best_documents(counted: DataFrame, queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """(query, id, score): the ``top`` documents of every task for each query."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.terms]
        step = max(BLOCK_CELLS // max(len(weights), 1), 64)
        for whole in batches:
            for first in range(0, whole.num_rows, step):
                batch = whole.slice(first, step)
                ids, terms = batch.column(0).to_numpy(), batch.column(2)
                per_doc = np.diff(terms.offsets.to_numpy())
                counts = batch.column(3).flatten().to_numpy()
                gains = np.zeros((len(weights), len(ids)), np.int32)  # below 1,000,000 each
                gains[terms.flatten().to_numpy(), np.repeat(np.arange(len(ids)), per_doc)] = impacts(batch.column(1).to_numpy(), counts, per_doc, n_docs, n_terms)
                for k, (own, times) in enumerate(zip(queries.terms, queries.repeats)):
                    if len(own):
                        best[k] = best_of_block(ids, gains[own], weights[own] * times, best[k], top)
        sizes = [len(scores) for scores, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(np.concatenate([b[1] for b in best])), pa.array(np.concatenate([b[0] for b in best]))],
            ["query", "id", "score"],
        )

    return counted.where("id is not null").mapInArrow(rank, "query bigint, id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents of every item: (item_id, rank, doc_id, score), best first from rank 1.

    Terms are runs of digits, ASCII letters in any case, and characters beyond
    ASCII. Documents that share no term of weight with an item are not
    listed, so an item may have fewer documents or none. Equal scores are in
    order of ``doc_id``, an integer column. A null text has no terms. A
    document without an id counts in the statistics, but is not listed;
    repeated rows are listed each. Equal rows of ``items`` are one item, and
    rows that share only the id are ranked each. Terms are compared by 64-bit
    hashes. Queries go to the tasks in portions of ``QUERY_BYTES``.
    """
    spark = docs.sparkSession
    docs = whole_texts(docs).select(F.col(doc_id).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id).alias("item"), F.col(text_col).alias("text")).distinct()
    portions = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = [_search_portion(spark, docs, items.where(F.pmod(F.xxhash64("item", "text"), F.lit(portions)) == k), top) for k in range(portions)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select(F.col("item").alias(item_id), "rank", F.col("id").alias(doc_id), "score")


def _search_portion(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    rows = items.collect()
    queries = Queries.of([row["text"] for row in rows])
    names = spark.createDataFrame([(k, row["item"]) for k, row in enumerate(rows)], f"query bigint, item {items.schema['item'].dataType.simpleString()}")
    none = names.select("item", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")).limit(0)
    if not len(queries.hashes):
        return none
    path = f"{job_folder(spark, 'search')}/terms"
    query_term_counts(docs, queries).write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not n_docs:
        return none
    held_by = np.zeros(len(queries.hashes), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[term] = df
    weights = np.array([term_weight(n_docs, df) for df in held_by.tolist()], np.int64)
    best = best_documents(counted, queries, weights, n_docs, n_terms, top).withColumn("share", F.spark_partition_id() % SHARES)
    order = [F.desc("score"), F.col("id")]
    for keys in (["query", "share"], ["query"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return best.join(F.broadcast(names), "query").select("item", "rank", "id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that are closest in words to each benchmark item: item_id, rank, doc_id, score."""
    return search(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
