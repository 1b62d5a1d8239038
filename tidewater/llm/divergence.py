"""How sources differ in their words: an audit of a corpus's make-up.

For each language, the smoothed share of every common term in a source is
compared with its share in each other source, and in the whole language. Large
sums point to sources with a subject, style or defect of their own, and the
terms that a source overuses say which. Shares are whole numbers in billionths,
so results are exact and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.arrays import lower_ascii, text_blocks, word_spans
from tidewater.llm.tables import read_corpus, whole_texts
from tidewater.llm.term_counts import LETTERS, TermCounter
from tidewater.session import job_folder

LEAST_DOCS = 30
TOP_TERMS = 50
SMOOTHING = 5
# Sources that are compared in one task with each other, or with as many others.
SOURCE_BLOCK = 64
# Rows of term counts that one such task takes, about.
TASK_ROWS = 400_000
_COLUMNS = 1 << 14


def group_term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, cnt, docs) counted within each task; a row with a null term names each group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        counter = TermCounter()

        def rows(terms, group, cnt, texts) -> pa.RecordBatch:
            names = [pa.array(n, pa.string()).take(pa.array(group)) for n in zip(*groups)]
            return pa.RecordBatch.from_arrays([*names, terms, pa.array(cnt), pa.array(texts)], ["lang", "source", "term", "cnt", "docs"])

        for batch in batches:
            named = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            group = np.array([groups.setdefault(g, len(groups)) for g in named], np.int64)
            for first, end, data, offsets in text_blocks(batch.column(2)):
                data = lower_ascii(data)
                counter.add(data, *word_spans(data, offsets, LETTERS), group[first:end])
                if counter.full():
                    yield from (rows(*part) for part in counter.take())
        if groups:
            yield from (rows(*part) for part in counter.take())
            none = np.zeros(len(groups), np.int64)
            yield rows(pa.nulls(len(groups), pa.string()), np.arange(len(groups)), none, none)

    return docs.mapInArrow(count, "lang string, source string, term string, cnt bigint, docs bigint")


def common_terms(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Counts of the terms in at least ``least_docs`` documents of their language, per source.

    Columns are lang, source, term, cnt, lang_cnt (over all sources) and
    ``once``, true in one row of each term and language. Every (lang, source)
    also has a row without a term. One shuffle puts all rows of a term in one
    place; they are counted there before they are sorted.
    """
    found = group_term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("cnt").alias("cnt"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    found = found.select("*", F.sum("cnt").over(term).alias("lang_cnt"), F.sum("docs").over(term).alias("held_by"), (F.min("source").over(term) == F.col("source")).alias("once"))
    return found.where(F.col("term").isNull() | (F.col("held_by") >= least_docs)).select("lang", "source", "term", "cnt", "lang_cnt", "once")


def share(count: str, total: str) -> Column:
    """Smoothed share of a term in billionths, at least 1; 0 for a language without terms.

    Decimals keep the product exact beyond 64 bits.
    """
    product = f"cast({count} + {SMOOTHING} as decimal(20, 0)) * 1000000000"
    return F.expr(f"case when n_terms = 0 then 0 else 1 + ({product}) div ({total} + {SMOOTHING} * n_terms) end").cast("bigint")


def _block_distances(table: pa.Table) -> pa.Table:
    """Sums of absolute differences between the sources of two blocks, over the terms in the table."""
    number, own, none, block_of = (table[c].to_numpy() for c in ("number", "share", "absent", "block"))
    terms = table["term"].combine_chunks().dictionary_encode()
    sources, seen_at, row = np.unique(number, return_index=True, return_inverse=True)
    absent = np.zeros(len(sources), np.int64)
    absent[row] = none
    held = np.flatnonzero(~np.asarray(terms.is_null()))
    place = terms.indices.take(pa.array(held)).to_numpy()
    held = held[np.argsort(place, kind="stable")]
    place = np.sort(place, kind="stable")
    n_terms, total = len(terms.dictionary), np.zeros((len(sources), len(sources)), np.int64)
    for first in range(0, n_terms, _COLUMNS):
        low, high = np.searchsorted(place, (first, first + _COLUMNS))
        shares = np.repeat(absent[:, None], min(_COLUMNS, n_terms - first), axis=1)
        shares[row[held[low:high]], place[low:high] - first] = own[held[low:high]]
        for k in range(len(sources)):
            total[k] += np.abs(shares - shares[k]).sum(axis=1)
    # Two sources of the same block also meet where that block is compared with others: only one task counts them.
    a, b = table["a"][0].as_py(), table["b"][0].as_py()
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    block = block_of[seen_at]
    counted = (block[one] != block[other]) if a != b else np.ones(len(one), bool)
    one, other = one[counted], other[counted]
    columns = {"lang": pa.array([table["lang"][0].as_py()] * len(one), pa.string()), "number": sources[one], "other": sources[other], "apart": total[one, other], "terms": np.full(len(one), n_terms)}
    return pa.table(columns)


def source_distances(counts: DataFrame, groups: DataFrame, n_rows: int) -> DataFrame:
    """(lang, source, item, value): how far each source is from every other one of its language.

    ``groups`` has a number for each source of a language, and what share a
    term has that it lacks. Terms are dealt into shares of bounded size and
    sources into blocks, so no task holds all of either. Terms that neither
    block of sources holds add the same difference each.
    """
    shares = 1 + n_rows // TASK_ROWS
    blocks = Window.partitionBy("lang")
    groups = groups.withColumn("block", F.expr(f"number div {SOURCE_BLOCK}")).withColumn("last", F.max("block").over(blocks))
    present = counts.select("lang", "source", "term", "cnt").join(groups, ["lang", "source"])
    present = present.select("lang", "number", "block", "last", "absent", "term", share("cnt", "total").alias("share"), F.pmod(F.xxhash64("term"), F.lit(shares)).alias("part"))
    every = groups.select("lang", "number", "block", "last", "absent", F.lit(None).cast("string").alias("term"), F.col("absent").alias("share"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("part"))
    dealt = present.unionByName(every).withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    dealt = dealt.select("lang", F.least("block", "partner").alias("a"), F.greatest("block", "partner").alias("b"), "part", "block", "number", "absent", "term", "share")
    apart = dealt.groupBy("lang", "a", "b", "part").applyInArrow(_block_distances, "lang string, number bigint, other bigint, apart bigint, terms bigint")
    apart = apart.groupBy("lang", "number", "other").agg(F.sum("apart").alias("apart"), F.sum("terms").alias("terms"))
    named = groups.select("lang", "number", "source", "absent", "n_terms")
    others = groups.select("lang", F.col("number").alias("other"), F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    value = F.col("apart") + (F.col("n_terms") - F.col("terms")) * F.abs(F.col("absent") - F.col("other_absent"))
    return apart.join(named, ["lang", "number"]).join(others, ["lang", "other"]).select("lang", "source", "item", value.alias("value"))


def divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source is from the others of its language, and which terms it overuses most.

    ``docs`` has lang, source and text; a null counts as '' in each, and every
    row is a document. Returns lang, source, part, item, value and rank: in
    part ``pair`` every other source of the language with the sum of absolute
    differences of all common terms' shares, in part ``term`` the ``top_terms``
    terms whose share most exceeds that in the whole language. Ranks begin at 1
    with the largest value; equal values are in order of the item's bytes.
    """
    spark = docs.sparkSession
    docs = whole_texts(docs).select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    path = f"{job_folder(spark, 'divergence')}/terms"
    common_terms(docs, least_docs).write.parquet(path)
    counts = spark.read.parquet(path)
    held = counts.where("term is not null")
    langs = counts.groupBy("lang").agg(F.count_if(F.col("term").isNotNull() & F.col("once")).alias("n_terms"), F.sum("cnt").alias("lang_total"))
    groups = counts.groupBy("lang", "source").agg(F.sum("cnt").alias("total")).join(langs, "lang")
    groups = groups.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1).withColumn("absent", share("0", "total"))
    pairs = source_distances(held, groups, held.count())
    own = held.join(groups, ["lang", "source"]).withColumn("value", share("cnt", "total") - share("lang_cnt", "lang_total"))
    terms = own.where("cnt > 0 and value > 0").select("lang", "source", F.col("term").alias("item"), "value")
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked.alias("rank"))
    terms = terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", ranked.alias("rank")).where(F.col("rank") <= top_terms)
    return pairs.unionByName(terms)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of a stored corpus differ in their words: lang, source, part, item, value, rank."""
    return divergence(read_corpus(spark, folder, "documents"))
