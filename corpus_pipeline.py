"""From raw documents to training tokens, in five stages.

Each stage takes all documents that the one before it kept and is written as
Parquet before the next one reads it, so a lost executor never repeats more
than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, decontamination, jaccard_join, language_id, repeated_passages
from tidewater.llm.tables import read_corpus
from tidewater.session import job_folder


def with_ids(docs: DataFrame) -> DataFrame:
    """Give each document without an id one of its own: above all others or, without room there, below.

    Later stages name the documents to drop or cut by id, so none may lack it.
    """
    row = F.monotonically_increasing_id()
    place, part = row.bitwiseAND((1 << 33) - 1), F.shiftright(row, 33)
    known = docs.select("doc_id", place.alias("place"), part.alias("part"))
    missing, low, high, places, parts = known.agg(F.count_if(F.col("doc_id").isNull()), F.min("doc_id"), F.max("doc_id"), F.max("place"), F.max("part")).first()
    if not missing:
        return docs
    low, high, room = low or 0, high or 0, (places + 1) * (parts + 1)
    number = place * (parts + 1) + part
    if high + room < 1 << 63:
        own = F.lit(high + 1).cast("long") + number
    elif low - room >= -1 << 63:
        own = F.lit(low - 1).cast("long") - number
    else:
        raise ValueError(f"no {room} free ids above {high} or below {low} for documents without one")
    return docs.withColumn("doc_id", F.coalesce("doc_id", own))


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in some language; a missing ``lang`` or ``doc_id`` is filled in.

    Documents without text or without any letter go.
    """
    found = with_ids(docs).withColumn("found", language_id.identify("text", language_id.learn_profiles(docs)))
    named = found.where(F.col("found.lang") != language_id.UNKNOWN).withColumn("lang", F.coalesce("lang", "found.lang"))
    return named.select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = jaccard_join.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in earlier documents; documents with nothing else in them go."""
    cut = docs.join(repeated_passages.repeated_ranges(docs), "doc_id", "left")
    kept = repeated_passages.without_ranges("text", "starts", "ends", whole_characters=True).cast("string")
    rest = cut.withColumn("text", kept).where(F.col("starts").isNull() | (F.trim("text") != ""))
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.find_items(docs, read_corpus(spark, sf_dir, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and a digest of the text that they decode to."""
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    encoded = bpe.encode(docs, ranks, decoded=True)
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("language", recognised_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; the result lists the tokens of those kept."""
    folder = job_folder(spark, "corpus-pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
