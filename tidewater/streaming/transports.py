"""One word count over several transports: a text feed, raw connections and message topics.

The transports are one streaming query. Each keeps its own position in the
query's checkpoint, so one that has no data does not hold up the others.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.functions.text import decode_utf8
from tidewater.functions.time import batch_id
from tidewater.operators.words import word_count
from tidewater.plans.messages import DEFAULT_TOPICS
from tidewater.plans.receiver import receiver_lines_of, take_inner_lines
from tidewater.session import job_folder
from tidewater.sources.streams import read_stream
from tidewater.streaming.control import run_available
from tidewater.streaming.jobs import LINE_BATCH_SECONDS
from tidewater.streaming.once import each_once
from tidewater.streaming.sinks import overwrite_epoch, read_parts

FEED, RECEIVER, TOPIC = "feed", "receiver", "topic"
# What identifies a row among all transports; rows equal in it are copies.
ROW_KEY = ("transport", "origin", "shard", "place")
COUNTS = "transport string, batch_id bigint, word string, cnt bigint"
CHUNK_ENDS = "conn_id string, chunk_seq bigint, endpoint string, received_at timestamp, payload binary"


def _rows(stream: DataFrame, transport: str, origin: str, shard: str, place: str, at: str, data: str) -> DataFrame:
    """A transport's rows in the common form: the columns of ``ROW_KEY``, their time and their bytes."""
    columns = {"origin": f"cast({origin} as string)", "shard": f"cast({shard} as int)", "place": f"cast({place} as bigint)", "at": at, "data": f"cast({data} as binary)"}
    return stream.select(F.lit(transport).alias("transport"), *(F.expr(e).alias(name) for name, e in columns.items()))


def all_transports(lines: DataFrame, chunks: DataFrame, records: DataFrame) -> DataFrame:
    """The three streams as one: a row is a line, a chunk of a connection's bytes, or a record's value."""
    feed = _rows(lines, FEED, "''", "0", "line_id", "arrived_at", "line")
    received = _rows(chunks, RECEIVER, "conn_id", "0", "chunk_seq", "received_at", "payload")
    messages = _rows(records, TOPIC, "topic", "partition", "offset", "timestamp", "value")
    return feed.unionByName(received).unionByName(messages)


def _count(lines: DataFrame) -> DataFrame:
    """Words per transport and batch of lines with their time."""
    return word_count(lines.withColumn("batch_id", batch_id("at", LINE_BATCH_SECONDS)), keys=("transport", "batch_id"))


def count_transports(stream: DataFrame, run: str) -> DataStreamWriter:
    """Count the words of every trigger's rows, below ``run/counts``.

    Lines that may continue in another chunk of their connection wait below
    ``run/ends``, as that chunk may come in any later trigger.
    """

    def write(rows: DataFrame, epoch_id: int) -> None:
        whole = rows.where(F.col("transport") != RECEIVER).select("transport", "at", decode_utf8("data").alias("line"))
        chunks = rows.where(F.col("transport") == RECEIVER).select(
            F.col("origin").alias("conn_id"), F.col("place").alias("chunk_seq"), F.lit(None).cast("string").alias("endpoint"),
            F.col("at").alias("received_at"), F.col("data").alias("payload"),
        )
        cut = take_inner_lines(chunks)
        inner = cut.select(F.lit(RECEIVER).alias("transport"), F.col("received_at").alias("at"), F.explode("inner").alias("line"))
        overwrite_epoch(_count(whole.unionByName(inner)), f"{run}/counts", epoch_id)
        overwrite_epoch(cut.drop("inner"), f"{run}/ends", epoch_id)

    return each_once(stream, run, ROW_KEY, "at", write)


def read_transport_counts(spark: SparkSession, run: str) -> DataFrame:
    """Words per batch over all transports, and from each: batch_id, word, cnt, feed_cnt, receiver_cnt, topic_cnt."""
    joined = receiver_lines_of(read_parts(spark, f"{run}/ends", CHUNK_ENDS))
    ends = _count(joined.select(F.lit(RECEIVER).alias("transport"), F.col("received_at").alias("at"), "line"))
    counts = read_parts(spark, f"{run}/counts", COUNTS).unionByName(ends)
    of = lambda transport: F.sum(F.when(F.col("transport") == transport, F.col("cnt")).otherwise(0)).cast("bigint").alias(f"{transport}_cnt")
    return counts.groupBy("batch_id", "word").agg(F.sum("cnt").cast("bigint").alias("cnt"), of(FEED), of(RECEIVER), of(TOPIC))


def unified_word_count(spark: SparkSession, folder: str, topics: Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Word count per 3 s batch over the line feed, the receivers' connections and the subscribed topics together."""
    run = job_folder(spark, "unified_word_count")
    records = read_stream(spark, folder, "topic_records").where(F.col("topic").isin(list(topics)))
    stream = all_transports(read_stream(spark, folder, "line_feed"), read_stream(spark, folder, "receiver_chunks"), records)
    run_available(count_transports(stream, run), f"{run}/checkpoint")
    return read_transport_counts(spark, run)
