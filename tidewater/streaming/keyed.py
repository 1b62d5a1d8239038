"""Jobs over message keys whose state outlives a trigger: current values, sessions, matches, a blocklist.

State is kept as parts (``tidewater.streaming.parts``): a trigger writes what its
own records add, and records that are read late change the result as if they
had been read in time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.functions.text import decode_utf8, split_tokens
from tidewater.functions.time import MICROS_PER_SECOND, batch_id, floor_div
from tidewater.operators.batches import running_agg
from tidewater.operators.intervals import merge_intervals, nearest_before
from tidewater.plans.messages import DEFAULT_TOPICS, RECORD_BATCH_SECONDS
from tidewater.session import job_folder
from tidewater.sources.streams import read_stream
from tidewater.sources.tables import RECORD_KEY
from tidewater.streaming.control import run_available
from tidewater.streaming.once import each_record_once
from tidewater.streaming.parts import KeyedState, SlotTable
from tidewater.streaming.sinks import overwrite_epoch, read_parts


def fold_records(stream: DataFrame, run: str, state: KeyedState, rows_of: Callable[[DataFrame], DataFrame]) -> DataStreamWriter:
    """Fold what ``rows_of`` makes of every trigger's new records into a state per key.

    The caller's functions are those of ``state`` (how rows combine) and
    ``rows_of`` (what a record contributes).
    """
    return each_record_once(stream, run, lambda records, epoch_id: state.add(rows_of(records), epoch_id))


def _subscribed(spark: SparkSession, folder: str, topics: Iterable[str]) -> DataFrame:
    return read_stream(spark, folder, "topic_records").where(F.col("topic").isin(list(topics)))


# ---------------------------------------------------------------- current values

LATEST = "topic string, partition int, key binary, offset bigint, timestamp timestamp, value binary, updates bigint"


def newest_of_key(rows: DataFrame) -> DataFrame:
    """The record with the largest offset of each key and partition, and how many there were. Tombstones stay."""
    newest = F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("newest")
    found = rows.groupBy("topic", "partition", "key").agg(newest, F.sum("updates").cast("bigint").alias("updates"))
    return found.select("topic", "partition", "key", "newest.*", "updates")


def latest_values(run: str) -> KeyedState:
    """The changelog of every key folded to its newest record; a key whose newest record has no value is deleted."""
    return KeyedState(f"{run}/latest", LATEST, newest_of_key)


def kafka_latest_by_key(spark: SparkSession, folder: str, topics: Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Current value of every message key: topic, partition, key, offset, timestamp, value_text, updates."""
    run = job_folder(spark, "kafka_latest_by_key")
    state = latest_values(run)
    keyed = lambda records: records.where("key is not null").withColumn("updates", F.lit(1).cast("bigint"))
    run_available(fold_records(_subscribed(spark, folder, topics), run, state, keyed), f"{run}/checkpoint")
    current = state.read(spark).where("value is not null")
    return current.select("topic", "partition", "key", "offset", "timestamp", decode_utf8("value").alias("value_text"), "updates")


# ---------------------------------------------------------------- sessions

SESSIONS = "key_text string, first_at timestamp, last_at timestamp, records bigint, tokens bigint"


def kafka_key_sessions(spark: SparkSession, folder: str, topics: Iterable[str] = DEFAULT_TOPICS, pause_seconds: float = 300) -> DataFrame:
    """Runs of a key's records without a pause of more than ``pause_seconds``: key_text, first_at, last_at, records, tokens."""
    run = job_folder(spark, "kafka_key_sessions")
    state = KeyedState(f"{run}/sessions", SESSIONS, lambda rows: merge_intervals(rows, ["key_text"], pause_seconds, ["records", "tokens"]))

    def instants(records: DataFrame) -> DataFrame:
        # Records of one key and instant become one row before any of them is ordered.
        tokens = F.coalesce(F.size(split_tokens(decode_utf8("value"))), F.lit(0))
        counted = records.where("key is not null").groupBy(decode_utf8("key").alias("key_text"), F.col("timestamp").alias("first_at"))
        return counted.agg(F.count(F.lit(1)).alias("records"), F.sum(tokens).cast("bigint").alias("tokens")).withColumn("last_at", F.col("first_at"))

    run_available(fold_records(_subscribed(spark, folder, topics), run, state, instants), f"{run}/checkpoint")
    return state.read(spark)


# ---------------------------------------------------------------- blocklist

KEY_BATCHES = "key_text string, batch_id bigint, records bigint"
ROUTED = "topic string, partition int, offset bigint, batch_id bigint, key_text string"


def kafka_key_blocklist(spark: SparkSession, folder: str, topics: Iterable[str] = DEFAULT_TOPICS, limit: int = 100) -> DataFrame:
    """Every record, and whether its key had sent more than ``limit`` records in earlier batches.

    The state holds each key's records per 3 s batch, so a record that is read
    late also counts in the decisions on later batches. Blocked records go to a
    folder of their own, ``routed/blocked=true`` below the run's. Returns topic,
    partition, offset, batch_id, key_text, seen and blocked; records without a
    key are never blocked.
    """
    run = job_folder(spark, "kafka_key_blocklist")
    counts = KeyedState(f"{run}/counts", KEY_BATCHES, lambda rows: rows.groupBy("key_text", "batch_id").agg(F.sum("records").cast("bigint").alias("records")))

    def count(records: DataFrame, epoch_id: int) -> None:
        named = records.select(*RECORD_KEY, batch_id("timestamp", RECORD_BATCH_SECONDS).alias("batch_id"), decode_utf8("key").alias("key_text"))
        overwrite_epoch(named, f"{run}/records", epoch_id)
        counts.add(named.where("key_text is not null").select("key_text", "batch_id", F.lit(1).cast("bigint").alias("records")), epoch_id)

    run_available(each_record_once(_subscribed(spark, folder, topics), run, count), f"{run}/checkpoint")
    before = running_agg(counts.read(spark), "batch_id", "records", "seen", ["key_text"], exclusive=True)
    seen = before.select("key_text", "batch_id", F.coalesce("seen", F.lit(0)).cast("bigint").alias("seen"))
    decided = read_parts(spark, f"{run}/records", ROUTED).join(seen, ["key_text", "batch_id"], "left")
    decided = decided.select(*RECORD_KEY, "batch_id", "key_text", "seen", F.coalesce(F.col("seen") > limit, F.lit(False)).alias("blocked"))
    decided.write.partitionBy("blocked").parquet(f"{run}/routed")
    return spark.read.schema(f"{ROUTED}, seen bigint, blocked boolean").parquet(f"{run}/routed")


# ---------------------------------------------------------------- matches between topics

SIDES = "original boolean, key binary, partition int, offset bigint, timestamp timestamp"
ORIGINAL = "struct<orig_timestamp: timestamp, orig_partition: int, orig_offset: bigint>"
MATCHES = f"partition int, offset bigint, timestamp timestamp, match {ORIGINAL}"


def best_match(rows: DataFrame) -> DataFrame:
    """The latest original found for each retried record, or none."""
    return rows.groupBy("partition", "offset").agg(F.max("timestamp").alias("timestamp"), F.max("match").alias("match"))


def match_retries(stream: DataFrame, run: str, originals: str, span_seconds: float) -> tuple[DataStreamWriter, KeyedState]:
    """Match records of the other topic to the latest earlier record of ``originals`` with their key.

    Each trigger opens the stored records around its own by time, and keeps
    what it finds for its own retries and through its own originals.
    """
    stored, matches = SlotTable(f"{run}/records", "slot", SIDES), KeyedState(f"{run}/matches", MATCHES, best_match)
    width = max(int(span_seconds * MICROS_PER_SECOND), 1)

    def match(records: DataFrame, epoch_id: int) -> None:
        own = records.select((F.col("topic") == originals).alias("original"), "key", "partition", "offset", "timestamp", floor_div(F.unix_micros("timestamp"), width).alias("slot"))
        slots = [row[0] for row in own.select("slot").distinct().collect()]
        near = sorted({s + k for s in slots for k in (-1, 0, 1)})
        both = own.drop("slot").withColumn("new", F.lit(True)).unionByName(stored.read(own.sparkSession, near, epoch_id).withColumn("new", F.lit(False)))
        partner = F.struct(F.struct(F.col("timestamp").alias("orig_timestamp"), F.col("partition").alias("orig_partition"), F.col("offset").alias("orig_offset")).alias("match"), F.col("new").alias("found_new"))
        keyed = both.where("key is not null")
        found = nearest_before(keyed, ["key"], "timestamp", F.col("original"), partner, ["partition", "offset"], span_seconds, "found")
        changed = found.where("new or found.found_new").select("partition", "offset", "timestamp", "found.match")
        without_key = own.where("key is null and not original").select("partition", "offset", "timestamp", F.lit(None).cast(ORIGINAL).alias("match"))
        matches.add(changed.unionByName(without_key), epoch_id)
        stored.add(own.where("key is not null"), slots, epoch_id)

    return each_record_once(stream, run, match), matches


def kafka_retry_match(spark: SparkSession, folder: str, originals: str = "wordstream", retries: str = "wordstream-retry", span_seconds: float = 600) -> DataFrame:
    """Every retried record with the latest original of its key from the span before it.

    Returns partition, offset, timestamp, orig_partition, orig_offset,
    orig_timestamp and wait_ms, the last four NULL without a match.
    """
    run = job_folder(spark, "kafka_retry_match")
    writer, matches = match_retries(_subscribed(spark, folder, [originals, retries]), run, originals, span_seconds)
    run_available(writer, f"{run}/checkpoint")
    wait = F.unix_micros("timestamp") - F.unix_micros("match.orig_timestamp")
    return matches.read(spark).select("partition", "offset", "timestamp", "match.orig_partition", "match.orig_offset", "match.orig_timestamp", floor_div(wait, 1000).alias("wait_ms"))
