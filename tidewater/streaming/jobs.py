"""Structured Streaming jobs: landing, running totals, snapshot merges, sensor export, graceful stop.

Each job reads its input as a stream with a fixed schema, keeps its offsets
and state in a checkpoint folder under the session's ``spark.checkpoint.dir``,
and writes through ``foreachBatch`` sinks that a retried micro-batch cannot
double. The functions of ``(spark, folder)`` run the job over the stored
tables in ``folder`` until every row has been processed and return what the
job wrote, read back as a DataFrame.

Rows may come in any order and any number of portions. Every line or record
counts once (``tidewater.streaming.once``), and each trigger stores only what
its own rows add; totals are summed when they are read. A trigger's cost
therefore does not grow with the age of the stream.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.functions.text import decode_utf8, is_valid_utf8
from tidewater.functions.time import batch_id, floor_div
from tidewater.operators.words import pair_with_one, split_words
from tidewater.plans.messages import DEFAULT_TOPICS, METRICS_TOPIC, landed_records, metrics_quarantine, parse_metrics
from tidewater.plans.sensor import EXPORTER_READING, EXPORTER_TS
from tidewater.session import job_folder
from tidewater.sources.streams import drop_filters, land_drop, read_stream, time_cuts
from tidewater.sources.tables import RECORD_KEY, read_lines, read_sensor
from tidewater.streaming.control import run_available, run_until_marker
from tidewater.streaming.delivery import PartitionWriter, TableFiles, deliver_once
from tidewater.streaming.once import each_line_once, each_record_once
from tidewater.streaming.parts import KeyedState
from tidewater.streaming.sinks import EPOCH, FileTarget, SnapshotTable, computed_once, overwrite_epoch, preview, read_partitions, read_parts, summed_parts

# Micro-batch interval of the line jobs, in seconds.
LINE_BATCH_SECONDS = 3
# Reason recorded for a quarantined line without text.
NULL_LINE = "null_line"
# Reason recorded for a quarantined record whose key or value is not valid UTF-8.
INVALID_UTF8 = "invalid_utf8"

LANDED_LINES = "line_id bigint, source string, conn_id bigint, seq int, sent_at timestamp, arrived_at timestamp, line string, batch_id bigint"
LANDED_RECORDS = "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key_text string, value_text string, valid boolean"


def _snapshot_or_empty(spark: SparkSession, table: SnapshotTable, schema: str) -> DataFrame:
    got = table.read(spark, schema=schema)
    return spark.createDataFrame([], schema) if got is None else got


# ---------------------------------------------------------------- landing


def utf8_valid_record() -> F.Column:
    """True when neither the key nor the value holds invalid UTF-8 (NULL counts as valid)."""
    return F.coalesce(is_valid_utf8("key"), F.lit(True)) & F.coalesce(is_valid_utf8("value"), F.lit(True))


def land_lines(stream: DataFrame, run: str) -> DataStreamWriter:
    """Land every line once below ``run/landed`` by arrival hour; NULL lines go to ``run/quarantine`` with a reason."""

    def write(lines: DataFrame, epoch_id: int) -> None:
        lines = lines.withColumn("batch_id", batch_id("arrived_at", LINE_BATCH_SECONDS))
        full = lines.where(F.col("line").isNotNull()).withColumn("arrival_hour", F.date_format("arrived_at", "yyyy-MM-dd-HH"))
        overwrite_epoch(full, f"{run}/landed", epoch_id, ["arrival_hour"])
        overwrite_epoch(lines.where(F.col("line").isNull()).withColumn("reason", F.lit(NULL_LINE)), f"{run}/quarantine", epoch_id)

    return each_line_once(stream, run, write)


def land_line_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Land the line stream once per line_id; returns the landed table."""
    run = job_folder(spark, "land_line_feed")
    run_available(land_lines(read_stream(spark, folder, "line_feed"), run), f"{run}/checkpoint")
    return read_parts(spark, f"{run}/landed", LANDED_LINES)


def land_records(stream: DataFrame, run: str) -> DataStreamWriter:
    """Land every record once below ``run/landed`` by topic, decoded; invalid UTF-8 also goes to ``run/quarantine`` raw."""

    def write(recs: DataFrame, epoch_id: int) -> None:
        overwrite_epoch(landed_records(recs), f"{run}/landed", epoch_id, ["topic"])
        overwrite_epoch(recs.where(~utf8_valid_record()).withColumn("reason", F.lit(INVALID_UTF8)), f"{run}/quarantine", epoch_id)

    return each_record_once(stream, run, write)


def land_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Land every record of all topics once, with decoded text; returns the landed table."""
    run = job_folder(spark, "land_topic_records")
    run_available(land_records(read_stream(spark, folder, "topic_records"), run), f"{run}/checkpoint")
    return read_parts(spark, f"{run}/landed", LANDED_RECORDS)


# ---------------------------------------------------------------- running totals


def word_totals(run: str, keys: Sequence[str] = ()) -> KeyedState:
    """Word totals since the start, per ``keys`` (text columns) if any."""
    schema = ", ".join([*(f"{key} string" for key in keys), "word string", "cnt bigint"])
    return KeyedState(f"{run}/counts", schema, lambda rows: rows.groupBy(*keys, "word").agg(F.sum("cnt").cast("bigint").alias("cnt")))


def running_counts(stream: DataFrame, run: str, keys: Sequence[str] = ()) -> DataStreamWriter:
    """Add each trigger's words to the totals, then emit every known word's total to the snapshot ``run/totals``."""
    totals, emitted = word_totals(run, keys), SnapshotTable(f"{run}/totals")

    def write(lines: DataFrame, epoch_id: int) -> None:
        totals.add(pair_with_one(split_words(lines, keep=list(keys), pos=None)), epoch_id)
        emitted.write(totals.read(lines.sparkSession), epoch_id)

    return each_line_once(stream, run, write)


def emitted_totals(spark: SparkSession, run: str, keys: Sequence[str] = ()) -> DataFrame:
    """The totals that the latest trigger emitted."""
    return _snapshot_or_empty(spark, SnapshotTable(f"{run}/totals"), word_totals(run, keys).schema)


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals over the whole line stream: word, cnt."""
    run = job_folder(spark, "running_word_count")
    run_available(running_counts(read_stream(spark, folder, "line_feed"), run), f"{run}/checkpoint")
    return emitted_totals(spark, run)


def _micros(at: dt.datetime) -> int:
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return int(at.timestamp() * 1_000_000)


def running_word_count_restart(spark: SparkSession, folder: str, cut: dt.datetime | None = None) -> DataFrame:
    """Word totals from two runs on one checkpoint, the second started after a stop at ``cut``.

    Lines that arrived before ``cut`` (by default the middle of the span,
    on a batch edge) reach the landing folder first and are processed by the
    first run, which then ends; the rest arrive later and the second run,
    resuming from the first run's offsets and state, reads only them.
    """
    run = job_folder(spark, "running_word_count_restart")
    landing, checkpoint = f"{run}/landing", f"{run}/checkpoint"
    lines = read_lines(spark, folder)
    cuts = [_micros(cut)] if cut is not None else time_cuts(lines, "arrived_at", 2, LINE_BATCH_SECONDS)
    for arrived in drop_filters("arrived_at", cuts):
        land_drop(lines.where(arrived), landing)
        run_available(running_counts(read_stream(spark, landing, "line_feed"), run), checkpoint)
    return emitted_totals(spark, run)


WORD_STATE_SCHEMA = "word string, cnt bigint, first_batch bigint, last_batch bigint, batches bigint"
# Batches whose (word, batch) pairs share a partition of the table that remembers them.
BATCH_BLOCK = 1200


def batch_word_state(per_batch: DataFrame) -> DataFrame:
    """Per word the sum of ``cnt``, the first and last batch, and how many of the batches are ``new`` to it."""
    return per_batch.groupBy("word").agg(
        F.sum("cnt").cast("bigint").alias("cnt"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.sum(F.col("new").cast("bigint")).alias("batches"),
    )


def merge_word_state(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Upsert a trigger's per-word state into the snapshot; words not in it are unchanged."""
    if old is None:
        return new
    o, n = old.alias("o"), new.alias("n")
    return o.join(n, "word", "full_outer").select(
        "word",
        (F.coalesce("o.cnt", F.lit(0)) + F.coalesce("n.cnt", F.lit(0))).cast("bigint").alias("cnt"),
        F.least("o.first_batch", "n.first_batch").alias("first_batch"),
        F.greatest("o.last_batch", "n.last_batch").alias("last_batch"),
        (F.coalesce("o.batches", F.lit(0)) + F.coalesce("n.batches", F.lit(0))).cast("bigint").alias("batches"),
    )


def upsert_word_state(stream: DataFrame, run: str) -> DataStreamWriter:
    """Merge each trigger's per-word counts into the snapshot table ``run/snapshot``.

    Which batches a word was in is remembered below ``run/pairs``, so a batch
    that several triggers bring lines of counts once.
    """
    snapshot, pairs = SnapshotTable(f"{run}/snapshot"), f"{run}/pairs"

    def write(lines: DataFrame, epoch_id: int) -> None:
        tokens = split_words(lines.withColumn("batch_id", batch_id("arrived_at", LINE_BATCH_SECONDS)), keep=["batch_id"], pos=None)
        counts = tokens.groupBy("word", "batch_id").agg(F.count(F.lit(1)).alias("cnt"))
        counts = counts.withColumn("block", floor_div("batch_id", BATCH_BLOCK))
        blocks = [row[0] for row in counts.select("block").distinct().collect()]
        known = read_partitions(lines.sparkSession, pairs, f"word string, batch_id bigint, {EPOCH} bigint", "block", blocks)
        known = known.where(F.col(EPOCH) != epoch_id).select("word", "batch_id").distinct()
        marked = counts.join(known.withColumn("known", F.lit(True)), ["word", "batch_id"], "left").withColumn("new", F.col("known").isNull())
        snapshot.merge(batch_word_state(marked), epoch_id, merge_word_state)
        overwrite_epoch(counts.select("word", "batch_id", "block"), pairs, epoch_id, ["block"])

    return each_line_once(stream, run, write)


def word_state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The per-word snapshot after every line has been merged: word, cnt, first_batch, last_batch, batches."""
    run = job_folder(spark, "word_state_upsert")
    run_available(upsert_word_state(read_stream(spark, folder, "line_feed"), run), f"{run}/checkpoint")
    return _snapshot_or_empty(spark, SnapshotTable(f"{run}/snapshot"), WORD_STATE_SCHEMA)


# ---------------------------------------------------------------- sensor export


def sensor_rows(lines: DataFrame) -> DataFrame:
    """One sensor row per token occurrence: the token intact, constant ts and reading."""
    return split_words(lines, keep=[], pos=None).select(
        F.col("word").alias("id"),
        F.lit(EXPORTER_TS).cast("bigint").alias("ts"),
        F.lit(EXPORTER_READING).cast("int").alias("reading"),
    )


def export_words(stream: DataFrame, run: str, target) -> DataStreamWriter:
    """Append every trigger's sensor rows to ``target`` (a ``JdbcTarget`` or ``FileTarget``).

    The write runs on the executors, one connection or file per partition.
    A retried trigger appends again; see ``export_words_once``.
    """
    return each_line_once(stream, run, lambda lines, epoch_id: target.append(sensor_rows(lines)))


def export_words_once(stream: DataFrame, run: str, target: FileTarget) -> DataStreamWriter:
    """As ``export_words``, but a retried trigger replaces its own rows instead of adding more.

    The folder ``run`` names the writer: exporters with other folders keep their rows in the same table.
    """
    writer = run.rstrip("/").rsplit("/", 1)[-1]
    return each_line_once(stream, run, lambda lines, epoch_id: target.append_once(sensor_rows(lines), writer, epoch_id))


def sensor_export(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor table after the whole line stream was appended to its existing rows: id, ts, reading."""
    run = job_folder(spark, "sensor_export")
    target = FileTarget(f"{run}/sensor")
    target.append(read_sensor(spark, folder))
    run_available(export_words(read_stream(spark, folder, "line_feed"), run, target), f"{run}/checkpoint")
    return read_parts(spark, target.path, SENSOR_ROWS)


SENSOR_ROWS = "id string, ts bigint, reading int"
# Stands for whoever wrote the rows that a table held before the export began.
EXISTING_ROWS = "existing"


def sensor_idempotent_append(spark: SparkSession, folder: str) -> DataFrame:
    """As ``sensor_export``, with every trigger written so that a retry adds nothing twice."""
    run = job_folder(spark, "sensor_idempotent_append")
    target = FileTarget(f"{run}/sensor")
    target.append_once(read_sensor(spark, folder), EXISTING_ROWS, 0)
    run_available(export_words_once(read_stream(spark, folder, "line_feed"), run, target), f"{run}/checkpoint")
    return read_parts(spark, target.path, SENSOR_ROWS)


# ---------------------------------------------------------------- device readings


READINGS = "partition int, offset bigint, device string, event_ms bigint, reading int, parsed boolean"


def parsed_readings(stream: DataFrame, run: str, handle: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """Give ``handle`` the parsed records of every trigger; values that do not parse also go to ``run/quarantine``, raw."""

    def parse(records: DataFrame, epoch_id: int) -> None:
        with computed_once(parse_metrics(records)) as parsed:
            overwrite_epoch(metrics_quarantine(parsed), f"{run}/quarantine", epoch_id)
            handle(parsed, epoch_id)

    return each_record_once(stream.where(F.col("topic") == METRICS_TOPIC), run, parse)


def kafka_metrics_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Device readings parsed from the metrics topic: partition, offset, device, event_ms, reading, parsed."""
    run = job_folder(spark, "kafka_metrics_parse")
    columns = [field.split()[0] for field in READINGS.split(", ")]
    keep = lambda parsed, epoch_id: overwrite_epoch(parsed.select(*columns), f"{run}/readings", epoch_id)
    run_available(parsed_readings(read_stream(spark, folder, "topic_records"), run, keep), f"{run}/checkpoint")
    return read_parts(spark, f"{run}/readings", READINGS)


def export_readings(stream: DataFrame, run: str, make_writer: Callable[[], PartitionWriter]) -> DataStreamWriter:
    """Deliver every reading that parses, as (id, ts, reading), through writers that the caller supplies.

    What was delivered is recorded below ``run/delivered``, so a trigger that
    failed half-way adds nothing twice when it runs again.
    """

    def deliver(parsed: DataFrame, epoch_id: int) -> None:
        rows = parsed.where("parsed").select(*RECORD_KEY, F.col("device").alias("id"), F.col("event_ms").alias("ts"), "reading")
        deliver_once(rows, RECORD_KEY, ["id", "ts", "reading"], make_writer, f"{run}/delivered", epoch_id)

    return parsed_readings(stream, run, deliver)


def device_readings_export(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor table after every device reading of the metrics topic was delivered to it: id, ts, reading."""
    run = job_folder(spark, "device_readings_export")
    target = f"{run}/sensor"
    read_sensor(spark, folder).write.parquet(target)
    run_available(export_readings(read_stream(spark, folder, "topic_records"), run, lambda: TableFiles(target)), f"{run}/checkpoint")
    return spark.read.schema(SENSOR_ROWS).parquet(target)


# ---------------------------------------------------------------- graceful stop


WORD_PAIRS = "line_id bigint, pos int, word string, cnt bigint"


def word_pairs(stream: DataFrame, run: str) -> DataStreamWriter:
    """Keep (word, 1) per token with its line and position below ``run/pairs``, and print each batch's first pairs."""

    def write(lines: DataFrame, epoch_id: int) -> None:
        lines = lines.withColumn("batch_id", batch_id("arrived_at", LINE_BATCH_SECONDS))
        pairs = pair_with_one(split_words(lines, keep=["line_id", "batch_id"]))
        overwrite_epoch(pairs, f"{run}/pairs", epoch_id)
        preview(pairs.select("batch_id", "word", "cnt", "line_id", "pos"), "batch_id", [F.col("line_id"), F.col("pos")])

    return each_line_once(stream, run, write)


def word_pairs_until_stopped(
    spark: SparkSession, landing: str, marker: str, run: str, poll_seconds: float = 5, interval: str = "3 seconds"
) -> DataFrame:
    """Emit word pairs of the lines landing in ``landing`` until ``marker`` exists, then drain and end.

    Returns the pairs written: line_id, pos, word, cnt.
    """
    make_writer = lambda: word_pairs(read_stream(spark, landing, "line_feed"), run)
    run_until_marker(spark, make_writer, f"{run}/checkpoint", marker, poll_seconds, interval)
    return read_parts(spark, f"{run}/pairs", WORD_PAIRS)


# ---------------------------------------------------------------- message keys


KEY_COUNTS = "key_text string, records bigint, first_at timestamp, last_at timestamp"


def running_key_counts(stream: DataFrame, run: str, topics: Iterable[str] = DEFAULT_TOPICS) -> DataStreamWriter:
    """Records per decoded key of each trigger, below ``run/counts``."""

    def write(recs: DataFrame, epoch_id: int) -> None:
        counts = recs.groupBy(decode_utf8("key").alias("key_text")).agg(
            F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")
        )
        overwrite_epoch(counts, f"{run}/counts", epoch_id)

    return each_record_once(stream.where(F.col("topic").isin(list(topics))), run, write)


def kafka_running_key_counts(spark: SparkSession, folder: str, topics: Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Records per key of the subscribed topics over the whole log: key_text, records, first_at, last_at."""
    run = job_folder(spark, "kafka_running_key_counts")
    run_available(running_key_counts(read_stream(spark, folder, "topic_records"), run, topics), f"{run}/checkpoint")
    return read_parts(spark, f"{run}/counts", KEY_COUNTS).groupBy("key_text").agg(
        F.sum("records").cast("bigint").alias("records"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
