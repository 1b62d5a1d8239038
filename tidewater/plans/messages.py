"""Jobs over records of a message log, in the schema of Spark's Kafka source.

A record is identified by (topic, partition, offset); a record read twice
after a restart is an identical copy and counts once. Keys and values are
decoded from UTF-8 with each maximal invalid byte subsequence replaced by
U+FFFD. Batches are 3 s intervals of the record timestamp.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import decode_utf8, is_valid_utf8, key_label, split_tokens
from tidewater.functions.time import DEFAULT_WINDOW, SlidingWindow, batch_id, floor_div
from tidewater.operators import ordered, windows
from tidewater.operators.batches import running_sum
from tidewater.operators.words import count_words, split_words
from tidewater.session import job_folder
from tidewater.sources.tables import RECORD_KEY, distinct_records, read_records

# Micro-batch interval of the message jobs, in seconds.
RECORD_BATCH_SECONDS = 3
# Topic the single-subscription jobs read by default.
DEFAULT_TOPICS = ("wordstream",)
# Every topic of the log.
ALL_TOPICS = ("wordstream", "wordstream-retry", "audit-lines", "metrics-raw")
# Topic that carries device readings as text.
METRICS_TOPIC = "metrics-raw"
# A device reading: device id, event milliseconds and reading, separated by single spaces.
METRICS_PATTERN = r"^([^ ]+) (-?[0-9]+) (-?[0-9]+)\z"


def records(
    spark: SparkSession, folder: str, topics: Iterable[str] | None = None, columns: Iterable[str] | None = None
) -> DataFrame:
    """Distinct records of the given topics (all when None), with their batch_id.

    ``columns`` limits the fields carried besides topic, partition, offset and
    timestamp (all by default): copies are identical rows, so they are
    dropped on just those fields, and a job that needs only keys never
    shuffles message bodies.
    """
    df = read_records(spark, folder)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    if columns is not None:
        df = df.select(*RECORD_KEY, "timestamp", *(c for c in columns if c not in (*RECORD_KEY, "timestamp")))
    return distinct_records(df).withColumn("batch_id", batch_id("timestamp", RECORD_BATCH_SECONDS))


def decoded(df: DataFrame) -> DataFrame:
    """Add key_text and value_text, the decoded key and value."""
    return df.withColumn("key_text", decode_utf8("key")).withColumn("value_text", decode_utf8("value"))


def kafka_key_labels(spark: SparkSession, folder: str, topics: Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Each subscribed record's key labelled for display and its value as text."""
    return records(spark, folder, topics).select(
        "topic", "partition", "offset", key_label("key").alias("label"), decode_utf8("value").alias("value_text")
    )


def labels_and_words(df: DataFrame, keys: list[str]) -> DataFrame:
    """Both branches from the same records in one pass: keys, branch, item, cnt.

    Each record yields its key label (branch 'label') and the tokens of its
    value (branch 'word'); one aggregation counts both.
    """
    label = F.array(F.struct(F.lit("label").alias("branch"), key_label("key").alias("item")))
    words = F.transform(
        F.coalesce(split_tokens(decode_utf8("value")), F.array().cast("array<string>")),
        lambda t: F.struct(F.lit("word").alias("branch"), t.alias("item")),
    )
    items = df.select(*keys, F.explode(F.concat(label, words)).alias("x"))
    return items.groupBy(*keys, "x.branch", "x.item").agg(F.count(F.lit(1)).alias("cnt"))


def kafka_labels_and_word_count(spark: SparkSession, folder: str, topics: Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Per batch, counts of key labels and of value tokens: batch_id, branch, item, cnt."""
    return labels_and_words(records(spark, folder, topics), ["batch_id"])


def value_tokens(df: DataFrame, keys: list[str]) -> DataFrame:
    """Tokens of each record's decoded value: keys, word."""
    return split_words(df.withColumn("_text", decode_utf8("value")), line="_text", keep=keys, pos=None)


def kafka_word_count_by_topic(spark: SparkSession, folder: str, topics: Iterable[str] = ALL_TOPICS) -> DataFrame:
    """Token counts of values per batch and topic: batch_id, topic, word, cnt."""
    return count_words(value_tokens(records(spark, folder, topics), ["batch_id", "topic"]), ["batch_id", "topic"])


def kafka_window_word_count(
    spark: SparkSession, folder: str, topics: Iterable[str] = DEFAULT_TOPICS, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Token counts of values over each 12 s window sliding every 6 s: slide_id, word, cnt."""
    recs = records(spark, folder, topics)
    per_batch = count_words(value_tokens(recs, ["batch_id"]), ["batch_id"])
    return windows.window_sum(per_batch, ["word"], window=window, last=windows.horizon(recs, window))


def kafka_key_counts_per_window(
    spark: SparkSession, folder: str, topics: Iterable[str] = DEFAULT_TOPICS, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Records per decoded key over each sliding window: slide_id, key_text, records."""
    recs = records(spark, folder, topics, columns=["key"])
    per_batch = recs.groupBy("batch_id", decode_utf8("key").alias("key_text")).agg(F.count(F.lit(1)).alias("records"))
    return windows.window_sum(per_batch, ["key_text"], "records", window, windows.horizon(recs, window))


def kafka_offset_ranges_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets read per batch and topic partition: min, max, distinct and all reads."""
    raw = read_records(spark, folder).select(
        batch_id("timestamp", RECORD_BATCH_SECONDS).alias("batch_id"), "topic", "partition", "offset"
    )
    per_offset = raw.groupBy("batch_id", "topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_reads"))
    return per_offset.groupBy("batch_id", "topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum("_reads").cast("bigint").alias("reads"),
    )


def kafka_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges inside each topic partition: topic, partition, gap_start, gap_end, missing."""
    return ordered.gaps(read_records(spark, folder), ["topic", "partition"], "offset")


def kafka_redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records read more than once per topic partition, and the extra reads."""
    per_offset = read_records(spark, folder).groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("_reads"))
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("_reads").cast("bigint").alias("reads"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_reads") > 1).alias("repeated"),
        (F.sum("_reads") - F.count(F.lit(1))).cast("bigint").alias("extra_reads"),
    )


def kafka_bad_records_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and topic: records with a missing or malformed key or value."""
    recs = records(spark, folder)
    return recs.groupBy("batch_id", "topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(~is_valid_utf8("key")).alias("bad_keys"),
        F.count_if(~is_valid_utf8("value")).alias("bad_values"),
        F.count_if(F.length("value") == 0).alias("empty_values"),
    )


def kafka_late_records(spark: SparkSession, folder: str, delay_seconds: float = 60) -> DataFrame:
    """Records more than the delay behind a record appended earlier to their partition."""
    recs = distinct_records(read_records(spark, folder).select(*RECORD_KEY, "timestamp")).select(
        "topic", "partition", "offset", "timestamp", F.unix_micros("timestamp").alias("_ts")
    )
    with_prev = ordered.running_max_before(recs, ["topic", "partition"], "offset", "_ts", "_prev")
    behind = F.col("_prev") - F.col("_ts")
    return with_prev.where(behind > F.lit(int(delay_seconds * 1_000_000))).select(
        "topic", "partition", "offset", "timestamp", floor_div(behind, 1000).alias("lag_ms")
    )


def parse_metrics(df: DataFrame) -> DataFrame:
    """Parse 'device event_ms reading' values: adds device, event_ms, reading and parsed."""
    text = decode_utf8("value")

    def m(i: int) -> Column:
        return F.regexp_extract(text, METRICS_PATTERN, i)

    matched = F.coalesce(text.rlike(METRICS_PATTERN), F.lit(False))
    event_ms = F.when(matched, m(2).try_cast("bigint"))
    reading = F.when(matched, m(3).try_cast("int"))
    parsed = matched & event_ms.isNotNull() & reading.isNotNull()
    return df.select(
        "*",
        F.when(parsed, m(1)).alias("device"),
        F.when(parsed, event_ms).alias("event_ms"),
        F.when(parsed, reading).alias("reading"),
        parsed.alias("parsed"),
    )


def kafka_metrics_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Device readings parsed from the metrics topic: partition, offset, device, event_ms, reading, parsed."""
    parsed = parse_metrics(records(spark, folder, [METRICS_TOPIC]))
    return parsed.select("partition", "offset", "device", "event_ms", "reading", "parsed")


def metrics_quarantine(parsed: DataFrame) -> DataFrame:
    """Records whose value did not parse, with their raw bytes and a reason."""
    return parsed.where(~F.col("parsed")).select(
        "topic", "partition", "offset", "timestamp", "key", "value",
        F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("unparsed")).alias("reason"),
    )


# Epoch milliseconds of the first and last instant that a timestamp can hold.
FIRST_TIMESTAMP_MS, LAST_TIMESTAMP_MS = -62_135_596_800_000, 253_402_300_799_999


def kafka_metrics_window_avg(
    spark: SparkSession, folder: str, window_seconds: int = 12, slide_seconds: int = 6
) -> DataFrame:
    """Per device and event-time window: count, mean, min and max reading.

    Event times beyond the years 1 to 9999 have no timestamp: their windows
    have a NULL start, one row for each window.
    """
    parsed = kafka_metrics_parse(spark, folder).where("parsed")
    slide_ms = slide_seconds * 1000
    per_window = window_seconds // slide_seconds
    first = floor_div(F.col("event_ms"), slide_ms)
    slid = parsed.select("device", "reading", F.explode(F.sequence(first - F.lit(per_window - 1), first)).alias("w"))
    return slid.groupBy("device", "w").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("reading").cast("double").alias("avg_reading"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
    ).select(
        "device",
        F.when(F.col("w").between(FIRST_TIMESTAMP_MS // slide_ms + 1, LAST_TIMESTAMP_MS // slide_ms), F.timestamp_millis(F.col("w") * F.lit(slide_ms))).alias("window_start"),
        "n", "avg_reading", "min_reading", "max_reading",
    )


def kafka_running_key_counts(spark: SparkSession, folder: str, topics: Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Records per decoded key since the start: key_text, records, first_at, last_at."""
    return records(spark, folder, topics, columns=["key"]).groupBy(decode_utf8("key").alias("key_text")).agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")
    )


def start_offsets_frame(spark: SparkSession, start: Mapping[tuple[str, int], int]) -> DataFrame:
    """A (topic, partition, start_offset) table from a map of start positions."""
    rows = [(t, int(p), int(o)) for (t, p), o in start.items()]
    return spark.createDataFrame(rows, "topic string, partition int, start_offset bigint")


def earliest_offsets(spark: SparkSession, folder: str, topics: Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Each subscribed partition's smallest offset, as start positions."""
    recs = read_records(spark, folder).where(F.col("topic").isin(list(topics)))
    return recs.groupBy("topic", "partition").agg(F.min("offset").alias("start_offset"))


def kafka_resume_from_offsets(
    spark: SparkSession,
    folder: str,
    topics: Iterable[str] = DEFAULT_TOPICS,
    start: Mapping[tuple[str, int], int] | None = None,
) -> DataFrame:
    """Subscribed records from given start offsets; partitions without one start at their latest.

    ``start`` maps (topic, partition) to the first offset to read; by default
    every partition starts at its earliest offset. Start positions hold one
    row per topic partition; adaptive execution broadcasts them when their
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    topics = list(topics)
    starts = earliest_offsets(spark, folder, topics) if start is None else start_offsets_frame(spark, start)
    recs = records(spark, folder, topics)
    joined = recs.join(starts, ["topic", "partition"])
    return joined.where(F.col("offset") >= F.col("start_offset")).select(
        "topic", "partition", "offset", decode_utf8("value").alias("value_text")
    )


def landed_records(df: DataFrame) -> DataFrame:
    """Records as landed: decoded text and a validity flag next to the log fields."""
    return df.select(
        "topic", "partition", "offset", "timestamp", "timestampType",
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("value_text"),
        (F.coalesce(is_valid_utf8("key"), F.lit(True)) & F.coalesce(is_valid_utf8("value"), F.lit(True))).alias("valid"),
    )


def kafka_event_time_key_counts(
    spark: SparkSession, folder: str, window_seconds: int = 60, delay_seconds: float = 300,
    topics: Iterable[str] | None = None,
) -> DataFrame:
    """Records per decoded key in 1-minute tumbling windows of record time, late records dropped.

    Records arrive in offset order per partition. A partition's watermark at a
    record is the largest timestamp appended before it minus the delay; a
    record whose window has ended by then is dropped as late. Returns
    window_start, key_text, records.
    """
    recs = records(spark, folder, topics, columns=["key"]).select(
        "topic", "partition", "offset", "key", F.unix_micros("timestamp").alias("_ts")
    )
    with_prev = ordered.running_max_before(recs, ["topic", "partition"], "offset", "_ts", "_seen")
    width = window_seconds * 1_000_000
    start = floor_div(F.col("_ts"), width) * F.lit(width)
    on_time = F.col("_seen").isNull() | (start + F.lit(width) > F.col("_seen") - F.lit(int(delay_seconds * 1_000_000)))
    kept = with_prev.where(on_time)
    return kept.groupBy(start.alias("_start"), decode_utf8("key").alias("key_text")).agg(
        F.count(F.lit(1)).alias("records")
    ).select(F.timestamp_micros("_start").alias("window_start"), "key_text", "records")


def metrics_reading_anomalies(spark: SparkSession, folder: str, threshold: float = 3.5) -> DataFrame:
    """Score every parsed device reading against that device's typical readings.

    The model of a device is the median of its readings and their median
    absolute deviation (MAD); the score is the robust z-score
    ``0.6745 * (reading - median) / MAD``. Readings scoring above
    ``threshold`` in absolute value are flagged. Devices whose MAD is 0 score
    0 for readings at the median and are flagged otherwise.
    """
    path = job_folder(spark, "metrics_reading_anomalies")
    kafka_metrics_parse(spark, folder).where("parsed").write.parquet(path)  # parsed once, read for each step of the model
    parsed = spark.read.parquet(path)
    medians = parsed.groupBy("device").agg(F.percentile_approx("reading", 0.5, 10_000).alias("median"))
    with_median = parsed.join(medians, "device")
    mads = with_median.groupBy("device").agg(
        F.percentile_approx(F.abs(F.col("reading") - F.col("median")), 0.5, 10_000).alias("mad")
    )
    model = medians.join(mads, "device")
    scored = parsed.join(model, "device")
    diff = (F.col("reading") - F.col("median")).cast("double")
    score = F.when(F.col("mad") > 0, F.lit(0.6745) * diff / F.col("mad")).otherwise(
        F.when(diff == 0, F.lit(0.0)).otherwise(F.lit(float("inf")) * F.signum(diff))
    )
    return scored.select(
        "partition", "offset", "device", "event_ms", "reading",
        F.col("median").cast("double").alias("median"),
        F.col("mad").cast("double").alias("mad"),
        score.alias("score"),
        (F.abs(score) > F.lit(threshold)).alias("anomaly"),
    )



# Milliseconds of a device's readings that are ordered in one piece: many readings, and few pieces to a long history.
EPISODE_BLOCK_MS = 3_600_000


def device_alert_episodes(spark: SparkSession, folder: str, limit: int = 70, least: int = 2) -> DataFrame:
    """One alert per device and run of at least ``least`` readings that all reach ``limit``.

    Readings of a device at the same instant count as one, the largest. A run
    is named by the number of low readings before it, a running sum that is
    computed in blocks, so a busy device is not one task's work. Returns
    device, start_ms, last_ms, recovered_ms (NULL while there is no later
    reading), readings and peak.
    """
    parsed = kafka_metrics_parse(spark, folder).where("parsed")
    readings = parsed.groupBy("device", "event_ms").agg(F.max("reading").alias("reading"))
    marked = readings.withColumn("_low", (F.col("reading") < F.lit(limit)).cast("bigint"))
    runs = running_sum(marked, "event_ms", "_low", "_run", ["device"], EPISODE_BLOCK_MS)
    high = F.when(F.col("_low") == 0, F.col("event_ms"))
    ends = runs.where("_low = 1").select("device", (F.col("_run") - 1).alias("_run"), F.col("event_ms").alias("recovered_ms"))
    episodes = runs.groupBy("device", "_run").agg(
        F.min(high).alias("start_ms"), F.max(high).alias("last_ms"), F.count(high).alias("readings"), F.max(F.when(F.col("_low") == 0, F.col("reading"))).alias("peak")
    )
    return episodes.where(F.col("readings") >= F.lit(least)).join(ends, ["device", "_run"], "left").select(
        "device", "start_ms", "last_ms", "recovered_ms", "readings", "peak"
    )


def topic_partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and 3 s batch: partitions read, records, the busiest partition's records and its skew.

    ``skew`` is the busiest partition's records over the mean per partition
    read in that batch: 1.0 is perfectly even. A hot key lands in one
    partition, so its batches show here first.
    """
    per_partition = records(spark, folder, columns=[]).groupBy("topic", "batch_id", "partition").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_partition.groupBy("topic", "batch_id").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("_n").cast("bigint").alias("records"),
        F.max("_n").alias("max_partition_records"),
    ).withColumn(
        "skew", (F.col("max_partition_records") * F.col("partitions") / F.col("records")).cast("double")
    )
