"""Data-quality and monitoring jobs over the received line stream.

They audit the feed itself: volume per batch and source, gaps, late and
malformed lines, sequence holes and sudden changes in volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import split_tokens
from tidewater.functions.time import batch_id, floor_div
from tidewater.operators import batches, ordered
from tidewater.operators.batches import running_agg
from tidewater.operators.words import split_words
from tidewater.plans.lines import LINE_BATCH_SECONDS, TEXT_COLUMNS, batched_lines
from tidewater.sources.tables import read_lines

# Batches of one source's series handled by one window partition.
HISTORY_BLOCK = 4096
# Line numbers of one connection handled by one window partition.
SEQ_RANGE = 1 << 16
# Lines longer than this many code points count as long.
LONG_LINE_CHARS = 10_000
# Characters that are invisible but are not U+0020: no-break and zero-width space.
INVISIBLE_CHARS = "\u00a0\u200b"


def batch_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and source: rows, distinct lines, NULL lines, tokens, empty tokens and characters."""
    # Copies of a line are identical rows: grouping on the whole row counts them without sorting text.
    raw = read_lines(spark, folder).select("line_id", "source", "arrived_at", "line")
    per_line = raw.groupBy("line_id", "source", "arrived_at", "line").agg(F.count(F.lit(1)).alias("copies"))
    tokens = split_tokens("line")
    return (
        per_line.select(
            batch_id("arrived_at", LINE_BATCH_SECONDS).alias("batch_id"),
            "source",
            "copies",
            F.col("line").isNull().alias("is_null"),
            F.coalesce(F.size(tokens), F.lit(0)).alias("n_tokens"),
            F.coalesce(F.size(F.filter(tokens, lambda t: t == "")), F.lit(0)).alias("n_empty"),
            F.char_length("line").alias("n_chars"),
        )
        .groupBy("batch_id", "source")
        .agg(
            F.sum("copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if("is_null").alias("null_lines"),
            F.sum("n_tokens").cast("bigint").alias("tokens"),
            F.sum("n_empty").cast("bigint").alias("empty_tokens"),
            F.coalesce(F.sum("n_chars"), F.lit(0)).cast("bigint").alias("chars"),
        )
    )


def empty_batches(spark: SparkSession, folder: str) -> DataFrame:
    """3 s batches between the first and the last with data in which no line arrived."""
    return batches.empty_batches(read_lines(spark, folder), "arrived_at", LINE_BATCH_SECONDS)


def batch_capacity_plan(spark: SparkSession, folder: str, capacity: int | None = None) -> DataFrame:
    """Lines processed and left waiting after every 3 s batch, if a batch can process ``capacity`` lines at most.

    The default capacity is a fifth above the mean number of lines. The
    backlog after a batch is what arrived beyond capacity since it was last
    empty, which is a running sum above its own running minimum, so no task
    has to walk through the whole series. Returns batch_id, arrived,
    processed, waiting and delay_batches.
    """
    lines = batched_lines(spark, folder, columns=("line_id", "arrived_at"))
    counts = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("arrived"))
    if capacity is None:
        total, low, high = counts.agg(F.sum("arrived"), F.min("batch_id"), F.max("batch_id")).first()
        capacity = 1 if total is None else -(-6 * total // (5 * (high - low + 1)))
    series = batches.batch_range(counts).join(counts, "batch_id", "left").select("batch_id", F.coalesce("arrived", F.lit(0)).alias("arrived"))
    beyond = batches.running_sum(series.withColumn("_over", F.col("arrived") - F.lit(capacity)), "batch_id", "_over", "_sum")
    lowest = running_agg(beyond.withColumn("_minus", -F.col("_sum")), "batch_id", "_minus", "_most", how="max")
    waiting = F.col("_sum") + F.greatest(F.col("_most"), F.lit(0))
    left = lowest.select("batch_id", "arrived", "_over", waiting.cast("bigint").alias("waiting"), (F.col("_sum") - F.col("_over")).alias("_before"), F.col("_most"), F.col("_minus"))
    before = running_agg(left, "batch_id", "_minus", "_most_before", how="max", exclusive=True)
    waited = F.when(F.col("_most_before").isNull(), F.lit(0)).otherwise(F.col("_before") + F.greatest(F.col("_most_before"), F.lit(0)))
    return before.select(
        "batch_id", "arrived", (waited + F.col("arrived") - F.col("waiting")).cast("bigint").alias("processed"), "waiting", F.ceil(F.col("waiting") / F.lit(capacity)).cast("bigint").alias("delay_batches")
    )


def late_line_report(spark: SparkSession, folder: str, allowed_delay_seconds: float = 30) -> DataFrame:
    """Per batch and source, lines whose delivery lag exceeded the allowed delay."""
    lines = batched_lines(spark, folder, columns=("line_id", "arrived_at", "sent_at", "source"))
    lag_us = F.unix_micros("arrived_at") - F.unix_micros("sent_at")
    late = lag_us > F.lit(int(allowed_delay_seconds * 1_000_000))
    return (
        lines.groupBy("batch_id", "source")
        .agg(
            F.count_if(late).alias("late_lines"),
            F.max(F.when(late, floor_div(lag_us, 1000))).alias("max_lag_ms"),
            F.count("sent_at").alias("stamped_lines"),
        )
        .where(F.col("late_lines") > 0)
    )


def line_defects(lines: DataFrame) -> DataFrame:
    """Defect flags of each line, as columns next to line_id and source."""
    line = F.col("line")
    present = line.isNotNull()
    blank = present & (line != "") & (F.rtrim(line) == "")
    return lines.select(
        "line_id",
        "source",
        line.isNull().alias("is_null"),
        F.coalesce(line == "", F.lit(False)).alias("is_empty"),
        F.coalesce(blank, F.lit(False)).alias("is_blank"),
        F.coalesce(~blank & (line.startswith(" ") | line.endswith(" ")), F.lit(False)).alias("has_edge_space"),
        F.coalesce(~blank & line.contains("  "), F.lit(False)).alias("has_double_space"),
        F.coalesce(line.rlike(r"\p{Cc}"), F.lit(False)).alias("has_control"),
        F.coalesce(line.rlike("[" + INVISIBLE_CHARS + "]"), F.lit(False)).alias("has_invisible"),
        F.char_length(line).cast("bigint").alias("n_chars"),
        F.coalesce(F.char_length(line) > LONG_LINE_CHARS, F.lit(False)).alias("is_long"),
    )


def line_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Defect flags of every distinct line, for quarantine and monitoring."""
    return line_defects(batched_lines(spark, folder, columns=("line_id", "arrived_at", "source", "line")))


def conn_sequence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per connection or spool file: line-number holes, replays and out-of-order arrivals."""
    raw = read_lines(spark, folder).select("line_id", "conn_id", "source", "seq", "arrived_at")
    per_line = raw.groupBy("line_id", "conn_id", "source", "seq", "arrived_at").agg(F.count(F.lit(1)).alias("copies"))
    # Latest arrival among lower line numbers, in ranges of seq so that no connection sits in one task.
    seen = ordered.running_max_before(per_line, ["conn_id"], "seq", "arrived_at", "_seen_before", SEQ_RANGE)
    flagged = seen.withColumn("out_of_order", F.col("arrived_at") < F.col("_seen_before"))
    return (
        flagged.groupBy("conn_id")
        .agg(
            F.min("source").alias("source"),
            F.sum("copies").cast("bigint").alias("rows"),
            F.count_distinct("seq").alias("lines"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
            F.count_if(F.coalesce(F.col("out_of_order"), F.lit(False))).alias("out_of_order"),
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
        )
        .select(
            "conn_id",
            "source",
            "rows",
            "lines",
            "min_seq",
            "max_seq",
            (F.col("max_seq") - F.col("min_seq") + 1 - F.col("lines")).cast("bigint").alias("missing"),
            (F.col("rows") - F.col("lines")).cast("bigint").alias("replayed"),
            "out_of_order",
            "first_at",
            "last_at",
        )
    )


def batch_volume_anomalies(
    spark: SparkSession, folder: str, history: int = 100, threshold: float = 4.0
) -> DataFrame:
    """Batches whose line count per source strays more than ``threshold`` deviations from its last ``history`` batches."""
    counts = batched_lines(spark, folder, columns=("line_id", "arrived_at", "source")).groupBy("source", "batch_id").agg(F.count(F.lit(1)).alias("lines"))
    series = batches.batch_range(counts, partition_by=["source"])
    dense = series.join(counts, ["source", "batch_id"], "left").withColumn(
        "lines", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    )
    # The series is cut into blocks of batches; each block also gets the last
    # ``history`` batches of the block before it, so every row sees its full
    # history while no source's whole series sits in one task.
    block = max(HISTORY_BLOCK, history)
    own = dense.withColumn("_blk", floor_div(F.col("batch_id"), block)).withColumn("_own", F.lit(True))
    halo = (
        dense.where(F.pmod(F.col("batch_id"), F.lit(block)) >= F.lit(block - history))
        .withColumn("_blk", floor_div(F.col("batch_id"), block) + F.lit(1))
        .withColumn("_own", F.lit(False))
    )
    past = Window.partitionBy("source", "_blk").orderBy("batch_id").rowsBetween(-history, -1)
    stats = own.unionByName(halo).select(
        "batch_id",
        "source",
        "lines",
        "_own",
        F.count(F.lit(1)).over(past).alias("_n"),
        F.avg("lines").over(past).alias("mean"),
        F.stddev_pop("lines").over(past).alias("stddev"),
    ).where(F.col("_own"))
    return stats.where(
        (F.col("_n") == history)
        & (F.col("stddev") > 0)
        & (F.abs(F.col("lines") - F.col("mean")) > F.lit(threshold) * F.col("stddev"))
    ).select(
        "batch_id",
        "source",
        "lines",
        F.col("mean").cast("double").alias("mean"),
        F.col("stddev").cast("double").alias("stddev"),
        ((F.col("lines") - F.col("mean")) / F.col("stddev")).cast("double").alias("z"),
    )


# Unicode White_Space characters, as a Java regular expression class.
WHITE_SPACE_RUN = r"[\p{IsWhite_Space}]+"
ZERO_WIDTH_SPACE = "\u200b"


@F.pandas_udf(T.StringType())
def nfc_casefold(words):
    """NFC normal form, then full case folding, of each string."""
    import unicodedata

    return words.map(lambda w: None if w is None else unicodedata.normalize("NFC", w).casefold())


def normalized_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals where case, Unicode form and kind of white space do not matter: word, cnt.

    Lines are cut at runs of white space on the JVM and the pieces counted
    first, so the Python normalization sees each distinct piece only once.
    """
    lines = batched_lines(spark, folder, columns=TEXT_COLUMNS).where(F.col("line").isNotNull())
    cleaned = F.replace(F.col("line"), F.lit(ZERO_WIDTH_SPACE), F.lit(""))
    pieces = lines.select(F.explode(F.split(cleaned, WHITE_SPACE_RUN)).alias("piece")).where(F.col("piece") != "")
    raw_counts = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("cnt"))
    return (
        raw_counts.select(nfc_casefold("piece").alias("word"), "cnt")
        .groupBy("word")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )


def event_time_window_word_count(
    spark: SparkSession,
    folder: str,
    delay_seconds: float = 600,
    window_seconds: int = 12,
    slide_seconds: int = 6,
) -> DataFrame:
    """Sliding-window token counts by send time, dropping lines later than the watermark.

    The watermark of a batch is the largest send time seen in earlier batches
    minus ``delay_seconds``; a line counts in a window only if the window ends
    after its batch's watermark. Returns window_start, word, cnt.
    """
    lines = batched_lines(spark, folder, columns=("line_id", "arrived_at", "sent_at", "line")).where(
        F.col("sent_at").isNotNull()
    )
    per_batch = lines.groupBy("batch_id").agg(F.max("sent_at").alias("max_sent"))
    marks = running_agg(
        per_batch.withColumn("max_sent", F.unix_micros("max_sent")), "batch_id", "max_sent", "seen",
        how="max", exclusive=True,
    ).select("batch_id", (F.col("seen") - F.lit(int(delay_seconds * 1_000_000))).alias("watermark"))
    slide_us = slide_seconds * 1_000_000
    per_window = window_seconds // slide_seconds
    t = F.unix_micros("sent_at")
    first = floor_div(t, slide_us)
    windowed = (
        lines.join(marks, "batch_id", "left")
        .select("watermark", "line", F.explode(F.sequence(first - F.lit(per_window - 1), first)).alias("w"))
        .withColumn("window_end", (F.col("w") + F.lit(per_window)) * F.lit(slide_us))
        .where(F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")))
    )
    tokens = split_words(windowed, keep=["w"], pos=None)
    return tokens.groupBy("w", "word").agg(F.count(F.lit(1)).alias("cnt")).select(
        F.timestamp_micros(F.col("w") * F.lit(slide_us)).alias("window_start"), "word", "cnt"
    )


def source_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Sources spelled more than one way: source_key, source, lines.

    ``source_key`` is the source trimmed of spaces and lower-cased; every
    spelling of a key that has at least two is listed with its distinct
    lines, so per-source totals that split one sender can be merged.
    """
    per_source = (
        read_lines(spark, folder).select("line_id", "source").distinct()
        .groupBy("source").agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("source_key", F.lower(F.trim("source")))
    )
    spellings = per_source.groupBy("source_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return per_source.join(spellings, "source_key", "left_semi").select("source_key", "source", "lines")
