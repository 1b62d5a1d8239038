"""Reassemble text lines from the raw bytes a line receiver read per connection.

A connection's payloads, joined in chunk order, are UTF-8 text lines ended by
``\\n``, ``\\r\\n`` or a lone ``\\r``; chunk edges fall anywhere, also inside a
line or a character. Terminator bytes never occur inside a multi-byte UTF-8
sequence, so lines are cut at the byte level and each line is decoded on its
own, which gives the same text as decoding the whole stream.

Nothing gathers a connection in one place: each chunk is cut at its own
terminators, a running count of terminators per connection numbers the
pieces, and only the pieces of one line are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import REPLACEMENT_CHAR, count_char, split_tokens
from tidewater.functions.time import batch_id
from tidewater.operators import ordered
from tidewater.operators.batches import running_agg
from tidewater.sources.tables import read_chunks

# Chunks of one connection handled by one window partition (4 KB each: at most 16 MB).
CHUNK_RANGE = 4096
# Micro-batch interval of the receiver job, in seconds.
RECEIVER_BATCH_SECONDS = 5
# Bytes as characters: ISO-8859-1 maps each byte to the code point of its value.
BYTE_CHARSET = "ISO-8859-1"
# A line terminator, on bytes read as ISO-8859-1.
TERMINATOR = "\r\n|\r|\n"
# The UTF-8 encoding of U+FFFD, read as ISO-8859-1.
ENCODED_REPLACEMENT = "\u00ef\u00bf\u00bd"


def _bytes_text(col: str | Column) -> Column:
    return F.decode(F.col(col) if isinstance(col, str) else col, BYTE_CHARSET)


def line_pieces(chunks: DataFrame) -> DataFrame:
    """Cut every chunk at its terminators and number the pieces by line.

    Returns conn_id, endpoint, chunk_seq, received_at, line_index (0-based),
    piece (bytes as ISO-8859-1 text) and ends_line (the piece is followed by a
    terminator that starts in this chunk).

    The order-dependent facts (does the chunk continue a ``\r\n`` split
    across chunks, how many terminators came before it) are computed on a
    thin frame of ids and counts, in ranges of ``CHUNK_RANGE`` chunks, so a
    connection of any length never lands in one task; they are joined back
    to the payloads by (conn_id, chunk_seq).
    """
    text = chunks.select("conn_id", "endpoint", "chunk_seq", "received_at", _bytes_text("payload").alias("t"))
    thin = text.select(
        "conn_id",
        "chunk_seq",
        F.when(F.length("t") > 0, F.substring("t", -1, 1)).alias("_last_char"),
        F.col("t").startswith("\n").alias("_opens_nl"),
        (F.size(F.split("t", TERMINATOR)) - 1).alias("_raw_terms"),
    )
    with_prev = ordered.last_before(thin, ["conn_id"], "chunk_seq", "_last_char", "_prev_last", CHUNK_RANGE)
    # A \n that opens a chunk right after a chunk ending in \r completes that \r\n.
    joined = with_prev.withColumn("joined", F.coalesce(F.col("_prev_last") == "\r", F.lit(False)) & F.col("_opens_nl"))
    counted = joined.withColumn("n_term", F.col("_raw_terms") - F.col("joined").cast("int"))
    numbered = running_agg(counted, "chunk_seq", "n_term", "_before", partition_by=["conn_id"], exclusive=True)
    facts = numbered.select(
        "conn_id", "chunk_seq", "joined", "n_term", F.coalesce(F.col("_before"), F.lit(0)).cast("bigint").alias("first_index")
    )
    parts = text.join(facts, ["conn_id", "chunk_seq"]).withColumn(
        "parts", F.split(F.when(F.col("joined"), F.substring("t", 2, 1 << 30)).otherwise(F.col("t")), TERMINATOR)
    )
    return parts.select(
        "conn_id", "endpoint", "chunk_seq", "received_at", "n_term",
        F.posexplode("parts").alias("j", "piece"), "first_index",
    ).select(
        "conn_id", "endpoint", "chunk_seq", "received_at",
        (F.col("first_index") + F.col("j")).alias("line_index"),
        "piece",
        (F.col("j") < F.col("n_term")).alias("ends_line"),
    )


def assemble_lines(pieces: DataFrame) -> DataFrame:
    """Join each line's pieces in chunk order and decode it.

    Returns conn_id, line_index, raw (bytes as ISO-8859-1 text), line,
    endpoint, received_at and terminated.
    """
    per_line = pieces.groupBy("conn_id", "line_index").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("chunk_seq", "piece"))), lambda p: p["piece"]), ""
        ).alias("raw"),
        F.first("endpoint").alias("endpoint"),
        F.max(F.col("ends_line").cast("int")).cast("boolean").alias("terminated"),
        F.max(F.when(F.col("ends_line"), F.col("received_at"))).alias("_end_at"),
        F.max("received_at").alias("_last_at"),  # a line without end reaches into the connection's last chunk
    )
    kept = per_line.where(F.col("terminated") | (F.length("raw") > 0))
    return kept.select(
        "conn_id",
        "line_index",
        "raw",
        F.make_valid_utf8(F.encode("raw", BYTE_CHARSET).cast("string")).alias("line"),
        "endpoint",
        F.coalesce(F.col("_end_at"), F.col("_last_at")).alias("received_at"),
        "terminated",
    )


def receiver_lines_of(chunks: DataFrame) -> DataFrame:
    """Lines of every connection: conn_id, line_no, line, endpoint, received_at."""
    lines = assemble_lines(line_pieces(chunks))
    return lines.select(
        "conn_id", (F.col("line_index") + 1).cast("bigint").alias("line_no"), "line", "endpoint", "received_at"
    )


def take_inner_lines(chunks: DataFrame) -> DataFrame:
    """Cut out of every chunk the lines that lie whole inside it: ``inner``, decoded, next to the rest in ``payload``.

    The rest begins and ends like the chunk and keeps one whole line in
    between, so ``receiver_lines_of`` finds in it exactly the lines that were
    not taken. A chunk can thus be used before its neighbours are there, and
    only about three lines of it need to be kept for them.
    """
    cut = chunks.withColumn("_t", _bytes_text("payload")).withColumn("_p", F.split("_t", TERMINATOR)).withColumn("_n", F.size("_p"))
    many = F.col("_n") > 3
    inner = F.when(many, F.slice("_p", 2, F.greatest(F.col("_n") - 3, F.lit(0)))).otherwise(F.array().cast("array<string>"))
    # Only an opening \n and a closing \r may belong to a terminator that spans two chunks.
    opening = F.when(F.col("_t").startswith("\n"), "\n").otherwise("\r\n")
    closing = F.when(F.col("_t").endswith("\r"), "\r").otherwise("\n")
    rest = F.concat(F.element_at("_p", 1), opening, F.element_at("_p", -2), closing, F.element_at("_p", -1))
    return cut.select(
        *(c for c in chunks.columns if c != "payload"),
        F.when(many, F.encode(rest, BYTE_CHARSET)).otherwise(F.col("payload")).alias("payload"),
        F.transform(inner, lambda p: F.make_valid_utf8(F.encode(p, BYTE_CHARSET).cast("string"))).alias("inner"),
    )


def receiver_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines reassembled from each connection's raw bytes."""
    return receiver_lines_of(read_chunks(spark, folder))


def receiver_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per 5 s batch of the lines' receive times: batch_id, word, cnt."""
    lines = receiver_lines(spark, folder).withColumn("batch_id", batch_id("received_at", RECEIVER_BATCH_SECONDS))
    tokens = lines.select("batch_id", F.explode(split_tokens("line")).alias("word"))
    return tokens.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("cnt"))


def receiver_connection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per connection: chunks, bytes, lines, invalid byte runs, clean ending and time span."""
    chunks = read_chunks(spark, folder)
    per_conn = chunks.groupBy("conn_id").agg(
        F.first("endpoint").alias("endpoint"),
        F.count(F.lit(1)).alias("chunks"),
        F.sum(F.length("payload")).cast("bigint").alias("bytes"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    lines = assemble_lines(line_pieces(chunks))
    # Each invalid run decodes to one U+FFFD; a U+FFFD already in the bytes is not a run.
    invalid = count_char("line", REPLACEMENT_CHAR) - (
        (F.length("raw") - F.length(F.replace(F.col("raw"), F.lit(ENCODED_REPLACEMENT), F.lit("")))) / F.lit(3)
    )
    per_line = lines.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(invalid).cast("bigint").alias("invalid"),
        F.max((~F.col("terminated")).cast("int")).cast("boolean").alias("unterminated"),
    )
    return per_conn.join(per_line, "conn_id", "left").select(
        "conn_id",
        "endpoint",
        "chunks",
        "bytes",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("invalid"), F.lit(0)).cast("bigint").alias("invalid"),
        F.coalesce(F.col("unterminated"), F.lit(False)).alias("unterminated"),
        "first_at",
        "last_at",
    )
