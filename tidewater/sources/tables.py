"""Fixed schemas of the stream inputs, and readers for stored copies of them.

Every reader takes the folder that holds the tables as an argument and reads
``<folder>/<name>.parquet`` with an explicit schema, so nothing is inferred
and a stream form can use the very same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text lines received from sockets, receivers and spool files.
LINE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("conn_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Records of a message log, in the schema of Spark's Kafka source.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Raw bytes read by a line receiver, one row per chunk of a connection.
RECEIVER_CHUNK_SCHEMA = T.StructType(
    [
        T.StructField("conn_id", T.LongType()),
        T.StructField("chunk_seq", T.IntegerType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

# Integer datasets put on a queue, one row per element.
QUEUE_DATASET_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.LongType()),
        T.StructField("enqueued_at", T.TimestampType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("value", T.IntegerType()),
    ]
)

# Rows of the external sensor table.
SENSOR_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("reading", T.IntegerType()),
    ]
)

# Create and delete events of stop markers.
JOB_CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("control_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("marker_path", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("at", T.TimestampType()),
    ]
)

# Spool files, with the lines that landed in each.
LINE_DROP_SCHEMA = T.StructType(
    [T.StructField("drop_id", T.LongType()), T.StructField("line_id", T.LongType()), T.StructField("landed_at", T.TimestampType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "line_drops": LINE_DROP_SCHEMA,
    "line_feed": LINE_FEED_SCHEMA,
    "topic_records": TOPIC_RECORD_SCHEMA,
    "receiver_chunks": RECEIVER_CHUNK_SCHEMA,
    "queue_datasets": QUEUE_DATASET_SCHEMA,
    "sensor": SENSOR_SCHEMA,
    "job_controls": JOB_CONTROL_SCHEMA,
}

# Columns that identify one message record; rows equal in them are copies.
RECORD_KEY = ["topic", "partition", "offset"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "line_feed")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "receiver_chunks")


def read_queue(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "queue_datasets")


def read_sensor(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor")


def read_controls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_controls")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; ``lines`` must keep ``line_id`` among its columns.

    Replayed copies of a line are identical rows, so removing repeated rows
    is removing repeated line_ids. A hash aggregate on the whole row does it
    without sorting the text, with copies dropped before the shuffle.
    """
    return lines.distinct()


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); ``records`` must keep those columns.

    Re-read records are identical rows, so this removes repeated rows.
    """
    return records.distinct()
