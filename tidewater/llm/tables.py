"""Readers of the text corpus tables, with the columns the operators use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)
PAGE_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()), T.StructField("html", T.StringType())]
)
BENCHMARK_SCHEMA = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("text", T.StringType())])
LABEL_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("quality", T.IntegerType()), T.StructField("toxic", T.IntegerType())]
)

SCHEMAS = {"documents": DOCUMENT_SCHEMA, "pages": PAGE_SCHEMA, "benchmark": BENCHMARK_SCHEMA, "labels": LABEL_SCHEMA}


BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def whole_texts(table: DataFrame) -> DataFrame:
    """The table, in a session that hands Python workers no more than BATCH_BYTES of it at a time.

    Spark counts rows into batches made for short ones. With whole documents,
    both sides of a task would hold tens of megabytes several times over. A
    session that asks for even smaller batches keeps its setting.
    """
    conf = table.sparkSession.conf
    asked = int("".join(c for c in conf.get(BATCH_SETTING) if c.isdigit() or c == "-"))
    if not 0 < asked <= BATCH_BYTES:
        conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return table


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its fixed schema."""
    return whole_texts(spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet"))
