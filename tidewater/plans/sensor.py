"""Audit of the external sensor table the word exporter appends to.

The exporter writes one row per word occurrence with a constant time and
reading; other writers add rows of their own. Nothing identifies a row, so
the audit counts rows per id and how many of them look like the exporter's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_sensor

# The time (epoch milliseconds) and reading the word exporter writes on every row.
EXPORTER_TS = 1607527992000
EXPORTER_READING = 70


def sensor_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per id: rows, exporter rows, other rows, NULL readings and distinct (ts, reading) pairs.

    Rows are first counted per distinct (id, ts, reading); repeated rows
    collapse on the map side, so an id holding a large share of the table
    reaches the final aggregation as a handful of partial counts.
    """
    per_value = read_sensor(spark, folder).groupBy("id", "ts", "reading").agg(F.count(F.lit(1)).alias("_n"))
    exporter = (F.col("ts") == F.lit(EXPORTER_TS)) & F.coalesce(F.col("reading") == F.lit(EXPORTER_READING), F.lit(False))
    return (
        per_value.groupBy("id")
        .agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(exporter, F.col("_n"))), F.lit(0)).cast("bigint").alias("exporter_rows"),
            F.coalesce(F.sum(F.when(F.col("reading").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_readings"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .select(
            "id",
            "rows",
            "exporter_rows",
            (F.col("rows") - F.col("exporter_rows")).alias("other_rows"),
            "null_readings",
            "distinct_rows",
        )
    )
