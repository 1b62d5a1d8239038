"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import job_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest node around it, until nothing changes: a number of rounds
    about the logarithm of the longest path. Each round's links are written to
    the session's shared folder, so a lost executor costs one round at most.
    No node's neighbours are gathered in one row.
    """
    spark = links.sparkSession
    folder = job_folder(spark, "components")
    current, state = links.select("a", "b").where("a <> b"), None
    for turn in range(200):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.where("a <> b").distinct()  # every link now points to a smaller node
        small = down.groupBy("a").agg(F.min("b").alias("least"))
        smaller = down.join(small, "a")
        current = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").unionByName(small.select("a", F.col("least").alias("b"))).distinct()
        current.write.parquet(f"{folder}/{turn}")
        current = spark.read.schema("a long, b long").parquet(f"{folder}/{turn}")
        before, state = state, current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    else:
        raise RuntimeError("the components did not settle")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
