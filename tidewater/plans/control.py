"""Stop markers of streaming jobs: when each job's marker existed.

A job ``J`` stops when the path ``/control/stop/J`` exists; the path is
matched exactly, so a different case or a trailing slash is another path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_controls

# Folder whose entries are the stop markers, one per job.
STOP_MARKER_PREFIX = "/control/stop/"


def marker_path(job: str | F.Column) -> F.Column:
    """The stop-marker path of a job."""
    return F.concat(F.lit(STOP_MARKER_PREFIX), F.col(job) if isinstance(job, str) else job)


def marker_intervals(controls: DataFrame) -> DataFrame:
    """Intervals during which each job's own marker existed: job, present_from, present_until.

    Events apply in order of time, then id. Only a create while absent or a
    delete while present changes the state. After any event the marker exists
    exactly when that event was a create, so the state before an event is
    whether the previous event was a create.
    """
    own = controls.where(F.col("marker_path") == marker_path("job")).select("job", "action", "at", "control_id")
    order = Window.partitionBy("job").orderBy("at", "control_id")
    events = own.withColumn("prev_action", F.lag("action").over(order)).withColumn(
        "present_before", F.coalesce(F.col("prev_action") == "create", F.lit(False))
    )
    starts = events.where((F.col("action") == "create") & ~F.col("present_before"))
    ends = events.where((F.col("action") == "delete") & F.col("present_before"))
    marks = starts.select("job", "at", "control_id", F.lit("start").alias("kind")).unionByName(
        ends.select("job", "at", "control_id", F.lit("end").alias("kind"))
    )
    paired = marks.withColumn("next_kind", F.lead("kind").over(order)).withColumn("next_at", F.lead("at").over(order))
    return paired.where(F.col("kind") == "start").select(
        "job",
        F.col("at").alias("present_from"),
        F.when(F.col("next_kind") == "end", F.col("next_at")).alias("present_until"),
    )


def stop_marker_state(spark: SparkSession, folder: str) -> DataFrame:
    """For each job, the intervals during which its stop marker existed."""
    return marker_intervals(read_controls(spark, folder))


def stop_instant(controls: DataFrame, job: str, grace_seconds: float = 5) -> DataFrame:
    """The instant a job must stop: its marker's first create that lasted ``grace_seconds``.

    One row, ``stop_at``, NULL when the job has no such marker.
    """
    intervals = marker_intervals(controls).where(F.col("job") == job)
    lasting = intervals.where(
        F.col("present_until").isNull()
        | (F.unix_micros("present_until") - F.unix_micros("present_from") >= F.lit(int(grace_seconds * 1_000_000)))
    )
    return lasting.agg(F.min("present_from").alias("stop_at"))
