"""Jobs without SQL, against brute-force versions computed record by record in pandas.

The event-time key counts walk each partition in offset order with its own
watermark; the anomaly scores use the exact low median and median absolute
deviation of each device.
"""

from __future__ import annotations

import math

import pandas as pd
import pytest

from tests.conftest import table_folder
from tidewater.plans import messages

FOLDERS = ["sf0.001", "odd"]


def _records(spark, folder):
    return messages.records(spark, folder).select(
        "topic", "partition", "offset", "key", "value", "timestamp"
    ).toPandas()


def _decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_time_key_counts_by_walking_each_partition(spark, folder):
    path = table_folder(folder)
    recs = _records(spark, path)
    width, delay = 60_000_000, 300_000_000
    want: dict[tuple, int] = {}
    for _, part in recs.groupby(["topic", "partition"]):
        seen = None
        for r in part.sort_values("offset").itertuples():
            ts = int(pd.Timestamp(r.timestamp).value // 1000)
            start = ts - ts % width
            if seen is None or start + width > seen - delay:
                key = (start, _decode(r.key))
                want[key] = want.get(key, 0) + 1
            seen = ts if seen is None else max(seen, ts)
    got = {
        (int(pd.Timestamp(r["window_start"]).value // 1000), r["key_text"]): r["records"]
        for r in messages.kafka_event_time_key_counts(spark, path).collect()
    }
    assert got == want


def _median_low(values):
    s = sorted(values)
    return s[(len(s) - 1) // 2]


@pytest.mark.parametrize("folder", FOLDERS)
def test_anomaly_scores_match_exact_median_and_mad(spark, folder):
    path = table_folder(folder)
    parsed = messages.kafka_metrics_parse(spark, path).where("parsed").toPandas()
    got = {(r["partition"], r["offset"]): r for r in messages.metrics_reading_anomalies(spark, path).collect()}
    assert len(got) == len(parsed)
    for device, rows in parsed.groupby("device"):
        readings = [int(v) for v in rows["reading"]]
        median = _median_low(readings)
        mad = _median_low([abs(v - median) for v in readings])
        for r in rows.itertuples():
            row = got[(r.partition, r.offset)]
            assert row["median"] == median and row["mad"] == mad
            diff = int(r.reading) - median
            if mad > 0:
                assert math.isclose(row["score"], 0.6745 * diff / mad, rel_tol=1e-9)
            elif diff == 0:
                assert row["score"] == 0.0
            else:
                assert math.isinf(row["score"])
            assert row["anomaly"] == (abs(row["score"]) > 3.5)
