"""Backlogs and alert episodes against step-by-step versions."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import table_folder
from tidewater.plans import messages, quality
from tidewater.sources.tables import read_lines


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("capacity", [None, 1, 3])
def test_backlog_by_walking_the_batches(spark, folder, capacity):
    path = table_folder(folder)
    times = {r.line_id: int(r.us // 3_000_000) for r in read_lines(spark, path).selectExpr("line_id", "unix_micros(arrived_at) us").collect()}
    arrived, want, waiting = Counter(times.values()), [], 0
    low, high = min(arrived), max(arrived)
    limit = capacity or -(-6 * len(times) // (5 * (high - low + 1)))
    for batch in range(low, high + 1):
        processed = min(limit, waiting + arrived[batch])
        waiting += arrived[batch] - processed
        want.append((batch, arrived[batch], processed, waiting, -(-waiting // limit)))
    assert sorted(map(tuple, quality.batch_capacity_plan(spark, path, capacity).collect())) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(("limit", "least"), [(70, 2), (30, 1)])
def test_episodes_by_walking_each_device(spark, folder, limit, least):
    path = table_folder(folder)
    devices: dict[str, dict[int, int]] = {}
    for r in messages.kafka_metrics_parse(spark, path).where("parsed").collect():
        own = devices.setdefault(r.device, {})
        own[r.event_ms] = max(r.reading, own.get(r.event_ms, r.reading))
    want = []
    for device, readings in devices.items():
        run: list[int] = []
        for at in [*sorted(readings), None]:
            if at is not None and readings[at] >= limit:
                run.append(at)
                continue
            if len(run) >= least:
                want.append((device, run[0], run[-1], at, len(run), max(readings[k] for k in run)))
            run = []
    got = sorted(map(tuple, messages.device_alert_episodes(spark, path, limit, least).collect()))
    assert got == sorted(want)
