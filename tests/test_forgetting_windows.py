"""Windows with a condition that forgets keys, and with reductions that have no inverse, against plain walks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidewater.functions.time import SlidingWindow
from tidewater.operators import batches, windows
from tidewater.plans import lines
from tidewater.streaming import runs


def plain_kept(counts, condition, last):
    """Walk through the slides word by word."""
    panes = {}
    for batch, word, cnt in counts:
        panes[word, batch // 2] = panes.get((word, batch // 2), 0) + cnt
    rows = []
    for word in {w for w, _ in panes}:
        kept = False
        for k in range(last + 1):
            new, old = panes.get((word, k), 0), panes.get((word, k - 1), 0)
            total = new + old if kept else new
            kept = (kept or new > 0) and condition(word, total)
            if kept:
                rows.append((k, word, total))
    return sorted(rows)


CONDITIONS = {
    "busy": (lambda w, c: c > 5, lambda w, c: c > 5),
    "any": (lambda w, c: c > 0, lambda w, c: c > 0),
    "even": (lambda w, c: c % 2 == 0, lambda w, c: c % 2 == 0),  # holds for 0, so a word can stay without occurring
    "few": (lambda w, c: c.between(1, 4) | (w == "a"), lambda w, c: 1 <= c <= 4 or w == "a"),
}


@pytest.mark.parametrize("name", CONDITIONS)
@pytest.mark.parametrize("block", [3, 4096])
def test_forgotten_words_start_anew(spark, monkeypatch, name, block):
    monkeypatch.setattr(batches, "SERIES_BLOCK", block)
    rng = random.Random(name)
    counts = list({(b, w): (b, w, rng.randint(1, 4)) for w in "abcd" for b in range(60) if rng.random() < 0.5 and b not in range(20, 33)}.values())
    got = windows.window_kept(spark.createDataFrame(counts, "batch_id bigint, word string, cnt bigint"), CONDITIONS[name][0], F.lit(31))
    assert sorted(map(tuple, got.collect())) == plain_kept(counts, CONDITIONS[name][1], 31)


def test_longer_windows_are_refused(spark):
    with pytest.raises(ValueError, match="two slides"):
        windows.window_kept(spark.createDataFrame([], "batch_id bigint, word string, cnt bigint"), lambda w, c: c > 0, F.lit(1), window=SlidingWindow(6, 2))


def test_keeping_every_word_that_occurs_is_the_plain_window(spark, small):
    kept = runs.window_busy_words(spark, small, condition=lambda word, cnt: cnt > 0)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, lines.window_word_count(spark, small).collect()))


@pytest.mark.parametrize("width", [1, 2, 7, 50])
def test_trailing_extremes(spark, width):
    rng = random.Random(width)
    rows = [(k, b, rng.randint(0, 5)) for k, first in (("x", 3), ("y", 13)) for b in range(first, 40)]
    series = spark.createDataFrame(rows, "k string, b bigint, n bigint")
    got = windows.trailing_reduce(series, ["k"], "b", width, {"top": (F.col("n"), windows.LARGEST), "low": (F.col("n"), windows.SMALLEST)})
    near = lambda k, b: [n for k2, b2, n in rows if k2 == k and b - width < b2 <= b]
    assert sorted(map(tuple, got.collect())) == [(k, b, n, max(near(k, b)), min(near(k, b))) for k, b, n in rows]
