"""Fingerprints against a step-by-step version, and the promise that shared passages leave a shared hash."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidewater.llm.arrays import window_minima
from tidewater.llm.winnowing import GRAM, WINDOW, as_text, fingerprints, likeness, winnow


def test_window_minima_take_the_rightmost_of_equals():
    rng = np.random.default_rng(5)
    hashes = rng.integers(0, 6, 400).astype(np.uint64) << np.uint64(40)
    for width in (1, 2, 7, 64, 400, 401):
        want = [max(range(k, k + width), key=lambda i: (-int(hashes[i]), i)) for k in range(len(hashes) - width + 1)]
        assert window_minima(hashes, width).tolist() == want


def test_shared_passages_share_a_hash():
    rng = random.Random(1)
    letters = "abcdefgh "
    for _ in range(60):
        shared = "".join(rng.choices(letters, k=GRAM + WINDOW - 1))
        one, other = ("".join(rng.choices(letters, k=rng.randrange(300))) + shared + "".join(rng.choices(letters, k=rng.randrange(300))) for _ in range(2))
        a, b = fingerprints(pa.array([one, other])).to_pylist()
        assert set(a["hashes"]) & set(b["hashes"])


def test_positions_do_not_depend_on_neighbours():
    texts = ["", "ab", "a" * GRAM, "abcdefghij " * 3, "the same again and again " * 40, "ü" * 200]
    together = fingerprints(pa.array(texts)).to_pylist()
    assert together == [fingerprints(pa.array([t])).to_pylist()[0] for t in texts]
    assert together[0]["hashes"] == [] and len(together[1]["hashes"]) == 1


def test_column_with_nulls_and_short_texts(spark):
    rows = [(1, None), (2, ""), (3, "tiny"), (4, "tiny"), (5, "a longer text " * 30)]
    found = spark.createDataFrame(rows, "id int, text string").withColumn("mark", winnow("text"))
    pairs = found.alias("a").join(found.alias("b"), F.lit(True)).select("a.id", F.col("b.id").alias("other"), likeness(F.col("a.mark"), F.col("b.mark")).alias("near"), as_text(F.col("a.mark")).alias("text"))
    near = {(r.id, r.other): r.near for r in pairs.collect()}
    assert near[1, 2] == near[3, 4] == near[5, 5] == 1 and near[3, 5] == near[1, 5] == 0
    assert {r.id for r in pairs.collect() if not r.text} == {1, 2}
