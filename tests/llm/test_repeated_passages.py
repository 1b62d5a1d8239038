"""Removed bytes against a scan that remembers every string."""

import random

import numpy as np
import pytest

from tests.llm.brute import repeated_runs
from tidewater.llm import repeated_passages
from tidewater.llm.filters import BITS, MOST_BITS, KeySet
from tidewater.llm.repeated_passages import beginnings_ranked, previous_smaller, repeated_ranges, repeated_starts, without_ranges


def made_documents() -> dict:
    """Made-up texts with passages, whole copies and repeats inside a text."""
    rng = random.Random(2)
    some = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    passages = [some(rng.randrange(60, 300)) for _ in range(6)]
    docs = {0: None, 1: "", 2: "short", 3: "x" * 450, 4: some(99), 6: some(700)}
    docs |= {5: docs[6], 7: docs[6], 8: docs[4], 9: "x" * 101}
    for k in range(10, 90):
        docs[k] = "".join(rng.choice([some(rng.randrange(80)), rng.choice(passages), rng.choice(passages)[rng.randrange(40) :]]) for _ in range(rng.randrange(1, 7)))
    return docs


@pytest.mark.parametrize("shared_out", [200_000, 10])
def test_ranges_equal_a_full_scan(spark, monkeypatch, shared_out):
    monkeypatch.setattr(repeated_passages, "GROUP_STRETCHES", shared_out)
    docs = made_documents()
    table = spark.createDataFrame([(i, t, 0) for i, t in docs.items()] + [(None, "x" * 300, 0), (6, docs[6], 0)], "doc_id long, text string, start int").repartition(4)
    found = {r.doc_id: list(zip(r.starts, r.ends)) for r in repeated_ranges(table).collect()}
    assert found == {i: runs for i, runs in repeated_runs(docs, 100).items() if runs}


@pytest.mark.parametrize("partitions", [1, 6])
def test_repeated_rows_are_one_document(spark, partitions):
    """Made-up texts, each in several rows: only what another place holds earlier is repeated."""
    rng = random.Random(8)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = some(200)
    docs = {1: some(500), 2: some(90) + passage, 3: passage + some(300), 4: "y" * 250}
    table = spark.createDataFrame([row for row in docs.items() for _ in range(3)], "doc_id long, text string").repartition(partitions)
    found = {r.doc_id: list(zip(r.starts, r.ends)) for r in repeated_ranges(table).collect()}
    assert found == {i: runs for i, runs in repeated_runs(docs, 100).items() if runs}


def test_no_documents(spark):
    assert repeated_ranges(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffix_order():
    rng = np.random.default_rng(4)
    text = rng.integers(97, 99, 300).astype(np.uint8)
    raw = text.tobytes() + bytes(40)
    for length in (1, 5, 8, 13, 16, 33):
        parts = [raw[k : k + length] for k in range(len(text))]
        order = {p: k for k, p in enumerate(sorted(set(parts)))}
        assert beginnings_ranked(text, length).tolist() == [order[p] for p in parts]
        starts = np.arange(0, len(text) - length + 1)
        assert repeated_starts(text, starts, length).tolist() == [parts[k] in parts[:k] for k in starts]


def test_previous_smaller():
    values = np.random.default_rng(0).permutation(500)
    want = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(500)]
    assert previous_smaller(values).tolist() == want


def test_whole_characters_stay(spark):
    row = spark.createDataFrame([("aéb€c", [2, 6], [4, 7]), (None, None, None), ("ab", None, None)], "text string, starts array<long>, ends array<long>")
    cut, none, all_of_it = (bytes(r[0]) for r in row.select(without_ranges("text", "starts", "ends", whole_characters=True)).collect())
    assert (cut.decode(), none, all_of_it) == ("aé€c", b"", b"ab")


def test_the_filter_of_anchors_grows_with_them(spark, monkeypatch):
    """Ten million anchors would fill a filter of the least size to a seventh."""
    sizes = []

    class Watched(KeySet):
        def __init__(self, keys, column, bits=BITS):
            sizes.append(bits)
            super().__init__(keys, column)

    monkeypatch.setattr(repeated_passages, "KeySet", Watched)
    monkeypatch.setattr("pyspark.sql.classic.dataframe.DataFrame.count", lambda table: 10_000_000)
    repeated_ranges(spark.createDataFrame([(1, "a" * 300)], "doc_id long, text string"))
    assert sizes == [1 << 27, 1 << 27] and 1 << 27 <= MOST_BITS
