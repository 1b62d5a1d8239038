"""Words hit by test items, against a search for every window."""

import random

import pytest

from tests.llm.brute import ALNUM, lowered
from tidewater.llm import decontamination


def expected(text, items):
    words = ALNUM.findall(lowered(text))
    hit, found = set(), set()
    for item, content in items:
        own = ALNUM.findall(lowered(content))
        for k in range(max(len(own) - 9, min(len(own), 1))):
            window = own[k : k + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found |= {item} - {None}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("pattern_bytes", [decontamination.PATTERN_BYTES, 3000])
def test_hits_equal_a_plain_search(spark, monkeypatch, pattern_bytes):
    monkeypatch.setattr(decontamination, "PATTERN_BYTES", pattern_bytes)  # the smaller bound takes several turns
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcé1", k=2))
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate([3, 9, 10, 11, 30, 40])] + [(7, None), (8, "?!"), (None, "null has no name here"), (4, "ab ab ab")]
    docs = [(0, None), (1, ""), (2, "---"), (3, "ab ab ab ab ab"), (4, "ab ab"), (5, "NULL has, no 'name' HERE")]
    for k in range(6, 80):
        parts = [rng.choice([" ".join(word() for _ in range(rng.randrange(8))), rng.choice(items)[1] or "", (rng.choice(items)[1] or "")[4:].upper()]) for _ in range(4)]
        docs.append((k, rng.choice([" ", ", ", "\n--"]).join(parts)))
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    found = {r.doc_id: r for r in decontamination.find_items(table, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for doc, text in docs:
        r = found[doc]
        assert (r.n_words, r.n_hit, r.item_ids) == expected(text, items), text
        spans = [(text or "").encode()[a:b].decode() for a, b in zip(r.span_starts, r.span_ends)]
        assert sum(len(ALNUM.findall(lowered(s))) for s in spans) == r.n_hit


def test_no_items_and_no_documents(spark):
    items, docs = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [(r.n_words, r.n_hit, r.item_ids) for r in decontamination.find_items(docs, items).collect()] == [(2, 0, [])]
    assert decontamination.find_items(docs.where("false"), items).collect() == []


def test_turns_give_the_same_spans(spark, monkeypatch):
    words = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen".split()
    docs = spark.createDataFrame([(1, "x " + ", ".join(words) + " y"), (1, "x " + ", ".join(words) + " y"), (None, "Five six"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(words)), ("b", "five six"), ("b", "y")], "item_id string, text string")
    found = []
    for pattern_bytes in (decontamination.PATTERN_BYTES, 100):
        monkeypatch.setattr(decontamination, "PATTERN_BYTES", pattern_bytes)
        found.append(sorted(decontamination.find_items(docs, items).collect(), key=str))
    assert found[0] == found[1] and found[0][0].item_ids == ["a", "b"] and len(found[0]) == 4
