"""Ranked search against a plain version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tidewater.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def plain_search(docs, items, top=10):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    found = []
    for item, text in set(items):
        scored = []
        for (doc, counts), n in zip(counted, sizes):
            score = 0
            for term in terms(text):
                if tf := counts[term]:
                    df = sum(term in c for _, c in counted)
                    m = 25 + 75 * n * n_docs // n_terms
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        found += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found, key=repr)


def tables(spark, docs, items):
    # Columns of the same names as those the operator uses inside.
    return (
        spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, id string, score int").repartition(5),
        spark.createDataFrame([(i, t, 7) for i, t in items], "item_id bigint, text string, rank int"),
    )


def got(df):
    return sorted(map(tuple, df.collect()), key=repr)


def made_up_corpus(seed, docs=300, items=25, words=90):
    rng = random.Random(seed)
    pool = [f"w{k}" if k % 7 else f"é{k}Ä" for k in range(words)]
    some = lambda most: " ".join(rng.choice(pool[: rng.choice((9, words))]) for _ in range(rng.randint(0, most)))
    texts = [(k * 3 - 20, some(60)) for k in range(docs)]
    texts += [(5000 + k, texts[7][1]) for k in range(40)]  # ties
    return texts, [(k, some(200 if k % 5 == 0 else 12)) for k in range(items)]


@pytest.mark.parametrize("cells", [search.BLOCK_CELLS, 1])
def test_equals_scoring_every_document(spark, monkeypatch, cells):
    monkeypatch.setattr(search, "BLOCK_CELLS", cells)
    docs, items = made_up_corpus(cells)
    assert got(search.search(*tables(spark, docs, items))) == plain_search(docs, items)


def test_many_queries_are_searched_in_portions(spark, monkeypatch):
    docs, items = made_up_corpus(3, docs=60, items=9)
    monkeypatch.setattr(search, "QUERY_BYTES", 400)
    assert got(search.search(*tables(spark, docs, items), top=3)) == plain_search(docs, items, 3)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "One two"), (3, "One two"), (None, "one"), (4, "?! ..."), (5, "ONE   " + "long " * 50_000)]
    items = [(1, "one TWO one"), (1, "one TWO one"), (1, "long"), (None, "two"), (2, None), (3, "absent")]
    assert got(search.search(*tables(spark, docs, items))) == plain_search(docs, items)


def test_nothing_to_search(spark):
    docs, items = tables(spark, [(1, "one")], [(1, "one")])
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("doc_id = 2"), items)):
        result = search.search(d, i)
        assert result.columns == ["item_id", "rank", "doc_id", "score"] and result.count() == 0
