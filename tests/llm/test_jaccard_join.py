"""Groups of near copies against a comparison of all pairs."""

import random

import pytest

from tests.llm.brute import components, near_duplicates
from tidewater.llm import jaccard_join
from tidewater.llm.graph import connected_components


def made_documents(seed: int) -> dict:
    """Made-up texts: unrelated ones, a shared passage, and many copies with a few changed words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeghinorst", k=5))
    passage = " ".join(word() for _ in range(14))
    docs = {0: None, 1: "", 2: " \t", 3: "one two", 4: "ONE  two", 5: "one two three", 6: "a b c d e", 7: "a b c d e", 8: "ok " * 50, 9: "ok " * 70}
    for origin in range(6):
        text = [word() for _ in range(rng.choice([30, 90, 200]))]
        for _ in range(25):
            copy = list(text)
            for _ in range(rng.randrange(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = word()
            docs[len(docs)] = " ".join(copy)
    for _ in range(60):
        docs[len(docs)] = f"{' '.join(word() for _ in range(rng.randrange(2, 40)))} {passage}"
    return docs


@pytest.mark.parametrize(("common", "block"), [(48, 1024), (3, 8)])
def test_groups_equal_all_pairs(spark, monkeypatch, common, block):
    monkeypatch.setattr(jaccard_join, "COMMON", common)
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    docs = made_documents(common)
    rows = [(i, t, 1) for i, t in docs.items()] + [(None, "a b c d e", 1), (3, docs[3], 1)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, size int").repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_duplicates(docs)
    assert len(found) == len(docs)


def test_long_words_that_differ_are_not_linked(spark):
    """Made-up words in which every half is the other one with its letters swapped."""
    word = "".join("ab"[k.bit_count() & 1] for k in range(2048))
    swapped = word.translate(str.maketrans("ab", "ba"))
    docs = {1: word, 2: swapped, 3: f"{word} one two three four {swapped} one two three four", 4: swapped.upper()}
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_duplicates(docs)


def test_copies_of_unrelated_texts_are_not_indexed(spark, monkeypatch):
    """Made-up texts without a common shingle, each in every partition."""
    rng, indexed, pairs = random.Random(5), [], jaccard_join._pairs_by_position
    monkeypatch.setattr(jaccard_join, "_pairs_by_position", lambda index: indexed.append(index.count()) or pairs(index))
    texts = [" ".join("".join(rng.choices("abcdeghinorst", k=6)) for _ in range(200)) for _ in range(5)]
    rows = [(k, texts[k % 5]) for k in range(30)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k % 5 for k in range(30)}
    assert indexed == [0]


def test_no_documents(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_paths_and_stars(spark):
    rng = random.Random(8)
    links = [(k, k + 1) for k in range(70)] + [(1000, k) for k in range(500, 560)] + [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)]
    rng.shuffle(links)
    links = [(a, b) if rng.random() < 0.5 else (b, a) for a, b in links if a != b]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == components({n for link in links for n in link}, links)
