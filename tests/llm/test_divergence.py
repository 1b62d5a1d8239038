"""The divergence audit against a plain version on small corpora, and packed term counts against a Counter."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import divergence, term_counts
from tidewater.llm.arrays import lower_ascii, text_blocks, word_spans

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def plain_divergence(docs, least, top):
    groups, held_by, of_lang = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        found = terms(text)
        groups[lang or "", source or ""].update(found)
        of_lang[lang or ""].update(found)
        held_by[lang or ""].update(set(found))
    rows = []
    for (lang, source), counts in groups.items():
        kept = [t for t, n in held_by[lang].items() if n >= least]
        share = lambda c, t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept))
        pairs = [(-sum(abs(share(counts, t) - share(c, t)) for t in kept), other.encode()) for (l, other), c in groups.items() if l == lang and other != source]
        over = [(share(of_lang[lang], t) - share(counts, t), t.encode()) for t in kept if counts[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(f for f in over if f[0] < 0)[:top])):
            rows += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(rows)


def made_up_docs(seed, n=300):
    rng = random.Random(seed)
    pool = ["a", "Bb", "eightchr", "ninechars", "sixteencharslong", "seventeencharlong", "größe", "漢字の長い言葉です", *(f"w{c}x" for c in "abcdefghijklmnop")]
    text = lambda: rng.choice([" ", "1", "_"]).join(rng.choices(pool[: rng.choice((8, len(pool)))], k=rng.randint(0, 30)))
    docs = [(rng.choice(["en", "en", "de", None]), rng.choice(["s0", "s0", "s1", "s2", "é", None, "S3"]), text()) for _ in range(n)]
    return docs + [("en", "no terms", "1 2 3"), ("en", "null", None), ("xx", "rare", "once"), ("xx", "rarer", "")]


def audit(spark, docs, **options):
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, source string, text string, cnt int, term string")
    return sorted(map(tuple, divergence.divergence(table.repartition(4), **options).collect()))


@pytest.mark.parametrize(("block", "rows"), [(64, 400_000), (2, 20)])
def test_equals_plain_version(spark, monkeypatch, block, rows):
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", block)
    monkeypatch.setattr(divergence, "TASK_ROWS", rows)
    docs = made_up_docs(block)
    assert audit(spark, docs, least_docs=20, top_terms=4) == plain_divergence(docs, 20, 4)


def test_empty_corpus(spark):
    assert audit(spark, [("en", "s", "one")] * 2, least_docs=1) == []
    table = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.divergence(table).collect() == []


@pytest.mark.parametrize("held", [50, 10**6])
def test_packed_counts(monkeypatch, held):
    monkeypatch.setattr(term_counts, "HELD_TERMS", held)
    texts = [text for _, _, text in made_up_docs(5)] + ["x" * 100_000 + " Y" * 70_000]
    want, want_texts = Counter(), Counter()
    for k, text in enumerate(texts):
        want.update((t, k % 3) for t in terms(text))
        want_texts.update({(t, k % 3) for t in terms(text)})
    counter, got, got_texts = term_counts.TermCounter(), Counter(), Counter()

    def take():
        for names, groups, counts, held_by in counter.take():
            keys = list(zip(names.to_pylist(), groups.tolist()))
            assert len(set(keys)) == len(keys)
            got.update(dict(zip(keys, counts.tolist())))
            got_texts.update(dict(zip(keys, held_by.tolist())))

    for first, end, data, offsets in text_blocks(pa.array(texts), 3000):
        data = lower_ascii(data)
        counter.add(data, *word_spans(data, offsets, term_counts.LETTERS), np.arange(first, end) % 3)
        if counter.full():
            take()
    take()
    assert got == want and got_texts == want_texts
