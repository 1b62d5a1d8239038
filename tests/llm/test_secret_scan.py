"""Secret scans against patterns applied to whole texts and entropies counted window by window.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import secret_scan as scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
MIXED = string.ascii_letters + string.digits


def plain_base(text):
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda f: (f[1], scan.KINDS.index(f[0])))


def plain_entropy(text):
    covered = set()
    for kind in scan.CLASSES:
        for m in re.finditer("[" + re.escape(kind.characters) + "]+", text):
            if any(re.fullmatch(p, m[0]) for p in scan.ALLOWED):
                continue
            for at in range(m.start(), m.end() - kind.width + 1):
                counts = Counter(text[at : at + kind.width]).values()
                if -sum(c / kind.width * math.log2(c / kind.width) for c in counts) >= kind.least:
                    covered |= set(range(at, at + kind.width))
    starts = sorted(k for k in covered if k - 1 not in covered)
    return [("entropy", a, next(k for k in range(a, len(text) + 1) if k not in covered)) for a in starts]


def plain(text):
    base = plain_base(text)
    known = {k for _, a, b in base for k in range(a, b)}
    added = [f for f in plain_entropy(text) if not known.issuperset(range(f[1], f[2]))]
    return sorted(base + added, key=lambda f: (f[1], scan.KINDS.index(f[0])))


def findings(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(3)
    rows = table.select("n", scan.find_secrets("text").alias("found")).collect()
    return [[tuple(f) for f in found] for _, found in sorted(rows)]


def made_up_texts(seed, n=400):
    rng = random.Random(seed)
    some = lambda letters, least, most: "".join(rng.choices(letters, k=rng.randint(least, most)))
    makers = [
        lambda: rng.choice(["password", "PassWD", "secret", "token", "API_KEY", "apikey", "Token"]) + rng.choice(["", '"', "'"]) + rng.choice([" = ", ":", "=", " :  ", " "]) + rng.choice(["", '"']) + some(MIXED + "+/_.=-", 0, 20),
        lambda: "AKIA" + some(string.ascii_uppercase + string.digits, 0, 30),
        lambda: some("0123456789abcdef", 1, 60),
        lambda: some("0123456789ABCDEF", 1, 60),
        lambda: some(MIXED + "+/_=-", 1, 70),
        lambda: "/".join(some(string.ascii_lowercase, 1, 9) for _ in range(9)),
        lambda: some("äöü€😀 ", 1, 9),
        lambda: some("abc ", 1, 50),
    ]
    return ["".join(rng.choice(makers)() + rng.choice(["", " ", "\n", "."]) for _ in range(rng.randint(0, 8))) for _ in range(n)]


def test_equals_plain_scan(spark):
    texts = made_up_texts(1)
    got = findings(spark, texts)
    want = [plain(t) for t in texts]
    assert got == want
    assert {kind for found in want for kind, _, _ in found} == set(scan.KINDS)


def test_short_keys_inside_a_failed_match_stay_unread(spark):
    text = "token:token:abcdefgh and secret = abcdefgh"
    assert findings(spark, [text]) == [[("assign", 25, 42)]] == [plain(text)]


@pytest.mark.parametrize("piece", [1, 7, 1 << 18])
def test_entropy_by_incremental_counts(monkeypatch, piece):
    monkeypatch.setattr(scan, "_PIECE", piece)
    symbols = np.random.default_rng(piece).integers(0, 9, 300).astype(np.uint8)
    bits = [-sum(c / 12 * math.log2(c / 12) for c in Counter(symbols[k : k + 12].tolist()).values()) for k in range(289)]
    assert scan.even_windows(symbols, 12, 2.5).tolist() == [k for k, b in enumerate(bits) if b >= 2.5]
    assert not len(scan.even_windows(symbols[:11], 12, 0.0))


def test_allow_list(spark):
    key = "q7Rt2Zx9Lm4Vb8Nc1Kd6Wp3Hs5Jf0Gy"
    texts = [key, f"{key}EXAMPLE", "123e4567-e89b-12d3-a456-426614174000", "/usr/local/share/Documents-and-Settings/quick-brown-fox", f"password = {key}EXAMPLE"]
    assert [[kind for kind, _, _ in found] for found in findings(spark, texts)] == [["entropy"], [], [], [], ["assign"]]


def test_odd_texts(spark):
    secret = "é" * 40 + " token=abcdef"
    assert findings(spark, [None, "", "AKIA" + "A" * 12, "A" * 9, secret, secret, "x" * 2_000_000 + " " + secret]) == [
        [], [], [], [], [("assign", 41, 53)], [("assign", 41, 53)], [("assign", 2_000_042, 2_000_054)],
    ]
    assert findings(spark, ["a"])[0] == [] and spark.createDataFrame([], "text string").select(scan.find_secrets("text")).collect() == []
