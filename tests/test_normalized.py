"""Normalized word totals against a direct Python count."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import pandas as pd
import pytest

from tests.conftest import table_folder
from tidewater.plans import quality

# Characters with the Unicode White_Space property.
WHITE_SPACE = re.compile(
    "[\u0009-\u000d\u0020\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_normalized_counts(spark, folder):
    path = table_folder(folder)
    lines = pd.read_parquet(f"{path}/line_feed.parquet").drop_duplicates("line_id")
    expected = Counter()
    for line in lines["line"].dropna():
        for piece in WHITE_SPACE.split(line.replace("\u200b", "")):
            if piece:
                expected[unicodedata.normalize("NFC", piece).casefold()] += 1
    got = {r.word: r.cnt for r in quality.normalized_word_count(spark, path).collect()}
    assert got == dict(expected)
