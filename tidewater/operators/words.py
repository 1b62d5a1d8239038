"""Tokenize lines and count tokens per key.

These work on static and streaming DataFrames alike. Counting is a plain
``groupBy().agg(count)``: Spark combines partial counts on the map side before
the shuffle, so a very frequent word never reaches one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import split_tokens


def split_words(
    lines: DataFrame,
    line: str | Column = "line",
    keep: Sequence[str] = ("line_id",),
    word: str = "word",
    pos: str | None = "pos",
) -> DataFrame:
    """One row per token occurrence of each line, with its 0-based position.

    Columns: ``keep``, then ``pos`` (unless None) and ``word``. A NULL line gives no rows.
    """
    tokens = split_tokens(line)
    if pos is None:
        return lines.select(*keep, F.explode(tokens).alias(word))
    return lines.select(*keep, F.posexplode(tokens).alias(pos, word)).withColumn(
        pos, F.col(pos).cast("int")
    )


def pair_with_one(tokens: DataFrame, weight: str = "cnt") -> DataFrame:
    """Give every token occurrence the weight 1."""
    return tokens.withColumn(weight, F.lit(1).cast("bigint"))


def count_words(tokens: DataFrame, keys: Sequence[str], word: str = "word", cnt: str = "cnt") -> DataFrame:
    """Occurrences of each distinct token per key."""
    return tokens.groupBy(*keys, word).agg(F.count(F.lit(1)).alias(cnt))


def word_count(lines: DataFrame, keys: Sequence[str] = ("batch_id",), line: str = "line") -> DataFrame:
    """Tokenize lines and count each distinct token per key: ``keys``, word, cnt."""
    tokens = split_words(lines, line=line, keep=list(keys), pos=None)
    return count_words(tokens, list(keys))
