"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three neighbouring letters are
bound into one vector by permuting (rolling) each by its place and multiplying
them; a text is the sum of its letter triples, a language the sum of its
normalised training texts. A text gets the language whose profile has the
highest cosine with it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import text_blocks
from tidewater.llm.tables import read_corpus, whole_texts

DIMENSIONS = 512
UNKNOWN = "und"
_SYMBOLS = 128
_TEXTS_AT_ONCE = 256
_TRIPLES_AT_ONCE = 4096

_tables: dict[str, np.ndarray] = {}


def _symbol_of_code() -> np.ndarray:
    """Blank (0) for what is no letter; a to z as 1 to 26; other letters share the next 101 symbols."""
    if "symbol" not in _tables:
        table = np.zeros(0x110000, np.uint8)
        for code in range(0x110000):
            if unicodedata.category(chr(code))[0] == "L":
                low = ord(chr(code).lower()[0])
                table[code] = low - 96 if 97 <= low <= 122 else 27 + low % 101
        _tables["symbol"] = table
    return _tables["symbol"]


def _letter_vectors() -> np.ndarray:
    if "letters" not in _tables:
        _tables["letters"] = np.random.default_rng(7919).choice(np.array([-1, 1], np.int8), (_SYMBOLS, DIMENSIONS))
    return _tables["letters"]


def text_vectors(texts: pa.Array) -> np.ndarray:
    """One row per text: the sum of its bound letter triples, scaled to length 1 (zero without letters)."""
    letters = _letter_vectors()
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    parts = [np.zeros((0, DIMENSIONS), np.float32)]
    for _, _, data, offsets in text_blocks(texts):
        code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        at = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), offsets)
        for low in range(0, len(at) - 1, _TEXTS_AT_ONCE):
            border = at[low : low + _TEXTS_AT_ONCE + 1]
            rows = len(border) - 1
            row = np.repeat(np.arange(rows), np.diff(border))
            size = len(row) + 2 * rows  # a blank before and after each text
            symbol, of = np.zeros(size, np.uint32), np.zeros(size, np.int64)
            place = np.arange(len(row)) + 2 * row + 1
            symbol[place] = _symbol_of_code()[code[border[0] : border[-1]]]
            starts = border[:-1] - border[0] + 2 * np.arange(rows)
            of[starts[1:]] = 1
            of = np.cumsum(of)
            keep = symbol != 0
            keep[1:] |= symbol[:-1] != 0
            keep[starts] = True
            symbol, of = symbol[keep], of[keep]
            triple = (symbol[:-2] << 14) + (symbol[1:-1] << 7) + symbol[2:]
            inside = (of[:-2] == of[2:]) & (triple != 0)
            triple, of = triple[inside], of[:-2][inside]
            seen = np.zeros(_SYMBOLS**3, bool)
            seen[triple] = True
            known = np.flatnonzero(seen)
            column = np.zeros(_SYMBOLS**3, np.int32)
            column[known] = np.arange(len(known))
            column = column[triple]
            total = np.zeros((rows, DIMENSIONS), np.float32)
            for k in range(0, len(known), _TRIPLES_AT_ONCE):
                some = known[k : k + _TRIPLES_AT_ONCE]
                here = (column >= k) & (column < k + len(some)) if len(known) > _TRIPLES_AT_ONCE else slice(None)
                counts = np.bincount(of[here] * len(some) + column[here] - k, minlength=rows * len(some))
                bound = first[some >> 14] * second[(some >> 7) & 127] * letters[some & 127]
                total += counts.reshape(rows, -1).astype(np.float32) @ bound.astype(np.float32)
            parts.append(total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9))
    return np.concatenate(parts)


@dataclass(frozen=True)
class Profiles:
    """Languages and their vectors of length 1: a few kilobytes a language, whatever the corpus."""

    languages: list[str]
    vectors: np.ndarray


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Sum the text vectors of each language over all rows; rows without language or letters add nothing.

    Each task sends one vector per language, however many rows it reads.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors = text_vectors(batch.column(0))
            names = batch.column(1).dictionary_encode()
            which = names.indices.to_numpy(zero_copy_only=False)
            for k, name in enumerate(names.dictionary.to_pylist()):
                sums[name] = sums.get(name, 0) + vectors[which == k].sum(axis=0, dtype=np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()])], ["lang", "vector"])

    rows = whole_texts(docs).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    parts = rows.mapInArrow(bundle, "lang string, vector array<double>")
    summed = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    vectors: dict[str, np.ndarray] = {}
    for lang, pos, total in summed.collect():  # languages times dimensions
        vectors.setdefault(lang, np.zeros(DIMENSIONS))[pos] = total
    languages = sorted(lang for lang, v in vectors.items() if v.any())
    stacked = np.array([vectors[lang] / np.linalg.norm(vectors[lang]) for lang in languages]).reshape(-1, DIMENSIONS)
    return Profiles(languages, stacked.astype(np.float32))


def identify(text: Column | str, profiles: Profiles) -> Column:
    """The most similar language of each text and the cosine with it, as a struct of ``lang`` and ``score``.

    A null text, one without letters, or no learned language gives ``und``
    and 0. Of equally similar languages the alphabetically first is taken.
    """

    def predict(texts: pa.Array) -> pa.Array:
        vectors = text_vectors(texts)
        if not profiles.languages:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))], ["lang", "score"])
        cosines = vectors @ profiles.vectors.T
        best = cosines.argmax(axis=1)
        some = vectors.any(axis=1)
        score = np.where(some, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
        names = [*profiles.languages, UNKNOWN]
        return pa.StructArray.from_arrays([pa.array(names).take(pa.array(np.where(some, best, len(names) - 1))), pa.array(score)], ["lang", "score"])

    # Called nondeterministic, it is not run again for a filter on its result.
    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()(text)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from profiles of three quarters of the documents; the rest test them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", identify("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
