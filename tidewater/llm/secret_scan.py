"""Secrets in documents: by their form, and by the entropy of the characters.

Keys of known forms are found by patterns. Others stand out because random
characters are spread more evenly than those of words: a window slides along
every long unbroken string, and its Shannon entropy is kept up by the counts of
the one character that enters and the one that leaves. Strings on an
allow-list, such as UUIDs, file paths and placeholders, are let pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import list_column, lower_ascii, mask_to_runs, ranges_to_mask, text_blocks, word_spans
from tidewater.llm.tables import read_corpus, whole_texts

# Kinds of findings, in the order in which those at the same place are listed.
ASSIGNMENT, ACCESS_KEY, HEX_DIGITS, ENTROPY = KINDS = ("assign", "access", "hex", "entropy")

# A value given to a name such as "password", read in lower case. Values are at least 6 characters long.
_ASSIGNMENT = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_LEAST_VALUE = 6
# An access key id of at least 20 characters.
_ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]{16,}")
_LEAST_HEX = 24


def byte_set(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_LOWER_HEX = byte_set("0123456789abcdef")


@dataclass(frozen=True)
class CharacterClass:
    """Strings of these characters are suspect where ``width`` of them reach ``least`` bits each."""

    characters: str
    width: int
    least: float


CLASSES = (
    CharacterClass("0123456789abcdefABCDEF", 24, 3.0),
    CharacterClass(_LETTERS + _LETTERS.upper() + "0123456789+/_=-", 24, 3.9),
)

# Strings that look random but are no secrets; each pattern must match the whole string.
ALLOWED = (
    r"[+/_=-]*(?:[A-Za-z]+|[0-9]+)(?:[+/_=-]+(?:[A-Za-z]+|[0-9]+))*[+/_=-]*",  # words and numbers between separators, as in paths
    r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}",  # UUIDs
    r"(?i:.*(?:example|placeholder|changeme|xxxx|abcdefgh|0123456).*)",  # placeholders
)

_SCALE = 1 << 20
_PIECE = 1 << 18


def even_windows(symbols: np.ndarray, width: int, least: float) -> np.ndarray:
    """Starts of the windows of ``width`` symbols whose Shannon entropy is at least ``least`` bits.

    With counts ``c``, the entropy is ``log2(width) - sum(c * log2(c)) / width``.
    The sum changes only by the counts of the entering and of the leaving
    symbol, so its running total over all windows is two cumulative sums of
    whole numbers.
    """
    found = [np.zeros(0, np.int64)]
    counts = np.arange(1, width + 1)
    step = np.diff(np.rint(counts * np.log2(counts) * _SCALE).astype(np.int64), prepend=[0, 0])  # by the count that includes the symbol
    most = int((np.log2(width) - least) * width * _SCALE)
    for first in range(0, len(symbols) - width + 1, _PIECE):
        piece = symbols[first : first + _PIECE + width - 1].astype(np.int64)
        n = len(piece)
        at = np.arange(n)
        keys = piece * (n + 1)
        order = np.argsort(piece, kind="stable")
        place = np.empty(n, np.int64)
        place[order] = at
        ordered = (keys + at)[order]
        entering = place - np.searchsorted(ordered, keys + np.maximum(at - width + 1, 0)) + 1
        leaving = np.searchsorted(ordered, keys + np.minimum(at + width, n)) - place
        total = np.cumsum(step[entering])[width - 1 :]
        total[1:] -= np.cumsum(step[leaving])[: n - width]
        found.append(np.flatnonzero(total <= most) + first)
    return np.concatenate(found)


def entropy_ranges(text: np.ndarray, classes: Sequence[CharacterClass], allowed: Sequence[re.Pattern]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of suspect windows whose string no allowed pattern matches."""
    starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for kind in classes:
        first, end, _ = word_spans(text, np.array([0, len(text)]), byte_set(kind.characters))
        long = end - first >= kind.width
        first, end = first[long], end[long]
        if not len(first):
            continue
        size = end - first
        before = np.cumsum(size) - size
        where = np.arange(size.sum()) + np.repeat(first - before, size)
        at = even_windows(text[where], kind.width, kind.least)
        string = np.searchsorted(before, at, side="right") - 1
        inside = at + kind.width <= (before + size)[string]  # the window does not run into the next string
        at, string = at[inside], string[inside]
        harmless = [k for k in np.unique(string).tolist() if any(p.fullmatch(text[first[k] : end[k]].tobytes()) for p in allowed)]
        at = where[at[~np.isin(string, harmless)]]
        starts.append(at)
        ends.append(at + kind.width)
    return mask_to_runs(ranges_to_mask(np.concatenate(starts), np.concatenate(ends), len(text)))


def block_findings(text: np.ndarray, classes: Sequence[CharacterClass], allowed: Sequence[re.Pattern]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(kinds, starts, ends) in bytes of a block of texts with a zero byte after each, by place."""
    lowered = lower_ascii(text).tobytes()
    spans = [[m.span() for m in _ASSIGNMENT.finditer(lowered) if m.end(1) - m.start(1) >= _LEAST_VALUE], [m.span() for m in _ACCESS_KEY.finditer(text.tobytes())]]
    first, end, _ = word_spans(text, np.array([0, len(text)]), _LOWER_HEX)
    long = end - first >= _LEAST_HEX
    places = [np.array(s, np.int64).reshape(-1, 2) for s in spans] + [np.stack((first[long], end[long]), 1)]
    known = np.concatenate(places)
    covered = np.concatenate(([0], np.cumsum(ranges_to_mask(known[:, 0], known[:, 1], len(text)))))
    first, end = entropy_ranges(text, classes, allowed)
    new = covered[end] - covered[first] < end - first  # what known forms cover wholly is not reported again
    places.append(np.stack((first[new], end[new]), 1))
    kinds, known = np.repeat(np.arange(len(places)), [len(p) for p in places]), np.concatenate(places)
    order = np.lexsort((kinds, known[:, 0]))
    return kinds[order], known[order, 0], known[order, 1]


def find_secrets(text: Column | str, classes: Sequence[CharacterClass] = CLASSES, allowed: Sequence[str] = ALLOWED) -> Column:
    """Findings in a text column: an array of (kind, start, end) in characters, by start, then in the order of ``KINDS``.

    Patterns count leftmost matches that do not overlap, each kind for itself.
    A stretch of high entropy is added unless findings of known forms cover
    it. ``allowed`` patterns silence such stretches only. Null and empty texts
    have no findings.
    """
    classes, patterns = tuple(classes), [re.compile(p.encode()) for p in allowed]

    def scan(texts: pa.Array) -> pa.Array:
        parts, counts = [], []
        for first, end, data, offsets in text_blocks(texts):
            joined = np.zeros(len(data) + end - first, np.uint8)
            joined[np.arange(len(data)) + np.repeat(np.arange(end - first), np.diff(offsets))] = data
            offsets = offsets + np.arange(end - first + 1)
            kinds, starts, ends = block_findings(joined, classes, patterns)
            row = np.searchsorted(offsets, starts, side="right") - 1
            characters = np.concatenate(([0], np.cumsum((joined & 0xC0) != 0x80)))
            base = characters[offsets[row]]
            parts.append((kinds, characters[starts] - base, characters[ends] - base))
            counts.append(np.bincount(row, minlength=end - first))
        kinds, starts, ends = (np.concatenate([np.zeros(0, np.int64), *(p[k] for p in parts)]) for k in range(3))
        values = pa.StructArray.from_arrays(
            [pa.array(KINDS).take(pa.array(kinds)), pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32))], ["kind", "start", "end"]
        )
        return list_column(values, np.concatenate([np.zeros(0, np.int64), *counts]))

    return F.arrow_udf(scan, "array<struct<kind: string, start: int, end: int>>")(text)


def as_text(findings: Column) -> Column:
    """``kind:start:end`` of every finding, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of findings of each known form, a digest of them, and all findings."""
    docs = whole_texts(read_corpus(spark, folder, "documents")).select("doc_id", find_secrets("text").alias("found"))
    of = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id",
        of(ASSIGNMENT).alias("n_assign"),
        of(ACCESS_KEY).alias("n_access"),
        of(HEX_DIGITS).alias("n_hex"),
        F.sha2(as_text(F.filter("found", lambda f: f["kind"] != ENTROPY)).cast("binary"), 256).alias("base_sha256"),
        as_text(F.col("found")).alias("spans"),
    )
