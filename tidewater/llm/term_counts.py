"""Counts of terms by packing them into machine words.

Most terms are short. Up to 8 bytes fit one 64-bit number and up to 16 bytes
two, so terms are sorted by radix and counted by runs of equal numbers, without
one string being built per occurrence. Longer terms are sorted as bytes, in a
bucket for each length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LETTERS = np.zeros(256, dtype=bool)  # bytes of terms: ASCII letters (lower case), and everything beyond ASCII
LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True

WORD = 8
# Terms that a counter holds before it counts them.
HELD_TERMS = 2_000_000
# Bytes of terms over 16 bytes that a counter holds.
HELD_BYTES = 16 << 20


def radix_order(keys: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """``order`` rearranged so that the keys rise, the first one counting most; equal rows keep their order."""
    for key in reversed(keys):
        digits = key.view(np.uint16).reshape(len(key), -1)
        for k in range(digits.shape[1]):
            digit = digits[order, k]
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit, kind="stable")]  # numpy sorts 16-bit numbers by radix
    return order


def pack(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The terms' bytes as 64-bit numbers, one for every 8 bytes of the longest; none holds a zero byte inside."""
    longest = int((ends - starts).max(initial=0))
    padded = np.concatenate((data, np.zeros(longest + WORD, np.uint8)))
    everywhere = np.ndarray((len(padded) - WORD + 1,), "<u8", padded, strides=(1,))
    packed = []
    for at in range(0, longest, WORD):
        left = np.clip(ends - starts - at, 0, WORD).astype(np.uint64)
        mask = np.where(left == WORD, ~np.uint64(0), (np.uint64(1) << (left * np.uint64(8) % np.uint64(64))) - np.uint64(1))
        packed.append(everywhere[starts + at] & mask)
    return packed


def unpack(packed: list[np.ndarray]) -> pa.Array:
    raw = np.stack(packed, 1).view(np.uint8).reshape(len(packed[0]), -1)
    offsets = np.concatenate(([0], np.cumsum((raw != 0).sum(axis=1)))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(raw), pa.py_buffer(offsets), pa.py_buffer(raw[raw != 0])).cast(pa.string())


class TermCounter:
    """Counts terms per group of texts, and the texts that hold them."""

    def __init__(self) -> None:
        self._words: dict[int, list[tuple]] = defaultdict(list)  # by number of 64-bit words: packed terms, texts
        self._long: dict[int, list[tuple[bytes, int]]] = defaultdict(list)  # by length
        self._groups: list[np.ndarray] = []
        self._texts = self._terms = self._bytes = 0

    def full(self) -> bool:
        return self._terms >= HELD_TERMS or self._bytes >= HELD_BYTES

    def add(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, range_of: np.ndarray, groups: np.ndarray) -> None:
        """Take in a block of texts: the terms' ranges in ``data``, each text's range among them, each text's group."""
        text = np.repeat(np.arange(len(groups), dtype=np.int32), np.diff(range_of)) + np.int32(self._texts)
        size = ends - starts
        for words, some in ((1, size <= WORD), (2, (size > WORD) & (size <= 2 * WORD))):
            if some.any():
                self._words[words].append((pack(data, starts[some], ends[some]), text[some]))
        for k in np.flatnonzero(size > 2 * WORD).tolist():
            self._long[int(size[k])].append((data[starts[k] : ends[k]].tobytes(), int(text[k])))
            self._bytes += int(size[k])
        self._groups.append(groups)
        self._texts += len(groups)
        self._terms += len(starts)

    def take(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """(terms, groups, counts, texts) of what was added since the last call, one row per term and group."""
        group_of = np.concatenate([np.zeros(0, np.int64), *self._groups]).astype(np.uint64)
        for _, parts in sorted(self._words.items()):
            packed = [np.concatenate(p) for p in zip(*(p[0] for p in parts))]
            text = np.concatenate([p[1] for p in parts])
            order = radix_order([*packed, group_of[text]], np.arange(len(text)))
            first, *counted = _runs([p[order] for p in packed], text[order], group_of)
            yield unpack([p[order[first]] for p in packed]), *counted
        for length, parts in sorted(self._long.items()):
            terms, text = np.array([p[0] for p in parts], f"S{length}"), np.array([p[1] for p in parts])
            order = np.argsort(group_of[text], kind="stable")
            order = order[np.argsort(terms[order], kind="stable")]
            first, *counted = _runs([terms[order]], text[order], group_of)
            yield pa.array([t.decode() for t in terms[order[first]].tolist()], pa.string()), *counted
        self.__init__()


def _runs(keys: list[np.ndarray], text: np.ndarray, group_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of sorted terms: where a run of one term and group begins, its group, its length, and its number of texts."""
    group = group_of[text]
    new = np.ones(len(text), bool)
    new[1:] = group[1:] != group[:-1]
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    other = new.copy()
    other[1:] |= text[1:] != text[:-1]
    return first, group[first].astype(np.int64), np.diff(first, append=len(text)), np.add.reduceat(other.astype(np.int64), first)
