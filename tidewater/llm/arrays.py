"""Vectorised text handling on the bytes of Arrow string columns.

A column of texts is one byte buffer with offsets. Words, hashes of words and
hashes of byte ranges are found for whole blocks of documents at once with
numpy, so no Python code runs per word. Blocks are cut at document borders
and hold about ``BLOCK_BYTES``, which bounds the memory of a task by the
block size and its longest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
LONG_WORD = 256  # bytes

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True

# Bytes of words that end at white space.
SPACED_WORD = ~_WHITE

# Bytes of words made of digits, letters and everything beyond ASCII (upper case is lowered first).
ALNUM_WORD = np.zeros(256, dtype=bool)
ALNUM_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20210).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for exponents 0..n, kept between calls."""
    if len(_powers["up"]) <= n:
        for key, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(n + 1, np.uint64(base))
            table[0] = 1
            _powers[key] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks: (first row, end row, bytes, offsets of the rows in them).

    A null counts as an empty text. A text longer than a block makes a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(at, at[first] + block_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, raw[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z lowered; every other byte as it is."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes, and each row's range among them.

    A word never crosses a border between rows. Row ``i`` has the words
    ``first[i]`` to ``first[i + 1]``.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = word_bytes[data]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes, from which ``range_hashes`` takes any range."""
    up, _ = _power_table(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=total[1:])
    return total


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges; equal bytes have equal hashes wherever they stand."""
    _, down = _power_table(len(prefix) - 1)
    return mix((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of words of any length, given as byte ranges of a block.

    Sums modulo 2**64 are equal for some different strings of 1,024 bytes and
    more, whatever the base, so long words have a digest instead.
    """
    hashes = range_hashes(prefix_hashes(data), starts, ends)
    for k in np.flatnonzero(ends - starts >= LONG_WORD).tolist():
        hashes[k] = int.from_bytes(blake2b(data[starts[k] : ends[k]], digest_size=8).digest(), "little")
    return hashes


def rolling_hashes(prefix: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width`` bytes from every position on: cheaper than ``range_hashes``, and not equal to them."""
    n = len(prefix) - width
    if n <= 0:
        return np.zeros(0, np.uint64)
    found = prefix[width:] - prefix[:n]
    found *= _power_table(n)[1][:n]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0x94D049BB133111EB)
    return found


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` values in the array (empty if it has fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """True at every position that at least one half-open range covers."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, ends, 1)
    return np.cumsum(change[:-1]) > 0


def mask_to_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


_POSITION_BITS = np.uint64(31)
_POSITION_MASK = np.uint64((1 << 31) - 1)


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest hash in every window of ``width`` hashes, the rightmost of equals.

    Hashes are compared by their upper 33 bits, so that value and position fit
    one integer. Two running minima, from either end of blocks as wide as the
    window, give every window's minimum in a fixed number of passes.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    rows = -(-len(hashes) // width)
    keys = np.full(rows * width, ~np.uint64(0))
    np.bitwise_and(hashes, ~_POSITION_MASK, out=keys[: len(hashes)])
    keys[: len(hashes)] |= np.arange(int(_POSITION_MASK), int(_POSITION_MASK) - len(hashes), -1).view(np.uint64)
    lanes = np.ascontiguousarray(keys.reshape(rows, width).T)  # a step along all blocks at once
    forward = lanes.copy()
    for k in range(1, width):
        np.minimum(forward[k - 1], forward[k], out=forward[k])
    for k in range(width - 2, -1, -1):
        np.minimum(lanes[k + 1], lanes[k], out=lanes[k])
    smallest = np.minimum(lanes.T.ravel()[:n], forward.T.ravel()[width - 1 : width - 1 + n])
    smallest &= _POSITION_MASK
    return (_POSITION_MASK - smallest).view(np.int64)


def list_column(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list column whose rows take ``counts`` values each, in order."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
