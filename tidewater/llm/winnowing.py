"""Document fingerprints by winnowing.

Every run of ``gram`` bytes has a hash; of each ``window`` neighbouring hashes
the smallest is chosen, the rightmost of equals. Two texts that share
``gram + window - 1`` bytes are therefore sure to share a chosen hash, and the
position kept with it says where. Fingerprints stay small: about
``2 / (window + 1)`` of the positions are chosen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.llm.arrays import list_column, prefix_hashes, range_hashes, rolling_hashes, text_blocks, window_minima

GRAM = 16
WINDOW = 40
FINGERPRINT = "struct<hashes: array<bigint>, positions: array<int>>"


def chosen_positions(grams: np.ndarray, offsets: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the chosen hashes in a block of texts, and how many each text has.

    ``grams`` holds the hash at every byte at which a run of ``gram`` bytes
    fits into the block. A text with fewer hashes than a window has one chosen
    hash; one shorter than ``gram`` has none.
    """
    size = np.diff(offsets)
    minima = window_minima(grams, window)
    row = np.repeat(np.arange(len(size)), size)[: len(minima)]
    whole = np.arange(len(minima)) + window + gram - 1 <= offsets[row + 1]  # the window ends in its own text
    chosen, of = minima[whole], row[whole]
    short = np.flatnonzero((size >= gram) & (size < window + gram - 1))
    one = np.zeros(len(short), np.int64)
    for k, i in enumerate(short):
        values = grams[offsets[i] : offsets[i + 1] - gram + 1]
        one[k] = offsets[i + 1] - gram - int(np.argmin(values[::-1] >> np.uint64(31)))
    chosen, of = np.concatenate((chosen, one)), np.concatenate((of, short))
    chosen = np.unique(chosen)  # texts do not overlap, so positions also order the texts
    return chosen, np.diff(np.searchsorted(chosen, offsets))


def fingerprints(texts: pa.Array, gram: int = GRAM, window: int = WINDOW) -> pa.StructArray:
    """Fingerprints of a column of texts: structs of ``hashes`` and their byte ``positions``, by position."""
    hashes, positions, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for _, _, data, offsets in text_blocks(texts):
        prefix = prefix_hashes(data)
        grams = rolling_hashes(prefix, gram)
        chosen, count = chosen_positions(grams, offsets, gram, window)
        value = grams[chosen] if len(grams) else np.zeros(0, np.uint64)
        tiny = np.flatnonzero((np.diff(offsets) > 0) & (np.diff(offsets) < gram))
        if len(tiny):
            value = np.concatenate((value, range_hashes(prefix, offsets[tiny], offsets[tiny + 1])))
            chosen = np.concatenate((chosen, offsets[tiny]))
            order = np.argsort(chosen, kind="stable")
            value, chosen = value[order], chosen[order]
            count[tiny] = 1
        hashes.append(value.view(np.int64))
        positions.append((chosen - np.repeat(offsets[:-1], count)).astype(np.int32))
        counts.append(count)
    count = np.concatenate(counts)
    return pa.StructArray.from_arrays([list_column(np.concatenate(hashes), count), list_column(np.concatenate(positions), count)], ["hashes", "positions"])


def winnow(text: Column | str, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Fingerprint of a text column, of type ``FINGERPRINT``.

    A text shorter than ``gram`` bytes has one hash, of the whole text; an
    empty or null text has none. Equal texts have equal fingerprints.
    """

    def winnow_texts(texts: pa.Array) -> pa.Array:
        return fingerprints(texts, gram, window)

    return F.arrow_udf(winnow_texts, FINGERPRINT)(text)


def likeness(one: Column, other: Column) -> Column:
    """Jaccard index of two fingerprints' distinct hashes: 1 for equal texts, two empty ones included."""
    both = F.size(F.array_intersect(one["hashes"], other["hashes"]))
    either = F.size(F.array_union(one["hashes"], other["hashes"]))
    return F.when(either == 0, F.lit(1.0)).otherwise(both / either)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as one string: the upper halves of its hashes in hexadecimal, in the order of their positions."""
    return F.array_join(F.transform(fingerprint["hashes"], lambda h: F.lower(F.hex(F.shiftrightunsigned(h, 32)))), " ")
