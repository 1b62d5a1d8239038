"""Token ids equal those of the tiktoken library, and decode to the same bytes."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidewater.llm import bpe
from tidewater.llm.arrays import text_blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _pieces(texts):
    found = []
    for _, _, data, offsets in text_blocks(pa.array(texts), 300):
        raw, starts = data.tobytes(), bpe.piece_starts(data, offsets)
        cuts = sorted({*starts.tolist(), *offsets.tolist()})
        pieces = [(a, raw[a:b]) for a, b in zip(cuts, cuts[1:])]
        assert len(starts) == len(pieces)  # every text starts a piece, and none crosses a border
        found += [[p for at, p in pieces if a <= at < b] for a, b in zip(offsets, offsets[1:])]
    return found


def test_pieces_of_random_texts(library, ranks):
    rng = random.Random(3)
    parts = ["'", "s", "t", "r", "e", "v", "l", "m", "d", " ", "  ", "\n", "\t", "7", "é", "½", "!", "中", "''", " '", "x́", "😀", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(4000)]
    merged = bpe.PieceMerger(ranks)
    got = [[i for p in row for i in np.frombuffer(merged[p], np.int32).tolist()] for row in _pieces(texts)]
    assert got == library.encode_ordinary_batch(texts)


def test_every_kind_of_character(library, ranks):
    texts = [f"a{chr(c)}b1{chr(c)}2 {chr(c)}" for c in [*range(1, 0x3100), 0xA640, 0xFEFF, 0x1D7D8, 0x1F600, 0x10FFFF]]
    merged = bpe.PieceMerger(ranks)
    got = [[i for p in row for i in np.frombuffer(merged[p], np.int32).tolist()] for row in _pieces(texts)]
    assert got == library.encode_ordinary_batch(texts)


@pytest.mark.parametrize("size", [bpe.LONG_PIECE_BYTES, bpe.LONG_PIECE_BYTES + 1, 20_000])
def test_long_pieces(library, ranks, size):
    text = "".join(random.Random(size).choices("abcdeth", k=size))
    assert bpe.PieceMerger(ranks).merge(text.encode()) == library.encode_ordinary(text)


def test_rows_with_nulls_repeats_and_other_columns(spark, ranks, library):
    rows = [(1, "It's 10 o'clock,\n  isn't it?", 5), (2, None, 5), (None, "x", 5), (3, "", 5), (1, "It's 10 o'clock,\n  isn't it?", 5), (4, "né " * 5000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    found = bpe.encode(docs, ranks, decoded=True).withColumn("again", bpe.decode("token_ids", ranks)).collect()
    assert all(r.decoded == r.again for r in found)
    want = sorted((i is not None, i or 0, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.token_ids, bytes(r.decoded)) for r in found) == want
    for r in found:
        assert (r.token_ends or [0])[-1] == len(r.decoded)
        if len(r.token_ends) > 1:
            assert bytes(r.decoded)[: r.token_ends[0]] == library.decode_single_token_bytes(r.token_ids[0])


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(docs, ranks).withColumn("decoded", bpe.decode("token_ids", ranks)).where(F.lit(True)).collect() == []
