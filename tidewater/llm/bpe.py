"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer.

Texts are cut into pieces (a contraction, a word, a number, a run of other
characters, white space) without regular expressions. Every code point has a
class, and a small automaton over classes says where a piece starts. What a
stretch of text does to the automaton is a function from state to state; such
functions compose associatively, so numpy scans a whole block of documents at
once instead of stepping through its characters.

The slices between the starts go through a cache of already merged pieces.
Vocabularies are given as ranks (token bytes -> id), never trained here.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import list_column, text_blocks
from tidewater.llm.tables import read_corpus, whole_texts

RANKS_FILE = "byte_bpe_50k.tiktoken"
CACHED_PIECES = 150_000  # twice, with those of the generation before
CACHED_PIECE_BYTES = 48
LONG_PIECE_BYTES = 400
NO_PAIR = 1 << 40

# What a character is to the automaton. PREFIX is a blank right before other text, which
# starts that text's piece; SHORT and LONG are apostrophes that may open 's 't 'm 'd and 're 've 'll.
LETTER, NUMBER, OTHER, SHORT, LONG, PREFIX, SPACE = range(7)
# State after a character: FRESH means that the next one starts a piece, ONE_MORE and
# TWO_MORE that the rest of a contraction is still to come.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_PREFIX, ONE_MORE, TWO_MORE = range(7)

# The Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _next_state(state: int, symbol: int) -> int:
    if state == TWO_MORE:
        return ONE_MORE
    if state == ONE_MORE:
        return FRESH
    if symbol in (SHORT, LONG):
        if state in (IN_OTHER, AFTER_PREFIX):
            return IN_OTHER
        return ONE_MORE if symbol == SHORT else TWO_MORE
    return {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, PREFIX: AFTER_PREFIX, SPACE: FRESH}[symbol]


def _starts_piece(state: int, symbol: int) -> bool:
    if state in (AFTER_PREFIX, ONE_MORE, TWO_MORE):
        return False
    goes_on = {IN_LETTERS: (LETTER,), IN_NUMBERS: (NUMBER,), IN_OTHER: (OTHER, SHORT, LONG)}
    return symbol not in goes_on.get(state, ())


class _Automaton:
    """The transition functions of all texts, numbered, with their composition as a table."""

    def __init__(self) -> None:
        states = range(7)
        plain = [tuple(_next_state(s, c) for s in states) for c in range(7)]
        fresh = [(f[FRESH],) * 7 for f in plain]  # the first character of a text forgets what was before
        numbers: dict[tuple[int, ...], int] = {}
        for f in [tuple(states), *plain, *fresh]:
            numbers.setdefault(f, len(numbers))
        functions = list(numbers)
        for f in functions:  # grows while it is read: closes the set under composition
            for g in [*plain, *fresh]:
                h = tuple(g[s] for s in f)
                if h not in numbers:
                    numbers[h] = len(numbers)
                    functions.append(h)
        self.count = len(functions)
        self.of_symbol = np.array([numbers[f] for f in [*plain, *fresh]], np.uint16)
        self.result = np.array([f[FRESH] for f in functions], np.uint8)
        self.composed = np.array([[numbers[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16).ravel()
        self.starts = np.array([[_starts_piece(s, c) for c in range(7)] for s in states]).ravel()

    def scan(self, functions: np.ndarray, width: int = 64) -> np.ndarray:
        """Each position's composition of all functions up to it."""
        n, count = len(functions), np.uint32(self.count)
        rows = -(-n // width)
        lanes = np.zeros(rows * width, np.uint32)  # number 0 is the identity
        lanes[:n] = functions
        lanes = np.ascontiguousarray(lanes.reshape(rows, width).T)
        for k in range(1, width):
            lanes[k] = self.composed[lanes[k - 1] * count + lanes[k]]
        if rows > 1:
            before = np.zeros(rows, np.uint32)
            before[1:] = self.scan(lanes[-1][:-1], width)
            lanes = self.composed[before * count + lanes]
        return lanes.T.ravel()[:n]


_tables: dict[str, object] = {}


def _code_point_classes() -> np.ndarray:
    if "classes" not in _tables:
        kind = {"L": LETTER, "N": NUMBER}
        classes = np.fromiter((kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
        classes[WHITE_SPACE] = SPACE
        _tables["classes"] = classes
        _tables["automaton"] = _Automaton()
    return _tables["classes"]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the pieces of the texts start, ascending."""
    if not len(data):
        return np.zeros(0, np.int64)
    classes = _code_point_classes()
    automaton = _tables["automaton"]
    code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    byte_at = np.flatnonzero((data & 0xC0) != 0x80)
    n = len(code)
    first = np.zeros(n + 3, bool)
    first[np.searchsorted(byte_at, offsets)] = True  # also the end of the last text
    symbol = classes[code]

    white = symbol == SPACE
    text_next = np.zeros(n, bool)  # other text follows in the same document
    text_next[:-1] = ~white[1:] & ~first[1:n]
    white_before = np.zeros(n, bool)
    white_before[1:] = white[:-1]
    white_before &= ~first[:n]
    white_starts = white & (~white_before | text_next)
    symbol[white & text_next & (code == 0x20)] = PREFIX

    quotes = np.flatnonzero(code == 0x27)
    if len(quotes):
        ahead = np.concatenate((code, np.zeros(2, np.uint32)))
        one, two = ahead[quotes + 1], ahead[quotes + 2]
        near, far = ~first[quotes + 1], ~first[quotes + 1] & ~first[quotes + 2]
        symbol[quotes[near & np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pair = one.astype(np.uint64) << np.uint64(32) | two
        symbol[quotes[far & np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG

    after = automaton.result[automaton.scan(automaton.of_symbol[symbol + np.uint8(7) * first[:n]])]
    before = np.full(n, FRESH, np.uint8)
    before[1:] = after[:-1]
    before[first[:n]] = FRESH
    starts = np.where(white, white_starts, automaton.starts[before * np.uint8(7) + symbol])
    return byte_at[starts]


class PieceMerger(dict):
    """Cache from a piece's bytes to its token ids, packed as 32-bit integers.

    A missing piece is merged pair by pair, lowest rank first and leftmost
    among equals. When the cache is full, its pieces become the older
    generation, of which those that come up again are kept.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, piece: bytes) -> bytes:
        packed = self.older.get(piece) or np.array(self.merge(piece), np.int32).tobytes()
        if len(piece) <= CACHED_PIECE_BYTES:
            if len(self) >= CACHED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed

    def merge(self, piece: bytes) -> list[int]:
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        if len(piece) > LONG_PIECE_BYTES:
            return self._merge_long(piece)
        rank_of = ranks.get
        cuts = list(range(len(piece) + 1))
        pairs = [rank_of(piece[i : i + 2], NO_PAIR) for i in range(len(piece) - 1)]
        while pairs and (best := min(pairs)) != NO_PAIR:
            i = pairs.index(best)
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank_of(piece[cuts[i] : cuts[i + 2]], NO_PAIR)
            if i:
                pairs[i - 1] = rank_of(piece[cuts[i - 1] : cuts[i + 1]], NO_PAIR)
        return [ranks[piece[i:j]] for i, j in zip(cuts, cuts[1:])]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges with a heap of pairs: near-linear for a text without blanks."""
        ranks, n = self.ranks, len(piece)
        end = list(range(1, n + 1))  # end of the part that starts here; 0 once it is merged away
        previous = list(range(-1, n - 1))
        pairs = [(r, i) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            rank, i = heapq.heappop(pairs)
            middle = end[i]
            if not middle or middle == n or ranks.get(piece[i : end[middle]]) != rank:
                continue  # one of the two parts has changed since
            stop = end[i] = end[middle]
            end[middle] = 0
            if stop < n:
                previous[stop] = i
                if (r := ranks.get(piece[i : end[stop]])) is not None:
                    heapq.heappush(pairs, (r, i))
            if i and (r := ranks.get(piece[previous[i] : stop])) is not None:
                heapq.heappush(pairs, (r, previous[i]))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return ids


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: a base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Token ids of every text: (id, token_ids, token_ends), one row per input row.

    With ``decoded``, the column of that name holds the bytes to which the ids
    decode; this saves sending them to another Python worker.

    ``token_ends`` holds the byte position in the text at which each token
    ends, so any range of tokens can be traced back. A null or empty text has
    no tokens; rows with equal or null ids stay apart; other columns of
    ``docs`` are not read.
    """
    names = ["id", "token_ids", "token_ends", "decoded"][: 3 + decoded]
    tokens_of = {rank: token for token, rank in ranks.items()}
    lengths = np.zeros(max(ranks.values()) + 1, np.int32)
    for token, rank in ranks.items():
        lengths[rank] = len(token)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = PieceMerger(ranks)
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                starts = piece_starts(data, offsets)
                raw, cuts = data.tobytes(), [*starts.tolist(), len(data)]
                packed = [merged[raw[a:b]] for a, b in zip(cuts, cuts[1:])]
                ids = np.frombuffer(b"".join(packed), np.int32)
                tokens = np.zeros(len(packed) + 1, np.int64)
                np.cumsum(np.fromiter(map(len, packed), np.int64, len(packed)) // 4, out=tokens[1:])
                row_ends = tokens[np.searchsorted(starts, offsets)]
                counts = np.diff(row_ends)
                ends = np.cumsum(lengths[ids], dtype=np.int64) - np.repeat(offsets[:-1], counts)
                columns = [batch.column(0)[first:end], list_column(ids, counts), list_column(ends.astype(np.int32), counts)]
                if decoded:
                    columns.append(decoded_rows(columns[1], tokens_of))
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        whole_texts(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(encode_batches, f"id {id_type}, token_ids array<int>, token_ends array<int>" + ", decoded binary" * decoded)
        .withColumnRenamed("id", id_col)
    )


def decoded_rows(column: pa.ListArray, tokens: dict[int, bytes]) -> pa.Array:
    """The bytes of each row of token ids, empty for null."""
    ids, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    valid, token_of = column.is_valid().to_pylist(), tokens.__getitem__
    return pa.array([b"".join(map(token_of, ids[a:b].tolist() if v else ())) for a, b, v in zip(offsets, offsets[1:], valid)], pa.binary())


def decode(token_ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of token ids stands for; no tokens, or null, give an empty value."""
    tokens = {rank: token for token, rank in ranks.items()}

    def decode_rows(column: pa.Array) -> pa.Array:
        return decoded_rows(column, tokens)

    return F.arrow_udf(decode_rows, "binary")(token_ids)


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of both let two tokenizer versions be compared.

    ``ids_sha256`` covers the decimal ids joined by blanks, ``decoded_sha256`` the decoded bytes.
    """
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    decoded = encode(read_corpus(spark, folder, "documents"), ranks, decoded=True)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
