"""Byte-level BPE encoding and decoding as a tree reduction.

Encoded texts form a monoid: a text is encoded by encoding its halves and joining
them.  A join encodes a window around the cut again and widens it until the tokens
outside provably stay as they are.  Two facts give that proof:

* The split pattern always breaks between a character that is not white space and a
  white-space character, whatever stands around them.  A window that starts and ends
  at such breaks leaves the tokens on both sides unchanged.
* Inside one match of the pattern, a token sequence is the BPE encoding exactly when
  each pair of neighbours is the encoding of its own bytes.  Long matches (a data
  blob without spaces) are halved and joined by this rule.

So no step is longer than a leaf, except where a text has no break at all.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from tickforge.llm.workers import released

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 4096
LEAF_TOKENS = 4096
SEGMENT_CHARS = 512
PIECE_BYTES = 48
CACHED_WORDS = 100_000
BREAKS = " \n\t\r"
_SEGMENTS = re.compile(r"(?<=\S)(?=[ \n\t\r])")
_PIECES = regex.compile(SPLIT_PATTERN)


def read_ranks(path: str) -> bytes:
    """The content of a rank file (one base64 token and its id per line, under 1 MB)."""
    with open(path, "rb") as file:
        return file.read()


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class _OpenEnd(Exception):
    """A part between two spaces that is empty or ends in white space."""


class _Words(dict):
    """Encodings of words with their leading space, filled on demand."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise _OpenEnd
        ids = self.encode(" " + word)
        if len(word) <= 32:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class ByteBPE:
    """Encodes texts to token ids, packed as native unsigned 32-bit integers."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._short = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self._words = _Words(self._segment)
        self._stable = lru_cache(100_000)(lambda a, b: self._merge(self.tokens[a] + self.tokens[b]) == [a, b])

    def encode(self, text: str) -> bytes:
        if len(text) <= LEAF_CHARS:
            return self._leaf(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def decode(self, ids) -> bytes:
        """The bytes of a sequence of ids; unknown ids raise ``KeyError``."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _join(self, left: str, left_ids: bytes, right: str, right_ids: bytes) -> bytes:
        start, end = _last_break(left), _first_break(right)
        before = left_ids[: len(left_ids) - len(self._leaf(left[start:]))] if start else b""
        after = right_ids[len(self._leaf(right[:end])) :] if end < len(right) else b""
        return before + self._leaf(left[start:] + right[:end]) + after

    def _leaf(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if not words:
            return b"".join(map(self._segment, _SEGMENTS.split(text)))
        if not first or not first[-1].isspace():
            last = words.pop()
            try:
                return self._segment(first) + b"".join(map(self._words.__getitem__, words)) + self._segment(" " + last)
            except _OpenEnd:
                pass
        return b"".join(map(self._segment, _SEGMENTS.split(text)))

    def _segment(self, text: str) -> bytes:
        if len(text) <= SEGMENT_CHARS:
            return array("I", self._short.encode_ordinary(text)).tobytes()
        ids: list[int] = []
        for piece in _PIECES.findall(text):
            ids += self._piece(piece.encode())
        return array("I", ids).tobytes()

    def _piece(self, piece: bytes) -> list[int]:
        if len(piece) <= PIECE_BYTES:
            return self._merge(piece)
        middle = len(piece) // 2
        left, right = self._piece(piece[:middle]), self._piece(piece[middle:])
        i = j = 1
        while True:
            window = self._merge(b"".join(map(self.tokens.__getitem__, left[-i:] + right[:j])))
            left_holds = i >= len(left) or self._stable(left[-i - 1], window[0])
            right_holds = j >= len(right) or self._stable(window[-1], right[j])
            if left_holds and right_holds:
                return left[:-i] + window + right[j:]
            i, j = i << (not left_holds), j << (not right_holds)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the neighbours of lowest rank, leftmost first, until none can merge."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        ends = list(range(1, len(piece) + 1))  # by the start of a part; 0 where no part starts
        before = list(range(-1, len(piece) - 1))
        waiting = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(len(piece) - 1) if piece[i : i + 2] in ranks]
        heapify(waiting)
        while waiting:
            _, start, end = heappop(waiting)
            middle = ends[start]
            if not middle or middle == len(piece) or ends[middle] != end:
                continue  # one of the two has merged with another part meanwhile
            ends[start], ends[middle] = end, 0
            if end < len(piece):
                before[end] = start
                if (rank := ranks.get(piece[start : ends[end]])) is not None:
                    heappush(waiting, (rank, start, ends[end]))
            if start and (rank := ranks.get(piece[before[start] : end])) is not None:
                heappush(waiting, (rank, before[start], end))
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _last_break(text: str) -> int:
    """Start of the window in the left half: 0 if the window grows to all of it."""
    for i in range(len(text) - 1, 0, -1):
        if text[i] in BREAKS and not text[i - 1].isspace():
            return i
    return 0


def _first_break(text: str) -> int:
    for i in range(1, len(text)):
        if text[i] in BREAKS and not text[i - 1].isspace():
            return i
    return len(text)


@lru_cache(2)
def encoder(ranks: bytes) -> ByteBPE:
    """One encoder for each Python worker, so that its word cache outlives a task."""
    return ByteBPE(ranks)


def encode(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of a text column as an array of integers.

    A null text counts as empty and gives an empty array.  The strings of special
    tokens are ordinary text.  A column already named like the result is replaced.
    """
    df = df.drop(ids) if ids != text else df

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks)
        for batch in batches:
            packed = [bpe.encode(t.as_py() or "") for t in batch.column(text)]
            offsets = [0]
            for p in packed:
                offsets.append(offsets[-1] + len(p) // 4)
            values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(packed))])
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, ids])

    return df.mapInArrow(released(run), StructType([*df.schema.fields, StructField(ids, ArrayType(IntegerType()))]))


def decode(df: DataFrame, ranks: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for (a cut may split a character).

    A null array counts as empty; an id outside the vocabulary is an error.
    """
    df = df.drop(decoded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks)
        for batch in batches:
            # One row's ids at a time: Python integers take many times the space of the column.
            rows = (row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else () for row in batch.column(ids))
            column = pa.array(map(bpe.decode, rows), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, decoded])

    return df.mapInArrow(released(run), StructType([*df.schema.fields, StructField(decoded, BinaryType())]))


def digests(encoded: DataFrame, ids: str = "token_ids", decoded: str = "decoded") -> list:
    """Columns that identify an encoding: its length, and SHA-256 of its ids and of its bytes."""
    return [
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col(ids).cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col(decoded), 256).alias("decoded_sha256"),
    ]
