"""Removing long byte strings that an earlier document holds, by a suffix sort of limited depth.

A byte goes if a string of ``depth`` bytes around it also starts in a document with a smaller
id.  Such strings are equal prefixes of suffixes, so it is enough to order the suffixes down to
that depth.  The sort works by digits, the most significant first, and goes on only where a
digit leaves suffixes of several documents together:

1. The first digit is a string of ``anchor`` bytes.  Of all that start inside a window of
   ``depth`` bytes only the one with the least digest counts, so equal windows share their
   anchor, and neighbouring windows mostly have one anchor between them.
2. The second digit is the text of all windows that share an anchor.  If an earlier document
   has the same text, all these windows are repeated; if every place with the anchor has
   the same text, nothing is left to compare.
3. The last digit is the whole window, for the few windows left.

Documents travel in blocks.  For each digit a block sends one entry for each distinct key to
the bucket of that key, which answers with two bits.  So text common to a third of all documents
costs one entry for each block.  Keys are digests of 64 bits; a bucket holds keys of one range,
and entries for the last digit have passed the first one too, so unequal windows
count as equal in about one of 10 ** 12 cases at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.workers import released
from tickforge.sources.tables import materialize

DEPTH = 50
BLOCK_BYTES = 1 << 22
CHUNK_WINDOWS = 1 << 17
PLACE_BITS = 20  # tell apart all places of a chunk
LOWEST = -(1 << 63)

BLOCK = "block long, ids binary, sizes binary, origins binary, text binary"
_BASE = 0x9E3779B97F4A7C17


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base ** 2 and so on, modulo 2 ** 64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


@dataclass
class Block:
    """Stretches of documents: the ids, the sizes, where each starts in the first block's text, and the text."""

    number: int
    ids: np.ndarray
    sizes: np.ndarray
    origins: np.ndarray
    text: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Block:
        ids, sizes, origins = (np.frombuffer(row[c], np.int64) for c in ("ids", "sizes", "origins"))
        text = pa.decompress(row["text"], int(sizes.sum()), "zstd") if len(row["text"]) else b""
        return cls(row["block"], ids, sizes, origins, np.frombuffer(text, np.uint8))

    def row(self) -> dict:
        text = pa.compress(self.text.tobytes(), "zstd", asbytes=True) if len(self.text) else b""
        return {"block": self.number, "ids": self.ids.tobytes(), "sizes": self.sizes.tobytes(),
                "origins": self.origins.tobytes(), "text": text}

    def stretch_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.cumsum(self.sizes), places, "right")

    def part(self, starts: np.ndarray, stops: np.ndarray) -> Block:
        """The block of the given stretches of this block's text."""
        of = self.stretch_of(starts)
        begins = np.cumsum(self.sizes) - self.sizes
        text = [self.text[i:j] for i, j in zip(starts, stops)]
        return Block(self.number, self.ids[of], stops - starts, self.origins[of] + starts - begins[of],
                     np.concatenate([*text, np.zeros(0, np.uint8)]))

    def in_origin(self, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        of = self.stretch_of(starts)
        moved = self.origins[of] - (np.cumsum(self.sizes) - self.sizes)[of]
        return starts + moved, stops + moved


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Digests:
    """Digests of any substring of a chunk, from running sums of its bytes times powers of one number."""

    _signs = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    _by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, text: np.ndarray):
        size = 1 << len(text).bit_length()
        if size not in self._by_size:
            self._by_size[size] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        powers, self.inverses = self._by_size[size]
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self._signs[text] * powers[: len(text)], out=self.sums[1:])

    def all(self, size: int) -> np.ndarray:
        """Of the strings of one size, by where they start."""
        count = max(0, len(self.sums) - size)
        return _mixed((self.sums[size:] - self.sums[:count]) * self.inverses[:count])

    def some(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        found = (self.sums[stops] - self.sums[starts]) * self.inverses[starts]
        return _mixed(found + (stops - starts).astype(np.uint64))


def _chunks(block: Block, depth: int) -> Iterator[tuple[int, np.ndarray, Digests]]:
    """Where each chunk of windows starts, which of them lie in one stretch, and the digests."""
    whole = np.ones(len(block.text), bool)
    for size, end in zip(block.sizes, np.cumsum(block.sizes)):
        whole[end - min(size, depth - 1) : end] = False
    for start in range(0, len(whole), CHUNK_WINDOWS):
        yield start, whole[start : start + CHUNK_WINDOWS], Digests(block.text[start : start + CHUNK_WINDOWS + depth - 1])


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        x = np.minimum(x[: len(x) - step], x[step:])
        span += step
    return x


@dataclass
class Anchored:
    """Runs of neighbouring windows that share an anchor: first and last window, digests of the anchor and of their text."""

    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    texts: np.ndarray


def anchored_windows(block: Block, depth: int) -> Anchored:
    anchor, found = max(1, depth * 2 // 5), []
    places = np.uint64((1 << PLACE_BITS) - 1)
    for at, whole, digests in _chunks(block, depth):
        grams = digests.all(anchor)
        least = _least((grams & ~places) | np.arange(len(grams), dtype=np.uint64), depth - anchor + 1)
        own = np.full(len(whole), -1)
        own[: len(least)] = (least & places).astype(np.int64)
        own[~whole] = -1
        starts = np.flatnonzero((own >= 0) & (own != np.concatenate([[-1], own[:-1]])))
        stops = np.flatnonzero((own >= 0) & (own != np.concatenate([own[1:], [-1]]))) + 1
        # Anchors only sort out what to compare, so fewer bits do.
        found.append((starts + at, stops + at, grams[own[starts]] & ~np.uint64(0xFFFF), digests.some(starts, stops + depth - 1)))
    none = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    return Anchored(*map(np.concatenate, zip(none, *found)))


def single_windows(block: Block, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The start and the digest of every window."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for at, whole, digests in _chunks(block, depth):
        starts = np.flatnonzero(whole)
        found.append((starts + at, digests.all(depth)[starts]))
    return tuple(map(np.concatenate, zip(*found)))


class Entries:
    """The distinct keys of a block, rising, each with its least and its greatest value."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.lexsort((values, keys))
        ordered = keys[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(keys)])
        self.keys, self.low = ordered[first], values[order][first]
        self.high = values[order][np.append(first[1:], len(keys))[: len(first)] - 1]
        self.of = np.empty(len(keys), np.int64)
        self.of[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
        self.values = values

    def answers(self, parts: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
        """Per row: whether its key has a smaller value anywhere, and whether it has several values."""
        bits = [np.unpackbits(np.frombuffer(p["bits"], np.uint8), count=2 * p["n"]).reshape(2, -1)
                for p in sorted(parts or [], key=lambda p: p["bucket"])]
        smaller, several = np.concatenate([np.zeros((2, 0), np.uint8), *bits], axis=1).astype(bool)
        return smaller[self.of] | (self.values > self.low[self.of]), several[self.of]


def _planes(values: np.ndarray) -> bytes:
    """The bytes of whole numbers by significance, so that those that are 0 stand together and compress."""
    return np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_planes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _settle(table: pa.Table) -> pa.Table:
    """Answer all entries of a bucket: two bits for each, in their order."""
    rows = table.to_pylist()
    keys = np.concatenate([np.cumsum(_from_planes(r["keys"]).view(np.uint64)) for r in rows])
    low = np.concatenate([_from_planes(r["low"]) for r in rows])
    high = low + np.concatenate([_from_planes(r["more"]) for r in rows])
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    of = np.empty(len(keys), np.int64)
    of[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
    least, most = np.minimum.reduceat(low[order], first)[of], np.maximum.reduceat(high[order], first)[of]
    answers = np.stack([least < low, least < most])
    edges = np.cumsum([0, *(len(r["keys"]) // 8 for r in rows)])
    return pa.Table.from_pylist(
        [{"block": r["block"], "bucket": r["bucket"], "n": int(j - i), "bits": np.packbits(answers[:, i:j]).tobytes()}
         for r, i, j in zip(rows, edges, edges[1:])],
        pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("n", pa.int64()), ("bits", pa.binary())]))


def ask(blocks: DataFrame, name: str, entries: Callable[[Block], Entries], buckets: int, tell_values: bool = True) -> DataFrame:
    """Add the column ``name`` with the answers to each block's entries.

    Without ``tell_values`` blocks only tell whether they hold several values, which saves sending them.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = Block.read(batch.slice(i, 1).to_pylist()[0])
                own = entries(block)
                low, more = own.low, own.high - own.low
                if not tell_values:
                    low, more = np.full(len(low), 2 * block.number), (more != 0).astype(np.int64)
                bucket = ((own.keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                edges = np.searchsorted(bucket, np.arange(buckets + 1))
                yield pa.RecordBatch.from_pylist(
                    [{"block": block.number, "bucket": k, "keys": _planes(np.diff(own.keys[i:j], prepend=np.uint64(0)).view(np.int64)),
                      "low": _planes(low[i:j]), "more": _planes(more[i:j])}
                     for k, (i, j) in enumerate(zip(edges, edges[1:])) if i < j],
                    pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("low", pa.binary()),
                               ("more", pa.binary())]))

    sent = blocks.mapInArrow(released(send), "block long, bucket long, keys binary, low binary, more binary")
    settled = sent.groupBy("bucket").applyInArrow(_settle, "block long, bucket long, n long, bits binary")
    answers = settled.groupBy("block").agg(F.collect_list(F.struct("bucket", "n", "bits")).alias(name))
    return blocks.join(answers, "block", "left")


def _each(df: DataFrame, step: Callable[[dict], list[dict]], schema: str) -> DataFrame:
    """Apply a function to every row; it returns the rows to put in its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
        arrow = pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in schema.split(", "))])
        for batch in batches:
            for i in range(len(batch)):
                yield pa.RecordBatch.from_pylist(step(batch.slice(i, 1).to_pylist()[0]), arrow)

    return df.mapInArrow(released(run), schema)


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges that touch or overlap as one; ``starts`` and ``stops`` both rise."""
    apart = starts[1:] > stops[:-1]
    return starts[np.concatenate([[True], apart])[: len(starts)]], stops[np.concatenate([apart, [True]])[: len(stops)]]


def to_blocks(df: DataFrame, id_col: str, text: str, block_bytes: int) -> DataFrame:
    """All documents in blocks of about ``block_bytes`` of text; a longer text has its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, total = TaskContext.get().partitionId() << 32, [], [], 0

        def packed() -> pa.RecordBatch:
            sizes = np.array(list(map(len, texts)), np.int64)
            block = Block(number, np.array(ids, np.int64), sizes, np.cumsum(sizes) - sizes, np.frombuffer(b"".join(texts), np.uint8))
            return pa.RecordBatch.from_pylist([block.row()])

        for batch in batches:
            for i, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                content = (content.as_py() or "").encode()
                if texts and total + len(content) > block_bytes:
                    yield packed()
                    number, ids, texts, total = number + 1, [], [], 0
                ids.append(LOWEST if i is None else i)
                texts.append(content)
                total += len(content)
        if texts:
            yield packed()

    return df.select(F.col(id_col).cast("long"), F.col(text)).mapInArrow(released(run), BLOCK)


def cut_repeated_bytes(df: DataFrame, id_col: str = "doc_id", text: str = "text", depth: int = DEPTH,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``id_col, n_bytes, kept, starts, stops``.

    ``kept`` holds the UTF-8 bytes of the text without those that a string of ``depth`` bytes
    covers which also starts in a document with a smaller id; ``starts`` and ``stops`` are the ranges
    cut from the text (a cut may split a character).  All strings are judged on the texts as given.
    A null text counts as empty; a null id is smaller than all others.  Rows of the same id are
    treated alike and never cut each other.  Blocks of ``block_bytes`` bound the memory of a task; larger
    ones mean fewer entries for text that is common everywhere.
    """
    blocks = materialize(to_blocks(df, id_col, text, block_bytes), "blocks")
    buckets = blocks.count() + 1

    def anchor_documents(block: Block) -> Entries:
        found = anchored_windows(block, depth)
        return Entries(found.anchors, block.ids[block.stretch_of(found.starts)])

    def anchor_texts(block: Block) -> Entries:
        found = anchored_windows(block, depth)
        return Entries(found.anchors, (found.texts >> np.uint64(8)).astype(np.int64))

    def text_documents(block: Block) -> Entries:
        found = anchored_windows(block, depth)
        return Entries(found.texts, block.ids[block.stretch_of(found.starts)])

    def window_documents(block: Block) -> Entries:
        starts, digests = single_windows(block, depth)
        return Entries(digests, block.ids[block.stretch_of(starts)])

    def shared_stretches(row: dict) -> list[dict]:
        block = Block.read(row)
        found = anchored_windows(block, depth)
        _, several = anchor_documents(block).answers(row["answers"])
        starts, stops = merged(found.starts[several], found.stops[several])
        return [block.part(starts, stops + depth - 1).row()] if len(starts) else []

    def settled_stretches(row: dict) -> list[dict]:
        block = Block.read(row)
        found = anchored_windows(block, depth)
        repeated, _ = text_documents(block).answers(row["earlier"])
        _, several = anchor_texts(block).answers(row["texts"])
        cut = block.in_origin(found.starts[repeated], found.stops[repeated] + depth - 1)
        open_ = several & ~repeated
        starts, stops = merged(found.starts[open_], found.stops[open_])
        return [block.part(starts, stops + depth - 1).row() | {"cut": cut[0].tobytes(), "until": cut[1].tobytes()}]

    def repeated_windows(row: dict) -> list[dict]:
        block = Block.read(row)
        starts, _ = single_windows(block, depth)
        repeated, _ = window_documents(block).answers(row["answers"])
        cut = block.in_origin(starts[repeated], starts[repeated] + depth)
        return [{"block": block.number, "cut": cut[0].tobytes(), "until": cut[1].tobytes()}]

    def documents(row: dict) -> list[dict]:
        block = Block.read(row)
        cuts = [[np.frombuffer(row[c] or b"", np.int64) for c in pair] for pair in (("cut", "until"), ("cut_2", "until_2"))]
        change = np.zeros(len(block.text) + 1, np.int32)
        for starts, stops in cuts:
            np.add.at(change, starts, 1)
            np.add.at(change, stops, -1)
        gone = np.cumsum(change[:-1]) > 0
        out = []
        for i, start, size in zip(block.ids.tolist(), block.origins, block.sizes):
            own, lost = block.text[start : start + size], gone[start : start + size]
            edges = np.flatnonzero(np.diff(lost, prepend=False, append=False))
            out.append({"id": None if i == LOWEST else i, "n_bytes": int(size), "kept": own[~lost].tobytes(),
                        "starts": edges[::2].tolist(), "stops": edges[1::2].tolist()})
        return out

    shared = materialize(_each(ask(blocks, "answers", anchor_documents, buckets, tell_values=False), shared_stretches, BLOCK), "shared")
    asked = ask(ask(shared, "earlier", text_documents, buckets), "texts", anchor_texts, buckets)
    settled = materialize(_each(asked, settled_stretches, f"{BLOCK}, cut binary, until binary"), "settled")
    last = _each(ask(settled.drop("cut", "until"), "answers", window_documents, buckets), repeated_windows,
                 "block long, cut binary, until binary").toDF("block", "cut_2", "until_2")
    cuts = settled.select("block", "cut", "until").join(last, "block", "left")
    return _each(blocks.join(cuts, "block", "left"), documents,
                 "id long, n_bytes long, kept binary, starts array<long>, stops array<long>").withColumnRenamed("id", id_col)
