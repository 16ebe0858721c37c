"""Aligning the tokens that two tokenizers give for the same text.

Both token sequences cover the same bytes, so aligning them means merging two rising lists
of byte ends.  The merge path does this in independent pieces of equal work: of the steps
that merge both lists, every so many are marked, and a binary search along each mark's
diagonal finds how many steps each list has taken by then.  A piece finds the ends that
both lists share inside it; a shared end that a mark cuts in two is found at the seam.
Tokens between two shared ends form a group, whichever pieces they lie in.

A link is a pair of tokens that end together.  How often each pair is linked in the whole
corpus is counted from one list of distinct pairs for each block of documents, and goes
back to the blocks the same way, so a pair that every document holds is no burden.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from tickforge.llm.byte_bpe import ByteBPE
from tickforge.llm.names import free_names
from tickforge.llm.workers import released
from tickforge.sources.tables import materialize

ALIGNED = ("a_ids", "b_ids", "a_ends", "b_ends")
RESULTS = ("n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum")
PIECE_STEPS = 1 << 16
BLOCK_CHARS = 1 << 20
CACHED_WORDS = 100_000
LONG_WORD = 10_000
SPACE = "▁"


class PieceBPE(dict):
    """Encodes texts by a SentencePiece model, with the ids of words at hand.

    A word is looked up without the space before it, which the model itself adds.  Words whose
    tokens do not join to their bytes are never stored.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode()
                       for i, p in enumerate(pieces)]
        # Texts are cut before spaces, unless the model has a piece that spans such a cut.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)

    def _words(self, text: str) -> list[str]:
        spaced = f" {text}"
        if not self.by_word:
            return [text]
        if "  " in spaced or text.endswith(" "):
            return [part[1:] for part in re.findall(" +[^ ]*", spaced)]
        return text.split(" ")

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """The ids of each text, packed as 32-bit integers; None if they do not join to the text, or it is empty."""
        split = [self._words(t) if t else [] for t in texts]
        new = list(set().union(*split).difference(self))
        for word, ids in zip(new, self.model.encode(new, num_threads=1)):
            ids = ids or [self.model.piece_to_id(SPACE)]
            if b"".join(map(self.tokens.__getitem__, ids)) == f" {word}".encode():
                self[word] = array("I", ids).tobytes()
        found = [b"".join(map(self.__getitem__, words)) if words and self.keys() >= set(words) else None for words in split]
        if len(self) > CACHED_WORDS or any(len(word) > LONG_WORD for word in new):
            self.clear()
        return found


def path_crossings(a: np.ndarray, b: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many values of ``a`` are among the first ``steps`` of both lists merged, ``a`` first where equal."""
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = open_.copy()
        taken[open_] = a[middle[open_]] <= b[steps[open_] - 1 - middle[open_]]
        low = np.where(taken, middle + 1, low)
        high = np.where(open_ & ~taken, middle, high)
    return low


def shared_ends(a: np.ndarray, b: np.ndarray, piece_steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b``, both strictly rising, of the values that both hold."""
    steps = np.append(np.arange(0, len(a) + len(b), piece_steps), len(a) + len(b))
    in_a = path_crossings(a, b, steps)
    in_b = steps - in_a
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for a0, a1, b0, b1 in zip(in_a, in_a[1:], in_b, in_b[1:]):
        if a0 and b0 < len(b) and a[a0 - 1] == b[b0]:
            found.append((np.array([a0 - 1]), np.array([b0])))
        if a0 < a1 and b0 < b1:
            at = np.searchsorted(b[b0:b1], a[a0:a1])
            same = np.flatnonzero(b[b0 + np.minimum(at, b1 - b0 - 1)] == a[a0:a1])
            found.append((a0 + same, b0 + at[same]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def slices(batch: pa.RecordBatch, sizes: list[int], limit: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose sizes add up to the limit at most, or single rows."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(batch):
        yield batch.slice(start)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column without nulls, and where each list starts and ends in them."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _lists(values: np.ndarray, edges: np.ndarray, kind: pa.DataType = pa.int32()) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values, kind))


def _aligned(both: list[tuple[bytes, bytes]], a_sizes: np.ndarray, b_sizes: np.ndarray) -> list[pa.Array]:
    """The four added columns for texts encoded by A and B, merged as if they were one long text."""
    ids, edges = [], []
    for packed in zip(*both):
        ids.append(np.frombuffer(b"".join(packed), np.uint32))
        edges.append(np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]))
    in_a, in_b = shared_ends(np.cumsum(a_sizes[ids[0]]), np.cumsum(b_sizes[ids[1]]))
    groups = np.searchsorted(in_a, edges[0])  # every text ends with a group
    counts = np.diff(groups)
    return [_lists(ids[0], edges[0]), _lists(ids[1], edges[1]),
            _lists(in_a + 1 - np.repeat(edges[0][:-1], counts), groups), _lists(in_b + 1 - np.repeat(edges[1][:-1], counts), groups)]


def _aligned_batches(batches: Iterator[pa.RecordBatch], ranks: bytes, pieces: bytes, text: str) -> Iterator[pa.RecordBatch]:
    a, b = ByteBPE(ranks), PieceBPE(pieces)
    a_sizes = np.zeros(max(a.tokens) + 1, np.int64)
    a_sizes[list(a.tokens)] = list(map(len, a.tokens.values()))
    b_sizes = np.array(list(map(len, b.tokens)), np.int64)
    for batch in batches:
        for part in slices(batch, pc.utf8_length(batch.column(text)).fill_null(0).to_pylist(), BLOCK_CHARS):
            texts = part.column(text).to_pylist()
            both = [(a.encode(f" {t}"), ids) if ids else (b"", b"") for t, ids in zip(texts, b.encode(texts))]
            yield pa.RecordBatch.from_arrays([*part.columns, *_aligned(both, a_sizes, b_sizes)], [*part.schema.names, *ALIGNED])


def align(df: DataFrame, ranks: bytes, pieces: bytes, text: str = "text") -> DataFrame:
    """Add ``a_ids, b_ids``, the ids of both tokenizers, and ``a_ends, b_ends``: how many tokens of each have passed
    when a group ends.

    A encodes a space and the text by byte-level BPE with the given ranks; B encodes the text by
    the given SentencePiece model, which adds that space.  Strings of special tokens are ordinary
    text.  All four lists are empty for texts that are null or empty or that B's tokens do not
    join to again (as when a text holds B's own sign for a space).  Columns of these names are
    replaced.
    """
    df = df.drop(*ALIGNED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _aligned_batches(batches, ranks, pieces, text)

    return df.mapInArrow(released(run), StructType([*df.schema.fields, *[StructField(c, ArrayType(IntegerType())) for c in ALIGNED]]))


class GroupText:
    """Writes the groups of texts as ``a1,a2|b1;a3|b2,b3`` and takes the SHA-256; empty without groups."""

    def __init__(self):
        self.size, self.written = 0, []

    def digests(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, edges: np.ndarray) -> list[str]:
        """``a_ends`` and ``b_ends`` tell where each group ends in all ids, ``edges`` where each text's groups start."""
        largest = int(max(a.max(initial=0), b.max(initial=0)))
        if largest >= self.size:
            self.size = largest + 1
            self.written = [f"{i}{sign}".encode() for sign in ",|;" for i in range(self.size)]
        a_counts, b_counts = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
        signed = np.empty(len(a) + len(b), np.int64)  # each id moved to its sign's part of the list
        a_signed, b_signed = a.astype(np.int64), b.astype(np.int64)
        a_signed[a_ends - 1] += self.size
        b_signed[b_ends - 1] += 2 * self.size
        signed[np.arange(len(a)) + np.repeat(b_ends - b_counts, a_counts)] = a_signed
        signed[np.arange(len(b)) + np.repeat(a_ends, b_counts)] = b_signed
        places = np.concatenate([[0], a_ends + b_ends])[edges]
        texts = (b"".join(map(self.written.__getitem__, signed[i:j].tolist())) for i, j in zip(places, places[1:]))
        return [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in texts]


def _numbered_links(df: DataFrame, ranks: bytes, pieces: bytes, text: str, block: str, links: str, pairs: str,
                    uses: str) -> DataFrame:
    """Each row's links as places in its block's list of distinct pairs, which the block's first row holds with
    the number of their links."""
    kept = [f for f in df.schema.fields if f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, written = TaskContext.get().partitionId() << 33, GroupText()
        for part in _aligned_batches(batches, ranks, pieces, text):
            (a, a_edges), (b, b_edges), (a_ends, edges), (b_ends, _) = (_flat(part.column(c)) for c in ALIGNED)
            counts = np.diff(edges)
            a_ends, b_ends = a_ends + np.repeat(a_edges[:-1], counts), b_ends + np.repeat(b_edges[:-1], counts)
            last_a, last_b = a[a_ends - 1].astype(np.int64), b[b_ends - 1]
            distinct, places, times = np.unique(last_a << 32 | last_b, return_inverse=True, return_counts=True)
            first = np.concatenate([[0], np.full(len(part), len(distinct))])
            digests = pa.array(written.digests(a, b, a_ends, b_ends, edges), pa.string())
            yield pa.RecordBatch.from_arrays(
                [*[part.column(f.name) for f in kept], *map(pa.array, [np.diff(a_edges), np.diff(b_edges), counts]), digests,
                 pa.array(np.full(len(part), number)), _lists(places, edges), _lists(distinct, first, pa.int64()),
                 _lists(times, first, pa.int64())], [f.name for f in schema])
            number += 1

    counted = [StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups")]
    schema = StructType([*kept, *counted, StructField("groups_sha256", StringType()), StructField(block, LongType()),
                         StructField(links, ArrayType(IntegerType())), StructField(pairs, ArrayType(LongType())),
                         StructField(uses, ArrayType(LongType()))])
    return df.mapInArrow(released(run), schema)


def count_links(df: DataFrame, ranks: bytes, pieces: bytes, text: str = "text") -> DataFrame:
    """Align all texts and replace them by ``n_a, n_b, n_groups, groups_sha256, n_links, n_best, count_sum``.

    These are the numbers of A's and B's tokens and of groups, and the digest of the groups (see
    ``GroupText``).  A link is the pair of tokens that end a group; its count is the number of such
    links in all rows.  ``n_best`` counts the links whose pair has the highest count of all
    pairs with the same B id (ties included), and ``count_sum`` adds up the counts of the row's links.
    ``align`` tells which texts have no tokens; columns of the new names are replaced.
    """
    df = df.drop(*RESULTS)
    block, links, pairs, uses = free_names(df, "block", "links", "pairs", "uses")
    numbered = materialize(_numbered_links(df, ranks, pieces, text, block, links, pairs, uses), "links")
    in_blocks = numbered.where(F.size(pairs) > 0).select(
        F.col(block).alias("block"), F.posexplode(F.arrays_zip(F.col(pairs).alias("pair"), F.col(uses).alias("uses"))).alias("place", "of"))
    in_blocks = in_blocks.select("block", "place", "of.pair", "of.uses")
    totals = in_blocks.groupBy("pair").agg(F.sum("uses").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1)))
    totals = totals.withColumn("best", F.col("count") == highest)
    back = in_blocks.join(totals, "pair").select("block", "place", "count", "best")
    rows = numbered.drop(pairs, uses)
    kept = [f for f in rows.schema.fields if f.name not in (block, links)]
    names = [*[f.name for f in kept], *RESULTS[-3:]]

    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        places = found.column("place").to_numpy()
        values = np.zeros((2, len(places)), np.int64)
        values[:, places] = found.column("best").to_numpy(), found.column("count").to_numpy()
        linked, edges = _flat(rows.column(links).combine_chunks())
        sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(values[:, linked], axis=1)], axis=1)[:, edges]
        return pa.Table.from_arrays([*[rows.column(f.name) for f in kept], *map(pa.array, [np.diff(edges), *np.diff(sums)])], names)

    schema = StructType([*kept, *[StructField(c, LongType()) for c in names[len(kept):]]])
    return rows.groupBy(block).cogroup(back.groupBy("block")).applyInArrow(run, schema)
