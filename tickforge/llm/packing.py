"""Packing tokenised documents into sequences of a fixed length by sum of squares.

Each document goes where it leaves the open sequences spread most evenly over the
possible gaps: the sum over all gaps of the squared number of sequences with that gap
becomes smallest.  Even counts keep a fitting gap at hand for any later length.
Documents come longest first, and a new sequence opens only when none has room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.byte_bpe import encoder
from tickforge.llm.workers import released

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
# Pieces placed together by one task: bounds its memory and keeps leftovers under 0.1 %.
GROUP_PIECES = 65_536


def cut_pieces(df: DataFrame, ranks: bytes, id_col: str = "doc_id", text: str = "text",
               capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents, end each with ``END_TOKEN``, and cut those longer than a sequence.

    A cut document gives pieces of exactly ``capacity`` tokens; only its first may be
    shorter.  Null and empty texts give one piece that holds the end token alone.
    Returns ``id_col, piece, start, length, ids_crc32``.
    """
    kind = df.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks)
        end = np.array([END_TOKEN], np.uint32).tobytes()
        for batch in batches:
            rows = []
            for i, body in enumerate(batch.column(1).to_pylist()):
                ids = bpe.encode(body or "") + end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((i, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            which, *columns = np.array(rows, np.int64).reshape(-1, 5).T
            arrays = [batch.column(0).take(pa.array(which)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])]
            yield pa.RecordBatch.from_arrays(arrays, [id_col, "piece", "start", "length", "ids_crc32"])

    schema = f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return df.select(id_col, text).mapInArrow(released(run), schema)


def place(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; every length must be from 1 to ``capacity``."""
    gaps = np.zeros(capacity + 1, np.int64)  # open sequences by gap; full ones (gap 0) do not count
    at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences, offsets, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        change = np.where(gaps[size:] > 0, gaps[: capacity + 1 - size] - gaps[size:], capacity * len(lengths))
        if gaps[size]:
            change[0] -= 1  # a full sequence leaves the sum, so it costs less by one square
        gap = size + int(change.argmin())
        if gaps[gap]:
            sequence = at[gap].pop()
            gaps[gap] -= 1
        else:
            gap, sequence, opened = capacity, opened, opened + 1
        sequences[i], offsets[i] = sequence, capacity - gap
        if gap > size:
            at[gap - size].append(sequence)
            gaps[gap - size] += 1
    return sequences, offsets


def pack(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE_TOKENS,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (columns of these names are replaced).

    ``pieces`` is counted first and should be a written table.  Random groups of about
    ``group_pieces`` pieces are packed apart, so work spreads over tasks at any size.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = -(-max(1, pieces.count()) // group_pieces)
    names = pieces.columns

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequences, offsets = place(rows.iloc[:, names.index(length)].to_numpy(np.int64), capacity)
        rows = rows.iloc[:, : len(names)]
        return rows.assign(sequence_id=(int(key[0]) << 32) + sequences, offset=offsets)

    group = F.pmod(F.xxhash64(*names), F.lit(groups))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return pieces.groupBy(group.alias("_group")).applyInPandas(run, schema)
