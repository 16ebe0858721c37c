"""Substring deduplication by hashed lines and sentences that add up to passages.

Lines, the sentences inside them, and runs of short ones are normalised (case and white
space) and hashed.
The earliest document that holds a unit keeps it.  All others lose it where it and its
repeated neighbours add up to a passage; a sentence that two texts merely share stays.
What remains and what went are both reported by their offsets in the original text.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickforge.llm.names import free_names
from tickforge.llm.workers import released
from tickforge.sources.tables import materialize

MIN_WORDS = 8
# Repeated units in a row go if they have so many words together.  A copy of 50 words may begin
# and end inside sentences, whose digests then differ, so fewer words must do.
MIN_PASSAGE = 20
_LINE = re.compile(r"[^\n]+")
_SENTENCE = re.compile(r"[^.!?。！？\n]+[.!?。！？]*")
_WORD = re.compile(r"\S+")
# Longer stretches without a space count as a word for each so many characters.
LONGEST_WORD, CHARS_A_WORD = 20, 8
# A copy inside a sentence of more words is found if it has half as many in one run.
LONG_SENTENCE = 50
SPANS = "array<struct<start:int,end:int>>"


def _size(words: list[str]) -> int:
    """The number of words; a long stretch without spaces counts by its characters."""
    return sum(1 if len(w) <= LONGEST_WORD else len(w) // CHARS_A_WORD for w in words)


def _digest(words: list[str]) -> bytes:
    return hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest()


def _runs(parts: list[tuple[int, int, list[str], int]], least: int, short: bool) -> Iterator[tuple[int, int, bytes]]:
    """From each part on, the run of parts that reaches the least size; with ``short``, from short parts only."""
    for i, (start, end, words, size) in enumerate(parts):
        if not words or short and size >= least:
            continue
        run = list(words)
        for _, later_end, more, more_size in parts[i + 1 :]:
            if size >= least:
                break
            run += more
            size += more_size
            end = later_end if more else end
        if size >= least:
            yield start, end, _digest(run)


def _pieces(text: str, start: int, end: int) -> list[tuple[int, int, list[str], int]]:
    """A long sentence in pieces whose ends depend on single words, so copies are cut alike anywhere."""
    pieces, words, begin = [], [], None
    for word in _WORD.finditer(text, start, end):
        begin = word.start() if begin is None else begin
        words.append(word[0].lower())
        if zlib.crc32(words[-1].encode()) % 4 == 0:
            pieces.append((begin, word.end(), words, _size(words)))
            words, begin = [], None
    return pieces


def units(text: str, min_words: int = MIN_WORDS) -> Iterator[tuple[int, int, bytes]]:
    """``start, end, digest`` of all units by their start.

    Units are lines and sentences of enough words, runs that start at a shorter sentence
    and go on, over line breaks too, until they have enough, and runs inside long sentences.
    """
    found, parts = [], []
    for line in _LINE.finditer(text):
        words = line[0].lower().split()
        size = _size(words)
        sentences = [m.span() for m in _SENTENCE.finditer(text, line.start(), line.end())]
        if size >= min_words:
            found.append((line.start(), line.end(), _digest(words)))
        if len(sentences) < 2:
            sentences = [line.span()]
        for start, end in sentences:
            own = words if len(sentences) == 1 else text[start:end].lower().split()
            own_size = size if len(sentences) == 1 else _size(own)
            parts.append((start, end, own, own_size))
            if own_size >= min_words and len(sentences) > 1:
                found.append((start, end, _digest(own)))
            if own_size > LONG_SENTENCE:
                found += _runs(_pieces(text, start, end), LONG_SENTENCE // 2, False)
    found += _runs(parts, min_words, True)
    return iter(sorted(found, key=lambda unit: (unit[0], -unit[1])))


def repeated_spans(text: str, later: set[bytes], min_words: int = MIN_WORDS, min_passage: int = MIN_PASSAGE) -> list[tuple[int, int]]:
    """Passages of units that an earlier document or an earlier part of this text holds."""
    spans: list[tuple[int, int]] = []
    ends: dict[bytes, int] = {}  # where the first unit of each digest ends
    covered = 0
    for start, end, digest in units(text, min_words):
        if end <= covered:
            continue
        if digest in later or ends.get(digest, len(text) + 1) <= start:
            if text[end : end + 1] == "\n" and (start == 0 or text[start - 1] == "\n" or start < covered):
                end += 1  # whole lines go with their line break
            if spans and not text[covered:start].strip():
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
            covered = end
        ends.setdefault(digest, end)
    return [(a, b) for a, b in spans if _size(text[a:b].split()) >= min_passage]


def kept_spans(length: int, removed: list[tuple[int, int]]) -> list[tuple[int, int]]:
    edges = [0, *(x for span in removed for x in span), length]
    return [(a, b) for a, b in zip(edges[::2], edges[1::2]) if a < b]


def drop_repeated_passages(df: DataFrame, id_col: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                           min_passage: int = MIN_PASSAGE, removed: str = "removed", kept: str = "kept") -> DataFrame:
    """Return all rows and columns, with repeated passages cut out of ``text``.

    ``removed`` and ``kept`` hold the spans of the original text (in characters).  Documents
    rank by id, a null id last; of rows that repeat an id, one keeps what they share.
    Less than ``min_passage`` repeated words in a row always stay.  A null text stays null with no spans.
    """
    df = df.drop(removed, kept)
    own_row, of_row, own_later = free_names(df, "row", "later_row", "later")
    df = materialize(df.withColumn(own_row, F.monotonically_increasing_id()), "rows")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, found = [], []
            for i, t in enumerate(batch.column(2).to_pylist()):
                own = {digest for _, _, digest in units(t or "", min_words)}
                found += own
                which += [i] * len(own)
            which = pa.array(which, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(which), batch.column(1).take(which), pa.array(found, pa.binary())], ["row", "id", "digest"])

    kind = df.schema[id_col].dataType.simpleString()
    found = materialize(df.select(own_row, id_col, text).mapInArrow(released(hashed), f"row bigint, id {kind}, digest binary"), "units")
    firsts = found.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = materialize(found.join(firsts.drop("n"), "digest").select("digest", "row", F.expr("id <=> first").alias("least")), "shared")
    keepers = shared.where("least").groupBy("digest").agg(F.min("row").alias("keeper"))
    later = shared.join(keepers, "digest").where("row <> keeper")
    later = later.groupBy(F.col("row").alias(of_row)).agg(F.collect_set("digest").alias(own_later))
    joined = df.join(later, F.col(own_row) == F.col(of_row), "left").drop(own_row, of_row)
    position = df.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            texts, gone, stay = [], [], []
            for t, later in zip(batch.column(position).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                gone.append(repeated_spans(t or "", set(later or ()), min_words, min_passage))
                stay.append(kept_spans(len(t or ""), gone[-1]))
                texts.append(t if t is None or not gone[-1] else "".join(t[a:b] for a, b in stay[-1]))
            columns = batch.columns[:-1]
            columns[position] = pa.array(texts, pa.string())
            for x in (gone, stay):
                columns.append(pa.array([[{"start": a, "end": b} for a, b in spans_] for spans_ in x], spans))
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], removed, kept])

    schema = StructType([*df.drop(own_row).schema.fields, *StructType.fromDDL(f"`{removed}` {SPANS}, `{kept}` {SPANS}").fields])
    return joined.mapInArrow(released(cut), schema)
