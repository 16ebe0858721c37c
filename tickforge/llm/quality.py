"""A quality classifier by ordinal regression with cumulative links.

All grades share one weight per hashed text feature; ordered thresholds cut the summed
score into grades.  So P(grade > k) = sigmoid(score - threshold k), which gives both the
expected grade and the chance of a grade high enough to select a document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
# The first buckets hold features of whole texts, the others those of words.
TEXT_BUCKETS = 1 << 12
# Rated documents that the weights are fitted on at most.
SAMPLE_ROWS = 10_000
# A feature counts only if this share of the rated documents holds it: rare words would be learned by heart.
MIN_SHARE = 0.003
PENALTY = 1e-5
RATE = 0.2
BATCH_ROWS = 256
CACHED_TOKENS = 500_000
_EDGES = re.compile(r"^\W+|\W+$")
_SYMBOL = re.compile(r"[^\w\s.,;:'()-]")
_CAPITAL = re.compile(r"[A-Z]")


def _text_bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % TEXT_BUCKETS


def _word_bucket(name: str) -> int:
    return TEXT_BUCKETS + zlib.crc32(name.encode()) % (BUCKETS - TEXT_BUCKETS)


def token_features(token: str) -> tuple[int, int]:
    """Hashed features of a token without its punctuation: the word and its first letters."""
    word = _EDGES.sub("", token.lower())
    return _word_bucket(f"word {word}"), _word_bucket(f"stem {word[:5]}")


def text_features(text: str, tokens: list[str], distinct: set[str]) -> tuple[int, int, int]:
    """Hashed features of a text as a whole: how many symbols, capitals and repeated words it has."""
    words = max(1, len(tokens))
    symbols, capitals = len(_SYMBOL.findall(text)) / words, len(_CAPITAL.findall(text)) / max(1, len(text))
    return (_text_bucket(f"symbols {min(10, int(10 * symbols))}"), _text_bucket(f"capitals {int(10 * capitals)}"),
            _text_bucket(f"distinct {int(10 * len(distinct) / words)} of {words.bit_length()}"))


def features(text: str) -> np.ndarray:
    tokens = text.split()
    distinct = set(tokens)
    return np.array([*text_features(text, tokens, distinct), *(f for t in distinct for f in token_features(t))], np.int32)


class _Scores(dict):
    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, token: str) -> float:
        score = float(self.weights[list(token_features(token))].sum())
        if len(token) <= 32:
            if len(self) >= CACHED_TOKENS:
                self.clear()
            self[token] = score
        return score


@dataclass
class OrdinalModel:
    """``thresholds`` ascend; there is one between each two neighbouring grades from 0."""

    weights: np.ndarray
    thresholds: np.ndarray
    _scores: _Scores | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        used = np.flatnonzero(self.weights)
        return {"used": used.astype(np.int32), "values": self.weights[used], "thresholds": self.thresholds}

    def __setstate__(self, state: dict) -> None:
        self.weights = np.zeros(BUCKETS, np.float32)
        self.weights[state["used"]] = state["values"]
        self.thresholds, self._scores = state["thresholds"], None

    def above(self, text: str | None) -> np.ndarray:
        """P(grade > k) for each threshold k, from the distinct tokens of the whole text."""
        if self._scores is None:
            self._scores = _Scores(self.weights)
        text = text or ""
        tokens = text.split()
        distinct = set(tokens)
        score = sum(map(self._scores.__getitem__, distinct)) + self.weights[list(text_features(text, tokens, distinct))].sum()
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -500, 500)))


def fit(documents: list[np.ndarray], grades: np.ndarray, epochs: int = 30) -> OrdinalModel:
    """Maximise the likelihood of the grades by Adagrad steps over batches of documents, given as feature ids."""
    top = int(grades.max(initial=1))
    sizes = np.array([len(d) for d in documents], np.int64)
    flat = np.concatenate([*documents, np.zeros(0, np.int64)]).astype(np.int64)
    rows = np.repeat(np.arange(len(documents)), sizes)
    pairs = np.unique(flat * len(documents) + rows) // max(1, len(documents))
    common = np.bincount(pairs, minlength=BUCKETS) >= max(3, MIN_SHARE * len(documents))
    used = common[flat]
    names, flat = np.unique(flat[used], return_inverse=True)
    rows = rows[used]
    starts = np.searchsorted(rows, np.arange(len(documents) + 1))
    weights, squares = np.zeros(len(names)), np.full(len(names), 1e-4)
    # Thresholds start at the shares of the grades, so that common words need not explain them.
    below = np.cumsum(np.bincount(grades, minlength=top + 1) + 1.0)[:top] / (len(grades) + top + 1)
    cuts = np.log(below / (1 - below))
    cut_squares = np.full(top, 1e-4)
    for first in [*range(0, len(documents), BATCH_ROWS)] * epochs:
        last = min(first + BATCH_ROWS, len(documents))
        held, grade = flat[starts[first] : starts[last]], grades[first:last]
        row = rows[starts[first] : starts[last]] - first
        score = np.bincount(row, weights[held], last - first)
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        with np.errstate(over="ignore"):
            upper = 1 / (1 + np.exp(score - edges[grade + 1]))
            lower = 1 / (1 + np.exp(score - edges[grade]))
        chance = np.maximum(upper - lower, 1e-9)
        pull = upper + lower - 1  # the slope of the log-likelihood by the score
        slope = np.bincount(held, pull[row], len(names)) / (last - first) - PENALTY * weights
        squares += slope**2
        weights += RATE * slope / np.sqrt(squares)
        # Words can only lower a grade: else the many common words of a long text outvote a bad one.
        weights[names >= TEXT_BUCKETS] = np.minimum(weights[names >= TEXT_BUCKETS], 0)
        cut_slope = (np.bincount(grade, upper * (1 - upper) / chance, top + 1)[:top]
                     - np.bincount(grade, lower * (1 - lower) / chance, top + 1)[1:]) / (last - first)
        cut_squares += cut_slope**2
        cuts = np.maximum.accumulate(cuts + RATE * cut_slope / np.sqrt(cut_squares) + 1e-6 * np.arange(top))
    full = np.zeros(BUCKETS, np.float32)
    full[names] = weights
    return OrdinalModel(full, cuts)


def train(rated: DataFrame, id_col: str = "doc_id", text: str = "text", grade: str = "grade",
          sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on at most ``sample_rows`` rows with a text and a grade (0, 1, ...), drawn by a hash of the id."""
    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["grade", "features"])

    rows = rated.where(F.col(text).isNotNull() & F.col(grade).isNotNull())
    rows = rows.select(F.col(grade).cast("int").alias("grade"), F.col(text).alias("text"), F.xxhash64(id_col).alias("draw"))
    share = min(1.0, sample_rows / max(1, rows.count()))
    drawn = rows.where(F.pmod("draw", F.lit(1_000_000)) < int(share * 1_000_000)).select("grade", "text")
    sample = drawn.mapInArrow(featurise, "grade int, features binary").limit(sample_rows).toArrow()
    documents = [np.frombuffer(x, np.int32) for x in sample.column("features").to_pylist()]
    return fit(documents, sample.column("grade").to_numpy().astype(np.int64))


def grade_documents(df: DataFrame, model: OrdinalModel, text: str = "text", least: int | None = None) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of a grade of at least ``least``, by
    default the highest) and ``selected`` (that chance is at least one half).

    Null and empty texts are scored as texts without words.  Columns already named like
    a result are replaced.
    """
    names = ["expected_grade", "tail_probability", "selected"]
    df = df.drop(*names)
    position, cut = df.columns.index(text), (least or len(model.thresholds)) - 1
    shared = df.sparkSession.sparkContext.broadcast(model)  # of bounded size: one weight per bucket

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = np.array([shared.value.above(t) for t in batch.column(position).to_pylist()]).reshape(len(batch), -1)
            tail = above[:, cut] if len(batch) else np.zeros(0)
            columns = [pa.array(above.sum(axis=1)), pa.array(tail), pa.array(tail >= 0.5)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names])

    return df.mapInArrow(run, df.withColumns({names[0]: F.lit(0.0), names[1]: F.lit(0.0), names[2]: F.lit(True)}).schema)
