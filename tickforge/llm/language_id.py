"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  For each bit, a binary classifier on hashed byte
trigrams predicts its value.  Decoding sums the loss of each codeword over all bits, each
weighted by how reliable its classifier is, and takes the codeword of least loss; a few
wrong bits do no harm.  When two codewords come close, the result is marked ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.workers import released

BUCKETS = 4096
# Labelled rows that the classifiers are fitted on at most, shared evenly by the languages.
SAMPLE_ROWS = 4096
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.5
_LETTER = re.compile(r"[^\W\d_]")


def trigrams(text: str) -> np.ndarray:
    """Square roots of the hashed byte trigram counts of the whole text, at unit length."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    mixed = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)
    found = np.sqrt(np.bincount(mixed >> np.uint32(20), minlength=BUCKETS), dtype=np.float32)
    return found / max(1e-9, float(np.linalg.norm(found)))


def with_letters(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text has a letter."""
    position = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([bool(t and _LETTER.search(t)) for t in batch.column(position).to_pylist()], pa.bool_()))

    return df.mapInArrow(released(run), df.schema)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for each language.

    Up to five languages get all distinct splits into two sides; more get random
    balanced splits, about ten for each doubling of the number.
    """
    if not languages:
        return np.zeros((0, 1), np.float32)
    if languages <= 5:
        splits = range(1, max(2, 1 << (languages - 1)))
        return np.array([[1 if split >> k & 1 else -1 for split in splits] for k in range(languages)], np.float32)
    bits, rng = int(10 * np.ceil(np.log2(languages))), np.random.default_rng(seed)
    side = np.where(np.arange(languages) % 2, 1, -1)
    return np.stack([rng.permutation(side) for _ in range(bits)], axis=1).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    reliability: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score; the unknown language with 0 where there is no letter."""
        if not text or not _LETTER.search(text) or not self.languages:
            return UNKNOWN, 0.0
        margins = self.codes * (trigrams(text) @ self.weights + self.bias)
        loss = np.logaddexp(0, -margins) @ self.reliability
        likely = np.exp(loss.min() - loss)
        best = int(loss.argmin())
        return self.languages[best], float(likely[best] / likely.sum())


def fit(features: np.ndarray, labels: list[str], steps: int = 150) -> LanguageModel:
    """Fit one logistic classifier for each bit, all at once, by gradient steps with momentum."""
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    target = codes[[languages.index(label) for label in labels]] if labels else np.zeros((0, codes.shape[1]), np.float32)
    weights, bias = np.zeros((features.shape[1], codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    speed, speed_bias = np.zeros_like(weights), np.zeros_like(bias)
    rows = max(1, len(labels))
    for _ in range(steps):
        pull = target / (1 + np.exp(np.clip(target * (features @ weights + bias), -30, 30)))
        speed = 0.9 * speed + 8 * (features.T @ pull / rows - 1e-5 * weights)
        speed_bias = 0.9 * speed_bias + pull.mean(axis=0) if len(labels) else speed_bias
        weights, bias = weights + speed, bias + speed_bias
    right = (np.sign(features @ weights + bias) == target).sum(axis=0) + 1
    odds = np.log(right / (rows - right + 2))  # at least 0 for a classifier better than chance
    return LanguageModel(languages, codes, weights, bias, np.clip(odds, 0.05, None).astype(np.float32))


def train(labelled: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang",
          sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on at most ``sample_rows`` rows, drawn by a hash of the id, evenly by language.

    Rows with a null text or language are left out.  The languages must number less than
    ``sample_rows``.
    """
    rows = labelled.select(F.xxhash64(id_col).alias("draw"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = rows.where("text is not null and lang is not null")
    each = max(1, sample_rows // max(1, rows.select("lang").distinct().count()))
    first = Window.partitionBy("lang").orderBy("draw")
    limits = rows.select("lang", "draw").withColumn("n", F.row_number().over(first)).where(F.col("n") <= each)
    limits = limits.groupBy("lang").agg(F.max("draw").alias("last"))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trigrams(t).astype(np.float16).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["lang", "features"])

    drawn = rows.join(F.broadcast(limits), "lang").where("draw <= last").select("lang", "text")
    sample = drawn.mapInArrow(released(featurise), "lang string, features binary").limit(2 * sample_rows).toArrow()
    packed = sample.column("features").to_pylist()
    features = np.frombuffer(b"".join(packed), np.float16).astype(np.float32).reshape(-1, BUCKETS)
    return fit(features, sample.column("lang").to_pylist())


def identify(df: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred",
             score: str = "score", ambiguous: str = "ambiguous") -> DataFrame:
    """Add the predicted language, its score from 0 to 1, and whether the choice was close.

    Reads nothing but the whole text.  A text that is null or has no letter gets ``und``
    with score 0.  Columns already named like a result are replaced.
    """
    df = df.drop(language, score, ambiguous)
    position = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t) for t in batch.column(position).to_pylist()]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                       pa.array([f[0] != UNKNOWN and f[1] < AMBIGUOUS_BELOW for f in found], pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, language, score, ambiguous])

    empty = df.withColumns({language: F.lit(""), score: F.lit(0.0), ambiguous: F.lit(False)})
    return df.mapInArrow(released(run), empty.schema)
