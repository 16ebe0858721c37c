"""Exact deduplication by a tree of merges of sorted digest runs.

Each partition sorts the digests of its documents into a run.  In every round, groups
of partitions exchange their runs: each takes one share of the digests from all runs
of its group, merges them and keeps the best id of each digest.  Groups grow by the
fan-in from round to round until one group spans all partitions, so a digest that a
third of all documents share arrives as one row from each run, never as all its copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.sources.tables import materialize

FAN_IN = 16
RUN = "run bigint, digest binary, best bigint, copies bigint"
LOWEST = -(1 << 63)


def text_digests(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, digest``: SHA-256 of each UTF-8 text after lower-casing A-Z; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256((t or "").encode().lower()).digest() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "digest"])

    return df.select(F.col(id_col).cast("long"), text).mapInArrow(run, "id bigint, digest binary")


def merge_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge equal neighbours of sorted rows: the largest id stays, copies add up."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = pa.RecordBatch.from_arrays(batch.columns, batch.schema.names)  # drops "not null", as joined rows have it
        rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0]
        run, digest, best, copies = rows.columns
        last = len(rows) - 1
        differs = pc.or_(pc.not_equal(digest.slice(1), digest.slice(0, last)), pc.not_equal(run.slice(1), run.slice(0, last)))
        starts = np.concatenate([[0], np.flatnonzero(differs.to_numpy(zero_copy_only=False)) + 1]).astype(np.int64)
        merged = pa.RecordBatch.from_arrays(
            [run.take(pa.array(starts)), digest.take(pa.array(starts)),
             pa.array(np.maximum.reduceat(best.to_numpy(), starts)), pa.array(np.add.reduceat(copies.to_numpy(), starts))],
            rows.schema.names)
        held = merged.slice(len(merged) - 1)
        yield merged.slice(0, len(merged) - 1)
    if held:
        yield held


def merge_tree(digests: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """``digest, best, copies``: one row per distinct digest with its largest id."""
    partitions = digests.rdd.getNumPartitions()
    runs = digests.select(F.spark_partition_id().cast("long").alias("run"), "digest",
                          F.coalesce("id", F.lit(LOWEST)).alias("best"), F.lit(1).cast("long").alias("copies"))
    runs = runs.sortWithinPartitions("run", "digest").mapInArrow(merge_run, RUN)
    share = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    width = 1
    while width < partitions:
        width *= fan_in
        runs = runs.withColumn("run", F.floor(F.col("run") / fan_in))
        runs = runs.repartition(partitions, "run", F.pmod(share, F.lit(width)))
        runs = runs.sortWithinPartitions("run", "digest").mapInArrow(merge_run, RUN)
    return runs.drop("run")


def exact_groups(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are after lower-casing A-Z only; null counts as empty.
    The full SHA-256 decides.  Of equal texts the largest id stays; a null id ranks
    below all others.  Rows that repeat both id and text are counted in ``group_size``
    and share one ``kept``.
    """
    digests = materialize(text_digests(df, id_col, text), "digests")
    best = merge_tree(digests).withColumnRenamed("digest", "best_digest")
    keep = F.nullif("best", F.lit(LOWEST))
    return digests.join(best, F.col("digest") == F.col("best_digest")).select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
