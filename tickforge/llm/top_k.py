"""Exact top-k search by inner product, as tiled matrix products.

Queries and candidates are packed into blocks of a fixed number of vectors.  Each pair
of a query block and a candidate shard is one matrix product, from which each query keeps
its best k.  These lists merge in a tree: groups of shards first, then groups of groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.sources.tables import materialize

SHARD_VECTORS = 2048
QUERY_VECTORS = 1024
FAN_IN = 16
EXACT = 1 << 53  # whole numbers below this are exact as doubles
LONGEST = (1 << 63) - 1


def integer_vectors(df: DataFrame, vector: str, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null where a vector is null or has a null or non-finite component."""
    doubled = F.col(vector).cast("array<double>")
    bad = F.exists(doubled, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(doubled, lambda x: F.floor(x * scale).cast("double")))


def _blocks(df: DataFrame, size: int, name: str) -> DataFrame:
    """Rows ``id, vector`` packed as ``width, ids, vectors``, up to ``size`` of one width in a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}

        def row(width: int) -> pa.RecordBatch:
            ids, vectors = waiting.pop(width)
            return pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                 pa.array([np.concatenate([*vectors, np.zeros(0)]).tobytes()], pa.binary())], ["width", "ids", "vectors"])

        for batch in batches:
            vectors = batch.column(1)
            flat, edges = vectors.flatten().to_numpy(), np.concatenate([[0], np.cumsum(vectors.value_lengths().to_numpy())])
            for i, (a, b) in zip(batch.column(0).to_pylist(), zip(edges, edges[1:])):
                ids, found = waiting.setdefault(int(b - a), ([], []))
                ids.append(i)
                found.append(flat[a:b])
                if len(ids) == size:
                    yield row(int(b - a))
        for width in list(waiting):
            yield row(width)

    packed = df.mapInArrow(run, "width int, ids binary, vectors binary")
    return materialize(packed.withColumn("block", F.monotonically_increasing_id()), name)


def _tile(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """All inner products, exactly; those beyond a long become the nearest long."""
    largest = [float(np.abs(x).max(initial=0)) for x in (queries, shard)]
    if largest[0] * largest[1] * max(1, queries.shape[1]) < EXACT:
        return (queries @ shard.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in rows], object).reshape(rows.shape) for rows in (queries, shard)]
    exact = whole[0] @ whole[1].T
    return np.clip(exact, -LONGEST - 1, LONGEST).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, query: int, k: int) -> np.ndarray:
    """Positions of the k best scores of one row, ties to smaller ids, without the query itself."""
    other = np.flatnonzero(ids != query)
    if len(other) > k:
        least = np.partition(scores[other], len(other) - k)[len(other) - k]
        other = other[scores[other] >= least]
    return other[np.lexsort((ids[other], -scores[other].astype(object) if scores.min(initial=0) == -LONGEST - 1 else -scores[other]))][:k]


def search(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector: str = "embedding", k: int = 10,
           scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best other rows of each query row.

    ``queries`` is a condition that tells which rows are queries.  Scores are inner
    products of the vectors as whole numbers (see ``integer_vectors``); ties go to the
    smaller id.  Vectors that are null or hold a null or non-finite component take no
    part, nor do rows without an id; only vectors of the same width are compared.  Rows
    that repeat an id each count as candidates; a query id that repeats is asked once, with
    the smallest of its vectors.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), integer_vectors(vectors, vector, scale).alias("vector"),
                            queries.alias("asked")).where("id is not null and vector is not null")
    shards = _blocks(usable.select("id", "vector"), SHARD_VECTORS, "shards")
    asked = _blocks(usable.where("asked").groupBy("id").agg(F.min("vector").alias("vector")), QUERY_VECTORS, "queries")
    pairs = shards.join(asked.select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")), "width")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                tile = _tile(np.frombuffer(row["query_vectors"]).reshape(len(query_ids), -1),
                             np.frombuffer(row["vectors"]).reshape(len(ids), -1))
                best = [_best(scores, ids, query, k) for scores, query in zip(tile, query_ids)]
                which = np.repeat(np.arange(len(best)), [len(b) for b in best])
                at = np.concatenate([*best, np.zeros(0, np.int64)]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), row["block"])), pa.array(query_ids[which]), pa.array(ids[at]), pa.array(tile[which, at])],
                    ["shard", "query_id", "vec_id", "score"])

    lists = pairs.select("block", "ids", "vectors", "query_ids", "query_vectors").mapInArrow(
        run, "shard bigint, query_id bigint, vec_id bigint, score bigint")
    order = [F.col("score").desc(), F.col("vec_id")]
    group, shard_count = F.xxhash64("shard"), max(1, shards.count())
    while shard_count > FAN_IN:
        shard_count = -(-shard_count // FAN_IN)
        group = F.pmod(F.xxhash64("shard"), F.lit(shard_count))
        best = F.row_number().over(Window.partitionBy("query_id", "group").orderBy(*order))
        lists = lists.withColumn("group", group).withColumn("rank", best).where(F.col("rank") <= k).select(
            F.col("group").alias("shard"), "query_id", "vec_id", "score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return lists.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
