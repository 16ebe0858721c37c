"""Joining near duplicates by the Jaccard similarity of their word n-grams.

An LSH forest proposes the pairs.  Each of its trees is a prefix trie of MinHash values,
held as sorted rows.  Matched prefixes start at full depth and are shortened until a pair
at the threshold is found with the target recall.  Documents linked by a common prefix in
any tree form a candidate group, and exact verification compares all pairs of a group:
in blocks, as matrix products, so that a large group spreads over many tasks and only
counts and a spanning set of links leave them, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.names import free_names
from tickforge.llm.workers import released, small_batches
from tickforge.sources.tables import materialize

NGRAM_WORDS = 5
THRESHOLD = 0.8
TREES = 16
DEPTH = 8
TARGET_RECALL = 0.998
BLOCK_DOCUMENTS = 256
FEATURES_AT_ONCE = 8192
CACHED_WORDS = 100_000
_MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        found = xxhash.xxh64_intdigest(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found
        return found


_words = _WordHashes()


def shingles(text: str, n: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``n`` words, in lower case.

    A shorter text is one run of all its words; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    runs = max(1, len(words) - n + 1)
    mixed = np.full(runs, min(n, len(words)), np.uint64)
    for k in range(min(n, len(words))):
        mixed = (mixed ^ hashes[k : k + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(found: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` MinHash values of a set of hashes."""
    low = (found ^ (found >> np.uint64(29))).astype(np.uint32)
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 512):
        np.minimum(least, (_MULTIPLIERS[:size, None] * low[None, start : start + 512]).min(axis=1), out=least)
    return least


def prefix_depth(threshold: float, target_recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix by which some tree finds a pair at the threshold with the target recall."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < target_recall:
        depth -= 1
    return depth


def connected(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each node of the links ``a, b`` is connected to.

    Each round gives a node the least root among itself and its neighbours and then
    follows roots to their own; rounds grow with the logarithm of the longest chain.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct()
    both = materialize(both, "links")
    roots = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        near = both.join(roots, both.b == roots.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.least("root", "near").alias("root"), F.col("root").alias("old"))
        jumps = lower.select(F.col("node").alias("via"), F.col("root").alias("next"))
        new = lower.join(jumps, lower.root == jumps.via).select("node", F.least("root", "next").alias("root"), "old")
        new = materialize(new, "roots")
        if new.where("root <> old").isEmpty():
            return new.select("node", "root")
        roots = new.select("node", "root")


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of common hashes of each pair of sets."""
    both = np.concatenate([*left, *right])
    names, column = np.unique(both, return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    useful = np.bincount(column, minlength=len(names)) > 1
    column, row = (np.cumsum(useful) - 1)[column[useful[column]]], row[useful[column]]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(useful.sum()), FEATURES_AT_ONCE):
        here = (column >= start) & (column < start + FEATURES_AT_ONCE)
        has = np.zeros((len(left) + len(right), FEATURES_AT_ONCE), np.float32)
        has[row[here], column[here] - start] = 1
        total += has[: len(left)] @ has[len(left) :].T
    return total


def verify(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compare two blocks of a group (or one with itself).

    Returns, for each member, its number of links into the other block, each counted with
    the copies of the text it leads to.  A ``part`` names members already joined.  One more row
    joins each part to the first of those that the links connect it to.
    """
    first, second = (rows[rows["side"] == side].reset_index(drop=True) for side in (0, 1))
    alone = second.empty
    second = first if alone else second
    left, right = ([np.frombuffer(x, np.uint64) for x in part["found"]] for part in (first, second))
    common = _shared(left, right)
    union = np.array([len(x) for x in left])[:, None] + np.array([len(x) for x in right])[None, :] - common
    similar = common >= threshold * union - 1e-6
    if alone:
        np.fill_diagonal(similar, False)
    out = []
    for links, own, other in [(similar, first, second)] + ([] if alone else [(similar.T, second, first)]):
        some = links.any(axis=1)
        out.append(pd.DataFrame({"node": own["node"][some], "links": (links @ other["copies"].to_numpy(np.int64))[some]}))
    # Parts are joined by spreading the least label over the links between them.
    names, part = np.unique(first["part"] if alone else pd.concat([first["part"], second["part"]]), return_inverse=True)
    a, b = np.nonzero(similar)
    pairs = np.unique(part[: len(first)][a] * len(names) + part[-len(second) :][b])
    label = list(range(len(names)))

    def least(i: int) -> int:
        while label[i] != i:
            label[i] = label[label[i]]
            i = label[i]
        return i

    for i, j in zip((pairs // len(names)).tolist(), (pairs % len(names)).tolist()):
        i, j = least(i), least(j)
        label[max(i, j)] = min(i, j)
    joined = [(i, least(i)) for i in range(len(names)) if label[i] != i]
    out.append(pd.DataFrame({"node": [names[i] for i, _ in joined], "links": 0, "partner": [names[j] for _, j in joined]}))
    return pd.concat([x.reindex(columns=["node", "links", "partner"]) for x in out]).astype({"links": "int64", "partner": "Int64"})


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                    target_recall: float = TARGET_RECALL) -> DataFrame:
    """``id_col, class_id, links``: one row for each row with an id.

    ``links`` counts the other documents whose word 5-grams have a Jaccard similarity of
    at least ``threshold``, and ``class_id`` is the smallest id that a document is linked to,
    directly or through others.  Documents with the same n-grams are compared once.  Those
    without words (null texts too) have no links.  Rows that repeat an id are separate
    documents, each with the links of its own text.  A group of n candidates takes n squared
    comparisons in all, spread over tasks of ``BLOCK_DOCUMENTS`` squared.
    """
    rows = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    found = _row_classes(rows, "row", "text", threshold, target_recall).join(rows.select("row", "id"), "row")
    found = materialize(found, "classes")
    # Only a class of several rows can have a smaller id than a row's own.
    least = found.groupBy("class_row").agg(F.min("id").alias("class_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return found.join(least, "class_row", "left").select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), "links")


def keep_one_of_each_class(df: DataFrame, id_col: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                           target_recall: float = TARGET_RECALL) -> DataFrame:
    """The rows of ``df`` without near duplicates: from each class the row of smallest id stays.

    A null id ranks last.  Of rows that repeat the smallest id, one stays.
    """
    (row,) = free_names(df, "row")
    rows = materialize(df.withColumn(row, F.monotonically_increasing_id()), "rows")
    found = _row_classes(rows, row, text, threshold, target_recall).withColumnRenamed("row", row)
    found = materialize(found.join(rows.select(row, F.col(id_col).alias("id")), row), "classes")
    first = found.groupBy("class_row").agg(F.min(F.struct(F.col("id").isNull(), "id", row)).alias("first"), F.count("*").alias("n")).where("n > 1")
    others = found.join(first, "class_row").where(F.col(row) != F.col(f"first.{row}")).select(row)
    return rows.join(others, row, "left_anti").select(df.columns)


def _row_classes(df: DataFrame, row: str, text: str, threshold: float, target_recall: float) -> DataFrame:
    """``row, class_row, links`` for rows with a distinct number each; a class is named by one of its rows."""
    depth = prefix_depth(threshold, target_recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            digests, prefixes = [], []
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = shingles(t or "")
                digests.append(hashlib.sha256(found.tobytes() if len(found) else b"no words %d" % i).digest())
                least = signature(found, TREES * depth).reshape(TREES, depth)
                prefixes.append([xxhash.xxh64_intdigest(p.tobytes(), seed=k) >> 1 for k, p in enumerate(least)] if len(found) else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                                             ["id", "digest", "prefixes"])

    documents = df.select(F.col(row).alias("id"), F.col(text).alias("text"))
    signed = materialize(documents.mapInArrow(released(sign), "id bigint, digest binary, prefixes array<bigint>"), "signatures")
    # Documents with the same n-grams have the same prefixes: their smallest number stands for all.
    nodes = signed.groupBy("digest").agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.min("prefixes").alias("prefixes"))
    nodes = materialize(nodes, "nodes")
    tries = nodes.select("node", F.posexplode("prefixes").alias("tree", "prefix"))
    heads = tries.groupBy("tree", "prefix").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    # A node has one head in each tree.  The least of them stands for it, so only heads need connecting.
    headed = tries.join(heads, ["tree", "prefix"]).groupBy("node").agg(F.min("head").alias("least"), F.collect_set("head").alias("heads"))
    headed = materialize(headed, "headed")
    joined = connected(headed.select(F.explode("heads").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "least")
    groups = headed.join(joined, "least", "left").select("node", F.coalesce("root", "least").alias("root"))
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    members = groups.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = members.join(nodes.select("node", "copies"), "node")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [shingles(t or "").tobytes() for t in batch.column("text").to_pylist()]
            names = ["root", "node", "copies", "block", "blocks"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(found, pa.binary())], [*names, "found"])

    texts = documents.join(members, documents.id == members.node)
    sets = materialize(texts.select("root", "node", "copies", "block", "blocks", "text").mapInArrow(
        released(shingle), "root bigint, node bigint, copies bigint, block int, blocks int, found binary"), "sets")

    def compare(dealt: DataFrame, *blocks: str) -> DataFrame:
        return dealt.groupBy("root", *blocks).applyInPandas(lambda rows: verify(rows, threshold), "node bigint, links bigint, partner bigint")

    # Each block is first compared with itself.  What is joined there is one part to the other blocks,
    # so that two blocks of near copies need one more link and not one for each member.
    own = sets.select("root", "node", "copies", "found", "block", F.lit(0).alias("side"), F.col("node").alias("part"))
    own = materialize(compare(own, "block"), "own_blocks")
    parts = own.where("partner is not null").select("node", F.col("partner").alias("part"))
    # Then it meets every other block of its group once.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = sets.where("blocks > 1").join(parts, "node", "left").select("*", other).where("block <> other").select(
        "root", "node", "copies", "found", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), F.coalesce("part", "node").alias("part"))
    found = own.union(materialize(compare(dealt, "low", "high"), "other_blocks"))
    classes = connected(found.where("partner is not null").select(F.col("node").alias("a"), F.col("partner").alias("b")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    facts = nodes.select("digest", "node", "copies").join(classes, "node", "left").join(linked, "node", "left").select(
        F.col("digest").alias("own"), F.coalesce("root", "node").alias("class_row"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return signed.join(facts, F.col("digest") == F.col("own")).select(F.col("id").alias("row"), "class_row", "links")
