"""Scoring texts by a language model that mixes hashed-context bit predictors.

Every word is a path of yes-or-no decisions through a tree over the common words of the
training texts.  For each decision, predictors that know the last words give a chance from
counts in hashed tables.  Logistic mixing adds their log-odds with weights that a gate (how
often the contexts were seen) selects and that online steps have set; a last table refines
the mixed chance by how such chances turned out.

A word outside the tree takes the path of "another word that starts so" and is then spelled
bit by bit, by predictors of the same kind that look back over 0 to 4 bytes.  The score of a text is the sum
over all decisions and spelled bits.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.workers import released, small_batches
from tickforge.sources.tables import materialize

ORDERS = 5
SLOT_BITS = 19
SLOTS = 1 << SLOT_BITS
CHUNKS = 64
BINS = 33
LEVELS = 6
GATES = LEVELS * LEVELS
# The commonest words are in the tree, all others are spelled, each once, and found by a join.
TREE_WORDS = 100_000
COUNTED_WORDS = 200_000
# Predictors of a decision in the tree: the last very common word, the last word, the last two words.
CONTEXTS = 3
VERY_COMMON = 255
# Each has a table of so many slots, whatever the input; every training text is counted in them.
TREE_SLOT_BITS = 20
TREE_CHUNKS = 64
SLICE_TOKENS = 1 << 14
SLICE_WORDS = 1 << 10
BLOCK_BYTES = 1 << 20
OTHER, END = b" ", b"\n"  # no word has white space
START_BYTES = 2
_SPACE = re.compile(rb"[ \t-\r]")


def words_of(text: str | None) -> list[bytes]:
    """Runs of bytes other than white space (0x20, 0x09 to 0x0D), with A-Z in lower case."""
    return (text or "").encode().lower().split()


# Levels of how often a context was seen: 0, 1, 2 to 3, 4 to 15, 16 to 255, more.
_LEVEL = np.digitize(np.arange(257), [1, 2, 4, 16, 256]).astype(np.uint8)


def _bin(mixed: np.ndarray) -> np.ndarray:
    return ((np.clip(mixed, -8, 8) + 8) * ((BINS - 1) / 16) + 0.5).astype(np.int32)


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones.astype(np.float32) + np.float32(0.4)) / (zeros.astype(np.float32) + np.float32(0.4)))


def level(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return _LEVEL.take((zeros + ones).astype(np.int64), mode="clip")


def without_one(counts: np.ndarray) -> np.ndarray:
    """For each slot's zeros and ones, two rows: the same less a zero, and the same less a one."""
    rest = np.repeat(counts, 2, axis=0)
    rest[::2, 0] -= 1
    rest[1::2, 1] -= 1
    return np.maximum(rest, 0, out=rest)


class Odds:
    """Tables of counts for scoring: each slot's log-odds in steps of 1/256 and, in the lowest three bits, its level."""

    def __init__(self, counts: Iterable[np.ndarray]):
        self.cells = np.stack([
            (np.rint(np.clip(log_odds(*table.T), -15, 15) * 256).astype(np.int16) << 3) + level(*table.T) for table in counts])

    @classmethod
    def to_learn_from(cls, counts: np.ndarray) -> Odds:
        """Tables for bits that ``counts`` hold: cell ``2 * slot + bit`` leaves out one such bit."""
        return cls(map(without_one, counts))

    def find(self, slots: list[np.ndarray] | np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Log-odds by table, and gate."""
        found = [cells.take(slot) for cells, slot in zip(self.cells, slots)]
        gate = (found[-2] & 7) * np.int16(LEVELS) + (found[-1] & 7)
        return [(x >> 3) * np.float32(1 / 256) for x in found], gate.astype(np.int64)


class Mixer:
    """Gated logistic mixing of predictors, each given by its counts of zeros and ones so far.

    How often the last two predictors were seen selects the gate.
    """

    def __init__(self, predictors: int):
        self.weights = np.full((GATES, predictors), 0.3)
        self.shift = np.zeros(GATES * BINS)  # refines the mixed log-odds
        self.curve = np.tile(np.eye(predictors) * 50, (GATES, 1, 1))
        self.turned_out = np.zeros((3, GATES * BINS))  # by gate and bin of the log-odds: decisions, ones, expected ones

    def mix(self, inputs: list[np.ndarray] | np.ndarray, gate: np.ndarray) -> np.ndarray:
        weights = self.weights.T.astype(np.float32)
        return np.clip(sum(x * own.take(gate, mode="clip") for x, own in zip(inputs, weights)), -14, 14)

    def learn(self, zeros: np.ndarray, ones: np.ndarray, bit: np.ndarray) -> None:
        """A step from counts, which must not hold these bits."""
        self.step(log_odds(zeros, ones), level(zeros[-2], ones[-2]).astype(np.int64) * LEVELS + level(zeros[-1], ones[-1]), bit)

    def step(self, inputs: list[np.ndarray] | np.ndarray, gate: np.ndarray, bit: np.ndarray) -> None:
        """An online Newton step: the bits are predicted, then learned."""
        mixed = self.mix(inputs, gate)
        chance = 1 / (1 + np.exp(-mixed))
        error = bit.astype(np.float32) - chance
        # Every bit counts for the slope; every eighth is enough to know the curvature.
        some, spread, sparse = gate[::8].copy(), chance[::8], [x[::8].copy() for x in inputs]
        spread = 8 * spread * (1 - spread)
        for i, x in enumerate(sparse):
            weighted = spread * x
            for j in range(i + 1):
                self.curve[:, i, j] += np.bincount(some, weighted * sparse[j], GATES)
                self.curve[:, j, i] = self.curve[:, i, j]
        slope = np.stack([np.bincount(gate, error * x, GATES) for x in inputs], axis=1)
        self.weights += np.linalg.solve(self.curve, slope[:, :, None])[:, :, 0]
        at = gate * BINS + _bin(mixed)
        self.turned_out[2] += np.bincount(at, chance, GATES * BINS)
        at *= 2
        at += bit
        zeros, ones = np.bincount(at, minlength=2 * GATES * BINS).reshape(-1, 2).T
        self.turned_out[:2] += zeros + ones, ones

    @property
    def used(self) -> np.ndarray:
        """How many bits each gate has learned from."""
        return self.turned_out[0].reshape(GATES, BINS).sum(axis=1)

    def sums(self) -> pa.RecordBatch:
        """One row for each gate (its use, and its weights times that) and each bin (how chances turned out)."""
        used = self.used[:, None]
        values = [*np.column_stack([used, self.weights * used]).tolist(), *self.turned_out.T.tolist()]
        return pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values, pa.list_(pa.float64()))], ["cell", "sums"])

    @classmethod
    def combined(cls, learned: DataFrame, predictors: int) -> Mixer:
        """One mixer from the ``sums`` of several; each counts by how often it used a gate."""
        mixer = cls(predictors)
        for cell, total, *rest in learned.groupBy("cell").agg(*(F.sum(F.get("sums", F.lit(k))) for k in range(predictors + 1))).collect():
            if cell >= GATES:
                mixer.turned_out[:, cell - GATES] = total, *rest[:2]
            elif total:
                mixer.weights[cell] = np.array(rest) / total
        return mixer.refine()

    def refine(self) -> Mixer:
        """Shift the log-odds of each bin by how its chances turned out."""
        total, hits, expected = self.turned_out
        self.shift = np.log((hits + 2) / (total - hits + 2)) - np.log((expected + 2) / (total - expected + 2))
        return self

    def log_chance(self, inputs: list[np.ndarray], gate: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """The natural logarithm of the chance of each bit."""
        mixed = self.mix(inputs, gate)
        final = mixed + self.shift.astype(np.float32).take(gate * BINS + _bin(mixed))
        return -np.log(1 + np.exp(final * (1 - 2 * bit.astype(np.float32))))


def _contexts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all bytes of the words, each ended by a space: byte, context hash by order, place in the word, word number."""
    data = np.frombuffer(b"".join(w + b" " for w in words), np.uint8).astype(np.uint32)
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes, mixed = np.empty((ORDERS, len(data)), np.uint32), np.zeros(len(data), np.uint32)
    for order in range(ORDERS):
        if order:
            before = np.concatenate([np.zeros(order, np.uint32), data[:-order]])[: len(data)]
            mixed = (mixed + np.where(place >= order, before + 1, 0).astype(np.uint32)) * np.uint32(2654435761)
        hashes[order] = mixed ^ mixed >> np.uint32(15)
    return data, hashes, place, word


def _slots(hashes: np.ndarray, node: np.ndarray) -> np.ndarray:
    mixed = (hashes + node * np.uint32(0x9E3779B1)) * np.uint32(0x85EBCA6B)
    return (mixed >> np.uint32(32 - SLOT_BITS)).astype(np.int64)


def _bits(data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each bit of a byte from the highest: its number, the bits before it, its value."""
    for bit in range(8):
        yield bit, (np.uint32(1) << np.uint32(bit)) | data >> np.uint32(8 - bit), data >> np.uint32(7 - bit) & np.uint32(1)


def count_bits(words: list[bytes]) -> np.ndarray:
    """Zeros and ones seen in each slot of each order, with every word counted once."""
    counts = np.zeros((ORDERS, 2 * SLOTS), np.int32)
    data, hashes, _, _ = _contexts(words)
    for _, node, value in _bits(data):
        for order in range(ORDERS):
            np.add.at(counts[order], 2 * _slots(hashes[order], node) + value, np.int32(1))
    return counts


@dataclass
class SpellingModel:
    odds: Odds
    mixer: Mixer

    def log10(self, words: list[bytes], given: np.ndarray) -> np.ndarray:
        """The log10 chance that each word goes on and ends so, after as many ``given`` bytes."""
        data, hashes, place, word = _contexts(words)
        unknown, total = np.flatnonzero(place >= given[word]), np.zeros(len(words))
        data, hashes, word = data[unknown], hashes[:, unknown], word[unknown]
        for _, node, value in _bits(data):
            total += np.bincount(word, self.mixer.log_chance(*self.odds.find([_slots(h, node) for h in hashes]), value), len(words))
        return total / np.log(10)


def learn_words(mixer: Mixer, odds: Odds, words: list[bytes]) -> None:
    """Learn weights from words that the counts behind ``odds`` hold once each."""
    for start in range(0, len(words), SLICE_WORDS):
        data, hashes, _, _ = _contexts(words[start : start + SLICE_WORDS])
        for _, node, value in _bits(data):
            mixer.step(*odds.find([2 * _slots(h, node) + value for h in hashes]), value)


def word_blocks(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in lists of about ``BLOCK_BYTES``, so that a very long text takes little memory."""
    data, start = (text or "").encode(), 0
    while start < len(data):
        space = _SPACE.search(data, start + BLOCK_BYTES)
        end = space.end() if space else len(data)
        yield data[start:end].lower().split()
        start = end


def start_of(word: bytes) -> bytes:
    """What stands in the tree for all words outside it that start like this one."""
    return (word + b" ")[:START_BYTES] + OTHER


class WordTree:
    """A binary tree over words in byte order, each split near half of the counts below it."""

    def __init__(self, words: list[bytes], counts: np.ndarray):
        order = sorted(range(len(words)), key=words.__getitem__)
        self.number = {words[i]: k for k, i in enumerate(order)}
        self.counts = counts[order]
        self.other, self.end = self.number[OTHER], self.number[END]
        self.spelled = np.array([words[i].endswith(OTHER) for i in order])
        size, below = len(words), np.concatenate([[0], np.cumsum(np.maximum(self.counts, 1))])
        self.very_common = np.zeros(size, bool)
        self.very_common[np.argsort(-self.counts, kind="stable")[:VERY_COMMON]] = True
        self.very_common[self.spelled], self.very_common[self.end] = False, True
        self.seen = np.zeros((size, 2), np.int64)  # how often each split went left and right
        low, high, steps = np.zeros(size, np.int64), np.full(size, size), []
        active = np.arange(size if size > 1 else 0)
        while len(active):
            a, b = low[active], high[active]
            split = np.clip(np.searchsorted(below, (below[a] + below[b]) / 2), a + 1, b - 1)
            right = active >= split
            self.seen[split] = np.column_stack([below[split] - below[a], below[b] - below[split]])
            steps.append((active, split, right))
            low[active], high[active] = np.where(right, split, a), np.where(right, b, split)
            active = active[high[active] - low[active] > 1]
        word, split, right = (np.concatenate(x) for x in zip(*steps))
        by_word = np.argsort(word, kind="stable")
        self.split, self.right = split[by_word].astype(np.int32), right[by_word].astype(np.int32)
        self.length = np.bincount(word, minlength=size)
        self.first = np.cumsum(self.length) - self.length

    def find(self, word: bytes) -> int:
        found = self.number.get(word)
        return self.number.get(start_of(word), self.other) if found is None else found

    def slices(self, words: np.ndarray, tokens: int = SLICE_TOKENS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For the decisions of texts, each ended by ``end``: token, split, whether right, slot by context.

        No context looks beyond the start of its text.
        """
        before = np.concatenate([[self.end], words[:-1]])
        second = np.where(before == self.end, self.end, np.concatenate([[self.end, self.end], words[:-2]])[: len(words)])
        last = np.maximum.accumulate(np.where(self.very_common[before], np.arange(len(words)), 0))
        hashes = np.stack([before[last] + 1, before + 1, (before + 1) + (second + 1) * 0x1F123BB5]).astype(np.uint64)
        hashes = (hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(words), tokens):
            own = words[start : start + tokens]
            length = self.length[own]
            token = np.repeat(np.arange(start, start + len(own)), length)
            at = np.arange(len(token)) + np.repeat(self.first[own] - np.cumsum(length) + length, length)
            split = self.split.take(at)
            salt, slots = split.astype(np.uint32) * np.uint32(0x9E3779B1), np.empty((CONTEXTS, len(token)), np.int64)
            for own_hash, slot in zip(hashes[:, start : start + tokens], slots):
                mixed = np.repeat(own_hash, length)
                mixed ^= salt
                mixed *= np.uint32(0x85EBCA6B)
                slot[:] = mixed >> np.uint32(32 - TREE_SLOT_BITS)
            yield token, split, self.right.take(at), slots


@dataclass
class TreeModel:
    tree: WordTree
    odds: Odds  # by context and slot
    mixer: Mixer

    def log10(self, words: np.ndarray) -> np.ndarray:
        """The log10 chance of each word after those before it."""
        total, splits = np.zeros(len(words)), log_odds(*self.tree.seen.T)
        for token, split, right, slots in self.tree.slices(words):
            if len(token):
                inputs, gate = self.odds.find(slots)
                found = np.bincount(token - token[0], self.mixer.log_chance([splits[split], *inputs], gate, right))
                total[token[0] : token[0] + len(found)] += found
        return total / np.log(10)


def learn_texts(mixer: Mixer, tree: WordTree, odds: Odds, words: np.ndarray) -> None:
    """Learn weights from texts that the counts behind ``odds`` hold; each decision leaves itself out."""
    splits = log_odds(*without_one(tree.seen).T)
    for _, split, right, slots in tree.slices(words, SLICE_TOKENS // 4):
        slots *= 2
        slots += right
        inputs, gate = odds.find(slots)
        mixer.step([splits[2 * split + right], *inputs], gate, right)


def _numbered(texts: list[str | None], tree: WordTree, outside: list[Counter] | None = None) -> np.ndarray:
    """The words of all texts by their number in the tree, with the end of each text.

    ``outside`` receives the words of each text that are not in the tree themselves.
    """
    found = []
    for text in texts:
        others: Counter = Counter()
        for words in word_blocks(text):
            numbers = np.fromiter(map(tree.number.get, words, repeat(-1)), np.int64, len(words))
            missing = np.flatnonzero(numbers < 0)
            unknown = [words[i] for i in missing.tolist()]
            numbers[missing] = [tree.find(w) for w in unknown]
            others.update(unknown)
            found.append(numbers)
        found.append(np.array([tree.end]))
        if outside is not None:
            outside.append(others)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def number_texts(rows: DataFrame, tree: WordTree) -> DataFrame:
    """``rows`` with ``numbers`` (see ``_numbered``), ``bytes`` and ``rest``, the words outside the tree, instead of the text.

    Finding the words of a text takes as long as counting its decisions, so it is done once and kept.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tree)
    kept = rows.drop("text").columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, outside = batch.column("text").to_pylist(), []
            numbers = _numbered(texts, shared.value, outside)
            ends = np.flatnonzero(numbers == shared.value.end) + 1
            numbers = [own.tobytes() for own in np.split(numbers.astype(np.int32), ends[:-1])]
            words = pa.StructArray.from_arrays(
                [pa.array([w for others in outside for w in others], pa.binary()),
                 pa.array([n for others in outside for n in others.values()], pa.int64())], ["word", "times"])
            first = pa.array(np.cumsum([0, *map(len, outside)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(numbers, pa.binary()),
                 pa.array([len((t or "").encode()) for t in texts], pa.int64()), pa.ListArray.from_arrays(first, words)],
                [*kept, "numbers", "bytes", "rest"])

    types = ", ".join(f"{name} {kind}" for name, kind in rows.drop("text").dtypes)
    numbered = materialize(rows.mapInArrow(released(run), f"{types}, numbers binary, bytes bigint, rest array<struct<word:binary,times:bigint>>"), "numbered")
    shared.unpersist()
    return numbered


def _joined(numbers: pa.Array) -> np.ndarray:
    """The numbers of several texts in one array."""
    return np.frombuffer(b"".join(numbers.to_pylist()), np.int32).astype(np.int64)


def fit_tree(train: DataFrame, tree: WordTree) -> TreeModel:
    """Count the decisions of all texts in ``train``, given by ``numbers``, then learn weights and refinement from all of them."""
    context = train.sparkSession.sparkContext
    shared_tree, size = context.broadcast(tree), (2 << TREE_SLOT_BITS) // TREE_CHUNKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CONTEXTS, 2 << TREE_SLOT_BITS), np.int32)
        for batch in small_batches(batches):
            for _, _, right, slots in shared_tree.value.slices(_joined(batch.column(0))):
                slots *= 2
                slots += right
                for k in range(CONTEXTS):
                    np.add.at(total[k], slots[k], np.int32(1))
        for chunk, counts in enumerate(total.reshape(-1, size)):
            if counts.any():
                yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([counts.tobytes()], pa.binary())], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                tables.setdefault(chunk, np.zeros(size, np.int64))
                tables[chunk] += np.frombuffer(counts.as_buffer(), np.int32)
        for chunk, counts in tables.items():
            counts = np.minimum(counts, (1 << 31) - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([counts.tobytes()], pa.binary())], ["chunk", "counts"])

    schema = "chunk int, counts binary"
    seen = np.zeros((CONTEXTS * TREE_CHUNKS, size), np.int32)
    for row in train.select("numbers").mapInArrow(released(count), schema).repartition(TREE_CHUNKS, "chunk").mapInArrow(released(add), schema).toLocalIterator():
        seen[row["chunk"]] = np.frombuffer(row["counts"], np.int32)
    seen = seen.reshape(CONTEXTS, -1, 2)
    shared = context.broadcast(Odds.to_learn_from(seen))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Mixer(CONTEXTS + 1)
        for batch in small_batches(batches):
            learn_texts(own, shared_tree.value, shared.value, _joined(batch.column(0)))
        yield own.sums()

    mixer = Mixer.combined(train.select("numbers").mapInArrow(released(learn), "cell int, sums array<double>"), CONTEXTS + 1)
    shared.unpersist()
    shared_tree.unpersist()
    return TreeModel(tree, Odds(seen), mixer)


def _word_counts(df: DataFrame) -> DataFrame:
    """``word, c``: how often training texts hold each word, 0 for words of held-out texts alone."""

    def flush(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "c"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in small_batches(batches):
            for text, held_out in zip(*(c.to_pylist() for c in batch.columns)):
                for words in word_blocks(text):
                    found.update(dict.fromkeys(words, 0) if held_out else words)
                    if len(found) > COUNTED_WORDS:
                        yield flush(found)
                        found = Counter()
        yield flush(found)

    return df.select("text", "held_out").mapInArrow(released(run), "word binary, c bigint").groupBy("word").agg(F.sum("c").alias("c"))


def _bit_counts(words: DataFrame) -> np.ndarray:
    """Counts of all training words, added up chunk by chunk; of fixed size."""
    size = 2 * SLOTS // CHUNKS

    def pack(tables: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(tables), pa.int32()), pa.array([t.tobytes() for t in tables.values()], pa.binary())], ["chunk", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ORDERS, 2 * SLOTS), np.int32)
        for batch in small_batches(batches, 4096):
            total += count_bits(batch.column(0).to_pylist())
        if total.any():
            yield pack(dict(enumerate(total.reshape(-1, size))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tables[chunk] = tables.get(chunk, 0) + np.frombuffer(counts, np.int32)
        yield pack(tables)

    schema = "chunk int, counts binary"
    summed = words.select("word").mapInArrow(released(count), schema).repartition(CHUNKS, "chunk").mapInArrow(released(add), schema).collect()
    total = np.zeros((ORDERS * CHUNKS, size), np.int32)
    for row in summed:
        total[row["chunk"]] = np.frombuffer(row["counts"], np.int32)
    return total.reshape(ORDERS, -1)


def fit_spelling(words: DataFrame) -> SpellingModel:
    """Count the bits of all ``words``, each given once, then learn weights and refinement from all of them."""
    seen = _bit_counts(words).reshape(ORDERS, -1, 2)
    shared = words.sparkSession.sparkContext.broadcast(Odds.to_learn_from(seen))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Mixer(ORDERS)
        for batch in small_batches(batches, 4096):
            learn_words(own, shared.value, batch.column(0).to_pylist())
        yield own.sums()

    mixer = Mixer.combined(words.select("word").mapInArrow(released(learn), "cell int, sums array<double>"), ORDERS)
    shared.unpersist()
    return SpellingModel(Odds(seen), mixer)


def score_texts(df: DataFrame, held_out: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.

    The model learns from all rows where ``held_out`` is false and scores every row.
    Tokens are words (see ``words_of``) and one end for each text; a null text has the end
    alone.  ``base_score`` is the log10 chance of the tokens by their smoothed counts,
    ``score`` that by the model.
    """
    spark = df.sparkSession
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text).alias("text"),
                     F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = rows.where("not held_out").count()
    words = materialize(_word_counts(rows), "words")
    known = words.where("c > 0")
    distinct, tokens = known.agg(F.count("*"), F.coalesce(F.sum("c"), F.lit(0))).first()
    total, distinct = tokens + texts, distinct + (texts > 0)
    base_total = float(np.log10(total + 0.5 * (distinct + 1)))

    # Words seen once stand for those never seen, so they are spelled as well.
    top = known.where("c > 1").orderBy(F.desc("c"), "word").limit(TREE_WORDS).toArrow()
    counts = top.column("c").to_numpy()
    # Counts by the first bytes, at most 65,536 rows; those of words in the tree come off.
    start = F.substring(F.concat("word", F.lit(bytearray(b" "))), 1, START_BYTES)
    others = Counter({bytes(r["start"]) + OTHER: r["c"] for r in known.groupBy(start.alias("start")).agg(F.sum("c").alias("c")).collect()})
    for word, times in zip(top.column("word").to_pylist(), counts.tolist()):
        others[start_of(word)] -= times
    others = Counter({s: n for s, n in others.items() if n > 1})
    own = Counter({OTHER: tokens - int(counts.sum()) - others.total(), END: texts}) + others
    own.update({OTHER: 0, END: 0})
    tree = WordTree([*own, *top.column("word").to_pylist()], np.concatenate([list(own.values()), counts]).astype(np.int64))
    numbered = number_texts(rows, tree)
    model = spark.sparkContext.broadcast(fit_tree(numbered.where("not held_out"), tree))

    spelling = spark.sparkContext.broadcast(fit_spelling(known))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4096):
            column = batch.column("word").to_pylist()
            found = spelling.value.log10(column, np.array([START_BYTES * (start_of(w) in model.value.tree.number) for w in column]))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("c"), pa.array(found, pa.float64())], ["word", "c", "spelled"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = model.value.tree
        base = np.log10(tree.counts + 0.5) - base_total
        base[tree.spelled] = 0
        for batch in small_batches(batches):
            numbers = _joined(batch.column("numbers"))
            ends = np.flatnonzero(numbers == tree.end)
            starts = np.concatenate([[0], ends[:-1] + 1])
            in_tree = ~tree.spelled[numbers] & (tree.counts[numbers] > 0)
            sums = [np.add.reduceat(x, starts) for x in (np.ones(len(numbers), np.int64), in_tree.astype(np.int64), base[numbers], model.value.log10(numbers))]
            kept = ("row", "id", "held_out", "bytes")
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, sums)], [*kept, "n_tokens", "n_known", "base", "mixed"])

    spelled = words.mapInArrow(released(spell), "word binary, c bigint, spelled double")
    partial = materialize(numbered.select("row", "id", "held_out", "bytes", "numbers").mapInArrow(
        released(score), f"row bigint, id {df.schema[id_col].dataType.simpleString()}, held_out boolean, bytes bigint, "
                         "n_tokens bigint, n_known bigint, base double, mixed double"), "scored")
    rest = numbered.select(F.col("row").alias("of"), F.inline("rest")).join(spelled, "word").groupBy("of").agg(
        F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * (F.log10(F.col("c") + 0.5) - base_total)).alias("more_base"),
        F.sum(F.col("times") * F.col("spelled")).alias("spelled"))
    found = F.col("mixed") + F.coalesce("spelled", F.lit(0.0))
    return partial.join(rest, F.col("row") == F.col("of"), "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        found.alias("score"), (-found * float(np.log2(10)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"))
