"""The language model's parts on small texts made up for these tests."""

import random
from collections import Counter

import numpy as np
import pytest

from tickforge.llm import context_mixing as lm


def small_tree():
    rng = random.Random(3)
    counts = Counter("".join(rng.choices("abé", k=rng.randint(1, 4))).encode() for _ in range(500))
    return lm.WordTree([lm.OTHER, lm.END, b"ab ", *counts], np.array([3, 40, 2, *counts.values()])), counts


def test_the_chances_of_all_next_words_add_up_to_one():
    tree, counts = small_tree()
    seen = np.random.default_rng(1).integers(0, 9, (lm.CONTEXTS, 1 << lm.TREE_SLOT_BITS, 2))
    model = lm.TreeModel(tree, lm.Odds(seen), lm.Mixer(lm.CONTEXTS + 1))
    before = tree.find(next(iter(counts)))
    chances = [10 ** model.log10(np.array([before, word]))[1] for word in range(len(tree.number))]
    assert sum(chances) == pytest.approx(1, abs=1e-4)


def test_unmixed_splits_give_the_plain_share_of_each_word():
    tree, counts = small_tree()
    for word in counts:
        k = tree.number[word]
        path = slice(tree.first[k], tree.first[k] + tree.length[k])
        seen = tree.seen[tree.split[path]]
        share = np.prod(seen[np.arange(len(seen)), tree.right[path]] / seen.sum(axis=1))
        assert share == pytest.approx(counts[word] / tree.counts.sum())


def test_words_outside_the_tree_are_found_by_their_start():
    tree, _ = small_tree()
    assert tree.find(b"abzzz") == tree.number[b"ab "] and tree.find(b"zz") == tree.other
    assert all(tree.find(w) == k for w, k in tree.number.items() if not w.endswith(b" "))


def test_slices_and_blocks_do_not_change_results(monkeypatch):
    tree, counts = small_tree()
    rng = random.Random(4)
    text = " ".join(w.decode() for w in rng.choices(list(counts), k=300)) + "  new\nwords "
    plain = lm.words_of(text)
    monkeypatch.setattr(lm, "BLOCK_BYTES", 7)
    assert [w for block in lm.word_blocks(text) for w in block] == plain
    words = lm._numbered([text, None, text], tree)
    whole, sliced = list(tree.slices(words, 10**6)), list(tree.slices(words, 7))
    for a, b in zip(zip(*whole), zip(*sliced)):
        assert (np.concatenate(a, axis=-1) == np.concatenate(b, axis=-1)).all()
    slots = whole[0][3]
    half = tree.length[words[: len(plain) + 1]].sum()
    own = slots[:, half + tree.length[tree.end] :]
    assert (slots[:, :half] == own).all()  # the text before leaves no trace


def test_mixing_learns_which_predictor_to_trust():
    rng = np.random.default_rng(5)
    bit = rng.integers(0, 2, 20000)
    good, noise = np.stack([9 * (1 - bit), 9 * bit]), rng.integers(0, 9, (2, 20000))
    mixer = lm.Mixer(2)
    for at in np.split(np.arange(20000), 40):
        mixer.learn(np.stack([noise[0], good[0]])[:, at], np.stack([noise[1], good[1]])[:, at], bit[at])
    seen = np.stack([np.stack([noise[0], noise[1]], axis=1), np.stack([good[0], good[1]], axis=1)])
    chance = mixer.refine().log_chance(*lm.Odds(seen).find([np.arange(20000)] * 2), bit)
    assert np.exp(chance).mean() > 0.97


def test_spelling_is_learned_from_every_word(spark):
    words = [b"%x" % (7 * n) for n in range(21_000)]
    model = lm.fit_spelling(spark.createDataFrame([(bytearray(w),) for w in words], "word binary"))
    assert model.mixer.used.sum() == 8 * sum(len(w) + 1 for w in words)
    assert np.isfinite(model.log10(words[:50], np.zeros(50, int))).all()


def test_tables_to_learn_from_leave_out_one_bit():
    counts = np.random.default_rng(2).integers(1, 400, (3, 50, 2))
    slots, bit = np.arange(50), np.arange(50) % 2
    inputs, gate = lm.Odds.to_learn_from(counts).find([2 * slots + bit] * 3)
    counts[:, slots, bit] -= 1
    expected, expected_gate = lm.Odds(counts).find([slots] * 3)
    assert (np.stack(inputs) == np.stack(expected)).all() and (gate == expected_gate).all()


def test_texts_are_numbered_once_for_all_steps(spark):
    tree, counts = small_tree()
    known, texts = next(iter(counts)).decode(), [None, "zz abzzz  zz", ""]
    texts.append(f"{known} zz")
    rows = spark.createDataFrame(list(enumerate(texts)), "row bigint, text string").coalesce(1)
    found = lm.number_texts(rows, tree).orderBy("row").collect()
    assert [list(np.frombuffer(r["numbers"], np.int32)) for r in found] == [list(lm._numbered([t], tree)) for t in texts]
    assert [{bytes(w["word"]): w["times"] for w in r["rest"]} for r in found] == [{}, {b"zz": 2, b"abzzz": 1}, {}, {b"zz": 1}]
    assert [r["bytes"] for r in found] == [len(t or "") for t in texts]
