"""The corpus operators against plain versions on small texts made up for these tests."""

import math
import random
from array import array
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tickforge.llm import (byte_bpe, context_mixing, exact_dedup, language_id, line_windows, near_duplicates, packing,
                           passages, quality, top_k)

DOCS = "doc_id bigint, text string, lang string, id int"  # "id" clashes with a name the operators use inside


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", 0) for i, t in enumerate(texts)], DOCS)


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_encoding_equals_the_plain_library(monkeypatch):
    monkeypatch.setattr(byte_bpe, "LEAF_CHARS", 16)
    monkeypatch.setattr(byte_bpe, "SEGMENT_CHARS", 12)
    monkeypatch.setattr(byte_bpe, "PIECE_BYTES", 4)
    bpe = byte_bpe.ByteBPE(byte_bpe.read_ranks(byte_bpe.default_ranks()))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices([" ", "  ", "\n", "a", "the", " and", "'s", "9", "é", "漢字", "🙂", "!", "x" * 9, "\x1c"], k=rng.randint(0, 30)))
        ids = array("I", bpe.encode(text)).tolist()
        assert ids == plain.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_exact_groups_keep_the_largest_id(spark):
    texts = ["Same", "same", None, "", "É", "é", "SAME"] + ["x"] * 40
    found = {r["doc_id"]: r for r in exact_dedup.exact_groups(docs(spark, texts).repartition(7)).collect()}
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").encode().lower(), []).append(i)
    for members in groups.values():
        assert {(found[i]["keep_id"], found[i]["group_size"]) for i in members} == {(max(members), len(members))}
        assert [i for i in members if found[i]["kept"]] == [max(members)]


def test_repeated_line_windows_go_but_no_line_is_lost(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb", None, "", "q\nq\nq\nq\nq\nq", "\n\n\n\n"]
    df = docs(spark, texts).withColumn("starts", F.lit(1))
    out = line_windows.drop_repeated_lines(df, removed="gone")
    assert out.columns == [*df.columns, "gone"]
    found = {r["doc_id"]: (r["text"], r["gone"]) for r in out.collect()}
    assert found == {0: (texts[0], 0), 1: ("x\ny", 4), 2: ("a\nb", 0), 3: (None, 0), 4: ("", 0), 5: ("q", 5), 6: (texts[6], 0)}


def test_repeated_passages_go_with_their_offsets(spark):
    passage = words(1, 60) + "."
    texts = [f"{words(2, 12)}.\n{passage}\n{words(3, 9)}.", f"{words(4, 12)}. {passage} {words(5, 12)}.", f"{passage}\nshort line", None, ""]
    found = {r["doc_id"]: r for r in passages.drop_repeated_passages(docs(spark, texts)).collect()}
    assert found[0]["text"] == texts[0] and not found[0]["removed"]
    assert passage not in found[1]["text"] and words(4, 12) in found[1]["text"] and words(5, 12) in found[1]["text"]
    assert found[2]["text"] == "short line" and found[3]["text"] is None and found[4]["text"] == ""
    for i, text in enumerate(texts):
        assert "".join((text or "")[s["start"] : s["end"]] for s in found[i]["kept"]) == (found[i]["text"] or "")


def test_repeated_passages_of_short_lines_or_without_spaces_go(spark):
    verse = "\n".join(words(s, 3) for s in range(30, 49))
    unspaced = words(50, 60).replace(" ", "")
    endless = words(51, 90)
    texts = [f"{words(1, 12)}\n{verse}\n{words(2, 12)}", f"{words(3, 12)}\n{verse}\n{words(4, 12)}", unspaced, f"{unspaced}\nnew",
             endless, f"{words(5, 40)} {endless} {words(6, 40)}", "la la\n" * 9]
    found = [r["text"] for r in passages.drop_repeated_passages(docs(spark, texts)).orderBy("doc_id").collect()]
    assert found[:5] == [texts[0], f"{words(3, 12)}\n{words(4, 12)}", unspaced, "new", endless]
    assert found[5].startswith(words(5, 40)) and found[5].endswith(words(6, 40)) and len(found[5].split()) < 80 + 50
    assert found[6].startswith("la la\n" * 4)


def test_only_documents_with_a_repeated_passage_lose_text(spark):
    shared = [words(s, 9) + "." for s in range(100, 106)]  # single sentences that many texts use
    passage = [" ".join(words(s, 12) + "." for s in range(k, k + 5)) for k in (200, 210)]
    rng, texts = random.Random(9), []
    for i in range(40):
        parts = [words(1000 + 10 * i + k, 11) + "." for k in range(6)]
        parts[1], parts[4] = rng.sample(shared, 2)
        texts.append(" ".join(parts[:3] + ([passage[i % 2]] if i % 5 == 0 else []) + parts[3:]))
    seen, repeats = set(), set()
    for i, text in enumerate(texts):
        own = text.split()
        runs = {tuple(own[k : k + 50]) for k in range(len(own) - 49)}
        repeats |= {i} if runs & seen else set()
        seen |= runs
    found = passages.drop_repeated_passages(docs(spark, texts)).collect()
    assert {r["doc_id"] for r in found if r["removed"]} == repeats and len(repeats) == 6
    assert all(r["text"] == texts[r["doc_id"]] for r in found if r["doc_id"] not in repeats)
    assert not any(passage[r["doc_id"] % 2] in r["text"] for r in found if r["doc_id"] in repeats)


def test_packing_fills_sequences_without_gaps():
    rng = np.random.default_rng(2)
    lengths = np.concatenate([rng.integers(1, 2049, 400), rng.integers(1, 300, 4000)])
    sequence, offset = packing.place(lengths)
    for s in np.unique(sequence):
        own = np.argsort(offset[sequence == s])
        ends = np.cumsum(lengths[sequence == s][own])
        assert ends[-1] <= 2048 and (offset[sequence == s][own] == np.concatenate([[0], ends[:-1]])).all()
    assert len(np.unique(sequence)) <= math.ceil(lengths.sum() / 2048) + 1


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: v.tolist() for i, v in enumerate(rng.integers(-2, 3, (300, 4)) / 4)}
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [float("nan")] * 4), (1000, [3e12] * 4), (1001, [1.0])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<double>")
    found = {}
    for r in top_k.search(df, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in (*vectors.items(), odd[3])}
    for q in (0, 100, 200, 1000):
        scores = [(-min(max(sum(a * b for a, b in zip(whole[q], v)), -(1 << 63)), (1 << 63) - 1), i) for i, v in whole.items() if i != q]
        assert found[q] == [(i, -s) for s, i in sorted(scores)[:10]]


def test_near_duplicates_equal_brute_force(spark):
    base = words(7, 80).split()
    texts = [" ".join(base)] * 3 + [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(0, 80, 9)]
    texts += [words(s, 50) for s in range(20, 30)] + [None, "", "two words", "Two  words"]
    sets = [set(zip(*[(t or "").lower().split()[k:] for k in range(min(5, len((t or "").split())))])) for t in texts]
    links = [sum(i != j and bool(a | b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs(spark, texts)).collect()}
    assert [found[i]["links"] for i in range(len(texts))] == links
    assert all(found[i]["class_id"] == 0 for i in range(12) if links[i]) and found[len(texts) - 1]["class_id"] == len(texts) - 2


def test_links_that_join_a_large_group_grow_with_its_size(spark, monkeypatch):
    base, joined = words(8, 200).split(), []
    texts = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(0, 192, 2)]
    connected = near_duplicates.connected
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(near_duplicates, "connected", lambda links: joined.append(links.count()) or connected(links))
    found = near_duplicates.near_duplicates(docs(spark, texts)).collect()
    assert {(r["class_id"], r["links"]) for r in found} == {(0, len(texts) - 1)}
    assert joined[-1] < 2 * len(texts)


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    parts = {"one": ["ka", "lo", "mi", "tu"], "two": ["sch", "ung", "ein", "er"], "three": ["eau", "oi", "que", "é"]}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(20)), k) for i, k in enumerate(list(parts) * 60)]
    df = spark.createDataFrame([*rows, (997, None, "one"), (998, "12 !?", "two"), (999, rows[0][1], None)], "doc_id bigint, text string, lang string")
    found = language_id.identify(df, language_id.train(df.where("doc_id % 3 > 0 or doc_id % 2 = 0"))).collect()
    right = [r["lang"] == r["lang_pred"] for r in found if r["doc_id"] < 900]
    assert sum(right) >= 0.98 * len(right)
    assert {r["doc_id"]: r["lang_pred"] for r in found if r["doc_id"] > 990} == {997: "und", 998: "und", 999: "one"}


def test_expected_grades_follow_the_ratings(spark):
    rng = random.Random(6)
    flaw = {0: ["awful"], 1: ["###"] * 30, 2: []}  # invented marks of bad texts
    rows = [(i, " ".join(rng.choices("the of and to in is it on as at by".split(), k=40) + flaw[i % 3]), i % 3) for i in range(600)]
    df = spark.createDataFrame([*rows, (900, None, None)], "doc_id bigint, text string, grade int")
    found = quality.grade_documents(df, quality.train(df.where("doc_id % 5 > 0"))).where("doc_id % 5 = 0 and doc_id < 900").collect()
    assert sum(r["selected"] == (r["grade"] == 2) for r in found) >= 0.95 * len(found)


def test_base_scores_equal_plain_counts(spark):
    texts = [words(s % 9, 30) for s in range(40)] + [None, "", "Neverseen"]
    found = context_mixing.score_texts(docs(spark, texts), F.col("doc_id") % 5 == 2).collect()
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 != 2 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for r in found:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)


def test_scores_depend_on_the_order_of_words(spark):
    rng = random.Random(8)
    texts = [" ".join(f"{a} {a}{a}" for a in rng.choices(["ka", "lo", "mi", "tu", "re"], k=40)) for _ in range(60)]
    mixed = [" ".join(rng.sample(t.split(), 80)) for t in texts[:5]]
    found = context_mixing.score_texts(docs(spark, texts + mixed), (F.col("doc_id") < 5) | (F.col("doc_id") >= 60)).collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert all(score[i] > score[60 + i] + 5 for i in range(5))


def test_empty_tables_give_empty_results(spark):
    none, ranks = docs(spark, ["x"]).limit(0), byte_bpe.read_ranks(byte_bpe.default_ranks())
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    results = [exact_dedup.exact_groups(none), line_windows.drop_repeated_lines(none), passages.drop_repeated_passages(none),
               packing.pack(packing.cut_pieces(none, ranks)), near_duplicates.near_duplicates(none), byte_bpe.encode(none, ranks),
               language_id.identify(none, language_id.train(none)), context_mixing.score_texts(none, F.lit(False)),
               quality.grade_documents(none, quality.train(none.withColumn("grade", F.lit(1)))), top_k.search(vectors, F.lit(True))]
    assert [r.count() for r in results] == [0] * len(results)
