"""Aligned tokens against the plain tokenizer libraries, on texts made up for these tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickforge.llm import token_alignment

TEXTS = [None, "", " ", "Plain words, plain words.", "plain words", "  two  spaces ", "\x00\t\r\n\n tabs", "no▁sign", "<s> </s> <|endoftext|>",
         "漢字とかな 🙂 é", "x" * 3000, "word " * 500, "plain words"]


def model_bytes(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def plain_alignment(text, a, b):
    """Ids of both tokenizers and the groups as lists of ids, straight from the libraries."""
    if not text:
        return [], [], []
    encoded = a.encode(" " + text, add_special_tokens=False)
    alphabet = {c: bytes([i]) for i, c in byte_alphabet().items()}
    a_tokens = [(i, b"".join(alphabet[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
    b_tokens = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                for i in b.encode(text) for p in [b.id_to_piece(i)]]
    if b"".join(t for _, t in b_tokens) != (" " + text).encode():
        return [], [], []
    groups, left, right, a_at, b_at = [], [], [], 0, 0
    b_rest = iter(b_tokens)
    for i, token in a_tokens:
        left.append(i)
        a_at += len(token)
        while b_at < a_at:
            j, piece = next(b_rest)
            right.append(j)
            b_at += len(piece)
        if a_at == b_at:
            groups.append((left, right))
            left, right = [], []
    return [i for i, _ in a_tokens], [j for j, _ in b_tokens], groups


def byte_alphabet():
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [i for i in range(256) if i not in plain]
    return {i: chr(i) for i in plain} | {i: chr(256 + k) for k, i in enumerate(others)}


@pytest.mark.parametrize("steps", [1, 2, 3, 7, 1000])
def test_pieces_of_any_size_find_the_shared_values(steps):
    rng = np.random.default_rng(steps)
    for size in (0, 1, 5, 40):
        a, b = (np.unique(rng.integers(0, 60, n)) for n in (size, rng.integers(0, 40)))
        in_a, in_b = token_alignment.shared_ends(a, b, steps)
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def test_alignment_against_the_libraries(spark, monkeypatch):
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=model_bytes("piece_bpe_32k.model"))
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "the", " and", "é", "漢字", "🙂", "!", "xyz" * 9, "1234", "'s", "\r", "▁▁"[:rng.randint(0, 1)]]
    texts = TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)]
    rows = [(i // 2, t, i) for i, t in enumerate(texts)]  # each id stands in two rows
    df = spark.createDataFrame(rows, "doc_id bigint, text string, block int").repartition(4)
    models = model_bytes("byte_bpe_50k.tiktoken"), model_bytes("piece_bpe_32k.model")
    aligned = token_alignment.align(df, *models)
    plain = {i: plain_alignment(t, a, b) for i, t in enumerate(texts)}
    counts = Counter((left[-1], right[-1]) for _, _, groups in plain.values() for left, right in groups)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    found = aligned.collect()
    assert len(found) == len(texts)
    for r in found:
        a_ids, b_ids, groups = plain[r["block"]]
        assert (r["a_ids"], r["b_ids"]) == (a_ids, b_ids), r["text"]
        ends = [(0, 0), *zip(r["a_ends"], r["b_ends"])]
        assert [(a_ids[i:j], b_ids[k:m]) for (i, k), (j, m) in zip(ends, ends[1:])] == groups
    counted = token_alignment.count_links(df.withColumn("n_a", F.lit("replaced")), *models)
    assert counted.columns == ["doc_id", "block", *token_alignment.RESULTS]
    for r in counted.collect():
        a_ids, b_ids, groups = plain[r["block"]]
        assert (r["n_a"], r["n_b"], r["n_groups"]) == (len(a_ids), len(b_ids), len(groups))
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        assert r["groups_sha256"] == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
        links = [(left[-1], right[-1]) for left, right in groups]
        best = sum(counts[pair] == highest[pair[1]] for pair in links)
        assert (r.n_links, r.n_best, r.count_sum) == (len(links), best, sum(counts[pair] for pair in links))


def test_an_empty_table_gives_an_empty_result(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    found = token_alignment.count_links(df, model_bytes("byte_bpe_50k.tiktoken"), model_bytes("piece_bpe_32k.model"))
    assert found.count() == 0
