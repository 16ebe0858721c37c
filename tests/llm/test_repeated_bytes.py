"""Cut byte strings against a brute-force version, on texts made up for these tests."""

import random

import numpy as np
import pytest

from tickforge.llm import repeated_bytes


def plain(rows, depth):
    """id, kept bytes and cut ranges of each row, from a table of all windows."""
    texts = [(-1 if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, text in texts:
        for k in range(len(text) - depth + 1):
            window = text[k : k + depth]
            first[window] = min(i, first.get(window, i))
    out = []
    for (i, text), (given, _) in zip(texts, rows):
        gone = bytearray(len(text))
        for k in range(len(text) - depth + 1):
            if first[text[k : k + depth]] < i:
                gone[k : k + depth] = b"\1" * depth
        edges = [k for k in range(len(text) + 1) if (k and gone[k - 1]) != (k < len(text) and gone[k])]
        out.append((given, len(text), bytes(c for c, g in zip(text, gone) if not g), edges[::2], edges[1::2]))
    return sorted(out, key=repr)


def made_up(seed, alphabet, count):
    rng = random.Random(seed)
    shared = ["".join(rng.choices(alphabet, k=rng.randint(5, 90))) for _ in range(12)]
    rows = []
    for i in range(count):
        parts = [rng.choice(shared) if rng.random() < 0.6 else "".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(5)]
        rows.append((rng.choice([None, *range(count)]), "".join(parts)))
    return rows + rows[:3] + [(5, None), (None, None), (6, ""), (7, shared[0] * 9), (8, shared[0] * 3), (9, "é" * 60), (10, "é" * 40)]


def test_every_window_has_one_anchor_in_any_chunk(monkeypatch):
    text = "".join(random.Random(1).choices("abc", k=2000)).encode()
    sizes = np.array([700, 11, 0, 1289])
    block = repeated_bytes.Block(0, np.arange(4), sizes, np.cumsum(sizes) - sizes, np.frombuffer(text, np.uint8))
    expected = [*range(700 - 11), *range(711, 2000 - 11)]
    for chunk in (50, 333, 1 << 19):
        monkeypatch.setattr(repeated_bytes, "CHUNK_WINDOWS", chunk)
        found = repeated_bytes.anchored_windows(block, 12)
        assert [k for i, j in zip(found.starts, found.stops) for k in range(i, j)] == expected
        anchors = {text[k : k + 12]: a for i, j, a in zip(found.starts, found.stops, found.anchors) for k in range(i, j)}
        assert all(anchors[text[k : k + 12]] == a for i, j, a in zip(found.starts, found.stops, found.anchors) for k in range(i, j))
        starts, digests = repeated_bytes.single_windows(block, 12)
        assert starts.tolist() == expected and len(set(digests.tolist())) == len(anchors)


@pytest.mark.parametrize("alphabet, depth", [("abcdefghij 漢é", 50), ("ab", 12), ("abcd", 20)])
def test_cuts_equal_brute_force(spark, alphabet, depth):
    rows = made_up(depth, alphabet, 120)
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, block int").repartition(5)
    found = repeated_bytes.cut_repeated_bytes(df, depth=depth, block_bytes=2000)
    assert found.columns == ["doc_id", "n_bytes", "kept", "starts", "stops"]
    result = [(r["doc_id"], r["n_bytes"], bytes(r["kept"]), r["starts"], r["stops"]) for r in found.collect()]
    assert sorted(result, key=repr) == plain(rows, depth)
    assert any(r[3] for r in result)


def test_tables_without_long_texts(spark):
    for rows in ([], [(1, None)], [(1, "short"), (2, "short")]):
        found = repeated_bytes.cut_repeated_bytes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
        assert sorted((r["doc_id"], bytes(r["kept"])) for r in found) == [(i, (t or "").encode()) for i, t in rows]
