import random

import numpy as np
import pytest

from loglens.llm import substrings
from tests.llm.rows import ODD, documents, prose


def plain_result(rows, length):
    """Look every string up in a dictionary of smallest ids."""
    top = float("inf")
    texts = [(top if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in texts:
        for p in range(len(t) - length + 1):
            first[t[p:p + length]] = min(i, first.get(t[p:p + length], top))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - length + 1):
            if first[t[p:p + length]] < i:
                gone[p:p + length] = True
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0))
        out.append((None if i == top else i, len(t), [tuple(x) for x in edges.reshape(-1, 2).tolist()], bytes(b for b, g in zip(t, gone) if not g)))
    return out


def made_up_corpus(seed, n=60):
    rng = random.Random(seed)
    passages = [prose(i, 20) for i in range(5)] + ["a" * 300, "ab" * 80, "\0" * 70, "é🙂" * 30]
    return [rng.choice(["", "\n", "x"]).join(rng.choice(passages)[rng.randint(0, 30):rng.randint(60, 400)] if rng.random() < 0.5 else prose(rng.random(), 15) for _ in range(rng.randint(0, 6))) for _ in range(n)]


@pytest.mark.parametrize("length, shard", [(50, 1 << 22), (50, 700), (24, 300)])
def test_matches_looking_up_every_string(spark, monkeypatch, length, shard):
    for name in ("SHARD", "BIN", "MERGE"):
        monkeypatch.setattr(substrings, name, shard)
    texts = [*ODD, *made_up_corpus(length), prose(1, 100), prose(1, 100)]
    ids = random.Random(1).sample(range(1000), len(texts) - 3) + [None, 5, 5]
    found = substrings.drop_repeated_strings(documents(spark, texts, ids=ids).repartition(3), length).collect()
    got = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found]
    assert sorted(got, key=str) == sorted(plain_result(list(zip(ids, texts)), length), key=str)
    assert sum(len(g[2]) for g in got) > 20


def test_suffix_array_and_common_prefixes():
    data = np.frombuffer("".join(made_up_corpus(7, 12)).encode(), np.uint8)
    text = data.tobytes()
    order = substrings.suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    zeros = np.zeros(30, np.uint8)
    assert substrings.suffix_array(zeros).tolist() == list(range(29, -1, -1))
    sizes = np.array([len(text) // 3, len(text) - len(text) // 3])
    prefixes = substrings.common_prefixes(data, order, np.cumsum(sizes) - sizes, sizes, 50)
    for a, b in zip(order, order[1:]):
        same = next((k for k in range(50) if text[a + k:a + k + 1] != text[b + k:b + k + 1] or a + k >= len(text) or b + k >= len(text)), 50)
        assert prefixes[b] == same


def test_empty_table(spark):
    assert substrings.drop_repeated_strings(documents(spark, [])).collect() == []


def test_hashing_in_slices_changes_no_string(monkeypatch):
    """Wherever a shard is cut, each string lies in one piece, under the same key."""
    texts = [prose(i, 60).encode() for i in range(20)] + [b"", b"x" * 49, b"y" * 50, b"", b"ab" * 500]
    row, found = {"ids": list(range(len(texts))), "lengths": list(map(len, texts)), "data": b"".join(texts)}, []
    for size in (1 << 20, 97, 1):
        monkeypatch.setattr(substrings, "SLICE", size)
        shard = substrings.Shard(row, 50)
        found.append(sorted((int(s) + i, int(k), int(d)) for k, s, n, d in zip(shard.keys, shard.starts, shard.sizes, shard.doc) for i in range(n - 49)))
    assert len(found[0]) == sum(max(0, len(t) - 49) for t in texts) and found[0] == found[1] == found[2]
