import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from loglens.llm import phrases
from tests.llm.rows import DOCUMENTS, ODD, documents


def plain_collocations(rows, min_count, max_words, top, contained_percent=100):
    """Count every phrase of every length."""
    n, f = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        held = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in held.items():
            if any(len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) and 100 * b >= contained_percent * a for q, b in held.items()):
                continue
            score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def corpus(seed, n):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(30)]
    fixed = ["New York", "once upon a time", "so so so so", "\xdcber den W\xd6lken", "once upon a", "x\x00y \x01z"]
    joints = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", " ! ", "\r\n", "\xa0"]
    texts = []
    for _ in range(n):
        parts = rng.choices(words + fixed * 2, weights=[1 / (i + 1) for i in range(30)] + [0.1] * 12, k=rng.randint(0, 60))
        texts.append("".join(p + rng.choice(joints) for p in parts))
    return texts


@pytest.mark.parametrize("percent,top", [(100, 2000), (60, 7)])
def test_equals_counting_every_phrase(spark, percent, top):
    rows = [(t, lang) for lang in ("en", "de", None) for t in [*corpus(str(lang), 120), *ODD]]
    docs = spark.createDataFrame([(i, t, lang, "s", 0) for i, (t, lang) in enumerate(rows)], DOCUMENTS).withColumnRenamed("source", "phrase").withColumnRenamed("n_chars", "n").repartition(3)
    found = phrases.collocations(docs, min_count=8, top=top, contained_percent=percent)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = plain_collocations(rows, 8, 5, top, percent)
    assert len(expected) > 20 and max(len(x[2].split()) for x in expected) > 3
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.createDataFrame([([3_000_000_000_000, 2_999_999_999_999], [2_999_999_999_999, 2_999_999_999_999], 2_999_999_999_999, 9_000_000_000_001)],
                                "firsts array<long>, lasts array<long>, a long, total long")
    cut = row.select(phrases._worst_cut(2, row["total"]).alias("c")).first().c
    assert (cut.score, cut.k) == (1000 * 2_999_999_999_999 * 9_000_000_000_001 // (3_000_000_000_000 * 2_999_999_999_999), 1)


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    rng = np.random.default_rng(1)
    numbers = np.concatenate([rng.zipf(1.3, 60_000).clip(max=100_000) - 2, rng.integers(-1, 1 << 31, 500)]).astype(np.int32)
    expected = Counter((a, b) for a, b in zip(numbers.tolist(), numbers[1:].tolist()) if a >= 0 and b >= 0)
    for dense in (1, 2000, 1 << 40):
        monkeypatch.setattr(phrases, "DENSE", dense)
        keys, counts = phrases.count_pairs(numbers)
        assert len(set(keys.tolist())) == len(keys)
        assert {(k >> 32, k & 0xFFFFFFFF): n for k, n in zip(keys.tolist(), counts.tolist())} == expected


def test_one_very_long_text_and_no_text(spark):
    found = phrases.collocations(documents(spark, ["a b " * 500_000 + "c" * 3_000_000]), max_words=3).collect()
    assert [(r.phrase, r.a, r.n) for r in found] == [("a b", 500_000, 1_000_001), ("a b a", 499_999, 1_000_001), ("b a b", 499_999, 1_000_001)]
    assert phrases.collocations(documents(spark, [])).collect() == []
    assert phrases.collocations(documents(spark, ["one two", None])).collect() == []


def test_splitting_takes_less_than_eight_bytes_of_memory_per_byte_of_text():
    data = np.frombuffer((b"a" * 99 + b" ") * 40_000, np.uint8)
    tracemalloc.start()
    words, counts, numbers = phrases.split_words(data, np.array([0, len(data)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (words.to_pylist(), counts.tolist(), len(numbers)) == (["a" * 99], [40_000], 40_000)
    assert peak < 8 * len(data)


def test_words_are_numbered_without_a_join_by_text(spark, monkeypatch):
    plans, renumber = [], phrases._renumber
    monkeypatch.setattr(phrases, "_renumber", lambda chunks, local, pairs: plans.append(local._jdf.queryExecution().optimizedPlan().toString()) or renumber(chunks, local, pairs))
    assert phrases.collocations(documents(spark, ["a b c " * 101]), max_words=2).count() == 3
    assert not re.search(r"phrase#\d+ =", plans[0])


@pytest.mark.parametrize("common,short,told", [(1 << 20, 64, [0, 0]), (2, 64, [6, 3]), (1 << 20, 1, [9, 0]), (0, 0, [12, 9])])
def test_common_words_and_pairs_take_no_row_per_chunk(spark, monkeypatch, common, short, told):
    rows, renumber = [], phrases._renumber
    monkeypatch.setattr(phrases, "COMMON", common, raising=False)
    monkeypatch.setattr(phrases, "SHORT", short, raising=False)
    monkeypatch.setattr(phrases, "_renumber", lambda chunks, local, pairs: rows.append(local.count() if local is not None else 0) or renumber(chunks, local, pairs))
    texts = ["aa bb aa cc. d rare%d" % i for i in range(60)]
    found = phrases.collocations(documents(spark, texts).repartition(3), min_count=20, max_words=3)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations([(t, "en") for t in texts], 20, 3, 2000)
    assert rows == told
