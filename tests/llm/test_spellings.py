import random
import re
from collections import Counter

import numpy as np
import pytest

from loglens.llm import spellings
from tests.llm.rows import ODD, documents


def edits(word, letters):
    """All texts that one edit makes of a word."""
    out = {word[:i] + word[i + 1:] for i in range(len(word))}
    out |= {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return (out | {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters}) - {word}


def plain_variants(texts, min_chars=5, min_count=3):
    """Make every edit of every word and look it up."""
    counts = Counter(w for t in texts for w in re.findall("[a-z\xc0-\xff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= min_chars and n >= min_count}
    letters = sorted({c for w in counts for c in w})
    near = {w: sorted((-counts[x], x) for x in edits(w, letters) if x in counts) for w in counts}
    form = {w: x[0][1] if x and -x[0][0] >= 2 * counts[w] else None for w, x in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else 0) for w in counts)


def misspelt(seed, n):
    """Texts of made-up words with letters dropped, doubled or replaced."""
    rng = random.Random(seed)
    base = ["".join(rng.choices("abcde\xe9\xdf\xf7", k=rng.randint(4, 9))) for _ in range(60)]
    texts = []
    for _ in range(n):
        words = []
        for w in rng.choices(base, weights=[1 / (i + 1) for i in range(60)], k=40):
            for _ in range(rng.choice([0, 0, 0, 1, 2])):
                i = rng.randrange(len(w))
                w = w[:i] + rng.choice(["", w[i] * 2, rng.choice("abcde")]) + w[i + 1:] or "a"
            words.append(w.upper() if rng.random() < .1 else w)
        texts.append(rng.choice([" ", "-", "1", "Ā"]).join(words))
    return texts


@pytest.mark.parametrize("tile,rows", [(1 << 17, 256), (300, 4)])
def test_equals_making_every_edit(spark, monkeypatch, tile, rows):
    monkeypatch.setattr(spellings, "TILE", tile)
    monkeypatch.setattr(spellings, "ROWS", rows)
    texts = misspelt(1, 150) + ODD
    docs = documents(spark, texts).withColumnRenamed("lang", "word").withColumnRenamed("source", "n").repartition(3)
    found = spellings.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = plain_variants(texts)
    assert sum(x[1] not in ("", x[2]) for x in expected) > 5 and max(x[4] for x in expected) > 5
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found.collect()) == expected


def test_long_words_ties_and_repeated_rows(spark):
    long = "ab" * 100_000
    texts = [long] * 6 + [long + "a"] * 3 + ["house hause hbuse"] * 3 + ["hause hbuse"] * 3
    found = {r.word: r for r in spellings.spelling_variants(documents(spark, texts, ids=[1] * len(texts))).collect()}
    assert (found[long + "a"].form, found[long].n_near, found[long].form) == (long, 1, None)
    assert (found["house"].form, found["house"].n_near, found["hause"].form) == ("hause", 2, None)


def test_empty_tables_and_small_steps(spark):
    assert spellings.spelling_variants(documents(spark, [])).collect() == []
    assert [tuple(r) for r in spellings.spelling_variants(documents(spark, ["single single single"])).collect()] == [("single", None, "single", 3, 0, None)]
    with pytest.raises(ValueError, match="min_ratio"):
        spellings.spelling_variants(documents(spark, []), min_ratio=1)


def test_one_edit():
    rows = lambda *words: np.array([list(w.encode()) for w in words], np.uint8)
    a, at = rows("abc", "abc", "aab"), np.arange(3)
    assert spellings.one_edit(a, rows("abd", "acb", "aab"), at, at).tolist() == [True, False, False]
    assert spellings.one_edit(a, rows("abcc", "xabd", "aaab"), at, at).tolist() == [True, False, True]
