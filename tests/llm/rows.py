"""Small document tables for the corpus operators' tests; every text is made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "sta", "tri", "ver", "zo", "pel") for b in ("n", "ra", "sten", "do", "mi", "k", "los", "ta")]


def prose(seed: int, n: int) -> str:
    """``n`` made-up words in lines of about a dozen."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]
    return "".join(w + ("\n" if i % 12 == 11 else " ") for i, w in enumerate(words)).strip()


def documents(spark, texts, ids=None, source="host", lang="en"):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in zip(ids, texts)], DOCUMENTS)


#: Texts that have broken text code before: empty, blank, control characters, long words, wide characters.
ODD = [None, "", " \t\n\x0b\x0c\r ", "one", "\n\n\n", "Ünïcödé ſtraße   İI K", "a" * 5000, "🙂 🙂 🙂 🙂 🙂", "x\x00y ▁ z", "the same the same the same the same the same"]
