import random

import numpy as np
from pyspark.sql import functions as F

from loglens.llm import common, lines
from tests.llm.rows import ODD, documents, prose


def plain_result(texts, similarity=0.8):
    """Compare all pairs of lines."""
    places = [(d, p, x.lower().strip(" \t\r\x0b\x0c\x00")) for d, t in enumerate(texts) for p, x in enumerate((t or "").split("\n"))]
    places = [x for x in places if x[2]]
    shingles = [{x[i:i + 4] for i in range(len(x) - 3)} for _, _, x in places]
    root = list(range(len(places)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, _, a) in enumerate(places):
        for j in range(i):
            both = len(shingles[i] & shingles[j])
            if a == places[j][2] or len(a) > 4 and both and both >= similarity * len(shingles[i] | shingles[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    gone = {places[i][:2] for i in range(len(places)) if find(i) != i}
    return [None if t is None else "\n".join(x for p, x in enumerate(t.split("\n")) if (d, p) not in gone) for d, t in enumerate(texts)]


def edited(line, seed):
    words = line.split()
    words[random.Random(seed).randrange(len(words))] = "other"
    return " ".join(words)


def test_matches_comparing_all_pairs(spark):
    base = [prose(i, 20).replace("\n", " ") for i in range(12)]
    texts = [*ODD, "\n".join(base[:6]), "\n".join(edited(b, i) for i, b in enumerate(base)), base[7].upper() + "\r\n\n" + base[8] + "\nshort\nshort", edited(edited(base[3], 3), 90)]
    docs = documents(spark, texts).withColumnRenamed("source", "text_key").withColumnRenamed("lang", "removed")
    found = lines.drop_repeated_lines(docs)
    assert found.columns == docs.columns + ["n_lines", "n_removed"]
    rows = {r.doc_id: r for r in found.collect()}
    assert [rows[i].text for i in range(len(texts))] == plain_result(texts)
    assert sum(r.n_removed for r in rows.values()) > 8


def test_short_lines_with_one_changed_character_repeat(spark):
    pairs = [("Copyright 2023 Example Inc. All rights reserved.", "Copyright 2024 Example Inc. All rights reserved."),
             ("Page 3 of the printed catalogue of garden tools", "Page 4 of the printed catalogue of garden tools"),
             ("Call our service line at 555-0100 on weekdays", "Call our service line at 555-0107 on weekdays")]
    docs = documents(spark, ["\n".join(a for a, _ in pairs), "\n".join(b for _, b in pairs) + "\nCopyright law and its history in Europe"])
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()} == {0: "\n".join(a for a, _ in pairs), 1: "Copyright law and its history in Europe"}


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lines, "BLOCK_LINES", 4)
    base = prose(1, 40).replace("\n", " ")
    texts = [edited(base, i) for i in range(30)]
    assert [r.doc_id for r in lines.drop_repeated_lines(documents(spark, texts)).where("text != ''").collect()] == [0]


def test_null_and_repeated_ids_and_empty_tables(spark):
    texts = ["a line of some length", "a line of some length", "a line of some length", None]
    found = lines.drop_repeated_lines(documents(spark, texts, ids=[None, 7, 7, 8])).collect()
    assert sorted((str(r.doc_id), r.text) for r in found if r.text is not None) == [("7", texts[0]), ("7", texts[0]), ("None", "")]
    assert lines.drop_repeated_lines(documents(spark, [])).collect() == []


def test_most_lines_at_the_limit_share_a_bucket():
    """Pairs with a similarity of just 0.8, whose edits are spread as badly as can be."""
    rng, found, pairs = random.Random(5), 0, 0
    for length in (30, 45, 60, 120, 400):
        for seed in range(200):
            a = prose(1000 * length + seed, length).replace("\n", " ")[:length]
            b = list(a)
            shingles = lambda x: {x[i:i + 4] for i in range(len(x) - 3)}
            best = None
            for i in sorted(range(length), key=lambda i: (i % 8, rng.random())):
                b[i] = "#"
                x, y = shingles(a), shingles("".join(b))
                if len(x & y) < 0.8 * len(x | y):
                    break
                best = "".join(b)
            if best:
                pairs += 1
                keys = lines.line_keys(np.arange(2), [a, best])
                found += len(np.intersect1d(keys[0], keys[1])) > 0
    assert pairs > 600 and found >= 0.95 * pairs


def test_rulers_of_any_length_and_very_long_texts(spark):
    texts = ["-" * 6 + "\n" + "-" * 90, "word " * 400_000, "\n".join(["repeated line"] * 100_000)]
    found = {r.doc_id: r for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert (found[0].text, found[1].text, found[2].text) == ("------", texts[1], "repeated line")
    assert (found[2].n_lines, found[2].n_removed) == (100_000, 99_999)


def test_lines_are_removed_without_python(spark):
    rows = [("a\n\nb\nc\n", [3, 0]), ("a", [0]), ("a\n\r\nb", []), ("a\nb", [1, 1, 7, -1, None]), ("\n\n", [0, 1, 2]), (None, [0]), ("a", None), ("x\x00\n\U0001f642", [0]), ("", [5])]
    rows.append(("\n".join(map(str, range(100_000))), list(range(0, 100_000, 2))))
    cut = spark.createDataFrame(rows, "text string, removed array<int>").select(common.without_lines(F.col("text"), F.col("removed")).alias("text"))
    expected = [None if t is None or r is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in set(r)) for t, r in rows[:-1]]
    assert [r.text for r in cut.collect()] == [*expected, "\n".join(map(str, range(1, 100_000, 2)))]
    assert "Python" not in cut._jdf.queryExecution().executedPlan().toString()
