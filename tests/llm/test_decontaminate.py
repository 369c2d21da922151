import random

import numpy as np
from pyspark.sql import functions as F

from loglens.llm import decontaminate
from tests.llm.rows import ODD, documents, prose


def plain_alignment(item, passage):
    rows = [[0] * (len(passage) + 1)]
    for i, a in enumerate(item, 1):
        rows.append([0])
        for j, b in enumerate(passage, 1):
            rows[i].append(max(0, rows[i - 1][j - 1] + (1 if a == b else -1), rows[i - 1][j] - 1, rows[i][j - 1] - 1))
    return max(map(max, rows))


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def edited(text, every, seed=0):
    """Replace, drop or add a word at each ``every``-th place."""
    rng, words = random.Random(seed), text.split()
    for i in range(every, len(words), every):
        words[i] = rng.choice(["", "changed", words[i] + " added"])
    return " ".join(words)


def test_alignment_matches_the_full_table():
    rng = np.random.default_rng(2)
    for _ in range(30):
        item, passages = rng.integers(0, 5, rng.integers(1, 20)), rng.integers(-1, 5, (7, rng.integers(1, 30)))
        assert decontaminate.align(item, passages)[0].tolist() == [plain_alignment(item, p) for p in passages]


def test_finds_copies_and_leaves_clean_documents(spark):
    items = [prose(i, 40) for i in range(8)] + [None, "", "too short", "Wörter  sind, ÄRGER: genug hier!"]
    clean = [*ODD, *[prose(100 + i, 200) for i in range(20)]]
    leaked = [f"{prose(200, 90)} {items[0].upper()} {prose(201, 90)}", edited(items[1], 7), items[2] + "\n" + items[3], edited(items[4], 6, 1) + " " + items[4], "wörter sind ärger genug hier"]
    docs = documents(spark, clean + leaked).withColumnRenamed("lang", "leaks")
    found = decontaminate.benchmark_leaks(docs, benchmark(spark, items))
    assert found.columns == [c for c in docs.columns if c != "leaks"] + ["leaks"]
    rows = {r.doc_id: r.leaks for r in found.collect()}
    assert not any(rows[i] for i in range(len(clean)))
    assert [[x.item_id for x in rows[len(clean) + i]] for i in range(5)] == [[0], [1], [2, 3], [4], [11]]
    assert (rows[len(clean)][0].first_word, rows[len(clean)][0].last_word) == (90, 129)
    assert rows[len(clean) + 3][0].score == 1.0


def test_finds_every_copy_that_full_alignment_finds(spark):
    items = [prose(i, 40) for i in range(6)]
    every_fifth = [" ".join("changed" if i % 5 == 4 else w for i, w in enumerate(x.split())) for x in items]
    added = [" ".join(w + " added" * (i % 3 == 2) for i, w in enumerate(x.split())) for x in items]
    texts = every_fifth + added + [edited(x, every, seed) for x in items for every in (3, 4, 5) for seed in range(3)]
    texts = [f"{prose(300 + i, 30)} {x} {prose(400 + i, 30)}" for i, x in enumerate(texts)]
    words = [decontaminate.word_list(x) for x in items]
    expected = {d: {i: s / 40 for i, w in enumerate(words) if (s := plain_alignment(w, decontaminate.word_list(t))) >= 20} for d, t in enumerate(texts)}
    found = decontaminate.benchmark_leaks(documents(spark, texts + items), benchmark(spark, items)).where(F.col("doc_id") < len(texts)).collect()
    assert {r.doc_id: {x.item_id: x.score for x in r.leaks} for r in found} == expected
    assert all(expected[d] for d in range(12))


def test_finds_short_items_and_scripts_without_blanks(spark):
    items = ["水在标准大气压下的沸点是多少摄氏度？", "น้ำเดือดที่อุณหภูมิกี่องศา", "日本の首都はどこですか", "Who wrote it?", "Bovalino", "“Name” the—largest… planet"]
    texts = ["问题：水在标准大气压下的沸点是多少摄氏度。答案", "水在标准气压下，沸点是多少摄氏度", "ถาม น้ำเดือดที่อุณหภูมิกี่องศา ตอบ", "「日本の首都はどこですか」と聞いた", "and who wrote it, then",
             "in Bovalino", "name the largest planet", "标准是多少", "who wrote this", "", "Bovalino", "wrote it who"]
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontaminate.benchmark_leaks(documents(spark, texts), benchmark(spark, items)).collect()}
    assert [found[i] for i in range(len(texts))] == [[0], [0], [1], [2], [3], [4], [5], [], [], [], [4], []]


def test_the_search_starts_at_the_pair_that_is_rarest_in_all_documents(spark):
    items = decontaminate.Items([(0, decontaminate.word_list("one two three four five"))], 1.0)
    texts = ["one two three four five"] * 19 + ["one two three four"]
    decontaminate._count_documents(documents(spark, texts).select("text"), items)
    assert items.position.tolist() == [3]


def test_a_passage_in_most_documents_is_still_found(spark):
    item = prose(1, 30)
    docs = documents(spark, [prose(10 + i, 50) + " " + item for i in range(60)] + [prose(5, 50)])
    found = decontaminate.benchmark_leaks(docs, benchmark(spark, [item, item])).select("doc_id", F.size("leaks").alias("n")).collect()
    assert {r.doc_id: r.n for r in found} == {i: 2 for i in range(60)} | {60: 0}


def test_blocks_of_items_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 50)
    items = [prose(i, 30) for i in range(5)]
    found = decontaminate.benchmark_leaks(documents(spark, [" ".join(items)], ids=[None]), benchmark(spark, items)).collect()
    assert sorted(x.item_id for x in found[0].leaks) == [0, 1, 2, 3, 4]
    assert decontaminate.benchmark_leaks(documents(spark, ["text"]), benchmark(spark, [])).first().leaks == []
    assert decontaminate.benchmark_leaks(documents(spark, []), benchmark(spark, items)).collect() == []
