import re
from collections import Counter

from pyspark.sql import functions as F

from loglens.llm import common, quality
from tests.llm.rows import ODD, documents, prose

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed]


def test_measures_match_plain_rules(spark):
    texts = [*ODD, prose(1, 200), prose(2, 60) + "\n" + prose(2, 60), "# <a> | b\n# <a> | b\n" * 30, prose(3, 49), prose(4, 50)]
    found = {r.doc_id: [r[c] for c in BASE] for r in quality.quality_report(documents(spark, texts)).collect()}
    assert found == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_shared_lines_reject_documents_made_of_them(spark):
    footer = "\n".join(prose(900 + i, 12) for i in range(20))
    texts = [prose(i, 200) + "\n" + footer.split("\n")[0] for i in range(30)] + [f"{prose(100 + i, 12)}\n{footer}" for i in range(30)]
    kept = {r.doc_id: r.kept for r in quality.quality_report(documents(spark, texts), min_documents=10).collect()}
    assert all(kept[i] for i in range(30))
    assert [i for i in range(30, 60) if kept[i]] == [30]  # the first document that holds the lines


def test_kept_documents_name_their_boilerplate_lines(spark):
    footer = prose(900, 12)
    texts = [f"{footer.upper()}\n\n{prose(i, 96)}\n{footer}" for i in range(30)]
    docs = documents(spark, texts)
    report = quality.quality_report(docs)
    found = {r.doc_id: r for r in docs.join(report, "doc_id").withColumn("clean", common.without_lines(F.col("text"), F.col("removed_lines"))).collect()}
    assert all(r.kept for r in found.values())
    assert (found[0].clean, found[0].removed_words) == (texts[0], 0)
    assert all((found[i].clean, found[i].removed_lines, found[i].removed_words) == ("\n" + prose(i, 96), [0, 10], 24) for i in range(1, 30))


def test_other_documents_of_a_host_do_not_save_boilerplate(spark):
    footer = "\n".join(prose(900 + i, 12) for i in range(20))
    made_of_it = [f"{prose(100 + i, 12)}\n{footer}" for i in range(25)]
    for others in (0, 2600):
        report = quality.quality_report(documents(spark, made_of_it + [prose(1000 + i, 60) for i in range(others)]))
        assert [r.doc_id for r in report.where("kept and doc_id < 25").collect()] == [0]
    assert quality.quality_report(documents(spark, made_of_it[:8])).where("kept").count() == 1


def test_copies_count_once_and_one_of_many_near_copies_stays(spark):
    text = prose(1, 200)
    copies = {r.doc_id: r.kept for r in quality.quality_report(documents(spark, [text] * 40), min_documents=10).collect()}
    assert all(copies.values())


def test_null_hosts_repeated_ids_and_empty_tables(spark):
    docs = documents(spark, [prose(1, 60)] * 3, ids=[5, 5, None], source=None)
    assert [r.kept for r in quality.quality_report(docs).collect()] == [True] * 3
    assert quality.quality_report(documents(spark, [])).collect() == []


def test_columns_and_many_equal_lines(spark):
    text = "again and again\n" * 100_000
    report = quality.quality_report(documents(spark, [text]).withColumnRenamed("lang", "host").withColumnRenamed("n_chars", "lines"))
    assert report.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert report.first()[:7] == (0, 300_000, 1_300_000, 0, 99_999, 300_000, True)
