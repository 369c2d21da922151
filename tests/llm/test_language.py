import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglens.llm import language
from tests.llm.rows import ODD, documents

SYLLABLES = {"en": "the ing tion wh ou ly ed st".split(), "de": "sch ung ver ich keit ö ein tz".split(), "fr": "eau ê la que oi ç aux ille".split()}


def sentence(lang, seed, n=40):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(100 * k + i, sentence(lang, i), lang, f"{lang}-host", 0) for k, lang in enumerate(SYLLABLES) for i in range(60)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_held_out_accuracy_without_declared_language(spark, labelled):
    held_out = [(1000 + i, sentence(lang, 500 + i), None, None, 0) for i in range(40) for lang in SYLLABLES]
    held_out = [(i, t, None, None, next(k for k, x in enumerate(SYLLABLES) if sentence(x, 500 + i - 1000) == t)) for i, t, *_ in held_out]
    found = language.identify(frame(spark, labelled + held_out), F.col("lang"), F.col("source")).where("doc_id >= 1000").collect()
    assert sum(r.language == list(SYLLABLES)[r.n_chars] for r in found) >= 0.98 * len(found)


def test_wrong_declaration_loses_and_host_decides_empty_texts(spark, labelled):
    odd = [(900, sentence("de", 999), "en", "de-host", 0), (901, "", None, "fr-host", 0), (902, None, "de", None, 0), (903, "9f3a#7c" * 90, None, None, 0)]
    found = {r.doc_id: r for r in language.identify(frame(spark, labelled + odd), F.col("lang"), F.col("source")).where("doc_id >= 900").collect()}
    assert [found[i].language for i in (900, 901, 902, 903)] == ["de", "fr", "de", "und"]


def test_small_languages_next_to_a_large_one(spark, labelled, monkeypatch):
    monkeypatch.setitem(SYLLABLES, "cy", "llw ydd wyn gwr ach fed rhy".split())
    monkeypatch.setitem(SYLLABLES, "is", "þa ðu ekk fjö nn sku æ".split())
    large = [(2000 + i, " ".join([sentence("en", 2000 + i, 400)] * 20), "en", "en-host", 0) for i in range(300)]
    small = [(3000 + i, sentence("cy", i), "cy", "en-host", 0) for i in range(40)] + [(3100, sentence("is", 1), "is", "en-host", 0)]
    others = [(3200, sentence("cy", 99), None, "en-host", 0), (3201, sentence("en", 99), "is", "en-host", 0)]
    assert 1000 * sum(len(x[1].encode()) for x in small) < sum(len(x[1]) for x in large)
    found = {r.doc_id: r.language for r in language.identify(frame(spark, labelled + large + small + others), F.col("lang"), F.col("source")).where("doc_id >= 3000").collect()}
    assert found == {**{3000 + i: "cy" for i in range(40)}, 3100: "is", 3200: "cy", 3201: "en"}


def test_texts_are_not_shuffled(spark, labelled):
    found = language.identify(frame(spark, labelled), F.col("lang"), F.col("source"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_odd_rows_keep_their_columns(spark):
    docs = documents(spark, ODD).withColumnRenamed("source", "host").withColumnRenamed("n_chars", "evidence")
    found = language.identify(docs, F.col("lang"), F.col("host"))
    assert found.columns == docs.columns + ["language", "confidence"]
    assert sorted(r.doc_id for r in found.collect()) == list(range(len(ODD)))
    assert language.identify(documents(spark, []), F.col("lang"), F.col("source")).collect() == []


def test_address_and_markup_evidence(spark):
    row = spark.createDataFrame([("https://u@News.example.FR:80/x.de", "<!DOCTYPE html>\n<HTML class=a lang='de-AT'>")], "url string, html string")
    u, h = F.col("url"), F.col("html")
    assert tuple(row.select(language.address_suffix(u), language.address_host(u), language.markup_language(h)).first()) == ("fr", "news.example.fr", "de")
    assert tuple(row.select(language.address_suffix(F.lit("no address")), language.address_host(F.lit(None).cast("string")), language.markup_language(F.lit("<p>"))).first()) == (None, None, None)


def test_weighing_texts_takes_memory_for_a_block_only(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda run, _: lambda *columns: run)
    weigh = language.text_evidence(F, F, ["en", "und"], np.zeros((2, language.BUCKETS), np.float32), {})
    texts = pa.array(["word " * 200] * 4000)
    tracemalloc.start()
    found = weigh(texts, pa.nulls(4000, pa.string()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 4000
    assert peak < 4 * texts.nbytes
