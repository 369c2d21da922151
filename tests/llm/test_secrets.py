import hashlib
import random
import re

from loglens.llm import secrets
from tests.llm.rows import ODD, documents, prose

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, f"{kind}:{start}:{end}") for start, _, kind, end in sorted(found)]


def made_up_text(seed):
    """Text with invented credentials, whole and broken, made up for this test."""
    rng = random.Random(seed)
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", ":", "=", " ", '"', "'", "AKIA", "AKIAAKIA", "ABCD1234EFGH", "0123456789abcdef" * 2, "deadbeef", "é🙂", "\n", "word", "x=y", "hunter22", "K"]
    return "".join(rng.choices(parts, k=rng.randint(1, 60)))


def test_matches_plain_search(spark):
    texts = [*ODD, prose(1, 300), *[made_up_text(i) for i in range(300)], "password: token: abcdefgh12", "a" * 31, "b" * 32]
    rows = {r.doc_id: r for r in secrets.find_secrets(documents(spark, texts).withColumnRenamed("lang", "kinds"), more_rules=()).collect()}
    for i, text in enumerate(texts):
        spans = plain_spans(text or "")
        listed = ",".join(s for _, s in spans)
        assert rows[i].spans == listed, text
        assert [rows[i][f"n_{k}"] for k in ("assign", "access", "hex")] == [sum(kind == k for kind, _ in spans) for k in ("assign", "access", "hex")]
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_text_with_very_many_matches(spark):
    text = "token=abcdefgh12 é\n" * 100_000 + "secret: short"  # made up for this test
    row = secrets.find_secrets(documents(spark, [text]), more_rules=()).first()
    assert row.n_assign == 100_000
    assert row.spans == ",".join(s for _, s in plain_spans(text))


def test_more_rules_add_spans(spark):
    text = "token=abcdefghij -----BEGIN RSA PRIVATE KEY-----"  # made up for this test
    row = secrets.find_secrets(documents(spark, [text, None], ids=[None, 3])).where("doc_id is null").first()
    assert row.spans == "assign:0:16,private_key:17:48"
    assert row.base_sha256 == hashlib.sha256(b"assign:0:16").hexdigest()
    assert secrets.find_secrets(documents(spark, [])).collect() == []


def test_queries_hold_for_every_match():
    assert secrets.trigram_query("[0-9a-f]{32,}") == []
    assert secrets.trigram_query("AKIA[A-Z0-9]{12,}") == [{frozenset({"aki", "kia"})}]
    assert secrets.trigram_query("ab?cd") == [{frozenset({"abc", "bcd"}), frozenset({"acd"})}]
    assert secrets.trigram_query("(one|t.o)x*(two|six)") == [{frozenset({"two"}), frozenset({"six"})}]
    assert secrets.trigram_query("(abc)?") == []


def test_plan_runs_no_python(spark):
    plan = secrets.find_secrets(documents(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
