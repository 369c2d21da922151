import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import tokens
from tests.llm.rows import ODD, documents, prose


@pytest.fixture(scope="module")
def rank_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def plain_counts(text, rank_file, rule):
    """Walk over the tokens and give each to the line of its first or last character."""
    encoder, _ = tokens.encoding(rank_file)
    line_of_byte = [line for line, part in enumerate(text.split("\n")) for _ in (part + "\n").encode()]
    counts, at = [0] * (text.count("\n") + 1), 0
    for token in encoder.encode_ordinary(text):
        size = len(encoder.decode_single_token_bytes(token))
        counts[line_of_byte[at if rule == "first" else at + size - 1]] += 1
        at += size
    return counts


@pytest.mark.parametrize("rule", ["first", "last"])
def test_counts_match_walking_over_tokens(spark, rank_file, rule):
    texts = [*ODD, prose(1, 200), "a\n\n\n  b\n", "\n\n", "🙂\n漢字\r\n"]
    rows = tokens.section_tokens(documents(spark, texts).withColumnRenamed("lang", "field"), rank_file, rule=rule).orderBy("doc_id", "section").collect()
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        assert [r.n_tokens for r in own] == plain_counts(text or "", rank_file, rule)
        assert sum(r.n_chars for r in own) == len(text or "")


def test_crossing_tokens_follow_the_rule():
    starts, ends, sections = np.array([0, 2, 7]), np.array([2, 7, 9]), np.array([0, 3, 5])
    assert tokens.count_by_section(starts, ends, sections, "first").tolist() == [2, 0, 1]
    assert tokens.count_by_section(starts, ends, sections, "last").tolist() == [1, 0, 2]
    assert tokens.count_by_section(starts, ends, sections, "largest").tolist() == [1, 1, 1]


def test_fields_share_one_encoding(spark, rank_file):
    docs = documents(spark, ["one two\nthree", None], ids=[None, 5])
    rows = tokens.section_tokens(docs, rank_file, fields=("source", "text")).collect()
    assert sorted((r.field, r.section, r.n_chars) for r in rows) == [("source", 0, 5), ("source", 0, 5), ("text", 0, 0), ("text", 0, 8), ("text", 1, 5)]
    assert tokens.section_tokens(docs.where(F.lit(False)), rank_file).collect() == []
    with pytest.raises(ValueError):
        tokens.section_tokens(docs, rank_file, rule="any")


def test_long_blank_runs_keep_their_ids(spark, rank_file):
    encoder, _ = tokens.encoding(rank_file)
    for blank in (" ", "\n", "\t \r\n", "\xa0", chr(0x3000)):
        for text in ("a{}b", "{}b", "a{}", "{}", "a {}, b{}7", "x\x1c{}\x1cy"):
            text = text.replace("{}", blank * 1500)
            assert tokens.encode(encoder, text) == encoder.encode_ordinary(text), repr(text[:9])
    rows = tokens.section_tokens(documents(spark, [" " * 1_000_000 + "end", "\n" * 200_000]), rank_file)
    assert rows.where("doc_id = 0").first().n_tokens == 1_000_000 and rows.where("doc_id = 1").count() == 200_001
