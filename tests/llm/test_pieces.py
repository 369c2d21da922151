import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from loglens.llm import pieces
from tests.llm.rows import ODD, documents, prose


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def plain_score(word, scores, missing):
    best = [0.0] + [-np.inf] * len(word)
    for j in range(1, len(word) + 1):
        for i in range(max(0, j - 16), j):
            best[j] = max(best[j], best[i] + scores.get(word[i:j], missing if j - i == 1 else -np.inf))
    return best[-1]


def test_pieces_are_the_most_probable(model_file):
    table = pieces.piece_table(model_file)
    scores = {"".join(map(chr, row[:n])): s for row, n, s in zip(table.codes, table.lengths, table.scores)}
    rng = random.Random(1)
    for n in (1, 2, 5, 9, 23):
        words = ["".join(rng.choices(" theringßéöx漢🙂▁", k=n)) for _ in range(40)]
        out, found = pieces.best_pieces(np.array([[ord(c) for c in w] for w in words], np.uint32), table)
        assert np.allclose(found, [plain_score(w, scores, table.missing) for w in words], rtol=1e-4)
        assert (out[:, -1] != -2).all()


def test_round_trip(spark, model_file):
    texts = [*ODD, prose(1, 300), "  two  blanks  ", " ", "line\r\n\tline", "漢字かな交じり文 🙂👍🏽", "▁▁ ▁", "<s> </s> <0x41>", "w" * 20000]
    found = {r.doc_id: r for r in pieces.encode_documents(documents(spark, texts).withColumnRenamed("lang", "token_ids"), model_file).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for i, text in enumerate(texts):
        assert found[i].restored and found[i].n_tokens == len(found[i].token_ids)
        if "▁" not in (text or ""):
            assert model.decode(found[i].token_ids) == (text or "")
    assert pieces.encode_documents(documents(spark, []), model_file).collect() == []


def test_columns_decode_what_they_encode(spark, model_file):
    docs = documents(spark, ["one two", None, "Ünïcödé"]).withColumn("ids", pieces.encode(F.col("text"), model_file))
    assert [r.back for r in docs.select("doc_id", pieces.decode(F.col("ids"), model_file).alias("back")).orderBy("doc_id").collect()] == ["one two", "", "Ünïcödé"]
