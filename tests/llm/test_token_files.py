import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import token_files
from tests.llm.rows import ODD, documents, prose


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def plain_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoding_by_word_equals_whole_texts(vocabulary):
    rng = random.Random(3)
    parts = ["a", "B's", "'ll", "\xe9", "!", "7", "<|endoftext|>", " ", "  ", "\n", "\r\n", "\x00", ",", ".", "?!", "9.5"]
    parts += map(chr, [9, 11, 12, 28, 31, 0x85, 0xa0, 0x1680, 0x180e, 0x2003, 0x200b, 0x2028, 0x202f, 0x205f, 0x3000, 0xfeff, 0x6c49, 0x1f642])
    own = token_files.Encoder(vocabulary)
    assert own.by_word
    whole = Tokenizer.from_file(vocabulary)
    for _ in range(10_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert np.frombuffer(own.encode(text), "<u2").tolist() == plain_ids(whole, text), repr(text)


def test_files_hold_all_documents_in_order(spark, vocabulary, tmp_path):
    texts = [*ODD, " " * 1_000_000 + "end", prose(1, 200_000), *[prose(i, 30) for i in range(60)]]
    ids = random.Random(1).sample(range(-500, 10_000), len(texts))
    docs = documents(spark, texts, ids).withColumnRenamed("lang", "key").withColumnRenamed("source", "shard").repartition(5)
    folder = f"file://{tmp_path}/store"
    token_files.write_tokens(docs, folder, vocabulary, end_id=2)
    store = token_files.Store.open(folder)
    found = {r.key: r for r in token_files.read_tokens(spark, store, docs.select("doc_id")).withColumn("numbers", token_files.token_ids(F.col("ids"))).collect()}
    start, whole = 0, Tokenizer.from_file(vocabulary)
    for id_, text in sorted(zip(ids, texts)):
        expected = plain_ids(whole, text) + [2]
        row = found.pop(id_)
        assert (row.start, row.n_tokens, row.numbers) == (start, len(expected), expected)
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(expected, "<u4").tobytes())
        start += len(expected)
    assert not found
    raw = b"".join(p.read_bytes() for p in sorted((tmp_path / "store").glob("ids-*.bin")))
    assert len(raw) == 2 * start == 2 * sum(store.shard_ids)


def test_null_repeated_and_unknown_keys(spark, vocabulary, tmp_path):
    docs = documents(spark, ["a", "b c", "b c", "d e f", None], ids=[None, 7, 7, 7, 9])
    store = token_files.write_tokens(docs, f"file://{tmp_path}/s", vocabulary)
    keys = spark.createDataFrame([(None, 0), (7, 0), (7, 1), (7, 2), (7, 3), (8, 0), (9, 0), (9, 0)], "key long, copy int")
    found = token_files.read_tokens(spark, store, keys).collect()
    assert sorted((str(r.key), r.copy, r.n_tokens) for r in found if r.key != 7) == [("9", 0, 0), ("None", 0, 1)]
    assert sorted(r.n_tokens for r in found if r.key == 7) == [2, 2, 3] and {r.copy for r in found if r.key == 7} == {0, 1, 2}
    assert [r.key for r in token_files.read_tokens(spark, store, keys.select("key").where("key = 9")).collect()] == [9]


def test_no_documents(spark, vocabulary, tmp_path):
    store = token_files.write_tokens(documents(spark, []), f"file://{tmp_path}/s", vocabulary)
    assert token_files.read_tokens(spark, store, documents(spark, ["a"]).select("doc_id")).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 63, 1000, 50_000])
def test_perfect_hash_numbers_all_keys(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64))
    numbers = token_files.PerfectHash.of(keys).numbers(keys)
    assert sorted(numbers.tolist()) == list(range(len(keys)))


def test_equal_hashes_are_refused():
    with pytest.raises(ValueError, match="distinct"):
        token_files.PerfectHash.of(np.array([5, 5], np.uint64))


def test_index_finds_only_its_own_keys():
    rng = np.random.default_rng(5)
    keys, other = rng.integers(0, 1 << 63, (2, 5000), dtype=np.uint64)
    slots = np.zeros(5000, token_files.SLOT)
    slots["fingerprint"], slots["first"] = keys >> np.uint64(20), np.arange(5000)
    data = token_files.pack_index(keys, slots)
    held, found = token_files.probe_index(data, keys, slots["fingerprint"])
    assert held.all() and found["first"].tolist() == list(range(5000))
    held, found = token_files.probe_index(data, other, (other >> np.uint64(20)).astype(np.uint32))
    assert not held.any() and not len(found)
