import random
import re

import numpy as np
import xxhash

from loglens.llm import simhash
from loglens.llm.components import connected_components, smallest_members
from tests.llm.rows import ODD, documents, prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def texts():
    base = [prose(i, 300) for i in range(6)]
    edited = [t.replace(t.split()[k], "changed", 1) for t in base for k in (5, 100, 200)]
    return [*ODD, *base, *edited, base[0].upper(), base[1]]


def test_matches_comparing_all_pairs(spark):
    rows = texts()
    want = {i: plain_fingerprint(t) for i, t in enumerate(rows)}
    root = plain_components(list(want), lambda a, b: (want[a] ^ want[b]).bit_count() <= 4)
    found = simhash.near_duplicates(documents(spark, rows).withColumnRenamed("n_chars", "fingerprint")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{want[i]:016x}", root[i]) for i in want}
    assert len(set(root.values())) < len(rows) - 10


def test_one_document_stays_of_each_component(spark):
    rows = texts()
    docs = documents(spark, rows).union(documents(spark, rows[-1:], ids=[len(rows) - 1])).union(documents(spark, [rows[-1]], ids=[None]))
    components = {r.component_id for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(components)
    assert kept.where("doc_id is null").count() == 1


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []


def test_tiles_find_every_close_pair():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2**64, 700, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (300, 5), dtype=np.uint64), axis=1)
    b = np.concatenate([a[:300] ^ flips, rng.integers(0, 2**64, 333, dtype=np.uint64)])
    both = np.concatenate([a, b])
    x, y = np.nonzero(np.bitwise_count(a[:, None] ^ b) <= 4)
    want = smallest_members(len(both), x, len(a) + y)
    left, right = simhash.close_forest(a, b, 4)
    index = {int(v): i for i, v in enumerate(both)}
    got = smallest_members(len(both), np.array([index[int(v)] for v in left]), np.array([index[int(v)] for v in right]))
    assert len(x) > 20 and np.array_equal(want, got)


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(900, i) for i in range(200, 260)] + [(7, 7), (3, 2), (2, 3)]
    rng.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7))
    want = {i: 100 for i in range(101, 161)} | {i: 200 for i in range(201, 260)} | {900: 200, 3: 2}
    assert {r.node: r.root for r in found.collect()} == want
