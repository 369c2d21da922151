"""Training documents that hold exact, edited or paraphrased copies of benchmark items.

Rare word pairs of the items seed the search; Smith-Waterman alignment scores each seeded
passage. The benchmark travels to the documents in blocks of bounded size, so documents are
never shuffled.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import list_array

#: ASCII characters that are neither letters nor digits separate words.
SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Punctuation, symbols and blanks outside ASCII separate words, too.
MARKS = re.compile("[" + "".join(re.escape(c) for c in map(chr, range(128, 0x10000)) if unicodedata.category(c)[0] in "PSZ") + "\U0001f000-\U0001faff]")
#: Characters of scripts without blanks between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese): each is a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
#: Score below which only the whole item counts as a copy, in words and in characters of the
#: scripts without blanks: a few common words are in many texts.
LEAST_WORDS, LEAST_CHARACTERS = 4, 8
#: Benchmark words that travel to the documents at once.
BLOCK_WORDS = 1 << 21

LEAKS = "array<struct<item_id:long,score:double,first_word:int,last_word:int>>"


def word_list(text: str | None) -> list[bytes]:
    """The words of a text in lower case, as UTF-8; in scripts without blanks each character is a word."""
    if not text:
        return []
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", MARKS.sub(" ", text))
    return text.lower().encode().translate(SEPARATORS).split()


def pair_keys(ids: np.ndarray) -> np.ndarray:
    """A key for each two neighbouring word ids; pairs with an unknown word (-1) give key 0."""
    keys = (ids[:-1].astype(np.int64) + 1 << 32) + ids[1:] + 1
    return np.where((ids[:-1] >= 0) & (ids[1:] >= 0), keys, 0)


def least_score(words: list[bytes], min_score: float) -> int:
    """The score, in words, from which an alignment with an item counts as a copy."""
    characters = sum(UNSPACED.fullmatch(w.decode()) is not None for w in words)
    least = LEAST_CHARACTERS if 2 * characters > len(words) else LEAST_WORDS
    return min(len(words), max(math.ceil(min_score * len(words) - 1e-9), least))


class Items:
    """A block of benchmark items as word ids, with the word pairs that lead to their copies.

    An item of one word has that word in place of a pair.
    """

    def __init__(self, rows: list[tuple[int, list[bytes]]], min_score: float) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.item_ids = [item for item, _ in rows]
        self.words = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words], np.int32) for _, words in rows]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.needed = np.array([least_score(words, min_score) for _, words in rows], np.int64)
        self.single = bool((self.sizes == 1).any())
        pairs = [pair_keys(w) if len(w) > 1 else w.astype(np.int64) + 1 for w in self.words]
        self.item = np.repeat(np.arange(len(rows)), [len(r) for r in pairs])
        self.position = np.concatenate([np.arange(len(r)) for r in pairs])
        self.pairs = np.concatenate(pairs)
        self.keys = np.unique(self.pairs)

    def choose_seeds(self, documents: np.ndarray) -> None:
        """Keep the rarest pairs of each item, as many as make sure that every copy holds one.

        An alignment with ``e`` edits has at most ``e + 1`` runs of equal words, so one that scores
        ``s`` holds at least ``s - 1`` of the item's pairs and lacks at most its size less ``s``.
        """
        order = np.lexsort((documents[np.searchsorted(self.keys, self.pairs)], self.item))
        first = np.searchsorted(self.item, np.arange(len(self.sizes)))
        rank = np.arange(len(order)) - first[self.item]
        chosen = order[rank <= (self.sizes - self.needed)[self.item]]
        chosen = chosen[np.argsort(self.pairs[chosen], kind="stable")]
        self.item, self.position, self.pairs = (x[chosen] for x in (self.item, self.position, self.pairs))
        self.keys = self.pairs

    def seed_keys(self, ids: np.ndarray) -> np.ndarray:
        """The keys of a text's word pairs, followed by those of its words if an item has only one."""
        return np.concatenate([pair_keys(ids), ids.astype(np.int64) + 1]) if self.single else pair_keys(ids)

    def word_ids(self, text: str | None) -> np.ndarray:
        words = word_list(text)
        return np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int32, len(words))


def align(item: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of an item with each passage (a row of word ids, padded with -1).

    An equal word counts 1; a replaced, missing or added word costs 1. Returns the scores and the
    passage positions at which the best alignments end.
    """
    n = passages.shape[1]
    steps = np.arange(n + 1)
    row = np.zeros((len(passages), n + 1), np.int32)
    best, ends = np.zeros(len(passages), np.int32), np.zeros(len(passages), np.int64)
    for word in item:
        above = row - 1
        above[:, 1:] = np.maximum(above[:, 1:], row[:, :-1] + np.where(passages == word, 1, -1))
        np.maximum(above, 0, out=above)
        above[:, 0] = 0
        row = np.maximum.accumulate(above + steps, axis=1) - steps
        end = row.argmax(axis=1)
        top = row[np.arange(len(row)), end]
        ends = np.where(top > best, end, ends)
        best = np.maximum(best, top)
    return best, ends


def _regions(ids: np.ndarray, items: Items) -> Iterator[tuple[int, int, int]]:
    """Item number, start and end of the passages around the seeds in a document; overlapping ones are merged."""
    keys = items.seed_keys(ids)
    at = np.flatnonzero(keys)
    keys = keys[at]
    low = np.searchsorted(items.keys, keys)
    hit = items.keys[np.minimum(low, len(items.keys) - 1)] == keys
    at, low, keys = at[hit], low[hit], keys[hit]
    if not len(at):
        return
    at = np.where(at < len(ids) - 1, at, at - len(ids) + 1)
    counts = np.searchsorted(items.keys, keys, "right") - low
    seeds = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    item = items.item[seeds]
    start = np.repeat(at, counts) - items.position[seeds]
    size, edits = items.sizes[item], (items.sizes - items.needed)[item]
    starts, ends = np.maximum(start - edits, 0), np.minimum(start + size + edits, len(ids))
    order = np.lexsort((starts, item))
    last, begin, end = -1, 0, 0
    for i, s, e in zip(item[order].tolist(), starts[order].tolist(), ends[order].tolist()):
        if i == last and s <= end:
            end = max(end, e)
            continue
        if last >= 0:
            yield last, begin, end
        last, begin, end = i, s, e
    yield last, begin, end


def find_leaks(texts: list[str | None], items: Items) -> list[list[dict]]:
    """For each text the items it holds, with the best alignment's share of the item's words."""
    passages: dict[int, list[tuple[int, int, np.ndarray]]] = {}
    for d, text in enumerate(texts):
        ids = items.word_ids(text)
        for item, start, end in _regions(ids, items):
            passages.setdefault(item, []).append((d, start, ids[start:end]))
    found: list[dict[int, dict]] = [{} for _ in texts]
    for item, group in passages.items():
        group.sort(key=lambda x: len(x[2]))
        words = items.words[item]
        for i in range(0, len(group), 256):
            part = group[i:i + 256]
            table = np.full((len(part), max(len(p) for _, _, p in part)), -1, np.int32)
            for row, (_, _, p) in zip(table, part):
                row[:len(p)] = p
            for (d, start, _), score, end in zip(part, *align(words, table)):
                share = float(score) / len(words)
                if score >= items.needed[item] and share > found[d].get(item, {"score": 0.0})["score"]:
                    last = start + int(end) - 1
                    found[d][item] = {"item_id": items.item_ids[item], "score": share, "first_word": max(start, last - len(words) + 1), "last_word": last}
    return [sorted(f.values(), key=lambda x: (-x["score"], x["item_id"])) for f in found]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, min_score: float) -> Iterator[Items]:
    rows, held = [], 0
    for item, text in benchmark.select(F.col(id_col).cast("long"), F.col(text_col)).toLocalIterator():
        words = word_list(text)
        if item is None or not words:
            continue
        rows.append((item, words))
        held += len(words)
        if held >= BLOCK_WORDS:
            yield Items(rows, min_score)
            rows, held = [], 0
    if rows:
        yield Items(rows, min_score)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``leaks``: the benchmark items that the text holds, best first.

    An item is held if a passage aligns with it so that equal words less replaced, missing and
    added ones make up at least ``min_score`` of the item's words, and four words. Every such passage
    is found, wherever its edits are. Shorter items are held where all their words follow each
    other. Case and punctuation do not matter. In scripts without blanks between words each character
    counts as a word, and eight are needed in place of four. Items without words or without an id are
    skipped. Null and empty texts hold nothing.
    """
    taken = [c for c in docs.columns if c != "leaks"]
    text, found = F.col(f"`{text_col}`"), []
    for items in _blocks(benchmark, item_col, item_text_col, min_score):
        _count_documents(docs.select(text), items)
        found.append(_leaks_udf(items)(text))
    leaks = F.concat(*found) if found else F.array().cast(LEAKS)
    return docs.select(*[F.col(f"`{c}`") for c in taken], leaks.alias("leaks"))


def _leaks_udf(items: Items):
    def run(texts: pa.Array) -> pa.Array:
        found = find_leaks(texts.to_pylist(), items)
        flat = [x for leaks in found for x in leaks]
        kinds = {"item_id": pa.int64(), "score": pa.float64(), "first_word": pa.int32(), "last_word": pa.int32()}
        rows = pa.StructArray.from_arrays([pa.array([x[k] for x in flat], t) for k, t in kinds.items()], list(kinds))
        return list_array(rows, np.array([len(x) for x in found], np.int64))

    return F.arrow_udf(run, LEAKS)


def _count_documents(texts: DataFrame, items: Items) -> None:
    """Count the documents that hold each word pair of the items, and choose the seeds by it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.keys), np.int64)
        for batch in batches:
            for text in batch.column(0):
                keys = np.unique(items.seed_keys(items.word_ids(text.as_py())))
                at = np.minimum(np.searchsorted(items.keys, keys), len(items.keys) - 1)
                total[at[items.keys[at] == keys]] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["pair", "n"])

    documents = np.zeros(len(items.keys), np.int64)
    for pair, n in texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).toLocalIterator():
        documents[pair] = n
    items.choose_seeds(documents)
