"""Removal of long strings that repeat across documents, with suffix arrays.

Documents are packed into shards. Every string of the given length is filed under a key, the
smallest hash of the short strings in it, so equal strings share a key wherever they occur. Each
shard sends its sorted keys to merging tasks, which find by binary search the keys that several
shards hold. Only text under such keys travels on: tasks that each own a range of keys build a
suffix array of it and learn the smallest document id of every string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import list_array, stored

#: Bytes of text in a shard, and of all text for each range of keys whose suffixes are sorted together.
SHARD, BIN = 1 << 20, 1 << 18
#: Bytes of a shard that are hashed at once.
SLICE = 1 << 17
#: Bytes of text for each range of keys that is merged in one task.
MERGE = 1 << 23
#: Bytes hashed to choose a key, and strings of one key that stay in one piece of text.
GRAM, RUN = 16, 64
#: Stands for a null id: larger than any other, so such documents never cause a removal elsewhere.
NO_ID = np.iinfo(np.int64).max


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather documents into shards: ids, text lengths and the joined bytes, compressed."""
    first, n = TaskContext.get().partitionId() << 32, 0
    ids, texts, held = [], [], 0

    def shard() -> pa.RecordBatch:
        row = [[first + n], [ids], [[len(t) for t in texts]], [zstandard.compress(b"".join(texts), 1)]]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()))], ["shard", "ids", "lengths", "data"])

    for batch in batches:
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            text = text.as_py() or b""
            if texts and held + len(text) > SHARD:
                yield shard()
                ids, texts, held, n = [], [], 0, n + 1
            ids.append(id_)
            texts.append(text)
            held += len(text)
    if texts:
        yield shard()


class Shard:
    """A shard cut into pieces: neighbouring strings of ``length`` bytes with the same key."""

    def __init__(self, row: dict, length: int) -> None:
        self.ids = np.array([NO_ID if i is None else i for i in row["ids"]], np.int64)
        self.lengths = np.array(row["lengths"], np.int64)
        self.data = np.frombuffer(row["data"], np.uint8)
        ends = np.cumsum(self.lengths)
        cut = [self._pieces(first, min(first + SLICE, len(self.data) - length + 1), ends, length) for first in range(0, len(self.data) - length + 1, SLICE)]
        cut = cut or [(np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 3)]
        self.keys, self.starts, self.sizes, self.doc = map(np.concatenate, zip(*cut))

    def _pieces(self, first: int, last: int, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Keys, starts, sizes and documents of the pieces whose strings start from ``first`` up to ``last``."""
        keys = _string_keys(self.data[first:last + length - 1], length)
        n, docs = last - first, np.arange(np.searchsorted(ends, first, side="right"), np.searchsorted(ends, last - 1, side="right") + 1)
        doc = np.repeat(docs, np.diff(np.minimum(ends[docs], last), prepend=first))
        inside = np.arange(first + length, last + length) <= ends[doc]
        new = np.ones(n, bool)
        new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
        bounds = np.flatnonzero(new | ~inside)
        starts, counts = bounds[inside[bounds]], np.diff(bounds, append=n)[inside[bounds]]
        parts = -(-counts // RUN)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + nth * RUN
        sizes = np.minimum(np.repeat(counts, parts) - nth * RUN, RUN) + length - 1
        return keys[starts], first + starts, sizes, doc[starts]

    def shared(self, elsewhere: np.ndarray) -> np.ndarray:
        """Pieces whose key other shards hold, or several documents of this one."""
        order = np.lexsort((self.doc, self.keys))
        keys, doc = self.keys[order], self.doc[order]
        twice = keys[1:][(keys[1:] == keys[:-1]) & (doc[1:] != doc[:-1])]
        return np.flatnonzero(np.isin(self.keys, np.concatenate([twice, elsewhere])))


def _string_keys(data: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes the smallest hash of the ``GRAM``-byte strings in it."""
    n = len(data) - GRAM + 1
    words = np.ndarray(len(data) - 7, np.uint64, data.tobytes(), strides=(1,))
    hashes = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes += words[GRAM - 8:]
    hashes *= np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0x165667B19E3779F9)
    hashes ^= hashes >> np.uint64(32)
    width, reach = length - GRAM + 1, 1
    while 2 * reach <= width:
        hashes = np.minimum(hashes[:-reach], hashes[reach:])
        reach *= 2
    return np.minimum(hashes[:len(hashes) - (width - reach)], hashes[width - reach:]) if width > reach else hashes


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order.

    Larsson-Sadakane refinement: groups of suffixes that are still equal are sorted by the rank of
    the suffix that follows the compared part, which doubles that part in each round.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).tobytes()
    words = np.ndarray(n, ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(words)
    words = words[order]
    new = np.append(True, words[1:] != words[:-1])
    rank = np.zeros(n + 8, np.int64)
    rank[n:] = np.arange(8, 0, -1)  # where the padding was compared, the shorter suffix comes first
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1] + 9
    done = 8
    while True:
        heads = np.flatnonzero(new)
        sizes = np.diff(heads, append=n)
        places = np.flatnonzero(np.repeat(sizes > 1, sizes))
        if not places.size:
            return order
        tied = order[places]
        keys = (rank[tied] << 32) | rank[np.minimum(tied + done, n + 7)]
        by = np.argsort(keys, kind="stable")
        order[places], keys = tied[by], keys[by]
        new[places] = np.append(True, keys[1:] != keys[:-1])
        rank[order[places]] = np.flatnonzero(new)[np.cumsum(new)[places] - 1] + 9
        done *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int) -> np.ndarray:
    """Kasai's common prefixes, up to ``depth`` bytes, of all suffixes with their predecessors in ``order``.

    A suffix shares at most one byte less than the one that starts a byte before it, so the text is
    walked once. The walk is cut at ``starts`` into pieces of ``sizes`` bytes that advance together.
    """
    n = len(data)
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    prefixes = np.zeros(n, np.int32)
    by = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[by], sizes[by]
    shared = np.zeros(len(starts), np.int64)
    for i in range(int(sizes.max(initial=0))):
        lanes = int(np.searchsorted(-sizes, -i, side="left"))
        at = starts[:lanes] + i
        other = before[at]
        shared = np.where(other < n, np.maximum(shared[:lanes] - 1, 0), 0)
        open_ = np.flatnonzero(other < n)
        while open_.size:
            a, b = at[open_] + shared[open_], other[open_] + shared[open_]
            ends = np.maximum(a, b) >= n
            open_ = open_[~ends & (data[np.minimum(a, n - 1)] == data[np.minimum(b, n - 1)])]
            shared[open_] += 1
            open_ = open_[shared[open_] < depth]
        prefixes[at] = shared
    return prefixes


def smallest_owners(data: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes in each piece of text, the smallest owner of any piece that holds it."""
    starts, counts = np.cumsum(sizes) - sizes, sizes - length + 1
    order = suffix_array(data)
    group = np.cumsum(common_prefixes(data, order, starts, sizes, length)[order] < length) - 1
    of = np.empty(len(data), np.int64)
    of[order] = group
    strings = of[ranges(starts, counts)]
    least = np.full(int(group[-1]) + 1, NO_ID)
    np.minimum.at(least, strings, np.repeat(owners, counts))
    return least[strings]


def distinct_pieces(pieces: list[bytes], owners: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different pieces in order of appearance, their smallest owners, and the number of each given piece."""
    seen: dict[bytes, int] = {}
    index = np.fromiter((seen.setdefault(p, len(seen)) for p in pieces), np.int64, len(pieces))
    least = np.full(len(seen), NO_ID)
    np.minimum.at(least, index, owners)
    return list(seen), least, index


class Filed:
    """The pieces of a shard that may repeat elsewhere, each different one once, in the order of their key ranges."""

    def __init__(self, row: dict, length: int, bits: int) -> None:
        self.shard = Shard(row, length)
        elsewhere = np.frombuffer(b"".join(row["elsewhere"] or []), np.uint64)
        found = self.shard.shared(elsewhere)
        bins = _range(self.shard.keys[found], bits)
        by = np.argsort(bins, kind="stable")
        self.pieces = found[by]
        starts, ends = self.shard.starts[self.pieces], self.shard.starts[self.pieces] + self.shard.sizes[self.pieces]
        data = row["data"]
        self.texts, self.owners, self.index = distinct_pieces([data[s:e] for s, e in zip(starts.tolist(), ends.tolist())], self.shard.ids[self.shard.doc[self.pieces]])
        self.sizes = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        self.bins = np.zeros(len(self.texts), np.int64)
        self.bins[self.index] = bins[by]


def _range(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def _bits(total: int, size: int) -> int:
    return max(0, (total // size).bit_length())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Shards one by one, their bytes decompressed."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}
            yield row | {"data": zstandard.decompress(row["data"])}


def _table(rows: list[tuple], schema: dict) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, schema.values())], list(schema))


def drop_repeated_strings(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's UTF-8 bytes without those in strings that also start in a document with a smaller id.

    Strings have ``length`` bytes (24 or more), lie within one document and may overlap; they are
    judged on the texts as given. Returns ``doc_id``, ``n_bytes``, ``kept`` (the remaining bytes) and
    ``spans``, the maximal removed runs as ``start`` and ``end`` in bytes. Null texts count as empty.
    Repeated ids do not affect each other, and a null id counts as larger than all others.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    shards = stored(rows.mapInArrow(_pack, "shard long, ids array<long>, lengths array<long>, data binary"), "shards")
    total = shards.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n))).first()[0] or 0
    merge_bits, bin_bits = _bits(total, MERGE), _bits(total, BIN)
    long_, blob = pa.int64(), pa.binary()

    def send_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys = np.unique(Shard(row, length).keys)
            cuts = np.flatnonzero(np.diff(_range(keys, merge_bits))) + 1
            parts = [p for p in np.split(keys, cuts) if p.size]
            yield _table([(int(_range(p[:1], merge_bits)[0]), row["shard"], p.tobytes()) for p in parts], {"range": long_, "shard": long_, "keys": blob})

    def merge_keys(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        merged = np.sort(np.concatenate(lists))
        repeated = np.append(np.unique(merged[1:][merged[1:] == merged[:-1]]), np.uint64(0xFFFFFFFFFFFFFFFF))
        own = [repeated[np.unique(at[repeated[at] == keys])].tobytes() for keys in lists for at in [np.searchsorted(repeated[:-1], keys)]]
        return pa.table({"shard": table["shard"], "keys": pa.array(own, blob)})

    sent = shards.mapInArrow(send_keys, "range long, shard long, keys binary")
    merged = sent.groupBy("range").applyInArrow(merge_keys, "shard long, keys binary")
    elsewhere = stored(merged.groupBy("shard").agg(F.collect_list("keys").alias("elsewhere")), "shared-keys")
    known = shards.join(elsewhere, "shard", "left")

    def send_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            filed = Filed(row, length, bin_bits)
            cuts = np.flatnonzero(np.diff(filed.bins, prepend=-1, append=-1)).tolist()
            yield _table([(int(filed.bins[s]), row["shard"], filed.sizes[s:e].tobytes(), filed.owners[s:e].tobytes(), b"".join(filed.texts[s:e])) for s, e in zip(cuts, cuts[1:])],
                         {"bin": long_, "shard": long_, "sizes": blob, "owners": blob, "data": blob})

    def find_owners(table: pa.Table) -> pa.Table:
        sizes = [np.frombuffer(x, np.int64) for x in table["sizes"].to_pylist()]
        pieces = [data[e - n:e] for data, own in zip(table["data"].to_pylist(), sizes) for n, e in zip(own.tolist(), np.cumsum(own).tolist())]
        texts, owners, index = distinct_pieces(pieces, np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64))
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        least = smallest_owners(np.frombuffer(b"".join(texts), np.uint8), lengths, owners, length)
        counts = lengths - length + 1
        starts, out, at = np.cumsum(counts) - counts, [], 0
        for own in sizes:
            mine = index[at:at + len(own)]
            out.append(zstandard.compress(least[ranges(starts[mine], counts[mine])].tobytes(), 1))  # neighbours mostly share an owner
            at += len(own)
        return pa.table({"bin": table["bin"], "shard": table["shard"], "least": pa.array(out, blob)})

    sent = known.mapInArrow(send_pieces, "bin long, shard long, sizes binary, owners binary, data binary")
    owners = sent.groupBy("bin").applyInArrow(find_owners, "bin long, shard long, least binary")
    owners = owners.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("bin", "least"))).alias("owners"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield _without_repeats(row, Filed(row, length, bin_bits), length)

    return known.join(owners, "shard", "left").mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of the ranges that begin at ``starts`` and have ``counts`` members, one after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _without_repeats(row: dict, filed: Filed, length: int) -> pa.RecordBatch:
    shard = filed.shard
    covered = np.zeros(len(shard.data) + 1, np.int32)
    if filed.texts:
        least = np.frombuffer(b"".join(zstandard.decompress(x["least"]) for x in row["owners"]), np.int64)
        counts = filed.sizes - length + 1
        starts, own = np.cumsum(counts) - counts, counts[filed.index]
        smaller = least[ranges(starts[filed.index], own)] < np.repeat(shard.ids[shard.doc[filed.pieces]], own)
        gone = ranges(shard.starts[filed.pieces], own)[smaller]
        np.add.at(covered, gone, 1)
        np.add.at(covered, gone + length, -1)
    removed = np.cumsum(covered[:-1]) > 0
    ends = np.cumsum(shard.lengths)
    edges = np.diff(removed.astype(np.int8), prepend=0, append=0)
    cut = np.zeros(len(removed) + 1, bool)  # a removed run ends with its document
    cut[ends] = True
    both = cut[:-1] & removed & (np.append(False, removed[:-1]))
    firsts, lasts = np.flatnonzero((edges[:-1] == 1) | both), np.flatnonzero((edges == -1) | np.append(both, False))
    doc = np.searchsorted(ends, firsts, side="right")
    begin = (ends - shard.lengths)[doc]
    spans = pa.StructArray.from_arrays([pa.array(firsts - begin), pa.array(lasts - begin)], ["start", "end"])
    kept = [shard.data[e - n:e][~removed[e - n:e]].tobytes() for n, e in zip(shard.lengths.tolist(), ends.tolist())]
    return pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(shard.lengths), list_array(spans, np.bincount(doc, minlength=len(ends))), pa.array(kept, pa.binary())],
                                      ["doc_id", "n_bytes", "spans", "kept"])
