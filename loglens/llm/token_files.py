"""Token ids in binary files, with constant-time access to each document by its key.

A store is a folder with three kinds of files:

* ``ids-<shard>.bin``: nothing but the ids of the shard's documents, one after the other, as
  little-endian numbers of 2 bytes, or 4 for vocabularies beyond 65,536 entries. Shards and the
  documents in them follow the keys in ascending order.
* ``index-<part>.bin``: a minimal perfect hash of the keys that belong to this part, and for each
  key its fingerprint, shard, first id and number of ids.
* ``store.json``, written last: the width of an id, the number of index parts and the shards' sizes.

Files are written and read by tasks through ``pyarrow.fs``, so the folder may be on any storage
that it knows by address.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm.common import BLANK, stored

#: Keys in one part of the index.
PART_KEYS = 1 << 15
#: Bytes of remembered words, and of ids that are read at once.
REMEMBERED, READ = 1 << 27, 1 << 22
STOP = ",.;:!?"
#: A word with the white space before it, up to the stop that follows a letter or digit; or what else lies between white space.
WORD = re.compile(f"[{BLANK}]*+[^{BLANK}{STOP}]++(?:(?<=[A-Za-z0-9])(?=[{STOP}])|[^{BLANK}]*+)|[{BLANK}]*+[^{BLANK}]++|[{BLANK}]++")

SLOT = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("first", "<u8"), ("n", "<u8")])


class Encoder:
    """Encodes texts to the bytes of their ids, and each different word only once.

    Byte-level tokenizers never join text across the start of white space, or a letter or digit with a
    stop after it, so there a text's ids are those of its words, each with the white space before it.
    Others get whole texts.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark fills the cores
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        splits = spec.get("pre_tokenizer") or {}
        self.by_word = (splits.get("type") == "ByteLevel" and splits.get("use_regex", True) and not splits.get("add_prefix_space") and not spec.get("normalizer")
                        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(f"[{BLANK}{STOP}]", t["content"]) for t in spec.get("added_tokens") or []))
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, text: str) -> bytes:
        words = WORD.findall(text) if self.by_word else [text]
        new = list(set(words).difference(self.known))
        if new:
            if self.held > REMEMBERED:
                self.known, self.held, new = {}, 0, list(set(words))
            for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, f"<u{self.width}").tobytes()
                self.held += 200 + 2 * len(word)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The tokenizer of a file, kept with its remembered words while the Python process lives."""
    return Encoder(path)


class PerfectHash:
    """A minimal perfect hash: ``n`` different 64-bit keys get the numbers from 0 to ``n`` - 1.

    Keys are dealt over twice as many bits. Those alone on their bit set it, the others are dealt
    again at the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray) -> None:
        self.sizes, self.words = sizes, words
        self.before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while keys.size:
            if len(levels) == 64:
                raise ValueError("keys are not distinct")
            sizes.append(-(-2 * keys.size // 64) * 64)
            at = cls._places(keys, len(levels), sizes[-1])
            counts = np.bincount(at, minlength=sizes[-1])
            levels.append(counts == 1)
            keys = keys[counts[at] > 1]
        bits = np.packbits(np.concatenate(levels), bitorder="little") if levels else np.empty(0, np.uint8)
        return cls(np.array(sizes, np.int64), bits.view("<u8"))

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. Any other key gets -1 or the number of some key."""
        found, open_, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = base + self._places(keys[open_], level, size)
            word, bit = self.words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            hit = word & bit != 0
            found[open_[hit]] = self.before[at[hit] >> 6] + np.bitwise_count(word & (bit - np.uint64(1)))[hit]
            open_, base = open_[~hit], base + size
        return found


def pack_index(keys: np.ndarray, slots: np.ndarray) -> bytes:
    """One part of the index: its perfect hash, then the slots in the order of the keys' numbers."""
    index = PerfectHash.of(keys)
    placed = np.empty(len(keys), SLOT)
    placed[index.numbers(keys)] = slots
    head = np.array([len(index.sizes), len(index.words), *index.sizes], "<i8")
    return head.tobytes() + index.words.tobytes() + placed.tobytes()


def probe_index(data: bytes, keys: np.ndarray, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the keys the part holds, by fingerprint, and the slots of those."""
    n_sizes, n_words = np.frombuffer(data, "<i8", 2).tolist()
    sizes = np.frombuffer(data, "<i8", n_sizes, 16)
    words = np.frombuffer(data, "<u8", n_words, 16 + 8 * n_sizes)
    slots = np.frombuffer(data, SLOT, -1, 16 + 8 * (n_sizes + n_words))
    at = PerfectHash(sizes, words).numbers(keys)
    held = at >= 0
    held[held] = slots["fingerprint"][at[held]] == fingerprints[held]
    return held, slots[at[held]]


@dataclass(frozen=True)
class Store:
    """A folder of token ids: bytes per id, parts of the index, and the number of ids in each shard."""

    folder: str
    width: int
    parts: int
    shard_ids: list[int]

    @classmethod
    def open(cls, folder: str) -> Store:
        return cls(folder, **json.loads(_read(f"{folder}/store.json")))


def _read(path: str) -> bytes:
    files, at = fs.FileSystem.from_uri(path)
    with files.open_input_file(at) as f:
        return f.read()


def _write(path: str, parts: Iterable[bytes]) -> None:
    """Write a file that appears whole or not at all, so that a repeated task can't spoil it."""
    files, at = fs.FileSystem.from_uri(path)
    folder, _, name = at.rpartition("/")
    files.create_dir(folder, recursive=True)
    new = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(new, compression=None) as sink:
        for part in parts:
            sink.write(part)
    files.move(new, at)


def _hashes(key: Column, copy: Column) -> list[Column]:
    """The index part (before the division) and fingerprint of a key, and its hash within the part."""
    return [F.xxhash64(key, key.isNull(), copy).alias("filed"), F.xxhash64(copy, key.isNull(), key).alias("hash")]


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> Store:
    """Encode every document and write the ids to a new store in ``folder``, in ascending order of ``id_col``.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library that every executor can open.
    Special tokens are not added, but ``end_id``, if given, ends each document. Null texts count as
    empty, and texts of any length are encoded whole. A null key comes first. Rows with equal keys
    follow each other and are told apart by their copy number, from 0 in the order of their texts' hashes.
    """
    key = F.col(f"`{id_col}`")
    rows = docs.select(key.alias("key"), F.col(f"`{text_col}`").alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, shard, last, copy, first = encoder(tokenizer_file), TaskContext.get().partitionId(), object(), 0, 0
        end = b"" if end_id is None else int(end_id).to_bytes(own.width, "little")
        tables: list[pa.RecordBatch] = []

        def payloads() -> Iterator[bytes]:
            nonlocal last, copy, first
            for batch in batches:
                copies, sizes = [], []
                for k, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    data = own.encode(text.as_py() or "") + end
                    copy, last = copy + 1 if k == last else 0, k
                    copies.append(copy)
                    sizes.append(len(data) // own.width)
                    yield data
                starts = first + np.cumsum([0, *sizes])
                first = int(starts[-1])
                tables.append(pa.RecordBatch.from_arrays([batch.column(0), pa.array(copies, pa.int32()), pa.array([shard] * len(sizes), pa.int32()), pa.array(starts[:-1]), pa.array(sizes, pa.int64())],
                                                         ["key", "copy", "shard", "first", "n"]))

        _write(f"{folder}/ids-{shard:06d}.bin", payloads())
        yield from tables

    kind = dict(rows.dtypes)["key"]
    written = stored(rows.mapInArrow(encode, f"key {kind}, copy int, shard int, first long, n long"), "token-places")
    sizes = {r.shard: (r.ids, r.docs) for r in written.groupBy("shard").agg(F.sum("n").alias("ids"), F.count("*").alias("docs")).collect()}  # one row per file
    parts = -(-sum(n for _, n in sizes.values()) // PART_KEYS)

    def index(table: pa.Table) -> pa.Table:
        slots = np.empty(table.num_rows, SLOT)
        slots["fingerprint"] = table["filed"].to_numpy().view(np.uint64) >> np.uint64(32)
        for name in ("shard", "first", "n"):
            slots[name] = table[name].to_numpy()
        part = table["part"][0].as_py()
        _write(f"{folder}/index-{part:06d}.bin", [pack_index(table["hash"].to_numpy().view(np.uint64), slots)])
        return pa.table({"part": pa.array([part], pa.int32())})

    if parts:
        keyed = written.select(*_hashes(F.col("key"), F.col("copy")), "shard", "first", "n").withColumn("part", F.pmod("filed", F.lit(parts)).cast("int"))
        done = keyed.groupBy("part").applyInArrow(index, "part int").count()
        if done != parts:
            raise RuntimeError(f"wrote {done} of {parts} index parts")
    store = Store(folder, encoder(tokenizer_file).width, parts, [sizes.get(i, (0, 0))[0] for i in range(max(sizes, default=-1) + 1)])
    _write(f"{folder}/store.json", [json.dumps({k: v for k, v in asdict(store).items() if k != "folder"}).encode()])
    return store


def read_tokens(spark: SparkSession, store: Store, keys: DataFrame) -> DataFrame:
    """The ids of the documents with the given keys, which are looked up in the store's index.

    ``keys`` has one column with the documents' keys, and may have a second with copy numbers, 0
    without it. Repeated keys count once, and keys that the store lacks give no row. Returns ``key``, ``copy``,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``, 4 little-endian bytes for each.
    """
    key, copy = F.col(f"`{keys.columns[0]}`"), F.col(f"`{keys.columns[1]}`").cast("int") if len(keys.columns) > 1 else F.lit(0)
    kind = keys.dtypes[0][1]
    wanted = keys.select(key.alias("key"), copy.alias("copy")).distinct()
    if not store.parts:
        return wanted.limit(0).select("key", "copy", F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("n_tokens"), F.lit(b"").alias("ids"))
    starts = np.concatenate([[0], np.cumsum(store.shard_ids)])

    def probe(table: pa.Table) -> pa.Table:
        filed, hashes = (table[c].to_numpy().view(np.uint64) for c in ("filed", "hash"))
        held, slots = probe_index(_read(f"{store.folder}/index-{table['part'][0].as_py():06d}.bin"), hashes, filed >> np.uint64(32))
        found = table.select(["key", "copy"]).filter(pa.array(held))
        for name, type_ in (("shard", pa.int32()), ("first", pa.int64()), ("n", pa.int64())):
            found = found.append_column(name, pa.array(np.ascontiguousarray(slots[name])).cast(type_))
        return found

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, first, n = (batch.column(c).to_numpy() for c in ("shard", "first", "n"))
            # Neighbours in a shard are read together, up to a limit.
            blocks = (np.cumsum(n * store.width) - n * store.width) // READ
            cut = np.flatnonzero((shard[1:] != shard[:-1]) | (first[1:] != (first + n)[:-1]) | (blocks[1:] != blocks[:-1])) + 1
            opened, file = -1, None
            for i, j in zip([0, *cut.tolist()], [*cut.tolist(), len(n)]):
                if i == j:
                    continue
                if shard[i] != opened:
                    if file is not None:
                        file.close()
                    files, path = fs.FileSystem.from_uri(f"{store.folder}/ids-{shard[i]:06d}.bin")
                    opened, file = shard[i], files.open_input_file(path)
                data = file.read_at(int(n[i:j].sum()) * store.width, int(first[i]) * store.width)
                ids = np.frombuffer(data, f"<u{store.width}").astype("<u4")
                ends = np.cumsum(n[i:j])
                part = [ids[e - k:e].tobytes() for k, e in zip(n[i:j].tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([batch.column("key")[i:j], batch.column("copy")[i:j], pa.array(starts[shard[i:j]] + first[i:j]), pa.array(n[i:j]), pa.array(part, pa.binary())],
                                                 ["key", "copy", "start", "n_tokens", "ids"])
            if file is not None:
                file.close()

    asked = wanted.select("key", "copy", *_hashes(F.col("key"), F.col("copy"))).withColumn("part", F.pmod("filed", F.lit(store.parts)).cast("int"))
    places = asked.groupBy("part").applyInArrow(probe, f"key {kind}, copy int, shard int, first long, n long")
    near = places.repartition(len(store.shard_ids), "shard").sortWithinPartitions("shard", "first")
    return near.mapInArrow(read, f"key {kind}, copy int, start long, n_tokens long, ids binary")


def token_ids(ids: Column) -> Column:
    """The ids of ``read_tokens`` as an array of numbers."""
    def unpack(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else np.frombuffer(v, "<u4").astype(np.int32) for v in values.to_pylist()], pa.list_(pa.int32()))

    return F.arrow_udf(unpack, "array<int>")(ids)
