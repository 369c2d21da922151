"""Removal of repeated and nearly repeated lines across documents, by MinHash and exact verification."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import small_side, stored, without_lines
from loglens.llm.components import connected_components

#: Characters per shingle, few enough that a line of 40 characters with another year or number stays similar.
SHINGLE = 4


@dataclass(frozen=True)
class Banding:
    """Buckets from the least hashes of shingles of ``chars`` characters: ``bands`` keys of ``rows`` minima each.

    It is for lines of ``shortest`` characters or more and below ``longest``, and with ``repeating`` only for those
    in which the first four characters occur again.
    """

    chars: int
    bands: int
    rows: int
    shortest: int
    longest: int
    repeating: bool = False


#: Lines of one language share many short shingles but few long ones, so long lines are bucketed by long
#: shingles. If two have a similarity of 0.8 over four characters, it is at least 0.64 over eight, and they
#: share a bucket with a probability of 0.96 at least. Short lines need short shingles, and so more minima to keep unrelated
#: ones apart (0.997). The last kind catches lines that repeat one pattern, such as rulers, whatever their lengths.
BANDINGS = (Banding(8, 11, 3, 40, 1 << 31), Banding(4, 19, 6, 0, 50), Banding(4, 1, 10, 0, 1 << 31, repeating=True))
#: Lines of one bucket that are compared in one unit of work, and their characters.
BLOCK_LINES, BLOCK_CHARS = 1024, 1 << 20

#: Lines that a task remembers, so as to sign most of them once. A later line takes the place of one with the same remainder.
SEEN = 1 << 20
_RNG = np.random.default_rng(20240229)
_FACTORS = _RNG.integers(0, 1 << 31, 128, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def normalised(text: str) -> list[str]:
    """The lines of a text in lower case, without white space at their ends."""
    return [line.strip(" \t\r\x0b\x0c\x00") for line in text.lower().split("\n")]


def band_keys(lines: list[str], banding: Banding) -> np.ndarray:
    """One 64-bit bucket key per line, of at least as many characters as a shingle, and band."""
    width = banding.chars
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.concatenate([chars, np.zeros(width, np.uint32)])
    n = len(chars) - width
    shingles = np.zeros(n, np.uint32)
    for i in range(width):
        shingles = (shingles ^ chars[i:i + n]) * np.uint32(0x01000193)
    shingles ^= shingles >> np.uint32(15)
    shingles *= np.uint32(0x2C1B3C6D)
    shingles ^= shingles >> np.uint32(12)
    ends = np.cumsum(lengths)
    inside = np.ones(n, bool)
    for i in range(1, width):
        inside[ends - i] = False
    shingles = shingles[inside]
    starts = np.concatenate([[0], np.cumsum(lengths - width + 1)[:-1]])
    keys = np.full((len(lines), banding.bands), width * banding.rows, np.uint64)
    hashes = np.empty_like(shingles)
    for i in range(banding.bands * banding.rows):
        np.multiply(shingles, _FACTORS[i], out=hashes)
        least = np.minimum.reduceat(hashes, starts).astype(np.uint64)
        band = i // banding.rows
        keys[:, band] = (keys[:, band] ^ least ^ np.uint64(band << 40)) * np.uint64(0x9E3779B97F4A7C15)
        keys[:, band] ^= keys[:, band] >> np.uint64(29)
    return keys.view(np.int64)


def line_keys(ids: np.ndarray, lines: list[str]) -> dict[int, np.ndarray]:
    """The bucket keys of each line of more than ``SHINGLE`` characters, by its id."""
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    repeats = np.fromiter((line.find(line[:SHINGLE], 1) > 0 for line in lines), bool, len(lines))
    keys: dict[int, list[np.ndarray]] = {}
    for g in BANDINGS:
        own = np.flatnonzero((lengths > max(SHINGLE, g.shortest - 1)) & (lengths < g.longest) & (repeats | (not g.repeating)))
        if own.size:
            for id_, row in zip(ids[own].tolist(), band_keys([lines[i] for i in own], g)):
                keys.setdefault(id_, []).append(row)
    return {id_: np.concatenate(rows) for id_, rows in keys.items()}


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line that is not blank: ``doc_id, text_key, pos, line_id, chars``, and its ``bands`` where the task meets it first."""
    seen = array("q", bytes(8 * SEEN))

    def placed(rows: list[tuple], new: dict[int, str]) -> pa.RecordBatch:
        keys = line_keys(np.fromiter(new, np.int64, len(new)), list(new.values()))
        doc, text_key, pos, ids, chars = zip(*rows)
        bands = pa.array([keys.pop(i, None) for i in ids], pa.list_(pa.int64()))
        types = pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32()
        return pa.RecordBatch.from_arrays([*[pa.array(c, t) for c, t in zip((doc, text_key, pos, ids, chars), types)], bands], ["doc_id", "text_key", "pos", "line_id", "chars", "bands"])

    for batch in batches:
        rows, new, held = [], {}, 0
        for doc_id, text_key, text in zip(*batch.columns):
            doc_id, text_key = doc_id.as_py(), text_key.as_py()
            for pos, line in enumerate(normalised(text.as_py())):
                if line:
                    id_ = xxhash.xxh64_intdigest(line.encode()) - (1 << 63)
                    rows.append((doc_id, text_key, pos, id_, len(line)))
                    if seen[id_ % SEEN] != id_:
                        seen[id_ % SEEN] = id_
                        new[id_] = line
                        held += len(line)
                    if held > 1 << 16 or len(rows) > 1 << 15:
                        yield placed(rows, new)
                        rows, new, held = [], {}, 0
        if rows:
            yield placed(rows, new)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of texts, each different one of a text once: ``line_id, line``."""
    for batch in batches:
        for text in batch.column(0):
            lines = [x for x in dict.fromkeys(normalised(text.as_py())) if len(x) > SHINGLE]
            if lines:
                ids = [xxhash.xxh64_intdigest(x.encode()) - (1 << 63) for x in lines]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.string())], ["line_id", "line"])


def similar_forest(texts: list[str], sides: list[int], similarity: float) -> list[int]:
    """Each line's smallest connected line, where lines are linked by their shingles' Jaccard similarity.

    Only pairs that are not yet connected are compared. ``sides`` names the block of each line:
    with two blocks, pairs within one are left to another unit.
    """
    sets = [{t[i:i + SHINGLE] for i in range(len(t) - SHINGLE + 1)} for t in texts]
    root, across = list(range(len(texts))), len(set(sides)) > 1
    for i, own in enumerate(sets):
        for j in [j for j in range(i + 1, len(texts)) if root[j] != root[i]]:
            other = sets[j]
            if root[j] == root[i] or across and sides[j] == sides[i] or min(len(own), len(other)) < similarity * max(len(own), len(other)):
                continue
            both = len(own & other)
            if both >= similarity * (len(own) + len(other) - both):
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    return root


def near_line_links(places: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) that connect the ids of all similar lines that share a band.

    ``places`` has ``line_id``, ``chars`` and ``bands``, and ``texts`` the texts that hold the lines;
    repeats do not matter. Lines in a bucket are compared in blocks of bounded size, and only
    enough links to connect them are returned. Only lines that share a bucket with another one travel as text.
    """
    signed = places.select("line_id", "chars", F.explode("bands").alias("band"))
    # One sort by bucket drops lines that several tasks signed, and then those that meet no other.
    bucket = Window.partitionBy("band")
    once = signed.withColumn("before", F.lag("line_id").over(bucket.orderBy("line_id"))).where("before IS NULL OR before != line_id")
    members = stored(once.withColumn("n", F.count("*").over(bucket)).where("n > 1").select("line_id", "chars", "band"), "buckets")
    # Similar lines mostly meet in several bands: buckets with the same first line are compared as one.
    buckets = members.groupBy("band").agg(F.min("line_id").alias("first"), F.greatest(F.ceil(F.count("*") / BLOCK_LINES), F.ceil(F.sum("chars") / BLOCK_CHARS)).cast("int").alias("blocks"))
    placed = stored(members.join(buckets, "band").select("line_id", "first", "blocks").distinct(), "placed-lines")
    block = F.pmod(F.xxhash64("line_id"), F.col("blocks")).cast("int")
    placed_twice = placed.select("line_id", "first", "blocks", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    unit = F.struct("first", "blocks", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    met = stored(placed.select("line_id").distinct(), "bucket-lines")
    lines = texts.mapInArrow(_texts, "line_id long, line string").join(small_side(met), "line_id", "left_semi").dropDuplicates(["line_id"])
    units = (placed_twice.select("line_id", "block", unit.alias("unit")).join(lines, "line_id")
             .groupBy("unit").agg(F.collect_list(F.struct("line_id", "block", "line")).alias("members")).where(F.size("members") > 1))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for members in batch.column(0):
                ids, blocks, texts = (c.to_pylist() for c in members.values.flatten())
                links += [(ids[i], ids[r]) for i, r in enumerate(similar_forest(texts, blocks, similarity)) if r != i]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return units.select("members").mapInArrow(verify, "a long, b long")


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each group of similar lines reduced to its first line; adds ``n_lines`` and ``n_removed``.

    Lines are linked when their normalised texts are equal or have a Jaccard similarity of at least
    ``similarity`` over shingles of four characters. Of each connected group the line of the smallest
    id, and in it the first, stays. Lines without visible characters stay. Texts that lose all
    lines become empty; null texts stay null. Repeated rows of a document keep the same lines, and
    rows with a null id come after all others. Lines are told apart by 64-bit hashes.
    """
    docs = docs.drop("n_lines", "n_removed")
    text = F.col(f"`{text_col}`")
    same = F.xxhash64(text)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "pos")
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), same.alias("text_key"), text.alias("text")).where("text != ''")
    lines = stored(texts.mapInArrow(_places, "doc_id long, text_key long, pos int, line_id long, chars int, bands array<long>"), "line-places")
    distinct = stored(lines.groupBy("line_id").agg(F.min(place).alias("first"), F.count("*").alias("n")), "lines")

    roots = connected_components(near_line_links(lines, texts.select("text"), similarity))
    groups = distinct.join(roots, distinct["line_id"] == roots["node"], "left").withColumn("root", F.coalesce("root", "line_id"))
    kept = groups.groupBy("root").agg(F.min("first").alias("kept"), F.sum("n").alias("total")).where("total > 1")
    decided = groups.join(kept, "root").select("line_id", "kept")
    removed = stored(
        lines.select("doc_id", "text_key", "pos", "line_id").join(decided, "line_id").where(place != F.col("kept"))
             .groupBy(F.col("doc_id").alias("removed_id"), "text_key").agg(F.collect_set("pos").alias("removed")), "removed-lines")
    removed = small_side(removed, values=F.size("removed"))

    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(f"`{id_col}`").alias("own_id"), same.alias("own_key"))
    joined = whole.join(removed, F.col("own_id").eqNullSafe(F.col("removed_id")) & F.col("own_key").eqNullSafe(F.col("text_key")), "left")
    n_lines = F.length(F.col("doc")[text_col]) - F.length(F.replace(F.col("doc")[text_col], F.lit("\n"))) + 1
    text = F.when(F.col("removed").isNull(), F.col("doc")[text_col]).otherwise(without_lines(F.col("doc")[text_col], F.col("removed")))
    return joined.select(*[(text if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns],
                         F.coalesce(n_lines, F.lit(0)).alias("n_lines"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))
