"""Near-duplicate documents by SimHash: 64-bit fingerprints compared exactly, tile by tile."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import stored, utf8_values
from loglens.llm.components import connected_components, smallest_members

#: Fingerprints that travel together; a pair of such tiles is one unit of work.
TILE = 32768
#: Fingerprints compared at once inside a task.
BLOCK = 64
#: Shingles hashed at once, so that a very long text needs no more memory than a short one.
SHINGLES = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number.

    A-Z are lower-cased, words are split at ASCII white space, and each run of ``shingle_words``
    words counts as often as it occurs. A shorter text is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = (ends - lengths)[:n], ends[-n:]
    ones = np.zeros(64, np.int64)
    for i in range(0, n, SHINGLES):
        hashes = b"".join([xxhash.xxh64_digest(line[s:e], 42) for s, e in zip(starts[i:i + SHINGLES].tolist(), ends[i:i + SHINGLES].tolist())])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, text_col: str = "text") -> DataFrame:
    """``docs`` with a long column ``fingerprint``; a null text counts as empty."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in utf8_values(texts)], pa.int64())

    return docs.withColumn("fingerprint", simhash(F.col(text_col)))


def _blocks(tile: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut a tile into blocks of fingerprints with similar bit counts in each 16-bit quarter.

    Returns the order of the tile's rows, padded to whole blocks with repeats of the last row,
    the blocks, and the least and greatest quarter counts of each block.
    """
    quarters = np.bitwise_count(tile.view(np.uint16).reshape(-1, 4))
    order = np.lexsort(quarters.T)
    order = np.pad(order, (0, -len(order) % BLOCK), mode="edge")
    counts = quarters[order].reshape(-1, BLOCK, 4).astype(np.int16)
    return order, tile[order].reshape(-1, BLOCK), counts.min(axis=1), counts.max(axis=1)


def close_forest(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of two tiles that differ in at most ``radius`` bits.

    All such pairs are found, and links that add no connection are left out: the result has
    fewer links than the tiles have fingerprints. Block pairs whose bit counts differ beyond
    the radius are skipped, since each differing bit changes a count by one at most.
    """
    order_a, blocks_a, low_a, high_a = _blocks(a)
    order_b, blocks_b, low_b, high_b = _blocks(b)
    root = np.arange(len(a) + len(b))
    for i in range(len(blocks_a)):
        apart = np.maximum(low_b - high_a[i], 0) + np.maximum(low_a[i] - high_b, 0)
        near = np.flatnonzero(apart.sum(axis=1) <= radius)
        for js in np.split(near, range(64, len(near), 64)):
            bits = np.bitwise_count(blocks_a[i][None, :, None] ^ blocks_b[js][:, None, :])
            j, x, y = np.nonzero(bits <= radius)
            left, right = order_a[i * BLOCK + x], len(a) + order_b[js[j] * BLOCK + y]
            left, right = root[left], root[right]
            if (left != right).any():
                root = smallest_members(len(root), left, right)[root]
    child = np.flatnonzero(root != np.arange(len(root)))
    both = np.concatenate([a, b])
    return both[child], both[root[child]]


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``radius`` bits of each other.

    Fingerprints are dealt into tiles of equal bit count, and only tiles whose bit counts differ
    by at most ``radius`` meet. The comparison is exact; its work grows with the square of the
    number of different fingerprints, in independent tasks of bounded size.
    """
    spark = fingerprints.sparkSession
    values = fingerprints.select("fingerprint").distinct().withColumn("bits", F.bit_count("fingerprint"))
    sizes = {bits: n for bits, n in values.groupBy("bits").count().collect()}  # 65 rows at most
    tiles = {bits: math.ceil(n / TILE) for bits, n in sizes.items()}
    met = sum(tiles[x] * tiles.get(x + d, 0) for x in tiles for d in range(radius + 1))
    schema = "bits int, tiles int"
    counts = spark.createDataFrame(sorted(tiles.items()), schema)
    every = counts.select("bits", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"))
    right = every.select(F.col("bits").alias("bits_b"), F.col("tile").alias("tile_b"))
    pairs = (every.withColumn("bits_b", F.explode(F.sequence("bits", F.col("bits") + radius)))
             .join(right, "bits_b").where("bits_b > bits or tile_b >= tile"))
    ends = pairs.select(F.explode(F.array(F.struct("bits", "tile"), F.struct(F.col("bits_b").alias("bits"), F.col("tile_b").alias("tile")))).alias("end"),
                        F.xxhash64("bits", "tile", "bits_b", "tile_b").alias("pair")).select("end.*", "pair").distinct()
    packed = (values.join(F.broadcast(counts), "bits")
              .groupBy("bits", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int").alias("tile"))
              .agg(F.collect_list("fingerprint").alias("tile_values")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sides in batch.column("sides"):
                arrays = [side.values.to_numpy().view(np.uint64) for side in sides.values]
                a, b = close_forest(arrays[0], arrays[-1], radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (packed.join(ends, ["bits", "tile"]).repartition(max(1, met), "pair")
            .groupBy("pair").agg(F.collect_list("tile_values").alias("sides"))
            .select("sides").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, fingerprint (16 hex digits) and component of near-duplicates.

    Two documents are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links, the document's own included.
    Repeated rows stay repeated. Null or wordless texts share fingerprint zero. A null id takes
    its component's smallest id, which is null only if no member has an id. Other columns are
    ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    prints = stored(fingerprints(rows, shingle_words).select("doc_id", "fingerprint"), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    groups = groups.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = groups.join(least, "root").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate component: that with the smallest id.

    Repeated rows of that id are reduced to one; rows with a null id stay, as nothing tells them apart.
    """
    kept = near_duplicates(docs, shingle_words, radius, id_col, text_col).where("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct()
    with_id = docs.where(F.col(id_col).isNotNull()).dropDuplicates([id_col])
    return with_id.join(kept, id_col, "left_semi").unionByName(docs.where(F.col(id_col).isNull()))
