"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import stored


def smallest_members(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union-find over nodes 0..n-1 and edges (a, b): each node's smallest reachable node."""
    root = np.arange(n)
    while a.size:
        ra, rb = root[a], root[b]
        open_ = ra != rb
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root = up
    return root


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of edges to one edge per node that is not its component's smallest."""
    for batch in batches:
        ends = np.concatenate([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        nodes, index = np.unique(ends, return_inverse=True)
        root = smallest_members(len(nodes), index[:batch.num_rows], index[batch.num_rows:])
        child = root != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[child]), pa.array(nodes[root[child]])], ["node", "root"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component: columns ``node`` and ``root``.

    ``edges`` has two long columns without nulls; direction, repeats and self-links do not
    matter. Nodes that are their component's smallest are left out, as are nodes without
    links, so an empty edge table gives an empty result.

    Tasks first run union-find over their own edges. The remaining forests are merged by
    rounds in which every node hands its smallest neighbour to its larger, then to its smaller,
    neighbours; the number of rounds grows with the logarithm of the component size. Minima are
    pre-aggregated and joined back, so a node with very many links is never gathered in one task.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("root"))
    links = stored(links.mapInArrow(_forests, "node long, root long").distinct(), "links")
    while True:
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        merged = stored(small.union(least).distinct(), "links")
        if _checksum(merged) == _checksum(links):
            return merged
        links = merged


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())
