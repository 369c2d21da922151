"""Helpers shared by the corpus operators: intermediate tables and Arrow text access."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import fresh_location


#: What Unicode counts as white space; Python adds four control characters.
BLANK = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage and survives lost executors, because no executor holds the only copy.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 1_000_000, values: Column | None = None) -> DataFrame:
    """``df``, a stored table of numbers, marked for broadcast if it has at most ``max_rows``.

    Where rows hold arrays, ``values`` is their size, and counts instead of rows. A larger table
    is joined by shuffling both sides.
    """
    size = df.count() if values is None else df.agg(F.sum(values + 1)).first()[0] or 0
    return F.broadcast(df) if size <= max_rows else df


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines of the given numbers, counted from 0; null if either is null."""
    def kept(lines: Column) -> Column:
        gone = F.filter(F.array_distinct(F.sort_array(removed.cast("array<int>"))), lambda i: (i >= 0) & (i < F.size(lines)))
        starts, ends = F.concat(F.array(F.lit(0)), F.transform(gone, lambda i: i + 1)), F.concat(gone, F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(starts, ends, lambda s, e: F.slice(lines, s + 1, e - s))), "\n")

    return F.transform(F.array(F.split(text, "\n", -1)), kept)[0]  # in a function, so that each text is split once


def utf8_values(texts: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string array as UTF-8 bytes, one at a time; null counts as empty."""
    return (t.as_py() or b"" for t in texts.cast(pa.large_binary()))


def text_blocks(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split an Arrow string array into runs of rows of about ``max_bytes`` (at least one row each).

    Yields the UTF-8 bytes of the run and its row offsets (one more than rows); null counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, raw_offsets, raw = texts.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list array whose lists take ``counts`` values each, in order."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))
