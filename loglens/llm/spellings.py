"""Groups of spelling variants: words that differ from a more frequent word by one letter.

Words are dealt into cells by how many letters of three classes they have. One edit changes these
counts by one at most, so each cell meets few others. Within a meeting, products of letter-count
matrices give the squared distances of all pairs, and close pairs are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import stored

#: Letters as bytes of Latin-1: a-z and all from 192 on. Each gets a column of the letter-count matrices.
LETTERS = np.array([*range(97, 123), *range(192, 256)])
COLUMN = np.full(256, -1)
COLUMN[LETTERS] = np.arange(len(LETTERS))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Letters in one tile of a cell, and rows of one matrix product.
TILE, ROWS = 1 << 17, 256
#: What a task should do: pairs of words compared, and meetings of tiles.
TASK_PAIRS, TASK_MEETINGS = 1 << 29, 1 << 9
#: Text that is split into words at once, and different words that a task holds before it hands on their counts.
TEXT, HELD = 1 << 22, 1 << 20
#: Changes of a cell's three counts by one edit, each seen from one side only.
STEPS = [(0, 0, 0), (1, -1, 0), (1, 0, -1), (0, 1, -1), (1, 0, 0), (0, 1, 0), (0, 0, 1)]


def split_letters(texts: list[str]) -> pa.Array:
    """The runs of letters in texts, A-Z lower-cased, as bytes of Latin-1."""
    data = LOWER[np.frombuffer("\n".join(texts).encode("latin-1", "replace"), np.uint8)]
    inside = COLUMN[data] >= 0
    starts = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0) == 1)
    ends = np.append(np.cumsum(inside)[starts] - 1, np.count_nonzero(inside)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])])


def word_counts(docs: DataFrame, min_chars: int, min_count: int, text_col: str = "text") -> DataFrame:
    """Words (runs of ``min_chars`` letters or more, A-Z lower-cased) that occur ``min_count`` times or more: ``word`` and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def summed() -> pa.Table:
            return pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

        def emptied() -> Iterator[pa.RecordBatch]:
            for batch in summed().to_batches() if held else ():
                words = [w.decode("latin-1") for w in batch["word"].to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), batch["n"]], ["word", "n"])
            held.clear()

        for batch in batches:
            texts, size = [], 0
            for text in chain(batch.column(0), [None]):
                last = text is None
                texts.append("" if last else text.as_py() or "")
                size += len(texts[-1])
                if last or size > TEXT:
                    words = split_letters(texts)
                    found = words.filter(pc.greater_equal(pc.binary_length(words), min_chars)).value_counts()
                    held.append(pa.table({"word": found.field(0), "n": found.field(1)}))
                    texts, size = [], 0
            held[:] = [summed()]
            if held[0].num_rows > HELD:
                yield from emptied()
        yield from emptied()

    counts = docs.select(F.col(f"`{text_col}`").alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each word, a row of Latin-1 letters, has each letter."""
    n, width = words.shape
    cells = np.repeat(np.arange(n) * len(LETTERS), width) + COLUMN[words].ravel()
    counts = np.bincount(cells, minlength=n * len(LETTERS)).reshape(n, -1)
    return counts.astype(np.float32 if width < 4096 else np.float64)  # squares stay exact


def _blocks(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows in an order that brings similar ones together, and the first row, least and greatest counts of each block of them."""
    order = np.lexsort(counts[:, np.argsort(counts.var(axis=0))].T)
    firsts = np.arange(0, len(order), ROWS)
    return order, firsts, np.minimum.reduceat(counts[order], firsts), np.maximum.reduceat(counts[order], firsts)


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words in ``a`` and ``b`` that differ by exactly one replaced or, in ``b``, one more letter.

    Both have a row of letters for each word; those of ``b`` are as long as those of ``a`` or one longer.
    """
    counts_a, counts_b = letter_counts(a), letter_counts(b)
    used = (counts_a.max(axis=0) + counts_b.max(axis=0)) > 0
    counts_a, counts_b = counts_a[:, used], counts_b[:, used]
    order_a, firsts, low_a, high_a = _blocks(counts_a)
    order_b, _, low_b, high_b = _blocks(counts_b)
    # With each word's square and a one as further columns, one product gives the squared distances.
    one = lambda c: np.ones((len(c), 1), c.dtype)
    square = lambda c: (c ** 2).sum(axis=1, keepdims=True)
    left = np.hstack([-2 * counts_a, square(counts_a), one(counts_a)])[order_a]
    right = np.hstack([counts_b, one(counts_b), square(counts_b)])[order_b]
    found = []
    for k, first in enumerate(firsts):
        apart = np.maximum(low_b - high_a[k], 0) + np.maximum(low_a[k] - high_b, 0)
        near = np.flatnonzero(np.repeat(apart.sum(axis=1) <= 2, ROWS)[:len(order_b)])
        if near.size:
            close = np.flatnonzero(left[first:first + ROWS] @ right[near].T <= 2)
            i, j = order_a[first + close // near.size], order_b[near[close % near.size]]
            ok = one_edit(a, b, i, j)
            found.append((i[ok], j[ok]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def one_edit(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether exactly one edit turns each word ``a[i]`` into ``b[j]``."""
    width, out = a.shape[1], np.empty(len(i), bool)
    step = max(1, (1 << 24) // width)
    for s in range(0, len(i), step):
        x, y = a[i[s:s + step]], b[j[s:s + step]]
        if b.shape[1] == width:
            out[s:s + step] = (x != y).sum(axis=1) == 1
        else:
            before = np.logical_and.accumulate(x == y[:, :-1], axis=1).sum(axis=1)
            after = np.logical_and.accumulate((x == y[:, 1:])[:, ::-1], axis=1).sum(axis=1)
            out[s:s + step] = before + after >= width
    return out


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a meeting that has near words in it: their number and the most frequent one, of equals the first."""
    for batch in batches:
        for tiles in batch.column(0):
            sides = sorted((t.as_py() for t in tiles), key=lambda t: t["side"])
            words = [[w["word"] for w in t["words"]] for t in sides]
            n = [np.array([w["n"] for w in t["words"]]) for t in sides]
            letters = [np.frombuffer("".join(w).encode("latin-1"), np.uint8).reshape(len(w), -1) for w in words]
            i, j = near_pairs(letters[0], letters[-1])
            for own, other, x, y in ((0, -1, i, j), (-1, 0, j, i))[:len(sides)]:  # a tile that meets itself gives each pair in both orders
                order = np.lexsort((y, -n[other][y], x))
                x, y = x[order], y[order]
                first = np.flatnonzero(np.diff(x, prepend=-1))
                best = y[first]
                yield pa.RecordBatch.from_arrays([pa.array([words[own][k] for k in x[first]], pa.string()), pa.array(np.diff(first, append=len(x))), pa.array(-n[other][best]),
                                                  pa.array([words[other][k] for k in best], pa.string())], ["word", "near", "order", "other"])


def near_words(words: DataFrame) -> DataFrame:
    """For each of the stored ``words`` (``word, n``) with near words: their number and ``best``, the most frequent as ``order`` (-n) and ``other``.

    Words of one cell are compared in tiles of bounded size, in independent tasks.
    """
    counts = [F.length("word") - F.length(F.translate("word", "".join(chr(c) for c in LETTERS if c % 3 == k), "")) for k in range(3)]
    celled = words.withColumn("cell", F.array(*counts))
    width = F.aggregate("cell", F.lit(0).cast("long"), lambda s, x: s + x)
    cells = stored(celled.groupBy("cell").agg(F.count("*").alias("held")).withColumn("tiles", F.ceil(F.col("held") * width / TILE).cast("int")), "cells")

    steps = F.array(*[F.array(*map(F.lit, s)) for s in STEPS])
    other = cells.select(F.col("cell").alias("other"), F.col("held").alias("other_held"), F.col("tiles").alias("other_tiles"))
    pairs = (cells.select("*", F.explode(steps).alias("step")).withColumn("other", F.zip_with("cell", "step", lambda x, y: x + y)).drop("step").join(other, "other")
             .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1)))
             .where("cell != other or tile <= other_tile").withColumn("meeting", F.monotonically_increasing_id()))
    pairs = stored(pairs, "meetings")
    compared, meetings = pairs.agg(F.sum(F.col("held").cast("double") * F.col("other_held") / F.col("tiles") / F.col("other_tiles")), F.count("*")).first()
    tasks = int((compared or 0) // TASK_PAIRS) + meetings // TASK_MEETINGS + 1
    sides = F.array(F.struct(F.lit(0).alias("side"), "cell", "tile"), F.struct(F.lit(1).alias("side"), F.col("other").alias("cell"), F.col("other_tile").alias("tile")))
    ends = pairs.select("meeting", F.explode(F.when(F.expr("cell = other and tile = other_tile"), F.slice(sides, 1, 1)).otherwise(sides)).alias("end")).select("meeting", "end.*")

    tile = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int").alias("tile")
    tiles = celled.join(cells, "cell").groupBy("cell", tile).agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("words"))
    met = (tiles.join(ends, ["cell", "tile"]).repartition(tasks, "meeting")
           .groupBy("meeting").agg(F.collect_list(F.struct("side", "words")).alias("sides")).select("sides"))
    found = met.mapInArrow(_compare, "word string, near long, order long, other string")
    return found.groupBy("word").agg(F.sum("near").alias("near"), F.min(F.struct("order", "other")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """For each ``word`` with a ``form``: the ``root`` that following forms leads to. Each round doubles the steps."""
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        links = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, min_chars: int = 5, min_count: int = 3, min_ratio: int = 2, text_col: str = "text") -> DataFrame:
    """Each word of the texts with its usual form, where another spelling is more frequent.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased, of
    ``min_chars`` letters or more, that occur ``min_count`` times or more in all texts. Two words are
    near if they differ by exactly one inserted, deleted or replaced letter. A word's ``form`` is its
    most frequent near word (of equals, the first in code-point order) if that occurs ``min_ratio``
    times as often or more, and ``root`` is the last word when forms are followed.

    Returns ``word, form, root, n, n_near, form_n``: the word's occurrences, its near words, and the
    occurrences of its form. Words without a form have null there and are their own root. Null texts
    count as empty, long texts and long words are read whole, repeated rows count as often as they
    occur, and other columns are ignored.
    """
    if min_ratio < 2:
        raise ValueError("min_ratio must be 2 or more, so that forms lead somewhere")
    words = stored(word_counts(docs, min_chars, min_count, text_col), "words")
    form_n = -F.col("best.order")
    formed = F.coalesce(form_n >= min_ratio * F.col("n"), F.lit(False))
    found = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(formed, F.col("best.other")).alias("form"), "n", F.coalesce("near", F.lit(0)).alias("n_near"), F.when(formed, form_n).alias("form_n")), "near-words")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
