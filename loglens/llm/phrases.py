"""Phrases whose words occur together more often than by chance, counted level by level.

Frequent words are numbered by frequency. Neighbouring numbers make pairs, which are counted in
square tiles of the number table: directly where a tile is dense, by sorting where it is sparse.
Frequent pairs are numbered by frequency in turn, so that two overlapping pairs count as a phrase
of three words, and so on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import list_array, small_side, stored, text_blocks

#: Bytes of one language's texts that are numbered and counted together.
CHUNK = 1 << 23
#: A tile has 256 x 256 pairs. Those of the most frequent ``SIDE`` x 256 numbers are counted directly if they hold ``DENSE`` pairs.
TILE, SIDE, DENSE = 8, 128, 1 << 14
#: So many of the most frequent words or pairs are sent to every task, words if they have up to ``SHORT`` bytes. Chunks are told the ids of their others one by one.
COMMON, SHORT = 1 << 20, 64

BLANK, BREAK = 0, 1
#: The class or lower-case letter of each byte: blanks part words, and breaks part the pieces within which phrases lie.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[[9, 32]] = BLANK
FOLD[[*b".,;:!?\n\x0b\x0c\r"]] = BREAK


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different lower-case words of texts, how often each occurs, and the texts as word numbers with -1 at each break.

    ``offsets`` are the places in the UTF-8 bytes ``data`` where the texts begin and end.
    """
    folded = np.frombuffer(data.tobytes().translate(FOLD.tobytes()), np.uint8)
    inside = (folded > BREAK) | (data <= BREAK)  # the control characters 0 and 1 are parts of words
    edges = np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0))
    begins = np.zeros(len(data), bool)
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero((edges[:-1] == 1) | (begins & inside))
    letters = np.where(data <= BREAK, data, folded)[inside]
    bounds = np.append(starts - np.searchsorted(np.flatnonzero(~inside), starts), len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int32)
    piece = np.searchsorted(np.flatnonzero((folded == BREAK) & ~inside), starts) + np.searchsorted(offsets, starts, side="right")
    places = np.arange(len(codes)) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
    numbers = np.full(int(places[-1]) + 1 if len(places) else 0, -1, np.int32)
    numbers[places] = codes
    return coded.dictionary.cast(pa.string()), np.bincount(codes, minlength=len(coded.dictionary)), numbers


def count_pairs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of neighbours, as ``left << 32 | right``, and their counts. Pairs with a negative number don't count."""
    held = (numbers[:-1] >= 0) & (numbers[1:] >= 0)
    left, right = numbers[:-1][held], numbers[1:][held]
    tile = np.minimum(left >> TILE, SIDE).astype(np.uint16) * np.uint16(SIDE + 1) + np.minimum(right >> TILE, SIDE).astype(np.uint16)
    sizes = np.bincount(tile, minlength=(SIDE + 1) ** 2).reshape(SIDE + 1, -1)
    order, ends = np.argsort(tile, kind="stable"), np.cumsum(sizes)
    direct = sizes >= DENSE
    direct[SIDE], direct[:, SIDE] = False, False
    found, counts = [], []
    for i in np.flatnonzero(direct).tolist():
        held = order[ends[i] - sizes.flat[i]:ends[i]]
        cells = np.bincount((left[held] & (1 << TILE) - 1) << TILE | right[held] & (1 << TILE) - 1)
        used = np.flatnonzero(cells)
        found.append(((i // (SIDE + 1) << TILE) + (used >> TILE)) << 32 | (i % (SIDE + 1) << TILE) + (used & (1 << TILE) - 1))
        counts.append(cells[used])
    del order
    sparse = ~direct.ravel()[tile]
    rest, n = np.unique(left[sparse].astype(np.int64) << 32 | right[sparse], return_counts=True)
    return np.concatenate([*found, rest]), np.concatenate([*counts, n])


def pair_keys(numbers: np.ndarray) -> np.ndarray:
    """Each neighbouring pair as one number, -1 if either is negative."""
    left, right = numbers[:-1].astype(np.int64), numbers[1:].astype(np.int64)
    return np.where((left < 0) | (right < 0), -1, left << 32 | right)


def ids_of(keys: np.ndarray, known: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The id of each key that is ``known``, and -1 for others."""
    if not len(known):
        return np.full(len(keys), -1, np.int32)
    order = np.argsort(known, kind="stable")  # fast where most are in order
    at = np.searchsorted(known, keys, sorter=order)
    at = order[np.minimum(at, len(known) - 1)]
    return np.where(known[at] == keys, ids[at], -1).astype(np.int32)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts by language into chunks of word numbers."""
    task, n = TaskContext.get().partitionId() << 32, 0
    held: dict[str, list[pa.Array]] = defaultdict(list)

    def encode(lang: str) -> Iterator[pa.RecordBatch]:
        nonlocal n
        for data, offsets in text_blocks(pa.concat_arrays(held.pop(lang)), CHUNK):
            words, counts, numbers = split_words(data, offsets)
            if len(words):
                yield pa.RecordBatch.from_arrays([pa.array([task + n]), pa.array([lang]), list_array(words, np.array([len(words)])), list_array(counts, np.array([len(counts)])), pa.array([numbers.tobytes()])],
                                                 ["chunk", "lang", "words", "counts", "numbers"])
                n += 1
            del data, offsets, words, counts, numbers
            pa.default_memory_pool().release_unused()  # workers live on, and later steps need the memory

    for batch in batches:
        langs, texts = batch.column(0), batch.column(1).cast(pa.large_string())
        for lang in langs.unique().to_pylist():
            held[lang].append(texts.filter(pc.equal(langs, lang)))
            if sum(x.nbytes for x in held[lang]) >= CHUNK:
                yield from encode(lang)
        del batch, langs, texts
    for lang in list(held):
        yield from encode(lang)


def ranked(items: DataFrame) -> DataFrame:
    """``items``, stored, with an ``id``: their place from 0 when sorted by descending ``n``."""
    held = stored(items.orderBy(F.desc("n")).withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33)
    sizes = sorted(tuple(r) for r in held.groupBy(part.alias("part")).count().collect())  # one row per sorted partition
    if sum(n for _, n in sizes) >= 1 << 31:
        raise ValueError("too many frequent phrases: raise min_count")
    firsts, first = [], 0
    for number, n in sizes:
        firsts.append((number, first - (number << 33)))
        first += n
    shifts = held.sparkSession.createDataFrame(firsts, "part long, shift long")
    return held.join(F.broadcast(shifts), part == shifts["part"]).withColumn("id", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _number_common(chunks: DataFrame, common: pa.Table) -> DataFrame:
    """Chunks whose ``common`` words (``id, lang, phrase``) have turned into their ids, and their others into -2, -3 ... by place in ``words``."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # left by earlier tasks
        for batch in batches:
            for chunk, lang, words, numbers in zip(*batch.columns):
                known = common.filter(pc.equal(common["lang"], lang)).combine_chunks()
                ids = known["id"].take(pc.index_in(words.values, known["phrase"])).to_numpy()
                ids = np.append(np.where(np.isnan(ids), -2 - np.arange(len(ids)), ids), -1).astype(np.int32)  # breaks are -1, the last place
                yield pa.RecordBatch.from_arrays([pa.array([chunk.as_py()]), pa.array([ids[np.frombuffer(numbers.as_buffer(), np.int32)].tobytes()])], ["chunk", "numbers"])

    return chunks.select("chunk", "lang", "words", "numbers").mapInArrow(number, "chunk long, numbers binary")


def _renumber(chunks: DataFrame, local: DataFrame | None, pairs: pa.Table | None) -> DataFrame:
    """Chunks whose numbers below -1 have turned into the ids of ``local`` (``chunk, key, id``).

    With ``pairs`` (``key, id``), their pairs of neighbours turn into the ids of both. What has no id is negative.
    """
    chunks = chunks.select("chunk", "numbers")
    if pairs is None and local.isEmpty():
        return stored(chunks, "numbered")
    common = None if pairs is None else [pairs[c].to_numpy() for c in ("key", "id")]

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # left by earlier tasks
        for batch in batches:
            for chunk, numbers, known in zip(*batch.columns):
                keys, ids = (x.to_numpy() for x in known.values.flatten()) if known.is_valid else (np.empty(0, np.int64),) * 2
                found = np.frombuffer(numbers.as_buffer(), np.int32)
                if common:
                    found = ids_of(pair_keys(found), np.append(common[0], keys), np.append(common[1], ids))
                else:
                    found = found.copy()
                    found[found < -1] = ids_of(found[found < -1], keys, ids)
                found = found[(found >= 0) | (np.append(-1, found[:-1]) >= 0)]
                yield pa.RecordBatch.from_arrays([pa.array([chunk.as_py()]), pa.array([found.tobytes()])], ["chunk", "numbers"])

    if local is None:
        chunks = chunks.withColumn("known", F.lit(None).cast("array<struct<key:long,id:long>>"))
    else:
        chunks = chunks.join(local.groupBy("chunk").agg(F.collect_list(F.struct("key", "id")).alias("known")), "chunk", "left")
    return stored(chunks.mapInArrow(renumber, "chunk long, numbers binary"), "numbered")


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pa.default_memory_pool().release_unused()  # left by earlier tasks
    for batch in batches:
        for chunk, numbers in zip(*batch.columns):
            keys, counts = count_pairs(np.frombuffer(numbers.as_buffer(), np.int32))
            for i in range(0, len(keys), 1 << 16):
                part = keys[i:i + (1 << 16)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), chunk.as_py())), pa.array(part), pa.array(counts[i:i + (1 << 16)])], ["chunk", "key", "n"])


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, list[DataFrame]]:
    """The number of words per language, and for 1, 2 ... words the phrases that occur ``min_count`` times or more.

    Phrases have ``id``, ``lang``, ``phrase``, its ``last`` word, and the counts of its first and of its last 1, 2 ... words
    (``firsts``, ``lasts``). From two words on, ``left`` and ``right`` are the ids of the phrase without its last and first word.
    """
    rows = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text_col}`").alias("text"))
    chunks = stored(rows.where("text != ''").mapInArrow(_chunks, "chunk long, lang string, words array<string>, counts array<long>, numbers binary"), "chunks")
    totals = chunks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, x: s + x)).alias("total"))

    local = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts"))).select("chunk", "lang", (-2 - F.col("pos")).alias("key"), "col.*")
    # Each word keeps the chunks that hold it and its number there, so that words are shuffled once and never joined.
    places = F.collect_list(F.struct("chunk", "key")).alias("places")
    words = ranked(local.groupBy("lang", F.col("words").alias("phrase")).agg(F.sum("counts").alias("n"), places).where(F.col("n") >= min_count))
    common = (F.col("id") < COMMON) & (F.octet_length("phrase") <= SHORT)
    numbered = _renumber(_number_common(chunks, words.where(common).select("id", "lang", "phrase").toArrow()), words.where(~common).select("id", F.inline("places")), pairs=None)
    levels = [words.select("id", "lang", "phrase", F.col("phrase").alias("last"), F.array("n").alias("firsts"), F.array("n").alias("lasts"))]
    for size in range(2, max_words + 1):
        found = numbered.mapInArrow(_pairs, "chunk long, key long, n long")
        frequent = ranked(found.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
        if frequent.isEmpty():
            break
        left, right = (levels[-1].select(*[F.col(c).alias(f"{side}_{c}") for c in levels[-1].columns]) for side in ("left", "right"))
        joined = (frequent.withColumns({"left_id": F.shiftright("key", 32), "right_id": F.col("key").bitwiseAND(0xFFFFFFFF)}).join(left, "left_id").join(right, "right_id"))
        levels.append(stored(joined.select(
            "id", F.col("left_lang").alias("lang"), F.concat_ws(" ", "left_phrase", "right_last").alias("phrase"), F.col("right_last").alias("last"),
            F.concat("left_firsts", F.array("n")).alias("firsts"), F.concat("right_lasts", F.array("n")).alias("lasts"), F.col("left_id").alias("left"), F.col("right_id").alias("right")), "phrases"))
        if size < max_words:
            common, rest = (frequent.where(c).select("key", "id") for c in (F.col("id") < COMMON, F.col("id") >= COMMON))
            local = None if rest.isEmpty() else found.join(small_side(rest), "key")
            numbered = _renumber(numbered, local, pairs=common.toArrow().sort_by("key"))
    return totals, levels


def _worst_cut(words: int, total: Column) -> Column:
    """The cut with the lowest score, the earliest of equals: score, words before it, and the counts of both parts."""
    exact = lambda c: c.cast("decimal(18,0)")
    cuts = []
    for k in range(1, words):
        parts = F.col("firsts")[k - 1], F.col("lasts")[words - k - 1]
        score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact(F.col("a")) * exact(total), exact(parts[0]) * exact(parts[1]))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), parts[0].alias("l"), parts[1].alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, contained_percent: int = 100,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The phrases of each language whose words keep together most, up to ``top``.

    A-Z are lower-cased, texts are split into pieces at ``.,;:!?`` and line ends, and into words at
    blanks and tabs. A phrase has 2 to ``max_words`` words of one piece and occurs ``min_count`` times
    or more, overlaps included. Its score is 1000 times its count over the count expected by
    chance if its two parts were independent, rounded down, at the cut where that is lowest (of
    equals, the earliest). A phrase is left out if a longer frequent one contains it and occurs
    ``contained_percent`` of its times or more.

    Returns ``lang, rank, phrase, a, l, r, n, score``: counts of the phrase, its two parts and all
    words of the language. Equal scores are ranked by count, then by the bytes of the phrase. Null
    languages count as ``und``, null texts as empty; long texts are counted whole, and repeated rows
    count as often as they occur. Only a language with a frequent phrase has rows.
    """
    totals, levels = frequent_phrases(docs, min_count, max_words, lang_col, text_col)
    scored = []
    for words, phrases in enumerate(levels[1:], 2):
        phrases = phrases.withColumn("a", F.col("firsts")[words - 1])
        if words < len(levels):
            longer = (levels[words].select(F.explode(F.array("left", "right")).alias("id"), F.col("firsts")[words].alias("longer"))
                      .groupBy("id").agg(F.max("longer").alias("longer")))
            phrases = phrases.join(longer, "id", "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * contained_percent, F.lit(True)))
        scored.append(phrases.join(totals, "lang").select("lang", "phrase", "a", F.col("total").alias("n"), _worst_cut(words, F.col("total")).alias("cut")))
    if not scored:
        none = F.lit(0).cast("long")
        return totals.limit(0).select("lang", none.alias("rank"), F.lit("").alias("phrase"), *[none.alias(c) for c in ("a", "l", "r", "n", "score")])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = reduce(DataFrame.unionByName, scored).withColumn("rank", rank).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
