"""Document quality rules: text statistics and lines that many documents of a host share."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import list_array, stored, utf8_values

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"


def _characters(text: bytes) -> int:
    return len(text.decode())


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three which occurs twice or more, the first occurrence included."""
    runs = list(zip(words, words[1:], words[2:]))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    repeated = np.fromiter((counts[r] > 1 for r in runs), bool, len(runs))
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i:i + len(runs)] |= repeated
    return int(covered.sum())


def measure(text: bytes) -> tuple[list[int], dict[int, tuple[int, list[int]]]]:
    """The measures of a UTF-8 text, and the words and line numbers of each of its different normalised lines.

    A line is normalised by lower-casing A-Z and joining its words with one blank; lines without
    words do not count. The key is the line's 64-bit hash.
    """
    words = text.split()
    lines = [(i, line) for i, line in enumerate(text.split(b"\n")) if line.strip()]
    spaces = len(text) - len(text.translate(None, WHITE_SPACE))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    held: dict[int, tuple[int, list[int]]] = {}
    for i, line in lines:
        parts = line.lower().split()
        key = xxhash.xxh64_intdigest(b" ".join(parts)) - (1 << 63)
        words_held, places = held.get(key, (0, []))
        places.append(i)
        held[key] = words_held + len(parts), places
    return [len(words), _characters(text) - spaces, symbols, len(lines) - len({line for _, line in lines}), repeated_words(words)], held


MEASURES = "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,lines:array<long>,line_words:array<int>,places:array<array<int>>>"


def measures(texts: pa.Array) -> pa.Array:
    found = [measure(t) for t in utf8_values(texts)]
    numbers = np.array([m for m, _ in found], np.int64).reshape(-1, 5)
    counts = np.array([len(held) for _, held in found], np.int64)
    keys = np.fromiter((k for _, held in found for k in held), np.int64)
    words = np.fromiter((n for _, held in found for n, _ in held.values()), np.int32)
    repeats = np.fromiter((len(p) for _, held in found for _, p in held.values()), np.int64)
    places = list_array(np.fromiter((i for _, held in found for _, p in held.values() for i in p), np.int32), repeats)
    columns = [pa.array(np.ascontiguousarray(numbers[:, i])) for i in range(5)] + [list_array(keys, counts), list_array(words, counts), list_array(places, counts)]
    return pa.StructArray.from_arrays(columns, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines", "line_words", "places"])


def quality_report(docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50, min_documents: int = 20,
                   max_host_percent: float = 1.0, min_host_documents: int = 5, max_lost_percent: float = 70.0,
                   id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Judge every document by its own text and by lines shared across its host.

    ``base_failed`` holds for documents with fewer than ``min_words`` words or more than
    ``max_repeated_percent`` of their words in repeated three-word runs. A normalised line is
    boilerplate when more than ``min_documents`` of the host's documents hold it, however many others
    the host has. In a small host more than ``max_host_percent`` of its documents are enough, and
    ``min_host_documents``, as fewer may quote each other. Documents with equal texts count once. Boilerplate is removed
    from all documents but those with the first text that holds it, so that of a group of copies
    one stays. A document that loses more than ``max_lost_percent`` of its words is rejected.

    Returns one row per input row: the id, the measures, ``base_failed``, ``kept``, ``removed_lines``
    (the numbers of its boilerplate lines, for ``common.without_lines``) and ``removed_words``. Null texts count as empty, null hosts as one host, and null or repeated ids are
    carried through. Further columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    measured = stored(rows.select("doc_id", "host", F.xxhash64("text").alias("text_key"), F.arrow_udf(measures, MEASURES)("text").alias("m"))
                      .select("doc_id", "host", "text_key", "m.*"), "measures")

    texts = measured.groupBy("host", "text_key").agg(F.first("lines").alias("lines"), F.min("doc_id").alias("doc_id"))
    host_sizes = texts.groupBy("host").agg(F.count("*").alias("host_documents"))
    shared = (texts.select("host", "text_key", "doc_id", F.explode("lines").alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("documents"), F.min(F.struct("doc_id", "text_key")).alias("first"))
              .where(F.col("documents") >= min(min_documents + 1, min_host_documents))
              .join(host_sizes, "host").where((F.col("documents") > min_documents) | (
                  (F.col("documents") >= min_host_documents) & (F.col("documents") * 100 > max_host_percent * F.col("host_documents"))))
              .select("host", "line", F.col("first.text_key").alias("first_key")))
    lost = (measured.groupBy("host", "text_key").agg(F.first(F.arrays_zip("lines", "line_words", "places")).alias("held"))
            .select("host", "text_key", F.inline("held")).withColumnRenamed("lines", "line")
            .join(shared, ["host", "line"]).where("text_key != first_key")
            .groupBy("host", "text_key").agg(F.sum("line_words").alias("removed_words"), F.array_sort(F.flatten(F.collect_list("places"))).alias("removed_lines")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return (measured.drop("lines", "line_words", "places").join(lost, ["host", "text_key"], "left")
            .withColumns({"base_failed": failed, "removed_words": F.coalesce("removed_words", F.lit(0)), "removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>"))})
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("removed_words") * 100 <= max_lost_percent * F.col("n_words"))).alias("kept"), "removed_lines", "removed_words"))
