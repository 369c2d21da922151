"""Language identification that fuses text likelihoods with markup, address and host evidence."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import list_array, small_side, stored, text_blocks

#: Hash buckets for three-byte sequences; the text model holds one number per bucket and language.
BUCKETS = 1 << 15
#: Bytes of texts whose sequences are counted or weighed at once; each takes some 40 bytes of memory.
BLOCK_BYTES = 1 << 18
#: The label of texts that no known language explains better than random bytes.
UNKNOWN = "und"
#: Declared codes that name no single language.
NO_LANGUAGE = [UNKNOWN, "mul", "mis", "zxx"]
#: What a declared language looks like: a code of two or three letters, with or without a region.
CODE = "^[a-z]{2,3}([-_][a-z0-9]{1,8})*$"


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes that start at each position, A-Z lower-cased, runs of digits and blanks alike."""
    folded = np.frombuffer(data.tobytes().translate(FOLD.tobytes()), np.uint8).astype(np.uint32)
    padded = np.concatenate([folded, np.full(2, 32, np.uint32)])
    key = padded[:-2] * np.uint32(0x9E3779B1) ^ padded[1:-1] * np.uint32(0x85EBCA77) ^ padded[2:] * np.uint32(0xC2B2AE3D)
    return (key >> np.uint32(16)) & np.uint32(BUCKETS - 1)


FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[48:58] = 48
FOLD[[9, 10, 11, 12, 13]] = 32


def text_model(docs: DataFrame, label_col: str, text_col: str = "text", min_bytes: int = 4096,
               noise: float = 0.2) -> tuple[list[str], np.ndarray, dict[str, tuple[np.ndarray, np.ndarray, float]]]:
    """Log likelihood of each byte trigram bucket in each declared language, counted over all documents.

    Languages with at least ``min_bytes`` of labelled text are candidates for every text, however
    large the others are: they are named in the first result and have a row each in the second. The last row
    is the unknown language, in which all bytes are equally likely. The third result has the
    buckets of the declared languages with less text, their likelihoods and that of all other
    buckets. A share of ``noise`` of every text may be numbers, codes or other languages.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(0).to_pylist(), object)
            row = 0
            for data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                n = len(offsets) - 1
                names, index = np.unique(labels[row:row + n].astype(str), return_inverse=True)
                row += n
                keys = np.repeat(index, np.diff(offsets)) * BUCKETS + _trigrams(data)
                for name, found in zip(names, np.bincount(keys, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)):
                    totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(found[used])], ["lang", "bucket", "n"])

    labelled = docs.select(F.lower(F.trim(F.col(label_col).cast("string"))).alias("lang"), F.col(text_col).alias("text")).where(
        (F.col("lang") != "") & ~F.col("lang").isin(NO_LANGUAGE) & F.col("text").isNotNull())
    counts = labelled.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    cell = F.col("n") * BUCKETS + F.col("bucket")
    by_lang = (counts.groupBy("lang").agg(F.sum("n").alias("total"), F.collect_list(cell).alias("cells"))
               .where((F.col("total") >= min_bytes) | F.col("lang").rlike(CODE)))

    def likelihood(n: np.ndarray | float, total: int) -> np.ndarray:
        return np.log((1 - noise) * (n + 0.5) / (total + 0.5 * BUCKETS) + noise / BUCKETS).astype(np.float32)

    full: dict[str, np.ndarray] = {}
    small: dict[str, tuple[np.ndarray, np.ndarray, float]] = {}
    for lang, total, cells in by_lang.toLocalIterator():
        n, buckets = np.divmod(np.array(cells, np.int64), BUCKETS)
        rest = float(likelihood(0.0, total))
        if total < min_bytes:
            small[lang] = buckets, likelihood(n, total), rest
        else:
            full[lang] = np.full(BUCKETS, rest, np.float32)
            full[lang][buckets] = likelihood(n, total)
    languages = sorted(full)
    return languages + [UNKNOWN], np.stack([full[x] for x in languages] + [np.full(BUCKETS, likelihood(0.0, 0))]), small


def text_evidence(text: Column, declared: Column, languages: list[str], model: np.ndarray,
                  small: dict[str, tuple[np.ndarray, np.ndarray, float]], max_bytes_counted: int = 200) -> Column:
    """Log likelihood of the text under each language, as an array in the order of ``languages``.

    One more number follows for the declared language if it is none of ``languages``: it
    has little or no other text, so it is a candidate only where it is declared. Without such a
    declaration the number is minus infinity.

    Neighbouring trigrams depend on each other, so a text speaks with the weight of
    ``max_bytes_counted`` trigrams at most: all of it is read and its mean is scaled.
    """
    sc_model = np.ascontiguousarray(model)

    nothing = np.empty(0, np.int64), np.empty(0, np.float32), -float(np.log(BUCKETS))
    known = {*languages, *NO_LANGUAGE}

    def score(texts: pa.Array, labels: pa.Array) -> pa.Array:
        out, first = [], 0
        own = [x if x and x not in known and re.match(CODE, x) else None for x in labels.to_pylist()]
        for data, offsets in text_blocks(texts, BLOCK_BYTES):
            keys = _trigrams(data)
            lengths = np.diff(offsets)
            sums = np.zeros((len(lengths), len(sc_model) + 1))
            sums[:, -1] = -np.inf
            full = lengths > 0
            if full.any():
                for i, row in enumerate(sc_model):
                    sums[full, i] = np.add.reduceat(row[keys], offsets[:-1][full], dtype=np.float64)
            for i in range(len(lengths)):
                if own[first + i]:
                    buckets, values, rest = small.get(own[first + i], nothing)
                    row = np.full(BUCKETS, rest, np.float32)
                    row[buckets] = values
                    sums[i, -1] = row[keys[offsets[i]:offsets[i + 1]]].sum(dtype=np.float64)
            first += len(lengths)
            weight = np.minimum(lengths, max_bytes_counted) / np.maximum(lengths, 1)
            weight[lengths == 0] = 1
            out.append(sums * weight[:, None])
        values = np.concatenate(out) if out else np.zeros((0, len(sc_model) + 1))
        return list_array(values.ravel(), np.full(len(values), len(sc_model) + 1))

    return F.arrow_udf(score, "array<double>")(text, declared)


def address_suffix(url: Column) -> Column:
    """The last label of the address's host, lower-cased: ``fr`` for ``http://a.example.fr:80/x``; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.nullif(F.regexp_extract(host, r"\.([a-z][a-z0-9-]*)\.?$", 1), F.lit(""))


def address_host(url: Column) -> Column:
    """The address's host, lower-cased; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def markup_language(html: Column) -> Column:
    """The language that the ``html`` element declares, without its region; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(html, r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})", 1)), F.lit(""))


def identify(docs: DataFrame, declared: Column, host: Column, suffix: Column | None = None, text_col: str = "text",
             declared_odds: float = 20.0, prior_weight: float = 10.0) -> DataFrame:
    """``docs`` with ``language`` and ``confidence``, its posterior probability.

    Four kinds of evidence are multiplied: the text's likelihood under trigram models trained on
    the declared languages; the declared language itself, ``declared_odds`` times likelier to be
    right than any other; and a prior for the host. Host priors are counts of the languages that
    the texts alone suggest, smoothed with the shares of the address suffix, which are smoothed
    with those of all documents, each with the weight of ``prior_weight`` documents.

    A declared language code is a candidate for its document even if no other text has it.
    Texts stay where they are unless the priors of all hosts exceed a million numbers.
    Without a usable declaration, suffix or host, that evidence is neutral. Null and empty texts
    are decided by the other evidence. If nothing is declared anywhere, all is ``und``.
    """
    clean = lambda c: F.lower(F.trim(c.cast("string")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(f"`{text_col}`").alias("text"), clean(declared).alias("declared"),
                       clean(host).alias("host"), (clean(suffix) if suffix is not None else F.lit(None).cast("string")).alias("suffix"))
    languages, model, small = text_model(rows, "declared")
    scored = rows.withColumn("evidence", text_evidence(F.col("text"), F.col("declared"), languages, model, small)).drop("text")
    names = F.array(*map(F.lit, languages), F.col("declared"))

    best = F.array_position("evidence", F.array_max("evidence")).cast("int") - 1
    counts = scored.select("host", "suffix", best.alias("k")).groupBy("host", "suffix", "k").agg(F.count("*").alias("n"))
    priors = small_side(stored(_smoothed_priors(counts, len(languages) + 1, prior_weight), "priors"), values=F.size("prior"))
    agrees = F.transform(names, lambda x: F.when(x == F.col("declared"), F.log(F.lit(declared_odds))).otherwise(0.0))
    logs = F.zip_with(F.zip_with("evidence", agrees, lambda x, y: x + y), "prior", lambda x, y: x + y)
    top = F.array_max("posterior")
    joined = scored.join(priors, scored["host"].eqNullSafe(priors["host_key"]) & scored["suffix"].eqNullSafe(priors["suffix_key"]))
    taken = [c for c in docs.columns if c not in ("language", "confidence")]
    return (joined.withColumn("posterior", logs)
            .withColumn("language", F.element_at(names, F.array_position("posterior", top).cast("int")))
            .withColumn("confidence", 1 / F.aggregate("posterior", F.lit(0.0), lambda s, x: s + F.exp(x - top)))
            .select(*[F.col("doc")[c].alias(c) for c in taken], "language", "confidence"))


def _smoothed_priors(counts: DataFrame, n: int, weight: float) -> DataFrame:
    """Log priors per host and suffix from counts per host, suffix and language number ``k``."""
    def shares(keys: list[str]) -> DataFrame:
        sums = [F.sum(F.when(F.col("k") == i, F.col("n")).otherwise(0)) for i in range(n)]
        return counts.groupBy(*keys).agg(F.array(*sums).alias("counts"))

    def smooth(of: Column, parent: Column) -> Column:
        total = F.aggregate(of, F.lit(0).cast("long"), lambda s, x: s + x)
        return F.zip_with(of, parent, lambda x, p: (x + weight * p) / (total + weight))

    overall = shares([]).select(smooth(F.col("counts"), F.array_repeat(F.lit(1.0 / n), n)).alias("overall"))
    by_suffix = shares(["suffix"]).crossJoin(F.broadcast(overall)).select(  # one row
        F.col("suffix").alias("parent"), F.when(F.col("suffix").isNull(), F.col("overall")).otherwise(smooth(F.col("counts"), F.col("overall"))).alias("suffix_prior"))
    by_host = shares(["host", "suffix"])
    prior = F.when(F.col("host").isNull(), F.col("suffix_prior")).otherwise(smooth(F.col("counts"), F.col("suffix_prior")))
    return by_host.join(by_suffix, by_host["suffix"].eqNullSafe(by_suffix["parent"])).select(
        F.col("host").alias("host_key"), F.col("suffix").alias("suffix_key"), F.transform(prior, lambda p: F.log(p)).alias("prior"))


def accepted(min_confidence: float = 0.5) -> Column:
    """Whether an identified row has a known language of at least ``min_confidence``."""
    return (F.col("language") != UNKNOWN) & (F.col("confidence") >= min_confidence)
