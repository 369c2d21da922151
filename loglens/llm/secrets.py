"""Secrets in documents, found by regular expressions behind a trigram index.

Everything runs as Spark SQL expressions. Each rule's expression is analysed once for the
trigrams that any match must contain; only documents whose trigrams satisfy that condition are
searched with the expression itself.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings of a part of an expression that are listed before the part is given up as too varied.
SPELLINGS = 64
#: Matches whose places are summed in one go.
BLOCK = 128
SPANS = "array<struct<start:int,rank:int,end:int,chars:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``min_chars`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


#: A run of 32 hex digits or more, and a key of 16 characters or more, are matched as such: the
#: expression takes a whole run of characters, so that a shorter one cannot hide a longer one.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _spellings(node: tuple) -> set[str] | None:
    """All lower-case texts that a part of an expression can match; None if they are too many."""
    op, value = node
    if op is ops.LITERAL:
        return {chr(value).lower()}
    if op is ops.IN:
        found: set[str] = set()
        for kind, x in value:
            if kind is ops.LITERAL:
                found.add(chr(x).lower())
            elif kind is ops.RANGE and x[1] - x[0] < 8:
                found |= {chr(c).lower() for c in range(x[0], x[1] + 1)}
            else:
                return None
        return found if len(found) <= 8 else None
    if op is ops.SUBPATTERN:
        return _joined([_spellings(n) for n in value[3]])
    if op is ops.BRANCH:
        parts = [_joined([_spellings(n) for n in branch]) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if op is ops.MAX_REPEAT and value[1] is not ops.MAXREPEAT and value[1] <= 8:
        once = _joined([_spellings(n) for n in value[2]])
        times = [_joined([once] * n) for n in range(value[0], value[1] + 1)]
        return None if None in times else set().union(*times)
    return {""} if op is ops.AT else None


def _joined(parts: list[set[str] | None]) -> set[str] | None:
    out = {""}
    for part in parts:
        if part is None or len(out) * len(part) > SPELLINGS:
            return None
        out = {a + b for a, b in itertools.product(out, part)}
    return out


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """The condition that the lower-case trigrams of a matching text meet.

    Every element must hold, and holds if all trigrams of one of its sets occur. An empty list
    means that no trigram is certain, so that the rule has to search every text.
    """
    query, run = [], {""}

    def close() -> None:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in sets:
            query.append({s for s in sets if not any(t < s for t in sets)})

    for node in parser.parse(pattern):
        part = _spellings(node)
        longer = None if part is None else _joined([run, part])
        if longer is None:
            close()
        run = longer or part or {""}
    close()
    return query


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index of the given lower-case trigrams: one row per trigram and document that holds it."""
    text = F.lower(F.col(f"`{text_col}`"))
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select(F.col(f"`{id_col}`").alias("posted_id"), F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Intersect postings: for each document that any indexed rule may match, the kinds of these rules."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    queries = {kind: query for kind, query in queries.items() if query}
    trigrams = sorted({t for query in queries.values() for sets in query for s in sets for t in s})
    if not trigrams:
        return docs.select(F.col(f"`{id_col}`").alias("posted_id"), F.array().cast("array<string>").alias("kinds")).limit(0)
    held = trigram_postings(docs, trigrams, id_col, text_col).groupBy("posted_id").agg(F.collect_set("trigram").alias("held"))

    def holds(query: list[set[frozenset[str]]]) -> Column:
        every = lambda s: F.size(F.array_except(F.array(*map(F.lit, sorted(s))), "held")) == 0
        return reduce(Column.__and__, [reduce(Column.__or__, map(every, sorted(sets, key=sorted))) for sets in query])

    kinds = F.array_compact(F.array(*[F.when(holds(query), F.lit(kind)) for kind, query in queries.items()]))
    return held.select("posted_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Leftmost non-overlapping matches as structs of start, rank and end, in characters from 0."""
    pattern = F.lit(rule.pattern)
    matches, groups = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group))
    gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches))
    parts = F.zip_with(gaps, F.zip_with(matches, groups, lambda m, g: F.struct(F.length(m).alias("match"), F.length(g).alias("group"))),
                       lambda gap, m: F.struct(F.length(gap).alias("gap"), m["match"].alias("match"), m["group"].alias("group")))

    def placed(parts: Column) -> Column:
        """Spans of all parts. Places are summed block by block, as one long running list would be copied for each match."""
        blocks = F.transform(F.sequence(F.lit(0), (F.size(parts) / BLOCK).cast("int")), lambda b: F.slice(parts, b * BLOCK + 1, F.lit(BLOCK)))
        return _with(blocks, lambda held: _with(
            F.transform(held, lambda block: F.aggregate(block, F.lit(0), lambda s, p: s + p["gap"] + p["match"])),
            lambda sizes: F.flatten(F.transform(held, lambda block, i: within(block, F.aggregate(F.slice(sizes, F.lit(1), i), F.lit(0), lambda s, n: s + n))))))

    def within(block: Column, first: Column) -> Column:
        start = F.struct(first.alias("at"), F.array().cast(SPANS).alias("found"))
        return F.aggregate(block, start, step, lambda s: s["found"])

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + part["match"]
        new = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["group"].alias("chars"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(new)).alias("found"))

    return F.filter(_with(parts, placed), lambda s: s["chars"] >= rule.min_chars)


def find_secrets(docs: DataFrame, more_rules: tuple[Rule, ...] = MORE_RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of each document: counts and places of the base kinds, and the places of all kinds.

    ``spans`` lists ``kind:start:end`` by start, then by the order of the rules, joined by commas;
    characters count from 0 and the end is exclusive. ``base_sha256`` is the hash of the same list
    of the base kinds alone. Null texts count as empty, whose lists are empty. Null and repeated
    ids are carried through, and other columns are ignored. Very long texts are searched whole, in
    time that grows about as their length and number of matches.
    """
    rules = BASE_RULES + tuple(more_rules)
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    found = rows.join(candidates(rows, rules), F.col("doc_id").eqNullSafe(F.col("posted_id")), "left")
    none = F.array().cast(SPANS)
    by_rule = []
    for rank, rule in enumerate(rules):
        searched = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        by_rule.append(F.when(searched & F.col("text").rlike(rule.pattern), _spans(F.col("text"), rule, rank)).otherwise(none).alias(rule.kind))
    found = found.select("doc_id", *by_rule)

    def listed(kinds: list[str]) -> Column:
        names = F.array(*[F.lit(r.kind) for r in rules])
        spans = F.array_sort(F.concat(*[F.col(k) for k in kinds]))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")

    base = [r.kind for r in BASE_RULES]
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed([r.kind for r in rules]).alias("spans"))
