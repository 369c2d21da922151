"""Binding JSON object text to a fixed set of fields.

Keys match a field ignoring case and underscores, so ``latency_ms``, ``latencyMs``
and ``LATENCYMS`` all bind to ``latency_ms``. When several spellings of one field
occur, the one written later in the text wins. Unknown keys are ignored. The text
must be one JSON object without an exactly repeated key, and every bound value must
have its field's JSON type (or be null); otherwise binding fails as a whole.

Everything runs as JVM expressions: ``try_parse_json`` builds a VARIANT, which is
viewed as ``map<string, variant>`` so that each value's JSON type can be checked
with ``schema_of_variant``. The per-field expressions are written as SQL text, so
building the plan takes a few calls into the JVM instead of thousands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.plan import projection_barrier

STRING = "string"
INTEGER = "integer"
NUMBER = "number"
STRING_ARRAY = "string_array"

_INTEGER_TYPES = "'BIGINT', 'INT', 'SMALLINT', 'TINYINT'"

_TYPE_CHECKS = {
    STRING: "{t} = 'STRING'",
    INTEGER: "{t} IN (" + _INTEGER_TYPES + ")",
    NUMBER: "({t} IN (" + _INTEGER_TYPES + ", 'DOUBLE', 'FLOAT') OR startswith({t}, 'DECIMAL'))",
    STRING_ARRAY: "{t} IN ('ARRAY<STRING>', 'ARRAY<VOID>')",
}
_VALUE_TYPES = {STRING: "string", INTEGER: "bigint", NUMBER: "double", STRING_ARRAY: "array<string>"}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _key_expr(text: str, keys: str, norm_keys: str, target: str) -> str:
    """SQL choosing the key spelling of one field: the only match, or the one written last."""
    first = f"array_position({norm_keys}, '{target}')"
    again = f"array_position(slice({norm_keys}, {first} + 1, greatest(size({norm_keys}), 1)), '{target}')"
    last_written = f"element_at(filter(json_object_keys({_quote(text)}), k -> lower(replace(k, '_', '')) = '{target}'), -1)"
    return (f"CASE WHEN {first} = 0 THEN CAST(NULL AS STRING) "
            f"WHEN {again} = 0 THEN try_element_at({keys}, CAST({first} AS INT)) "
            f"ELSE {last_written} END")


def single_json_sql(text: str) -> str:
    """SQL for the VARIANT of a text that is exactly one JSON value, else null.

    The parser ignores text after a complete value. Inside a list the value must be followed by
    a bracket or a comma, inside an object by a brace or a comma and a key; no text after the
    value satisfies both, so only a text that ends with its value parses either way.
    """
    return (f"CASE WHEN try_parse_json(concat('{{\"v\":', {text}, '}}')) IS NOT NULL "
            f"THEN try_variant_get(try_parse_json(concat('[', {text}, ']')), '$[0]', 'variant') END")


def single_json(text: Column) -> Column:
    """``single_json_sql`` for a column."""
    return F.when(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull(),
                  F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$[0]", "variant"))


def bind_object(df: DataFrame, text: str, fields: Sequence[tuple[str, str]], into: str) -> DataFrame:
    """Bind the JSON text in column ``text`` to ``fields`` (name, kind) pairs.

    Adds struct column ``into`` with ``ok`` and one member per field; when ``ok`` is
    false every member is null. The work is staged over a few projections so that the
    parsed document is built once per row and shared by all fields.
    """
    for _, kind in fields:
        if kind not in _TYPE_CHECKS:
            raise ValueError(f"unknown field kind {kind!r}")
    tmp = f"_{into}"
    m, k, nk = f"{tmp}_m", f"{tmp}_k", f"{tmp}_nk"
    # Only an object casts to a map, so a non-null map is the object check.
    staged = df.select("*", F.expr(f"try_variant_get({single_json_sql(_quote(text))}, '$', 'map<string,variant>')").alias(m))
    staged = staged.select("*", F.expr(f"map_keys({m})").alias(k),
                           F.expr(f"transform(map_keys({m}), x -> lower(replace(x, '_', '')))").alias(nk))
    raws = []
    for name, _ in fields:
        target = name.replace("_", "").lower()
        key = _key_expr(text, k, nk, target)
        raws.append(F.expr(f"CASE WHEN {m} IS NULL THEN NULL ELSE try_element_at({m}, {key}) END").alias(f"{tmp}_r_{name}"))
    staged = staged.select("*", *raws)
    checks = [f"{m} IS NOT NULL"]
    for name, kind in fields:
        t = f"schema_of_variant({tmp}_r_{name})"
        checks.append(f"coalesce({t} IS NULL OR {t} = 'VOID' OR {_TYPE_CHECKS[kind].format(t=t)}, false)")
    staged = staged.select("*", F.expr(" AND ".join(f"({c})" for c in checks)).alias(f"{tmp}_ok"))
    members = ", ".join(
        [f"{tmp}_ok AS ok"]
        + [f"CASE WHEN {tmp}_ok THEN try_variant_get({tmp}_r_{name}, '$', '{_VALUE_TYPES[kind]}') END AS {_quote(name)}"
           for name, kind in fields])
    keep = [c for c in df.columns if c != into]
    return projection_barrier(staged.select(*[F.col(_quote(c)) for c in keep], F.expr(f"struct({members})").alias(into)))
