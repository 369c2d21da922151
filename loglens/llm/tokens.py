"""Token counts per field and section of a document, from one encoding of the whole document."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import BLANK, list_array

#: How text is split before byte pairs are merged, as the rank files of byte-level vocabularies expect.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that the pattern's engine might not get through: it goes back over a run character by character.
LONG_BLANKS = re.compile(f"[{BLANK}]{{1000,}}")
RULES = ("first", "last", "largest")


@lru_cache(maxsize=2)
def encoding(rank_file: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A byte-pair encoding from a rank file, and the bytes of each of its tokens."""
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def encode(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The text's token ids, with long runs of white space split off by hand.

    The pattern makes one piece of such a run, but leaves its last character to a word that follows.
    """
    ids, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoder.encode_ordinary(text[at:run.start()]) + encoder._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoder.encode_ordinary(text[at:])


def token_spans(text: str, rank_file: str) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end character of each token; a part of a character spans that character."""
    encoder, sizes = encoding(rank_file)
    ends = np.cumsum(sizes[np.array(encode(encoder, text), np.int64)])
    starts = np.concatenate([[0], ends[:-1]])[:len(ends)]
    character = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)
    return character[starts] - 1, character[ends - 1]


def count_by_section(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, given the sections' first characters in ascending order.

    A token that crosses boundaries belongs to the section of its ``first`` or ``last`` character,
    or to that with the ``largest`` part of it, the earliest of equals.
    """
    first = np.searchsorted(sections, starts, side="right") - 1
    last = np.searchsorted(sections, ends - 1, side="right") - 1
    owner = last if rule == "last" else first
    if rule == "largest":
        for i in np.flatnonzero(first != last):
            bounds = np.concatenate([[starts[i]], sections[first[i] + 1:last[i] + 1], [ends[i]]])
            owner[i] = first[i] + np.diff(bounds).argmax()
    return np.bincount(owner, minlength=len(sections))


def section_tokens(docs: DataFrame, rank_file: str, fields: tuple[str, ...] = ("text",), rule: str = "first", id_col: str = "doc_id") -> DataFrame:
    """Tokens of every line of every field: columns ``doc_id, field, section, n_chars, n_tokens``.

    The fields are joined by line feeds and encoded once, so the counts of a document add up to
    the tokens of the whole. A section is a line with its line feed, numbered from 0 in its field.
    Null fields count as empty, and an empty field has one empty section. Rows with null or
    repeated ids are counted like others. Texts of any length are encoded whole, long runs of white space included.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(*columns: pa.Array) -> pa.Array:
        field, section, chars, tokens, rows = [], [], [], [], []
        for values in zip(*(c.to_pylist() for c in columns)):
            texts = [v or "" for v in values]
            whole = "\n".join(texts)
            sections = np.array([0] + [m.end() for m in re.finditer("\n", whole)])
            per_field = [t.count("\n") + 1 for t in texts]
            spans = token_spans(whole, rank_file) if whole else (np.empty(0, np.int64),) * 2
            tokens.append(count_by_section(*spans, sections, rule))
            chars.append(np.diff(sections, append=len(whole)))
            field.append(np.repeat(np.arange(len(texts)), per_field))
            section.append(np.concatenate([np.arange(n) for n in per_field]))
            rows.append(len(sections))
        flat = [pa.array(np.concatenate(x).astype(np.int32)) if x else pa.array([], pa.int32()) for x in (field, section, chars, tokens)]
        return list_array(pa.StructArray.from_arrays(flat, ["field", "section", "n_chars", "n_tokens"]), np.array(rows, np.int64))

    counts = F.arrow_udf(count, "array<struct<field:int,section:int,n_chars:int,n_tokens:int>>")(*[F.col(f"`{f}`").cast("string") for f in fields])
    return (docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.inline(counts))
            .withColumn("field", F.element_at(F.array(*map(F.lit, fields)), F.col("field") + 1)))
