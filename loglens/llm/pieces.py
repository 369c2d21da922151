"""SentencePiece encoding and decoding with numpy: the most probable pieces of each word, many words at once."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import list_array

#: A word with the blanks before it, or the blanks at the end of a text. No piece crosses such words.
WORD = re.compile(r" *[^ ]+| +")
#: Characters of text that are encoded together, and characters of words that advance together.
BLOCK, LANE = 1 << 20, 1 << 15
_BASE = np.uint64(0x9E3779B97F4A7C15)


class PieceTable:
    """The pieces of a model with byte fallback, sorted by a 64-bit hash of their characters.

    Blanks stand for themselves, so a literal U+2581 in a text is spelled in bytes and survives.
    Scores of a unigram model are log probabilities. Those of a BPE model are merge ranks, which
    become log probabilities by Zipf's law.
    """

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        normal = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        byte_ids = {int(names[i][3:-1], 16): i for i in range(n) if model.is_byte(i)}
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        self.byte_ids = np.array([byte_ids[b] for b in range(256)], np.int32)
        texts = [names[i].replace("▁", " ") for i in normal]
        scores = np.array([model.get_score(i) for i in normal])
        if (scores == np.round(scores)).all():
            scores = -np.log1p(-scores) - np.log(np.log(len(scores)) + 0.5772)
        self.longest = max(map(len, texts))
        codes = np.zeros((len(texts), self.longest), np.uint32)
        for row, text in zip(codes, texts):
            row[:len(text)] = [ord(c) for c in text]
        lengths = np.array([len(t) for t in texts])
        keys = np.array([_prefix_hashes(codes[i:i + 1, :k])[0, k] for i, k in enumerate(lengths)])
        order = np.argsort(keys)
        self.keys, self.codes, self.lengths = keys[order], codes[order], lengths[order]
        self.first_bits = np.zeros(1 << 20, bool)
        self.first_bits[self.keys >> np.uint64(44)] = True
        self.ids, self.scores = np.array(normal, np.int32)[order], scores[order].astype(np.float32)
        self.missing = np.float32(scores.min() - 10)
        spelled = [b""] * n
        for i, text in zip(normal, texts):
            spelled[i] = text.encode()
        for b, i in byte_ids.items():
            spelled[i] = bytes([b])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_lengths = np.array([len(s) for s in spelled])
        self.spelled_starts = np.cumsum(self.spelled_lengths) - self.spelled_lengths


@lru_cache(maxsize=2)
def piece_table(model_file: str) -> PieceTable:
    return PieceTable(model_file)


def _prefix_hashes(chars: np.ndarray) -> np.ndarray:
    hashes = np.zeros((chars.shape[0], chars.shape[1] + 1), np.uint64)
    for i in range(chars.shape[1]):
        hashes[:, i + 1] = hashes[:, i] * _BASE + chars[:, i] + np.uint64(1)
    return hashes


def best_pieces(chars: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """The most probable pieces of words of equal length, one word per row of ``chars``.

    Returns an array like ``chars`` with a piece id at each character that ends a piece, -1 where
    that is a character without a piece and -2 elsewhere, and the words' log probabilities. Of
    equally probable spellings the one with the shorter last piece wins.
    """
    words, n = chars.shape
    longest = min(n, table.longest)
    hashes = _prefix_hashes(chars)
    scores = np.full((words, n + 1, longest), -np.inf, np.float32)
    ids = np.full((words, n + 1, longest), -1, np.int32)
    scores[:, 1:, 0] = table.missing
    power = np.ones(1, np.uint64)
    for k in range(1, longest + 1):
        power *= _BASE
        keys = hashes[:, k:] - hashes[:, :-k] * power
        row, start = np.nonzero(table.first_bits[keys >> np.uint64(44)])
        found = keys[row, start]
        piece = np.minimum(np.searchsorted(table.keys, found), len(table.keys) - 1)
        hit = (table.keys[piece] == found) & (table.lengths[piece] == k)
        row, start, piece = row[hit], start[hit], piece[hit]
        same = (np.lib.stride_tricks.sliding_window_view(chars, k, axis=1)[row, start] == table.codes[piece, :k]).all(axis=1)
        row, end, piece = row[same], start[same] + k, piece[same]
        scores[row, end, k - 1] = table.scores[piece]
        ids[row, end, k - 1] = table.ids[piece]
    best = np.zeros((words, n + 1), np.float32)
    back = np.zeros((words, n + 1), np.int32)
    lanes = np.arange(words)
    for j in range(1, n + 1):
        k = min(j, longest)
        reached = best[:, j - k:j][:, ::-1] + scores[:, j, :k]
        back[:, j] = reached.argmax(axis=1)
        best[:, j] = reached[lanes, back[:, j]]
    out = np.full((words, n), -2, np.int32)
    end = np.full(words, n)
    while lanes.size:
        step = back[lanes, end]
        out[lanes, end - 1] = ids[lanes, end, step]
        end = end - step - 1
        lanes, end = lanes[end > 0], end[end > 0]
    return out, best[:, n]


def _spell(ids: np.ndarray, chars: np.ndarray, counts: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Replace each -1 by the byte pieces of its character; ``counts`` are the pieces of each word."""
    missing = np.flatnonzero(ids == -1)
    if not missing.size:
        return ids, counts
    spelled = [chr(c).encode() for c in chars[missing]]
    extra = np.ones(len(ids), np.int64)
    extra[missing] = [len(s) for s in spelled]
    out = np.repeat(ids, extra)
    out[out == -1] = table.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    total = np.concatenate([[0], np.cumsum(extra)])
    ends = np.cumsum(counts)
    return out, total[ends] - total[ends - counts]


def _gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of the ranges that begin at ``starts`` and have ``counts`` members, one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def encode_block(texts: list[str], table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, one after the other, and the number of ids of each text."""
    seen: dict[str, int] = {}
    found = [[seen.setdefault(w, len(seen)) for w in WORD.findall(" " + t)] if t else [] for t in texts]
    words = list(seen)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    offsets = np.cumsum(lengths) - lengths
    ids, counts = [], np.zeros(len(words), np.int64)
    at = 0
    while at < len(order):
        n = lengths[order[at]]
        end = min(int(np.searchsorted(lengths[order], n, side="right")), at + max(1, LANE // int(n)))
        lane = order[at:end]
        chars = codes[offsets[lane][:, None] + np.arange(n)]
        pieces, _ = best_pieces(chars, table)
        used = pieces != -2
        own, counts[lane] = _spell(pieces[used], chars[used], used.sum(axis=1), table)
        ids.append(own)
        at = end
    flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
    starts = np.zeros(len(words), np.int64)
    starts[order] = np.cumsum(counts[order]) - counts[order]
    index = np.fromiter((w for text in found for w in text), np.int64)
    totals = np.array([counts[text].sum() if text else 0 for text in found], np.int64)
    return flat[_gather(starts[index], counts[index])], totals


def decode_ids(ids: np.ndarray, counts: np.ndarray, table: PieceTable) -> list[str]:
    """The texts whose piece ids follow each other in ``ids``; unmappable bytes become U+FFFD."""
    sizes = table.spelled_lengths[ids]
    data = table.spelled[_gather(table.spelled_starts[ids], sizes)].tobytes()
    total = np.concatenate([[0], np.cumsum(sizes)])
    ends = total[np.cumsum(counts)]
    starts = total[np.cumsum(counts) - counts]
    return [data[s:e].decode("utf-8", "replace").removeprefix(" ") for s, e in zip(starts.tolist(), ends.tolist())]


def _blocks(texts: Iterable[str]):
    block, held = [], 0
    for text in texts:
        block.append(text)
        held += len(text)
        if held >= BLOCK:
            yield block
            block, held = [], 0
    if block:
        yield block


def _lists(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.ListArray:
    return list_array(np.concatenate([np.empty(0, np.int32), *[ids for ids, _ in parts]]), np.concatenate([np.empty(0, np.int64), *[n for _, n in parts]]))


def encode(text: Column, model_file: str) -> Column:
    """Piece ids of a text: an array of ints, empty for a null or empty text."""
    def run(texts: pa.Array) -> pa.Array:
        table = piece_table(model_file)
        return _lists([encode_block(block, table) for block in _blocks(t.as_py() or "" for t in texts)])

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text of an array of piece ids; null counts as empty, control pieces have no text."""
    def run(lists: pa.Array) -> pa.Array:
        table = piece_table(model_file)
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        counts = np.array([len(x) if x.is_valid else 0 for x in lists], np.int64)
        return pa.array(decode_ids(flat, counts, table), pa.string())

    return F.arrow_udf(run, "string")(ids)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, its ``token_ids``, their number, and whether decoding them gives the text back.

    Null texts count as empty. Ids may be null or repeated; other columns are ignored.
    """
    def run(texts: pa.Array) -> pa.Array:
        table, parts, restored = piece_table(model_file), [], []
        for block in _blocks(t.as_py() or "" for t in texts):
            parts.append(encode_block(block, table))
            restored += [a == b for a, b in zip(decode_ids(*parts[-1], table), block)]
        return pa.StructArray.from_arrays([_lists(parts), pa.array(restored, pa.bool_())], ["token_ids", "restored"])

    coded = F.arrow_udf(run, "struct<token_ids:array<int>,restored:boolean>")(F.col(f"`{text_col}`"))
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), coded.alias("coded")).select(
        "doc_id", "coded.token_ids", F.size("coded.token_ids").alias("n_tokens"), "coded.restored")
