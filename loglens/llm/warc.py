"""Zstandard-compressed WARC archives of web pages: writing, and reading with validation.

An archive starts with a skippable frame that holds a dictionary; each record follows in a frame
of its own. Archives are written and read by tasks through ``pyarrow.fs``, so the folder may be
on any storage that it knows by address.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import stored
from loglens.session import fresh_location

#: First four bytes of the frame that holds the dictionary, little-endian.
DICTIONARY_FRAME = 0x184D2A5D
#: First bytes of an ordinary Zstandard frame.
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"
CHUNK = 1 << 20

RECORD_SCHEMA = ("archive string, record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_bytes long, payload_digest string, payload binary, error string")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(record_id: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC/1.1 response or, with ``refers_to``, a revisit: the same HTTP head without the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date),
            ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)),
            ("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}"), ("Content-Type", "application/http; msgtype=response")]
    if refers_to:
        head += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    else:
        block += payload
    lines = "".join(f"{k}: {v}\r\n" for k, v in [*head, ("Content-Length", len(block))])
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n") if line)
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def parse_record(record: bytes) -> dict:
    """Fields of one decoded record; ``error`` says what is wrong with its headers or lengths, if anything."""
    out: dict = dict.fromkeys(("record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest", "payload", "error"))
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, _, fields = head.partition(b"\r\n")
    warc = _headers(fields)
    out |= {"record_id": warc.get("warc-record-id", "").strip("<>"), "record_type": warc.get("warc-type"), "target_uri": warc.get("warc-target-uri"),
            "refers_to": warc["warc-refers-to"].strip("<>") if "warc-refers-to" in warc else None}
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if not warc.get(k)]
    if version not in (b"WARC/1.0", b"WARC/1.1") or not gap:
        return out | {"error": "no WARC header"}
    if missing:
        return out | {"error": f"missing {', '.join(missing)}"}
    length = warc["content-length"]
    if not length.isascii() or not length.isdigit() or rest[int(length):] != b"\r\n\r\n":
        return out | {"error": "the block's length differs from Content-Length"}
    http, _, payload = rest[:int(length)].partition(b"\r\n\r\n")
    declared = _headers(http.partition(b"\r\n")[2]).get("content-length", "")
    if not declared.isascii() or not declared.isdigit():
        return out | {"error": "no HTTP Content-Length"}
    out |= {"payload_bytes": int(declared), "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha1:")}
    if out["record_type"] == "revisit":
        return out if out["refers_to"] else out | {"error": "a revisit without WARC-Refers-To"}
    if len(payload) != int(declared):
        return out | {"error": "the payload's length differs from the HTTP Content-Length"}
    if sha1_base32(payload) != out["payload_digest"]:
        return out | {"error": "the payload does not match its digest"}
    return out | {"payload": payload}


def make_dictionary(samples: list[bytes], size: int = 1 << 16) -> bytes:
    """A dictionary trained on the samples; too few or too uniform samples serve as they are."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size] or b"\r\n\r\n"


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_AUTO)


def write_archive(sink, records: Iterator[bytes], samples: int = 256) -> int:
    """Write records to a binary sink; the dictionary is trained on the first ``samples``. Returns their number."""
    first = list(islice(records, samples))
    dictionary = make_dictionary([r[:1 << 16] for r in first])
    packed = zstandard.ZstdCompressor().compress(dictionary)
    sink.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed)
    compressor, n = zstandard.ZstdCompressor(dict_data=_dictionary(dictionary)), 0
    for part in (first, records):
        for record in part:
            sink.write(compressor.compress(record))
            n += 1
    return n


def read_frames(source) -> Iterator[bytes | None]:
    """Decode an archive frame by frame; None stands for a damaged frame, after which reading stops."""
    head = source.read(8)
    dictionary = None
    if head[:4] == DICTIONARY_FRAME.to_bytes(4, "little"):
        data = source.read(int.from_bytes(head[4:], "little"))
        dictionary = _dictionary(zstandard.ZstdDecompressor().decompress(data) if data[:4] == ZSTD_FRAME else data)
        head = b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    data = head + source.read(CHUNK)
    while data:
        frame, parts = decompressor.decompressobj(), []
        try:
            while True:
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else source.read(CHUNK)
                if frame.eof or not data:
                    break
        except zstandard.ZstdError:
            yield None
            return
        if not frame.eof:
            yield None
            return
        yield b"".join(parts)
        data = data or source.read(CHUNK)


def write_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "2026-01-01T00:00:00Z",
                id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive every page in ``folder``, one archive per task, and return the table of archives.

    Of pages with equal payloads of at least ``min_revisit_bytes``, those with the largest id are
    stored whole and the others as revisits of it. Null payloads and addresses count as empty; a
    null id ranks below all others. Rewriting a lost task's archive gives the same content.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("rank"), F.coalesce(url_col, F.lit("")).alias("url"),
                        F.encode(F.coalesce(html_col, F.lit("")), "utf-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    held = rows.groupBy("digest").agg(F.max("rank").alias("kept"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    records = rows.join(held, "digest", "left").select(
        "id", "url", "payload",
        F.when((F.octet_length("payload") >= min_revisit_bytes) & ~F.col("rank").eqNullSafe(F.col("kept")), F.col("kept").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build() -> Iterator[bytes]:
            for batch in batches:
                for row in zip(*(c.cast(pa.string()) if i != 2 else c for i, c in enumerate(batch.columns))):
                    page, url, payload, refers_to = (x.as_py() for x in row)
                    yield build_record(f"{PAGE_ID}{'' if page is None else page}", url, payload, refers_to and PAGE_ID + refers_to, date)

        records = build()
        first = next(records, None)
        if first is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():05d}.warc.zst"
        part = f"{root}/.{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(part, compression=None) as sink:
            n = write_archive(sink, (r for some in ([first], records) for r in some))
        store.move(part, f"{root}/{name}")
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([n])], ["archive", "records"])

    return stored(records.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame, archive_col: str = "archive", with_payload: bool = True) -> DataFrame:
    """Every record of the archives that the column names, one row each, with ``error`` null where it is valid.

    Records stream through a task one at a time. A damaged frame gives one last row with an error for its archive.
    """
    columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(archive)
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as source:
                    for frame in read_frames(source):
                        row = {"archive": archive} | (dict(error="damaged frame") if frame is None else parse_record(frame))
                        if not with_payload:
                            row["payload"] = None
                        rows.append(row)
                        held += len(row.get("payload") or b"")
                        if len(rows) >= 5000 or held > 1 << 24:
                            yield _batch(rows, columns)
                            rows, held = [], 0
                yield _batch(rows, columns)

    names = archives.select(archive_col)
    return names.repartitionByRange(max(1, names.count()), archive_col).mapInArrow(read, RECORD_SCHEMA)  # about one to each task


def _batch(rows: list[dict], columns: list[str]) -> pa.RecordBatch:
    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], types.get(c, pa.string())) for c in columns], columns)


def archive_round_trip(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive the pages under the shared checkpoint folder, read the archives back and describe each page's record.

    An invalid record fails the job: what was just written must be whole.
    """
    folder = fresh_location(pages.sparkSession, "warc")
    records = read_archives(write_pages(pages, folder, min_revisit_bytes), with_payload=False)
    page = F.nullif(F.substring(F.col("record_id"), len(PAGE_ID) + 1, 40), F.lit("")).cast("long")
    return records.select(
        F.when(F.col("error").isNull(), page).otherwise(F.raise_error(F.concat("archive", F.lit(": "), "error"))).alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.substring(F.col("refers_to"), len(PAGE_ID) + 1, 40).cast("long").alias("refers_to"))
