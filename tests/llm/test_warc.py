import base64
import hashlib
import io

import pytest
import zstandard
from pyspark.sql import functions as F

from loglens.llm import warc
from tests.llm.rows import ODD, prose

PAGES = "page_id long, url string, html string, record_type string"


def pages(spark, htmls, ids=None):
    ids = range(len(htmls)) if ids is None else ids
    return spark.createDataFrame([(i, f"https://example.org/{i} a\r\nb", h, "x") for i, h in zip(ids, htmls)], PAGES).repartition(3)


def test_round_trip_and_revisits(spark):
    htmls = [*ODD, *[f"<html>{prose(i % 7, 80)}</html>" for i in range(30)]]
    found = {r.page_id: r for r in warc.archive_round_trip(pages(spark, htmls)).collect()}
    payloads = [(h or "").encode() for h in htmls]
    last = {p: i for i, p in enumerate(payloads)}
    assert len(found) == len(htmls)
    for i, p in enumerate(payloads):
        first = last[p] == i
        digest = base64.b32encode(hashlib.sha1(p).digest()).decode()
        assert tuple(found[i]) == (i, len(p), digest, "response" if first else "revisit", None if first else last[p])


def test_payloads_are_read_back_whole(spark, tmp_path):
    htmls = ["<p>ä</p>", "", "x" * 3_000_000, "\r\n\r\n", "<p>ä</p>"]
    records = warc.read_archives(warc.write_pages(pages(spark, htmls), f"file://{tmp_path}/a", min_revisit_bytes=9)).collect()
    assert {r.record_id: bytes(r.payload).decode() for r in records if r.record_type == "response"} == {f"urn:page:{i}": h for i, h in enumerate(htmls) if i}
    assert [(r.record_id, r.refers_to, r.payload) for r in records if r.record_type == "revisit"] == [("urn:page:0", "urn:page:4", None)]


def test_null_and_repeated_ids(spark):
    found = warc.archive_round_trip(pages(spark, ["a", "a", "a", "b"], ids=[None, 4, 4, None])).collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to) for r in found) == [
        ("4", "response", None), ("4", "response", None), ("None", "response", None), ("None", "revisit", 4)]
    assert warc.archive_round_trip(pages(spark, [])).collect() == []


def archive(records, dictionary=b"some text that helps", packed=True):
    data = zstandard.ZstdCompressor().compress(dictionary) if packed else dictionary
    c = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    return (0x184D2A5D).to_bytes(4, "little") + len(data).to_bytes(4, "little") + data + b"".join(c.compress(r) for r in records)


@pytest.mark.parametrize("packed", [True, False])
def test_dictionary_may_be_stored_either_way(packed):
    records = [b"one", b"two" * 100, b""]
    assert list(warc.read_frames(io.BytesIO(archive(records, packed=packed)))) == records


def test_damaged_archives_and_records_are_reported():
    good = warc.build_record("urn:page:1", "http://a/", b"text", None, "2026-01-01T00:00:00Z")
    assert warc.parse_record(good)["error"] is None
    for bad, why in [(good[:-1], "length"), (good.replace(b"WARC-Date", b"X-Date"), "missing warc-date"), (good[5:], "no WARC header"),
                     (good.replace(b"text\r\n\r\n", b"tent\r\n\r\n"), "digest"), (good.replace(b"Length: 4", b"Length: 5"), "HTTP Content-Length"), (b"", "no WARC header")]:
        assert why in warc.parse_record(bad)["error"]
    whole = archive([b"one", b"two"])
    assert list(warc.read_frames(io.BytesIO(whole[:-3]))) == [b"one", None]
    assert list(warc.read_frames(io.BytesIO(whole + b"noise"))) == [b"one", b"two", None]


def test_archives_are_read_by_as_many_tasks(spark, tmp_path):
    written = [warc.write_pages(pages(spark, [prose(i, 30)]), f"file://{tmp_path}/{i}") for i in range(4)]
    archives = written[0].union(written[1]).union(written[2]).union(written[3])
    tasks = warc.read_archives(archives).withColumn("task", F.spark_partition_id()).groupBy("task").agg(F.countDistinct("archive").alias("n")).collect()
    assert len(tasks) == 4 and {t.n for t in tasks} == {1}
