import base64
import datetime as dt
import json
import os

import pytest

from pyspark.sql import functions as F

from loglens import schemas
from loglens.operators import ingest
from loglens.plans.ingest import run_ingest
from loglens.sources import tables
from tests import python_model_ingest as ref
from tests.conftest import data_root


def envelope(payload: str | bytes | None, **message) -> str:
    if payload is not None:
        raw = payload if isinstance(payload, bytes) else payload.encode("utf-8")
        message["data"] = base64.b64encode(raw).decode("ascii")
    return json.dumps({"message": message, "subscription": "made-up-for-tests"})


def requests_df(spark, bodies):
    ts = dt.datetime(2026, 5, 6, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, ts, b) for i, b in enumerate(bodies)],
                                 "request_id long, received_at timestamp, body string")


def test_envelope_failures(spark):
    bodies = ['{"subscription": "s"}', '{"message": {"data": 5}}', '{"message": {"data": "@@@@"}}',
              '{"message": {"data": "aGVsbG8"}}', "not json", "null", envelope("{}", messageId="m1"),
              '{"message": {"data": ""}}']
    out = ingest.decode_envelopes(requests_df(spark, bodies)).orderBy("request_id").collect()
    assert [r.reason is None for r in out] == [False] * 6 + [True, True]
    assert out[6].message_id == "m1" and out[6].payload == "{}" and out[7].payload == ""


def test_invalid_utf8_is_replaced(spark):
    out = ingest.decode_envelopes(requests_df(spark, [envelope(b'{"m": "a\xffb"}')])).first()
    assert out.payload == '{"m": "a�b"}'


def test_loose_binding_and_types(spark):
    payloads = ['{"latency_ms": 5}', '{"latencyMs": 6}', '{"LATENCYMS": 7}', '{"latencyMs": "12"}',
                '{"latency_ms": 1, "latencyMs": 2}', '{"latencyMs": 2, "latency_ms": 1}', "[1]", "null",
                '{"ts": "x", "ts": "y"}', '{"service": "a", "extra": {"nested": [1, 2]}, "errorSignature": "abc"}',
                '{"latencyMs": 1.0}', '{"a": 1', '{"a": 1} trailing', '{"a": 1}  \n']
    df = requests_df(spark, [envelope(p) for p in payloads])
    out = ingest.parse_log_payloads(ingest.decode_envelopes(df)).orderBy("request_id").collect()
    assert [r.ok for r in out] == [True, True, True, False, True, True, False, False, False, True, False, False,
                                   False, True]
    assert [r.latency_ms for r in out[:3]] == [5, 6, 7]
    assert out[4].latency_ms == 2 and out[5].latency_ms == 1


def test_validation_order(spark):
    payloads = [json.dumps({"message": "m"}), json.dumps({"ts": "2026-05-06T00:00:00Z", "service": "\t", "message": "m"}),
                json.dumps({"ts": "2026-05-06T00:00:00Z", "service": "s", "message": "  "}),
                json.dumps({"ts": "0001-01-01T00:00:00", "service": "s", "message": "m"}),
                json.dumps({"ts": "2026-05-06T00:00:00Z", "service": "s", "message": "m"})]
    logs, rejects = ingest.ingest(requests_df(spark, [envelope(p) for p in payloads]))
    reasons = {r.request_id: r.reason for r in rejects.collect()}
    assert reasons == {0: ingest.MISSING_TS, 1: ingest.MISSING_SERVICE, 2: ingest.MISSING_MESSAGE, 3: ingest.MISSING_TS}
    assert logs.count() == 1


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_ingest_matches_python_model_on_every_message(spark, extract):
    requests = tables.log_push_requests(spark, os.path.join(data_root(), extract))
    judged = ingest.judge_messages(requests)
    rows = judged.select("request_id", "body", "reason", F.unix_micros("ts").alias("us"), "service", "message",
                         "latency_ms", "status_code").collect()
    mismatches = []
    for r in rows:
        reason, fields = ref.judge(r.body)
        if reason != r.reason:
            mismatches.append((r.request_id, reason, r.reason))
            continue
        if fields is not None:
            us = int((fields["ts"] - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
            got = (r.us, r.service, r.message, r.latency_ms, r.status_code)
            want = (us, fields["service"], fields["message"], fields["latency_ms"], fields["status_code"])
            if got != want:
                mismatches.append((r.request_id, want, got))
    assert not mismatches, mismatches[:5]


def test_valid_plus_rejected_equals_input(spark, sf001):
    requests = tables.log_push_requests(spark, sf001)
    logs, rejects = ingest.ingest(requests)
    assert logs.count() + rejects.count() == requests.count()
    signed = logs.select("message", "error_signature").limit(200).collect()
    assert all(r.error_signature == ref.signature(r.message) for r in signed)


def test_text_messages_ingest_like_the_table(spark, sf0001, tmp_path):
    from loglens.sources.messages import read_messages

    requests = tables.log_push_requests(spark, sf0001)
    requests.select("body").write.text(str(tmp_path / "lines"))
    from_text = read_messages(spark, str(tmp_path / "lines"), fmt="text")
    logs_text, rejects_text = ingest.ingest(from_text)
    logs_table, rejects_table = ingest.ingest(requests)
    assert sorted(map(tuple, logs_text.collect())) == sorted(map(tuple, logs_table.collect()))
    assert rejects_text.count() == rejects_table.count()
    streamed = read_messages(spark, str(tmp_path / "lines"), stream=True, fmt="text")
    assert streamed.isStreaming and streamed.columns == ["request_id", "received_at", "body"]


def test_bare_messages_need_no_envelope(spark, tmp_path):
    """Made-up messages as pulled from a topic: the body is the log's own JSON."""
    bodies = ['{"ts": "2026-05-06T12:00:00Z", "service": "s", "message": "took 5 ms"}', '{"message": {"data": "%%%"}, "subscription": "x"}',
              '{"subscription": "x"}', '{"ts": "yesterday", "service": "s", "message": "m"}', "no json", "", None]
    requests = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], schemas.PUSH_REQUEST_SCHEMA)
    judged = {r.request_id: r for r in run_ingest(requests, str(tmp_path / "logs"), str(tmp_path / "rejects"), enveloped=False).collect()}
    bad = ingest.PAYLOAD_REASON
    assert [judged[i].reason for i in range(7)] == [None, bad, ingest.MISSING_TS, bad, bad, bad, bad]
    assert (judged[0].service, judged[0].body, str(judged[0].log_date)) == ("s", None, "2026-05-06") and len(judged[0].error_signature) == 16
    assert judged[2].service is None
    assert spark.read.parquet(str(tmp_path / "logs")).count() == 1
    assert sorted((r.request_id, r.body) for r in spark.read.parquet(str(tmp_path / "rejects")).collect()) == list(enumerate(bodies))[1:]
