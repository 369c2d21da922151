"""Notice and reply parsing checked row by row against plain-Python models over whole tables."""

import json
import os
import re

import pytest

from loglens.operators import analysis, notices
from loglens.sources import tables
from tests import python_model_ingest as ref
from tests.conftest import data_root

NOTICE_FIELDS = {"incident_id": str, "service": str, "severity": str}
REPLY_FIELDS = {"summary": "s", "root_cause": "s", "mitigation_steps": "l", "confidence": "n", "debugging_queries": "l"}


def bind_loose(doc, fields):
    """Later spellings win; None when a value has the wrong JSON type."""
    out = {name: None for name in fields}
    for key, value in doc:
        norm = key.replace("_", "").lower()
        for name, kind in fields.items():
            if name.replace("_", "") != norm:
                continue
            if value is None:
                out[name] = None
                continue
            if kind in (str, "s") and not isinstance(value, str):
                return None
            if kind == "n" and (isinstance(value, bool) or not isinstance(value, (int, float))):
                return None
            if kind == "l" and (not isinstance(value, list) or isinstance(value, ref.Obj)
                                or not all(v is None or isinstance(v, str) for v in value)):
                return None
            out[name] = value
    return out


def notice_model(body):
    payload = ref.payload_of(body)
    if payload is None:
        return "Invalid Pub/Sub message format.", None
    doc = ref.strict_json(payload)
    if not isinstance(doc, ref.Obj):
        return "Invalid incident payload", None
    fields = bind_loose(doc, NOTICE_FIELDS)
    if fields is None:
        return "Invalid incident payload", None
    if not fields["incident_id"]:
        return "Missing incident_id", fields
    return None, fields


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_notices_match_python_model(spark, extract):
    parsed = notices.parse_incident_notices(tables.incident_push_requests(spark, os.path.join(data_root(), extract)))
    bad = []
    for r in parsed.collect():
        reason, fields = notice_model(r.body)
        got = (r.reason, r.incident_id, r.service, r.severity)
        want = (reason,) + ((fields["incident_id"], fields["service"], fields["severity"]) if fields else (None,) * 3)
        if got != want:
            bad.append((r.request_id, want, got))
    assert not bad, bad[:5]


def strip_fences(text):
    t = text.strip()
    t = t[7:] if t.startswith("```json") else t
    t = t[3:] if t.startswith("```") else t
    t = t[:-3] if t.endswith("```") else t
    return t.strip()


def reply_model(text, error):
    if error is not None:
        return "PENDING", None
    if text is None:
        return "FAILED", None
    doc = ref.strict_json(strip_fences(text))
    if not isinstance(doc, ref.Obj):
        return "FAILED", None
    fields = bind_loose(doc, REPLY_FIELDS)
    if fields is None:
        return "FAILED", None
    return "COMPLETED", (fields["summary"] or "", fields["root_cause"] or "", fields["mitigation_steps"] or [],
                         float(fields["confidence"] or 0.0), fields["debugging_queries"] or [])


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_replies_match_python_model(spark, extract):
    replies = tables.model_replies(spark, os.path.join(data_root(), extract))
    parsed = analysis.parse_replies(replies).collect()
    bad = []
    for r in parsed:
        outcome, fields = reply_model(r.reply_text, r.call_error)
        got = (r.outcome, (r.summary, r.root_cause, r.mitigation_steps, r.confidence, r.debugging_queries)
               if r.outcome == "COMPLETED" else None)
        if got != (outcome, fields):
            bad.append((r.reply_id, r.reply_text, (outcome, fields), got))
    assert not bad, bad[:3]


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_get_and_resolve_follow_the_notice_model(spark, extract):
    from loglens import jobs

    d = os.path.join(data_root(), extract)
    store = {r.id: r.ai_status for r in tables.incident_store(spark, d).select("id", "ai_status").collect()}
    valid = []
    for r in tables.incident_push_requests(spark, d).collect():
        reason, fields = notice_model(r.body)
        if reason is None:
            valid.append((r.request_id, fields["incident_id"]))
    got = sorted(r.id for r in jobs.get_incidents(spark, d).select("id").collect())
    assert got == sorted({i for _, i in valid if i in store})
    resolved = {r.request_id: (r.incident_id, r.found, r.stored_ai_status)
                for r in jobs.resolve_incident_notices(spark, d).collect()}
    assert resolved == {rid: (i, i in store, store.get(i)) for rid, i in valid}
