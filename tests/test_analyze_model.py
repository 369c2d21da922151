"""The analysis job's stored state, checked against the outcome rules applied in plain Python."""

import os

import pytest

from loglens import jobs
from loglens.sources import tables
from tests.conftest import data_root
from tests.test_parsers_python_model import reply_model


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_analyze_incidents_follows_outcome_rules(spark, extract):
    d = os.path.join(data_root(), extract)
    store = {r.id: r.asDict() for r in tables.incident_store(spark, d).collect()}
    pending = {i for i, r in store.items() if r["ai_status"] == "PENDING"}
    replies = sorted(tables.model_replies(spark, d).collect(), key=lambda r: (r.requested_at, r.reply_id))
    expected = {i: dict(r) for i, r in store.items()}
    for rep in replies:
        if rep.incident_id not in pending:
            continue
        outcome, fields = reply_model(rep.reply_text, rep.call_error)
        doc = expected[rep.incident_id]
        if outcome == "PENDING":
            continue
        doc["ai_status"], doc["updated_at"] = outcome, rep.requested_at
        if outcome == "COMPLETED":
            (doc["ai_summary"], doc["ai_root_cause"], doc["ai_steps"], doc["confidence"],
             doc["debugging_queries"]) = fields
        else:
            doc["ai_raw_response"] = rep.reply_text
    got = {r.id: r.asDict() for r in jobs.analyze_incidents(spark, d).collect()}
    assert got.keys() == expected.keys()
    diffs = [(i, k, expected[i][k], got[i][k]) for i in got for k in got[i] if got[i][k] != expected[i][k]]
    assert not diffs, diffs[:5]
