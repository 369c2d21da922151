import os

from pyspark.sql import functions as F

from loglens import jobs
from loglens.operators import metrics, traces
from loglens.operators.detectors import latency_window_stats
from loglens.sources import tables
from tests.builders import AS_OF, at, log, logs_df
from tests.conftest import data_root


def test_reanalysis_covers_failed_incidents_and_leaves_the_rest(spark):
    d = os.path.join(data_root(), "sf0.01")
    store = {r.id: r for r in tables.incident_store(spark, d).collect()}
    failed = {i for i, r in store.items() if r.ai_status == "FAILED"}
    rows = {r.id: r for r in jobs.reanalyze_incidents(spark, d).collect()}
    assert failed and rows.keys() == failed
    assert any(r.analyzed for r in rows.values())
    for i, r in rows.items():
        assert r.found and r.previous_ai_status == "FAILED"
        if not r.analyzed:
            assert (r.ai_status, r.updated_at) == ("FAILED", store[i].updated_at)


def test_reanalysis_reports_unknown_ids(spark):
    d = os.path.join(data_root(), "sf0.01")
    known = tables.incident_store(spark, d).where("ai_status = 'COMPLETED'").first()
    rows = {r.id: r for r in jobs.reanalyze_incidents(spark, d, [known.id, "unknown", "unknown", None]).collect()}
    assert rows.keys() == {known.id, "unknown"}
    assert rows[known.id].found and rows[known.id].previous_ai_status == "COMPLETED"
    assert not rows["unknown"].found and not rows["unknown"].analyzed and rows["unknown"].ai_status is None


def test_ingest_delay_rounds_down_and_keeps_negative_delays(spark):
    rows = [("a", 1_500, 0, None), ("a", 0, 1, None), ("a", 9_000, 0, "refused"), ("b", 2_000, 0, None)]
    judged = spark.createDataFrame(rows, "service string, received long, event long, reason string").select(
        "service", F.timestamp_micros("received").alias("received_at"), F.timestamp_micros("event").alias("ts"), "reason")
    found = {r.service: tuple(r)[1:] for r in metrics.ingest_delay(judged).collect()}
    assert found == {"a": (2, -1, 1, 1, 1), "b": (1, 2, 2, 2, 2)}


def test_ingest_delay_counts_every_ingested_log(spark):
    d = os.path.join(data_root(), "sf0.001")
    assert jobs.ingest_delay(spark, d).agg(F.sum("message_count")).first()[0] == jobs.ingest_logs(spark, d).count()


def test_trace_steps_do_not_depend_on_row_order(spark):
    rows = [log(at(3), "gateway", trace_id="t"), log(at(1), "billing", "ERROR", message="card 12 refused", trace_id="t"),
            log(at(2), "cart", trace_id="t"), log(at(2), "cart", trace_id="t"), log(at(2), "cart", trace_id=""), log(at(2), "cart", trace_id="single")]
    forward, backward = (traces.trace_error_paths(logs_df(spark, r)).collect() for r in (rows, rows[::-1]))
    assert forward == backward and len(forward) == 1
    assert forward[0].services == ["gateway", "cart", "billing"]
    assert (forward[0].error_count, forward[0].first_error_step, forward[0].first_error_service) == (1, 3, "billing")


def test_approximate_p95_stays_within_its_rank_bound(spark):
    values = [(i * 7919) % 20011 for i in range(20000)]
    logs = logs_df(spark, [log(at(1), latency_ms=v) for v in values])
    row = latency_window_stats(logs, at(5), AS_OF, exact=False).first()
    share = sum(v <= row["p95"] for v in values) / len(values)
    assert abs(share - 0.95) <= 0.001 + 1 / len(values)
