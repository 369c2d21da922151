import datetime as dt

from pyspark.sql import functions as F

from loglens import jobs
from loglens.operators import backfill, detectors
from loglens.sources import tables
from tests.builders import AS_OF, at, log, logs_df
from tests.compare import as_multiset


def bursty_rows():
    rows = []
    for i in range(40):
        rows.append(log(at(50 - i * 1.1), service="a", severity="ERROR" if i % 9 == 0 else "INFO",
                        latency_ms=100 + i))
    for i in range(12):
        rows.append(log(at(8 - i * 0.5), service="a", severity="ERROR", latency_ms=5000 + i,
                        message=f"pool {i} exhausted"))
    rows.append(log(at(3), service="a ", severity="ERROR"))
    rows.append(log(at(-20), service="a", severity="ERROR"))  # clock ahead
    return rows


def test_backfill_equals_single_instant_at_every_tick(spark):
    logs = logs_df(spark, bursty_rows())
    start, end = AS_OF - dt.timedelta(minutes=15), AS_OF + dt.timedelta(minutes=5)
    spikes = backfill.backfill_error_spikes(logs, start, end)
    slow = backfill.backfill_latency_regressions(logs, start, end)
    novel = backfill.backfill_novel_signatures(logs, start, end)
    want_spikes, want_slow, want_novel = [], [], []
    tick = start
    while tick <= end:
        for r in detectors.error_spikes(logs, tick).drop("anomaly_type").collect():
            want_spikes.append((tick.replace(tzinfo=None),) + tuple(r))
        for r in detectors.latency_regressions(logs, tick).collect():
            want_slow.append((tick.replace(tzinfo=None), r.service, r.window_start, r.current_p95, r.baseline_p95,
                              r.request_count))
        for r in detectors.novel_signatures(logs, tick).collect():
            want_novel.append((tick.replace(tzinfo=None), r.service, r.error_signature, r.occurrence_count,
                               r.window_start))
        tick += dt.timedelta(minutes=1)
    assert want_spikes and want_slow and want_novel
    assert as_multiset(spikes.collect()) == as_multiset(want_spikes)
    assert as_multiset(slow.collect()) == as_multiset(want_slow)
    assert as_multiset(novel.collect()) == as_multiset(want_novel)


def test_replayed_incidents_are_already_stored(spark, sf001):
    logs = tables.app_logs(spark, sf001)
    start, end = jobs.log_span(logs)
    ids = backfill.backfill_incident_records(logs, start, end).select("id")
    stored = tables.incident_store(spark, sf001).select("id")
    assert ids.count() > 0
    assert ids.join(stored, "id", "left_anti").count() == 0


def test_backfill_keeps_earliest_tick_per_id(spark):
    logs = logs_df(spark, bursty_rows())
    start, end = AS_OF - dt.timedelta(minutes=15), AS_OF + dt.timedelta(minutes=5)
    recs = backfill.backfill_incident_records(logs, start, end, ("error_spike", "latency", "novel_signature"))
    assert recs.groupBy("id").count().filter("count > 1").count() == 0
    found = backfill.backfill_anomalies(logs, start, end, ("error_spike",))
    first = found.groupBy("service", "window_start").agg(F.min("tick").alias("t")).collect()
    created = {(r.service, r.start_ts): r.created_at for r in recs.filter("anomaly_type = 'ERROR_SPIKE'").collect()}
    assert {(r.service, r.window_start): r.t for r in first} == created


def test_only_ticks_with_a_low_enough_baseline_get_exact_percentiles(spark):
    hist = spark.createDataFrame([("a", i, 100, 5) for i in range(60)], "service string, idx long, v long, c long")
    recent = spark.createDataFrame([("a", 60, 150, 10, 55), ("a", 61, 200, 10, 56), ("b", 60, 5, 10, 55), ("a", 500, 150, 10, 495)],
                                   "service string, tick long, p95 long, n long, first_idx long")
    kept = backfill._can_fire(recent, hist, 5, 60, 2)
    assert sorted(tuple(r) for r in kept.collect()) == [("a", 61, 200, 10, 56), ("a", 500, 150, 10, 495), ("b", 60, 5, 10, 55)]
