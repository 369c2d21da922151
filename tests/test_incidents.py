import datetime as dt
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from loglens import schemas
from loglens.operators import anomalies as an
from loglens.operators import evidence, incidents, prompts
from loglens.plans.detect import run_detection
from loglens.sources.incident_store import IncidentStore
from tests.builders import AS_OF, at, log, logs_df, window_load

UTC = dt.timezone.utc


def incident_rows(spark, rows):
    full = []
    for i, service, start, end in rows:
        full.append((i, "OPEN", "WARNING", service, start, end, [service], 1, 0.0, 0.5, "ERROR_SPIKE", "PENDING",
                     None, None, [], 0.0, AS_OF, AS_OF, None, None))
    return spark.createDataFrame(full, schemas.INCIDENT_SCHEMA)


def test_current_defaults(spark):
    store = spark.createDataFrame([("x", "OPEN") + (None,) * 9 + ("PENDING",) + (None,) * 4 + (AS_OF, AS_OF, None, None)],
                                  schemas.INCIDENT_SCHEMA)
    cur = incidents.current_incidents(store, AS_OF).first()
    assert (cur.service, cur.severity, cur.error_count, cur.anomaly_type) == ("unknown", "WARNING", 0, "ERROR_SPIKE")
    assert cur.end_ts - cur.start_ts == dt.timedelta(minutes=5)


def test_get_and_list(spark):
    store = incident_rows(spark, [("a", "s", at(10), at(5)), ("b", "s", at(10), at(5)), ("c", "s", None, None)])
    assert [r.id for r in incidents.get_incidents(store, ["b", "b", "zz", "B"]).collect()] == ["b"]
    listed = incidents.list_incidents(store, limit=5).collect()
    assert [(r.rank, r.id) for r in listed] == [(1, "b"), (2, "a")]


def test_evidence_window_edges_and_empty_incidents(spark):
    start, end = at(10), at(5)
    rows = [log(start, service="s", severity="ERROR", message="boom 1"),
            log(end, service="s", severity="ERROR", message="boom 2"),
            log(end + dt.timedelta(seconds=30), service="s", severity="ERROR", message="late"),
            log(at(7), service="other", severity="ERROR", message="elsewhere")]
    store = incident_rows(spark, [("a", "s", start, end), ("empty", "nobody", start, end)])
    ev = {r.id: r for r in evidence.collect_evidence(store, logs_df(spark, rows), exact=True).collect()}
    assert sorted(e.message for e in ev["a"].top_errors) == ["boom 1", "boom 2"]
    assert ev["empty"].top_errors == [] and tuple(ev["empty"].latency) == (0.0, 0, 0, 0)
    wider = evidence.collect_evidence(store, logs_df(spark, rows), include_last_minute=True).collect()
    assert len([r for r in wider if r.id == "a"][0].top_errors) == 3


def test_evidence_of_long_and_ragged_windows_matches_the_rows_in_them(spark):
    rng = random.Random(5)
    rows = [log(at(rng.uniform(0, 5000)), service=rng.choice("st"), severity=rng.choice(["ERROR", "INFO"]), latency_ms=rng.choice([None, *range(60)]),
                message=rng.choice(["common", f"once {i}", f"kind {rng.randrange(40)}"]), status_code=rng.choice([None, 500]), request_path=rng.choice([None, "/a"])) for i in range(3000)]
    ends = [sorted((at(rng.uniform(0, 5000)), at(rng.uniform(0, 5000)))) for _ in range(12)] + [[rows[0][0], rows[0][0]], [at(4320), at(1440)], [at(5), at(9)]]
    store = incident_rows(spark, [(str(i), rng.choice("st"), *x) for i, x in enumerate(ends)])
    found = {r.id: r for r in evidence.collect_evidence(store, logs_df(spark, rows), k=3, exact=True).collect()}
    close = {r.id: r for r in evidence.incident_latency(store, logs_df(spark, rows), exact=False).collect()}
    assert len(found) == len(ends)
    for r in store.collect():
        held = [x for x in map(lambda x: dict(zip(schemas.LOG_COLUMNS, x)), rows) if x["service"] == r.service and r.start_ts <= x["ts"].replace(tzinfo=r.start_ts.tzinfo) <= r.end_ts]
        groups = Counter((x["message"], x["status_code"], x["request_path"]) for x in held if x["severity"] == "ERROR")
        best = sorted(groups.items(), key=lambda g: (-g[1], g[0][0], g[0][1] is None, g[0][2] is None))[:3]
        assert [((e.message, e.status_code, e.request_path), e["count"]) for e in found[r.id].top_errors] == best
        values = sorted(x["latency_ms"] for x in held if x["latency_ms"] is not None)
        exact = [values[math.ceil(len(values) * q / 100) - 1] for q in (50, 95, 99)] if values else [0, 0, 0]
        assert list(found[r.id].latency)[1:] == exact == [close[r.id].p50, close[r.id].p95, close[r.id].p99]
        assert abs(found[r.id].latency.avg_latency - sum(values) / max(len(values), 1)) < 1e-9


def test_a_long_window_reads_one_count_per_day_not_one_per_row(spark):
    start, end = at(4 * 1440 + 720), at(720)
    rows = [log(start + dt.timedelta(minutes=i), service="s", severity="ERROR", message="down") for i in range(4 * 1440)]
    windows = evidence.incident_windows(incident_rows(spark, [("a", "s", start, end)]))
    slices = evidence.in_slices(windows, logs_df(spark, rows)).groupBy("service", "at").agg(F.count("*").alias("n"))
    counts = evidence.by_unit(slices).groupBy("service", "unit", "start", "at").agg(F.sum("n").alias("n"))
    assert [r.n for r in evidence.over_windows(windows, counts).collect()] == [1440] * 4


def test_only_minutes_that_a_window_takes_are_counted(spark):
    t = dt.datetime(2026, 5, 1, 10, 0, tzinfo=dt.timezone.utc)
    minutes = [t + dt.timedelta(minutes=i) for i in range(600)]
    windows = evidence.incident_windows(incident_rows(spark, [("a", "s", minutes[0], minutes[2]), ("b", "s", minutes[500], minutes[500])]))
    slices = evidence.in_slices(windows, logs_df(spark, [log(m, "s") for m in minutes]))
    starts = sorted(r.start for r in evidence.by_unit(slices, windows).collect())
    assert starts == [int(m.timestamp()) * 1_000_000 for m in (*minutes[:3], minutes[500])]


def test_latencies_stay_dealt_over_all_shuffle_partitions(spark):
    store = incident_rows(spark, [("a", "s", at(10), at(5))])
    latency = evidence.incident_latency(store, logs_df(spark, [log(at(7), "s", latency_ms=5)]))
    assert "REPARTITION_BY_NUM" in latency._jdf.queryExecution().executedPlan().toString()


def test_top_ten_groups_and_five_line_digest(spark):
    start, end = at(30), at(1)
    rows = []
    for g in range(12):
        rows += [log(at(20), service="s", severity="ERROR", message=f"kind {g:02d}", status_code=None if g == 0 else 500)] * (g + 1)
    store = incident_rows(spark, [("a", "s", start, end)])
    ev = evidence.collect_evidence(store, logs_df(spark, rows))
    tops = ev.first().top_errors
    assert len(tops) == 10 and tops[0]["count"] == 12 and tops[-1]["count"] == 3
    digest = evidence.error_digest(ev).first().digest
    assert digest.count("\n") == 4 and digest.startswith("  - [12x] (HTTP 500) kind 11")
    prompt = prompts.render_prompts(store, ev).first().prompt
    assert "kind 11" in prompt and '"mitigation_steps"' in prompt


def test_detection_run_is_idempotent(spark, tmp_path):
    logs = logs_df(spark, window_load(5, 10))
    store = IncidentStore(spark, str(tmp_path / "store"))
    first = run_detection(spark, logs, store, AS_OF, str(tmp_path / "run1")).collect()
    second = run_detection(spark, logs, store, AS_OF, str(tmp_path / "run2")).collect()
    assert [r.is_new for r in first] == [True] and [r.is_new for r in second] == [False]
    assert store.created().count() == 1
    notes = spark.read.text(str(tmp_path / "run2" / "notifications")).collect()
    assert len(notes) == 1 and '"incident_id"' in notes[0].value


def test_first_write_wins(spark, tmp_path):
    logs = logs_df(spark, window_load(5, 10))
    found = an.add_severity(an.add_incident_id(an.detect_anomalies(logs, AS_OF, ("error_spike",))))
    records = an.new_incident_records(found, AS_OF)
    store = IncidentStore(spark, str(tmp_path / "store"))
    store.insert_new(records)
    bigger = records.withColumn("error_count", F.col("error_count") + 100)
    assert store.insert_new(bigger).count() == 0
    assert store.documents().first().error_count == 5


def test_summary_has_one_row_even_when_empty(spark):
    empty = spark.createDataFrame([], "id string")
    row = incidents.detection_run_summary(spark, empty, AS_OF).first()
    assert (row.anomaly_count, row.incident_ids) == (0, [])
