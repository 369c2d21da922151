"""Physical plan checks: pruning reaches the scan, range joins are equi-joins, Python only in the model call."""

import datetime as dt

from loglens import jobs
from loglens.operators import analysis, detectors, evidence, incidents
from loglens.sources import tables
from loglens.sources.logs import read_logs, write_logs

UTC = dt.timezone.utc


def plan_of(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_range_scan_prunes_days_and_pushes_ts(spark, sf001, tmp_path):
    path = str(tmp_path / "logs")
    write_logs(tables.app_logs(spark, sf001), path)
    scan = read_logs(spark, path, dt.datetime(2026, 5, 5, tzinfo=UTC), dt.datetime(2026, 5, 5, 1, tzinfo=UTC))
    text = plan_of(scan)
    assert "(log_date" in text.split("PartitionFilters:")[1].splitlines()[0]
    assert "GreaterThanOrEqual(ts" in text and "LessThan(ts" in text


def test_detector_reads_only_needed_columns_with_pushed_bounds(spark, sf001):
    logs = tables.app_logs(spark, sf001)
    text = plan_of(detectors.error_spikes(logs, dt.datetime(2026, 5, 8, 22, 28, tzinfo=UTC)))
    assert "ReadSchema: struct<ts:timestamp,service:string,severity:string>" in text
    assert "LessThan(ts," in text and "GreaterThanOrEqual(ts," in text


def test_evidence_join_is_keyed_and_bounded(spark, sf001):
    store = tables.incident_store(spark, sf001)
    cur = incidents.current_incidents(store, jobs.store_present(store))
    text = plan_of(evidence.collect_evidence(cur, tables.app_logs(spark, sf001)))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "GreaterThanOrEqual(ts," in text and "LessThanOrEqual(ts," in text


def test_python_runs_only_in_the_model_call(spark, sf001):
    for name in ("ingest_logs", "combined_anomalies", "collect_incident_evidence", "backfill_error_spikes",
                 "parse_model_replies", "overview_metrics"):
        text = plan_of(getattr(jobs, name)(spark, sf001))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "MapInPandas" not in text, name
    asked = analysis.run_model(jobs.incident_prompts(spark, sf001), lambda: lambda prompt, **_: "{}")
    assert "MapInPandas" in plan_of(asked)
