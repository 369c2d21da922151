"""A compacted incident store reads as before, takes further outcomes, and survives a run that breaks off."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loglens import jobs, schemas
from loglens.operators import analysis
from loglens.sources.incident_store import IncidentStore
from tests.builders import AS_OF
from tests.conftest import data_root


def records(spark, *ids):
    rows = [(i, "OPEN", "WARNING", "svc", AS_OF, AS_OF, ["svc"], 1, 0.0, 0.5, "ERROR_SPIKE", "PENDING", None, None, [], 0.0, AS_OF, AS_OF, None, None,
             7, None, "sig", None) for i in ids]
    return spark.createDataFrame(rows, schemas.INCIDENT_RECORD_SCHEMA)


def outcome(spark, incident, minute, kind, text):
    done = kind == analysis.COMPLETED
    row = (incident, AS_OF + dt.timedelta(minutes=minute), minute, kind, text if done else None, text if done else None, [] if done else None,
           0.5 if done else None, [] if done else None, text if kind == analysis.FAILED else None)
    return spark.createDataFrame([row], schemas.OUTCOME_SCHEMA)


def state(store):
    return sorted((tuple(r) for r in store.current().collect()), key=repr)


def filled(spark, path):
    store = IncidentStore(spark, str(path))
    store.insert_new(records(spark, "a", "b"))
    store.insert_new(records(spark, "b", "c"))
    for minute, kind in enumerate([analysis.COMPLETED, analysis.FAILED, analysis.COMPLETED, analysis.FAILED, analysis.PENDING], 10):
        store.append_outcomes(outcome(spark, "a", minute, kind, f"answer {minute}"))
    store.append_outcomes(outcome(spark, "unknown", 1, analysis.COMPLETED, "nobody"))
    return store


def test_reads_the_same_and_takes_more(spark, tmp_path):
    store, plain = filled(spark, tmp_path / "compacted"), filled(spark, tmp_path / "plain")
    before = state(store)
    assert before == state(plain)
    store.compact()
    assert state(store) == before and store.created().isEmpty() and store.outcomes().isEmpty()
    assert store.documents(with_extras=True).where("error_signature = 'sig' and current_p95 = 7").count() == 3
    retired = store.compact()  # again, with nothing new
    assert state(store) == before and any("/snapshots/" in p for p in retired)
    # Outcomes may arrive late: older than those in the snapshot, or between its last success and last failure.
    for s in (store, plain):
        for i, minute, kind in (("a", 3, analysis.COMPLETED), ("a", 12, analysis.FAILED), ("b", 1, analysis.COMPLETED), ("d", 2, analysis.FAILED)):
            s.append_outcomes(outcome(spark, i, minute, kind, f"late {minute}"))
        assert s.insert_new(records(spark, "a", "d")).select("id").collect() == [("d",)]
    assert state(store) == state(plain)
    store.compact()
    assert state(store) == state(plain)
    for s in (store, plain):
        s.append_outcomes(outcome(spark, "a", 20, analysis.COMPLETED, "new"))
    assert state(store) == state(plain) and [r.ai_summary for r in store.current().where("id = 'a'").collect()] == ["new"]


def test_an_interrupted_run_loses_nothing(spark, tmp_path, monkeypatch):
    store = filled(spark, tmp_path / "s")
    before = state(store)

    def broken(outcomes):
        raise RuntimeError("power cut")

    with monkeypatch.context() as m:
        m.setattr(analysis, "latest_outcomes", broken)
        with pytest.raises(RuntimeError, match="power cut"):
            store.compact()
    assert os.listdir(tmp_path / "s" / "snapshots") and state(store) == before
    # A batch without success marker is still being written: it stays out of the snapshot and is read beside it.
    batch = store.insert_new(records(spark, "late")).inputFiles()[0].removeprefix("file://").rpartition("/")[0]
    os.remove(f"{batch}/_SUCCESS")
    store.compact()
    assert [r.id for r in store.created().collect()] == ["late"] and len(state(store)) == 4


def test_a_seed_is_folded_in(spark, tmp_path):
    seed = records(spark, "a", "s").drop(*schemas.ANOMALY_EXTRA_COLUMNS).withColumn("severity", F.lit("INFO"))
    store = IncidentStore(spark, str(tmp_path / "s"), seed=seed)
    store.insert_new(records(spark, "a", "b"))
    before = state(store)
    store.compact()
    assert state(store) == before == state(IncidentStore(spark, str(tmp_path / "s")))


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_compacted_store_equals_the_analysis(spark, extract):
    d = os.path.join(data_root(), extract)
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows(jobs.compact_incident_store(spark, d)) == rows(jobs.analyze_incidents(spark, d))
