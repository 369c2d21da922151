import datetime as dt

from loglens import schemas
from loglens.operators import backfill
from loglens.sources.incident_store import IncidentStore
from loglens.streaming.detect import stream_detect_incidents
from loglens.streaming.ingest import run_to_end
from loglens.streaming.sources import parquet_stream
from tests.builders import AS_OF, at, log, logs_df


def burst_rows():
    rows = [log(at(50 - i), service="a") for i in range(45)]
    rows += [log(at(6 - i * 0.4), service="a", severity="ERROR", message=f"pool {i} exhausted") for i in range(12)]
    rows += [log(at(30 - i), service="b", severity="ERROR" if i % 2 else "INFO") for i in range(20)]
    return rows


def test_stream_detection_equals_backfill(spark, tmp_path):
    rows = burst_rows()
    folder = tmp_path / "logs"
    half = len(rows) // 2
    logs_df(spark, rows[:half]).coalesce(1).write.parquet(str(folder / "a"))
    logs_df(spark, rows[half:]).coalesce(1).write.parquet(str(folder / "b"))
    source = tmp_path / "source"
    source.mkdir()
    for sub in ("a", "b"):
        for f in (folder / sub).iterdir():
            if f.name.endswith(".parquet"):
                (source / f"{sub}-{f.name}").hardlink_to(f)
    store = IncidentStore(spark, str(tmp_path / "store"))
    def stored():
        return spark.read.schema(schemas.LOG_SCHEMA).parquet(str(source))
    stream = parquet_stream(spark, str(source), schemas.LOG_SCHEMA, files_per_trigger=1)
    run_to_end([stream_detect_incidents(spark, stream, stored, store, str(tmp_path / "cp"),
                                        trigger={"availableNow": True}, now=lambda: AS_OF + dt.timedelta(minutes=70))])
    created = {r.id: r for r in store.created().collect()}
    all_logs = logs_df(spark, rows)
    start = AS_OF - dt.timedelta(minutes=60)
    end = AS_OF + dt.timedelta(minutes=70)
    expected = {r.id: r for r in backfill.backfill_incident_records(all_logs, start, end).collect()}
    assert created and set(created) == set(expected)
    # A second run over the same files adds nothing.
    run_to_end([stream_detect_incidents(spark, parquet_stream(spark, str(source), schemas.LOG_SCHEMA), stored, store,
                                        str(tmp_path / "cp2"), trigger={"availableNow": True})])
    assert store.created().count() == len(created)


def test_ticks_wait_for_their_rows(spark, tmp_path):
    noon = AS_OF
    first = [log(noon - dt.timedelta(minutes=30), severity="ERROR" if i < 10 else "INFO") for i in range(100)]
    first += [log(noon - dt.timedelta(minutes=3))] + [log(noon, severity="ERROR") for _ in range(3)]
    second = [log(noon + dt.timedelta(seconds=60 + i % 120)) for i in range(600)]
    source, store = str(tmp_path / "source"), IncidentStore(spark, str(tmp_path / "store"))
    for rows in (first, second):  # the second file arrives after the first was processed
        logs_df(spark, rows).coalesce(1).write.mode("append").parquet(source)
        run_to_end([stream_detect_incidents(spark, parquet_stream(spark, source, schemas.LOG_SCHEMA),
                                            lambda: spark.read.schema(schemas.LOG_SCHEMA).parquet(source), store,
                                            str(tmp_path / "cp"), trigger={"availableNow": True})])
    expected = backfill.backfill_incident_records(logs_df(spark, first + second), noon - dt.timedelta(minutes=30), noon + dt.timedelta(minutes=3))
    assert sorted(store.created().select(*expected.columns).collect(), key=str) == sorted(expected.collect(), key=str)
