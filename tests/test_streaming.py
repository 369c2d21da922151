import datetime as dt
import os

from pyspark.sql import functions as F

from loglens import schemas
from loglens.operators import backfill, ingest, metrics, notices
from loglens.sources import tables
from loglens.streaming.detect import current_spikes, stream_error_spikes
from loglens.streaming.ingest import run_to_end, stream_incident_notices, stream_ingest
from loglens.streaming.overview import current_overview, stream_overview
from loglens.streaming.sources import parquet_stream
from tests.builders import AS_OF, log, logs_df
from tests.compare import as_multiset

NOW = {"availableNow": True}


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files in order, returning their paths."""
    rows = df.orderBy("request_id").collect()
    size = (len(rows) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part-{i:03d}")
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_ingest_survives_restart(spark, sf0001, tmp_path):
    requests = tables.log_push_requests(spark, sf0001)
    staging = str(tmp_path / "staging")
    parts = split_into_files(requests, staging, 4)
    source = tmp_path / "source"
    source.mkdir()
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")

    def run():
        frames = [p for p in sorted(source.iterdir())]
        assert frames
        stream = parquet_stream(spark, str(source), schemas.PUSH_REQUEST_SCHEMA)
        run_to_end(stream_ingest(stream, f"{out}/logs", f"{out}/rejects", cp, NOW))

    for p in parts[:2]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), source / f"{os.path.basename(p)}-{f}")
    run()
    run()  # a restart with nothing new adds nothing
    for p in parts[2:]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), source / f"{os.path.basename(p)}-{f}")
    run()
    batch_logs, batch_rejects = ingest.ingest(requests)
    streamed_logs = spark.read.parquet(f"{out}/logs").select(*batch_logs.columns)
    assert as_multiset(streamed_logs.collect()) == as_multiset(batch_logs.collect())
    streamed_rejects = spark.read.parquet(f"{out}/rejects")
    assert as_multiset(streamed_rejects.collect()) == as_multiset(batch_rejects.collect())


def test_stream_notices_equal_batch(spark, sf001, tmp_path):
    path = tables.table_path(sf001, "incident_push_requests")
    stream = parquet_stream(spark, path, schemas.PUSH_REQUEST_SCHEMA)
    run_to_end(stream_incident_notices(stream, str(tmp_path / "n"), str(tmp_path / "r"), str(tmp_path / "cp"), NOW))
    batch = notices.parse_incident_notices(tables.incident_push_requests(spark, sf001)).drop("body")
    streamed = spark.read.parquet(str(tmp_path / "n")).select(*batch.columns)
    assert as_multiset(streamed.collect()) == as_multiset(batch.collect())


def test_overview_stream_matches_each_refresh(spark, tmp_path):
    base = AS_OF
    rows = [log(base), log(base + dt.timedelta(seconds=30), severity="ERROR"),
            log(base + dt.timedelta(seconds=45), latency_ms=None), log(base + dt.timedelta(minutes=61, seconds=1)),
            log(base - dt.timedelta(hours=3)), log(base + dt.timedelta(seconds=12)), log(base + dt.timedelta(seconds=12))]
    folder = str(tmp_path / "logs")
    logs_df(spark, rows).write.parquet(folder)
    stream = parquet_stream(spark, folder, schemas.LOG_SCHEMA)

    def stored():
        return spark.read.schema(schemas.LOG_SCHEMA).parquet(folder)

    run_to_end([stream_overview(spark, stream, stored, str(tmp_path / "o"), str(tmp_path / "cp"), NOW)])
    got = {r.refresh_at: r for r in current_overview(spark, str(tmp_path / "o")).collect()}
    logs = logs_df(spark, rows)
    # Brute force: every multiple of 30 s within two hours of any row.
    times = [r[0] for r in rows]
    candidates = set()
    for t in times:
        start = dt.datetime.fromtimestamp((int(t.timestamp()) // 30) * 30, dt.timezone.utc)
        for k in range(-2, 125):
            candidates.add(start + dt.timedelta(seconds=30 * k))
    expected = {}
    for e in candidates:
        n = sum(1 for t in times if e - dt.timedelta(hours=1) < t < e)
        if n:
            expected[e.replace(tzinfo=None)] = n
    assert {k: v.total_logs for k, v in got.items()} == expected
    sample = sorted(expected)[::17]
    for e in sample:
        ref = metrics.overview_metrics(logs, e.replace(tzinfo=dt.timezone.utc)).first()
        assert (got[e].total_errors, got[e].avg_latency) == (ref.total_errors, ref.avg_latency)


def test_error_spike_stream_equals_backfill(spark, sf001, tmp_path):
    # Three files in insert order, one per micro-batch: late rows revise earlier ticks.
    logs = tables.app_logs(spark, sf001)
    rows = logs.collect()
    source = str(tmp_path / "source")
    third = (len(rows) + 2) // 3
    for i in range(3):
        spark.createDataFrame(rows[i * third:(i + 1) * third], schemas.LOG_SCHEMA).coalesce(1) \
            .write.parquet(f"{source}/part={i}")

    def stored():
        return spark.read.schema(schemas.LOG_SCHEMA).parquet(f"{source}/part=*")

    stream = parquet_stream(spark, f"{source}/part=*", schemas.LOG_SCHEMA, files_per_trigger=1)
    run_to_end([stream_error_spikes(spark, stream, stored, str(tmp_path / "s"), str(tmp_path / "cp"), trigger=NOW)])
    streamed = current_spikes(spark, str(tmp_path / "s"))
    span = logs.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    lo = span.lo.replace(tzinfo=dt.timezone.utc, second=0, microsecond=0)
    hi = span.hi.replace(tzinfo=dt.timezone.utc, second=0, microsecond=0) + dt.timedelta(minutes=60)
    batch = backfill.backfill_error_spikes(logs, lo, hi)
    assert as_multiset(streamed.collect()) == as_multiset(batch.select(*streamed.columns).collect())
