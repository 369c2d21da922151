"""Named jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the raw tables it needs from ``tables_dir`` and runs one operator with
its default parameters. Time parameters come from the data, so the same job works on
any extract of the tables:

* the evaluation instant is one minute after the busiest error minute of any single
  service (the moment a live detector would be looking at the worst burst), unless the
  caller gives ``as_of``, which also saves the scan that looks for it;
* the present for incident documents is the latest ``updated_at`` in the store;
* backfills cover every whole minute from the first to one past the last stored row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import config
from loglens.functions.times import minute_of
from loglens.operators import anomalies as an
from loglens.operators import analysis, detectors, evidence, incidents, ingest, metrics, notices, prompts, releases, silences, traces
from loglens.operators.detectors import is_error
from loglens.sources import tables

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _from_micros(us: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=int(us))


def evaluation_instant(logs: DataFrame) -> dt.datetime:
    """One minute after the (service, minute) with the most error rows; ties take the earliest."""
    top = (logs.filter(is_error())
               .groupBy("service", minute_of(F.col("ts")).alias("minute")).count()
               .orderBy(F.desc("count"), F.asc("minute"), F.asc("service"))
               .select(F.unix_micros("minute").alias("us")).limit(1).collect())
    if top:
        return _from_micros(top[0]["us"]) + dt.timedelta(minutes=1)
    last = logs.agg(F.unix_micros(minute_of(F.max("ts"))).alias("us")).collect()[0]["us"]
    return _from_micros(last or 0) + dt.timedelta(minutes=1)


def store_present(store: DataFrame) -> dt.datetime:
    """The latest ``updated_at`` of the incident store."""
    us = store.agg(F.unix_micros(F.max("updated_at")).alias("us")).collect()[0]["us"]
    return _from_micros(us or 0)


def log_span(logs: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """First whole minute of the logs and the minute after the last row."""
    row = logs.agg(F.unix_micros(minute_of(F.min("ts"))).alias("lo"),
                   F.unix_micros(minute_of(F.max("ts"))).alias("hi")).collect()[0]
    return _from_micros(row["lo"]), _from_micros(row["hi"]) + dt.timedelta(minutes=1)


def _logs(spark, d):
    return tables.app_logs(spark, d)


# ---- ingest ---------------------------------------------------------------------------

def decode_push_envelopes(spark: SparkSession, d: str) -> DataFrame:
    return ingest.decode_envelopes(tables.log_push_requests(spark, d)).select(
        "request_id", "received_at", "message_id", "payload", "reason")


def parse_log_payloads(spark: SparkSession, d: str) -> DataFrame:
    decoded = ingest.decode_envelopes(_push_requests(spark, d))
    bound = ingest.parse_log_payloads(decoded.filter(F.col("payload").isNotNull()))
    return bound.select("request_id", "ok", "ts_text", "service", "severity", "status_code", "latency_ms",
                        "message", "trace_id", "request_path", "env", "deploy_id")


def normalize_log_timestamps(spark: SparkSession, d: str) -> DataFrame:
    decoded = ingest.decode_envelopes(_push_requests(spark, d))
    bound = ingest.parse_log_payloads(decoded.filter(F.col("payload").isNotNull()))
    rows = bound.filter(F.col("ok") & F.col("ts_text").isNotNull())
    return ingest.normalize_timestamps(rows).select(
        "request_id", "ts_text", F.coalesce(F.col("valid_form"), F.lit(False)).alias("valid_form"), "ts")


def validate_logs(spark: SparkSession, d: str) -> DataFrame:
    decoded = ingest.decode_envelopes(_push_requests(spark, d))
    bound = ingest.parse_log_payloads(decoded.filter(F.col("payload").isNotNull()))
    normalized = ingest.normalize_timestamps(bound.filter(F.col("ok")))
    usable = normalized.filter(F.col("ts_text").isNull() | F.col("valid_form"))
    return ingest.validate_logs(usable).select("request_id", "is_valid", "reason")


def _push_requests(spark, d):
    return tables.log_push_requests(spark, d)


def ingest_logs(spark: SparkSession, d: str) -> DataFrame:
    logs, _ = ingest.ingest(_push_requests(spark, d))
    return logs


def ingest_rejects(spark: SparkSession, d: str) -> DataFrame:
    _, rejects = ingest.ingest(_push_requests(spark, d))
    return rejects


def error_signatures(spark: SparkSession, d: str) -> DataFrame:
    return metrics.error_signatures(_logs(spark, d))


# ---- detection at one instant ------------------------------------------------------------

def split_windows(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    return detectors.window_rows(logs, as_of or evaluation_instant(logs))


def recent_error_stats(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    return detectors.recent_error_stats(logs, as_of or evaluation_instant(logs))


def baseline_error_stats(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    return detectors.baseline_error_stats(logs, as_of or evaluation_instant(logs))


def error_spikes_live(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    return detectors.error_spikes(logs, as_of or evaluation_instant(logs), "live")


def error_spikes_strict(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    return detectors.error_spikes(logs, as_of or evaluation_instant(logs), "strict")


def error_spikes_uncapped(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    return detectors.error_spikes(logs, as_of or evaluation_instant(logs), "live", cap=False)


def latency_window_stats(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    as_of = as_of or evaluation_instant(logs)
    return detectors.latency_window_stats(logs, as_of - config.LOOKBACK, as_of, exact=True)


def latency_window_stats_approx(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    as_of = as_of or evaluation_instant(logs)
    return detectors.latency_window_stats(logs, as_of - config.LOOKBACK, as_of, exact=False)


def latency_regressions(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    return detectors.latency_regressions(logs, as_of or evaluation_instant(logs))


def recent_signature_counts(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    return detectors.recent_signature_counts(logs, as_of or evaluation_instant(logs))


def known_signatures(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    return detectors.known_signatures(logs, as_of or evaluation_instant(logs))


def novel_signatures(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    return detectors.novel_signatures(logs, as_of or evaluation_instant(logs))


def _anomalies_with_ids(logs, as_of, which=an.DETECTORS):
    return an.add_severity(an.add_incident_id(an.detect_anomalies(logs, as_of, which)))


def combined_anomalies(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    return an.detect_anomalies(logs, as_of or evaluation_instant(logs))


def anomaly_incident_ids(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    return an.add_incident_id(an.detect_anomalies(logs, as_of or evaluation_instant(logs))).select(
        "service", "window_start", "anomaly_type", "error_signature", "id")


def anomaly_severity(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    return an.add_severity(an.detect_anomalies(logs, as_of or evaluation_instant(logs))).select(
        "service", "anomaly_type", "error_signature", "severity")


def new_incident_records(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    as_of = as_of or evaluation_instant(logs)
    return an.new_incident_records(_anomalies_with_ids(logs, as_of), as_of)


def create_incidents(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    as_of = as_of or evaluation_instant(logs)
    records = an.new_incident_records(_anomalies_with_ids(logs, as_of), as_of)
    return incidents.create_incidents(records, tables.incident_store(spark, d))


def incident_notifications(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    as_of = as_of or evaluation_instant(logs)
    return incidents.incident_notifications(_anomalies_with_ids(logs, as_of), tables.incident_store(spark, d), as_of)


def detection_run_summary(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    as_of = as_of or evaluation_instant(logs)
    return incidents.detection_run_summary(spark, _anomalies_with_ids(logs, as_of), as_of)


def detect_incidents_preview(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The rows of one detection tick without writing anything."""
    logs = _logs(spark, d)
    as_of = as_of or evaluation_instant(logs)
    records = an.new_incident_records(_anomalies_with_ids(logs, as_of, ("error_spike",)), as_of)
    marked = incidents.mark_new(records, tables.incident_store(spark, d))
    return marked.select("id", "service", "severity", "anomaly_type", "start_ts", "end_ts", "error_count",
                         "current_rate", "baseline_rate", "is_new")


# ---- incident store reads ---------------------------------------------------------------

def current_incidents(spark: SparkSession, d: str) -> DataFrame:
    store = tables.incident_store(spark, d)
    return incidents.current_incidents(store, store_present(store))


def requested_incident_ids(spark: SparkSession, d: str) -> DataFrame:
    """Ids named by the valid pushed notifications (unknown and repeated ids included)."""
    parsed = notices.parse_incident_notices(tables.incident_push_requests(spark, d))
    return parsed.filter("is_valid").select(F.col("incident_id").alias("id"))


def get_incidents(spark: SparkSession, d: str) -> DataFrame:
    return incidents.get_incidents(tables.incident_store(spark, d), requested_incident_ids(spark, d))


def list_incidents(spark: SparkSession, d: str) -> DataFrame:
    return incidents.list_incidents(tables.incident_store(spark, d))


# ---- read-side metrics -----------------------------------------------------------------

def overview_metrics(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    return metrics.overview_metrics(logs, as_of or evaluation_instant(logs))


def log_count(spark: SparkSession, d: str) -> DataFrame:
    return metrics.log_count(_logs(spark, d))


def service_severity_breakdown(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    return metrics.service_severity_breakdown(logs, as_of or evaluation_instant(logs))


def latest_logs(spark: SparkSession, d: str) -> DataFrame:
    return metrics.latest_logs(_logs(spark, d))


def minute_error_buckets(spark: SparkSession, d: str) -> DataFrame:
    return metrics.minute_error_buckets(_logs(spark, d))


def hourly_latency_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return metrics.hourly_latency_quantiles(_logs(spark, d))


def signature_clusters(spark: SparkSession, d: str) -> DataFrame:
    return metrics.signature_clusters(_logs(spark, d))


def top_signatures_per_service(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    logs = _logs(spark, d)
    as_of = as_of or evaluation_instant(logs)
    return metrics.top_signatures_per_service(logs, as_of - dt.timedelta(hours=24), as_of)


# ---- evidence and analysis ---------------------------------------------------------------

def _current(spark, d):
    store = tables.incident_store(spark, d)
    return incidents.current_incidents(store, store_present(store))


def incident_top_errors(spark: SparkSession, d: str) -> DataFrame:
    return evidence.top_errors(_current(spark, d), _logs(spark, d))


def incident_latency(spark: SparkSession, d: str) -> DataFrame:
    return evidence.incident_latency(_current(spark, d), _logs(spark, d), exact=True)


def incident_latency_approx(spark: SparkSession, d: str) -> DataFrame:
    return evidence.incident_latency(_current(spark, d), _logs(spark, d), exact=False)


def collect_incident_evidence(spark: SparkSession, d: str) -> DataFrame:
    return evidence.collect_evidence(_current(spark, d), _logs(spark, d), exact=True)


def error_digest(spark: SparkSession, d: str) -> DataFrame:
    return evidence.error_digest(evidence.collect_evidence(_current(spark, d), _logs(spark, d)))


def incident_prompts(spark: SparkSession, d: str) -> DataFrame:
    cur = _current(spark, d)
    return prompts.render_prompts(cur, evidence.collect_evidence(cur, _logs(spark, d)))


def parse_model_replies(spark: SparkSession, d: str) -> DataFrame:
    return analysis.parse_model_replies(tables.model_replies(spark, d))


def record_analyses(spark: SparkSession, d: str) -> DataFrame:
    parsed = analysis.parse_model_replies(tables.model_replies(spark, d))
    return analysis.record_analyses(tables.incident_store(spark, d), parsed)


def record_failures(spark: SparkSession, d: str) -> DataFrame:
    parsed = analysis.parse_model_replies(tables.model_replies(spark, d))
    return analysis.record_failures(tables.incident_store(spark, d), parsed)


# ---- notices -----------------------------------------------------------------------------

def parse_incident_notices(spark: SparkSession, d: str) -> DataFrame:
    parsed = notices.parse_incident_notices(tables.incident_push_requests(spark, d))
    return parsed.drop("body")


def resolve_incident_notices(spark: SparkSession, d: str) -> DataFrame:
    parsed = notices.parse_incident_notices(tables.incident_push_requests(spark, d))
    return notices.resolve_incident_notices(parsed.filter("is_valid"), tables.incident_store(spark, d))


# ---- backfills ---------------------------------------------------------------------------

def backfill_error_spikes(spark: SparkSession, d: str) -> DataFrame:
    from loglens.operators import backfill
    logs = _logs(spark, d)
    start, end = log_span(logs)
    return backfill.backfill_error_spikes(logs, start, end)


def backfill_latency_regressions(spark: SparkSession, d: str) -> DataFrame:
    from loglens.operators import backfill
    logs = _logs(spark, d)
    start, end = log_span(logs)
    return backfill.backfill_latency_regressions(logs, start, end)


def backfill_novel_signatures(spark: SparkSession, d: str) -> DataFrame:
    from loglens.operators import backfill
    logs = _logs(spark, d)
    start, end = log_span(logs)
    return backfill.backfill_novel_signatures(logs, start, end)


# ---- jobs that write: each uses fresh locations under the session's checkpoint folder -----

def _fresh(spark, name):
    from loglens.session import fresh_location
    return fresh_location(spark, name)


def _store(spark, d):
    from loglens.sources.incident_store import IncidentStore
    return IncidentStore(spark, _fresh(spark, "incident-store"), seed=tables.incident_store(spark, d))


def ingest_logs_stored(spark: SparkSession, d: str) -> DataFrame:
    """Ingest into a fresh log table and reject table; returns the stored log rows."""
    from loglens import schemas
    from loglens.plans.ingest import run_ingest
    from loglens.sources.storage import read_parquet_or_empty
    root = _fresh(spark, "ingest")
    run_ingest(tables.log_push_requests(spark, d), f"{root}/logs", f"{root}/rejects")
    return read_parquet_or_empty(spark, f"{root}/logs", schemas.STORED_LOG_SCHEMA).select(
        *schemas.STORED_LOG_SCHEMA.fieldNames())


def ingest_rejects_stored(spark: SparkSession, d: str) -> DataFrame:
    """Ingest into fresh tables; returns the stored rejects."""
    from loglens.plans.ingest import run_ingest
    from loglens.sources.storage import read_parquet_or_empty
    from pyspark.sql import types as T
    root = _fresh(spark, "ingest")
    run_ingest(tables.log_push_requests(spark, d), f"{root}/logs", f"{root}/rejects")
    schema = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
                           T.StructField("body", T.StringType()), T.StructField("reason", T.StringType())])
    return read_parquet_or_empty(spark, f"{root}/rejects", schema)


def append_logs(spark: SparkSession, d: str) -> DataFrame:
    """Store app_logs in a fresh day-partitioned log table and read it back whole."""
    from loglens import schemas
    from loglens.sources.logs import write_logs
    from loglens.sources.storage import read_parquet_or_empty
    path = _fresh(spark, "logs")
    write_logs(_logs(spark, d), path)
    return read_parquet_or_empty(spark, path, schemas.STORED_LOG_SCHEMA).select(
        *schemas.STORED_LOG_SCHEMA.fieldNames())


def create_incidents_stored(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Insert this instant's new incidents into a store seeded with incident_store; returns the rows appended."""
    logs = _logs(spark, d)
    as_of = as_of or evaluation_instant(logs)
    records = an.new_incident_records(_anomalies_with_ids(logs, as_of), as_of)
    return _store(spark, d).insert_new(records)


def incident_notifications_published(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Publish this instant's notifications as JSON lines; returns the published rows."""
    from loglens.sources.notifications import write_notifications
    logs = _logs(spark, d)
    as_of = as_of or evaluation_instant(logs)
    root = _fresh(spark, "notifications")
    notes = incidents.incident_notifications(_anomalies_with_ids(logs, as_of), tables.incident_store(spark, d), as_of)
    notes.write.parquet(f"{root}/table")
    written = spark.read.parquet(f"{root}/table")
    write_notifications(written, f"{root}/lines")
    return written


def detect_incidents(spark: SparkSession, d: str, as_of: dt.datetime | None = None) -> DataFrame:
    """One detection tick with its writes, against a store seeded with incident_store."""
    from loglens.plans.detect import run_detection
    logs = _logs(spark, d)
    as_of = as_of or evaluation_instant(logs)
    return run_detection(spark, logs, _store(spark, d), as_of, _fresh(spark, "detection-run"))


def backfill_detect_incidents(spark: SparkSession, d: str) -> DataFrame:
    """Replay error-spike detection over the whole log span and store the incidents it would have opened."""
    from loglens.operators import backfill
    logs = _logs(spark, d)
    start, end = log_span(logs)
    records = backfill.backfill_incident_records(logs, start, end)
    written = _store(spark, d).insert_new(records)
    return written.withColumnRenamed("created_at", "first_tick").select(*backfill.BACKFILL_INCIDENT_COLUMNS)


def _replay_stage(spark, d):
    replies = tables.model_replies(spark, d)

    def stage(request: DataFrame) -> DataFrame:
        return request.join(replies.withColumnRenamed("incident_id", "id"), "id").select(
            "id", "prompt", "reply_text", "call_error",
            F.col("requested_at").alias("answered_at"), F.col("reply_id").alias("seq"))
    return stage


def analyze_incidents(spark: SparkSession, d: str) -> DataFrame:
    """Analyze PENDING incidents, with the stored model replies standing in for the model."""
    from loglens.plans.analyze import run_analysis
    store = _store(spark, d)
    now = store_present(tables.incident_store(spark, d))
    return run_analysis(spark, store, _logs(spark, d), _replay_stage(spark, d), _fresh(spark, "answers"), now)


def compact_incident_store(spark: SparkSession, d: str) -> DataFrame:
    """Fill a store with the incidents and the outcomes of their analysis, compact it and read it back."""
    from loglens.plans.analyze import store_outcomes
    from loglens.sources.incident_store import IncidentStore
    known = tables.incident_store(spark, d)
    store = IncidentStore(spark, _fresh(spark, "incident-store"))
    store.insert_new(known)
    store_outcomes(spark, store, _logs(spark, d), _replay_stage(spark, d), _fresh(spark, "answers"), store_present(known))
    store.compact()
    return store.current()


def record_analyses_stored(spark: SparkSession, d: str) -> DataFrame:
    parsed = analysis.parse_model_replies(tables.model_replies(spark, d)).filter(F.col("outcome") == analysis.COMPLETED)
    store = _store(spark, d)
    store.append_outcomes(analysis.to_outcomes(parsed))
    return store.current()


def record_failures_stored(spark: SparkSession, d: str) -> DataFrame:
    parsed = analysis.parse_model_replies(tables.model_replies(spark, d)).filter(F.col("outcome") == analysis.FAILED)
    store = _store(spark, d)
    store.append_outcomes(analysis.to_outcomes(parsed))
    return store.current()


def parse_incident_notices_stored(spark: SparkSession, d: str) -> DataFrame:
    """Parse notices, write rejected ones with body and reason; returns every parsed notice."""
    root = _fresh(spark, "notices")
    parsed = notices.parse_incident_notices(tables.incident_push_requests(spark, d))
    parsed.write.parquet(f"{root}/parsed")
    stored = spark.read.parquet(f"{root}/parsed")
    notices.notice_rejects(stored).write.mode("append").parquet(f"{root}/rejects")
    return stored.drop("body")


def resolve_incident_notices_stored(spark: SparkSession, d: str) -> DataFrame:
    """Resolve valid notices against the store and write unknown ids to an error table."""
    root = _fresh(spark, "resolved")
    parsed = notices.parse_incident_notices(tables.incident_push_requests(spark, d))
    resolved = notices.resolve_incident_notices(parsed.filter("is_valid"), tables.incident_store(spark, d))
    resolved.write.parquet(f"{root}/resolved")
    stored = spark.read.parquet(f"{root}/resolved")
    stored.filter(~F.col("found")).write.mode("append").parquet(f"{root}/missing")
    return stored


# ---- streams: each runs to the end of its input (available-now) and reads its sink back ----

AVAILABLE_NOW = {"availableNow": True}


def stream_ingest_logs(spark: SparkSession, d: str) -> DataFrame:
    from loglens import schemas
    from loglens.streaming.ingest import run_to_end, stream_ingest
    from loglens.streaming.sources import parquet_stream
    from loglens.sources.storage import read_parquet_or_empty
    root = _fresh(spark, "stream-ingest")
    messages = parquet_stream(spark, tables.table_path(d, "log_push_requests"), tables.TABLE_SCHEMAS["log_push_requests"])
    run_to_end(stream_ingest(messages, f"{root}/logs", f"{root}/rejects", f"{root}/checkpoints", AVAILABLE_NOW,
                             spread=spark.sparkContext.defaultParallelism))
    return read_parquet_or_empty(spark, f"{root}/logs", schemas.STORED_LOG_SCHEMA).select(
        *schemas.STORED_LOG_SCHEMA.fieldNames())


def stream_parse_incident_notices(spark: SparkSession, d: str) -> DataFrame:
    from loglens.streaming.ingest import run_to_end, stream_incident_notices
    from loglens.streaming.sources import parquet_stream
    root = _fresh(spark, "stream-notices")
    requests = parquet_stream(spark, tables.table_path(d, "incident_push_requests"),
                              tables.TABLE_SCHEMAS["incident_push_requests"])
    run_to_end(stream_incident_notices(requests, f"{root}/notices", f"{root}/rejects", f"{root}/checkpoints",
                                       AVAILABLE_NOW))
    return spark.read.parquet(f"{root}/notices").select(
        "request_id", "received_at", "incident_id", "service", "severity", "is_valid", "reason")


def _log_stream(spark, d):
    from loglens.streaming.sources import parquet_stream
    return parquet_stream(spark, tables.table_path(d, "app_logs"), tables.TABLE_SCHEMAS["app_logs"])


def stream_overview_metrics(spark: SparkSession, d: str) -> DataFrame:
    from loglens.streaming.ingest import run_to_end
    from loglens.streaming.overview import stream_overview
    from loglens.streaming.overview import current_overview
    root = _fresh(spark, "stream-overview")
    q = stream_overview(spark, _log_stream(spark, d), lambda: _logs(spark, d), f"{root}/overview",
                        f"{root}/checkpoint", AVAILABLE_NOW)
    run_to_end([q])
    return current_overview(spark, f"{root}/overview")


def stream_error_spikes(spark: SparkSession, d: str) -> DataFrame:
    from loglens.streaming.detect import stream_error_spikes as start_stream
    from loglens.streaming.ingest import run_to_end
    from loglens.streaming.detect import current_spikes
    root = _fresh(spark, "stream-spikes")
    q = start_stream(spark, _log_stream(spark, d), lambda: _logs(spark, d), f"{root}/spikes", f"{root}/checkpoint",
                     trigger=AVAILABLE_NOW)
    run_to_end([q])
    return current_spikes(spark, f"{root}/spikes")


def stream_detect_incidents(spark: SparkSession, d: str) -> DataFrame:
    """Detect over the log stream into a store seeded with incident_store; returns the incidents it created."""
    from loglens.streaming.detect import stream_detect_incidents as start_stream
    from loglens.streaming.ingest import run_to_end
    root = _fresh(spark, "stream-detect")
    store = _store(spark, d)
    q = start_stream(spark, _log_stream(spark, d), lambda: _logs(spark, d), store, f"{root}/checkpoint",
                     trigger=AVAILABLE_NOW)
    run_to_end([q])
    return store.created()


def stream_analyze_incidents(spark: SparkSession, d: str) -> DataFrame:
    """Analyze the incidents named by the notification stream; returns the store's current state."""
    from loglens.streaming.analyze import stream_analyze
    from loglens.streaming.ingest import run_to_end
    from loglens.streaming.sources import parquet_stream
    root = _fresh(spark, "stream-analyze")
    store = _store(spark, d)
    now = store_present(tables.incident_store(spark, d))
    requests = parquet_stream(spark, tables.table_path(d, "incident_push_requests"),
                              tables.TABLE_SCHEMAS["incident_push_requests"])
    q = stream_analyze(spark, requests, store, lambda: _logs(spark, d), _replay_stage(spark, d), f"{root}/answers",
                       f"{root}/missing", f"{root}/checkpoint", now, trigger=AVAILABLE_NOW)
    run_to_end([q])
    return store.current()


# ---- reviews after the fact -----------------------------------------------------------------

def service_health_hourly(spark: SparkSession, d: str) -> DataFrame:
    return metrics.service_health_hourly(_logs(spark, d))


def signature_trend(spark: SparkSession, d: str) -> DataFrame:
    return metrics.signature_trend(_logs(spark, d))


def incident_timeline(spark: SparkSession, d: str) -> DataFrame:
    return evidence.incident_timeline(_current(spark, d), _logs(spark, d))


def deploy_regressions(spark: SparkSession, d: str) -> DataFrame:
    return releases.deploy_regressions(_logs(spark, d), tables.incident_store(spark, d))


def trace_error_paths(spark: SparkSession, d: str) -> DataFrame:
    return traces.trace_error_paths(_logs(spark, d))


def incident_outages(spark: SparkSession, d: str) -> DataFrame:
    return incidents.incident_outages(tables.incident_store(spark, d))


def similar_past_incidents(spark: SparkSession, d: str) -> DataFrame:
    from loglens.operators import similar
    return similar.similar_past_incidents(_current(spark, d), _logs(spark, d))


def service_silences(spark: SparkSession, d: str) -> DataFrame:
    """Silences of every service up to the latest stored row."""
    logs = _logs(spark, d)
    last = logs.agg(F.unix_micros(F.max("ts"))).first()[0]
    return silences.service_silences(logs, _from_micros(last or 0))


def ingest_delay(spark: SparkSession, d: str) -> DataFrame:
    return metrics.ingest_delay(ingest.judge_messages(_push_requests(spark, d)))


def spike_preset_backtest(spark: SparkSession, d: str) -> DataFrame:
    """Compare all presets at every minute whose recent window holds a row."""
    from loglens.operators import backfill
    logs = _logs(spark, d)
    start, end = log_span(logs)
    return backfill.spike_preset_backtest(logs, start, end + config.RECENT)


def reanalyze_incidents(spark: SparkSession, d: str, ids=None) -> DataFrame:
    """Analyze the given incidents, by default all failed ones, again, with the stored model replies standing in for the model."""
    from loglens.plans.analyze import reanalyze
    now = store_present(tables.incident_store(spark, d))
    return reanalyze(spark, _store(spark, d), _logs(spark, d), _replay_stage(spark, d), _fresh(spark, "answers"), now, ids)
