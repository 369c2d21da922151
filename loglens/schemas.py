"""Column lists and schemas of the tables the engine reads and writes."""

from pyspark.sql import types as T

LOG_COLUMNS = [
    "ts", "service", "severity", "status_code", "latency_ms", "error_signature",
    "message", "trace_id", "request_path", "env", "deploy_id",
]

LOG_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("service", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("status_code", T.LongType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("error_signature", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("trace_id", T.StringType()),
    T.StructField("request_path", T.StringType()),
    T.StructField("env", T.StringType()),
    T.StructField("deploy_id", T.StringType()),
])

STORED_LOG_SCHEMA = T.StructType(LOG_SCHEMA.fields + [T.StructField("log_date", T.DateType())])

PUSH_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

INCIDENT_COLUMNS = [
    "id", "status", "severity", "service", "start_ts", "end_ts", "impacted_services",
    "error_count", "baseline_rate", "current_rate", "anomaly_type", "ai_status",
    "ai_summary", "ai_root_cause", "ai_steps", "confidence", "created_at", "updated_at",
    "debugging_queries", "ai_raw_response",
]

INCIDENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("impacted_services", T.ArrayType(T.StringType())),
    T.StructField("error_count", T.LongType()),
    T.StructField("baseline_rate", T.DoubleType()),
    T.StructField("current_rate", T.DoubleType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("ai_status", T.StringType()),
    T.StructField("ai_summary", T.StringType()),
    T.StructField("ai_root_cause", T.StringType()),
    T.StructField("ai_steps", T.ArrayType(T.StringType())),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("debugging_queries", T.ArrayType(T.StringType())),
    T.StructField("ai_raw_response", T.StringType()),
])

# Detector fields that the incident record carries beyond the stored document.
ANOMALY_EXTRA_COLUMNS = ["current_p95", "baseline_p95", "error_signature", "occurrence_count"]

INCIDENT_RECORD_SCHEMA = T.StructType(INCIDENT_SCHEMA.fields + [
    T.StructField("current_p95", T.LongType()),
    T.StructField("baseline_p95", T.LongType()),
    T.StructField("error_signature", T.StringType()),
    T.StructField("occurrence_count", T.LongType()),
])

ANOMALY_SCHEMA = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("error_count", T.LongType()),
    T.StructField("total_requests", T.LongType()),
    T.StructField("current_error_rate", T.DoubleType()),
    T.StructField("baseline_error_rate", T.DoubleType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("current_p95", T.LongType()),
    T.StructField("baseline_p95", T.LongType()),
    T.StructField("error_signature", T.StringType()),
    T.StructField("occurrence_count", T.LongType()),
])

MODEL_REPLY_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("incident_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("reply_text", T.StringType()),
    T.StructField("call_error", T.StringType()),
])

# One analysis outcome per model answer; the incident store's current state is derived from these.
OUTCOME_SCHEMA = T.StructType([
    T.StructField("incident_id", T.StringType()),
    T.StructField("applied_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("root_cause", T.StringType()),
    T.StructField("mitigation_steps", T.ArrayType(T.StringType())),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("debugging_queries", T.ArrayType(T.StringType())),
    T.StructField("raw_response", T.StringType()),
])

ANOMALY_TYPES = ("ERROR_SPIKE", "LATENCY_SPIKE", "NOVEL_SIGNATURE")
