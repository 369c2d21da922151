"""Ingest: pushed messages to validated, signed log rows and a quarantine of rejects.

Every step is a narrow projection, so the whole ingest path runs in one stage with no
shuffle. Each message is judged alone; results do not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens import schemas
from loglens.functions import jsonbind
from loglens.functions.plan import projection_barrier
from loglens.functions.signature import error_signature
from loglens.functions.text import is_blank
from loglens.functions.times import iso_well_formed, parse_iso_utc, utc_date

ENVELOPE_REASON = "Invalid Pub/Sub message format."
PAYLOAD_REASON = "Invalid JSON payload."
MISSING_TS = "Missing required field: ts"
MISSING_SERVICE = "Missing required field: service"
MISSING_MESSAGE = "Missing required field: message"

# Standard base64: groups of four, '=' padding only at the end, nothing else.
BASE64_PATTERN = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

# The ten log fields a payload may carry, with their JSON types. error_signature is
# deliberately absent: a supplied value is never trusted.
LOG_FIELDS = [
    ("ts", jsonbind.STRING),
    ("service", jsonbind.STRING),
    ("severity", jsonbind.STRING),
    ("status_code", jsonbind.INTEGER),
    ("latency_ms", jsonbind.INTEGER),
    ("message", jsonbind.STRING),
    ("trace_id", jsonbind.STRING),
    ("request_path", jsonbind.STRING),
    ("env", jsonbind.STRING),
    ("deploy_id", jsonbind.STRING),
]

MIN_INSTANT_MICROS = -62135596800000000  # 0001-01-01T00:00:00Z, an unset .NET-style time


def decoded_payload(body: Column) -> tuple[Column, Column]:
    """(payload, message_id) of a push envelope; payload is null when unusable."""
    env = jsonbind.single_json(body)
    data = F.try_variant_get(env, "$.message.data", "variant")
    data_text = F.when(F.schema_of_variant(data) == "STRING", F.try_variant_get(data, "$", "string"))
    raw = F.when(data_text.rlike(BASE64_PATTERN), F.try_to_binary(data_text, F.lit("base64")))
    payload = F.make_valid_utf8(raw.cast("string"))
    mid = F.try_variant_get(env, "$.message.messageId", "variant")
    message_id = F.when(F.schema_of_variant(mid) == "STRING", F.try_variant_get(mid, "$", "string"))
    return payload, message_id


def decode_envelopes(requests: DataFrame, body: str = "body") -> DataFrame:
    """Unwrap push envelopes: base64 ``message.data`` decoded as UTF-8 text.

    Keeps every input column and adds ``message_id``, ``payload`` and ``reason``
    (null unless the envelope carries no usable data).
    """
    payload, message_id = decoded_payload(F.col(body))
    decoded = requests.withColumn("message_id", message_id).withColumn("payload", payload)
    return projection_barrier(
        decoded.withColumn("reason", F.when(F.col("payload").isNull(), F.lit(ENVELOPE_REASON))))


def parse_log_payloads(decoded: DataFrame, payload: str = "payload") -> DataFrame:
    """Bind payload JSON to the log fields; adds ``ok`` and the fields (``ts`` as ``ts_text``)."""
    out = jsonbind.bind_object(decoded, payload, LOG_FIELDS, "_bound")
    cols = [F.col("_bound.ok").alias("ok"), F.col("_bound.ts").alias("ts_text")]
    cols += [F.col(f"_bound.{name}").alias(name) for name, _ in LOG_FIELDS if name != "ts"]
    keep = [c for c in decoded.columns if c not in {n for n, _ in LOG_FIELDS} | {"ok", "ts_text"}]
    return out.select(*keep, *cols)


def normalize_timestamps(bound: DataFrame, default_tz: str = "UTC") -> DataFrame:
    """Adds ``valid_form`` and ``ts``: the UTC instant of ``ts_text``, truncated to microseconds."""
    text = F.col("ts_text")
    ts = parse_iso_utc(text, default_tz)
    return (bound
            .withColumn("ts", ts)
            .withColumn("valid_form", F.when(text.isNotNull(), iso_well_formed(text) & F.col("ts").isNotNull())))


def validation_reason() -> Column:
    """First failed requirement of a bound log: ts, then service, then message."""
    unset_ts = F.col("ts").isNull() | (F.unix_micros(F.col("ts")) == F.lit(MIN_INSTANT_MICROS))
    return (F.when(unset_ts, F.lit(MISSING_TS))
             .when(is_blank(F.col("service")), F.lit(MISSING_SERVICE))
             .when(is_blank(F.col("message")), F.lit(MISSING_MESSAGE)))


def validate_logs(normalized: DataFrame) -> DataFrame:
    """Adds ``is_valid`` and ``reason``; no value is trimmed or changed."""
    return (normalized
            .withColumn("reason", validation_reason())
            .withColumn("is_valid", F.col("reason").isNull()))


def add_error_signature(logs: DataFrame, keep_template: bool = False) -> DataFrame:
    """(Re)compute ``error_signature`` from ``message``, overwriting any stored value."""
    out = logs.withColumn("error_signature", error_signature(F.col("message")))
    if keep_template:
        from loglens.functions.signature import message_template
        out = out.withColumn("template", message_template(F.col("message")))
    return out


def bare_messages(requests: DataFrame, body: str = "body") -> DataFrame:
    """Messages without a push envelope, in the shape of ``decode_envelopes``: the body itself is the payload."""
    none = F.lit(None).cast("string")
    return requests.withColumns({"message_id": none, "payload": F.col(body), "reason": none})


def judge_messages(requests: DataFrame, default_tz: str = "UTC", enveloped: bool = True) -> DataFrame:
    """All ingest steps at once: one row per request with its log fields and reason.

    ``reason`` is null for storable rows. Rows keep ``request_id``, ``received_at`` and
    ``body`` so rejects can be written with the raw text. Without ``enveloped``, each body is a
    log's JSON, as pulled from the topic, and nothing is unwrapped or decoded.
    """
    decoded = decode_envelopes(requests) if enveloped else bare_messages(requests)
    bound = parse_log_payloads(decoded.withColumnRenamed("reason", "envelope_reason"))
    normalized = normalize_timestamps(bound, default_tz)
    payload_bad = ~F.coalesce("ok", F.lit(False)) | (F.col("ts_text").isNotNull() & ~F.col("valid_form"))
    reason = (F.when(F.col("envelope_reason").isNotNull(), F.col("envelope_reason"))
               .when(payload_bad, F.lit(PAYLOAD_REASON))
               .otherwise(validation_reason()))
    return projection_barrier(normalized.withColumn("reason", reason))


def to_log_rows(judged: DataFrame) -> DataFrame:
    """Storable rows in the log table's column order, signed and dated."""
    rows = judged.filter(F.col("reason").isNull())
    rows = add_error_signature(rows)
    return rows.select(*schemas.LOG_COLUMNS, utc_date(F.col("ts")).alias("log_date"))


def signed_messages(judged: DataFrame) -> DataFrame:
    """One row per message, ready to be stored once and split later.

    A storable message has its log columns and day; a refused one has its raw ``body`` and ``reason``.
    """
    storable = F.col("reason").isNull()
    signed = add_error_signature(judged)
    return signed.select("request_id", "received_at", F.when(~storable, F.col("body")).alias("body"), "reason",
                         *[F.when(storable, F.col(c)).alias(c) for c in schemas.LOG_COLUMNS],
                         F.when(storable, utc_date(F.col("ts"))).alias("log_date"))


def to_rejects(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNotNull()).select("request_id", "received_at", "body", "reason")


def ingest(requests: DataFrame, default_tz: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """Split pushed log messages into (log rows, rejects); together they cover every input row."""
    judged = judge_messages(requests, default_tz)
    return to_log_rows(judged), to_rejects(judged)
