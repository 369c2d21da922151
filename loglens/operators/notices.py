"""Incident notifications pushed to the analysis job: parsing and lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import jsonbind
from loglens.functions.plan import projection_barrier
from loglens.operators.ingest import ENVELOPE_REASON, decode_envelopes

PAYLOAD_REASON = "Invalid incident payload"
MISSING_ID = "Missing incident_id"

NOTICE_FIELDS = [("incident_id", jsonbind.STRING), ("service", jsonbind.STRING), ("severity", jsonbind.STRING)]


def parse_incident_notices(requests: DataFrame) -> DataFrame:
    """One row per request: the named incident, or a reason it was refused.

    Keeps ``body`` so rejects can be written with the raw text.
    """
    decoded = decode_envelopes(requests)
    bound = jsonbind.bind_object(decoded.withColumnRenamed("reason", "_env_reason"), "payload", NOTICE_FIELDS, "_n")
    env_bad = F.col("_env_reason").isNotNull()
    ok = F.col("_n.ok")
    ident = F.col("_n.incident_id")
    reason = (F.when(env_bad, F.lit(ENVELOPE_REASON))
               .when(~ok, F.lit(PAYLOAD_REASON))
               .when(ident.isNull() | (ident == ""), F.lit(MISSING_ID)))
    fine = ~env_bad & ok
    out = bound.select(
        "request_id", "received_at", "body",
        F.when(fine, ident).alias("incident_id"),
        F.when(fine, F.col("_n.service")).alias("service"),
        F.when(fine, F.col("_n.severity")).alias("severity"),
        reason.alias("reason"),
    ).withColumn("is_valid", F.col("reason").isNull())
    return projection_barrier(out.select("request_id", "received_at", "body", "incident_id", "service",
                                         "severity", "is_valid", "reason"))


def notice_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("is_valid")).select("request_id", "received_at", "body", "reason")


def resolve_incident_notices(valid: DataFrame, store: DataFrame) -> DataFrame:
    """Valid notices with ``found`` and the stored ``ai_status``; unknown ids are reported, not analyzed."""
    stored = store.select(F.col("id").alias("_id"), F.col("ai_status").alias("stored_ai_status"),
                          F.lit(True).alias("_found"))
    joined = valid.join(stored, valid["incident_id"] == stored["_id"], "left")
    return joined.select("request_id", "incident_id",
                         F.coalesce(F.col("_found"), F.lit(False)).alias("found"), "stored_ai_status")
