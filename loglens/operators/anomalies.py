"""Anomalies: the common shape of detector output, ids, grades and incident records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens import config, schemas
from loglens.functions.ids import incident_id
from loglens.operators import detectors
from loglens.operators.detectors import _instant

DETECTORS = ("error_spike", "latency", "novel_signature")


def to_anomalies(*detections: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Union detector outputs in the anomaly schema.

    Only error spikes carry window end, counts and rates (others get null, 0, 0.0);
    p95 values belong to latency spikes and signature fields to novel signatures.
    """
    shaped = []
    for det in detections:
        cols = set(det.columns)

        def pick(name, dtype, default=None):
            if name in cols:
                return F.col(name).cast(dtype).alias(name)
            return F.lit(default).cast(dtype).alias(name)

        shaped.append(det.select(
            *[F.col(k) for k in keep],
            F.coalesce(F.col("service"), F.lit("unknown")).alias("service"),
            pick("window_start", "timestamp"),
            pick("window_end", "timestamp"),
            F.coalesce(pick("error_count", "long"), F.lit(0).cast("long")).alias("error_count"),
            F.coalesce(pick("total_requests", "long"), F.lit(0).cast("long")).alias("total_requests"),
            F.coalesce(pick("current_error_rate", "double"), F.lit(0.0)).alias("current_error_rate"),
            F.coalesce(pick("baseline_error_rate", "double"), F.lit(0.0)).alias("baseline_error_rate"),
            F.coalesce(pick("anomaly_type", "string"), F.lit("ERROR_SPIKE")).alias("anomaly_type"),
            pick("current_p95", "long"),
            pick("baseline_p95", "long"),
            pick("error_signature", "string"),
            pick("occurrence_count", "long"),
        ))
    out = shaped[0]
    for more in shaped[1:]:
        out = out.unionByName(more)
    return out


def detect_anomalies(logs: DataFrame, as_of, detectors_: Iterable[str] = DETECTORS,
                     spike_preset: str = "live") -> DataFrame:
    """Run the chosen detectors at ``as_of`` and combine their output."""
    chosen = set(detectors_)
    unknown = chosen - set(DETECTORS)
    if unknown:
        raise ValueError(f"unknown detectors: {sorted(unknown)}")
    parts = []
    if "error_spike" in chosen:
        parts.append(detectors.error_spikes(logs, as_of, spike_preset))
    if "latency" in chosen:
        parts.append(detectors.latency_regressions(logs, as_of))
    if "novel_signature" in chosen:
        parts.append(detectors.novel_signatures(logs, as_of))
    return to_anomalies(*parts)


def severity_of() -> Column:
    rate, p95, kind = F.col("current_error_rate"), F.col("current_p95"), F.col("anomaly_type")
    spike = (F.when(rate >= F.lit(config.CRITICAL_RATE), "CRITICAL")
              .when(rate >= F.lit(config.WARNING_RATE), "WARNING").otherwise("INFO"))
    slow = (F.when(p95 >= F.lit(config.CRITICAL_P95), "CRITICAL")
             .when(p95 >= F.lit(config.WARNING_P95), "WARNING").otherwise("INFO"))
    return F.when(kind == "ERROR_SPIKE", spike).when(kind == "LATENCY_SPIKE", slow).otherwise(F.lit("WARNING"))


def add_incident_id(anomalies: DataFrame) -> DataFrame:
    return anomalies.withColumn("id", incident_id(F.col("service"), F.col("window_start"), F.col("anomaly_type")))


def add_severity(anomalies: DataFrame) -> DataFrame:
    return anomalies.withColumn("severity", severity_of())


def one_per_id(anomalies: DataFrame, extra_order: list[Column] | None = None) -> DataFrame:
    """Among anomalies sharing an id keep the highest occurrence count, then the lowest signature."""
    order = list(extra_order or []) + [F.desc_nulls_last("occurrence_count"), F.asc_nulls_last("error_signature")]
    w = Window.partitionBy("id").orderBy(*order)
    return anomalies.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def new_incident_records(anomalies: DataFrame, now, first: list[Column] | None = None) -> DataFrame:
    """One stored-incident record per distinct id, in the incident record schema.

    ``now`` may be a column (e.g. each anomaly's tick); ``first`` orders rows sharing an
    id ahead of the occurrence-count and signature tie-breaks.
    """
    now_c = _instant(now)
    deduped = one_per_id(anomalies, first)
    return deduped.select(
        "id",
        F.lit("OPEN").alias("status"),
        "severity", "service",
        F.col("window_start").alias("start_ts"),
        F.coalesce(F.col("window_end"), now_c).alias("end_ts"),
        F.array(F.col("service")).alias("impacted_services"),
        "error_count",
        F.col("baseline_error_rate").alias("baseline_rate"),
        F.col("current_error_rate").alias("current_rate"),
        "anomaly_type",
        F.lit("PENDING").alias("ai_status"),
        F.lit(None).cast("string").alias("ai_summary"),
        F.lit(None).cast("string").alias("ai_root_cause"),
        F.array().cast("array<string>").alias("ai_steps"),
        F.lit(0.0).alias("confidence"),
        now_c.alias("created_at"),
        now_c.alias("updated_at"),
        F.lit(None).cast("array<string>").alias("debugging_queries"),
        F.lit(None).cast("string").alias("ai_raw_response"),
        *schemas.ANOMALY_EXTRA_COLUMNS,
    )
