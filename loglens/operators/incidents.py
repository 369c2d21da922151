"""Incident store reads and the detection run's writes (as DataFrames)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens import config, schemas
from loglens.functions.times import round_trip_text
from loglens.operators.detectors import _instant, _minus


def current_incidents(store: DataFrame, now) -> DataFrame:
    """Stored incidents with the analysis job's defaults for missing fields."""
    now_c = _instant(now)
    defaults = {
        "service": F.lit("unknown"),
        "severity": F.lit("WARNING"),
        "start_ts": _minus(now, config.RECENT),
        "end_ts": now_c,
        "error_count": F.lit(0).cast("long"),
        "current_rate": F.lit(0.0),
        "baseline_rate": F.lit(0.0),
        "anomaly_type": F.lit("ERROR_SPIKE"),
    }
    return store.select(*[
        F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults else F.col(c)
        for c in schemas.INCIDENT_COLUMNS
    ])


def get_incidents(store: DataFrame, ids: Iterable[str] | DataFrame) -> DataFrame:
    """Full stored records for the requested ids; unknown ids give no row."""
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias("id"))
        return store.join(wanted, "id", "left_semi").select(*schemas.INCIDENT_COLUMNS)
    return store.filter(F.col("id").isin(list(dict.fromkeys(ids)))).select(*schemas.INCIDENT_COLUMNS)


def list_incidents(store: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` incidents with the latest start, any status; ties by id descending."""
    top = (store.filter(F.col("start_ts").isNotNull())
                .orderBy(F.desc("start_ts"), F.desc("id")).limit(limit))
    w = Window.orderBy(F.desc("start_ts"), F.desc("id"))
    return top.select(F.row_number().over(w).alias("rank"), *schemas.INCIDENT_COLUMNS)


def stored_ids(store: DataFrame) -> DataFrame:
    return store.select("id").distinct()


def create_incidents(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidates whose id is not stored yet; stored documents are never refreshed.

    An anti join needs no distinct ids, so only the id column of the store is shuffled.
    """
    return candidates.join(existing.select("id"), "id", "left_anti")


def mark_new(records: DataFrame, existing: DataFrame) -> DataFrame:
    known = stored_ids(existing).withColumn("_stored", F.lit(True))
    return (records.join(known, "id", "left")
                   .withColumn("is_new", F.col("_stored").isNull()).drop("_stored"))


def incident_notifications(anomalies: DataFrame, existing: DataFrame, now) -> DataFrame:
    """One JSON notification per anomaly (existing ids included) for the analysis job."""
    stamp = round_trip_text(_instant(now))
    rows = mark_new(anomalies.select(F.col("id"), "service", "severity"), existing)
    rows = rows.select(F.col("id").alias("incident_id"), "service", "severity",
                       stamp.alias("timestamp"), "is_new")
    payload = F.to_json(F.struct("incident_id", "service", "severity", "timestamp"),
                        {"ignoreNullFields": "false"})
    return rows.withColumn("payload", payload)


def detection_run_summary(spark: SparkSession, anomalies: DataFrame, now) -> DataFrame:
    """Exactly one row: run time, number of anomalies and their ids sorted ascending."""
    agg = anomalies.agg(F.count(F.lit(1)).alias("anomaly_count"),
                        F.sort_array(F.collect_list("id")).alias("incident_ids"))
    return agg.select(_instant(now).alias("run_at"), "anomaly_count",
                      F.coalesce(F.col("incident_ids"), F.array().cast("array<string>")).alias("incident_ids"))


def incident_outages(store: DataFrame, gap: dt.timedelta = config.RECENT) -> DataFrame:
    """Incidents of one service that start at most ``gap`` after one another, merged into outages.

    An outage lasts while any member has no end. Incidents without service or start stay alone.
    """
    placed = F.col("service").isNotNull() & F.col("start_ts").isNotNull()
    # A session ends before its gap is over; one more microsecond takes in a start exactly on it.
    session = F.session_window("start_ts", f"{int(gap.total_seconds() * 1_000_000) + 1} microseconds")
    grades = ("CRITICAL", "WARNING", "INFO")
    rank = F.min(F.nullif(F.array_position(F.array(*map(F.lit, grades)), F.col("severity")), F.lit(0)))
    members = [
        F.min(F.struct("start_ts", "id"))["id"].alias("outage_id"), F.min("start_ts").alias("start_ts"),
        F.when(F.count_if(F.col("end_ts").isNull()) == 0, F.max("end_ts")).alias("end_ts"),
        F.get(F.array(*map(F.lit, grades)), rank.cast("int") - 1).alias("severity"),
        F.sort_array(F.collect_set("anomaly_type")).alias("anomaly_types"), F.sort_array(F.collect_set("id")).alias("incident_ids")]
    merged = store.where(placed).groupBy("service", session).agg(*members)
    alone = store.where(~placed).groupBy("service", "id").agg(*members)
    columns = ["outage_id", "service", "start_ts", "end_ts", "severity", "anomaly_types", "incident_ids"]
    return merged.select(columns).unionByName(alone.select(columns))
