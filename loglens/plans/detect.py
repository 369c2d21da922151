"""One detection tick end to end: anomalies, new incidents, notifications and the run summary."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.times import round_trip_text
from loglens.operators import anomalies as an
from loglens.operators import incidents
from loglens.operators.detectors import _instant
from loglens.sources.incident_store import IncidentStore
from loglens.sources.notifications import write_notifications

TICK_COLUMNS = ["id", "service", "severity", "anomaly_type", "start_ts", "end_ts", "error_count",
                "current_rate", "baseline_rate", "is_new"]


def run_detection(spark: SparkSession, logs: DataFrame, store: IncidentStore, as_of, run_dir: str,
                  now=None, detectors: Iterable[str] = ("error_spike",)) -> DataFrame:
    """Detect at ``as_of``, insert new incidents (first write wins) and publish notifications.

    Everything that depends on the store's state before this run (``is_new``) is written
    first; the insert comes last, so a repeated run at the same ``as_of`` adds nothing.
    Runs may share ``run_dir``: each keeps its tables in a folder of its own there, and all
    publish to ``notifications``. Returns this tick's incident rows, read back.
    """
    now = as_of if now is None else now
    published, run_dir = f"{run_dir}/notifications", f"{run_dir}/run={uuid.uuid4().hex}"
    tag = round_trip_text(_instant(as_of))
    found = an.add_severity(an.add_incident_id(an.detect_anomalies(logs, as_of, detectors)))
    found.write.mode("append").parquet(f"{run_dir}/anomalies")
    anomalies = spark.read.parquet(f"{run_dir}/anomalies")

    before = store.ids()
    records = an.new_incident_records(anomalies, now)
    ticks = incidents.mark_new(records, before).select(*TICK_COLUMNS).withColumn("run_at", tag)
    ticks.write.mode("append").parquet(f"{run_dir}/ticks")
    notes = incidents.incident_notifications(anomalies, before, now)
    notes.write.mode("append").parquet(f"{run_dir}/notifications_table")
    written_notes = spark.read.parquet(f"{run_dir}/notifications_table")
    write_notifications(written_notes, published)
    incidents.detection_run_summary(spark, anomalies, now).write.mode("append").parquet(f"{run_dir}/summaries")

    store.insert_new(records)
    return spark.read.parquet(f"{run_dir}/ticks").filter(F.col("run_at") == tag).select(*TICK_COLUMNS)
