"""Detection over the arriving log stream.

``stream_error_spikes`` re-evaluates, after each micro-batch, the sliding 5- and 60-minute
error-spike rule at exactly the ticks the batch's rows can change, from per-minute counts
of the stored rows around them. Late rows update every tick their minute reaches.

``stream_detect_incidents`` watches newly stored log rows and runs the chosen detectors
for every whole minute that has become due or that late rows affect, on all stored rows,
inserting incidents the store does not hold yet (first write wins, so replays add nothing).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loglens.operators import backfill
from loglens.sources.incident_store import IncidentStore
from loglens import config
from loglens.functions.times import minute_index, utc_date
from loglens.sources.logs import range_condition
from loglens.sources.storage import append_version, latest_versions, read_parquet_or_empty

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def stream_error_spikes(spark: SparkSession, logs: DataFrame, stored_logs, spikes_path: str, checkpoint: str,
                        preset: str = "live", trigger: dict | None = None) -> StreamingQuery:
    """``logs`` streams newly stored rows; ``stored_logs()`` returns the whole stored table.

    A micro-batch touching minute m of a service can change that service's ticks m + 1 to
    m + 60. Only those ticks are re-evaluated, from the stored rows of the hour before
    them, and appended with the batch id as version (firing or not, so a later row can
    retract a firing). ``current_spikes`` reads the newest evaluation per (tick, service).
    """
    b = int(config.LOOKBACK.total_seconds() // 60)

    def publish(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("service", minute_index(F.col("ts")).alias("m")).distinct()
        span = touched.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).first()
        if span["lo"] is None:
            return
        ticks = touched.select("service", F.explode(F.sequence(F.col("m") + 1, F.col("m") + b)).alias("idx"))
        lower = EPOCH + dt.timedelta(minutes=span["lo"] + 1 - b)
        upper = EPOCH + dt.timedelta(minutes=span["hi"] + b)
        scan = stored_logs().filter(range_condition(lower, upper))
        evaluated = backfill.evaluate_spike_ticks(backfill.minute_error_counts(scan), ticks, preset)
        append_version(evaluated.withColumn("tick_date", utc_date(F.col("tick"))), spikes_path, batch_id, "tick_date")

    writer = logs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_spikes(spark: SparkSession, spikes_path: str) -> DataFrame | None:
    """Firing (tick, service) rows by their newest evaluation."""
    latest = latest_versions(spark, spikes_path, ["tick", "service"])
    return None if latest is None else latest.filter("fires").select(*backfill.SPIKE_COLUMNS)


def stream_detect_incidents(spark: SparkSession, logs: DataFrame, stored_logs, store: IncidentStore,
                            checkpoint: str, detectors=("error_spike",), trigger: dict | None = None,
                            now=None) -> StreamingQuery:
    """``logs`` is the stream of newly stored rows; ``stored_logs()`` returns the whole stored table.

    A tick is evaluated once its time has come, that is when it is not after ``now()``; by
    default the minute after the newest row seen. Each micro-batch evaluates the ticks that have
    become due since the last one, and again the earlier ticks that its late rows can change.
    Detection only reads and the store's insert skips known ids, so a replayed batch changes nothing.
    """
    horizons = f"{checkpoint}/due-minutes"
    b = int(config.LOOKBACK.total_seconds() // 60)
    reach = 24 * 60 if "novel_signature" in detectors else b

    def detect(batch: DataFrame, batch_id: int) -> None:
        span = batch.agg(F.min(minute_index(F.col("ts"))).alias("lo"), F.max(minute_index(F.col("ts"))).alias("hi")).first()
        if span["lo"] is None:
            return
        seen = read_parquet_or_empty(spark, horizons, StructType.fromDDL("batch_id long, due long, newest long"))
        seen = seen.where(F.col("batch_id") < batch_id).agg(F.max("due"), F.max("newest")).first()
        newest = max(span["hi"], span["hi"] if seen[1] is None else seen[1])
        due = newest + 1 if now is None else int((now() - EPOCH) / dt.timedelta(minutes=1))
        done = span["lo"] if seen[0] is None else seen[0]
        first = min(done, span["lo"]) + 1
        if first <= due:
            minute = minute_index(F.col("ts"))
            touched = batch.select("service", minute.alias("m")).distinct()
            late = touched.select("service", F.explode(F.sequence(F.col("m") + 1, F.col("m") + b)).alias("idx"))
            recent = stored_logs().filter(range_condition(_instant(done + 1 - b), _instant(due)))
            recent = recent.select("service", minute.alias("m")).distinct()
            fresh = recent.select("service", F.explode(F.sequence(F.col("m") + 1, F.col("m") + b)).alias("idx")).where(F.col("idx") > done)
            ticks = late.union(fresh).where(F.col("idx") <= due).distinct()
            last = due if due > done else min(due, span["hi"] + reach)
            store.insert_new(backfill.backfill_incident_records(stored_logs(), _instant(first), _instant(last), detectors, ticks))
        row = spark.createDataFrame([(batch_id, max(due, done), newest)], "batch_id long, due long, newest long")
        row.coalesce(1).write.mode("append").parquet(horizons)

    writer = logs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(detect)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _instant(minute: int) -> dt.datetime:
    return EPOCH + dt.timedelta(minutes=minute)
