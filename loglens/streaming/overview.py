"""Trailing-hour overview kept current over the log stream, one refresh every 30 seconds.

A row at ``ts`` counts in every refresh instant ``e`` (a multiple of 30 s) with
``e - 1 h < ts < e``: the 120 instants from the first multiple after ``ts``, or 119 when
``ts`` falls exactly on a multiple. Rows are reduced to one bucket per (first refresh,
on-boundary) with the sums the overview needs, and each instant sums the buckets that
reach it. The stream keeps no state of its own: a micro-batch re-evaluates only the
instants its rows touch, so a late row costs one hour of re-read data, never a rewrite
of history, and no row is ever dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators.detectors import is_error
from loglens.functions.times import utc_date
from loglens.sources.storage import append_version, latest_versions

SLOT_MICROS = 30 * 1_000_000
SLOTS_PER_HOUR = 120


def overview_buckets(logs: DataFrame) -> DataFrame:
    us = F.unix_micros(F.col("ts"))
    slot = F.floor(us / F.lit(SLOT_MICROS)).cast("long")
    on_edge = F.pmod(us, F.lit(SLOT_MICROS)) == 0
    return (logs.withColumn("first_slot", slot + 1).withColumn("on_edge", on_edge)
                .groupBy("first_slot", "on_edge").agg(
                    F.count(F.lit(1)).alias("n"),
                    F.count_if(is_error()).alias("e"),
                    F.sum("latency_ms").alias("lat_sum"),
                    F.count("latency_ms").alias("lat_n")))


def overview_from_buckets(buckets: DataFrame) -> DataFrame:
    """One row per refresh instant that has rows in its trailing hour."""
    last = F.col("first_slot") + F.lit(SLOTS_PER_HOUR - 1) - F.col("on_edge").cast("long")
    spread = buckets.select(F.explode(F.sequence(F.col("first_slot"), last)).alias("slot"),
                            "n", "e", "lat_sum", "lat_n")
    agg = spread.groupBy("slot").agg(F.sum("n").alias("total_logs"), F.sum("e").alias("total_errors"),
                                     F.sum("lat_sum").alias("lat_sum"), F.sum("lat_n").alias("lat_n"))
    return agg.select(
        F.timestamp_micros(F.col("slot") * F.lit(SLOT_MICROS)).alias("refresh_at"),
        F.col("total_logs").cast("long"), F.col("total_errors").cast("long"),
        F.try_divide(F.col("total_errors").cast("double"), F.col("total_logs").cast("double")).alias("error_rate"),
        F.try_divide(F.col("lat_sum").cast("double"), F.col("lat_n").cast("double")).alias("avg_latency"),
    )


def stream_overview(spark: SparkSession, logs: DataFrame, stored_logs, overview_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """``logs`` streams newly stored rows; ``stored_logs()`` returns the whole stored table.

    Each micro-batch re-evaluates only the refresh instants its rows fall in, from the
    stored rows of the hour before each (a time-range scan), and appends the evaluations
    with the batch id as version. ``current_overview`` reads the newest evaluation per instant.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        us = F.unix_micros(F.col("ts"))
        slots = batch.select(F.floor(us / F.lit(SLOT_MICROS)).cast("long").alias("first"),
                             (F.pmod(us, F.lit(SLOT_MICROS)) == 0).cast("long").alias("edge")).distinct()
        last = F.col("first") + 1 + F.lit(SLOTS_PER_HOUR - 1) - F.col("edge")
        touched = slots.select(F.explode(F.sequence(F.col("first") + 1, last)).alias("slot")).distinct()
        span = touched.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi")).first()
        if span["lo"] is None:
            return
        lo_us, hi_us = span["lo"] * SLOT_MICROS, span["hi"] * SLOT_MICROS
        scan = stored_logs().filter((F.col("ts") > F.timestamp_micros(F.lit(lo_us - 3_600_000_000)))
                                    & (F.col("ts") < F.timestamp_micros(F.lit(hi_us))))
        wanted = touched.select(F.timestamp_micros(F.col("slot") * F.lit(SLOT_MICROS)).alias("refresh_at"))
        fresh = overview_from_buckets(overview_buckets(scan)).join(wanted, "refresh_at", "left_semi")
        append_version(fresh.withColumn("refresh_date", utc_date(F.col("refresh_at"))), overview_path, batch_id,
                       "refresh_date")

    writer = logs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


OVERVIEW_COLUMNS = ["refresh_at", "total_logs", "total_errors", "error_rate", "avg_latency"]


def current_overview(spark: SparkSession, overview_path: str) -> DataFrame | None:
    """The newest evaluation of every refresh instant."""
    latest = latest_versions(spark, overview_path, ["refresh_at"])
    return None if latest is None else latest.select(*OVERVIEW_COLUMNS)
