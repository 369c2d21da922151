"""Requests followed across services by their trace id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.signature import error_signature
from loglens.operators.detectors import is_error


def trace_error_paths(logs: DataFrame) -> DataFrame:
    """Per trace of two rows or more: its services and error signatures in order, and where it first failed.

    Rows that are equal in all columns are retried inserts and count once. Steps are ordered by
    time, service and message, errors first. One shuffle by trace serves both the removal of
    copies and the grouping.
    """
    rows = logs.where("trace_id != ''").repartition("trace_id").distinct()
    signature = F.when(is_error(), error_signature(F.col("message")))
    step = F.struct("ts", "service", "message", (~is_error()).alias("passed"), signature.alias("signature"))
    traces = (rows.select("trace_id", step.alias("step")).groupBy("trace_id")
              .agg(F.sort_array(F.collect_list("step")).alias("steps")).where(F.size("steps") > 1))
    first = F.nullif(F.array_position(F.transform("steps", lambda s: s["passed"]), F.lit(False)), F.lit(0)).cast("int")
    traces = traces.withColumn("first_error_step", first)
    failed = F.get("steps", F.col("first_error_step") - 1)
    return traces.select(
        "trace_id", F.col("steps")[0]["ts"].alias("started_at"), F.col("steps.service").alias("services"),
        F.col("steps.signature").alias("error_signatures"),
        F.size(F.filter("steps", lambda s: ~s["passed"])).cast("long").alias("error_count"), "first_error_step",
        failed["service"].alias("first_error_service"), failed["signature"].alias("first_error_signature"))
