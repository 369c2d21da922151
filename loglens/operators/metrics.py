"""Read-side metrics: dashboard overview, traffic breakdowns, buckets and signature views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens import config, schemas
from loglens.functions.signature import message_template, signature_of_template
from loglens.functions.times import hour_of, minute_of
from loglens.operators.detectors import _instant, _minus, is_error, signed_errors

ALERT_RATE = 0.1


def overview_metrics(logs: DataFrame, as_of, window=config.OVERVIEW_WINDOW) -> DataFrame:
    """One row for ``as_of - window < ts < as_of``: totals, error rate, mean latency, alert flag."""
    ts = F.col("ts")
    rows = logs.filter((ts > _minus(as_of, window)) & (ts < _instant(as_of)))
    agg = rows.agg(F.count(F.lit(1)).alias("total_logs"), F.count_if(is_error()).alias("total_errors"),
                   F.avg(F.col("latency_ms").cast("double")).alias("avg_latency"))
    return with_overview_display(agg)


def with_overview_display(agg: DataFrame) -> DataFrame:
    rate = F.try_divide(F.col("total_errors").cast("double"), F.col("total_logs").cast("double"))
    out = agg.withColumn("error_rate", rate)
    return out.select(
        "total_logs", "total_errors", "error_rate", "avg_latency",
        F.coalesce(F.round(F.col("error_rate") * F.lit(100.0), 1), F.lit(0.0)).alias("error_rate_pct"),
        F.coalesce(F.round(F.col("avg_latency"), 0).cast("long"), F.lit(0).cast("long")).alias("avg_latency_ms"),
        F.coalesce(F.col("error_rate") > F.lit(ALERT_RATE), F.lit(False)).alias("high_error_rate"),
    )


def log_count(logs: DataFrame) -> DataFrame:
    return logs.agg(F.count(F.lit(1)).alias("log_count"))


def service_severity_breakdown(logs: DataFrame, as_of, window=config.BREAKDOWN_WINDOW) -> DataFrame:
    """Per (service, severity) in ``as_of - window < ts < as_of``: rows and mean latency."""
    ts = F.col("ts")
    rows = logs.filter((ts > _minus(as_of, window)) & (ts < _instant(as_of)))
    return (rows.groupBy("service", "severity")
                .agg(F.count(F.lit(1)).alias("log_count"), F.avg(F.col("latency_ms").cast("double")).alias("avg_latency"))
                .orderBy(F.desc("log_count"), F.asc("service"), F.asc_nulls_last("severity")))


def latest_logs(logs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest rows; ties by service, message, trace id, then the other columns."""
    rest = [c for c in schemas.LOG_COLUMNS if c not in ("ts", "service", "message", "trace_id")]
    order = [F.desc("ts"), F.asc_nulls_last("service"), F.asc_nulls_last("message"),
             F.asc_nulls_last("trace_id")] + [F.asc_nulls_last(c) for c in rest]
    top = logs.select(*schemas.LOG_COLUMNS).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *schemas.LOG_COLUMNS)


def minute_error_buckets(logs: DataFrame) -> DataFrame:
    """Per (service, minute): rows, errors, latency count and sum; sums of buckets give window totals."""
    return logs.groupBy("service", minute_of(F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(is_error()).alias("error_count"),
        F.count("latency_ms").alias("latency_count"),
        F.sum("latency_ms").alias("latency_sum"),
    )


def hourly_latency_quantiles(logs: DataFrame, accuracy: int = config.APPROX_ACCURACY) -> DataFrame:
    """Per (service, UTC hour): exact count and mean, approximate p50/p95/p99 latency."""
    rows = logs.filter(F.col("latency_ms").isNotNull())
    qs = F.percentile_approx(F.col("latency_ms"), [0.5, 0.95, 0.99], accuracy)
    stats = rows.groupBy("service", hour_of(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.avg(F.col("latency_ms").cast("double")).alias("avg_latency"),
        qs.alias("_qs"))
    return stats.select("service", "hour", "request_count", "avg_latency",
                        *[F.col("_qs")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def error_signatures(logs: DataFrame) -> DataFrame:
    """Template and signature of every distinct message (computed once per distinct value)."""
    distinct = logs.select("message").distinct()
    tpl = distinct.withColumn("template", message_template(F.col("message")))
    return tpl.withColumn("error_signature", signature_of_template(F.col("template")))


def signature_clusters(logs: DataFrame) -> DataFrame:
    """Error rows grouped by (service, signature): template, size, distinct messages, first and last seen."""
    rows = signed_errors(logs)
    return rows.groupBy("service", "error_signature").agg(
        F.first(message_template(F.col("message"))).alias("template"),
        F.count(F.lit(1)).alias("occurrence_count"),
        F.count_distinct("message").alias("distinct_messages"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def top_signatures_per_service(logs: DataFrame, start=None, end=None, k: int = 10) -> DataFrame:
    """Each service's ``k`` most frequent error signatures in ``start <= ts < end``."""
    ts = F.col("ts")
    rows = logs
    if start is not None:
        rows = rows.filter(ts >= _instant(start))
    if end is not None:
        rows = rows.filter(ts < _instant(end))
    counts = signed_errors(rows).groupBy("service", "error_signature").agg(
        F.count(F.lit(1)).alias("occurrence_count"),
        F.first(message_template(F.col("message"))).alias("template"))
    w = Window.partitionBy("service").orderBy(F.desc("occurrence_count"), F.asc("error_signature"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                  .select("service", "rank", "error_signature", "template", "occurrence_count"))


def service_health_hourly(logs: DataFrame) -> DataFrame:
    """Per (service, UTC hour): rows, errors, error rate and exact p95 latency, for trend views."""
    return logs.groupBy("service", hour_of(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(is_error()).alias("error_count"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY latency_ms)").cast("long").alias("p95"),
    ).withColumn("error_rate", F.col("error_count").cast("double") / F.col("total_requests").cast("double")).select(
        "service", "hour", "total_requests", "error_count", "error_rate", "p95")


def signature_trend(logs: DataFrame) -> DataFrame:
    """Per (service, signature, UTC hour): error rows, the signature's first hour and whether this is it.

    Hot signatures cost one row per hour: rows are aggregated before the window that finds
    each signature's first hour.
    """
    hourly = signed_errors(logs).groupBy("service", "error_signature", hour_of(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("occurrence_count"))
    first = F.min("hour").over(Window.partitionBy("service", "error_signature"))
    return (hourly.withColumn("first_hour", first)
                  .withColumn("is_first_hour", F.col("hour") == F.col("first_hour"))
                  .select("service", "error_signature", "hour", "occurrence_count", "first_hour", "is_first_hour"))


def ingest_delay(judged: DataFrame) -> DataFrame:
    """Per service, how long valid logs took from event to arrival: exact percentiles in whole milliseconds.

    ``judged`` are the judged messages of ingest. Delays are rounded down and negative where a
    sender's clock runs ahead.
    """
    micros = F.unix_micros("received_at") - F.unix_micros("ts")
    delays = judged.where("reason IS NULL").select("service", ((micros - F.pmod(micros, F.lit(1000))) / 1000).cast("long").alias("delay_ms"))
    ranks = [F.expr(f"percentile_disc({n / 100}) WITHIN GROUP (ORDER BY delay_ms)").cast("long").alias(f"p{n}_ms") for n in (50, 95, 99)]
    return delays.groupBy("service").agg(F.count("*").alias("message_count"), *ranks, F.max("delay_ms").alias("max_ms"))
