"""Anomaly detectors evaluated at one instant ``as_of``.

Each detector reads one time slice of the logs and groups it once by service (or by
service and signature): the recent and baseline windows are conditional aggregates of
the same scan, so there is one shuffle per detector and no join between windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens import config
from loglens.functions.signature import error_signature
from loglens.functions.times import minute_of
from loglens.sources.logs import ts_literal


def _instant(value) -> Column:
    return value if isinstance(value, Column) else ts_literal(value)


def _minus(value, delta: dt.timedelta) -> Column:
    if isinstance(value, Column):
        return value - F.expr(f"INTERVAL {int(delta.total_seconds() * 1_000_000)} MICROSECONDS")
    return ts_literal(value - delta if isinstance(value, dt.datetime) else _parse(value) - delta)


def _parse(value: str) -> dt.datetime:
    v = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)


def is_error() -> Column:
    """Only the exact level 'ERROR' is an error; status codes play no part."""
    return F.coalesce(F.col("severity") == F.lit(config.ERROR_SEVERITY), F.lit(False))


def window_rows(logs: DataFrame, as_of, recent=config.RECENT, lookback=config.LOOKBACK) -> DataFrame:
    """Rows with ``as_of - lookback <= ts < as_of``, labelled 'recent' or 'baseline'."""
    ts = F.col("ts")
    lower, edge, upper = _minus(as_of, lookback), _minus(as_of, recent), _instant(as_of)
    return (logs.filter((ts >= lower) & (ts < upper))
                .withColumn("window", F.when(ts >= edge, F.lit("recent")).otherwise(F.lit("baseline"))))


def recent_error_stats(logs: DataFrame, as_of, recent=config.RECENT, cap: bool = True) -> DataFrame:
    """Per service in ``as_of - recent <= ts < as_of``: rows, errors, first and last minute."""
    ts = F.col("ts")
    cond = ts >= _minus(as_of, recent)
    if cap:
        cond = cond & (ts < _instant(as_of))
    return (logs.filter(cond).groupBy("service").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(is_error()).alias("error_count"),
        minute_of(F.min("ts")).alias("window_start"),
        minute_of(F.max("ts")).alias("window_end"),
    ))


def baseline_error_stats(logs: DataFrame, as_of, recent=config.RECENT, lookback=config.LOOKBACK) -> DataFrame:
    """Per service in ``as_of - lookback <= ts < as_of - recent``: rows, errors, error rate."""
    ts = F.col("ts")
    cond = (ts >= _minus(as_of, lookback)) & (ts < _minus(as_of, recent))
    return (logs.filter(cond).groupBy("service").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(is_error()).alias("error_count"),
    ).withColumn("error_rate", F.try_divide(F.col("error_count").cast("double"), F.col("total_requests").cast("double"))))


def spike_condition(rate: Column, baseline: Column, errors: Column, t: config.SpikeThresholds) -> Column:
    """The spike rule, evaluated in doubles in the written order (no rounding)."""
    by_ratio = rate >= F.coalesce(baseline, F.lit(float(t.no_baseline_rate))) * F.lit(float(t.multiplier))
    by_floor = (F.coalesce(baseline, F.lit(0.0)) < F.lit(float(t.low_baseline))) & (rate >= F.lit(float(t.floor_rate)))
    return (errors >= F.lit(t.min_errors)) & (by_ratio | by_floor)


def error_spikes(logs: DataFrame, as_of, preset: str | config.SpikeThresholds = "live",
                 recent=config.RECENT, lookback=config.LOOKBACK, cap: bool = True) -> DataFrame:
    """Services whose recent error rate jumped against their trailing baseline.

    One scan of ``[as_of - lookback, as_of)`` (no upper bound when ``cap`` is false)
    grouped once by service; services with no recent rows are dropped.
    """
    t = config.SPIKE_PRESETS[preset] if isinstance(preset, str) else preset
    ts = F.col("ts")
    edge = _minus(as_of, recent)
    cond = ts >= _minus(as_of, lookback)
    if cap:
        cond = cond & (ts < _instant(as_of))
    is_recent = ts >= edge
    stats = logs.filter(cond).groupBy("service").agg(
        F.count_if(is_recent).alias("total_requests"),
        F.count_if(is_recent & is_error()).alias("error_count"),
        F.min(F.when(is_recent, ts)).alias("first_ts"),
        F.max(F.when(is_recent, ts)).alias("last_ts"),
        F.count_if(~is_recent).alias("baseline_total"),
        F.count_if(~is_recent & is_error()).alias("baseline_errors"),
    ).filter(F.col("total_requests") > 0)
    rate = F.col("error_count").cast("double") / F.col("total_requests").cast("double")
    baseline = F.when(F.col("baseline_total") > 0,
                      F.col("baseline_errors").cast("double") / F.col("baseline_total").cast("double"))
    return (stats
            .withColumn("current_error_rate", rate)
            .withColumn("_b", baseline)
            .filter(spike_condition(F.col("current_error_rate"), F.col("_b"), F.col("error_count"), t))
            .select("service",
                    minute_of(F.col("first_ts")).alias("window_start"),
                    minute_of(F.col("last_ts")).alias("window_end"),
                    "error_count", "total_requests", "current_error_rate",
                    F.coalesce(F.col("_b"), F.lit(0.0)).alias("baseline_error_rate"),
                    F.lit("ERROR_SPIKE").alias("anomaly_type"))
            .orderBy(F.desc("error_count"), F.asc("service")))


def _p95(column: str, exact: bool) -> Column:
    if exact:
        return F.expr(f"percentile_disc(0.95) WITHIN GROUP (ORDER BY {column})").cast("long")
    return F.percentile_approx(F.col(column), 0.95, config.APPROX_ACCURACY).cast("long")


def latency_window_stats(logs: DataFrame, start, end, exact: bool = True) -> DataFrame:
    """Per service over ``start <= ts < end`` with non-null latency: p95, mean, count, first minute."""
    ts = F.col("ts")
    rows = logs.filter((ts >= _instant(start)) & (ts < _instant(end)) & F.col("latency_ms").isNotNull())
    return rows.groupBy("service").agg(
        _p95("latency_ms", exact).alias("p95"),
        F.avg(F.col("latency_ms").cast("double")).alias("avg_latency"),
        F.count(F.lit(1)).alias("request_count"),
        minute_of(F.min("ts")).alias("window_start"),
    )


def latency_regressions(logs: DataFrame, as_of, recent=config.RECENT, lookback=config.LOOKBACK,
                        exact: bool = True, thresholds: config.LatencyThresholds = config.LATENCY_DEFAULT) -> DataFrame:
    """Services whose recent p95 latency is at least ``multiplier`` times their baseline p95.

    Both windows come from one scan: each percentile reads only its window's latencies.
    """
    ts = F.col("ts")
    edge = _minus(as_of, recent)
    rows = (logs.filter((ts >= _minus(as_of, lookback)) & (ts < _instant(as_of)) & F.col("latency_ms").isNotNull())
                .withColumn("_recent", ts >= edge)
                .withColumn("_r_lat", F.when(F.col("_recent"), F.col("latency_ms")))
                .withColumn("_b_lat", F.when(~F.col("_recent"), F.col("latency_ms"))))
    stats = rows.groupBy("service").agg(
        _p95("_r_lat", exact).alias("current_p95"),
        _p95("_b_lat", exact).alias("_bp"),
        F.count("_r_lat").alias("request_count"),
        minute_of(F.min(F.when(F.col("_recent"), ts))).alias("window_start"),
    ).filter(F.col("request_count") > 0)
    t = thresholds
    fire = (F.col("request_count") >= F.lit(t.min_requests)) & (
        F.col("current_p95") >= F.coalesce(F.col("_bp"), F.lit(t.no_baseline_p95).cast("long")) * F.lit(t.multiplier))
    return (stats.filter(fire)
                 .select("service", "window_start", "current_p95",
                         F.coalesce(F.col("_bp"), F.lit(0).cast("long")).alias("baseline_p95"),
                         "request_count", F.lit("LATENCY_SPIKE").alias("anomaly_type"))
                 .orderBy(F.desc("current_p95"), F.asc("service")))


def signed_errors(logs: DataFrame) -> DataFrame:
    """Error rows with a signature recomputed from the message; unsigned rows dropped."""
    return (logs.filter(is_error())
                .withColumn("error_signature", error_signature(F.col("message")))
                .filter(F.col("error_signature").isNotNull()))


def recent_signature_counts(logs: DataFrame, as_of, recent=config.SIGNATURE_RECENT) -> DataFrame:
    ts = F.col("ts")
    rows = signed_errors(logs.filter((ts >= _minus(as_of, recent)) & (ts < _instant(as_of))))
    return rows.groupBy("service", "error_signature").agg(
        F.count(F.lit(1)).alias("occurrence_count"), F.min("ts").alias("first_seen"))


def known_signatures(logs: DataFrame, as_of, recent=config.SIGNATURE_RECENT,
                     lookback=config.SIGNATURE_LOOKBACK) -> DataFrame:
    ts = F.col("ts")
    rows = signed_errors(logs.filter((ts >= _minus(as_of, lookback)) & (ts < _minus(as_of, recent))))
    return rows.select("service", "error_signature").distinct()


def novel_signatures(logs: DataFrame, as_of, recent=config.SIGNATURE_RECENT,
                     lookback=config.SIGNATURE_LOOKBACK, min_count: int = config.MIN_NOVEL_OCCURRENCES) -> DataFrame:
    """Signatures a service logged at least ``min_count`` times recently but never in the lookback.

    One scan of the lookback day grouped by (service, signature): a group is novel when
    it has enough recent rows and none in the baseline part.
    """
    ts = F.col("ts")
    edge = _minus(as_of, recent)
    rows = signed_errors(logs.filter((ts >= _minus(as_of, lookback)) & (ts < _instant(as_of))))
    is_recent = ts >= edge
    groups = rows.groupBy("service", "error_signature").agg(
        F.count_if(is_recent).alias("occurrence_count"),
        F.min(F.when(is_recent, ts)).alias("window_start"),
        F.count_if(~is_recent).alias("_known"),
    )
    return (groups.filter((F.col("occurrence_count") >= F.lit(min_count)) & (F.col("_known") == 0))
                  .select("service", "error_signature", "occurrence_count", "window_start",
                          F.lit("NOVEL_SIGNATURE").alias("anomaly_type"))
                  .orderBy(F.desc("occurrence_count"), F.asc("service"), F.asc("error_signature")))
