"""Evidence for incidents: top error groups and latency of the service in each incident's window.

Logs are counted once per slice of time, not once per incident. Each service's time is cut at
whole minutes and where a window begins or ends, and the counts are summed up over hours and
days. A window takes its whole days, the whole hours around them and the slices of the minutes
around those, so what it reads does not grow with the rows in it, however long it lasts. Minutes,
hours and days that no window takes are left out before logs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens import config
from loglens.functions.signature import error_signature
from loglens.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, minute_index
from loglens.operators.detectors import is_error

#: Lengths of time over which counts are summed up, ascending.
UNITS = (MICROS_PER_MINUTE, MICROS_PER_HOUR, MICROS_PER_DAY)
#: Most rows about windows that travel to the logs; with more, both sides are shuffled.
BROADCAST_ROWS = 1_000_000

TOP_ERROR_TYPE = "array<struct<message:string,error_signature:string,status_code:bigint,request_path:string,count:bigint>>"


def incident_logs(incidents: DataFrame, logs: DataFrame, include_last_minute: bool = False) -> DataFrame:
    """Pairs (incident id, log row) for rows of the incident's service in its window.

    The join key is (service, minute), with each window spread over its minutes. Pairs grow with the
    rows times the incidents; figures per incident are cheaper from ``over_windows``.

    The incidents' overall span is computed first (one small aggregate) and applied to
    the log scan, so only the days and row groups that some incident covers are read.

    With ``include_last_minute`` the window runs to ``end_ts + 1 minute`` (exclusive),
    keeping the rows of the final partial minute.
    """
    windows = incidents.select("id", "service", "start_ts", "end_ts")
    if include_last_minute:
        windows = windows.withColumn("_end", F.col("end_ts") + F.expr("INTERVAL 1 MINUTE"))
    else:
        windows = windows.withColumn("_end", F.col("end_ts"))
    spread = (windows.filter(F.col("start_ts") <= F.col("_end"))
                     .withColumn("_imin", F.explode(F.sequence(minute_index(F.col("start_ts")),
                                                               minute_index(F.col("_end")))))
                     .withColumnRenamed("service", "_svc"))
    # Read only the time span the incidents cover; the bounds reach the Parquet scan.
    span = windows.agg(F.unix_micros(F.min("start_ts")).alias("lo"), F.unix_micros(F.max("_end")).alias("hi")).first()
    if span is not None and span["lo"] is not None:
        logs = logs.filter((F.col("ts") >= F.timestamp_micros(F.lit(span["lo"])))
                           & (F.col("ts") <= F.timestamp_micros(F.lit(span["hi"]))))
    keyed = logs.withColumn("_minute", minute_index(F.col("ts")))
    joined = keyed.join(spread, (F.col("service") == F.col("_svc")) & (F.col("_minute") == F.col("_imin")))
    inside = (F.col("ts") >= F.col("start_ts")) & (
        (F.col("ts") < F.col("_end")) if include_last_minute else (F.col("ts") <= F.col("_end")))
    return joined.filter(inside).drop("_svc", "_minute", "_imin", "_end")


def _floor(us: Column, unit: int | Column) -> Column:
    return us - F.pmod(us, F.lit(unit) if isinstance(unit, int) else unit)


def incident_windows(incidents: DataFrame, include_last_minute: bool = False) -> DataFrame:
    """``id``, ``service`` and the window from ``lo`` to before ``hi``, in microseconds; empty windows are left out."""
    end = F.unix_micros("end_ts") + F.lit(MICROS_PER_MINUTE if include_last_minute else 1)
    return incidents.select("id", "service", F.unix_micros("start_ts").alias("lo"), end.alias("hi")).where("lo < hi")


def in_slices(windows: DataFrame, logs: DataFrame) -> DataFrame:
    """``logs`` in the windows' overall span, with ``at``, the start of the slice of time that holds the row."""
    span = windows.agg(F.min("lo").alias("lo"), (F.max("hi") - 1).alias("last"), F.count("*").alias("n")).first()
    if span["lo"] is None:
        logs = logs.where(F.lit(False))
    else:
        logs = logs.filter((F.col("ts") >= F.timestamp_micros(F.lit(span["lo"]))) & (F.col("ts") <= F.timestamp_micros(F.lit(span["last"]))))
    cuts = (windows.select("service", F.explode(F.array("lo", "hi")).alias("cut")).withColumn("minute", _floor(F.col("cut"), MICROS_PER_MINUTE))
                   .where("cut != minute").groupBy("service", "minute").agg(F.collect_set("cut").alias("cuts")))
    cuts = F.broadcast(cuts) if 2 * span["n"] <= BROADCAST_ROWS else cuts
    us = F.unix_micros("ts")
    keyed = logs.withColumn("minute", _floor(us, MICROS_PER_MINUTE)).join(cuts, ["service", "minute"], "left")
    return keyed.withColumn("at", F.coalesce(F.array_max(F.filter("cuts", lambda c: c <= us)), "minute")).drop("minute", "cuts")


def window_units(windows: DataFrame) -> DataFrame:
    """The days, hours and minutes (``unit``, ``start``) that make up each window."""
    def starts(first: Column, end: Column, unit: int) -> Column:
        found = F.when(first < end, F.sequence(first, end - unit, F.lit(unit))).otherwise(F.array().cast("array<long>"))
        return F.transform(found, lambda s: F.struct(F.lit(unit).alias("unit"), s.alias("start")))

    lo, hi, parts, inner = F.col("lo"), F.col("hi"), [], None
    for unit in reversed(UNITS):
        least = unit == UNITS[0]  # the first and last minute may lie partly in the window
        first, end = (_floor(lo, unit), _floor(hi + (unit - 1), unit)) if least else (_floor(lo + (unit - 1), unit), _floor(hi, unit))
        parts += [starts(first, end, unit)] if inner is None else [starts(first, F.coalesce(inner[0], end), unit), starts(F.coalesce(inner[1], end), end, unit)]
        inner = F.when(first < end, first), F.when(first < end, end)
    return windows.select("id", "service", "lo", "hi", F.inline(F.concat(*parts)))


def by_unit(slices: DataFrame, windows: DataFrame | None = None) -> DataFrame:
    """Each row of a slice three times: in its slice of a minute, its hour and its day (``unit``, ``start``, ``at``).

    With ``windows``, only in those that make up one of them.
    """
    units = slices.withColumn("unit", F.explode(F.array(*map(F.lit, UNITS)))).withColumn("start", _floor(F.col("at"), F.col("unit")))
    units = units.withColumn("at", F.when(F.col("unit") == UNITS[0], F.col("at")).otherwise(F.col("start")))
    if windows is None:
        return units
    taken = window_units(windows).select("service", "unit", "start").distinct()
    return units.join(F.broadcast(taken) if taken.count() <= BROADCAST_ROWS else taken, ["service", "unit", "start"], "left_semi")


def over_windows(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """The rows of ``counts``, made by ``by_unit``, that make up each window, with its ``id``."""
    return window_units(windows).join(counts, ["service", "unit", "start"]).where("at >= lo AND at < hi").drop("lo", "hi", "unit", "start", "at")


def _spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over all shuffle partitions. Small ones are not merged, so that each task sorts a small share."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def top_errors(incidents: DataFrame, logs: DataFrame, k: int = 10, include_last_minute: bool = False) -> DataFrame:
    """The ``k`` largest error groups per incident, grouped on the raw message.

    Groups are (message, signature, status_code, request_path); null values form their own
    groups. Ranked by count descending, then the four keys ascending with nulls last.

    A group is left out of a slice, hour or day where ``k`` others come before it even if all its
    rows in all windows counted: in no window around that time can it be among the first ``k``.
    """
    windows, keys = incident_windows(incidents, include_last_minute), ["message", "status_code", "request_path"]

    def place(count: str) -> Column:
        return F.struct((-F.col(count)).alias("n"), "message", F.col("status_code").isNull().alias("no_status"), "status_code",
                        F.col("request_path").isNull().alias("no_path"), "request_path")

    rows = by_unit(in_slices(windows, logs.filter(is_error()).select("service", "ts", *keys)).drop("ts"), windows)
    counts = _spread(rows, "service", *keys).groupBy("service", "unit", "start", "at", *keys).agg(F.count("*").alias("n"))
    counts = _spread(counts.withColumn("total", F.sum("n").over(Window.partitionBy("service", *keys))), "service", "unit", "start")
    part = Window.partitionBy("service", "unit", "start", "at").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = counts.withColumn("place", place("n")).withColumn("kth", F.nth_value("place", k).over(part))
    counts = counts.where(F.col("kth").isNull() | (place("total") <= F.col("kth"))).drop("place", "kth", "total")

    groups = _spread(over_windows(windows, counts), "id").groupBy("id", *keys).agg(F.sum("n").alias("count"))
    w = Window.partitionBy("id").orderBy(F.desc("count"), F.asc_nulls_last("message"), F.asc_nulls_last("status_code"), F.asc_nulls_last("request_path"))
    best = groups.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return best.select("id", "rank", "message", error_signature(F.col("message")).alias("error_signature"), "status_code", "request_path", "count")


def _thinned(counts: DataFrame) -> DataFrame:
    """Latency counts of which each slice, hour or day keeps at most ``APPROX_ACCURACY`` observed values.

    The rows below a kept value stay exact, so ranks in a sum of slices are off by less than one in ``APPROX_ACCURACY``.
    """
    part = ["service", "unit", "start", "at"]
    upto = F.sum("n").over(Window.partitionBy(*part).orderBy("latency_ms"))
    step = F.ceil(upto * config.APPROX_ACCURACY / F.sum("n").over(Window.partitionBy(*part)))
    return counts.withColumn("step", step).groupBy(*part, "step").agg(F.max("latency_ms").alias("latency_ms"), F.sum("n").alias("n"), F.sum("ms").alias("ms")).drop("step")


def incident_latency(incidents: DataFrame, logs: DataFrame, exact: bool = True, include_last_minute: bool = False) -> DataFrame:
    """Mean and p50/p95/p99 latency per incident; no latencies gives 0.0, 0, 0, 0."""
    windows = incident_windows(incidents, include_last_minute)
    rows = by_unit(in_slices(windows, logs.filter(F.col("latency_ms").isNotNull()).select("service", "ts", "latency_ms")).drop("ts"), windows)
    counts = _spread(rows, "service", "unit", "start").groupBy("service", "unit", "start", "at", "latency_ms").agg(F.count("*").alias("n"))
    counts = counts.withColumn("ms", F.col("latency_ms").cast("double") * F.col("n"))
    values = _spread(over_windows(windows, counts if exact else _thinned(counts)), "id").groupBy("id", "latency_ms").agg(F.sum("n").alias("n"), F.sum("ms").alias("ms"))
    ranked = values.withColumns({"upto": F.sum("n").over(Window.partitionBy("id").orderBy("latency_ms")), "total": F.sum("n").over(Window.partitionBy("id"))})
    stats = ranked.groupBy("id").agg((F.sum("ms") / F.sum("n")).alias("avg_latency"), *[
        F.min(F.when(F.col("upto") * 100 >= F.col("total") * q, F.col("latency_ms"))).alias(f"p{q}") for q in (50, 95, 99)])
    zero = F.lit(0).cast("long")
    return incidents.select("id").join(stats, "id", "left").select(
        "id", F.coalesce("avg_latency", F.lit(0.0)).alias("avg_latency"), *[F.coalesce(c, zero).alias(c) for c in ("p50", "p95", "p99")])


def collect_evidence(incidents: DataFrame, logs: DataFrame, k: int = 10, exact: bool = False,
                     include_last_minute: bool = False) -> DataFrame:
    """One row per incident: its top error groups in rank order and its latency figures."""
    tops = top_errors(incidents, logs, k, include_last_minute)
    nested = tops.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
        "rank", "message", "error_signature", "status_code", "request_path", "count"))).alias("_tops"))
    nested = nested.select("id", F.transform("_tops", lambda e: F.struct(
        e["message"].alias("message"), e["error_signature"].alias("error_signature"),
        e["status_code"].alias("status_code"), e["request_path"].alias("request_path"),
        e["count"].alias("count"))).alias("top_errors"))
    latency = incident_latency(incidents, logs, exact, include_last_minute)
    base = incidents.select("id", "service", "start_ts", "end_ts")
    return (base.join(nested, "id", "left").join(latency, "id", "left").select(
        "id", "service", "start_ts", "end_ts",
        F.coalesce(F.col("top_errors"), F.array().cast(TOP_ERROR_TYPE)).alias("top_errors"),
        F.struct("avg_latency", "p50", "p95", "p99").alias("latency"),
    ))


def error_digest_text(top_errors_col, n: int = 5, width: int = 100):
    def line(e):
        return F.concat(
            F.lit("  - ["), e["count"].cast("string"), F.lit("x] (HTTP "),
            F.coalesce(e["status_code"].cast("string"), F.lit("")), F.lit(") "),
            F.coalesce(F.substring(e["message"], 1, width), F.lit("")))

    return F.array_join(F.transform(F.slice(top_errors_col, 1, n), line), "\n")


def error_digest(evidence: DataFrame, n: int = 5, width: int = 100) -> DataFrame:
    """Per incident, the first ``n`` top errors as prompt lines: count, status, message cut to ``width``."""
    return evidence.select("id", error_digest_text(F.col("top_errors"), n, width).alias("digest"))


def incident_timeline(incidents: DataFrame, logs: DataFrame, lead_minutes: int = 60) -> DataFrame:
    """Minute-by-minute traffic of each incident's service, from ``lead_minutes`` before its
    start minute to its end minute, zeros where the service logged nothing.

    Logs are reduced to (service, minute) counts over the incidents' span first, so the
    join touches one row per service-minute, not one per log row.
    """
    from loglens.functions.times import from_minute_index
    from loglens.operators.backfill import minute_error_counts

    spans = incidents.select("id", "service", minute_index(F.col("start_ts")).alias("_s"),
                             minute_index(F.col("end_ts")).alias("_e")).filter(F.col("_s") <= F.col("_e"))
    minutes = spans.select("id", "service", "_s", F.explode(
        F.sequence(F.col("_s") - lead_minutes, F.col("_e"))).alias("idx"))
    bounds = spans.agg(F.min("_s").alias("lo"), F.max("_e").alias("hi")).first()
    if bounds is not None and bounds["lo"] is not None:
        lo_us = (bounds["lo"] - lead_minutes) * 60_000_000
        hi_us = (bounds["hi"] + 1) * 60_000_000
        logs = logs.filter((F.col("ts") >= F.timestamp_micros(F.lit(lo_us))) & (F.col("ts") < F.timestamp_micros(F.lit(hi_us))))
    counts = minute_error_counts(logs)
    joined = minutes.join(counts, ["service", "idx"], "left")
    return joined.select(
        "id", from_minute_index(F.col("idx")).alias("minute"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total_requests"),
        F.coalesce(F.col("e"), F.lit(0)).cast("long").alias("error_count"),
        (F.col("idx") >= F.col("_s")).alias("in_window"))
