"""Replaying the once-a-minute detectors over a past range in one job.

Raw rows are first reduced to per-minute buckets (an aggregation with map-side
combine, so a hot service costs no more than its number of minutes). Every tick is
then evaluated with range-framed window functions over the bucket rows of its service:
tick rows are unioned with bucket rows, ordered by minute, and each frame sums exactly
the buckets of the tick's recent or baseline window. A tick only exists where its
recent window has rows, so quiet minutes cost nothing.

Exact latency percentiles cannot be summed from buckets; they use per-minute
(latency, count) histograms, whose size is bounded by the number of distinct latency
values rather than by the number of rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens import config
from loglens.functions.times import from_minute_index, minute_index
from loglens.operators.detectors import is_error, signed_errors, spike_condition
from loglens.sources.logs import ts_literal


def _minutes(delta: dt.timedelta) -> int:
    return int(delta.total_seconds() // 60)


def _index(value: dt.datetime) -> int:
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    v = value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return int((v - epoch).total_seconds() // 60)


def _ticks_from(buckets: DataFrame, keys: list[str], reach: int, lo: int, hi: int) -> DataFrame:
    """Tick rows t in [m + 1, m + reach] for every bucket minute m, clipped to [lo, hi]."""
    ticks = buckets.select(*keys, F.explode(F.sequence(F.col("idx") + 1, F.col("idx") + reach)).alias("idx"))
    return ticks.filter((F.col("idx") >= lo) & (F.col("idx") <= hi)).distinct()


def _scan(logs: DataFrame, lo_idx: int, hi_idx: int, lookback_min: int) -> DataFrame:
    """Rows that can fall in any tick's windows: [lo - lookback, hi) in minutes."""
    lower = ts_literal(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=lo_idx - lookback_min))
    upper = ts_literal(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=hi_idx))
    return logs.filter((F.col("ts") >= lower) & (F.col("ts") < upper))


def minute_error_counts(logs: DataFrame) -> DataFrame:
    """Per (service, minute index): rows ``n`` and errors ``e``."""
    return (logs.groupBy("service", minute_index(F.col("ts")).alias("idx"))
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_error()).alias("e")))


def evaluate_spike_ticks(buckets: DataFrame, ticks: DataFrame, preset: str = "live",
                         recent=config.RECENT, lookback=config.LOOKBACK) -> DataFrame:
    """Evaluate the spike rule at the given (service, idx) ticks from minute buckets.

    Returns every tick whose recent window holds rows, with the spike columns and a
    ``fires`` flag, so a later evaluation can also retract an earlier firing.
    """
    t = config.SPIKE_PRESETS[preset]
    r, b = _minutes(recent), _minutes(lookback)
    tick_rows = ticks.select("service", "idx").distinct().select(
        "service", "idx", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("e"),
        F.lit(True).alias("is_tick"))
    rows = buckets.select("service", "idx", F.col("n").cast("long"), F.col("e").cast("long"),
                          F.lit(False).alias("is_tick")).unionByName(tick_rows)
    order = Window.partitionBy("service").orderBy("idx")
    recent_w, base_w = order.rangeBetween(-r, -1), order.rangeBetween(-b, -(r + 1))
    bucket_idx = F.when(~F.col("is_tick"), F.col("idx"))
    evaluated = rows.select(
        "service", "idx", "is_tick",
        F.sum("n").over(recent_w).alias("total_requests"),
        F.sum("e").over(recent_w).alias("error_count"),
        F.min(bucket_idx).over(recent_w).alias("first_idx"),
        F.max(bucket_idx).over(recent_w).alias("last_idx"),
        F.sum("n").over(base_w).alias("base_n"),
        F.sum("e").over(base_w).alias("base_e"),
    ).filter(F.col("is_tick") & (F.col("total_requests") > 0))
    rate = F.col("error_count").cast("double") / F.col("total_requests").cast("double")
    baseline = F.when(F.coalesce(F.col("base_n"), F.lit(0)) > 0,
                      F.col("base_e").cast("double") / F.col("base_n").cast("double"))
    scored = evaluated.withColumn("current_error_rate", rate).withColumn("_b", baseline)
    fires = spike_condition(F.col("current_error_rate"), F.col("_b"), F.col("error_count"), t)
    return scored.select(from_minute_index(F.col("idx")).alias("tick"), "service",
                         from_minute_index(F.col("first_idx")).alias("window_start"),
                         from_minute_index(F.col("last_idx")).alias("window_end"),
                         F.col("error_count").cast("long"), F.col("total_requests").cast("long"),
                         "current_error_rate",
                         F.coalesce(F.col("_b"), F.lit(0.0)).alias("baseline_error_rate"),
                         F.coalesce(fires, F.lit(False)).alias("fires"))


SPIKE_COLUMNS = ["tick", "service", "window_start", "window_end", "error_count", "total_requests",
                 "current_error_rate", "baseline_error_rate"]


def spikes_from_buckets(buckets: DataFrame, lo: int | None = None, hi: int | None = None, preset: str = "live",
                        recent=config.RECENT, lookback=config.LOOKBACK) -> DataFrame:
    """Error-spike firings per (tick, service) from minute buckets (service, idx, n, e).

    Ticks are the minutes whose recent window holds rows, clipped to [lo, hi] when given.
    """
    r = _minutes(recent)
    ticks = buckets.select("service", F.explode(F.sequence(F.col("idx") + 1, F.col("idx") + r)).alias("idx"))
    if lo is not None:
        ticks = ticks.filter(F.col("idx") >= lo)
    if hi is not None:
        ticks = ticks.filter(F.col("idx") <= hi)
    evaluated = evaluate_spike_ticks(buckets, ticks, preset, recent, lookback)
    return evaluated.filter("fires").select(*SPIKE_COLUMNS)


def backfill_error_spikes(logs: DataFrame, start: dt.datetime, end: dt.datetime, preset: str = "live",
                          recent=config.RECENT, lookback=config.LOOKBACK) -> DataFrame:
    """Every (tick, service) firing of the error-spike rule for whole-minute ticks in [start, end]."""
    lo, hi = _index(start), _index(end)
    buckets = minute_error_counts(_scan(logs, lo, hi, _minutes(lookback)))
    return spikes_from_buckets(buckets, lo, hi, preset, recent, lookback)


def _exact_p95(hist: DataFrame, keys: list[str], first_of: str | None = None) -> DataFrame:
    """Smallest value v with count(<= v) >= 95% of the group's values, from (value, count) rows.

    A running count over values ascending (ties included by the range frame) picks the
    first value reaching the rank, in integer arithmetic. ``first_of`` also returns the
    group's smallest value of that column from the same pass.
    """
    upto = Window.partitionBy(*keys).orderBy("v").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    extra = [F.min(first_of).over(whole).alias("_first")] if first_of else []
    ranked = hist.select(*keys, "v", F.sum("c").over(upto).alias("cum"), F.sum("c").over(whole).alias("n"), *extra)
    aggs = [F.min("v").alias("p95"), F.first("n").alias("n")]
    if first_of:
        aggs.append(F.first("_first").alias(f"first_{first_of}"))
    return ranked.filter(F.col("cum") * 100 >= F.col("n") * 95).groupBy(*keys).agg(*aggs)


#: Latencies at which the rows of a baseline are counted first, in steps of a quarter.
LADDER = [0, *sorted({int(1.25 ** i) for i in range(70)})]


def _can_fire(recent: DataFrame, hist: DataFrame, r: int, b: int, multiplier) -> DataFrame:
    """The ``recent`` ticks whose baseline may be low enough for a regression.

    A tick fires only if 95% of its baseline values are at most its own percentile over the
    multiplier. Each minute counts its values up to each step of ``LADDER``, running sums give
    these counts for every baseline, and the next step above that limit decides.
    """
    steps = [f"s{i}" for i in range(len(LADDER))]
    minutes = hist.groupBy("service", "idx").agg(F.sum("c").alias("all"), *[F.sum(F.when(F.col("v") <= x, F.col("c")).otherwise(0)).alias(s) for s, x in zip(steps, LADDER)])
    rows = minutes.unionByName(recent.select("service", F.col("tick").alias("idx"), *[c for c in recent.columns if c != "service"]), allowMissingColumns=True)
    order = Window.partitionBy("service").orderBy("idx")

    def upto(minutes_before: int) -> list[Column]:
        frame = order.rangeBetween(Window.unboundedPreceding, -minutes_before)
        return [F.coalesce(F.sum(s).over(frame), F.lit(0)) for s in (*steps, "all")]

    base = F.array(*[near - far for near, far in zip(upto(r + 1), upto(b + 1))])
    step = F.size(F.filter(F.array(*map(F.lit, LADDER)), lambda x: x * multiplier < F.col("p95")))
    return (rows.withColumn("base", base).where("tick IS NOT NULL").where(F.col("base")[step] * 100 >= F.col("base")[len(LADDER)] * 95)
                .select(*recent.columns))


def backfill_latency_regressions(logs: DataFrame, start: dt.datetime, end: dt.datetime,
                                 recent=config.RECENT, lookback=config.LOOKBACK,
                                 thresholds: config.LatencyThresholds = config.LATENCY_DEFAULT) -> DataFrame:
    """Every (tick, service) firing of the latency-regression rule (exact p95) for ticks in [start, end]."""
    lo, hi = _index(start), _index(end)
    r, b = _minutes(recent), _minutes(lookback)
    hist = (_scan(logs, lo, hi, b).filter(F.col("latency_ms").isNotNull())
            .groupBy("service", minute_index(F.col("ts")).alias("idx"), F.col("latency_ms").alias("v"))
            .agg(F.count(F.lit(1)).alias("c")))
    # Recent window: each minute's histogram serves the next r ticks.
    recent_hist = hist.select("service", "v", "c", "idx",
                              F.explode(F.sequence(F.col("idx") + 1, F.col("idx") + r)).alias("tick"))
    recent_hist = recent_hist.filter((F.col("tick") >= lo) & (F.col("tick") <= hi))
    recent = (_exact_p95(recent_hist, ["service", "tick"], first_of="idx")
              .filter(F.col("n") >= thresholds.min_requests))
    recent = _can_fire(recent, hist, r, b, thresholds.multiplier)
    # Baseline only for ticks that can fire: spread each candidate tick over its baseline
    # minutes and join the minute histograms, instead of copying every histogram row.
    wanted = recent.select("service", "tick")
    base_minutes = wanted.select("service", "tick", F.explode(
        F.sequence(F.col("tick") - b, F.col("tick") - (r + 1))).alias("idx"))
    base_hist = base_minutes.join(hist, ["service", "idx"]).select("service", "tick", "v", "c")
    base = _exact_p95(base_hist, ["service", "tick"]).select("service", "tick", F.col("p95").alias("bp"))
    joined = recent.join(base, ["service", "tick"], "left")
    fire = F.col("p95") >= F.coalesce(F.col("bp"), F.lit(thresholds.no_baseline_p95).cast("long")) * thresholds.multiplier
    return joined.filter(fire).select(
        from_minute_index(F.col("tick")).alias("tick"), "service",
        from_minute_index(F.col("first_idx")).alias("window_start"),
        F.col("p95").cast("long").alias("current_p95"),
        F.coalesce(F.col("bp"), F.lit(0)).cast("long").alias("baseline_p95"),
        F.col("n").cast("long").alias("request_count"))


def backfill_novel_signatures(logs: DataFrame, start: dt.datetime, end: dt.datetime,
                              recent=config.SIGNATURE_RECENT, lookback=config.SIGNATURE_LOOKBACK,
                              min_count: int = config.MIN_NOVEL_OCCURRENCES) -> DataFrame:
    """Every (tick, service, signature) that novel-signature detection reports for ticks in [start, end]."""
    lo, hi = _index(start), _index(end)
    r, b = _minutes(recent), _minutes(lookback)
    keys = ["service", "error_signature"]
    buckets = (signed_errors(_scan(logs, lo, hi, b))
               .groupBy(*keys, minute_index(F.col("ts")).alias("idx"))
               .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts")))
    ticks = _ticks_from(buckets, keys, r, lo, hi).select(
        *keys, "idx", F.lit(0).cast("long").alias("n"), F.lit(None).cast("timestamp").alias("first_ts"),
        F.lit(True).alias("is_tick"))
    rows = buckets.withColumn("is_tick", F.lit(False)).unionByName(ticks)
    order = Window.partitionBy(*keys).orderBy("idx")
    recent_w = order.rangeBetween(-r, -1)
    # The latest bucket at least r + 1 minutes back; known when it is within the lookback.
    before_w = order.rangeBetween(Window.unboundedPreceding, -(r + 1))
    evaluated = rows.select(
        *keys, "idx", "is_tick",
        F.sum("n").over(recent_w).alias("occurrence_count"),
        F.min("first_ts").over(recent_w).alias("window_start"),
        F.max(F.when(~F.col("is_tick"), F.col("idx"))).over(before_w).alias("last_before"),
    )
    novel = (F.col("occurrence_count") >= min_count) & (
        F.col("last_before").isNull() | (F.col("last_before") < F.col("idx") - b))
    return evaluated.filter(F.col("is_tick") & novel).select(
        from_minute_index(F.col("idx")).alias("tick"), *keys,
        F.col("occurrence_count").cast("long"), "window_start")


def backfill_anomalies(logs: DataFrame, start: dt.datetime, end: dt.datetime,
                       detectors=("error_spike",), spike_ticks: DataFrame | None = None) -> DataFrame:
    """Per-tick anomalies of the chosen detectors in the common anomaly schema, plus ``tick``.

    ``spike_ticks`` (service, idx) limits error-spike evaluation to those ticks, e.g. the
    ones a newly arrived batch of rows can change; they must lie in [start, end].
    """
    from loglens.operators import anomalies as an

    parts = []
    if "error_spike" in detectors:
        if spike_ticks is None:
            spikes = backfill_error_spikes(logs, start, end)
        else:
            buckets = minute_error_counts(_scan(logs, _index(start), _index(end), _minutes(config.LOOKBACK)))
            spikes = evaluate_spike_ticks(buckets, spike_ticks).filter("fires").select(*SPIKE_COLUMNS)
        parts.append(spikes.withColumn("anomaly_type", F.lit("ERROR_SPIKE")))
    if "latency" in detectors:
        parts.append(backfill_latency_regressions(logs, start, end).withColumn("anomaly_type", F.lit("LATENCY_SPIKE")))
    if "novel_signature" in detectors:
        parts.append(backfill_novel_signatures(logs, start, end).withColumn("anomaly_type", F.lit("NOVEL_SIGNATURE")))
    if not parts:
        raise ValueError("no detectors chosen")
    return an.to_anomalies(*parts, keep=("tick",))


BACKFILL_INCIDENT_COLUMNS = ["id", "first_tick", "service", "severity", "anomaly_type", "start_ts", "end_ts",
                             "error_count", "current_rate", "baseline_rate", "current_p95", "error_signature",
                             "occurrence_count"]


def backfill_incident_records(logs: DataFrame, start: dt.datetime, end: dt.datetime,
                              detectors=("error_spike",), spike_ticks: DataFrame | None = None) -> DataFrame:
    """The incident record each id would have got from the live detector: earliest tick wins.

    Among ticks producing one id: the earliest, then the highest occurrence count, then the
    lowest signature; the record's creation time is that tick.
    """
    from loglens.operators import anomalies as an

    found = an.add_severity(an.add_incident_id(backfill_anomalies(logs, start, end, detectors, spike_ticks)))
    return an.new_incident_records(found, F.col("tick"), first=[F.asc("tick")])


def spike_preset_backtest(logs: DataFrame, start: dt.datetime, end: dt.datetime, presets=tuple(config.SPIKE_PRESETS)) -> DataFrame:
    """How often each preset of spike thresholds would have alerted per service at the minutes in [start, end].

    ``incidents`` counts the different window starts among the firings, ``episodes`` the runs of
    firings at consecutive minutes. All presets share one pass over the logs.
    """
    firings = [backfill_error_spikes(logs, start, end, p).select(F.lit(p).alias("preset"), "service", "tick", "window_start") for p in presets]
    before = F.lag(minute_index(F.col("tick"))).over(Window.partitionBy("preset", "service").orderBy("tick"))
    opens = F.coalesce(minute_index(F.col("tick")) - before > 1, F.lit(True))
    return (reduce(DataFrame.unionByName, firings).withColumn("opens", opens).groupBy("preset", "service").agg(
        F.count("*").alias("firing_ticks"), F.count_distinct("window_start").alias("incidents"), F.count_if("opens").alias("episodes"),
        F.min("tick").alias("first_tick"), F.max("tick").alias("last_tick")))
