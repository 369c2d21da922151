"""Stretches in which a service stopped logging although its usual pace promised rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, hour_of
from loglens.sources.logs import ts_literal


def service_silences(logs: DataFrame, as_of: dt.datetime, missed: int = 10) -> DataFrame:
    """Silences up to ``as_of``: gaps in which at least ``missed`` rows were due at the pace of the day before.

    A gap runs from one time at which the service logged to the next, or to ``as_of``, where
    ``resumed_at`` is null. ``usual_rows`` counts the rows of the 24 hours that end with ``last_seen``,
    and ``expected_rows`` is what that pace promises for the gap. All severities and repeated rows count.

    A service's rows are compared hour by hour, so that a busy service is spread over many tasks; only
    totals per hour are put in order for the whole service. They bound the rows of the day before from
    above, which leaves few gaps for which the oldest hour must be counted row by row.
    """
    due = lambda rows: (F.col("_end") - F.col("_us")).cast("decimal(20,0)") * rows.cast("decimal(18,0)")
    silent = lambda rows: due(rows) >= F.lit(missed * MICROS_PER_DAY).cast("decimal(38,0)")
    seen = logs.filter(F.col("ts") <= ts_literal(as_of)).groupBy(
        "service", F.unix_micros(hour_of(F.col("ts"))).alias("_hour"), F.unix_micros("ts").alias("_us")).agg(F.count("*").alias("n"))

    within = Window.partitionBy("service", "_hour").orderBy("_us")
    times = seen.select("service", "_hour", "_us", F.lead("_us").over(within).alias("_next"), F.sum("n").over(within).alias("_upto"))
    by_hour = Window.partitionBy("service").orderBy("_hour")

    def rows_between(first: int, last: int) -> Column:
        return F.coalesce(F.sum("n").over(by_hour.rangeBetween(-first * MICROS_PER_HOUR, -last * MICROS_PER_HOUR)), F.lit(0))

    hours = seen.groupBy("service", "_hour").agg(F.min("_us").alias("_first"), F.sum("n").alias("n")).select(
        "service", "_hour", F.lead("_first").over(by_hour).alias("_later"), rows_between(23, 1).alias("_whole"), rows_between(24, 24).alias("_oldest"))
    gaps = (times.join(hours, ["service", "_hour"]).withColumn("_resumed", F.coalesce("_next", "_later"))
            .withColumn("_end", F.coalesce("_resumed", F.unix_micros(ts_literal(as_of))))
            .filter(silent(F.col("_upto") + F.col("_whole") + F.col("_oldest"))))

    day_before = seen.select("service", (F.col("_hour") + MICROS_PER_DAY).alias("_hour"), (F.col("_us") + MICROS_PER_DAY).alias("_day_later"), "n")
    usual = F.first(F.col("_upto") + F.col("_whole")) + F.coalesce(F.sum(F.when(F.col("_day_later") > F.col("_us"), F.col("n"))), F.lit(0))
    return (gaps.join(day_before, ["service", "_hour"], "left").groupBy("service", "_us", "_resumed", "_end").agg(usual.alias("usual_rows"))
            .filter(silent(F.col("usual_rows")))
            .select("service", F.timestamp_micros("_us").alias("last_seen"), F.timestamp_micros("_resumed").alias("resumed_at"), "usual_rows",
                    (due(F.col("usual_rows")).cast("double") / MICROS_PER_DAY).alias("expected_rows")))
