"""Releases compared before and after their first log row, with the incidents that followed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.times import hour_of
from loglens.operators.detectors import _minus, is_error


def deploy_regressions(logs: DataFrame, incidents: DataFrame, span: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per (service, deploy_id): requests, error rate and exact p95 latency of the service in the
    ``span`` before and after the release's first row, and the ids of incidents that start in the latter.

    Rows and incidents meet releases by service and hour, so a long history of one service is
    never compared with all its releases. Null and empty labels name no release.
    """
    releases = logs.where("deploy_id != ''").groupBy("service", "deploy_id").agg(F.min("ts").alias("first_seen"))
    first, until = F.col("first_seen"), _minus(F.col("first_seen"), -span)
    since = _minus(first, span)
    hours = F.sequence(hour_of(since), hour_of(until), F.expr("INTERVAL 1 HOUR"))
    around = releases.withColumn("hour", F.explode(hours))

    rows = logs.select("service", hour_of(F.col("ts")).alias("hour"), "ts", "latency_ms", is_error().alias("failed"))
    met = around.join(rows, ["service", "hour"]).where((F.col("ts") >= since) & (F.col("ts") < until))
    sides = {"before": F.col("ts") < first, "after": F.col("ts") >= first}
    measures = []
    for side, inside in sides.items():
        measures += [F.count_if(inside).alias(f"{side}_requests"),
                     F.avg(F.when(inside, F.col("failed").cast("double"))).alias(f"{side}_error_rate")]
    latency = [F.when(inside, F.col("latency_ms")).alias(f"{side}_latency") for side, inside in sides.items()]
    p95 = [F.expr(f"percentile_disc(0.95) WITHIN GROUP (ORDER BY {side}_latency)").cast("long").alias(f"{side}_p95") for side in sides]
    stats = met.select("*", *latency).groupBy("service", "deploy_id").agg(*measures, *p95)

    opened = incidents.select("service", hour_of(F.col("start_ts")).alias("hour"), "start_ts", "id")
    followed = (around.join(opened, ["service", "hour"]).where((F.col("start_ts") >= first) & (F.col("start_ts") < until))
                .groupBy("service", "deploy_id").agg(F.sort_array(F.collect_set("id")).alias("incident_ids")))
    requests = lambda side: F.coalesce(f"{side}_requests", F.lit(0)).alias(f"{side}_requests")
    return (releases.join(stats, ["service", "deploy_id"], "left").join(followed, ["service", "deploy_id"], "left")
            .select("service", "deploy_id", "first_seen", requests("before"), "before_error_rate", "before_p95",
                    requests("after"), "after_error_rate", "after_p95",
                    F.coalesce("incident_ids", F.array().cast("array<string>")).alias("incident_ids")))
