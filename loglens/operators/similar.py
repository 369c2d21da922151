"""Past incidents that resemble an incident, found through the error signatures of their logs.

Incidents with the same signatures form a class, since one outage opens many of them. An inverted
index from signatures to classes gives each pair of classes that share one, so incidents are never
compared pair by pair. Among the incidents of a class, the latest that ended before a given time
come from running minima over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.signature import error_signature
from loglens.operators.detectors import is_error
from loglens.operators.evidence import by_unit, in_slices, incident_windows, over_windows


def incident_signatures(incidents: DataFrame, logs: DataFrame) -> DataFrame:
    """Each incident with errors in its window: ``id`` and the sorted distinct ``signatures`` of these errors."""
    windows = incident_windows(incidents)
    messages = in_slices(windows, logs.filter(is_error()).select("service", "ts", "message")).select("service", "at", "message").distinct()
    signed = by_unit(messages.select("service", "at", error_signature(F.col("message")).alias("signature")).distinct()).distinct()
    return over_windows(windows, signed).groupBy("id").agg(F.sort_array(F.collect_set("signature")).alias("signatures")).where(F.size("signatures") > 0)


def similar_classes(classes: DataFrame) -> DataFrame:
    """Pairs of classes (``class``, ``past_class``) of one service that share signatures, each with itself included.

    ``classes`` has ``class``, ``service``, ``signatures`` and ``solved``, whether it can be a ``past_class``.
    """
    posted = classes.select("class", "service", "solved", F.size("signatures").alias("n"), F.explode("signatures").alias("signature"))
    past = posted.where("solved").select(F.col("class").alias("past_class"), "service", "signature", F.col("n").alias("past_n"))
    shared = posted.join(past, ["service", "signature"]).groupBy("class", "past_class", "n", "past_n").agg(F.count("*").alias("shared_signatures"))
    return shared.select("class", "past_class", "shared_signatures", (F.col("shared_signatures") / (F.col("n") + F.col("past_n") - F.col("shared_signatures"))).alias("similarity"))


def latest_before(events: DataFrame, k: int) -> DataFrame:
    """Adds ``latest``: for each row, the ``k`` least ``key`` values of its class among the rows before it.

    ``events`` has ``past_class``, ``at``, ``id`` and ``key``, which is null for rows that only ask; these see
    what lies strictly before their time. Each place is a running minimum. What it passes on to
    the next is the new key or, where that takes the place, the one that held it.
    """
    order = Window.partitionBy("past_class").orderBy("at", F.col("key").isNotNull(), "id")
    events = events.withColumn("_key", F.col("key"))
    for place in range(k):
        events = events.withColumn(f"_place{place}", F.min("_key").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        held = F.lag(f"_place{place}").over(order)
        events = events.withColumn("_held", held).withColumn("_key", F.when(F.col("_key").isNotNull() & F.col("_held").isNotNull(), F.greatest("_key", "_held")))
    latest = F.array_compact(F.array(*[F.col(f"_place{i}") for i in range(k)]))
    return events.withColumn("latest", latest).drop("_key", "_held", *[f"_place{i}" for i in range(k)])


def similar_past_incidents(incidents: DataFrame, logs: DataFrame, k: int = 3) -> DataFrame:
    """For each incident, the ``k`` most similar earlier incidents of its service that have an analysis.

    ``incidents`` are those of ``current_incidents``. An earlier one ended before the incident
    started. Similarity is the share of error signatures that both have among those that either
    has; incidents without a common one are left out. Ties go to the later start, then to the smaller id.
    """
    signed = incidents.select("id", "service", "start_ts", "end_ts", (F.coalesce("ai_summary", F.lit("")) != "").alias("solved")).join(incident_signatures(incidents, logs), "id")
    signed = signed.withColumn("class", F.sha2(F.to_json(F.struct("service", "signatures")), 256))
    classes = signed.groupBy("class").agg(F.first("service").alias("service"), F.first("signatures").alias("signatures"), F.max("solved").alias("solved"))
    key = F.struct((-F.unix_micros("start_ts")).alias("order"), F.col("id").alias("past_id"))
    nothing = F.lit(None)
    asking = signed.join(similar_classes(classes), "class").select("past_class", F.col("start_ts").alias("at"), "id", "similarity", "shared_signatures", F.when(F.lit(False), key).alias("key"))
    past = signed.where("solved").select(F.col("class").alias("past_class"), F.col("end_ts").alias("at"), "id", nothing.cast("double").alias("similarity"),
                                         nothing.cast("long").alias("shared_signatures"), key.alias("key"))
    found = latest_before(asking.unionByName(past), k).where("key IS NULL").select("id", "similarity", "shared_signatures", F.explode("latest").alias("past"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "past"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k).select("id", "rank", F.col("past.past_id").alias("past_id"), "similarity", "shared_signatures")
    texts = incidents.select(F.col("id").alias("past_id"), F.col("ai_summary").alias("past_summary"), F.col("ai_root_cause").alias("past_root_cause"), F.col("ai_steps").alias("past_steps"))
    return best.join(texts, "past_id").select("id", "rank", "past_id", "similarity", "shared_signatures", "past_summary", "past_root_cause", "past_steps")
