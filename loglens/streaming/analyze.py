"""Analysis driven by the incident notification stream.

Each micro-batch parses its notices, keeps those naming a stored incident and analyzes
exactly those ids (whatever their status). Outcomes are appended to the store, so a
replayed batch only adds outcome rows that the current-state view deduplicates.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators import notices
from loglens.plans.analyze import ModelStage, run_analysis
from loglens.sources.incident_store import IncidentStore


def stream_analyze(spark: SparkSession, requests: DataFrame, store: IncidentStore, logs: Callable[[], DataFrame] | DataFrame,
                   stage: ModelStage, answers_dir: str, missing_path: str, checkpoint: str, now,
                   trigger: dict | None = None) -> StreamingQuery:
    """Analyze the incidents that ``requests`` name.

    ``logs`` and ``now`` may be functions, which are called for each micro-batch: a log table
    read once does not see files that are added later. A repeated batch uses its model answers
    again; they are filed under the stream's own id, so streams may share ``answers_dir``.
    """
    def analyze(batch: DataFrame, batch_id: int) -> None:
        parsed = notices.parse_incident_notices(batch).filter("is_valid")
        resolved = notices.resolve_incident_notices(parsed, store.documents().select("id", "ai_status"))
        resolved.filter(~F.col("found")).write.mode("append").parquet(missing_path)
        ids = resolved.filter("found").select(F.col("incident_id").alias("id")).distinct()
        if ids.isEmpty():
            return
        stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first().value)["id"]  # stays when the stream restarts
        run_analysis(spark, store, logs() if callable(logs) else logs, stage, answers_dir,
                     now() if callable(now) else now, ids=ids, batch=f"{stream}-{batch_id}")

    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(analyze)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
