"""Analysis end to end: evidence, prompt, model answer, parsed outcome, stored state."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import analysis, evidence, incidents, prompts
from loglens.sources.incident_store import IncidentStore
from loglens.sources.storage import path_exists

# A model stage maps prompts (id, prompt) to answers with columns
# id, reply_text, call_error, answered_at (timestamp) and seq (long, orders answers).
ModelStage = Callable[[DataFrame], DataFrame]


def model_stage(model_factory, **options) -> ModelStage:
    """A model stage calling a live text model once per prompt (see ``analysis.run_model``)."""
    def stage(prompt_rows: DataFrame) -> DataFrame:
        out = analysis.run_model(prompt_rows, model_factory, **options)
        return (out.withColumn("answered_at", F.current_timestamp())
                   .withColumn("seq", F.monotonically_increasing_id()))
    return stage


def analysis_targets(current: DataFrame, ids: Iterable[str] | DataFrame | None) -> DataFrame:
    """The given ids whatever their status, else every incident whose status is exactly PENDING."""
    if ids is None:
        return current.filter(F.col("ai_status") == F.lit(analysis.PENDING))
    return incidents.get_incidents(current, ids)


def run_analysis(spark: SparkSession, store: IncidentStore, logs: DataFrame, stage: ModelStage,
                 answers_dir: str, now, ids: Iterable[str] | DataFrame | None = None, batch: str | None = None) -> DataFrame:
    """Analyze incidents and store the outcomes; returns the store's current state."""
    store_outcomes(spark, store, logs, stage, answers_dir, now, ids, batch)
    return store.current()


def store_outcomes(spark: SparkSession, store: IncidentStore, logs: DataFrame, stage: ModelStage,
                   answers_dir: str, now, ids: Iterable[str] | DataFrame | None = None, batch: str | None = None) -> DataFrame:
    """Analyze incidents; returns the outcomes appended to the store.

    Model answers are written once before they are split into outcomes, so a recomputed
    stage never calls the model twice for one answer. A caller that may repeat a run names it by
    ``batch``: answers of that name are used again for the same incident and prompt, and only
    the others are asked, failed calls included. Returned debugging queries are kept as text and never run.
    """
    targets = incidents.current_incidents(analysis_targets(store.current(), ids), now)
    ev = evidence.collect_evidence(targets, logs)
    request = prompts.render_prompts(targets, ev)
    answers_path = f"{answers_dir}/batch={batch or uuid.uuid4().hex}"
    columns = ["id", "prompt", "reply_text", "call_error", "answered_at", "seq"]
    repeated = path_exists(spark, f"{answers_path}/_SUCCESS")
    if repeated:
        answered = spark.read.parquet(answers_path).where("call_error IS NULL").select("id", "prompt")
        open_requests = request.join(answered, ["id", "prompt"], "left_anti")
    else:
        open_requests = request
    if not repeated or not open_requests.isEmpty():
        stage(open_requests).select(columns).write.mode("append").parquet(answers_path)
    answers = spark.read.parquet(answers_path)
    if repeated:
        answers = answers.join(request.select("id", "prompt"), ["id", "prompt"], "left_semi").select(columns)
    parsed = analysis.parse_replies(answers.withColumnRenamed("id", "incident_id"))
    return store.append_outcomes(analysis.to_outcomes(parsed, applied_at="answered_at", seq="seq"))


def reanalyze(spark: SparkSession, store: IncidentStore, logs: DataFrame, stage: ModelStage, answers_dir: str, now,
              ids: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Analyze the given incidents again whatever their status, by default the failed ones.

    Returns one row per different id: whether it is stored (``found``), whether an answer changed
    it (``analyzed``), its status before, and its analysis now. Other incidents stay as they are.
    """
    before = store.current()
    if ids is None:
        ids = before.where(F.col("ai_status") == analysis.FAILED).select("id")
    elif not isinstance(ids, DataFrame):
        ids = spark.createDataFrame([(i,) for i in ids], "id string")
    wanted = ids.select(F.col(ids.columns[0]).alias("id")).where("id IS NOT NULL").distinct()
    outcomes = store_outcomes(spark, store, logs, stage, answers_dir, now, wanted)
    answered = outcomes.where(F.col("outcome") != analysis.PENDING).select(F.col("incident_id").alias("id"), F.lit(True).alias("answered")).distinct()
    earlier = before.select("id", F.col("ai_status").alias("previous_ai_status"), F.lit(True).alias("stored"))
    return (wanted.join(earlier, "id", "left").join(answered, "id", "left").join(store.current(), "id", "left")
            .select("id", F.coalesce("stored", F.lit(False)).alias("found"), F.coalesce("answered", F.lit(False)).alias("analyzed"),
                    "previous_ai_status", "ai_status", "ai_summary", "ai_root_cause", "ai_steps", "confidence",
                    "debugging_queries", "ai_raw_response", "updated_at"))
