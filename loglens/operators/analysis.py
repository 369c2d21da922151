"""Model answers to analysis outcomes, and outcomes to incident state.

Incidents are never rewritten in place. Outcomes are appended to their own table; the
current state takes the status from the latest outcome, the analysis fields from the
latest success and the raw reply from the latest failure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens import schemas
from loglens.functions import jsonbind
from loglens.functions.text import trim_unicode

COMPLETED, FAILED, PENDING = "COMPLETED", "FAILED", "PENDING"

REPLY_FIELDS = [
    ("summary", jsonbind.STRING),
    ("root_cause", jsonbind.STRING),
    ("mitigation_steps", jsonbind.STRING_ARRAY),
    ("confidence", jsonbind.NUMBER),
    ("debugging_queries", jsonbind.STRING_ARRAY),
]


def strip_fences(text: Column) -> Column:
    """Trim, drop a leading ```json fence, then a leading ```, then a trailing ```, trim again."""
    t = trim_unicode(text)
    t = F.regexp_replace(t, r"^```json", "")
    t = F.regexp_replace(t, r"^```", "")
    t = F.regexp_replace(t, r"```\z", "")
    return trim_unicode(t)


def parse_replies(replies: DataFrame, text: str = "reply_text", error: str = "call_error") -> DataFrame:
    """Adds ``outcome`` and the analysis fields to each model answer.

    A failed call is PENDING (retry later). Otherwise the text must bind to one JSON object;
    missing fields default to '', [], 0.0, []. Confidence is kept as given.
    """
    staged = replies.withColumn("_clean", strip_fences(F.col(text)))
    bound = jsonbind.bind_object(staged, "_clean", REPLY_FIELDS, "_a")
    called = F.col(error).isNull()
    outcome = F.when(~called, F.lit(PENDING)).when(F.col("_a.ok"), F.lit(COMPLETED)).otherwise(F.lit(FAILED))
    done = outcome == COMPLETED
    empty = F.array().cast("array<string>")
    return bound.select(
        *[c for c in replies.columns],
        outcome.alias("outcome"),
        F.when(done, F.coalesce(F.col("_a.summary"), F.lit(""))).alias("summary"),
        F.when(done, F.coalesce(F.col("_a.root_cause"), F.lit(""))).alias("root_cause"),
        F.when(done, F.coalesce(F.col("_a.mitigation_steps"), empty)).alias("mitigation_steps"),
        F.when(done, F.coalesce(F.col("_a.confidence"), F.lit(0.0))).alias("confidence"),
        F.when(done, F.coalesce(F.col("_a.debugging_queries"), empty)).alias("debugging_queries"),
        F.when(outcome == FAILED, F.col(text)).alias("raw_response"),
    )


def parse_model_replies(replies: DataFrame) -> DataFrame:
    parsed = parse_replies(replies)
    return parsed.select("reply_id", "incident_id", "requested_at", "outcome", "summary", "root_cause",
                         "mitigation_steps", "confidence", "debugging_queries", "raw_response")


def to_outcomes(parsed: DataFrame, applied_at: str = "requested_at", seq: str = "reply_id") -> DataFrame:
    """Outcome rows in the outcome table's schema."""
    return parsed.select(
        F.col("incident_id"), F.col(applied_at).alias("applied_at"), F.col(seq).cast("long").alias("seq"),
        "outcome", "summary", "root_cause", "mitigation_steps", "confidence", "debugging_queries",
        "raw_response")


def apply_outcomes(store: DataFrame, outcomes: DataFrame, kinds=(COMPLETED, FAILED)) -> DataFrame:
    """Current incident state after the given outcome kinds; PENDING changes nothing.

    ``ai_status`` and ``updated_at`` follow the latest applied outcome, the analysis fields
    the latest success, ``ai_raw_response`` the latest failure (latest by time, then
    sequence). Outcomes for unknown ids are ignored; incidents without outcomes are
    unchanged, and so are columns beyond those of an incident. One aggregation per incident and
    one join with the store.
    """
    applied = outcomes.filter(F.col("outcome").isin(*kinds))
    key = F.struct(F.col("applied_at"), F.col("seq"))
    analysis = F.struct("summary", "root_cause", "mitigation_steps", "confidence", "debugging_queries")
    latest = applied.groupBy(F.col("incident_id").alias("id")).agg(
        F.max_by(F.struct(F.col("outcome"), F.col("applied_at")), key).alias("_last"),
        F.max_by(analysis, F.when(F.col("outcome") == COMPLETED, key)).alias("_ok"),
        F.max_by(F.col("raw_response"), F.when(F.col("outcome") == FAILED, key)).alias("_raw"),
        F.count_if(F.col("outcome") == FAILED).alias("_n_bad"),
    )
    joined = store.join(latest, "id", "left")
    has_ok = F.col("_ok").isNotNull()
    has_bad = F.coalesce(F.col("_n_bad") > 0, F.lit(False))

    def pick(flag, new, old):
        return F.when(flag, new).otherwise(F.col(old)).alias(old)

    out = []
    for c in [*schemas.INCIDENT_COLUMNS, *[c for c in store.columns if c not in schemas.INCIDENT_COLUMNS]]:
        if c == "ai_status":
            out.append(F.coalesce(F.col("_last.outcome"), F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.coalesce(F.col("_last.applied_at"), F.col(c)).alias(c))
        elif c == "ai_summary":
            out.append(pick(has_ok, F.col("_ok.summary"), c))
        elif c == "ai_root_cause":
            out.append(pick(has_ok, F.col("_ok.root_cause"), c))
        elif c == "ai_steps":
            out.append(pick(has_ok, F.col("_ok.mitigation_steps"), c))
        elif c == "confidence":
            out.append(pick(has_ok, F.col("_ok.confidence"), c))
        elif c == "debugging_queries":
            out.append(pick(has_ok, F.col("_ok.debugging_queries"), c))
        elif c == "ai_raw_response":
            out.append(pick(has_bad, F.col("_raw"), c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Each incident's latest success and latest failure: all that later outcomes are compared with."""
    rest = [c for c in outcomes.columns if c not in ("incident_id", "outcome")]
    latest = (outcomes.filter(F.col("outcome").isin(COMPLETED, FAILED)).groupBy("incident_id", "outcome")
              .agg(F.max_by(F.struct(*rest), F.struct("applied_at", "seq")).alias("_latest")))
    return latest.select("incident_id", "outcome", "_latest.*").select(*outcomes.columns)


def record_analyses(store: DataFrame, parsed: DataFrame) -> DataFrame:
    """Incidents after their latest successful analysis; everything else unchanged."""
    return apply_outcomes(store, to_outcomes(parsed), kinds=(COMPLETED,))


def record_failures(store: DataFrame, parsed: DataFrame) -> DataFrame:
    """Incidents after their latest failed reply; an earlier analysis survives."""
    return apply_outcomes(store, to_outcomes(parsed), kinds=(FAILED,))


MODEL_OUTPUT_SCHEMA = "id string, prompt string, reply_text string, call_error string"


def run_model(prompts: DataFrame, model_factory: Callable[[], Callable[..., str]], temperature: float = 0.2,
              top_p: float = 0.8, max_tokens: int = 2048, concurrency: int | None = None) -> DataFrame:
    """Send each prompt to a text model built by ``model_factory`` (one client per partition).

    The model is called as ``model(prompt, temperature=..., top_p=..., max_tokens=...)``
    and returns its first candidate's text ('' when there is none). A call that raises
    yields ``call_error`` and no text, leaving the incident pending. Prompts are dealt out to
    ``concurrency`` tasks, and so simultaneous clients: by default one for each task slot.
    """
    frame = prompts.select("id", "prompt")
    frame = frame.repartition(concurrency or frame.sparkSession.sparkContext.defaultParallelism)

    def call_all(batches):
        import pandas as pd
        model = model_factory()
        for pdf in batches:
            texts, errors = [], []
            for prompt in pdf["prompt"]:
                try:
                    answer = model(prompt, temperature=temperature, top_p=top_p, max_tokens=max_tokens)
                    texts.append("" if answer is None else str(answer))
                    errors.append(None)
                except Exception as exc:
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"id": pdf["id"], "prompt": pdf["prompt"], "reply_text": texts, "call_error": errors})

    return frame.mapInPandas(call_all, MODEL_OUTPUT_SCHEMA)
