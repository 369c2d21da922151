import datetime as dt

from pyspark.sql import functions as F

from loglens import schemas
from loglens.operators import analysis

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 6, 12, 0, tzinfo=UTC)

# Made-up model answers for the tests.
REPLIES = [
    (1, "a", '```json\n{"summary": "s1", "rootCause": "r1", "mitigationSteps": ["x"], "confidence": 0.5}\n```', None),
    (2, "a", "{}", None),
    (3, "a", "", None),
    (4, "a", "null", None),
    (5, "a", 'Here is the analysis: {"summary": "s"}', None),
    (6, "a", '{"summary": "s", "confidence": 85}', None),
    (7, "a", None, "quota exhausted"),
    (8, "a", '{"summary": "cut', None),
    (9, "a", '{"summary": 5}', None),
    (10, "a", '  ```\n{"root_cause": "rc", "debugging_queries": ["SELECT 1"]}\n```  ', None),
    (11, "a", '{"summary": "s"} and some closing words', None),
]


def replies_df(spark, rows):
    return spark.createDataFrame([(rid, inc, T0 + dt.timedelta(minutes=rid), text, err) for rid, inc, text, err in rows],
                                 schemas.MODEL_REPLY_SCHEMA)


def test_reply_parsing(spark):
    out = {r.reply_id: r for r in analysis.parse_model_replies(replies_df(spark, REPLIES)).collect()}
    assert [out[i].outcome for i in range(1, 12)] == [
        "COMPLETED", "COMPLETED", "FAILED", "FAILED", "FAILED", "COMPLETED", "PENDING", "FAILED", "FAILED", "COMPLETED",
        "FAILED"]
    assert (out[1].summary, out[1].root_cause, out[1].mitigation_steps, out[1].confidence) == ("s1", "r1", ["x"], 0.5)
    assert (out[2].summary, out[2].mitigation_steps, out[2].confidence, out[2].debugging_queries) == ("", [], 0.0, [])
    assert out[6].confidence == 85.0
    assert out[3].raw_response == "" and out[5].raw_response.startswith("Here is")
    assert out[7].summary is None and out[7].raw_response is None
    assert out[10].root_cause == "rc" and out[10].debugging_queries == ["SELECT 1"]


def store_df(spark, ids):
    rows = []
    for i in ids:
        rows.append((i, "OPEN", "WARNING", "svc", T0, T0, ["svc"], 3, 0.0, 0.5, "ERROR_SPIKE", "PENDING", "old summary",
                     None, [], 0.0, T0, T0, None, None))
    return spark.createDataFrame(rows, schemas.INCIDENT_SCHEMA)


def test_failure_after_success_keeps_analysis(spark):
    rows = [(1, "a", '{"summary": "good"}', None), (2, "a", "garbage", None), (3, "b", "garbage", None),
            (4, "b", '{"summary": "later"}', None), (5, "zz", '{"summary": "unknown id"}', None)]
    parsed = analysis.parse_model_replies(replies_df(spark, rows))
    outcomes = analysis.to_outcomes(parsed)
    state = {r.id: r for r in analysis.apply_outcomes(store_df(spark, ["a", "b", "c"]), outcomes).collect()}
    assert (state["a"].ai_status, state["a"].ai_summary, state["a"].ai_raw_response) == ("FAILED", "good", "garbage")
    assert (state["b"].ai_status, state["b"].ai_summary, state["b"].ai_raw_response) == ("COMPLETED", "later", "garbage")
    assert state["c"].ai_status == "PENDING" and state["c"].updated_at == T0.replace(tzinfo=None)
    assert set(state) == {"a", "b", "c"}


def test_record_analyses_and_failures_touch_only_their_fields(spark):
    rows = [(1, "a", '{"summary": "good", "confidence": 0.9}', None), (2, "a", "bad", None)]
    parsed = analysis.parse_model_replies(replies_df(spark, rows))
    done = analysis.record_analyses(store_df(spark, ["a"]), parsed).first()
    assert (done.ai_status, done.ai_summary, done.confidence, done.ai_raw_response) == ("COMPLETED", "good", 0.9, None)
    failed = analysis.record_failures(store_df(spark, ["a"]), parsed).first()
    assert (failed.ai_status, failed.ai_summary, failed.ai_raw_response) == ("FAILED", "old summary", "bad")


def test_run_model_keeps_errors_per_prompt(spark):
    prompts = spark.createDataFrame([("a", "ok"), ("b", "boom")], "id string, prompt string")

    def factory():
        def model(prompt, **_):
            if prompt == "boom":
                raise RuntimeError("made-up failure")
            return '{"summary": "fine"}'
        return model

    out = {r.id: r for r in analysis.run_model(prompts, factory).collect()}
    assert out["a"].reply_text == '{"summary": "fine"}' and out["a"].call_error is None
    assert out["b"].reply_text is None and "made-up failure" in out["b"].call_error
