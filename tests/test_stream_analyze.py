import base64
import datetime as dt
import json

from pyspark.sql import functions as F

from loglens import schemas
from loglens.plans.analyze import run_analysis
from loglens.sources.incident_store import IncidentStore
from loglens.streaming.analyze import stream_analyze
from loglens.streaming.ingest import run_to_end
from loglens.streaming.sources import parquet_stream
from tests.builders import AS_OF, at, log, logs_df


def notice(incident_id):
    data = base64.b64encode(json.dumps({"incidentId": incident_id}).encode()).decode()
    return json.dumps({"message": {"data": data, "messageId": "m"}, "subscription": "made-up-for-tests"})


def test_notice_stream_analyzes_known_incidents(spark, tmp_path):
    start, end = at(10), at(1)
    seed = spark.createDataFrame([
        ("known", "OPEN", "WARNING", "svc", start, end, ["svc"], 3, 0.0, 0.5, "ERROR_SPIKE", "COMPLETED", "old", None,
         [], 0.3, AS_OF, AS_OF, None, None)], schemas.INCIDENT_SCHEMA)
    store = IncidentStore(spark, str(tmp_path / "store"), seed=seed)
    logs = logs_df(spark, [log(at(5), service="svc", severity="ERROR", message="disk full")])
    requests = spark.createDataFrame([(1, AS_OF, notice("known")), (2, AS_OF, notice("nope")), (3, AS_OF, "broken")],
                                     schemas.PUSH_REQUEST_SCHEMA)
    requests.write.parquet(str(tmp_path / "requests"))

    def stage(prompts):
        return prompts.select("id", "prompt", F.lit('{"summary": "disk filled up"}').alias("reply_text"),
                              F.lit(None).cast("string").alias("call_error"),
                              F.lit(AS_OF + dt.timedelta(minutes=1)).cast("timestamp").alias("answered_at"),
                              F.lit(1).cast("long").alias("seq"))

    stream = parquet_stream(spark, str(tmp_path / "requests"), schemas.PUSH_REQUEST_SCHEMA)
    q = stream_analyze(spark, stream, store, logs, stage, str(tmp_path / "answers"), str(tmp_path / "missing"),
                       str(tmp_path / "cp"), AS_OF, trigger={"availableNow": True})
    run_to_end([q])
    state = store.current().first()
    assert (state.ai_status, state.ai_summary) == ("COMPLETED", "disk filled up")
    missing = spark.read.parquet(str(tmp_path / "missing")).collect()
    assert [r.incident_id for r in missing] == ["nope"]
    answers = spark.read.parquet(str(tmp_path / "answers")).collect()
    assert len(answers) == 1 and "disk full" in answers[0].prompt


def test_a_new_checkpoint_asks_anew_and_a_repeated_run_asks_nothing_twice(spark, tmp_path):
    row = lambda i: (i, "OPEN", "WARNING", "svc", at(10), at(1), ["svc"], 3, 0.0, 0.5, "ERROR_SPIKE", "PENDING", None, None, [], 0.0, AS_OF, AS_OF, None, None)
    store = IncidentStore(spark, str(tmp_path / "store"), seed=spark.createDataFrame([row("first"), row("second")], schemas.INCIDENT_SCHEMA))
    logs, asked = logs_df(spark, [log(at(5), service="svc", severity="ERROR", message="disk full")]), []

    def stage(prompts):
        asked.append(sorted(r.id for r in prompts.select("id").collect()))
        return prompts.select("id", "prompt", F.lit('{"summary": "seen"}').alias("reply_text"), F.lit(None).cast("string").alias("call_error"),
                              F.lit(AS_OF).cast("timestamp").alias("answered_at"), F.lit(1).cast("long").alias("seq"))

    for incident in ("first", "second"):  # the second stream starts with a checkpoint of its own and the same answers folder
        source = str(tmp_path / incident)
        spark.createDataFrame([(1, AS_OF, notice(incident))], schemas.PUSH_REQUEST_SCHEMA).write.parquet(source)
        run_to_end([stream_analyze(spark, parquet_stream(spark, source, schemas.PUSH_REQUEST_SCHEMA), store, logs, stage, str(tmp_path / "answers"),
                                   str(tmp_path / "missing"), f"{source}-checkpoint", AS_OF, trigger={"availableNow": True})])
    assert asked == [["first"], ["second"]]
    assert {r.id: r.ai_status for r in store.current().collect()} == {"first": "COMPLETED", "second": "COMPLETED"}
    for ids in (["first"], ["first"], ["first", "second"]):
        run_analysis(spark, store, logs, stage, str(tmp_path / "answers"), AS_OF, ids=ids, batch="again")
    assert asked[2:] == [["first"], ["second"]]
