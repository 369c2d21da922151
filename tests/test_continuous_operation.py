"""Malformed input, storage format and repeated runs, as continuous operation meets them."""

import base64
import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglens import jobs
from loglens.functions.times import iso_well_formed
from loglens.operators import analysis, ingest, prompts
from loglens.plans.analyze import run_analysis
from loglens.plans.detect import run_detection
from loglens.sources.incident_store import IncidentStore
from loglens.sources.logs import read_logs, write_logs
from loglens.streaming.ingest import run_to_end
from tests.builders import AS_OF, log, logs_df, window_load

GOOD = '{"ts": "2026-05-06T12:00:00Z", "service": "a", "message": "m"}'


@pytest.mark.parametrize("tail", [" garbage", GOOD, " " + GOOD, "}", " junk}", "] {}", "} {}", ", " + GOOD, ', "k": 1', "]", "\x00"])
def test_text_after_the_object_is_refused(spark, tail):
    envelope = json.dumps({"message": {"data": base64.b64encode(GOOD.encode()).decode()}})
    rows = spark.createDataFrame([(1, envelope + " \n", GOOD + "\t "), (2, envelope + tail, GOOD + tail)], "request_id long, body string, payload string")
    decoded = {r.request_id: r.payload for r in ingest.decode_envelopes(rows.drop("payload")).collect()}
    assert decoded == {1: GOOD, 2: None}
    assert {r.request_id: r.ok for r in ingest.parse_log_payloads(rows).collect()} == {1: True, 2: False}


def test_the_later_spelling_wins_whatever_values_say(spark):
    texts = ['{"service":"latencyMs","latency_ms":1,"latencyMs":2}', '{"latencyMs":2,"x":{"latencyMs":3},"latency_ms":1,"service":"latencyMs"}']
    rows = spark.createDataFrame([(t,) for t in texts], "payload string")
    assert [r.latency_ms for r in ingest.parse_log_payloads(rows).collect()] == [2, 1]


def test_a_trailing_line_feed_is_not_a_time(spark):
    rows = spark.createDataFrame([("2026-05-06T12:00:00Z",), ("2026-05-06T12:00:00Z\n",)], "t string")
    assert [r.ok for r in rows.select(iso_well_formed(F.col("t")).alias("ok")).collect()] == [True, False]


def test_log_files_hold_microseconds_and_exact_days(spark, tmp_path):
    last = dt.datetime(9999, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    path, before = str(tmp_path / "logs"), spark.conf.get("spark.sql.parquet.outputTimestampType")
    write_logs(logs_df(spark, [log(AS_OF), log(last)]), path)
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == before
    assert sorted(p.name for p in (tmp_path / "logs").iterdir() if p.is_dir()) == ["log_date=2026-05-06", "log_date=9999-12-31"]
    for file in (tmp_path / "logs").rglob("*.parquet"):
        assert pq.ParquetFile(file).schema_arrow.field("ts").type.unit == "us"
        assert pq.ParquetFile(file).metadata.row_group(0).column(0).statistics.has_min_max
    midnight = dt.datetime(2026, 5, 7, tzinfo=dt.timezone.utc)
    plan = read_logs(spark, path, AS_OF, midnight)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*log_date#\d+ <= 2026-05-06", plan)
    write_logs(logs_df(spark, []), str(tmp_path / "empty"))
    assert not [p for p in (tmp_path / "empty").rglob("*") if p.is_file()]


def test_an_unfinished_stream_is_an_error(spark, tmp_path):
    query = spark.readStream.format("rate").load().writeStream.format("noop").option("checkpointLocation", str(tmp_path)).start()
    with pytest.raises(TimeoutError):
        run_to_end([query], timeout_s=0.1)
    assert not query.isActive


def test_detection_and_analysis_share_a_seeded_store_and_folder(spark, tmp_path):
    seed = spark.createDataFrame([("seeded", "OPEN", "PENDING")], "id string, status string, ai_status string")
    store = IncidentStore(spark, str(tmp_path / "store"), seed=seed)
    logs = logs_df(spark, window_load(8, 10, 1, 100))
    found = run_detection(spark, logs, store, AS_OF, str(tmp_path / "run")).collect()
    quiet = run_detection(spark, logs, store, AS_OF + dt.timedelta(days=1), str(tmp_path / "run")).collect()
    assert len(found) == 1 and quiet == []
    published = spark.read.text(str(tmp_path / "run" / "notifications")).count()
    calls = spark.sparkContext.accumulator(0)

    def stage(rows):
        def answer(batches):
            for batch in batches:
                calls.add(len(batch))
                yield batch.assign(reply_text='{"summary": "made up for the test"}', call_error=None)
        answered = rows.mapInPandas(answer, "id string, prompt string, reply_text string, call_error string")
        return answered.withColumn("answered_at", F.lit(AS_OF)).withColumn("seq", F.lit(1).cast("long"))

    for _ in range(2):  # a repeated batch
        state = run_analysis(spark, store, logs, stage, str(tmp_path / "answers"), AS_OF, ids=[found[0].id], batch="b1")
    assert published == 1 and calls.value == 1
    assert state.count() == 2


def test_prompts_go_to_several_tasks(spark):
    rows = spark.createDataFrame([(str(i), "p") for i in range(40)], "id string, prompt string").coalesce(1)
    answers = analysis.run_model(rows, lambda: lambda prompt, **_: str(__import__("pyspark").TaskContext.get().partitionId()))
    assert len({r.reply_text for r in answers.collect()}) > 1


def test_placeholders_in_log_text_stay(spark):
    template = "{service}: {digest}{latency} {other}"
    row = spark.createDataFrame([("x", "{latency} {digest}")], "id string, service string")
    parts = prompts.fill_template(template, {"service": F.col("service"), "digest": F.lit("d"), "latency": F.lit(None).cast("string")})
    assert row.select(parts.alias("p")).first().p == "{latency} {digest}: d {other}"


def test_a_given_instant_saves_the_search_for_one(spark, sf0001):
    plan = jobs.error_spikes_live(spark, sf0001, as_of=AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "GreaterThanOrEqual(ts" in plan
