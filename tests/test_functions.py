import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.functions.ids import incident_id
from loglens.functions.signature import error_signature, message_template
from loglens.functions.text import is_blank
from loglens.functions.times import parse_iso_utc, round_trip_text

SIGNATURES = [
    ("Timeout after 5000ms", "Timeout after <NUM>ms", "EE2D99CD0DC09C59"),
    ("  Timeout   after \t 7ms  ", "Timeout after <NUM>ms", "EE2D99CD0DC09C59"),
    ("timeout after 5000ms", "timeout after <NUM>ms", "E4DF1C7FE6977919"),
    ("job 123e4567-e89b-12d3-a456-426614174000 lost", "job <UUID> lost", "D2C66EC7BCBDE353"),
    ("job_123e4567-e89b-12d3-a456-426614174000 lost",
     "job_<NUM>e<NUM>-e<NUM>b-<NUM>d<NUM>-a<NUM>-<NUM> lost", "2B54E23468435D7B"),
    ("peer 10.0.3.17 slow by -1.5s", "peer <NUM>.<NUM>.<NUM>.<NUM> slow by -<NUM>.<NUM>s", "6B8A591DAED176D5"),
]


@pytest.mark.parametrize("message,template,signature", SIGNATURES)
def test_golden_signatures(spark, message, template, signature):
    row = spark.createDataFrame([(message,)], "m string").select(
        message_template(F.col("m")).alias("t"), error_signature(F.col("m")).alias("s")).first()
    assert (row.t, row.s) == (template, signature)


def test_unicode_digits_and_spaces_share_a_signature(spark):
    # Arabic-Indic digits and a no-break space behave as digits and white space.
    rows = spark.createDataFrame([("retry ٣٤ of 9",), ("retry 12 of 9",), ("retry 5 of 9",)], "m string")
    sigs = {r.s for r in rows.select(error_signature(F.col("m")).alias("s")).collect()}
    assert len(sigs) == 1


def test_blank_messages_have_no_signature(spark):
    rows = spark.createDataFrame([("",), ("\t",), ("　 ",), (None,)], "m string")
    out = rows.select(error_signature(F.col("m")).alias("s"), is_blank(F.col("m")).alias("b")).collect()
    assert all(r.s is None and r.b for r in out)


def test_golden_incident_id(spark):
    df = spark.createDataFrame([("inventory-service", dt.datetime(2025, 12, 19, 23, 13, tzinfo=dt.timezone.utc),
                                 "ERROR_SPIKE")], "s string, w timestamp, t string")
    assert df.select(incident_id(F.col("s"), F.col("w"), F.col("t")).alias("id")).first().id == "bfde14e5da02ad49"


def test_round_trip_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 12, 19, 23, 13, 0, 120000, tzinfo=dt.timezone.utc),)], "w timestamp")
        assert df.select(round_trip_text(F.col("w")).alias("x")).first().x == "2025-12-19T23:13:00.1200000Z"
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize("text,expected", [
    ("2025-12-19T18:00:00+02:00", "2025-12-19T16:00:00.0000000Z"),
    ("2025-12-19T18:00:00-05:00", "2025-12-19T23:00:00.0000000Z"),
    ("2025-12-19T18:00:00", "2025-12-19T18:00:00.0000000Z"),
    ("2025-12-19T18:00:00.1234567Z", "2025-12-19T18:00:00.1234560Z"),
    ("2025", None), ("yesterday", None), ("2025-12-19 18:00:00", None), ("2025-13-19T18:00:00Z", None),
])
def test_iso_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(round_trip_text(parse_iso_utc(F.col("t"))).alias("x")).first().x == expected
