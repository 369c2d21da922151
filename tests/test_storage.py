import datetime as dt
import os

from pyspark.sql import functions as F

from loglens import schemas
from loglens.plans.ingest import run_ingest
from loglens.sources import tables
from loglens.sources.logs import read_logs, write_logs
from tests.compare import as_multiset

UTC = dt.timezone.utc


def test_empty_ingest_writes_no_files(spark, tmp_path):
    empty = spark.createDataFrame([], schemas.PUSH_REQUEST_SCHEMA)
    run_ingest(empty, str(tmp_path / "logs"), str(tmp_path / "rejects"))
    assert not os.path.exists(tmp_path / "logs") and not os.path.exists(tmp_path / "rejects")


def test_appending_twice_doubles_rows_and_range_scan_is_exact(spark, sf0001, tmp_path):
    logs = tables.app_logs(spark, sf0001)
    path = str(tmp_path / "logs")
    write_logs(logs, path)
    write_logs(logs, path)
    stored = spark.read.parquet(path)
    assert stored.count() == 2 * logs.count()
    dates = {r.log_date for r in stored.select("log_date").distinct().collect()}
    assert dates == {r.d for r in logs.select(F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                                                            F.col("ts").cast("timestamp_ntz"))).alias("d")).distinct().collect()}
    start, end = dt.datetime(2026, 5, 5, tzinfo=UTC), dt.datetime(2026, 5, 5, 1, tzinfo=UTC)
    scanned = read_logs(spark, path, start, end)
    want = logs.filter((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    assert as_multiset(scanned.collect()) == as_multiset(want.unionAll(want).collect())
    assert read_logs(spark, path).count() == stored.count()
