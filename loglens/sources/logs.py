"""The day-partitioned log table.

Rows are stored as Parquet under ``log_date=YYYY-MM-DD`` folders, with timestamps
as microseconds so that row groups can be skipped on ``ts`` statistics. A time-range
scan adds the matching ``log_date`` predicate, because a ``ts`` filter alone does not
prune partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import schemas
from loglens.functions.times import utc_date
from loglens.session import microsecond_timestamps


def _as_utc(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP literal for a UTC instant, independent of the session time zone."""
    v = _as_utc(value)
    micros = int((v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def range_condition(start=None, end=None, column: str = "ts") -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= ts_literal(start))
    if end is not None:
        cond = cond & (F.col(column) < ts_literal(end))
    return cond


def with_log_date(logs: DataFrame) -> DataFrame:
    return logs.withColumn("log_date", utc_date(F.col("ts")))


def write_logs(logs: DataFrame, path: str) -> None:
    """Append log rows to the table at ``path``, partitioned by UTC day.

    No deduplication: identical rows are stored as often as they arrive. Empty input
    writes no files.
    """
    rows = logs.select(*schemas.LOG_COLUMNS)
    if "log_date" in logs.columns:
        rows = logs.select(*schemas.LOG_COLUMNS, "log_date")
    else:
        rows = with_log_date(rows)
    # Balanced by day, so that a day's rows go to few files and a busy day still to several.
    writer = (rows.hint("rebalance", "log_date").write.mode("append")
                  .option("compression", "zstd")
                  .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
                  .partitionBy("log_date"))
    with microsecond_timestamps(logs.sparkSession):
        writer.parquet(path)


def read_logs(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Scan the log table over ``start <= ts < end``; either bound may be omitted.

    The day predicate prunes folders, the ``ts`` predicate is pushed to Parquet.
    """
    df = spark.read.schema(schemas.STORED_LOG_SCHEMA).parquet(path)
    if start is not None:
        df = df.filter(F.col("log_date") >= F.lit(_as_utc(start).date()))
    if end is not None:
        df = df.filter(F.col("log_date") <= F.lit((_as_utc(end) - dt.timedelta(microseconds=1)).date()))
    return df.filter(range_condition(start, end)).select(*schemas.LOG_COLUMNS)
