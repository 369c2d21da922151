"""Ingest log messages into the day-partitioned log table and the reject table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens import schemas
from loglens.operators import ingest
from loglens.session import fresh_location, microsecond_timestamps
from loglens.sources.logs import write_logs
from loglens.sources.rejects import write_rejects


def run_ingest(requests: DataFrame, logs_path: str, rejects_path: str, default_tz: str = "UTC", enveloped: bool = True) -> DataFrame:
    """Judge every message, then append valid rows and rejects; an empty side writes no files.

    Messages are decoded once: the judged rows go to the shared checkpoint folder, and both tables are
    filled from there. Nothing is cached, so input of any size passes through and a lost executor loses
    nothing. Returns the judged rows, one per message (see ``ingest.signed_messages``).
    """
    spark, staged = requests.sparkSession, fresh_location(requests.sparkSession, "judged-messages")
    rows = ingest.signed_messages(ingest.judge_messages(requests, default_tz, enveloped))
    with microsecond_timestamps(spark):
        rows.write.parquet(staged)
    judged = spark.read.schema(rows.schema).parquet(staged)
    logs = judged.filter(F.col("reason").isNull()).select(*schemas.LOG_COLUMNS, "log_date")
    if not logs.isEmpty():
        write_logs(logs, logs_path)
    rejects = ingest.to_rejects(judged)
    if not rejects.isEmpty():
        write_rejects(rejects, rejects_path)
    return judged
