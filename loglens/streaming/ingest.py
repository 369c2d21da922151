"""Continuous ingest of pushed log messages and incident notifications.

Each message is judged alone, so the queries are stateless and their results do not
depend on batch boundaries. Output goes to Parquet file sinks, whose commit log makes
every micro-batch land exactly once across restarts; no watermark is used, so late
messages are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loglens.operators import ingest, notices
from loglens.session import microsecond_timestamps


def _sink(frame: DataFrame, path: str, checkpoint: str, partition_by=None, trigger=None) -> StreamingQuery:
    writer = frame.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    with microsecond_timestamps(frame.sparkSession):  # a query keeps the settings it starts with
        return writer.outputMode("append").start()


def stream_ingest(messages: DataFrame, logs_path: str, rejects_path: str, checkpoint_root: str,
                  trigger: dict | None = None, default_tz: str = "UTC", spread: int | None = None,
                  enveloped: bool = True) -> list[StreamingQuery]:
    """Start the log and reject sinks over a stream of push requests (request_id, received_at, body).

    ``spread`` repartitions each micro-batch round robin before decoding; use it when the
    source delivers few large files per trigger, and leave it unset for many small ones.
    Without ``enveloped``, each body is a log's JSON without a push envelope.
    """
    if spread:
        messages = messages.repartition(spread)
    judged = ingest.judge_messages(messages, default_tz, enveloped)
    return [
        _sink(ingest.to_log_rows(judged), logs_path, f"{checkpoint_root}/logs", "log_date", trigger),
        _sink(ingest.to_rejects(judged), rejects_path, f"{checkpoint_root}/rejects", None, trigger),
    ]


def stream_incident_notices(requests: DataFrame, notices_path: str, rejects_path: str, checkpoint_root: str,
                            trigger: dict | None = None) -> list[StreamingQuery]:
    """Parse pushed notifications continuously: every parsed notice to one table, refused ones with body to another.

    The analysis job reads the valid rows of the notices table.
    """
    parsed = notices.parse_incident_notices(requests)
    return [
        _sink(parsed.drop("body"), notices_path, f"{checkpoint_root}/notices", None, trigger),
        _sink(notices.notice_rejects(parsed), rejects_path, f"{checkpoint_root}/rejects", None, trigger),
    ]


def run_to_end(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait until finite (available-now) queries have read everything, and surface their errors.

    With a timeout, a query that is still running then is stopped and ``TimeoutError`` raised,
    so a partly filled sink is never taken for a complete one.
    """
    try:
        for q in queries:
            if timeout_s is None:
                q.awaitTermination()
            elif not q.awaitTermination(timeout_s):
                raise TimeoutError(f"stream {q.id} was still running after {timeout_s} s")
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
