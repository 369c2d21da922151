"""Small hand-built inputs for operator tests."""

from __future__ import annotations

import datetime as dt

from loglens import schemas

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 5, 6, 12, 0, tzinfo=UTC)


def at(minutes_before: float, base: dt.datetime = AS_OF) -> dt.datetime:
    return base - dt.timedelta(minutes=minutes_before)


def log(ts, service="svc", severity="INFO", status_code=200, latency_ms=100, message="ok", **extra):
    row = dict(ts=ts, service=service, severity=severity, status_code=status_code, latency_ms=latency_ms,
               error_signature=None, message=message, trace_id=None, request_path="/x", env="prod", deploy_id="v1")
    row.update(extra)
    return tuple(row[c] for c in schemas.LOG_COLUMNS)


def logs_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LOG_SCHEMA)


def window_load(recent_errors, recent_rows, base_errors=None, base_rows=None, service="svc"):
    """Rows spread over the recent 5 minutes and, optionally, the 55-minute baseline."""
    rows = []
    for i in range(recent_rows):
        sev = "ERROR" if i < recent_errors else "INFO"
        rows.append(log(at(4.5 - 4.0 * i / max(recent_rows, 1)), service, sev))
    if base_rows:
        for i in range(base_rows):
            sev = "ERROR" if i < base_errors else "INFO"
            rows.append(log(at(59 - 50.0 * i / base_rows), service, sev))
    return rows
