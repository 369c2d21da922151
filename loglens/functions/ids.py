"""Deterministic incident ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.times import round_trip_text


def incident_id(service: Column, window_start: Column, anomaly_type: Column) -> Column:
    """First 16 lower-case hex digits of SHA-256 over 'service|start|type'.

    The start is written in UTC with seven fractional digits and a 'Z'. The same
    service, window start and type always give the same id.
    """
    key = F.concat_ws("|", service, round_trip_text(window_start), anomaly_type)
    return F.lower(F.substring(F.sha2(key, 256), 1, 16))
