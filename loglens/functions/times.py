"""Time helpers that do not depend on the session time zone.

Minute, hour and day arithmetic is done on epoch microseconds, so results are the
same whatever ``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO-8601 as accepted on ingest: date, 'T', time, up to 7 fractional digits,
# optionally 'Z' or a signed HH:MM offset.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_micros(ts: Column | str, unit_micros: int) -> Column:
    """Microseconds since the epoch at the start of the timestamp's unit, in whole numbers throughout."""
    us = F.unix_micros(_col(ts))
    return us - F.pmod(us, F.lit(unit_micros))


def truncate(ts: Column | str, unit_micros: int) -> Column:
    """Floor a timestamp to a whole unit (minute, hour, day) counted from the epoch in UTC."""
    return F.timestamp_micros(_floor_micros(ts, unit_micros))


def minute_of(ts: Column) -> Column:
    return truncate(ts, MICROS_PER_MINUTE)


def hour_of(ts: Column) -> Column:
    return truncate(ts, MICROS_PER_HOUR)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    days = (_floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def minute_index(ts: Column) -> Column:
    """Whole minutes since the epoch, for range frames over minute buckets."""
    return (_floor_micros(ts, MICROS_PER_MINUTE) / F.lit(MICROS_PER_MINUTE)).cast("long")


def from_minute_index(idx: Column) -> Column:
    return F.timestamp_micros(idx * F.lit(MICROS_PER_MINUTE))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant as TIMESTAMP_NTZ, for formatting."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def round_trip_text(ts: Column) -> Column:
    """UTC text with seven fractional digits and 'Z', e.g. 2025-12-19T23:13:00.0000000Z."""
    micros = F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_SECOND))
    return F.concat(
        F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss"),
        F.lit("."),
        F.lpad(micros.cast("string"), 6, "0"),
        F.lit("0Z"),
    )


def iso_well_formed(text: Column) -> Column:
    return text.rlike(ISO_PATTERN)


def parse_iso_utc(text: Column, default_tz: str = "UTC") -> Column:
    """Instant of an ISO-8601 text, truncated to microseconds.

    Text with an offset is converted to UTC. Text without one is read in ``default_tz``.
    Anything outside ``ISO_PATTERN`` or naming an impossible date gives null.
    """
    has_offset = text.rlike(OFFSET_PATTERN)
    with_offset = F.try_to_timestamp(text)
    # Read offset-less text as UTC wall-clock time, then shift from default_tz.
    as_utc = F.try_to_timestamp(F.concat(text, F.lit("Z")))
    if default_tz.upper() not in ("UTC", "Z", "+00:00"):
        as_utc = F.to_utc_timestamp(as_utc, default_tz)
    parsed = F.when(has_offset, with_offset).otherwise(as_utc)
    return F.when(iso_well_formed(text), parsed)
