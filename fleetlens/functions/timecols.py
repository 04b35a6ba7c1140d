"""Time expressions that do not depend on the session time zone.

Event times are UTC.  Dates, hours and micro-batch numbers are derived from
epoch arithmetic so a session with any `spark.sql.session.timeZone` gives
the same results.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local ISO date-time without offset, optional fraction of 1 to 6 digits.
ISO_LOCAL_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2}(\.[0-9]{1,6})?)\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_local_iso_utc(text: Column) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.f{1,6}]` as a UTC instant; null when invalid.

    One regular expression validates the layout; the parts are then cut at
    their fixed positions.  Calendar-invalid values (Sep 31, hour 24,
    minute 61, second 60) give null.
    """
    ok = text.rlike(ISO_LOCAL_PATTERN)

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    seconds = F.substring(text, 18, 9).cast("decimal(8,6)")
    ts = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds, F.lit("UTC"))
    return F.when(ok & (seconds < 60), ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86_400)


def utc_hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def floor_to(ts: Column, micros: int) -> Column:
    """Start of the epoch-aligned interval of `micros` length holding ts."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)).cast("long") * micros)


def interval_index(ts: Column, micros: int) -> Column:
    """Number of the epoch-aligned interval of `micros` length holding ts."""
    return F.floor(F.unix_micros(ts) / F.lit(micros)).cast("long")


def utc_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A timestamp literal read as UTC, whatever the session zone."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * MICROS_PER_SECOND + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def date_literal(value: str | _dt.date) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)
