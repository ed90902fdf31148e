"""Time parts computed from epoch microseconds.

Every helper here works on the instant itself, so results do not depend on
the session time zone. Fixed-offset clocks (the producers' UTC-05:00) are an
offset in seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
# Producer clock: US Eastern standard time, a fixed UTC-05:00 offset.
EASTERN_OFFSET_SECONDS = -5 * 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts, unit_seconds: int) -> Column:
    """Instant rounded down to an epoch-aligned multiple of ``unit_seconds``."""
    us = F.unix_micros(_col(ts))
    unit = F.lit(unit_seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(us - F.pmod(us, unit))


def ceil_to(ts, unit_seconds: int) -> Column:
    """Instant rounded up to an epoch-aligned multiple of ``unit_seconds``."""
    us = F.unix_micros(_col(ts))
    unit = F.lit(unit_seconds * MICROS_PER_SECOND)
    rem = F.pmod(us, unit)
    return F.timestamp_micros(F.when(rem == 0, us).otherwise(us - rem + unit))


def utc_day(ts) -> Column:
    """UTC calendar date of an instant."""
    secs = F.floor(F.unix_micros(_col(ts)) / MICROS_PER_SECOND)
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def local_day(ts, offset_seconds: int = EASTERN_OFFSET_SECONDS) -> Column:
    """Calendar date of an instant on a fixed-offset clock."""
    secs = F.floor(F.unix_micros(_col(ts)) / MICROS_PER_SECOND) + F.lit(offset_seconds)
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def local_second_of_day(ts, offset_seconds: int = EASTERN_OFFSET_SECONDS) -> Column:
    """Whole seconds since midnight on a fixed-offset clock (fractions dropped)."""
    secs = F.floor(F.unix_micros(_col(ts)) / MICROS_PER_SECOND) + F.lit(offset_seconds)
    return F.pmod(secs, F.lit(SECONDS_PER_DAY)).cast("int")


def clock_text(second_of_day) -> Column:
    """``HH:mm:ss`` text of a second of the day."""
    s = _col(second_of_day)
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor(s / 60) % 60, s % 60)


def epoch_seconds_decimal(ts) -> Column:
    """Epoch seconds of an instant as an exact DECIMAL(16,6)."""
    return (F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(16,6)")


def millis_between(later, earlier) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (exact for ms-precision times)."""
    return F.floor((F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1000).cast("long")
