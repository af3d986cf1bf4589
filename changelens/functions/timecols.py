"""Time columns computed from epoch arithmetic, so results do not depend on the
session time zone: UTC days, truncation to fixed steps and epoch-aligned windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
DAY_S = 86_400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def representable(seconds: Column | str) -> Column:
    """The unix seconds if they lie in the years 1 to 9999, else null."""
    secs = _c(seconds)
    return F.when(secs.between(-62_135_596_800, 253_402_300_799), secs)


def event_time(seconds: Column | str = "timestamp") -> Column:
    """The payload's event time (unix seconds) as a timestamp; null outside the years 1 to 9999."""
    return F.timestamp_seconds(representable(seconds))


def utc_day_of_seconds(seconds: Column | str) -> Column:
    """UTC date of a unix-seconds value; null outside the years 1 to 9999."""
    secs = representable(seconds)
    return F.date_from_unix_date(((secs - F.pmod(secs, F.lit(DAY_S))) / DAY_S).cast("int"))


def utc_day(ts: Column | str) -> Column:
    """UTC date of a timestamp."""
    us = F.unix_micros(_c(ts))
    day_us = DAY_S * MICROS
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(day_us))) / day_us).cast("int"))


def truncate(ts: Column | str, step_seconds: int) -> Column:
    """Start of the epoch-aligned step of the given length that holds the timestamp."""
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_seconds * MICROS)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds, with fractions."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(MICROS))
