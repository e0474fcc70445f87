"""UTC calendar parts of a timestamp, computed from its epoch microseconds so
that neither the machine's nor the session's time zone can shift a reading to
another day or hour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(micros: Column, unit: int) -> Column:
    """Integer division rounding towards minus infinity (safe before 1970).

    The dividend is first made an exact multiple of ``unit``, so the division
    itself is exact.
    """
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = _floor_div(F.unix_micros(_col(c)), MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(c: str | Column) -> Column:
    """Hour of day 0..23 in UTC; sub-second parts never change it."""
    micros = F.unix_micros(_col(c))
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_hour_start(c: str | Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_instant(value) -> Column:
    """A timestamp literal for a UTC instant given as datetime or text.

    A naive datetime or text without zone is read as UTC, never as the
    machine's local time.
    """
    import datetime as _dt
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        aware = value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
        micros = int(round(aware.timestamp() * 1_000_000))
        return F.timestamp_micros(F.lit(micros))
    text = str(value).replace("T", " ")
    return F.concat(F.lit(text), F.lit("Z")).try_cast("timestamp")
