"""Time arithmetic on epoch microseconds, so that no result depends on the session's zone."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

# The smallest step between two timestamps; it turns "after" into "at or after".
ONE_MICROSECOND = timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Spell a duration the way ``window`` and ``withWatermark`` take it."""
    return f"{duration // ONE_MICROSECOND} microseconds"


def min_timestamp() -> Column:
    """An instant before any that a record can carry."""
    return timestamp_micros(lit(-(2**62)))


def shift_timestamp(time: Column | str, by: timedelta) -> Column:
    """Move an instant by elapsed time, whatever daylight saving does in between."""
    return timestamp_micros(unix_micros(time) + by // ONE_MICROSECOND)


def window_start(time: Column | str, size: timedelta) -> Column:
    """The start of the epoch-aligned window of ``size`` that holds ``time``."""
    instant = unix_micros(time)
    return timestamp_micros(instant - pmod(instant, lit(size // ONE_MICROSECOND)))


def window_end(time: Column | str, size: timedelta) -> Column:
    """The excluded end of the epoch-aligned window of ``size`` that holds ``time``."""
    return shift_timestamp(window_start(time, size), size)


def utc_date(time: Column | str) -> Column:
    """The calendar date of an instant in UTC."""
    return date_from_unix_date(floor(unix_seconds(time) / 86_400).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """The hour of the day of an instant in UTC, from 0 to 23."""
    return floor(pmod(unix_seconds(time), lit(86_400)) / 3_600).cast("int")


def earliest(rows: DataFrame, time: str) -> Column:
    """Compute the least ``time`` in ``rows`` now, as a constant that a scan can skip files by."""
    (instant,) = rows.select(unix_micros(F.min(time))).first()
    return timestamp_micros(lit(instant).cast("long"))
