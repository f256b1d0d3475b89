"""Event-time helpers: report days and period starts from epoch milliseconds.

The UTC helpers use integer arithmetic on milliseconds and do not depend on
the session time zone.  The zoned helpers expect a UTC session
(:func:`weblens.session.use_utc`) and follow the zone's wall clock, so a
half-day may last 11 or 13 hours across a clock change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HALF_DAY = 43_200_000


def utc_date(millis: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(millis / F.lit(MS_PER_DAY)).cast("int"))


def utc_half_day_start(millis: Column) -> Column:
    """Epoch milliseconds of 00:00 or 12:00 UTC before ``millis``."""
    return F.floor(millis / F.lit(MS_PER_HALF_DAY)) * F.lit(MS_PER_HALF_DAY)


def instant(millis: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP."""
    return F.timestamp_millis(millis)


def local_wall_clock(millis: Column, zone: str) -> Column:
    """The zone's wall-clock time of an instant, as a timestamp read in UTC."""
    return F.from_utc_timestamp(F.timestamp_millis(millis), zone)


def local_date(millis: Column, zone: str) -> Column:
    """Calendar date of an instant in ``zone``."""
    if zone == "UTC":
        return utc_date(millis)
    return F.to_date(local_wall_clock(millis, zone))


def local_day_start(millis: Column, zone: str) -> Column:
    """Epoch milliseconds of local midnight starting the instant's date."""
    midnight = F.date_trunc("day", local_wall_clock(millis, zone))
    return F.unix_millis(F.to_utc_timestamp(midnight, zone))


def local_half_day_start(millis: Column, zone: str) -> Column:
    """Epoch milliseconds of local midnight before noon, else local noon."""
    wall = local_wall_clock(millis, zone)
    midnight = F.date_trunc("day", wall)
    start = F.when(F.hour(wall) < 12, midnight).otherwise(
        midnight + F.expr("INTERVAL 12 HOURS")
    )
    return F.unix_millis(F.to_utc_timestamp(start, zone))
