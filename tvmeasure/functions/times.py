"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone.

``date_trunc`` and ``timestamp_diff`` convert through the session time zone and give incorrect
results around daylight saving transitions, so this module uses interval subtraction instead.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tvmeasure.scope import Period

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def is_in_period(timestamp: Column | str, period: Period) -> Column:
    """Return whether a timestamp is within the period, including both bounds."""
    condition = F.lit(True)
    if period.start is not None:
        condition &= _to_column(timestamp) >= timestamp_lit(period.start)
    if period.end is not None:
        condition &= _to_column(timestamp) <= timestamp_lit(period.end)
    return condition


def is_in_dates(date_col: Column | str, dates: Iterable[date]) -> Column:
    """Return whether a date is in ``dates``, which may hold extreme values from faulty clocks."""
    return _to_column(date_col).isin(
        [F.lit(value.isoformat()).cast("date") for value in dates]
    )


def elapsed_units(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units elapsed from ``start`` to ``end``."""
    return F.call_function("div", _to_column(end) - _to_column(start), F.lit(unit))


def time_bucket(timestamp: Column | str, unit: timedelta) -> Column:
    """Return the index of the second, minute, hour or other bucket containing a timestamp."""
    return elapsed_units(timestamp_lit(datetime.min), timestamp, unit)


def time_bucket_start(bucket_index: Column | str, unit: timedelta) -> Column:
    """Return the start timestamp of the bucket with the given :func:`time_bucket` index."""
    return timestamp_lit(datetime.min) + F.lit(unit) * _to_column(bucket_index)


def count_boundaries_crossed(
    start: Column | str, end: Column | str, unit: timedelta
) -> Column:
    """Count the unit boundaries crossed: 11:00:59.9 to 11:02:00 gives 61 seconds or 2 minutes."""
    return time_bucket(end, unit) - time_bucket(start, unit)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_column(timestamp).cast("date")


def week_of(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing a timestamp."""
    return F.trunc(to_utc_date(timestamp), "week")


def zone_or_utc(zone_name: Column | str) -> Column:
    """Return the time zone name if it is a valid IANA ``Area/Place`` name, otherwise ``UTC``."""
    zone_name = _to_column(zone_name)
    # Exclude SystemV zones, which the JVM accepts but the IANA database no longer lists.
    has_valid_format = zone_name.rlike(r"\A(?!SystemV/)[A-Za-z]+(/[A-Za-z0-9_+-]+)+\z")
    dummy_ts_parts = [F.lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    is_valid_zone = F.try_make_timestamp(
        *dummy_ts_parts, F.when(has_valid_format, zone_name)
    ).isNotNull()
    return F.when(is_valid_zone, zone_name).otherwise("UTC")
