"""Date arithmetic that is independent of the system clock and the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
_WHOLE_SECOND_TIME = r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def days_until(date_col: str, as_of: date) -> Column:
    """Return the number of days from ``as_of`` to the date, negative for earlier dates."""
    return F.datediff(date_col, F.lit(as_of))


def is_age_between(date_col: str, as_of: date, min_days: int, max_days: int) -> Column:
    """Return whether the date is ``min_days`` to ``max_days`` days before ``as_of``, inclusive."""
    return F.col(date_col).between(
        as_of - timedelta(max_days), as_of - timedelta(min_days)
    )


def is_age_at_most(date_col: str, as_of: date, max_days: int) -> Column:
    """Return whether the date is at most ``max_days`` days before ``as_of``. Future dates also match."""
    return F.col(date_col) >= as_of - timedelta(max_days)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_col, "week")


def epoch_day(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to epoch days."""
    return F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp_col: str) -> Column:
    return F.date_from_unix_date(epoch_day(F.unix_seconds(timestamp_col)))


def epoch_second(date_col: str, time_col: str) -> Column:
    """Convert a UTC date and an ``HH:mm:ss`` string to Unix epoch seconds, or null if the time is malformed."""
    hours, minutes, seconds = (
        F.substring(time_col, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    midnight = F.unix_date(date_col).cast("long") * SECONDS_PER_DAY
    return F.when(
        F.col(time_col).rlike(_WHOLE_SECOND_TIME),
        midnight + hours * 3600 + minutes * 60 + seconds,
    )
