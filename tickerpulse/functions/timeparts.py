"""Post time: parse ``created_at`` and split it into the stored time parts.

Posts carry ``created_at`` as ``'Mon Aug 02 08:50:55 +0000 2021'``: weekday,
month abbreviation, two-digit day, ``HH:mm:ss``, numeric UTC offset and year.
The weekday name is not checked (Spark cannot parse ``EEE``), the offset is
honoured, and anything else -- ISO strings, one-digit fields, 30 February,
empty strings -- gives null. The stored ``day`` is the weekday, Monday = 1.
All parts assume the session time zone is UTC (see :mod:`tickerpulse.session`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
CREATED_AT_SHAPE = (
    rf"^[A-Za-z]{{3}} (?:{MONTHS}) [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} "
    r"[+-][0-9]{4} [0-9]{4}$"
)
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def event_time(created_at: Column) -> Column:
    """UTC timestamp of a ``created_at`` string, null when it does not fit."""
    parsed = F.try_to_timestamp(
        F.substring(created_at, 5, 64), F.lit(CREATED_AT_FORMAT)
    )
    return F.when(created_at.rlike(CREATED_AT_SHAPE), parsed)


def weekday(ts: Column) -> Column:
    """Weekday number, Monday = 1 .. Sunday = 7."""
    return (F.weekday(ts) + 1).cast("int")


def time_part_columns(ts: Column) -> dict[str, Column]:
    """year, month, day (weekday), hour, minute, second of a timestamp."""
    return {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "day": weekday(ts),
        "hour": F.hour(ts).cast("int"),
        "minute": F.minute(ts).cast("int"),
        "second": F.second(ts).cast("int"),
    }


def weekday_dates(year: Column, month: Column, day: Column) -> Column:
    """The dates of a month that fall on weekday ``day``, oldest first; none if the parts are impossible."""
    zero = F.lit(0)
    start = F.to_date(F.try_make_timestamp(year, month, F.lit(1), zero, zero, zero))
    first = F.date_add(start, F.pmod(day - 1 - F.weekday(start), F.lit(7)))
    dates = F.filter(F.array(*[F.date_add(first, 7 * k) for k in range(5)]), lambda d: F.month(d) == month)
    return F.when(day.between(1, 7) & year.between(1, 9999) & start.isNotNull(), dates).otherwise(F.array().cast("array<date>"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
