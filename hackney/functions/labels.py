"""Calendar labels for trips: season, period of day and weekday.

All labels come from the wall-clock value of a ``timestamp_ntz`` column and
never depend on the session time zone.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Periods of day by pickup hour: [0, 6) Night, [6, 12) Morning,
# [12, 18) Afternoon; every other hour, and a missing one, is Evening.
PERIODS = (("Night", 6), ("Morning", 12), ("Afternoon", 18))
PERIOD_FALLBACK = "Evening"

# English weekday names, numbered Sunday 1 to Saturday 7.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

UNKNOWN_SEASON = "Unknown"


def season_windows(year: int) -> list[tuple[str, dt.date, dt.date]]:
    """The season windows of a year as (label, first day, last day), inclusive.

    Winter starts on 1 December of the year before and runs to the end of
    February; December of the year itself is a second, separate winter.
    """
    feb_end = calendar.monthrange(year, 2)[1]
    return [
        ("winter", dt.date(year - 1, 12, 1), dt.date(year, 2, feb_end)),
        ("spring", dt.date(year, 3, 1), dt.date(year, 5, 31)),
        ("summer", dt.date(year, 6, 1), dt.date(year, 8, 31)),
        ("autumn", dt.date(year, 9, 1), dt.date(year, 11, 30)),
        ("winter", dt.date(year, 12, 1), dt.date(year, 12, 31)),
    ]


def ntz_literal(value: dt.date | dt.datetime) -> Column:
    """A timestamp_ntz literal; the cast from text ignores the session zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(text).cast("timestamp_ntz")


def _within(t: Column, first: dt.date, last: dt.date) -> Column:
    return (t >= ntz_literal(first)) & (t < ntz_literal(last + dt.timedelta(days=1)))


def interval_contained(
    pickup: Column | str, dropoff: Column | str, first: dt.date, last: dt.date
) -> Column:
    """True when both ends of the trip lie within [first, last], whole days inclusive."""
    p = F.col(pickup) if isinstance(pickup, str) else pickup
    d = F.col(dropoff) if isinstance(dropoff, str) else dropoff
    return _within(p, first, last) & _within(d, first, last)


def season_label(
    pickup: Column | str,
    dropoff: Column | str,
    year: int = 2019,
    fallback: str = UNKNOWN_SEASON,
) -> Column:
    """Label of the first season window holding both ends of the trip.

    A trip that crosses a boundary, or has a missing time, gets ``fallback``.
    """
    p = F.col(pickup) if isinstance(pickup, str) else pickup
    d = F.col(dropoff) if isinstance(dropoff, str) else dropoff
    label = None
    for name, first, last in season_windows(year):
        inside = interval_contained(p, d, first, last)
        label = F.when(inside, name) if label is None else label.when(inside, name)
    return label.otherwise(fallback)


def period_of_day(t: Column | str) -> Column:
    """Night, Morning, Afternoon or Evening from the wall-clock hour.

    A missing time falls through every hour test and so gets Evening.
    """
    h = F.hour(F.col(t) if isinstance(t, str) else t)
    label = None
    for name, upper in PERIODS:
        label = F.when(h < upper, name) if label is None else label.when(h < upper, name)
    return label.otherwise(PERIOD_FALLBACK)


def weekday_number(t: Column | str) -> Column:
    """Day of week, Sunday 1 to Saturday 7."""
    return F.dayofweek(F.col(t) if isinstance(t, str) else t)


def weekday_name(n: Column | str) -> Column:
    """English name of a weekday number; anything other than 1-6 is Saturday."""
    n = F.col(n) if isinstance(n, str) else n
    label = None
    for i, name in enumerate(WEEKDAY_NAMES[:-1], start=1):
        label = F.when(n == i, name) if label is None else label.when(n == i, name)
    return label.otherwise(WEEKDAY_NAMES[-1])


def year_month(t: Column | str) -> Column:
    """YYYY-MM of a wall-clock timestamp, null for null."""
    t = F.col(t) if isinstance(t, str) else t
    return F.substring(t.cast("string"), 1, 7)


def month_starts(year: int) -> list[str]:
    return [f"{year:04d}-{m:02d}" for m in range(1, 13)]


def hour_start(t: Column | str) -> Column:
    """The wall-clock time truncated to the hour, still timestamp_ntz.

    ``date_trunc`` would return a zoned timestamp; subtracting the minutes
    and seconds keeps the value on the wall clock.
    """
    t = F.col(t) if isinstance(t, str) else t
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t), F.second(t))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end on the wall clock.

    Subtracting two timestamp_ntz values gives a day-time interval without
    consulting any time zone; ``timestamp_diff`` on timestamp_ntz would
    shift wall-clock times that do not exist in the session zone (the hour
    skipped on a daylight-saving night).
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (end - start).cast("interval second").cast("bigint")


EPOCH_TEXT = "1970-01-01 00:00:00"


def wall_clock_instant(t: Column | str) -> Column:
    """A wall-clock timestamp_ntz as the timestamp of the same reading in UTC.

    Event-time operators (watermarks, time windows) need a zoned timestamp.
    Going through epoch seconds keeps the hour boundaries on the wall clock
    whatever the session time zone.
    """
    t = F.col(t) if isinstance(t, str) else t
    seconds = seconds_between(F.lit(EPOCH_TEXT).cast("timestamp_ntz"), t)
    return F.timestamp_seconds(seconds)


def instant_wall_clock(ts: Column | str) -> Column:
    """Inverse of ``wall_clock_instant``: back to timestamp_ntz."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.unix_seconds(ts)
    return F.lit(EPOCH_TEXT).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")
    )
