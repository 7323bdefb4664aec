"""Column expressions for calendar periods and scheduled flight times.

Schedules use local time with no time zone. Timestamps are therefore represented as minutes since
1970-01-01 00:00, so they are unaffected by the session time zone and daylight saving time.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60


def month_start(date_col: str = "fl_date") -> Column:
    return F.trunc(date_col, "month").alias("month_start")


def month_label(date_col: str) -> Column:
    """Format a date as yyyy-MM, e.g. 2024-03."""
    return F.date_format(date_col, "yyyy-MM")


def month_number(date_col: str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col)


def day_of_week(date_col: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(date_col) - 1).alias("day_of_week")


def in_month(month: date, date_col: str = "fl_date") -> Column:
    """Check whether `date_col` is in the given month, using a range to allow predicate pushdown."""
    start = month.replace(day=1)
    next_month_start = (start + timedelta(days=31)).replace(day=1)
    return (F.col(date_col) >= start) & (F.col(date_col) < next_month_start)


def is_clock_time(time_col: str) -> Column:
    """Check whether a value is a valid hhmm time from 0 to 2400."""
    return F.expr(f"{time_col} >= 0 AND {time_col} <= 2400 AND {time_col} % 100 < 60")


def minute_of_day(time_col: str) -> Column:
    """Convert an hhmm value to minutes after midnight, or null if it is invalid."""
    return F.when(
        is_clock_time(time_col), F.expr(f"({time_col} div 100) * 60 + {time_col} % 100")
    )


def departure_minute() -> Column:
    """Return the scheduled departure in epoch minutes, or null if its hhmm time is invalid."""
    return _midnight_epoch_minute() + minute_of_day("crs_dep_time")


def arrival_minute() -> Column:
    """Return the scheduled arrival in epoch minutes, or null if either hhmm time is invalid.

    An arrival time earlier than the departure time is treated as a next-day arrival.
    """
    arrival_minute_of_day = minute_of_day("crs_arr_time")
    day_offset = (arrival_minute_of_day < minute_of_day("crs_dep_time")).cast("int")
    return (
        _midnight_epoch_minute() + arrival_minute_of_day + day_offset * MINUTES_PER_DAY
    )


def minute_to_day(epoch_minute: Column) -> Column:
    return F.floor(epoch_minute / MINUTES_PER_DAY)


def to_local_timestamp(minute_col: str) -> Column:
    """Convert epoch minutes to a timestamp without time zone."""
    return F.timestamp_add(
        "MINUTE", minute_col, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def _midnight_epoch_minute() -> Column:
    return F.unix_date("fl_date").cast("long") * MINUTES_PER_DAY
