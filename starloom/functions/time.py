"""Time conversions and calendar parts, all as native Spark expressions.

Times are epoch milliseconds (the listening log) or day counts since 1960-01-01 (the arrival
register). Calendar parts are taken in the session time zone, which ``starloom.session.prepare``
pins to UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the arrival register's day counts.
REGISTER_EPOCH = "1960-01-01"
# Open end used for a missing departure date.
OPEN_END_DATE = "9999-12-31"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncating_div(c: Column | str, divisor: int) -> Column:
    """Integer division that drops the remainder (rounds toward zero)."""
    c = _col(c)
    return F.when(c >= 0, F.floor(c / divisor)).otherwise(F.ceil(c / divisor))


def epoch_millis_to_ts(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp that keeps the milliseconds."""
    return F.timestamp_millis(_col(c).cast("long"))


def epoch_millis_to_second(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp cut to the whole second (remainder dropped)."""
    return F.timestamp_seconds(truncating_div(_col(c).cast("long"), 1000))


def register_days_to_date(c: Column | str) -> Column:
    """A day count since 1960-01-01 (double, fraction dropped) to a date; NULL stays NULL."""
    days = _col(c).try_cast("double").try_cast("int")
    return F.date_add(F.lit(REGISTER_EPOCH).cast("date"), days)


def parse_date(c: Column | str, pattern: str = "yyyyMMdd") -> Column:
    """Text to a date by pattern; NULL when the text does not fit the pattern."""
    return F.try_to_date(_col(c), pattern)


def time_of_day(c: Column | str) -> Column:
    """The time of day of a timestamp as 'HH:mm:ss.SSS' text."""
    return F.date_format(_col(c), "HH:mm:ss.SSS")


def date_key(c: Column | str) -> Column:
    """A date as 'yyyyMMdd' text."""
    return F.date_format(_col(c), "yyyyMMdd")


def weekday_sunday_one(c: Column | str) -> Column:
    """Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(_col(c))


def weekday_monday_zero(c: Column | str) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(c))


def weekday_sunday_zero(c: Column | str) -> Column:
    """Sunday = 0 ... Saturday = 6."""
    return F.dayofweek(_col(c)) - 1


WEEKDAY_CONVENTIONS = {
    "sunday_one": weekday_sunday_one,
    "monday_zero": weekday_monday_zero,
    "sunday_zero": weekday_sunday_zero,
}


def time_parts(c: Column | str, weekday: str) -> list[Column]:
    """hour, day (of month), ISO week, month, year and weekday of a timestamp column."""
    c = _col(c)
    return [
        F.hour(c).alias("hour"),
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        WEEKDAY_CONVENTIONS[weekday](c).alias("weekday"),
    ]


def date_parts(c: Column | str) -> list[Column]:
    """Calendar parts of a date in the arrivals date dimension's layout."""
    c = _col(c)
    return [
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
        date_key(c).alias("datekey"),
        F.quarter(c).alias("quarter"),
        F.dayofmonth(c).alias("day_of_month"),
        F.dayofweek(c).alias("day_of_week"),
        F.weekofyear(c).alias("week_of_year"),
    ]


def in_months(months: Sequence[tuple[int, int]]) -> Column:
    """Whether ``year`` and ``month`` are among the given ones; readers skip other partitions."""
    found = F.lit(False)
    for year, month in months:
        found |= (F.col("year") == year) & (F.col("month") == month)
    return found
