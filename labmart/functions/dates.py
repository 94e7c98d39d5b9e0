"""Date and time expressions that do not depend on the session's time zone or locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from labmart.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def floor_period(ts: Column, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and ``ts``."""
    return floor_div(F.unix_micros(ts), period_seconds * MICROS_PER_SECOND)


def ceil_period(ts: Column, period_seconds: int) -> Column:
    """Return the index of the first period that starts at or after ``ts``."""
    return floor_div(F.unix_micros(ts) - 1, period_seconds * MICROS_PER_SECOND) + 1


def period_start(period_index: Column, period_seconds: int) -> Column:
    return F.timestamp_seconds(period_index * period_seconds)


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(floor_period(ts, SECONDS_PER_DAY).cast("int"))


def date_key(date: Column) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Return date dimension columns. ``week`` is the ISO week, but ``year`` is the calendar year."""
    return {
        "year": F.year(date).cast("smallint"),
        "quarter": F.quarter(date).cast("smallint"),
        "month": F.month(date).cast("smallint"),
        "month_name": F.date_format(date, "MMMM"),
        "week": F.weekofyear(date).cast("smallint"),
        "day_of_month": F.dayofmonth(date).cast("smallint"),
        "is_weekend": F.weekday(date) >= 5,
    }
