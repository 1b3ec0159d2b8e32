"""Arithmetic on months encoded as yyyymm integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds, year

_SECONDS_PER_DAY = 86_400


def year_of(month: Column) -> Column:
    """Extract the year from a yyyymm month."""
    return floor(month / 100).cast("int")


def month_number(month: Column) -> Column:
    """Convert yyyymm to a sequential month index, ``year * 12 + month``."""
    return year_of(month) * 12 + month % 100


def months_between(start: Column, end: Column) -> Column:
    """Count calendar months from ``start`` to ``end``: 202312 to 202403 is 3."""
    return month_number(end) - month_number(start)


def add_months(month: Column, months: Column | int) -> Column:
    """Add ``months`` to a yyyymm month."""
    zero_based_index = month_number(month) + months - 1
    return (floor(zero_based_index / 12) * 100 + zero_based_index % 12 + 1).cast("int")


def utc_month(timestamp: Column | str) -> Column:
    """Return the month of a timestamp in UTC, regardless of the session time zone."""
    day = date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
    return year(day) * 100 + F.month(day)
