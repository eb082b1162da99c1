"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """yyyymmdd as an integer, NULL for a NULL date."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_name(c: str | Column) -> Column:
    """Full English month name (``January``)."""
    return F.date_format(_col(c), "MMMM")


def day_name(c: str | Column) -> Column:
    """Full English weekday name (``Monday``)."""
    return F.date_format(_col(c), "EEEE")


def day_of_week(c: str | Column) -> Column:
    """Monday = 1 to Sunday = 7."""
    return (F.weekday(_col(c)) + 1).cast("smallint")


def is_weekend(c: str | Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.when(F.weekday(_col(c)) >= 5, 1).otherwise(0).cast("smallint")


def iso_week(c: str | Column) -> Column:
    """ISO 8601 week number (2017-01-01 is week 52)."""
    return F.weekofyear(_col(c)).cast("smallint")


def iso_week_year(c: str | Column) -> Column:
    """The ISO week-based year (2017-01-01 belongs to 2016)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(c)).cast("int")


def date_of_key(c: str | Column) -> Column:
    """The date of a yyyymmdd key (inverse of ``date_key``), with no join to the date dimension."""
    c = _col(c)
    return F.make_date(F.floor(c / 10000).cast("int"), (F.floor(c / 100) % 100).cast("int"), (c % 100).cast("int"))


def utc_day(c: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))
