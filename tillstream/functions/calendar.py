"""Calendar expressions for the date dimension and for facts keyed by ``yyyyMMdd``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """The date as the integer yyyyMMdd (20250103); NULL for a NULL date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: Column | str) -> Column:
    """The real calendar date a yyyyMMdd key stands for, or NULL when it is none."""
    k = _col(k)
    text = k.cast("string")
    # an ISO date needs no date pattern, which takes many times as long to apply
    iso = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when((k >= 10000101) & (k <= 99991231), iso.try_cast("date"))


def month_name(d: Column | str) -> Column:
    """English full month name ('January')."""
    return F.date_format(_col(d), "MMMM")


def day_name(d: Column | str) -> Column:
    """English full day name ('Sunday')."""
    return F.date_format(_col(d), "EEEE")


def iso_day_of_week(d: Column | str) -> Column:
    """ISO weekday: Monday = 1 to Sunday = 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def calendar_columns(d: Column | str) -> list[Column]:
    """The nine columns of the date dimension for a date column."""
    d = _col(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        month_name(d).alias("month_name"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        iso_day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
    ]
