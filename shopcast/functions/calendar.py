"""Calendar parts of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(col: Column, fmt: str | None = None) -> Column:
    """A date from text, or null when the text is not a date (no exception)."""
    if fmt:
        return F.try_to_date(col, F.lit(fmt))
    return col.try_cast("date")


def weekday0(date: Column) -> Column:
    """Weekday numbered Monday 0 to Sunday 6."""
    return F.weekday(date)


def iso_weekday(date: Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return F.weekday(date) + F.lit(1)


def date_parts(date: Column) -> dict[str, Column]:
    """Year, Month, Day (of month) and DayOfWeek (Monday 0) as integer columns."""
    return {
        "Year": F.year(date).cast("int"),
        "Month": F.month(date).cast("int"),
        "Day": F.dayofmonth(date).cast("int"),
        "DayOfWeek": weekday0(date).cast("int"),
    }


def make_date_or_null(year: Column, month: Column, day: Column) -> Column:
    """The date named by year, month and day, or null when there is no such day.

    Years 1 to 9999 of the proleptic Gregorian calendar are accepted.
    """
    ok_month = year.between(1, 9999) & month.between(1, 12)
    first = F.when(ok_month, F.make_date(year, month, F.lit(1)))
    last_day = F.dayofmonth(F.last_day(first))
    return F.when(ok_month & (day >= 1) & (day <= last_day), F.make_date(year, month, day))
