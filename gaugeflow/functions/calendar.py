"""Water-year calendar and time bucketing as Spark column expressions.

Water year N runs from 1 October of N-1 to 30 September of N.  Day of water
year is 1 on 1 October and counts leap days, so 30 September after a leap
February is day 366.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def water_year(d: Column | str) -> Column:
    """Calendar year, plus one for October to December."""
    d = _c(d)
    return (F.year(d) + (F.month(d) >= 10).cast("int")).cast("int")


def day_of_water_year(d: Column | str) -> Column:
    """1 on 1 October of the water year's previous calendar year."""
    d = _c(d)
    start = F.make_date(water_year(d) - 1, F.lit(10), F.lit(1))
    return (F.datediff(d, start) + 1).cast("int")


def year_label(d: Column | str) -> Column:
    """Calendar year as four-digit text."""
    return F.lpad(F.year(_c(d)).cast("string"), 4, "0")


def day_of_year(d: Column | str) -> Column:
    return F.dayofyear(_c(d)).cast("int")


def water_calendar(d: Column | str) -> dict[str, Column]:
    """The four calendar labels added to daily tables, keyed by column name."""
    return {
        "year_label": year_label(d),
        "doy": day_of_year(d),
        "wy": water_year(d),
        "dowy": day_of_water_year(d),
    }


def utc_clock(ts: Column | str) -> Column:
    """An instant as zone-less UTC clock time (session zone must be UTC)."""
    return _c(ts).cast("timestamp_ntz")


def floor_time(ts: Column | str, unit: str) -> Column:
    """Start of the hour, day or month holding a zone-less timestamp."""
    return F.date_trunc(unit, _c(ts)).cast("timestamp_ntz")


def month_start_date(d: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(_c(d).cast("date"), "month")
