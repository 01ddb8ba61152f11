"""Date expressions: integer-date parsing and calendar differences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymmdd(c: Column | str, strict: bool = False) -> Column:
    """Read an integer ``yyyymmdd`` date.

    NULL, zero, anything that is not exactly eight decimal digits, and
    impossible calendar dates give NULL. The date is taken apart with
    integer arithmetic (no string formatting per row); the inner CASE only
    builds a date once month and day are known to be valid. With ``strict``
    an impossible eight-digit date raises instead.
    """
    c = _col(c)
    eight_digits = (c >= F.lit(10_000_000)) & (c <= F.lit(99_999_999))
    if strict:
        return F.when(eight_digits, F.to_date(c.cast("string"), "yyyyMMdd"))
    year = F.call_function("div", c, F.lit(10_000))
    month = F.pmod(F.call_function("div", c, F.lit(100)), F.lit(100))
    day = F.pmod(c, F.lit(100))
    plausible = eight_digits & month.between(1, 12) & day.between(1, 31)
    month_end = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(plausible, F.when(day <= month_end, F.make_date(year, month, day)))


def completed_months(start: Column | str, end: Column | str) -> Column:
    """Whole months from start to end: 12*years + months, less one when the
    end's day of month is below the start's. Negative when end < start."""
    return F.timestamp_diff("MONTH", _col(start), _col(end))


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Whole years from start to end (an age)."""
    return F.timestamp_diff("YEAR", _col(start), _col(end))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def timestamp_lit(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(c: Column | str) -> Column:
    """Midnight of the day of a timestamp, kept as a timestamp without zone."""
    return _col(c).cast("date").cast("timestamp_ntz")
