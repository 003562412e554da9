"""Date expressions: ages, reporting dates and interval tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .codes import col


def yyyymmdd(c) -> Column:
    """A date read as the eight-digit number yyyymmdd."""
    c = col(c)
    return F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)


def age_on(birth, ref) -> Column:
    """Whole years between birth and ref, -1 when unknown or not positive.

    Works on yyyymmdd numbers rather than month arithmetic, so a Feb 29
    birthday turns one year older on Mar 1 of non-leap years and ages never
    round up.
    """
    diff = yyyymmdd(ref) - yyyymmdd(birth)
    age = F.floor(diff / F.lit(10000)).cast("int")
    return F.when(col(birth).isNull() | col(ref).isNull() | (age <= 0), F.lit(-1)).otherwise(age)


def active_on(start, end, d, as_of) -> Column:
    """start <= d <= end, with an open (NULL) end read as as_of; both ends inclusive.

    With a literal date the test is written as ``start <= d and (end >= d or
    end is null)`` so that Parquet scans can skip row groups on it.
    """
    if isinstance(d, dt.date) and isinstance(as_of, dt.date):
        lit_d = F.lit(d)
        if as_of >= d:
            end_ok = col(end).isNull() | (col(end) >= lit_d)
        else:
            end_ok = col(end).isNotNull() & (col(end) >= lit_d)
        return (col(start) <= lit_d) & end_ok
    d = F.lit(d) if isinstance(d, dt.date) else d
    return (col(start) <= d) & (d <= F.coalesce(col(end), F.lit(as_of)))


def within(d, start, end, as_of) -> Column:
    """The point d lies inside [start, end], open end read as as_of."""
    return (col(d) >= col(start)) & (col(d) <= F.coalesce(col(end), F.lit(as_of)))


def overlaps(start, end, lo, hi, as_of) -> Column:
    """Closed overlap: start <= hi and end >= lo, open end read as as_of."""
    lo = F.lit(lo) if isinstance(lo, dt.date) else lo
    hi = F.lit(hi) if isinstance(hi, dt.date) else hi
    return (col(start) <= hi) & (F.coalesce(col(end), F.lit(as_of)) >= lo)


def month_day(text: str | None) -> tuple[int, int] | None:
    """Month and day of an MM/DD/YYYY setting; None when blank or absent."""
    if text is None or not str(text).strip():
        return None
    parts = str(text).strip().split("/")
    if len(parts) < 2:
        raise ValueError(f"date setting {text!r} is not MM/DD/YYYY")
    return int(parts[0]), int(parts[1])


def on_year(md: tuple[int, int] | None, year: int) -> dt.date | None:
    """The month and day placed in a given calendar year (validated up front)."""
    if md is None:
        return None
    try:
        return dt.date(year, md[0], md[1])
    except ValueError as exc:
        raise ValueError(f"setting month/day {md} does not exist in {year}") from exc


def nearest_weekday(d: dt.date) -> dt.date:
    """Saturday moves back to Friday, Sunday forward to Monday."""
    wd = d.weekday()
    if wd == 5:
        return d - dt.timedelta(days=1)
    if wd == 6:
        return d + dt.timedelta(days=1)
    return d


def nearest_weekday_col(c) -> Column:
    """Column form of nearest_weekday (Spark dayofweek: Sunday is 1, Saturday 7)."""
    c = col(c)
    return (F.when(F.dayofweek(c) == 7, F.date_sub(c, 1))
            .when(F.dayofweek(c) == 1, F.date_add(c, 1))
            .otherwise(c))
