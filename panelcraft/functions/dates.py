"""Calendar years from the date texts of statistical releases.

Accepted forms: ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS``, ``DD/MM/YYYY`` or
``MM/DD/YYYY``, and ``YYYY``; each must be a real calendar date (month 1-12, a day
that exists in that month, leap years included, and a time within the day). The
shape is checked with a regex and the calendar with integer arithmetic, which keeps
the expression in generated code; no date parser runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcraft.functions.labels import _col, strip

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_SLASH_DATE = r"^\d{2}/\d{2}/\d{4}$"
_YEAR_ONLY = r"^\d{4}$"


def _int(s: Column, start: int, length: int) -> Column:
    return s.substr(start, length).try_cast("int")


def _is_leap(y: Column) -> Column:
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def _real_date(y: Column, m: Column, d: Column) -> Column:
    """Year, month and day name a day of the proleptic Gregorian calendar."""
    days = (
        F.when(m == 2, F.when(_is_leap(y), F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    return (y > 0) & m.between(1, 12) & (d >= 1) & (d <= days)


def _real_time(h: Column, mi: Column, sec: Column) -> Column:
    return h.between(0, 23) & mi.between(0, 59) & sec.between(0, 59)


def year_of_date(c: Column | str, month_first: bool = True) -> Column:
    """Year of a date text in one of the accepted forms, else null. Outer white space is ignored.

    Without ``month_first``, ``MM/DD/YYYY`` is not accepted.
    """
    s = strip(c)
    head = _int(s, 1, 4)
    iso = _real_date(head, _int(s, 6, 2), _int(s, 9, 2))
    clock = _real_time(_int(s, 12, 2), _int(s, 15, 2), _int(s, 18, 2))
    tail = _int(s, 7, 4)
    first, second = _int(s, 1, 2), _int(s, 4, 2)
    slash = _real_date(tail, second, first)
    if month_first:
        slash = slash | _real_date(tail, first, second)
    return (
        F.when(s.rlike(_YEAR_ONLY), F.when(head > 0, head))
        .when(s.rlike(_ISO_DATE), F.when(iso, head))
        .when(s.rlike(_ISO_DATETIME), F.when(iso & clock, head))
        .when(s.rlike(_SLASH_DATE), F.when(slash, tail))
    )


def year_lenient(c: Column | str) -> Column:
    """Year of a date text; null for a missing, empty or unparseable text."""
    return year_of_date(c)


def year_strict(c: Column | str) -> Column:
    """Year of a date text; null for a missing or empty text, and the job fails on any other bad text."""
    s = strip(c)
    year = year_of_date(c)
    return (
        F.when(s.isNull() | (s == ""), F.lit(None).cast("int"))
        .when(year.isNotNull(), year)
        .otherwise(F.raise_error(F.concat(F.lit("unparseable date: '"), _col(c), F.lit("'"))).cast("int"))
    )
