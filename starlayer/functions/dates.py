"""Date rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlayer.functions.text import col_of


def parse_compact_date(c: str | Column) -> Column:
    """``yyyyMMdd`` integer to a date.

    NULL when the value is NULL, at most 0, not exactly eight digits or not a
    calendar day. Far-future but real days are kept. Computed with integer
    arithmetic and ``make_date`` rather than formatting and parsing text,
    which is several times faster and stays in generated code.
    """
    v = col_of(c)
    year = (v / 10000).cast("int")
    month = (v / 100).cast("int") % 100
    day = v % 100
    plausible = (v >= 10000101) & (v <= 99991231) & month.between(1, 12) & (day >= 1)
    last_day = F.dayofmonth(F.last_day(F.when(plausible, F.make_date(year, month, F.lit(1)))))
    return F.when(plausible & (day <= last_day), F.make_date(year, month, day))


def null_after(c: str | Column, as_of: dt.date) -> Column:
    """The date, or NULL when it lies after ``as_of``."""
    value = col_of(c)
    return F.when(value <= F.lit(as_of), value)


def month_start(c: str | Column) -> Column:
    return F.trunc(col_of(c), "month")


def age_in_years(birth: str | Column, as_of: dt.date) -> Column:
    """Completed years from ``birth`` to ``as_of``."""
    b = col_of(birth)
    ref = F.lit(as_of)
    had_birthday = (F.month(ref) > F.month(b)) | (
        (F.month(ref) == F.month(b)) & (F.dayofmonth(ref) >= F.dayofmonth(b))
    )
    return F.year(ref) - F.year(b) - F.when(had_birthday, 0).otherwise(1)
