"""Calendar keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short German weekday labels, Monday first, as the ridership charts show them.
WEEKDAY_LABELS = ("Mo", "Di", "Mi", "Do", "Fr", "Sa", "So")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_sk(col: Column | str) -> Column:
    """Integer ``YYYYMMDD`` key of a date or timestamp."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_name(col: Column | str) -> Column:
    """Full English weekday name, ``Monday`` to ``Sunday``."""
    return F.date_format(_c(col), "EEEE")


def weekday_monday0(col: Column | str) -> Column:
    """Weekday number with Monday = 0 and Sunday = 6."""
    return F.weekday(_c(col)).cast("int")


def weekday_label(weekday: Column | str) -> Column:
    """Short label for a Monday-0 weekday number."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.element_at(labels, _c(weekday) + 1)


def iso_year(col: Column | str) -> Column:
    """ISO 8601 week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), _c(col)).cast("int")
