"""Calendar parts of a date, as bigint columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_sunday_zero(d: Column | str) -> Column:
    """Day of the week, 0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(_col(d)) - 1).cast("bigint")


def month_of(d: Column | str) -> Column:
    return F.month(_col(d)).cast("bigint")


def quarter_of(d: Column | str) -> Column:
    return F.quarter(_col(d)).cast("bigint")


def year_of(d: Column | str) -> Column:
    return F.year(_col(d)).cast("bigint")
