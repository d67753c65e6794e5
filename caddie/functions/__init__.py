"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from built-in
functions, so it runs inside the JVM and whole-stage code generation.
"""

from caddie.functions.calendar import month_of, quarter_of, weekday_sunday_zero, year_of
from caddie.functions.keys import sales_id
from caddie.functions.ratios import (
    PERCENT_TYPE,
    half_up_mean,
    lift_from_percents,
    percent_of_counts,
    signed_percent,
)

__all__ = [
    "PERCENT_TYPE",
    "half_up_mean",
    "lift_from_percents",
    "month_of",
    "percent_of_counts",
    "quarter_of",
    "sales_id",
    "signed_percent",
    "weekday_sunday_zero",
    "year_of",
]
