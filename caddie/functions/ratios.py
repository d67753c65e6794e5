"""Exact percentages, lifts and rounded means.

Rates are reported as percentages with two decimals, rounded half up, and every
threshold compares the rounded value.  Floating point would round some ratios
the wrong way (for example 100 * 23 / 4000), so the rounding is done in
integer arithmetic on hundredths:

    round_half_up(10000 * a / b) == (20000 * a + b) div (2 * b)      for a, b >= 0

The result is a ``decimal(18,2)``.  A zero or NULL denominator gives NULL.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENT_TYPE = "decimal(18,2)"
_HUNDREDTH = Decimal("0.01")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(a: Column, b: Column) -> Column:
    """Integral division (SQL ``a div b``), truncating toward zero."""
    return F.call_function("div", a, b)


def _hundredths_to_decimal(h: Column) -> Column:
    return (h.cast("decimal(20,0)") * F.lit(_HUNDREDTH)).cast(PERCENT_TYPE)


def percent_hundredths(num: Column | str, den: Column | str) -> Column:
    """``round_half_up(10000 * num / den)`` as a bigint, for non-negative counts."""
    a, b = _col(num).cast("bigint"), F.nullif(_col(den).cast("bigint"), F.lit(0))
    return _div(a * 20000 + b, b * 2)


def percent_of_counts(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` rounded half up to 2 decimals, for non-negative counts."""
    return _hundredths_to_decimal(percent_hundredths(num, den))


def lift_from_percents(confidence: Column | str, support: Column | str) -> Column:
    """``confidence / support`` of two already rounded percentages, rounded half up to 2 decimals.

    A support of 0.00 gives NULL, so a threshold on the lift drops the rule.
    """
    c = (_col(confidence) * 100).cast("bigint")
    s = F.nullif((_col(support) * 100).cast("bigint"), F.lit(0))
    return _hundredths_to_decimal(_div(c * 200 + s, s * 2))


def signed_percent(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero to 2 decimals, for signed exact numbers.

    Both operands are taken as exact decimals with at most ``scale`` decimals
    (integers included); the ratio is computed on their unscaled integers.
    """
    factor = F.lit(10**scale)
    a = (_col(num) * factor).cast("decimal(38,0)")
    b = F.nullif((_col(den) * factor).cast("decimal(38,0)"), F.lit(0))
    magnitude = _div(F.abs(a) * 20000 + F.abs(b), F.abs(b) * 2)
    sign = F.signum(a) * F.signum(b)
    return _hundredths_to_decimal(F.when(sign < 0, -magnitude).otherwise(magnitude))


def half_up_mean(total: Column | str, count: Column | str) -> Column:
    """The mean ``total / count`` rounded half up to a whole number, as a double.

    Computed on integers, so a mean of exactly n + 0.5 always rounds up.
    """
    t, n = _col(total).cast("bigint"), F.nullif(_col(count).cast("bigint"), F.lit(0))
    return _div(t * 2 + n, n * 2).cast("double")
