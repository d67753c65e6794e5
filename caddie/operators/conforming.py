"""Holding typed sales lines to the column sizes that the sales table declares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caddie.schema import INTEGER_DIGITS, RAW_NAMES, TEXT_LIMITS

# Characters for text, digits without sign for whole numbers; dates and money have no limit.
SIZE_LIMITS: dict[str, int] = {**TEXT_LIMITS, **INTEGER_DIGITS, "quantity_ordered": 10, "quantity_delivered": 10}


def _size(name: str) -> Column:
    if name in TEXT_LIMITS:
        return F.char_length(name)
    if name in SIZE_LIMITS:
        return F.char_length(F.translate(F.col(name).cast("string"), "-", ""))
    return F.lit(None).cast("int")


def with_oversized_columns(lines: DataFrame) -> DataFrame:
    """``lines`` with ``oversized``: the names of the columns whose value is too long, mostly none."""
    names = [F.when(_size(name) > limit, F.lit(name)) for name, limit in SIZE_LIMITS.items()]
    return lines.withColumn("oversized", F.array_compact(F.array(*names)))


def column_sizes(lines: DataFrame) -> DataFrame:
    """(column_name, filled_lines, longest, oversized_lines) of all raw columns, in one pass over the lines."""
    reports = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled_lines"),
            F.max(_size(name)).alias("longest"),
            F.count_if(_size(name) > SIZE_LIMITS.get(name, 0)).alias("oversized_lines"),
        )
        for name in RAW_NAMES
    ]
    return lines.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))
