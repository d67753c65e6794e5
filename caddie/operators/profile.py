"""Profiles of staged sales: distinct stores, orders, customers, products and days.

Order and delivery dates count together as days.  They are counted in an
aggregate of their own, so that the other counts see each line once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _days(stg: DataFrame, distinct: Column) -> Column:
    """Distinct days, a missing date once, as one value; ``distinct`` counts the column ``day``."""
    dates = stg.select(F.explode(F.array("order_date", "delivery_date")).alias("day"))
    missing = F.coalesce(F.max(F.col("day").isNull().cast("int")), F.lit(0))
    return dates.agg((distinct + missing).cast("bigint")).scalar().alias("days")


def _product() -> Column:
    """(label, brand) when neither is NULL, else NULL, so distinct counts skip incomplete pairs."""
    both = F.col("product_label").isNotNull() & F.col("product_brand").isNotNull()
    return F.when(both, F.struct("product_label", "product_brand"))


def _with_days(counts: DataFrame, days: Column) -> DataFrame:
    return counts.select("stores", "orders", "customers", "products", days, "lines")


def sales_profile(stg: DataFrame) -> DataFrame:
    """One row: exact distinct stores, orders, customers, products and days, and line count.

    Text compares exactly.  Days count order and delivery dates together, a
    NULL date once.  Lines are rows with an order number.
    """
    counts = stg.agg(
        F.count_distinct("store_name").alias("stores"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_email").alias("customers"),
        F.count_distinct(_product()).alias("products"),
        F.count("order_number").alias("lines"),
    )
    return _with_days(counts, _days(stg, F.count_distinct("day")))


def approx_sales_profile(stg: DataFrame, rsd: float = 0.01) -> DataFrame:
    """:func:`sales_profile` with HyperLogLog++ estimates of the distinct counts.

    ``rsd`` is the relative standard deviation; estimates are deterministic
    for the same input.  The line count stays exact.
    """
    counts = stg.agg(
        F.approx_count_distinct("store_name", rsd).alias("stores"),
        F.approx_count_distinct("order_number", rsd).alias("orders"),
        F.approx_count_distinct("customer_email", rsd).alias("customers"),
        F.approx_count_distinct(_product(), rsd).alias("products"),
        F.count("order_number").alias("lines"),
    )
    return _with_days(counts, _days(stg, F.approx_count_distinct("day", rsd)))
