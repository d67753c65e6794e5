"""Versions of customers, stores and products: what was known of each, and from when to when.

Lines repeat the details of their customer, store and product.  They are first
reduced to one row per key and order date, in a partial aggregation before the
shuffle, so a key with a third of all lines leaves at most one row per day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caddie.operators.cleaning import trimmed
from caddie.schema import CUSTOMER_COLUMNS, LOAD_TS, STORE_COLUMNS, TEXT_LIMITS

# Natural key and tracked details of each dimension.
TRACKED: dict[str, tuple[list[str], list[str]]] = {
    "customer": (["customer_email"], [c for c in CUSTOMER_COLUMNS if c != "customer_email"]),
    "store": (["store_name"], [c for c in STORE_COLUMNS if c != "store_name"]),
    "product": (["product_label", "product_brand"], ["vat_code", "department"]),
}


def comparable_text(lines: DataFrame) -> DataFrame:
    """Text in upper case without outer white space, so that spellings of one thing agree; NULL if blank."""
    return lines.withColumns({n: F.upper(trimmed(n)) for n in TEXT_LIMITS})


def _daily_details(lines: DataFrame, key: list[str], details: list[str]) -> DataFrame:
    """Per key and order date, each detail as the line loaded last gives it; unstamped lines count as oldest."""
    known = lines.where(F.col(key[0]).isNotNull() & F.col("order_date").isNotNull())
    newest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(LOAD_TS, F.col(c).cast("string").alias("value"))))["value"]
    return known.groupBy(*key, "order_date").agg(*(newest(c).alias(c) for c in details))


def dated_versions(lines: DataFrame, key: list[str], details: list[str]) -> DataFrame:
    """For each key and order date: all details as known by then, and ``valid_from``, since when they have been so."""
    in_time = Window.partitionBy(*key).orderBy("order_date")
    daily = _daily_details(lines, key, details)
    known = daily.select(*key, "order_date", *(F.last(c, ignorenulls=True).over(in_time).alias(c) for c in details))
    differs = reduce(Column.__or__, (~F.col(c).eqNullSafe(F.lag(c).over(in_time)) for c in details))
    starts = F.when(differs | (F.row_number().over(in_time) == 1), F.col("order_date"))
    return known.withColumn("_start", starts).select("*", F.last("_start", ignorenulls=True).over(in_time).alias("valid_from")).drop("_start")


def _day_before_next(key: list[str]) -> Column:
    return F.date_sub(F.lead("valid_from").over(Window.partitionBy(*key).orderBy("valid_from")), 1)


def versions(dated: DataFrame, key: list[str], details: list[str]) -> DataFrame:
    """One row per version of a key, with ``valid_from`` and ``valid_to`` (NULL for the present one)."""
    starts = dated.where("order_date = valid_from").drop("order_date")
    return starts.select(*key, *details, "valid_from", _day_before_next(key).alias("valid_to"))


def detail_periods(versions: DataFrame, dimension: str, key: list[str], details: list[str]) -> DataFrame:
    """One row per period in which one detail of a key had one value."""
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in details)))
    long = versions.select(
        F.lit(dimension).alias("dimension"),
        F.col(key[0]).alias("key_value"),
        (F.col(key[1]) if len(key) > 1 else F.lit(None).cast("string")).alias("key_brand"),
        values.alias("_"),
        "valid_from",
    ).select("dimension", "key_value", "key_brand", "_.attribute", "_.value", "valid_from")
    of = ["key_value", "key_brand", "attribute"]
    before = F.lag("value").over(Window.partitionBy(*of).orderBy("valid_from"))
    changes = long.where("value IS NOT NULL").withColumn("_before", before)
    changes = changes.where(F.col("_before").isNull() | (F.col("_before") != F.col("value"))).drop("_before")
    return changes.withColumn("valid_to", _day_before_next(of))


def version_facts(lines: DataFrame, dated: dict[str, DataFrame]) -> DataFrame:
    """Every line with the ``valid_from`` of the customer, store and product version of its order date.

    The versions are found by key and date, an equality join; lines without a
    key or an order date keep NULL.
    """
    for dimension, (key, _) in TRACKED.items():
        since = f"{dimension}_valid_from"
        found = dated[dimension].select(*(F.col(c).alias(f"_{c}") for c in key), F.col("order_date").alias("_date"), F.col("valid_from").alias(since))
        same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key[1:]), F.col(key[0]) == F.col(f"_{key[0]}"))
        lines = lines.join(found, same & (F.col("order_date") == F.col("_date")), "left").drop("_date", *(f"_{c}" for c in key))
    measures = ["order_number", "order_date", "delivery_date", "quantity_ordered", "quantity_delivered", "unit_price_net", "amount_net", LOAD_TS]
    keys = [c for key, _ in TRACKED.values() for c in key]
    return lines.select(*measures, *keys, *(f"{dimension}_valid_from" for dimension in TRACKED))
