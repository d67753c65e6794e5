"""Questions about the staged lines themselves: loads, customers and deliveries.

These read staging directly, never the star, so no line is multiplied by a
dimension lookup.  Each is one aggregation (or one projection) with map-side
partial aggregation before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caddie.functions import signed_percent
from caddie.schema import LOAD_TS, RAW_NAMES

NET_TYPE = "decimal(22,2)"


def late_loaded_lines(stg: DataFrame, max_days: int = 7) -> DataFrame:
    """(sales_id, order_date, load_timestamp, lag_days) of lines loaded over ``max_days`` days late.

    ``lag_days`` counts calendar days from the order date to the load date.
    """
    lag = F.datediff(F.to_date(F.col(LOAD_TS)), F.col("order_date"))
    return stg.select("sales_id", "order_date", LOAD_TS, lag.alias("lag_days")).where(
        F.col("lag_days") > F.lit(max_days)
    )


def changed_sales_rows(stg: DataFrame) -> DataFrame:
    """(sales_id, loads, versions, first_load, last_load) of ids stamped by two or more loads.

    ``versions`` counts distinct contents over the 25 raw columns, NULLs equal.
    """
    stamped = stg.where(F.col("sales_id").isNotNull() & F.col(LOAD_TS).isNotNull())
    per_version = stamped.groupBy("sales_id", *RAW_NAMES).agg(
        F.min(LOAD_TS).alias("_first"), F.max(LOAD_TS).alias("_last")
    )
    versions = per_version.groupBy("sales_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("_first").alias("first_load"), F.max("_last").alias("last_load")
    )
    loads = stamped.groupBy("sales_id").agg(F.count_distinct(LOAD_TS).alias("loads")).where(F.col("loads") >= 2)
    return loads.join(versions, "sales_id").select("sales_id", "loads", "versions", "first_load", "last_load")


def customer_value(stg: DataFrame) -> DataFrame:
    """(customer_email, orders, lines, net_spend, first_order, last_order) per exact email."""
    return stg.where(F.col("customer_email").isNotNull()).groupBy("customer_email").agg(
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount_net").cast(NET_TYPE).alias("net_spend"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


ADDRESS = ["customer_address", "customer_postcode", "customer_town"]


def customer_address_history(stg: DataFrame) -> DataFrame:
    """Address versions of each email, with first and last order date seen and line count.

    ``versions`` is the number of distinct addresses of the email; more than
    one splits the customer in the dimension.
    """
    per_address = stg.where(F.col("customer_email").isNotNull()).groupBy("customer_email", *ADDRESS).agg(
        F.min("order_date").alias("first_seen"),
        F.max("order_date").alias("last_seen"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_address.withColumn(
        "versions", F.count(F.lit(1)).over(Window.partitionBy("customer_email"))
    )


def delivery_fill_rate(stg: DataFrame) -> DataFrame:
    """(product_label, ordered, delivered, unfilled_lines, fill_rate) per label."""
    df = stg.groupBy("product_label").agg(
        F.sum("quantity_ordered").cast("bigint").alias("ordered"),
        F.sum("quantity_delivered").cast("bigint").alias("delivered"),
        F.count(F.when(F.col("quantity_delivered") < F.col("quantity_ordered"), 1)).alias("unfilled_lines"),
    )
    return df.withColumn("fill_rate", signed_percent("delivered", "ordered"))


def delivery_delay_by_store(stg: DataFrame) -> DataFrame:
    """(store_name, lines, avg_delay, max_delay): days from order to delivery per store."""
    dated = stg.where(F.col("order_date").isNotNull() & F.col("delivery_date").isNotNull())
    delay = F.datediff(F.col("delivery_date"), F.col("order_date"))
    return dated.select("store_name", delay.alias("delay")).groupBy("store_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("delay").alias("avg_delay"),
        F.max("delay").alias("max_delay"),
    )


def revenue_reconciliation(stg: DataFrame, keyed: DataFrame, fact: DataFrame) -> DataFrame:
    """(level, lines, net, excess_lines) at staging, keyed and fact level.

    Keyed and fact lines exceed staging exactly when a lookup key matches
    several dimension rows.
    """
    def level(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("level"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("amount_net").cast(NET_TYPE).alias("net"),
        )

    staging_lines = stg.agg(F.count(F.lit(1))).scalar()
    levels = level(stg, "staging").unionByName(level(keyed, "keyed")).unionByName(level(fact, "fact"))
    return levels.withColumn("excess_lines", F.col("lines") - staging_lines)
