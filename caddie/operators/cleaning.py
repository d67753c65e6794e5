"""Cleaned sales lines in their latest state, and a star in which each counts exactly once.

Facts carry the natural keys themselves, so no lookup can lose or repeat a
line, whatever is NULL and however often a customer moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caddie.functions import sales_id
from caddie.operators.star import gross
from caddie.schema import CUSTOMER_COLUMNS, LOAD_TS, PRODUCT_COLUMNS, SALES_ID, STORE_COLUMNS, TEXT_LIMITS

# What a store corrects when it sends a line again.
CORRECTED = ("quantity_delivered", "amount_net")

# Natural key and all columns of each dimension.
DIMENSIONS: dict[str, tuple[list[str], list[str]]] = {
    "dim_order": (["order_number"], ["order_number"]),
    "dim_store": (["store_name"], STORE_COLUMNS),
    "dim_customer": (["customer_email"], CUSTOMER_COLUMNS),
    "dim_product": (["product_label", "product_brand"], PRODUCT_COLUMNS),
}

# All characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# Texts that facts do not hold.
DETAILS = [n for n in TEXT_LIMITS if n not in ("store_name", "customer_email", "product_label", "product_brand")]


def trimmed(name: str) -> Column:
    """Text without outer white space, NULL if nothing is left."""
    return F.nullif(F.btrim(name, F.lit(WHITE_SPACE)), F.lit(""))


def clean_text(lines: DataFrame) -> DataFrame:
    """Text without outer white space, NULL if nothing is left; store names in upper, emails in lower case."""
    clean = {n: trimmed(n) for n in TEXT_LIMITS}
    clean["store_name"] = F.upper(clean["store_name"])
    clean["customer_email"] = F.lower(clean["customer_email"])
    return lines.withColumns(clean)


def hashed_texts(lines: DataFrame, texts: list[str]) -> DataFrame:
    """Cleaned lines with a 128-bit hash, in two columns, for ``texts``: as distinct as before, but far narrower."""
    # Cleaned text is never empty, so an empty one stands for NULL, which a hash would skip.
    values = [F.coalesce(n, F.lit("")) for n in texts]
    hashes = F.xxhash64(*values).alias("_hash"), F.xxhash64(F.lit(1), *values).alias("_hash2")
    return lines.select(*[n for n in lines.columns if n not in texts], *hashes)


def latest_states(lines: DataFrame) -> DataFrame:
    """Of lines alike in all but the corrected columns, those loaded last; exact repeats among them once.

    Exact repeats are merged first, before any shuffle, so a line sent
    countless times does not gather in one task.
    """
    names = [n for n in lines.columns if n != LOAD_TS]
    merged = lines.groupBy(*names).agg(F.max(LOAD_TS).alias(LOAD_TS))
    newest_first = Window.partitionBy(*[n for n in names if n not in CORRECTED]).orderBy(F.desc_nulls_last(LOAD_TS))
    return merged.withColumn("_age", F.rank().over(newest_first)).where("_age = 1").drop("_age")


def line_facts(lines: DataFrame, vat_rates: DataFrame) -> DataFrame:
    """One fact per line, with its sales id, natural keys, and net and gross amount."""
    rates = vat_rates.groupBy("vat_code").agg(F.max("rate").alias("rate"))
    return lines.join(rates, "vat_code", "left").select(
        sales_id().alias(SALES_ID),
        "order_number",
        "order_date",
        "delivery_date",
        "store_name",
        "customer_email",
        "product_label",
        "product_brand",
        "vat_code",
        "quantity_ordered",
        "quantity_delivered",
        "amount_net",
        gross("amount_net").alias("amount_gross"),
    )


def described_keys(lines: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """One row per natural key with the first of its descriptions in column order."""
    others = [c for c in columns if c not in key]
    if not others:
        return lines.select(*key).distinct()
    return lines.groupBy(*key).agg(F.min(F.struct(*others)).alias("_first")).select(*key, "_first.*")
