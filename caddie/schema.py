"""The raw sales layout: the 25 exported columns, their types and text limits."""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 columns of an exported sales line, in file order, with their Spark types.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("order_number", T.LongType()),
    ("store_name", T.StringType()),
    ("store_address", T.StringType()),
    ("store_postcode", T.StringType()),
    ("store_town", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_first_name", T.StringType()),
    ("customer_status", T.StringType()),
    ("customer_birth_date", T.DateType()),
    ("customer_address", T.StringType()),
    ("customer_postcode", T.StringType()),
    ("customer_town", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_phone", T.StringType()),
    ("customer_email", T.StringType()),
    ("delivery_date", T.DateType()),
    ("order_date", T.DateType()),
    ("product_label", T.StringType()),
    ("product_brand", T.StringType()),
    ("vat_code", T.IntegerType()),
    ("department", T.StringType()),
    ("quantity_ordered", T.LongType()),
    ("quantity_delivered", T.LongType()),
    ("unit_price_net", T.DecimalType(10, 2)),
    ("amount_net", T.DecimalType(12, 2)),
]

RAW_NAMES: list[str] = [name for name, _ in RAW_COLUMNS]
RAW_TYPES: dict[str, T.DataType] = dict(RAW_COLUMNS)

LOAD_TS = "load_timestamp"
SALES_ID = "sales_id"

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
LOADED_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField(LOAD_TS, T.TimestampNTZType(), True)])
STAGED_NAMES: list[str] = [SALES_ID, *RAW_NAMES, LOAD_TS]

# Maximum text length per column, in characters, as the sales table declares them.
TEXT_LIMITS: dict[str, int] = {
    "store_name": 50,
    "store_address": 100,
    "store_postcode": 10,
    "store_town": 50,
    "customer_last_name": 50,
    "customer_first_name": 50,
    "customer_status": 20,
    "customer_address": 100,
    "customer_postcode": 10,
    "customer_town": 50,
    "customer_country": 30,
    "customer_phone": 20,
    "customer_email": 100,
    "product_label": 100,
    "product_brand": 50,
    "department": 50,
}

# Maximum digit counts of the bounded integer columns: NUMBER(8,0) and NUMBER(1,0).
# Quantities only have to fit a bigint.
INTEGER_DIGITS: dict[str, int] = {
    "order_number": 8,
    "vat_code": 1,
}

# Column groups of the dimensions, in their declared column order.
STORE_COLUMNS = ["store_name", "store_address", "store_postcode", "store_town"]
PRODUCT_COLUMNS = ["product_label", "product_brand", "vat_code", "department"]
CUSTOMER_COLUMNS = [
    "customer_last_name",
    "customer_first_name",
    "customer_status",
    "customer_birth_date",
    "customer_address",
    "customer_postcode",
    "customer_town",
    "customer_country",
    "customer_phone",
    "customer_email",
]
