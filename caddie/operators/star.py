"""The sales star schema: five dimensions around one fact table.

Built from staged lines in full on every run:

* ``dim_order``    - distinct order numbers
* ``dim_store``    - distinct (name, address, postcode, town)
* ``dim_product``  - distinct (label, brand, VAT code, department)
* ``dim_customer`` - distinct ten-attribute customer descriptions
* ``dim_date``     - observed order and delivery dates with calendar parts
* ``keyed_sales``  - staged lines with natural keys swapped for surrogate ids
* ``fact_sales``   - keyed lines with gross amounts from the VAT rates

Surrogate ids number each dimension 1..n in ascending order of all its
columns (text in binary order, NULLs last), so they do not depend on input
partitioning.  Dimensions are distinct over all their attributes but looked up
on fewer (store name, customer email, product label and brand), so a natural
key with two dimension rows multiplies its lines.
:mod:`caddie.operators.quality` reports such keys.

Joins are plain equality joins left to the planner: small dimensions are
broadcast once adaptive execution has measured them, large ones (orders,
customers) are shuffle joins whose hot keys adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caddie.functions import month_of, quarter_of, weekday_sunday_zero, year_of
from caddie.operators.staging import stage_sales
from caddie.operators.surrogate import dense_ordered_ids
from caddie.schema import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, STORE_COLUMNS

GROSS_TYPE = "decimal(14,2)"


def _numbered_dimension(stg: DataFrame, columns: list[str], id_col: str) -> DataFrame:
    return dense_ordered_ids(stg.select(*columns).distinct(), columns, id_col)


def dim_order(stg: DataFrame) -> DataFrame:
    """(order_id, order_number): each distinct order number, NULL included, numbered by number."""
    return _numbered_dimension(stg, ["order_number"], "order_id")


def dim_store(stg: DataFrame) -> DataFrame:
    """(store_id, name, address, postcode, town): each distinct store description."""
    return _numbered_dimension(stg, STORE_COLUMNS, "store_id")


def dim_product(stg: DataFrame) -> DataFrame:
    """(product_id, label, brand, vat_code, department): each distinct product description."""
    return _numbered_dimension(stg, PRODUCT_COLUMNS, "product_id")


def dim_customer(stg: DataFrame) -> DataFrame:
    """(customer_id, ten customer columns): each distinct customer description."""
    return _numbered_dimension(stg, CUSTOMER_COLUMNS, "customer_id")


def dim_date(stg: DataFrame) -> DataFrame:
    """(date, weekday, month, quarter, year) over the observed order and delivery dates.

    Not a dense calendar.  A NULL date, if any, gives one row of NULLs.
    Weekday is 0 for Sunday through 6 for Saturday.
    """
    dates = stg.select(F.explode(F.array("order_date", "delivery_date")).alias("date")).distinct()
    return dates.select(
        "date",
        weekday_sunday_zero("date").alias("weekday"),
        month_of("date").alias("month"),
        quarter_of("date").alias("quarter"),
        year_of("date").alias("year"),
    )


KEYED_COLUMNS = [
    "order_id",
    "order_date",
    "delivery_date",
    "store_id",
    "customer_id",
    "product_id",
    "vat_code",
    "quantity_ordered",
    "quantity_delivered",
    "unit_price_net",
    "amount_net",
]


def keyed_sales(
    stg: DataFrame,
    orders: DataFrame,
    stores: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Staged lines with surrogate ids and the matched product's VAT code.

    Lines are kept when nothing matches (NULL id).  Lookups: order number,
    store name, customer email, and (product label, brand).  ``keep`` names
    staged columns to carry along after the keyed columns.
    """
    lines = stg.select(
        *keep,
        "order_number",
        "store_name",
        "customer_email",
        "product_label",
        "product_brand",
        "order_date",
        "delivery_date",
        "quantity_ordered",
        "quantity_delivered",
        "unit_price_net",
        "amount_net",
    )
    keyed = (
        lines.join(orders.select("order_id", "order_number"), "order_number", "left")
        .join(stores.select("store_id", "store_name"), "store_name", "left")
        .join(customers.select("customer_id", "customer_email"), "customer_email", "left")
        .join(
            products.select("product_id", "product_label", "product_brand", "vat_code"),
            ["product_label", "product_brand"],
            "left",
        )
    )
    return keyed.select(*KEYED_COLUMNS, *keep)


FACT_COLUMNS = [
    "order_id",
    "order_date",
    "delivery_date",
    "store_id",
    "customer_id",
    "product_id",
    "quantity_ordered",
    "quantity_delivered",
    "unit_price_net",
    "unit_price_gross",
    "amount_net",
    "amount_gross",
]


def gross(net: str, rate: str = "rate") -> F.Column:
    """``net * (1 + rate)`` computed exactly and rounded half up per line; net when no rate."""
    taxed = F.round(F.col(net) * (F.lit(Decimal(1)) + F.col(rate)), 2)
    return F.when(F.col(rate).isNull(), F.col(net)).otherwise(taxed).cast(GROSS_TYPE)


def fact_sales(keyed: DataFrame, vat_rates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed lines with gross unit price and gross line amount; the VAT code is dropped.

    The gross amount comes from the net line total, never from price times
    quantity.  ``keep`` names keyed columns to carry along at the end.
    """
    rates = vat_rates.select("vat_code", F.col("rate").cast("decimal(6,4)").alias("rate"))
    taxed = keyed.join(rates, "vat_code", "left")
    return taxed.select(
        "order_id",
        "order_date",
        "delivery_date",
        "store_id",
        "customer_id",
        "product_id",
        "quantity_ordered",
        "quantity_delivered",
        "unit_price_net",
        gross("unit_price_net").alias("unit_price_gross"),
        "amount_net",
        gross("amount_net").alias("amount_gross"),
        *keep,
    )


@dataclass(frozen=True)
class Star:
    """The staged lines and every table built from them."""

    stg_sales: DataFrame
    dim_order: DataFrame
    dim_store: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    dim_date: DataFrame
    keyed_sales: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


NUMBERED_DIMENSIONS = {
    "dim_order": dim_order,
    "dim_store": dim_store,
    "dim_product": dim_product,
    "dim_customer": dim_customer,
}

TableWriter = Callable[[str, DataFrame], DataFrame]


def _keep(name: str, df: DataFrame) -> DataFrame:
    return df


def build_star_from_staged(
    stg: DataFrame,
    vat_rates: DataFrame,
    write: TableWriter = _keep,
    write_staging: bool = False,
) -> Star:
    """Rebuild every dimension and the fact table, in full, from staged lines.

    The four numbered dimensions are independent Spark jobs and are built
    concurrently.  ``write(name, df)`` persists a table and returns a frame
    reading it back; the dimensions and the keyed lines are written
    concurrently, and the fact table is derived from the written keyed lines
    so their joins run once.  Staging stays a projection of its input unless
    ``write_staging`` is set.
    """
    with ThreadPoolExecutor(max_workers=len(NUMBERED_DIMENSIONS) + 2) as pool:
        built = dict(zip(NUMBERED_DIMENSIONS, pool.map(lambda build: build(stg), NUMBERED_DIMENSIONS.values())))
        keyed = keyed_sales(stg, built["dim_order"], built["dim_store"], built["dim_customer"], built["dim_product"])
        pending = {**built, "dim_date": dim_date(stg), "keyed_sales": keyed}
        if write_staging:
            pending["stg_sales"] = stg
        futures = {name: pool.submit(write, name, df) for name, df in pending.items()}
        written = {name: f.result() for name, f in futures.items()}
    fact = write("fact_sales", fact_sales(written["keyed_sales"], vat_rates))
    return Star(
        stg_sales=written.get("stg_sales", stg),
        dim_order=written["dim_order"],
        dim_store=written["dim_store"],
        dim_product=written["dim_product"],
        dim_customer=written["dim_customer"],
        dim_date=written["dim_date"],
        keyed_sales=written["keyed_sales"],
        fact_sales=fact,
    )


def build_star(raw: DataFrame, vat_rates: DataFrame, write: TableWriter = _keep) -> Star:
    """The whole model from raw lines as one full load: staging, dimensions, keys, facts."""
    return build_star_from_staged(stage_sales(raw), vat_rates, write)
