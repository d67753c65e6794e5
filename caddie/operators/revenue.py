"""Revenue and OLAP questions over the sales star.

Revenue is always the sum of the gross line amount.  Dimensions are joined
left, so facts without a dimension row form a NULL group.

Every query first sums the facts by the foreign keys it needs (a partial,
map-side aggregation that shrinks lines to a few rows per key), then joins
the small result to the dimensions and regroups by their attributes.  Sums
are exact decimals, so summing partial sums gives the same totals; cubes and
roll-ups expand only the pre-aggregated rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caddie.functions import month_of, signed_percent
from caddie.operators.star import Star
from caddie.operators.surrogate import ordered_positions

REVENUE_TYPE = "decimal(24,2)"
NET_TYPE = "decimal(22,2)"

# Where each attribute comes from: (dimension table, fact key, dimension key).
_ATTRIBUTE_SOURCES = {
    "store_name": ("dim_store", "store_id", "store_id"),
    "department": ("dim_product", "product_id", "product_id"),
    "product_label": ("dim_product", "product_id", "product_id"),
    "vat_code": ("dim_product", "product_id", "product_id"),
    "customer_status": ("dim_customer", "customer_id", "customer_id"),
    "customer_email": ("dim_customer", "customer_id", "customer_id"),
    "customer_town": ("dim_customer", "customer_id", "customer_id"),
    "customer_last_name": ("dim_customer", "customer_id", "customer_id"),
    "customer_first_name": ("dim_customer", "customer_id", "customer_id"),
    "order_number": ("dim_order", "order_id", "order_id"),
    "month": ("dim_date", "delivery_date", "date"),
    "year": ("dim_date", "delivery_date", "date"),
    "quarter": ("dim_date", "delivery_date", "date"),
    "weekday": ("dim_date", "delivery_date", "date"),
}


def fact_keys_for(attributes: list[str]) -> list[str]:
    """The fact columns that lead to ``attributes``, in first-use order."""
    keys: list[str] = []
    for attr in attributes:
        key = _ATTRIBUTE_SOURCES[attr][1]
        if key not in keys:
            keys.append(key)
    return keys


def attach_attributes(df: DataFrame, star: Star, attributes: list[str]) -> DataFrame:
    """Left-join the dimensions that carry ``attributes`` to rows holding fact keys."""
    by_table: dict[str, list[str]] = {}
    for attr in attributes:
        by_table.setdefault(_ATTRIBUTE_SOURCES[attr][0], []).append(attr)
    for table, attrs in by_table.items():
        _, fact_key, dim_key = _ATTRIBUTE_SOURCES[attrs[0]]
        dim = getattr(star, table).select(F.col(dim_key).alias(fact_key), *attrs)
        df = df.join(dim, fact_key, "left")
    return df


def revenue_by(star: Star, attributes: list[str]) -> DataFrame:
    """(attributes..., revenue): gross revenue per present combination of dimension attributes."""
    keys = fact_keys_for(attributes)
    partial = star.fact_sales.groupBy(*keys).agg(F.sum("amount_gross").alias("revenue"))
    joined = attach_attributes(partial, star, attributes)
    return joined.groupBy(*attributes).agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))


def _highest_first(df: DataFrame, *tie_breakers: str) -> DataFrame:
    return df.orderBy(F.desc_nulls_last("revenue"), *[F.asc_nulls_last(c) for c in tie_breakers])


def revenue_total(star: Star) -> DataFrame:
    """One row: the sum of gross amounts over all facts (NULL when none is set)."""
    return star.fact_sales.agg(F.sum("amount_gross").cast(REVENUE_TYPE).alias("revenue"))


def revenue_by_store(star: Star) -> DataFrame:
    return _highest_first(revenue_by(star, ["store_name"]), "store_name")


def revenue_by_department(star: Star) -> DataFrame:
    return _highest_first(revenue_by(star, ["department"]), "department")


def revenue_by_month(star: Star) -> DataFrame:
    """Revenue per delivery month number, every year merged."""
    return _highest_first(revenue_by(star, ["month"]), "month")


def revenue_by_year_month(star: Star) -> DataFrame:
    """Revenue per calendar year and month of delivery, years kept apart."""
    df = revenue_by(star, ["year", "month"]).select("year", "month", "revenue")
    return df.orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def revenue_by_store_department(star: Star) -> DataFrame:
    """Drill-down to (store, department) without subtotals."""
    df = revenue_by(star, ["store_name", "department"])
    return _highest_first(df, "store_name", "department")


def revenue_by_product(star: Star) -> DataFrame:
    """Revenue per product label, all brands together; zero and NULL totals left out."""
    df = revenue_by(star, ["product_label"]).where(F.col("revenue") != 0)
    return _highest_first(df, "product_label")


def revenue_by_customer_status(star: Star) -> DataFrame:
    """(customer_status, revenue, customers): revenue and distinct emails per status."""
    partial = star.fact_sales.groupBy("customer_id").agg(F.sum("amount_gross").alias("revenue"))
    joined = attach_attributes(partial, star, ["customer_status", "customer_email"])
    df = joined.groupBy("customer_status").agg(
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
        F.count_distinct("customer_email").alias("customers"),
    )
    return _highest_first(df, "customer_status")


def revenue_by_resident(star: Star, town: str) -> DataFrame:
    """(customer_id, customer_name, revenue) for customers whose town matches ``town`` in upper case.

    Full Unicode upper case on both sides; spaces are not trimmed.
    """
    residents = star.dim_customer.where(F.upper("customer_town") == F.upper(F.lit(town))).select(
        "customer_id",
        F.concat("customer_last_name", F.lit(" "), "customer_first_name").alias("customer_name"),
    )
    lines = star.fact_sales.select("customer_id", "amount_gross").join(residents, "customer_id")
    df = lines.groupBy("customer_id", "customer_name").agg(F.sum("amount_gross").cast(REVENUE_TYPE).alias("revenue"))
    return _highest_first(df, "customer_id")


def _sorted_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def revenue_cube(star: Star, with_grouping_id: bool = False) -> DataFrame:
    """All 8 grouping sets of (month, store_name, department).

    A column summed over is NULL, like a NULL group value; ``with_grouping_id``
    adds Spark's ``grouping_id()`` to tell them apart.
    """
    return _cube(star, with_grouping_id)


def _cube(star: Star, with_grouping_id: bool) -> DataFrame:
    keys = ["month", "store_name", "department"]
    finest = revenue_by(star, keys)
    aggs = [F.sum("revenue").cast(REVENUE_TYPE).alias("revenue")]
    if with_grouping_id:
        aggs.append(F.grouping_id().alias("grouping_id"))
    return _sorted_keys(finest.cube(*keys).agg(*aggs), keys)


def revenue_cube_dice(
    star: Star,
    stores: list[str],
    months: list[int],
    departments: list[str],
    with_grouping_id: bool = False,
) -> DataFrame:
    """The cube over facts whose upper-cased store, month and lower-cased department are listed.

    Matching is exact after the case change; NULLs never match.  Subtotals
    cover the kept rows only, and nothing kept gives no rows.
    """
    in_store = star.dim_store.where(F.upper("store_name").isin(list(stores))).select("store_id")
    in_department = star.dim_product.where(F.lower("department").isin(list(departments))).select("product_id")
    # The facts are cut down first, so only those kept are summed and shuffled.
    facts = star.fact_sales.where(month_of("delivery_date").isin([int(m) for m in months]))
    facts = facts.join(in_store, "store_id", "left_semi").join(in_department, "product_id", "left_semi")
    return _cube(replace(star, fact_sales=facts), with_grouping_id)


def revenue_rollup(star: Star) -> DataFrame:
    """(department, product_label, revenue) with department subtotals and a grand total."""
    finest = revenue_by(star, ["department", "product_label"])
    keys = ["department", "product_label"]
    rolled = finest.rollup(*keys).agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))
    return _sorted_keys(rolled, keys)


def product_rank(star: Star) -> DataFrame:
    """Labels of :func:`revenue_by_product` ranked by falling revenue; ties share a rank.

    The rank of a label is the position of the first label with the same
    revenue.  Positions come from a range-partitioned numbering, so no task
    sorts the whole catalogue; the first position per revenue value is a
    partial aggregation, which keeps a revenue shared by many labels cheap.
    """
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_last("product_label")]
    numbered = ordered_positions(revenue_by_product(star), order, "_row")
    firsts = numbered.groupBy("revenue").agg(F.min("_row").cast("int").alias("revenue_rank"))
    ranked = numbered.join(firsts, "revenue").select("product_label", "revenue", "revenue_rank")
    return ranked.orderBy(*order)


def _int_div(a: Column, b: Column) -> Column:
    """Exact integer quotient of non-negative integers."""
    return ((a - a % b) / b).cast("bigint")


def ntile_of_position(position: Column, total: Column, buckets: int) -> Column:
    """The bucket (1..buckets) of a 1-based position among ``total`` ordered rows.

    As ``NTILE``: the first ``total mod buckets`` buckets hold one row more than
    the others, and with fewer rows than buckets each row is its own bucket.
    """
    n = F.lit(buckets).cast("bigint")
    base = _int_div(total, n)
    rest = total % n
    in_larger = rest * (base + 1)
    larger = _int_div(position - 1, base + 1) + 1
    smaller = rest + _int_div(position - 1 - in_larger, F.greatest(base, F.lit(1).cast("bigint"))) + 1
    return F.when(position <= in_larger, larger).otherwise(smaller).cast("int")


def product_centile(star: Star, buckets: int = 100) -> DataFrame:
    """(product_label, revenue, centile): every label, zero and NULL totals included; 1 is best.

    Ties are broken by label so that the buckets are reproducible.  Buckets
    follow from each label's position and the label count, both computed
    without gathering the labels into one task.
    """
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_last("product_label")]
    numbered = ordered_positions(revenue_by(star, ["product_label"]), order, "_row", total_col="_n")
    df = numbered.select(
        "product_label", "revenue", ntile_of_position(F.col("_row"), F.col("_n"), buckets).alias("centile")
    )
    return df.orderBy(*order)


def top_products_per_department(star: Star, k: int = 5) -> DataFrame:
    """The k best-selling labels of each department; ties at the boundary are all kept."""
    df = revenue_by(star, ["department", "product_label"]).where(F.col("revenue") != 0)
    ranked = df.withColumn(
        "dept_rank",
        F.rank().over(Window.partitionBy("department").orderBy(F.desc_nulls_last("revenue"))),
    ).where(F.col("dept_rank") <= k)
    return ranked.orderBy(
        F.asc_nulls_last("department"), "dept_rank", F.asc_nulls_last("product_label")
    )


def store_department_share(star: Star) -> DataFrame:
    """Each department's percentage of its store's revenue (NULL when the store total is 0 or NULL)."""
    df = revenue_by(star, ["store_name", "department"])
    with_total = df.withColumn(
        "store_revenue",
        F.sum("revenue").over(Window.partitionBy("store_name")).cast(REVENUE_TYPE),
    )
    shared = with_total.withColumn("share", signed_percent("revenue", "store_revenue"))
    return shared.orderBy(
        F.asc_nulls_last("store_name"), F.desc_nulls_last("revenue"), F.asc_nulls_last("department")
    )


def revenue_by_weekday(star: Star) -> DataFrame:
    """(weekday, revenue, orders) by delivery weekday, 0 for Sunday; NULL weekday last."""
    partial = star.fact_sales.groupBy("delivery_date", "order_id").agg(
        F.sum("amount_gross").alias("revenue")
    )
    joined = attach_attributes(partial, star, ["weekday"])
    df = joined.groupBy("weekday").agg(
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    return df.orderBy(F.asc_nulls_last("weekday"))


def vat_by_code(star: Star) -> DataFrame:
    """(vat_code, lines, net, gross, vat) per product VAT code; codes without a rate collect no VAT."""
    partial = star.fact_sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount_net").alias("net"),
        F.sum("amount_gross").alias("gross"),
    )
    joined = attach_attributes(partial, star, ["vat_code"])
    df = joined.groupBy("vat_code").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("net").cast(NET_TYPE).alias("net"),
        F.sum("gross").cast(REVENUE_TYPE).alias("gross"),
    )
    return df.select(
        "vat_code", "lines", "net", "gross", (F.col("gross") - F.col("net")).cast("decimal(25,2)").alias("vat")
    ).orderBy(F.asc_nulls_last("vat_code"))
