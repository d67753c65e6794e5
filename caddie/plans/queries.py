"""The published analyses, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder holding the tables described in
:mod:`caddie.sources.tables`.  Functions over the star use the materialised
star of that folder (:func:`caddie.plans.inputs.sales_star`); functions over
staging stage all raw lines as one full load.  Parameters default to the
values the analyses are usually run with and can be passed by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caddie.operators import baskets, forecast, history, label_sets, offers, profile, quality, revenue
from caddie.operators.cleaning import DETAILS, clean_text, hashed_texts, latest_states, line_facts
from caddie.plans.inputs import sales_star, staged_lines
from caddie.session import new_work_dir
from caddie.sources.tables import read_quality_rules, read_sales_lines, read_vat_rates
from caddie.sources.versioned import TableSet

DEFAULT_ANCHOR = "Baguette tradition 250 g"
DEFAULT_TOWN = "fauzé"
DEFAULT_DICE_STORES = ("AU PANIER DU DARJOL", "MARCHÉ DE BACHA")
DEFAULT_DICE_MONTHS = (4, 6)
DEFAULT_DICE_DEPARTMENTS = ("boulangerie", "cave")


# ---------------------------------------------------------------- profile and checks on staging


def sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sales_profile(staged_lines(spark, data_dir))


def approx_sales_profile(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    return profile.approx_sales_profile(staged_lines(spark, data_dir), rsd)


def duplicate_sales_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_sales_ids(staged_lines(spark, data_dir))


def null_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_sales_keys(staged_lines(spark, data_dir))


def negative_amounts(spark: SparkSession, data_dir: str, min_value=0) -> DataFrame:
    return quality.negative_amounts(staged_lines(spark, data_dir), min_value)


def orphan_sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    star = sales_star(spark, data_dir)
    return quality.orphan_sale_keys(star.keyed_sales, star.tables())


def natural_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    star = sales_star(spark, data_dir)
    return quality.natural_key_conflicts(star.dim_order, star.dim_store, star.dim_customer, star.dim_product)


def quality_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every declared rule, publish the results as a table and return it."""
    star = sales_star(spark, data_dir)
    tables = TableSet(spark, new_work_dir(spark, "quality-checks"))
    tables.write("quality_results", quality.run_quality_rules(read_quality_rules(spark, data_dir), star.tables()))
    tables.publish()
    return tables.read("quality_results")


# ---------------------------------------------------------------- staged-line analyses


def late_loaded_lines(spark: SparkSession, data_dir: str, max_days: int = 7) -> DataFrame:
    return history.late_loaded_lines(staged_lines(spark, data_dir), max_days)


def changed_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.changed_sales_rows(staged_lines(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_value(staged_lines(spark, data_dir))


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_address_history(staged_lines(spark, data_dir))


def delivery_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.delivery_fill_rate(staged_lines(spark, data_dir))


def delivery_delay_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.delivery_delay_by_store(staged_lines(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    star = sales_star(spark, data_dir)
    return history.revenue_reconciliation(star.stg_sales, star.keyed_sales, star.fact_sales)


# ---------------------------------------------------------------- star tables


def dim_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_star(spark, data_dir).dim_order


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_star(spark, data_dir).dim_store


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_star(spark, data_dir).dim_product


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_star(spark, data_dir).dim_customer


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_star(spark, data_dir).dim_date


def keyed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_star(spark, data_dir).keyed_sales


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_star(spark, data_dir).fact_sales


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_lines(spark, data_dir)


# ---------------------------------------------------------------- revenue


def revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_total(sales_star(spark, data_dir))


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_store(sales_star(spark, data_dir))


def revenue_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_department(sales_star(spark, data_dir))


def revenue_by_resident(spark: SparkSession, data_dir: str, town: str = DEFAULT_TOWN) -> DataFrame:
    return revenue.revenue_by_resident(sales_star(spark, data_dir), town)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_month(sales_star(spark, data_dir))


def revenue_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_year_month(sales_star(spark, data_dir))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_weekday(sales_star(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_cube(sales_star(spark, data_dir))


def revenue_cube_dice(
    spark: SparkSession,
    data_dir: str,
    stores=DEFAULT_DICE_STORES,
    months=DEFAULT_DICE_MONTHS,
    departments=DEFAULT_DICE_DEPARTMENTS,
) -> DataFrame:
    return revenue.revenue_cube_dice(sales_star(spark, data_dir), list(stores), list(months), list(departments))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_rollup(sales_star(spark, data_dir))


def revenue_by_store_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_store_department(sales_star(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_product(sales_star(spark, data_dir))


def revenue_by_customer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_customer_status(sales_star(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.product_rank(sales_star(spark, data_dir))


def product_centile(spark: SparkSession, data_dir: str, buckets: int = 100) -> DataFrame:
    return revenue.product_centile(sales_star(spark, data_dir), buckets)


def top_products_per_department(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return revenue.top_products_per_department(sales_star(spark, data_dir), k)


def store_department_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.store_department_share(sales_star(spark, data_dir))


def vat_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.vat_by_code(sales_star(spark, data_dir))


# ---------------------------------------------------------------- baskets


def basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_size(sales_star(spark, data_dir))


def basket_size_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_size_avg(sales_star(spark, data_dir))


def basket_size_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_size_by_month(sales_star(spark, data_dir))


def basket_size_avg_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_size_avg_by_month(sales_star(spark, data_dir))


def approx_basket_size_quantiles(
    spark: SparkSession, data_dir: str, probabilities=(0.5, 0.9, 0.99)
) -> DataFrame:
    return baskets.basket_size_quantiles(sales_star(spark, data_dir), tuple(probabilities))


def product_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_support(sales_star(spark, data_dir))


def approx_label_orders(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    return baskets.approx_label_orders(sales_star(spark, data_dir), rsd)


def anchor_cooccurrence(spark: SparkSession, data_dir: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    return baskets.anchor_cooccurrence(sales_star(spark, data_dir), anchor)


def anchor_support(
    spark: SparkSession, data_dir: str, anchor: str = DEFAULT_ANCHOR, min_support: float = 20
) -> DataFrame:
    return baskets.anchor_support(sales_star(spark, data_dir), anchor, min_support)


def anchor_confidence(
    spark: SparkSession, data_dir: str, anchor: str = DEFAULT_ANCHOR, min_confidence: float = 50
) -> DataFrame:
    return baskets.anchor_confidence(sales_star(spark, data_dir), anchor, min_confidence, count="lines")


def anchor_confidence_by_orders(
    spark: SparkSession, data_dir: str, anchor: str = DEFAULT_ANCHOR, min_confidence: float = 50
) -> DataFrame:
    return baskets.anchor_confidence(sales_star(spark, data_dir), anchor, min_confidence, count="orders")


def anchor_lift(
    spark: SparkSession,
    data_dir: str,
    anchor: str = DEFAULT_ANCHOR,
    min_item_support: float = 20,
    min_confidence: float = 50,
    min_lift: float = 1,
) -> DataFrame:
    return baskets.anchor_lift(sales_star(spark, data_dir), anchor, min_item_support, min_confidence, min_lift)


def anchor_lift_all_labels(
    spark: SparkSession,
    data_dir: str,
    min_item_support: float = 20,
    min_confidence: float = 50,
    min_lift: float = 1,
) -> DataFrame:
    return baskets.anchor_lift_all_labels(sales_star(spark, data_dir), min_item_support, min_confidence, min_lift)


def top_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return baskets.top_pairs(sales_star(spark, data_dir), k)


def pair_support(spark: SparkSession, data_dir: str, min_support: float = 20) -> DataFrame:
    return baskets.pair_support(sales_star(spark, data_dir), min_support)


def pair_support_without_self_pairs(spark: SparkSession, data_dir: str, min_support: float = 20) -> DataFrame:
    """Pair supports without the (X, X) pairs that two brands of one label make in an order."""
    return baskets.pair_support(sales_star(spark, data_dir), min_support).where("label_x <> label_y")


def pair_confidence(spark: SparkSession, data_dir: str, min_confidence: float = 80) -> DataFrame:
    return baskets.pair_confidence(sales_star(spark, data_dir), min_confidence)


def pair_lift(
    spark: SparkSession,
    data_dir: str,
    min_item_support: float = 20,
    min_confidence: float = 80,
    min_lift: float = 1,
) -> DataFrame:
    return baskets.pair_lift(sales_star(spark, data_dir), min_item_support, min_confidence, min_lift)


def pair_rules_both_directions(
    spark: SparkSession,
    data_dir: str,
    min_item_support: float = 20,
    min_confidence: float = 80,
    min_lift: float = 1,
) -> DataFrame:
    return baskets.pair_rules_both_directions(
        sales_star(spark, data_dir), min_item_support, min_confidence, min_lift
    )


def customer_offers(spark: SparkSession, data_dir: str, k: int = 5, min_orders: int = 10) -> DataFrame:
    return offers.customer_offers(read_sales_lines(spark, data_dir), k, min_orders)


def basket_offers(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 10,
    min_support: float = 1,
    min_confidence: float = 50,
    min_lift: float = 1,
) -> DataFrame:
    return label_sets.basket_offers(read_sales_lines(spark, data_dir), min_orders, min_support, min_confidence, min_lift)


def forecast_store_demand(spark: SparkSession, data_dir: str, start: str = "2026-12-01") -> DataFrame:
    """Demand per store and label in the four weeks from ``start``, from lines that each count once."""
    lines = latest_states(hashed_texts(clean_text(read_sales_lines(spark, data_dir)), DETAILS))
    return forecast.store_demand(line_facts(lines, read_vat_rates(spark, data_dir)), start)
