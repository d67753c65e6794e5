"""All business questions answered in one run, each as a table of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caddie.operators import baskets, profile, revenue
from caddie.operators.star import Star
from caddie.plans import queries as Q
from caddie.plans.inputs import sales_star
from caddie.session import new_work_dir
from caddie.sources.versioned import TableSet


def analyses(star: Star, anchor: str, town: str, stores: list[str], months: list[int], departments: list[str]) -> dict[str, DataFrame]:
    """The result of every business question over one star, by name."""
    return {
        "sales_profile": profile.sales_profile(star.stg_sales),
        "revenue_total": revenue.revenue_total(star),
        "revenue_by_store": revenue.revenue_by_store(star),
        "revenue_by_department": revenue.revenue_by_department(star),
        "revenue_by_resident": revenue.revenue_by_resident(star, town),
        "revenue_by_month": revenue.revenue_by_month(star),
        "revenue_cube": revenue.revenue_cube(star),
        "revenue_cube_dice": revenue.revenue_cube_dice(star, stores, months, departments),
        "revenue_rollup": revenue.revenue_rollup(star),
        "revenue_by_store_department": revenue.revenue_by_store_department(star),
        "revenue_by_product": revenue.revenue_by_product(star),
        "product_rank": revenue.product_rank(star),
        "product_centile": revenue.product_centile(star, 100),
        "basket_size": baskets.basket_size(star),
        "basket_size_avg": baskets.basket_size_avg(star),
        "basket_size_by_month": baskets.basket_size_by_month(star),
        "basket_size_avg_by_month": baskets.basket_size_avg_by_month(star),
        "product_support": baskets.product_support(star),
        "anchor_cooccurrence": baskets.anchor_cooccurrence(star, anchor),
        "anchor_support": baskets.anchor_support(star, anchor),
        "anchor_confidence": baskets.anchor_confidence(star, anchor),
        "anchor_lift": baskets.anchor_lift(star, anchor),
        "top_pairs": baskets.top_pairs(star, 10),
        "pair_support": baskets.pair_support(star, 20),
        "pair_confidence": baskets.pair_confidence(star, 80),
        "pair_lift": baskets.pair_lift(star, 20, 80, 1),
    }


def sales_report(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write every analysis as a table and return (analysis, row_count, revenue).

    All tables are published together, so a reader never mixes two reports; a
    rerun replaces them.  ``revenue`` sums the column of that name, if any.
    """
    results = analyses(
        sales_star(spark, data_dir),
        Q.DEFAULT_ANCHOR,
        Q.DEFAULT_TOWN,
        list(Q.DEFAULT_DICE_STORES),
        list(Q.DEFAULT_DICE_MONTHS),
        list(Q.DEFAULT_DICE_DEPARTMENTS),
    )
    tables = TableSet(spark, warehouse or new_work_dir(spark, "report"))
    written = {name: tables.write(name, result) for name, result in results.items()}
    tables.publish()
    summaries = [
        df.agg(
            F.lit(name).alias("analysis"),
            F.count(F.lit(1)).alias("row_count"),
            (F.sum("revenue") if "revenue" in df.columns else F.lit(None)).cast("decimal(38,2)").alias("revenue"),
        )
        for name, df in written.items()
    ]
    return reduce(DataFrame.unionByName, summaries)
