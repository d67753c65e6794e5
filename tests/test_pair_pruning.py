"""Pair queries that skip labels below a support bound give the same rows as forming every pair.

Each pruned query is compared with a brute-force version that pairs every
label of every order and filters afterwards, on the odd tables (NULLs,
repeated rows and keys) and on the smallest sample, with thresholds low
enough that the results are not empty.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caddie.functions import lift_from_percents, percent_of_counts
from caddie.operators import baskets
from caddie.operators.star import build_star
from caddie.plans.inputs import parquet_writer
from caddie.session import new_work_dir
from caddie.sources.tables import read_sales_lines, read_vat_rates


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def star(request, spark):
    from sales_support import data_root

    folder = f"{data_root()}/{request.param}"
    writer = parquet_writer(new_work_dir(spark, "pair-pruning-star"))
    return build_star(read_sales_lines(spark, folder), read_vat_rates(spark, folder), writer)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _all_pairs_scored(star):
    supports = baskets.product_support(star).select("product_label", "orders", "support")
    x = supports.select(F.col("product_label").alias("_x"), F.col("orders").alias("orders_x"))
    y = supports.select(F.col("product_label").alias("_y"), F.col("support").alias("support_y"))
    pairs = baskets.label_pairs(star)
    pairs = pairs.join(x, pairs["label_x"].eqNullSafe(x["_x"]), "left").join(
        y, pairs["label_y"].eqNullSafe(y["_y"]), "left"
    )
    return pairs.withColumn("confidence", percent_of_counts("cooccurrences", "orders_x")).withColumn(
        "lift", lift_from_percents("confidence", "support_y")
    )


@pytest.mark.parametrize("k", [1, 3, 10, 25])
@pytest.mark.parametrize("probe", [1, 2, 6, None])
def test_top_pairs_bound_is_exact(star, k, probe):
    order = [F.desc("cooccurrences"), F.asc_nulls_last("label_x"), F.asc_nulls_last("label_y")]
    want = baskets.label_pairs(star).orderBy(*order).limit(k)
    got = baskets.top_pairs(star, k, probe_labels=probe)
    cols = ["label_x", "label_y", "pair", "cooccurrences"]
    assert [tuple(r) for r in got.select(*cols).collect()] == [tuple(r) for r in want.select(*cols).collect()]


@pytest.mark.parametrize("threshold", [0, 0.5, 2, 5, 20])
def test_pair_support_pruned_equals_all_pairs(star, threshold):
    n = baskets.order_count(star).scalar()
    want = (
        baskets.label_pairs(star)
        .withColumn("support", percent_of_counts("cooccurrences", n))
        .where(F.col("support") > F.lit(threshold))
    )
    got = baskets.pair_support(star, threshold)
    cols = ["label_x", "label_y", "cooccurrences", "support"]
    assert _rows(got, cols) == _rows(want, cols)


@pytest.mark.parametrize("item_support", [0, 1, 3])
def test_pair_lift_pruned_equals_all_pairs(star, item_support):
    want = _all_pairs_scored(star).where(
        (F.col("support_y") > F.lit(item_support)) & (F.col("confidence") > 20) & (F.col("lift") > 1)
    )
    got = baskets.pair_lift(star, min_item_support=item_support, min_confidence=20, min_lift=1)
    cols = ["label_x", "label_y", "cooccurrences", "orders_x", "confidence", "support_y", "lift"]
    assert _rows(got, cols) == _rows(want, cols)


@pytest.mark.parametrize("item_support", [0, 1, 3])
def test_both_directions_pruned_equals_all_pairs(star, item_support):
    pairs = baskets.label_pairs(star, self_pairs=False).where(~F.col("label_x").eqNullSafe(F.col("label_y")))
    rules = pairs.select(
        F.col("label_x").alias("antecedent"), F.col("label_y").alias("consequent"), "cooccurrences"
    ).unionByName(
        pairs.select(F.col("label_y").alias("antecedent"), F.col("label_x").alias("consequent"), "cooccurrences")
    )
    supports = baskets.product_support(star)
    a = supports.select(F.col("product_label").alias("_a"), F.col("orders").alias("orders_a"))
    c = supports.select(F.col("product_label").alias("_c"), F.col("support").alias("support_consequent"))
    rules = rules.join(a, rules["antecedent"].eqNullSafe(a["_a"]), "left").join(
        c, rules["consequent"].eqNullSafe(c["_c"]), "left"
    )
    want = (
        rules.withColumn("confidence", percent_of_counts("cooccurrences", "orders_a"))
        .withColumn("lift", lift_from_percents("confidence", "support_consequent"))
        .where((F.col("support_consequent") > F.lit(item_support)) & (F.col("confidence") > 20) & (F.col("lift") > 1))
    )
    got = baskets.pair_rules_both_directions(star, min_item_support=item_support, min_confidence=20, min_lift=1)
    cols = ["antecedent", "consequent", "cooccurrences", "confidence", "support_consequent", "lift"]
    assert _rows(got, cols) == _rows(want, cols)


@pytest.mark.parametrize("min_confidence", [0, 20, 50, 80, 99.99, 100])
def test_pair_confidence_bound_equals_all_pairs(star, min_confidence):
    want = _all_pairs_scored(star).where(F.col("confidence") > F.lit(min_confidence))
    got = baskets.pair_confidence(star, min_confidence)
    cols = ["label_x", "label_y", "cooccurrences", "orders_x", "confidence"]
    assert _rows(got, cols) == _rows(want, cols)
