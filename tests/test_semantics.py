"""Edge cases of the star, the rates and the staging rules, on small rows built here."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caddie.functions import half_up_mean, lift_from_percents, percent_of_counts, signed_percent
from caddie.operators import baskets, quality, revenue
from caddie.operators.staging import latest_rows_per_key, new_rows, stage_sales, upsert
from caddie.operators.star import build_star, dim_date, fact_sales, keyed_sales
from caddie.operators.surrogate import dense_ordered_ids
from sales_support import sales_rows, vat_table

D = date(2024, 1, 7)
TS = datetime(2024, 1, 8, 4, 0)


def line(**kw):
    base = {
        "order_number": 1,
        "order_date": D,
        "delivery_date": D,
        "product_label": "X",
        "product_brand": "B",
        "vat_code": 1,
        "store_name": "S",
        "customer_email": "c@example.test",
        "quantity_ordered": 1,
        "quantity_delivered": 1,
        "unit_price_net": Decimal("1.00"),
        "amount_net": Decimal("1.00"),
        "load_timestamp": TS,
    }
    base.update(kw)
    return base


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_rates_round_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 4000, 5, 40, 1, 3)], "a long, b long, c long, d long, e long, f long")
    r = one(
        df.select(
            percent_of_counts("a", "b").alias("p"),
            percent_of_counts("c", "d").alias("q"),
            percent_of_counts("e", F.lit(0)).alias("zero"),
            lift_from_percents(F.lit(Decimal("62.50")), F.lit(Decimal("35.00"))).alias("lift"),
            lift_from_percents(F.lit(Decimal("62.50")), F.lit(Decimal("0.00"))).alias("no_lift"),
            signed_percent(F.lit(Decimal("-1.00")), F.lit(Decimal("8.00"))).alias("neg"),
            half_up_mean(F.lit(37), F.lit(2)).alias("mean"),
            half_up_mean(F.lit(7), F.col("f")).alias("mean2"),
        )
    )
    assert r.p == Decimal("0.58") and r.q == Decimal("12.50") and r.zero is None
    assert r.lift == Decimal("1.79") and r.no_lift is None
    assert r.neg == Decimal("-12.50") and r.mean == 19.0 and r.mean2 == 2.0


def test_vat_is_exact_and_per_line(spark):
    rows = [
        line(order_number=1, amount_net=Decimal("1.63"), unit_price_net=Decimal("1.63"), vat_code=1, product_label="A"),
        line(order_number=2, amount_net=Decimal("1.63"), unit_price_net=Decimal("1.63"), vat_code=2, product_label="B"),
        line(order_number=3, amount_net=Decimal("1.63"), unit_price_net=Decimal("1.63"), vat_code=3, product_label="C"),
        line(order_number=4, amount_net=Decimal("1.63"), unit_price_net=Decimal("1.63"), vat_code=None, product_label="D"),
        line(order_number=5, amount_net=Decimal("5.00"), unit_price_net=Decimal("1.00"), vat_code=1, product_label="E"),
        line(order_number=6, amount_net=None, unit_price_net=Decimal("1.00"), vat_code=1, product_label="F"),
    ]
    star = build_star(sales_rows(spark, rows), vat_table(spark))
    got = {
        r.order_number: (r.amount_gross, r.unit_price_gross)
        for r in star.fact_sales.join(star.dim_order, "order_id").collect()
    }
    assert got[1] == (Decimal("1.72"), Decimal("1.72"))
    assert got[2] == (Decimal("1.96"), Decimal("1.96"))
    assert got[3] == (Decimal("1.63"), Decimal("1.63"))
    assert got[4] == (Decimal("1.63"), Decimal("1.63"))
    assert got[5] == (Decimal("5.28"), Decimal("1.06"))
    assert got[6] == (None, Decimal("1.06"))


def test_split_customer_doubles_lines_and_null_brand_stays_untaxed(spark):
    rows = [
        line(order_number=1, customer_address="1 rue A"),
        line(order_number=2, customer_address="2 rue B"),
        line(order_number=3, customer_address="1 rue A", product_label="N", product_brand=None, vat_code=2),
    ]
    star = build_star(sales_rows(spark, rows), vat_table(spark))
    assert star.dim_customer.count() == 2
    facts = star.fact_sales.join(star.dim_order, "order_id")
    assert facts.where("order_number in (1, 2)").count() == 4
    unmatched = facts.where("order_number = 3").select("product_id", "amount_net", "amount_gross").collect()
    assert len(unmatched) == 2
    assert all(r.product_id is None and r.amount_gross == r.amount_net for r in unmatched)
    conflicts = quality.natural_key_conflicts(star.dim_order, star.dim_store, star.dim_customer, star.dim_product)
    assert [(r.dimension, r.versions) for r in conflicts.collect()] == [("customer", 2)]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_surrogate_ids_are_dense_and_independent_of_partitioning(spark, parts):
    names = [("b", 2), ("a", None), ("a", 1), (None, 1), ("b", 1), ("A", 5), ("é", 0), ("z", 3)]
    df = spark.createDataFrame(names, "name string, n int").repartition(parts)
    ids = dense_ordered_ids(df, ["name", "n"], "id", num_partitions=parts).orderBy("id").collect()
    assert [r.id for r in ids] == list(range(1, len(names) + 1))
    assert [(r.name, r.n) for r in ids] == [
        ("A", 5), ("a", 1), ("a", None), ("b", 1), ("b", 2), ("z", 3), ("é", 0), (None, 1)
    ]


def test_dim_date_weekday_and_null_row(spark):
    rows = [line(order_date=date(2024, 1, 7), delivery_date=None), line(order_date=date(2024, 1, 13))]
    dates = {r.date: r for r in dim_date(stage_sales(sales_rows(spark, rows))).collect()}
    assert dates[date(2024, 1, 7)].weekday == 0 and dates[date(2024, 1, 13)].weekday == 6
    assert None in dates and dates[None].month is None and len(dates) == 3


def test_months_merge_years_and_cube_dice_is_exact(spark):
    rows = [
        line(order_number=1, delivery_date=date(2023, 4, 2), store_name="North - Mall", department="Cave"),
        line(order_number=2, delivery_date=date(2024, 4, 3), store_name="North - Mall", department="Cave"),
    ]
    star = build_star(sales_rows(spark, rows), vat_table(spark))
    months = revenue.revenue_by_month(star).collect()
    assert [(r.month, r.revenue) for r in months] == [(4, Decimal("2.12"))]
    assert revenue.revenue_cube_dice(star, ["NORTH"], [4], ["cave"]).count() == 0
    diced = revenue.revenue_cube_dice(star, ["NORTH - MALL"], [4], ["cave"]).collect()
    assert len(diced) == 8 and all(r.revenue == Decimal("2.12") for r in diced)


def test_rank_and_centile_ties(spark):
    rows = [
        line(order_number=i, product_label=label, amount_net=Decimal(amount), vat_code=3)
        for i, (label, amount) in enumerate([("a", "10"), ("b", "10"), ("c", "5"), ("d", "0")], start=1)
    ]
    star = build_star(sales_rows(spark, rows), vat_table(spark))
    ranks = {r.product_label: r.revenue_rank for r in revenue.product_rank(star).collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3}
    centiles = {r.product_label: r.centile for r in revenue.product_centile(star).collect()}
    assert centiles == {"a": 1, "b": 2, "c": 3, "d": 4}


def test_pairs_follow_product_ids_and_count_brands(spark):
    rows = [
        line(order_number=1, product_label="X", product_brand="B1"),
        line(order_number=1, product_label="X", product_brand="B2"),
        line(order_number=1, product_label="Y"),
        line(order_number=2, product_label="Y"),
        line(order_number=2, product_label="Y"),
    ]
    star = build_star(sales_rows(spark, rows), vat_table(spark))
    sizes = {r.order_number: r.product_count for r in baskets.basket_size(star).collect()}
    assert sizes == {1: 3, 2: 1}
    pairs = {(r.label_x, r.label_y): r.cooccurrences for r in baskets.label_pairs(star).collect()}
    assert pairs == {("X", "X"): 1, ("X", "Y"): 1}
    assert {(r.label_x, r.label_y) for r in baskets.label_pairs(star, self_pairs=False).collect()} == {("X", "Y")}


def test_anchor_confidence_counts_lines_or_orders(spark):
    rows = [line(order_number=1, product_label="A"), line(order_number=1, product_label="Y"),
            line(order_number=1, product_label="Y")]
    star = build_star(sales_rows(spark, rows), vat_table(spark))
    by_lines = one(baskets.anchor_confidence(star, "A", min_confidence=0))
    by_orders = one(baskets.anchor_confidence(star, "A", min_confidence=0, count="orders"))
    assert by_lines.confidence == Decimal("200.00") and by_orders.confidence == Decimal("100.00")


def test_one_direction_unless_asked(spark):
    rows = [line(order_number=i, product_label="A") for i in range(1, 11)]
    rows += [line(order_number=i, product_label="B") for i in (1, 2)]
    star = build_star(sales_rows(spark, rows), vat_table(spark))
    assert baskets.pair_confidence(star, min_confidence=80).count() == 0
    both = baskets.pair_rules_both_directions(star, min_item_support=0, min_confidence=80, min_lift=0).collect()
    assert [(r.antecedent, r.consequent, r.confidence) for r in both] == [("B", "A", Decimal("100.00"))]


def test_zero_support_drops_the_rule(spark):
    rows = [line(order_number=i, product_label="A") for i in range(1, 30001)]
    rows.append(line(order_number=1, product_label="Z"))
    star = build_star(sales_rows(spark, rows), vat_table(spark))
    support = {r.product_label: r.support for r in baskets.product_support(star).collect()}
    assert support["Z"] == Decimal("0.00")
    assert baskets.pair_lift(star, min_item_support=-1, min_confidence=-1, min_lift=-1).count() == 0


def test_high_water_mark_rules(spark):
    staged = stage_sales(sales_rows(spark, [line(load_timestamp=datetime(2024, 1, 2))]))
    source = sales_rows(
        spark,
        [
            line(order_number=1, load_timestamp=datetime(2024, 1, 1)),
            line(order_number=2, load_timestamp=datetime(2024, 1, 2)),
            line(order_number=3, load_timestamp=datetime(2024, 1, 3)),
            line(order_number=4, load_timestamp=None),
        ],
    )
    assert [r.order_number for r in new_rows(source, staged).collect()] == [3]
    empty = staged.where("false")
    assert new_rows(source, empty).count() == 4


def test_upsert_and_latest_rows(spark):
    target = stage_sales(
        sales_rows(
            spark,
            [line(order_number=1, quantity_delivered=1), line(order_number=2), line(order_number=None)],
        )
    )
    batch = stage_sales(
        sales_rows(
            spark,
            [line(order_number=1, quantity_delivered=5, load_timestamp=datetime(2024, 2, 1)),
             line(order_number=1, quantity_delivered=5, load_timestamp=datetime(2024, 2, 1))],
        )
    )
    once = upsert(target, batch)
    twice = upsert(once, batch)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == 4 and once.where("order_number = 1").count() == 2
    latest = latest_rows_per_key(target.unionByName(batch))
    assert sorted(map(tuple, latest.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_checks_find_planted_faults(spark):
    stg = stage_sales(
        sales_rows(
            spark,
            [line(amount_net=Decimal("-0.01")), line(amount_net=Decimal("0")), line(amount_net=None)],
        )
    )
    assert [r.amount_net for r in quality.negative_amounts(stg).collect()] == [Decimal("-0.01")]
    child = spark.createDataFrame([(1,), (9,), (None,)], "k long")
    parent = spark.createDataFrame([(1,), (2,)], "k long")
    assert [r.k for r in quality.check_relationship(child, "k", parent, "k").collect()] == [9]
    dup = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "v string")
    assert [(r.v, r.occurrences) for r in quality.check_unique(dup, "v").collect()] == [("a", 2)]


def test_keyed_lines_keep_unmatched_rows(spark):
    stg = stage_sales(sales_rows(spark, [line(order_number=None, store_name=None)]))
    star = build_star(sales_rows(spark, [line()]), vat_table(spark))
    keyed = keyed_sales(stg, star.dim_order, star.dim_store, star.dim_customer, star.dim_product)
    r = one(keyed)
    assert r.order_id is None and r.store_id is None and r.customer_id == 1
    assert one(fact_sales(keyed, vat_table(spark))).amount_gross == Decimal("1.06")
