"""Support, confidence and lift on ten small orders, with figures worked out by hand.

Bread is in 6 of 10 orders, jam in 5, tea in 3 and salt in 1.  Bread and jam
meet in orders 1 to 4, bread and tea in 1 and 6, jam and tea in 1.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from caddie.operators import baskets
from caddie.operators.star import build_star
from sales_support import sales_rows, vat_table

ORDERS = {"Bread": [1, 2, 3, 4, 5, 6], "Jam": [1, 2, 3, 4, 7], "Salt": [9], "Tea": [1, 6, 8], "Water": [10]}


@pytest.fixture(scope="module")
def star(spark):
    rows = [
        {
            "order_number": order, "order_date": date(2024, 1, 1), "delivery_date": date(2024, 1, 2),
            "product_label": label, "product_brand": "B", "vat_code": 1, "store_name": "S",
            "customer_email": "c@example.test", "quantity_ordered": 1, "quantity_delivered": 1,
            "unit_price_net": Decimal("1.00"), "amount_net": Decimal("1.00"),
            "load_timestamp": datetime(2024, 1, 3),
        }
        for label, orders in ORDERS.items()
        for order in orders
    ]
    return build_star(sales_rows(spark, rows), vat_table(spark))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_product_support(star):
    got = as_dict(baskets.product_support(star), "product_label", "support")
    assert got == {"Bread": 60, "Jam": 50, "Tea": 30, "Salt": 10, "Water": 10}


def test_anchor_queries(star):
    assert as_dict(baskets.anchor_cooccurrence(star, "Jam"), "product_label", "cooccurrences") == {"Bread": 4, "Tea": 1}
    assert as_dict(baskets.anchor_support(star, "Jam"), "product_label", "support") == {"Bread": 40}
    # 4 of the 5 orders with jam hold bread; 0.8 / 0.6 = 1.33.
    assert as_dict(baskets.anchor_confidence(star, "Jam"), "product_label", "confidence") == {"Bread": 80}
    assert as_dict(baskets.anchor_lift(star, "Jam"), "product_label", "lift") == {"Bread": Decimal("1.33")}


def test_pair_queries(star):
    support = baskets.pair_support(star, 15).collect()
    assert [(r.label_x, r.label_y, r.support) for r in support] == [("Bread", "Jam", 40), ("Bread", "Tea", 20)]
    # X is the label of the lower id, so bread: 4 of its 6 orders hold jam, 2 hold tea.
    conf = baskets.pair_confidence(star, 60).collect()
    assert [(r.pair, r.cooccurrences, r.orders_x, r.confidence) for r in conf] == [("(Bread, Jam)", 4, 6, Decimal("66.67"))]
    lift = baskets.pair_lift(star, min_confidence=30).collect()
    # 66.67 / 50 = 1.33 and 33.33 / 30 = 1.11.
    assert [(r.pair, r.support_y, r.lift) for r in lift] == [
        ("(Bread, Jam)", 50, Decimal("1.33")),
        ("(Bread, Tea)", 30, Decimal("1.11")),
    ]


def test_anchor_lift_all_labels_stacks_single_anchors(star):
    stacked = {(r.anchor, r.product_label, r.lift) for r in baskets.anchor_lift_all_labels(star).collect()}
    single = {(a, r.product_label, r.lift) for a in ORDERS for r in baskets.anchor_lift(star, a).collect()}
    assert stacked == single and stacked


def test_pair_counts_bounded_by_item_counts(star):
    orders = as_dict(baskets.product_support(star), "product_label", "orders")
    for r in baskets.label_pairs(star).collect():
        assert r.cooccurrences <= min(orders[r.label_x], orders[r.label_y])
