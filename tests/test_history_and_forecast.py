"""Dimension versions, demand forecasts and rules from label sets, against SQL and plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

from caddie.operators.forecast import store_demand
from caddie.operators.label_sets import basket_offers
from caddie.plans import duckdb_sql as S
from caddie.plans import queries as Q
from caddie.plans.dimension_history import track_dimension_history
from caddie.sources.versioned import TableSet
from sales_support import duck_rows, normalized, sales_rows
from test_star_refresh import line


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_detail_periods_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert normalized(track_dimension_history(spark, data_dir).collect()) == normalized(duck_rows(S.TRACK_DIMENSION_HISTORY, data_dir))


def test_every_line_refers_to_the_version_of_its_day(spark, tmp_path):
    """A customer moves away and back; one line has no email, one no date."""
    days = [date(2024, 1, d) for d in (1, 5, 9)]
    rows = [line(i, "Milk", day=d, customer_town=t, email=" A@x.test") for i, (d, t) in enumerate(zip(days, ("P", "Q", " p")))]
    rows += [line(7, "Milk", email=None), line(8, "Milk", order_date=None)]
    sales_rows(spark, rows).write.parquet(str(tmp_path / "in" / "purchase_lines.parquet"))
    track_dimension_history(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    tables = TableSet(spark, str(tmp_path / "out"))
    versions = {(r.customer_email, r.customer_town, r.valid_from, r.valid_to) for r in tables.read("dim_customer").collect()}
    before = [d - timedelta(1) for d in days[1:]]
    assert versions == {("A@X.TEST", t, d, e) for t, d, e in zip("PQP", days, [*before, None])}
    facts = {r.order_number: r.customer_valid_from for r in tables.read("fact_sales").collect()}
    assert facts == {0: days[0], 1: days[1], 2: days[2], 7: None, 8: None}


def percent(a, b) -> Decimal:
    return (Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_label_set_rules_equal_counting_all_sets(spark):
    """Twelve made-up labels, of which some are mostly bought together."""
    baskets = [{chr(97 + (i * k) % 12) for k in range(1, 4 + i % 4)} | ({"x", "y", "z"} if i % 3 else {"x"}) for i in range(120)]
    rows = [line(i, label) for i, labels in enumerate(baskets) for label in labels] + [line(0, "x"), line(None, "x"), line(3, None)]
    counts = Counter(frozenset(s) for labels in baskets for n in range(1, len(labels) + 1) for s in combinations(sorted(labels), n))
    want = set()
    for s, n in counts.items():
        for y in s if len(s) > 2 else ():
            support, confidence = percent(n, len(baskets)), percent(n, counts[s - {y}])
            lift = (confidence / percent(counts[frozenset(y)], len(baskets))).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if n >= 5 and support > 4 and confidence > 60 and lift > 1:
                want.add((tuple(sorted(s - {y})), y, n, support, confidence, lift))
    got = basket_offers(sales_rows(spark, rows), 5, 4, 60, 1).collect()
    assert len(got) == len(want) > 20
    assert {(tuple(r.antecedent), *tuple(r)[1:]) for r in got} == want
    assert basket_offers(sales_rows(spark, [])).count() == 0


def test_forecast_beats_repeating_the_last_weeks(spark, sf001):
    for start in ("2026-12-01", "2026-03-01", "2025-09-01"):
        now = {(r.store_name, r.product_label): r for r in Q.forecast_store_demand(spark, sf001, start).collect()}
        earlier = str(date.fromisoformat(start) - timedelta(28))
        last = defaultdict(int, {(r.store_name, r.product_label): r.actual_quantity for r in Q.forecast_store_demand(spark, sf001, earlier).collect()})
        error = sum((r.expected_quantity - r.actual_quantity) ** 2 for r in now.values())
        assert error <= 0.8 * sum((last[k] - r.actual_quantity) ** 2 for k, r in now.items())


def test_forecast_ignores_what_comes_later(spark):
    rows = [line(i, label, day=date(2024, 1, 1) + timedelta(i), qty=1 + i % 3) for i in range(200) for label in ("Milk", "Tea")]
    facts = sales_rows(spark, [*rows, line(900, "New", day=date(2024, 6, 3))])
    got = {r.product_label: r for r in store_demand(facts, "2024-06-01").collect()}
    alone = {r.product_label: r for r in store_demand(facts.where("order_date < '2024-06-01'"), "2024-06-01").collect()}
    assert set(got) == {"Milk", "Tea"} == set(alone)
    assert all(got[k].expected_quantity == pytest.approx(alone[k].expected_quantity) and alone[k].actual_quantity == 0 for k in got)
    assert store_demand(facts, "2020-01-01").count() == 0
