"""The star follows its staging table: stable ids, and the facts of a full rebuild after any change to staging."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caddie.operators.staging import latest_rows_per_key, stage_sales
from caddie.operators.star import build_star_from_staged
from caddie.plans import duckdb_sql as S
from caddie.plans.star_refresh import DIMENSIONS, StarRefresh, withdraw_loads
from sales_support import duck_rows, normalized, sales_rows, vat_table


def line(order, label, store="S1", email="a@example.test", ts=datetime(2024, 1, 2), qty=1, day=date(2024, 1, 1), **more):
    return {
        "order_number": order, "order_date": day, "delivery_date": day,
        "product_label": label, "product_brand": "B", "vat_code": 1, "department": "D",
        "store_name": store, "customer_email": email, "quantity_ordered": qty, "quantity_delivered": qty,
        "unit_price_net": Decimal("2.00"), "amount_net": Decimal(2 * qty), "load_timestamp": ts, **more,
    }


def natural(fact, dims):
    joined = (
        fact.join(dims["dim_order"], "order_id", "left")
        .join(dims["dim_store"].select("store_id", "store_name", "store_town"), "store_id", "left")
        .join(dims["dim_customer"].select("customer_id", "customer_email", "customer_town"), "customer_id", "left")
        .join(dims["dim_product"].drop("vat_code"), "product_id", "left")
        .drop("order_id", "store_id", "customer_id", "product_id")
    )
    return normalized(joined.select(*sorted(joined.columns)).collect())


def assert_equals_rebuild(spark, tables, staged):
    """Facts and dimensions hold what a star built from ``staged`` alone holds, up to the ids."""
    full = build_star_from_staged(staged, vat_table(spark)).tables()
    assert natural(tables["fact_sales"], tables) == natural(full["fact_sales"], full)
    for name in [*DIMENSIONS, "dim_date"]:
        values = full[name].columns if name == "dim_date" else DIMENSIONS[name][0]
        assert normalized(tables[name].select(*values).collect()) == normalized(full[name].select(*values).collect())


def ids_of(table, columns):
    return {tuple(r[1:]): r[0] for r in table.select(table.columns[0], *columns).collect()}


def test_refresh_keeps_ids_and_matches_rebuild(spark, tmp_path):
    later = datetime(2024, 2, 1)
    first = stage_sales(sales_rows(spark, [line(1, "Milk"), line(1, "Bread"), line(2, "Tea", store="S2")]))
    second = stage_sales(
        sales_rows(
            spark,
            [line(1, "Milk", ts=later, qty=3), line(3, "Apple", store="S0", email="b@example.test", ts=later)],
        )
    )
    star = StarRefresh(spark, str(tmp_path / "star"), vat_table(spark))
    before = {n: {tuple(r) for r in df.collect()} for n, df in star.refresh(first).items() if n in DIMENSIONS}
    after = star.refresh(second)
    for name in DIMENSIONS:
        assert before[name] <= {tuple(r) for r in after[name].collect()}
    assert {r.store_name: r.store_id for r in after["dim_store"].collect()} == {"S1": 1, "S2": 2, "S0": 3}
    assert_equals_rebuild(spark, after, latest_rows_per_key(first.unionByName(second)))


@pytest.mark.parametrize("change", [{"department": "E"}, {"vat_code": 2}, {"store_town": "T"}, {"customer_town": "T"}])
def test_resent_line_replaces_its_description(spark, tmp_path, change):
    """The only line of a description is sent again with another one, then as it was; a line of another month shares its keys."""
    march = date(2024, 3, 1)
    rows = [
        [line(1, "Milk"), line(2, "Tea", email="b@example.test", store="S2", day=march)],
        [line(1, "Milk", ts=datetime(2024, 2, 1), **change)],
        [line(3, "Milk", ts=datetime(2024, 4, 1), day=march)],
        [line(1, "Milk", ts=datetime(2024, 5, 1))],
    ]
    star = StarRefresh(spark, str(tmp_path / "star"), vat_table(spark))
    staged = None
    for batch in rows:
        fresh = stage_sales(sales_rows(spark, batch))
        staged = fresh if staged is None else staged.unionByName(fresh)
        tables = star.refresh(fresh)
        known = {n: ids_of(tables[n], DIMENSIONS[n][0]) for n in DIMENSIONS}
        first = known if batch is rows[0] else first
        assert_equals_rebuild(spark, tables, latest_rows_per_key(staged))
    assert all(known[n][k] == first[n][k] for n in DIMENSIONS for k in first[n])


def test_refresh_writes_only_touched_months(spark, tmp_path):
    star = StarRefresh(spark, str(tmp_path / "star"), vat_table(spark))
    months = lambda: star.tables.published()["tables"]["fact_sales"]["months"]
    star.refresh(stage_sales(sales_rows(spark, [line(1, "Milk"), line(2, "Milk", day=date(2024, 3, 1))])))
    before = months()
    star.refresh(stage_sales(sales_rows(spark, [line(3, "Milk", day=date(2024, 3, 2), ts=datetime(2024, 3, 3))])))
    assert months()["2024-01"] == before["2024-01"] and months()["2024-03"] != before["2024-03"]
    version = star.tables.published()["version"]
    star.follow()
    assert star.tables.published()["version"] == version


def test_withdrawn_loads_stay_away_and_the_star_follows(spark, tmp_path):
    """A load is withdrawn that replaced one line, added a month of its own and was itself partly replaced later."""
    faulty, may = datetime(2024, 2, 1), date(2024, 5, 1)
    loads = [
        [line(1, "Milk"), line(2, "Tea"), line(2, "Tea")],
        [line(1, "Milk", ts=faulty, qty=9), line(2, "Tea", ts=faulty, qty=9), line(4, "Nuts", ts=faulty, day=may)],
        [line(2, "Tea", ts=datetime(2024, 3, 1), qty=5)],
    ]
    raw = sales_rows(spark, [row for load in loads for row in load])
    star = StarRefresh(spark, str(tmp_path / "star"), vat_table(spark))
    star.staging.load(raw)
    star.follow()
    period = ("2024-02-01 00:00:00", "2024-02-02 00:00:00")
    changes = star.staging.withdraw(raw, *period)
    assert {(r.change, r.order_number, r.quantity_ordered) for r in changes.collect()} == {
        ("withdrawn", 1, 9), ("withdrawn", 4, 1), ("restored", 1, 1),
    }
    good = raw.where(F.col("load_timestamp") != F.lit(faulty).cast("timestamp_ntz"))
    assert_equals_rebuild(spark, star.follow(), latest_rows_per_key(stage_sales(good)))
    version = star.staging.table.latest_commit()["version"]
    assert star.staging.withdraw(raw, *period).count() == 0
    assert star.staging.table.latest_commit()["version"] == version

    more = sales_rows(spark, [line(5, "Milk", ts=datetime(2024, 6, 1), day=may)])
    star.staging.load(raw.unionByName(more))
    assert_equals_rebuild(spark, star.follow(), latest_rows_per_key(stage_sales(good.unionByName(more))))
    # A line that only the withdrawn load replaced comes back from before it, not from it.
    assert {r.quantity_ordered for r in star.staging.withdraw(raw, "2024-03-01 00:00:00", "2024-03-02 00:00:00").where("change = 'restored'").collect()} == {1}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_withdrawal_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert normalized(withdraw_loads(spark, data_dir).collect()) == normalized(duck_rows(S.WITHDRAW_LOADS, data_dir))
