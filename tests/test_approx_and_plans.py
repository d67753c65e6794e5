"""Approximate queries stay within their error bounds; plans avoid the slow paths."""

from __future__ import annotations

import re

import pytest

from caddie.plans import loading, queries as Q
from caddie.sources.versioned import VersionedTable


def test_approx_profile_within_five_percent(spark, odd):
    exact = Q.sales_profile(spark, odd).first().asDict()
    approx = Q.approx_sales_profile(spark, odd).first().asDict()
    assert approx["lines"] == exact["lines"]
    for key in ("stores", "orders", "customers", "products", "days"):
        assert abs(approx[key] - exact[key]) <= 0.05 * exact[key], key
    assert Q.approx_sales_profile(spark, odd).first().asDict() == approx


def test_approx_label_orders_within_five_percent(spark, odd):
    exact = {r.product_label: r.orders for r in Q.product_support(spark, odd).collect()}
    approx = {r.product_label: r.orders for r in Q.approx_label_orders(spark, odd).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_basket_quantiles_rank_error(spark, odd):
    sizes = sorted(r.product_count for r in Q.basket_size(spark, odd).collect())
    n = len(sizes)
    rows = Q.approx_basket_size_quantiles(spark, odd).orderBy("probability").collect()
    assert [r.probability for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(sizes) if v == r.product_count]
        assert ranks and min(abs(k - r.probability * n) for k in ranks) <= 0.01 * n + 1
    assert [r.product_count for r in rows] == sorted(r.product_count for r in rows)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["revenue_cube", "pair_lift", "anchor_lift_all_labels", "product_support", "basket_size_by_month",
     "quality_check_suite", "changed_sales_rows", "customer_address_history"],
)
def test_plans_have_no_python_or_cartesian_steps(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\(([^,()]+?) (ASC|DESC)")


@pytest.mark.parametrize(
    "name", ["stage_sales", "basket_size", "revenue_by_store", "pair_support", "changed_sales_rows", "customer_value"]
)
def test_no_unpartitioned_window_over_line_sized_data(spark, sf001, name):
    plan = getattr(Q, name)(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert not UNPARTITIONED_WINDOW.search(plan)


@pytest.mark.parametrize("name", ["product_rank", "product_centile"])
def test_whole_table_ranks_sort_only_partition_counts(spark, sf001, name):
    """The one ordered window without partitioning sorts one row per partition, never the labels."""
    plan = getattr(Q, name)(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert [column.split("#")[0] for column, _ in UNPARTITIONED_WINDOW.findall(plan)] == ["_part"]


def test_scans_prune_columns(spark, sf001):
    plan = _plan(Q.delivery_delay_by_store(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) <= {"store_name", "delivery_date", "order_date",
                                                                 "order_number", "product_label"}


def test_versioned_table_commits_without_overwriting(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.latest_commit() is None and not table.exists()
    first = table.commit(spark.range(3))
    second = table.commit(spark.range(5), note="rerun")
    assert (first["version"], second["version"]) == (0, 1) and first["path"] != second["path"]
    assert table.read().count() == 5 and table.latest_commit()["note"] == "rerun"
    assert spark.read.parquet(first["path"]).count() == 3


def test_staging_reload_adds_nothing(spark, sf0001, tmp_path):
    warehouse = str(tmp_path / "wh")
    once = loading.stage_sales_incremental(spark, sf0001, warehouse=warehouse).count()
    again = loading.stage_sales_incremental(spark, sf0001, warehouse=warehouse)
    assert again.count() == once
    staging = loading.StagingTable(spark, f"{warehouse}/stg_sales")
    assert staging.table.latest_commit()["version"] == 0 and staging.high_water_mark() is not None


def test_file_reload_adds_nothing(spark, sf0001, tmp_path):
    raw = loading.RawSalesTable(spark, str(tmp_path / "wh"))
    lines = spark.read.parquet(f"{sf0001}/purchase_files.parquet")
    raw.load_files(lines)
    loaded = raw.read().count()
    raw.load_files(lines)
    assert raw.read().count() == loaded > 0
    stamps = raw.read().select("load_timestamp").distinct().count()
    assert stamps == 1


def test_staging_rewrites_only_touched_months(spark, tmp_path):
    from datetime import date, datetime

    from caddie.operators.staging import stage_sales
    from sales_support import sales_rows

    def row(order, day, ts):
        return {"order_number": order, "order_date": day, "product_label": "X", "load_timestamp": ts}

    staging = loading.StagingTable(spark, str(tmp_path / "stg"))
    first = [row(1, date(2023, 1, 5), datetime(2023, 1, 6)), row(2, date(2024, 5, 1), datetime(2024, 5, 2)),
             row(3, None, datetime(2024, 5, 2))]
    before = staging.load(sales_rows(spark, first))["partitions"]
    assert set(before) == {"2023-01", "2024-05", "__HIVE_DEFAULT_PARTITION__"}
    later = [row(2, date(2024, 5, 1), datetime(2024, 6, 1)), row(4, date(2024, 5, 30), datetime(2024, 6, 1))]
    after = staging.load(sales_rows(spark, later))["partitions"]
    assert after["2023-01"] == before["2023-01"]
    assert after["__HIVE_DEFAULT_PARTITION__"] == before["__HIVE_DEFAULT_PARTITION__"]
    assert after["2024-05"] != before["2024-05"]
    staged = {(r.order_number, r.load_timestamp) for r in staging.read().collect()}
    assert staged == {(1, datetime(2023, 1, 6)), (2, datetime(2024, 6, 1)), (3, datetime(2024, 5, 2)),
                      (4, datetime(2024, 6, 1))}
    assert staging.read(["2023-01"]).count() == 1
    assert stage_sales(sales_rows(spark, first)).count() == 3
