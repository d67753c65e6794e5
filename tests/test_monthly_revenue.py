"""Monthly revenue is renewed load by load and equals the sum over staging at any time."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from caddie.plans import duckdb_sql as S
from caddie.plans.monthly_revenue import MonthlyRevenue, refresh_monthly_revenue
from sales_support import duck_rows, normalized, sales_rows, vat_table
from test_star_refresh import line


def test_loads_in_several_runs_equal_one_run(spark, tmp_path):
    """A corrected line moves to another month; a month loses all its lines; a run stops before it publishes."""
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    loads = [
        [line(1, "Milk"), line(2, "Tea", delivery_date=march), line(3, "Nuts", delivery_date=None, amount_net=None)],
        [line(2, "Tea", delivery_date=april, ts=datetime(2024, 4, 2)), line(4, "Milk", ts=datetime(2024, 4, 3))],
        [line(2, "Tea", delivery_date=april, ts=datetime(2024, 5, 2), qty=4)],
    ]
    one = MonthlyRevenue(spark, str(tmp_path / "one"), vat_table(spark))
    one.load(sales_rows(spark, sum(loads, [])))
    steps = MonthlyRevenue(spark, str(tmp_path / "steps"), vat_table(spark))
    for n in range(1, 4):
        raw = sales_rows(spark, sum(loads[:n], []))
        if n == 2:
            steps.staging.load(raw)  # what a run leaves that stopped after staging
        before = steps.tables.published()["tables"].get("monthly_revenue", {"months": {}})["months"]
        steps.load(raw)
        steps.load(raw)
        after = steps.tables.published()["tables"]["monthly_revenue"]["months"]
    assert [m for m in after if after[m] != before.get(m)] == ["2024-04"]
    assert normalized(steps.log().collect()) == normalized(one.log().collect())
    assert normalized(steps.revenue().collect()) == normalized(one.revenue().collect())
    assert {(r.month, r.revenue and float(r.revenue)) for r in one.revenue().collect()} == {(1, 4.22), (4, 8.44), (None, None)}
    assert one.log().where("month = 3").orderBy(F.desc("load_timestamp")).first().revenue_after is None


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_log_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert normalized(refresh_monthly_revenue(spark, data_dir).collect()) == normalized(duck_rows(S.REFRESH_MONTHLY_REVENUE, data_dir))
