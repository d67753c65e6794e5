"""Every query with a plain SQL statement gives the same rows as DuckDB running it.

The SQL states each result in the most direct form (pairs by a self-join on
product ids, numbering by a global window, correlated subqueries), so this
checks the distributed formulations of the Spark code against it.  Runs on
sf0.01 and on the odd tables, which hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from caddie.plans import duckdb_sql as S
from caddie.plans import queries as Q
from sales_support import duck_rows, normalized

CASES = {
    "stage_sales": S.STAGE_SALES,
    "dim_order": S.DIM_ORDER,
    "dim_store": S.DIM_STORE,
    "dim_product": S.DIM_PRODUCT,
    "dim_customer": S.DIM_CUSTOMER,
    "dim_date": S.DIM_DATE,
    "keyed_sales": S.KEYED_SALES,
    "fact_sales": S.FACT_SALES,
    "revenue_total": S.REVENUE_TOTAL,
    "revenue_by_store": S.REVENUE_BY_STORE,
    "revenue_by_department": S.REVENUE_BY_DEPARTMENT,
    "revenue_by_month": S.REVENUE_BY_MONTH,
    "revenue_by_year_month": S.REVENUE_BY_YEAR_MONTH,
    "revenue_by_store_department": S.REVENUE_BY_STORE_DEPARTMENT,
    "revenue_by_product": S.REVENUE_BY_PRODUCT,
    "revenue_by_resident": S.REVENUE_BY_RESIDENT,
    "revenue_by_customer_status": S.REVENUE_BY_CUSTOMER_STATUS,
    "revenue_cube": S.REVENUE_CUBE,
    "revenue_cube_dice": S.REVENUE_CUBE_DICE,
    "revenue_rollup": S.REVENUE_ROLLUP,
    "product_rank": S.PRODUCT_RANK,
    "product_centile": S.PRODUCT_CENTILE,
    "top_products_per_department": S.TOP_PRODUCTS_PER_DEPARTMENT,
    "store_department_share": S.STORE_DEPARTMENT_SHARE,
    "revenue_by_weekday": S.REVENUE_BY_WEEKDAY,
    "vat_by_code": S.VAT_BY_CODE,
    "basket_size": S.BASKET_SIZE,
    "basket_size_avg": S.BASKET_SIZE_AVG,
    "basket_size_by_month": S.BASKET_SIZE_BY_MONTH,
    "basket_size_avg_by_month": S.BASKET_SIZE_AVG_BY_MONTH,
    "product_support": S.PRODUCT_SUPPORT,
    "anchor_cooccurrence": S.ANCHOR_COOCCURRENCE,
    "anchor_support": S.ANCHOR_SUPPORT,
    "anchor_confidence": S.ANCHOR_CONFIDENCE,
    "anchor_confidence_by_orders": S.ANCHOR_CONFIDENCE_BY_ORDERS,
    "anchor_lift": S.ANCHOR_LIFT,
    "anchor_lift_all_labels": S.ANCHOR_LIFT_ALL_LABELS,
    "top_pairs": S.TOP_PAIRS,
    "pair_support": S.PAIR_SUPPORT,
    "pair_confidence": S.PAIR_CONFIDENCE,
    "pair_lift": S.PAIR_LIFT,
    "pair_rules_both_directions": S.PAIR_RULES_BOTH_DIRECTIONS,
    "sales_profile": S.SALES_PROFILE,
    "duplicate_sales_ids": S.DUPLICATE_SALES_IDS,
    "null_sales_keys": S.NULL_SALES_KEYS,
    "negative_amounts": S.NEGATIVE_AMOUNTS,
    "orphan_sale_keys": S.ORPHAN_SALE_KEYS,
    "natural_key_conflicts": S.NATURAL_KEY_CONFLICTS,
    "quality_check_suite": S.QUALITY_CHECK_SUITE,
    "late_loaded_lines": S.LATE_LOADED_LINES,
    "changed_sales_rows": S.CHANGED_SALES_ROWS,
    "customer_value": S.CUSTOMER_VALUE,
    "customer_address_history": S.CUSTOMER_ADDRESS_HISTORY,
    "delivery_fill_rate": S.DELIVERY_FILL_RATE,
    "delivery_delay_by_store": S.DELIVERY_DELAY_BY_STORE,
    "revenue_reconciliation": S.REVENUE_RECONCILIATION,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(Q, name)(spark, data_dir)
    got = normalized(df.collect())
    want = normalized(duck_rows(CASES[name], data_dir))
    assert len(got) == len(want), f"{name}: {len(got)} rows, SQL gives {len(want)}"
    assert got == want
