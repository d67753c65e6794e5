"""Column sizes, cleaned stars, offers, the report and loads of real CSV files."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caddie.operators import offers
from caddie.operators.cleaning import DETAILS, clean_text, hashed_texts, latest_states, trimmed
from caddie.operators.conforming import with_oversized_columns
from caddie.plans import duckdb_sql as S
from caddie.plans import loading, queries as Q
from caddie.plans.report import sales_report
from caddie.schema import RAW_NAMES
from sales_support import duck_rows, normalized, sales_rows

CASES = {
    "conform": (loading.conform_raw_sales, S.CONFORM_RAW_SALES),
    "clean": (loading.clean_sales_star, S.CLEAN_SALES_STAR),
    "offers": (Q.customer_offers, S.CUSTOMER_OFFERS),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    query, sql = CASES[name]
    assert normalized(query(spark, data_dir).collect()) == normalized(duck_rows(sql, data_dir))


def test_offers_of_many_small_tiles_match_sql(spark, sf001, monkeypatch):
    for name, most in {"_TILE_BOUGHT": 2000, "_TILE_RULES": 300, "_STEP": 16}.items():
        monkeypatch.setattr(offers, name, most)
    assert normalized(Q.customer_offers(spark, sf001).collect()) == normalized(duck_rows(S.CUSTOMER_OFFERS, sf001))


def test_oversized_values_are_named(spark):
    # Made up for the test.
    rows = [{"vat_code": -7, "store_name": "é" * 50}, {"vat_code": 10, "store_name": " " * 51}, {}]
    found = with_oversized_columns(sales_rows(spark, rows)).select("oversized").collect()
    assert [sorted(r[0]) for r in found] == [[], ["store_name", "vat_code"], []]


def test_latest_state_counts_once(spark):
    old, new = datetime(2024, 1, 1), datetime(2024, 1, 2)
    line = {"order_number": 1, "store_name": " Halle \t", "customer_email": " "}
    rows = [
        {**line, "amount_net": Decimal("1.00"), "load_timestamp": old},
        {**line, "amount_net": Decimal("2.00"), "load_timestamp": new},
        {**line, "amount_net": Decimal("2.00"), "load_timestamp": new},
        {**line, "amount_net": Decimal("3.00"), "load_timestamp": new, "store_name": "halle"},
        {**line, "amount_net": Decimal("4.00")},
    ]
    kept = latest_states(clean_text(sales_rows(spark, rows))).collect()
    assert sorted((r.store_name, r.customer_email, r.amount_net) for r in kept) == [
        ("HALLE", None, Decimal("2.00")), ("HALLE", None, Decimal("3.00"))
    ]


def test_outer_white_space_of_any_kind_goes(spark):
    """Every character that Java counts as Unicode white space is trimmed, and no other."""
    codes = [c for c in range(1, 0x3100) if not 0xD800 <= c < 0xE000]
    rows = [{"order_number": c, "store_town": f"{chr(c)}é x{chr(c)}", "store_address": f"a{chr(c)}", "store_postcode": chr(c)} for c in codes]
    texts = ["store_town", "store_address", "store_postcode"]
    lines = sales_rows(spark, rows)
    want = lines.select("order_number", *(F.nullif(F.regexp_replace(n, r"(?U)^\s+|\s+\z", ""), F.lit("")).alias(n) for n in texts))
    got = lines.select("order_number", *(trimmed(n).alias(n) for n in texts))
    assert got.where("store_postcode IS NULL").count() == 25
    assert got.exceptAll(want).isEmpty() and got.count() == want.count()


def test_cleaning_is_compiled(spark, capsys):
    """Java only interprets methods of more than 8000 bytes, which takes many times as long."""
    clean_text(sales_rows(spark, [])).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000


def test_hashed_texts_tell_lines_apart(spark):
    """Lines that differ in one detail, or in which of two is missing, stay two; repeats stay one."""
    rows = [{"order_number": 1, **d} for d in ({"store_town": "A"}, {"store_address": "A"}, {"store_town": "B"}, {"store_town": "A"}, {})]
    lines = clean_text(sales_rows(spark, rows))
    assert latest_states(hashed_texts(lines, DETAILS)).count() == latest_states(lines).count() == 4


def test_folder_of_csv_files_loads_once(spark, tmp_path):
    # Made up for the test: one good and one bad line, a file without a good line, and one without lines.
    header, good = ",".join(RAW_NAMES), "7" + "," * 23 + ",1.50"
    exports = tmp_path / "exports"
    exports.mkdir()
    for name, lines in {"a": [good + "\r", "", "bad"], "b": ["bad"], "c": []}.items():
        (exports / f"{name}.csv").write_text("\n".join([header, *lines]) + "\n", newline="")
    runs = [loading.load_export_folder(spark, str(exports), str(tmp_path / "tables")).collect() for _ in range(2)]
    for rows in runs:
        found = sorted((r.file_name[-5:], r.loaded_lines, r.rejected_lines, r.amount_net) for r in rows)
        assert found == [("a.csv", 1, 1, Decimal("1.50")), ("b.csv", 0, 1, None), ("c.csv", 0, 0, None)]
    assert len({r.load_timestamp for r in runs[0]}) == 1
    assert loading.RawSalesTable(spark, str(tmp_path / "tables")).file_lines().count() == 3


def test_report_totals_agree(spark, sf0001):
    rows = {r.analysis: r for r in sales_report(spark, sf0001).collect()}
    assert len(rows) == 26
    totals = {rows[f"revenue_{n}"].revenue for n in ("total", "by_store", "by_department", "by_month", "by_store_department")}
    assert len(totals) == 1 and None not in totals
    assert rows["basket_size"].revenue is None and rows["basket_size"].row_count > 0
