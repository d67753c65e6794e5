"""Nightly loads lose and repeat nothing: later rows, all-bad files, stops and reruns."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from caddie.operators.quality import CheckedWriter, run_quality_rules
from caddie.operators.staging import latest_rows_per_key, stage_sales
from caddie.operators.star import build_star_from_staged
from caddie.plans import loading
from caddie.plans.loading import RawSalesTable, StagingTable, daily_sales_refresh
from caddie.plans.star_refresh import StarRefresh
from caddie.schema import LOADED_SCHEMA, RAW_NAMES
from caddie.sources.tables import read_quality_rules, read_sales_lines, read_vat_rates
from caddie.sources.versioned import TableSet, VersionedTable
from sales_support import normalized, sales_rows
from test_star_refresh import line

# Made up for the tests: one good export line, one with two carriage returns, one without its fields.
VALUES = {"order_number": "7", "order_date": "2024-01-01", "product_label": "Milk", "amount_net": "1.00"}
GOOD = ",".join(VALUES.get(name, "") for name in RAW_NAMES)


def export_lines(spark, files: dict[str, list[str]]):
    rows = [(name, n, text) for name, lines in files.items() for n, text in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_two_nights_stage_every_row(spark, tmp_path):
    raw, staging = RawSalesTable(spark, str(tmp_path)), StagingTable(spark, str(tmp_path / "stg"))
    base = str(tmp_path / "lines")
    sales_rows(spark, [line(1, "Milk", ts=datetime(2024, 1, 2))]).write.parquet(base)
    raw.adopt(base)
    raw.load_files(export_lines(spark, {"a.csv": [GOOD]}))
    staging.load(raw.read().select(*LOADED_SCHEMA.names))
    assert staging.read().count() == 2
    sales_rows(spark, [line(2, "Tea", ts=datetime(2024, 1, 2, 12))]).write.mode("append").parquet(base)
    staging.load(raw.read().select(*LOADED_SCHEMA.names))
    assert staging.read().count() == 3


def test_bad_files_are_quarantined_once(spark, tmp_path):
    lines = export_lines(spark, {"good.csv": [GOOD + "\r", GOOD + "\r\r"], "bad.csv": ["only,three,fields"]})
    for _ in range(2):
        raw = RawSalesTable(spark, str(tmp_path))
        raw.load_files(lines)
        assert raw.read().count() == 1 and raw.quarantine().count() == 2


def test_commit_after_a_stopped_one(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(1))
    (tmp_path / "_log" / "00000001" / "_temporary").mkdir(parents=True)  # a record that was never finished
    VersionedTable(spark, str(tmp_path)).commit(spark.range(2))
    assert VersionedTable(spark, str(tmp_path)).read().count() == 2


def test_rows_of_a_month_share_a_file(spark, tmp_path):
    """Ten tasks hold rows of the same three months, which are then read from three files, not thirty."""
    rows = spark.range(0, 300, 1, 10).withColumn("month", F.concat(F.lit("2024-0"), F.col("id") % 3 + 1))
    table = VersionedTable(spark, str(tmp_path))
    table.commit_partitions(rows, F.col("month"))
    assert len(list(tmp_path.glob("data/*/*/*.parquet"))) == 3
    assert normalized(table.read().collect()) == normalized(rows.collect())


@pytest.mark.parametrize("broadcast_ids", [0, 2**20])
def test_latest_lines_remain_however_many_come_again(spark, tmp_path, monkeypatch, broadcast_ids):
    monkeypatch.setattr(loading, "BROADCAST_IDS", broadcast_ids)
    later = datetime(2024, 2, 1)
    lines = [
        line(1, "Milk"), line(1, "Milk", ts=later, qty=2), line(1, "Milk", ts=later, qty=2), line(2, "Tea"), line(2, "Tea"),
        line(None, "Nuts"), line(None, "Nuts", ts=later), line(1, "Milk", ts=None, qty=9),
    ]
    staging = StagingTable(spark, str(tmp_path))
    staging.load(sales_rows(spark, lines))
    rows = sorted((r.order_number or 0, r.quantity_ordered, r.load_timestamp.month) for r in staging.read().collect())
    assert rows == [(0, 1, 1), (0, 1, 2), (1, 2, 2), (1, 2, 2), (2, 1, 1), (2, 1, 1)]


def test_tables_are_published_together(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    for name in ("a", "b"):
        tables.write(name, spark.range(1))
    tables.publish()
    tables.write("a", spark.range(5))
    assert TableSet(spark, str(tmp_path)).read("a").count() == 1
    tables.publish()
    assert [TableSet(spark, str(tmp_path)).read(n).count() for n in ("a", "b")] == [5, 1]


def test_applying_a_batch_twice_changes_nothing(spark, tmp_path):
    staging = StagingTable(spark, str(tmp_path))
    batch = stage_sales(sales_rows(spark, [line(1, "Milk"), {**line(2, "Tea"), "order_date": None}]))
    staging.upsert(batch)
    once = normalized(staging.read().collect())
    staging.upsert(batch)
    assert normalized(staging.read().collect()) == once and len(once) == 2


def test_daily_refresh_counts_and_restart(spark, sf0001, tmp_path):
    first = {r.table_name: (r.row_count, r.failed_checks) for r in daily_sales_refresh(spark, sf0001, str(tmp_path)).collect()}
    again = {r.table_name: (r.row_count, r.failed_checks) for r in daily_sales_refresh(spark, sf0001, str(tmp_path)).collect()}
    assert first == again
    raw = RawSalesTable(spark, str(tmp_path)).read()
    assert first["raw_sales"][0] == raw.count() > read_sales_lines(spark, sf0001).count()
    staged = latest_rows_per_key(stage_sales(raw.select(*LOADED_SCHEMA.names)))
    assert first["stg_sales"][0] == staged.count()


def test_refresh_equals_rebuild_on_repeated_keys(spark, odd, tmp_path):
    staged, vat = stage_sales(read_sales_lines(spark, odd)), read_vat_rates(spark, odd)
    star = StarRefresh(spark, str(tmp_path), vat)
    star.refresh(staged.where("load_timestamp < timestamp_ntz'2025-01-01'"))
    star.refresh(staged.where("load_timestamp >= timestamp_ntz'2025-01-01'"))
    star.refresh(staged.where("load_timestamp >= timestamp_ntz'2025-01-01'"))
    full = build_star_from_staged(latest_rows_per_key(staged), vat)
    total = lambda df: df.selectExpr("count(*)", "sum(amount_gross)").first()
    assert total(star.read("fact_sales")) == total(full.fact_sales)


def test_failures_counted_while_writing_equal_a_scan(spark, sf0001, tmp_path):
    rules = read_quality_rules(spark, sf0001)
    tables = TableSet(spark, str(tmp_path))
    write = CheckedWriter(tables.write, rules)
    staged = stage_sales(read_sales_lines(spark, sf0001))
    star = build_star_from_staged(staged, read_vat_rates(spark, sf0001), write, write_staging=True).tables()
    expected = {r.rule_id for r in rules.collect() if r.check_kind in ("not_null", "between")}
    assert set(write.failures) == expected and any(write.failures.values())
    assert run_quality_rules(rules, star, write.failures).collect() == run_quality_rules(rules, star).collect()
