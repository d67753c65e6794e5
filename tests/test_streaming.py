"""Streaming jobs: results independent of arrival order and batch split, and restarts.

The input table is shuffled and split into several files, streamed one file
per micro-batch, and compared with the batch computation over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from caddie.operators.staging import latest_rows_per_key, stage_sales
from caddie.schema import LOADED_SCHEMA
from caddie.streaming.jobs import (
    revenue_by_order_day,
    run_revenue_by_order_day_stream,
    run_staging_stream,
    staging_upserter,
)
from caddie.sources.versioned import VersionedTable
from sales_support import normalized


def split_table(spark, path, folder, parts, seed):
    df = spark.read.parquet(path)
    shuffled = df.orderBy(F.rand(seed)).repartition(parts)
    shuffled.write.parquet(folder)
    return df


def test_staging_stream_matches_batch_in_any_order(spark, odd, tmp_path):
    source = str(tmp_path / "lines")
    raw = split_table(spark, os.path.join(odd, "purchase_lines.parquet"), source, 5, seed=7)
    got = run_staging_stream(spark, source, str(tmp_path / "out"), files_per_trigger=1)
    want = latest_rows_per_key(stage_sales(raw.select(*LOADED_SCHEMA.names)))
    assert normalized(got.collect()) == normalized(want.collect())


def test_staging_stream_restarts_without_loss_or_repeat(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "purchase_lines.parquet")).orderBy(F.rand(3))
    first, second = raw.randomSplit([0.5, 0.5], seed=11)
    source, out = str(tmp_path / "lines"), str(tmp_path / "out")
    first.write.parquet(f"{source}/part=1")
    run_staging_stream(spark, f"{source}/*", out, files_per_trigger=1)
    second.write.parquet(f"{source}/part=2")
    got = run_staging_stream(spark, f"{source}/*", out, files_per_trigger=1)
    want = latest_rows_per_key(stage_sales(raw.select(*LOADED_SCHEMA.names)))
    assert normalized(got.collect()) == normalized(want.collect())


def test_replayed_micro_batch_is_skipped(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "purchase_lines.parquet"))
    root = str(tmp_path / "stg")
    apply = staging_upserter(root)
    apply(raw, 0)
    before = VersionedTable(spark, root).read().count()
    apply(raw, 0)
    assert VersionedTable(spark, root).read().count() == before
    assert VersionedTable(spark, root).latest_commit()["version"] == 0


def test_running_totals_count_late_rows(spark, odd, tmp_path):
    source = str(tmp_path / "lines")
    raw = split_table(spark, os.path.join(odd, "purchase_lines.parquet"), source, 4, seed=5)
    got = run_revenue_by_order_day_stream(spark, source, str(tmp_path / "out"), files_per_trigger=1)
    assert normalized(got.collect()) == normalized(revenue_by_order_day(raw).collect())
