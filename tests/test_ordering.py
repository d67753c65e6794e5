"""Whole-table rank and equal-sized buckets computed from distributed positions.

Both are checked against Spark's own single-window ``rank`` and ``ntile`` on
small tables built here, with ties, NULLs and row counts around the bucket
count.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caddie.operators.revenue import ntile_of_position
from caddie.operators.surrogate import ordered_positions


def _order():
    return [F.desc_nulls_last("v"), F.asc_nulls_last("k")]


def _table(spark, n: int, distinct_values: int):
    rows = []
    for i in range(n):
        value = None if i % 7 == 3 else Decimal(i % distinct_values)
        key = None if i == 5 else f"k{i:04d}"
        rows.append((key, value))
    return spark.createDataFrame(rows, "k string, v decimal(24,2)")


@pytest.mark.parametrize("n", [0, 1, 7, 99, 100, 101, 250, 1003])
def test_positions_and_buckets_match_window_functions(spark, n):
    df = _table(spark, n, distinct_values=13)
    numbered = ordered_positions(df, _order(), "pos", total_col="total", num_partitions=5)
    got = {
        (r.k, r.pos, r.total, r.bucket)
        for r in numbered.select(
            "k", "pos", "total", ntile_of_position(F.col("pos"), F.col("total"), 100).alias("bucket")
        ).collect()
    }
    w = Window.orderBy(*_order())
    want = {
        (r.k, r.pos, n, r.bucket)
        for r in df.select(
            "k", F.row_number().over(w).alias("pos"), F.ntile(100).over(w).alias("bucket")
        ).collect()
    }
    assert got == want


@pytest.mark.parametrize("buckets", [1, 3, 10])
def test_buckets_for_other_bucket_counts(spark, buckets):
    df = _table(spark, 47, distinct_values=5)
    numbered = ordered_positions(df, _order(), "pos", total_col="total", num_partitions=4)
    got = {
        (r.k, r.b)
        for r in numbered.select(
            "k", ntile_of_position(F.col("pos"), F.col("total"), buckets).alias("b")
        ).collect()
    }
    want = {(r.k, r.b) for r in df.select("k", F.ntile(buckets).over(Window.orderBy(*_order())).alias("b")).collect()}
    assert got == want


def test_rank_from_first_position_matches_rank(spark):
    df = _table(spark, 300, distinct_values=4).where(F.col("v").isNotNull())
    numbered = ordered_positions(df, _order(), "pos", num_partitions=6)
    firsts = numbered.groupBy("v").agg(F.min("pos").cast("int").alias("r"))
    got = {(r.k, r.r) for r in numbered.join(firsts, "v").select("k", "r").collect()}
    want = {(r.k, r.r) for r in df.select("k", F.rank().over(Window.orderBy(F.desc("v"))).alias("r")).collect()}
    assert got == want


def _python_ntile(position: int, total: int, buckets: int) -> int:
    base, rest = divmod(total, buckets)
    in_larger = rest * (base + 1)
    if position <= in_larger:
        return (position - 1) // (base + 1) + 1
    return rest + (position - 1 - in_larger) // base + 1


def test_buckets_stay_exact_for_very_large_tables(spark):
    totals = [10**12 + 37, 2**40 + 99, 10**15 + 1]
    cases = []
    for total in totals:
        for buckets in (7, 100):
            base, rest = divmod(total, buckets)
            edge = rest * (base + 1)
            for position in {1, base, base + 1, base + 2, edge - 1, edge, edge + 1, total - 1, total}:
                if 1 <= position <= total:
                    cases.append((position, total, buckets))
    df = spark.createDataFrame(cases, "position bigint, total bigint, buckets int")
    got = []
    for buckets in (7, 100):
        part = df.where(F.col("buckets") == buckets)
        got += [
            (r.position, r.total, buckets, r.b)
            for r in part.select(
                "position", "total", ntile_of_position(F.col("position"), F.col("total"), buckets).alias("b")
            ).collect()
        ]
    want = [(p, t, b, _python_ntile(p, t, b)) for p, t, b in cases]
    assert sorted(got) == sorted(want)
