"""The job that records how customers, stores and products changed and ties every sale to their state on its day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from caddie.operators.versions import TRACKED, comparable_text, dated_versions, detail_periods, version_facts, versions
from caddie.session import new_work_dir
from caddie.sources.tables import read_sales_lines
from caddie.sources.versioned import TableSet


def track_dimension_history(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write versioned dimensions and facts that refer to them; returns every detail's periods.

    Tables: ``dim_customer``, ``dim_store`` and ``dim_product`` with one row
    per version, and ``fact_sales`` with one row per line.  Lines without an
    order date say nothing about when a detail held and refer to no version.
    """
    tables = TableSet(spark, warehouse or new_work_dir(spark, "dimension-history"))
    lines = comparable_text(read_sales_lines(spark, data_dir))
    dated, periods = {}, []
    for name, (key, details) in TRACKED.items():
        dated[name] = tables.write(f"{name}_by_date", dated_versions(lines, key, details))
        dimension = tables.write(f"dim_{name}", versions(dated[name], key, details))
        periods.append(detail_periods(dimension, name, key, details))
    tables.write("fact_sales", version_facts(lines, dated))
    history = tables.write("detail_periods", reduce(DataFrame.unionByName, periods))
    tables.publish()
    return history
