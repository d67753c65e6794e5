"""Helpers shared by the tests: data folders, DuckDB results and small sales tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


TABLES = ("purchase_lines", "purchase_files", "vat_rates", "quality_rules")


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with the folder's tables registered as views under their names."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    return v


def normalized(rows) -> list[tuple]:
    """Rows as a sorted list of tuples, with floats rounded and decimals normalised."""
    out = [tuple(_norm(v) for v in (r if isinstance(r, tuple) else tuple(r))) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def sales_rows(spark, rows: list[dict]):
    """A raw sales DataFrame from partial rows; missing columns are NULL."""
    from caddie.schema import LOADED_SCHEMA

    full = [tuple(r.get(f.name) for f in LOADED_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, LOADED_SCHEMA)


def vat_table(spark):
    from decimal import Decimal

    return spark.createDataFrame(
        [(1, Decimal("0.0550"), "reduced"), (2, Decimal("0.2000"), "normal")],
        "vat_code int, rate decimal(6,4), description string",
    )
