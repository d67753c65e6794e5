"""Inputs of the published queries: staged lines and the materialised star of a data folder.

The star is built once per session and data folder and written as Parquet
tables under the session's checkpoint folder, so that built models are kept
as tables; later queries scan those tables.  The memo is keyed by the folder
and by the name, size and modification time of every input file, so a
changed input is rebuilt rather than served stale.
"""

from __future__ import annotations

import threading

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caddie.operators import baskets
from caddie.operators.staging import stage_sales
from caddie.operators.star import Star, build_star
from caddie.session import new_work_dir
from caddie.sources.tables import SALES_LINES, VAT_RATES, read_sales_lines, read_vat_rates, table_path

_lock = threading.Lock()
_stars: dict[tuple, Star] = {}


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw lines of the folder as one full load, prefixed with their sales id."""
    return stage_sales(read_sales_lines(spark, data_dir))


def input_signature(spark: SparkSession, paths: list[str]) -> tuple:
    """Number, total size and a checksum of the names, sizes and times of all files under ``paths``."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .agg(
            F.count(F.lit(1)),
            F.sum("length"),
            F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")),
        )
    )
    return tuple(listing.first())


def parquet_writer(root: str):
    """A table writer for :func:`build_star_from_staged` saving Parquet tables under ``root``."""

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{root}/{name}"
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    return write


def sales_star(spark: SparkSession, data_dir: str) -> Star:
    """The star of all sales lines of ``data_dir``, built and materialised once per session."""
    paths = [table_path(data_dir, SALES_LINES), table_path(data_dir, VAT_RATES)]
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), input_signature(spark, paths))
    with _lock:
        star = _stars.get(key)
        if star is None:
            writer = parquet_writer(new_work_dir(spark, "star"))
            star = build_star(read_sales_lines(spark, data_dir), read_vat_rates(spark, data_dir), writer)
            keep_shared_tables(star)
            _stars[key] = star
    return star


def keep_shared_tables(star: Star) -> None:
    """Persist the intermediate tables every basket query starts from.

    Spark's cache matches later plans that compute the same tables from the
    same star, so the per-order label table, label keys and supports are
    computed once per session.  Cached blocks lost with an executor are
    recomputed from the written star tables.
    """
    for df in (
        baskets.label_keys(star),
        baskets.label_names(star),
        baskets.order_labels(star),
        baskets.product_support(star),
    ):
        df.persist(StorageLevel.MEMORY_AND_DISK)
