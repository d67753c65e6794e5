"""Reading and writing the library's tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``purchase_lines`` - raw sales lines as loaded, with ``load_timestamp``
* ``purchase_files`` - exported CSV files, one row per physical line
* ``vat_rates``      - VAT rate per code
* ``quality_rules``  - declared data-quality checks

Reads are lazy, so filters and column selections of later steps reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caddie.schema import LOADED_SCHEMA

SALES_LINES = "purchase_lines"
EXPORT_FILES = "purchase_files"
VAT_RATES = "vat_rates"
QUALITY_RULES = "quality_rules"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source_path(data_dir: str, name: str) -> str:
    """The table path as a glob matching exactly that table, for file streams.

    A file stream needs a folder or a glob; wrapping the last letter in a
    character class turns the path into a glob without matching anything else,
    so the table may be a single Parquet file or a folder of them.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales lines, held to the 25-column layout plus ``load_timestamp``."""
    df = read_table(spark, data_dir, SALES_LINES)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in LOADED_SCHEMA.fields]
    )


def read_vat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VAT_RATES).select(
        F.col("vat_code").cast("int"), F.col("rate").cast("decimal(6,4)"), "description"
    )


def read_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUALITY_RULES)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_FILES)
