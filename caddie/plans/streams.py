"""The streaming jobs run over a data folder, each returning its final table.

The folder's ``purchase_lines`` or ``purchase_files`` table is read as a file
stream; checkpoints and sinks live in a fresh folder under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caddie.schema import STAGED_NAMES
from caddie.session import new_work_dir
from caddie.sources.export_files import LINE_COLUMNS, PARSED_COLUMNS
from caddie.sources.tables import EXPORT_FILES, SALES_LINES, stream_source_path
from caddie.streaming.jobs import (
    run_ingest_export_stream,
    run_revenue_by_order_day_stream,
    run_staging_stream,
)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid export lines loaded by the ingestion stream: file, line number and typed columns."""
    loaded, _ = run_ingest_export_stream(spark, stream_source_path(data_dir, EXPORT_FILES), new_work_dir(spark, "ingest-stream"))
    return loaded.select(*PARSED_COLUMNS)


def stream_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines the ingestion stream quarantined: file, line number and raw text."""
    _, rejected = run_ingest_export_stream(
        spark, stream_source_path(data_dir, EXPORT_FILES), new_work_dir(spark, "ingest-stream")
    )
    return rejected.select(*LINE_COLUMNS)


def stream_sales_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table after streaming every raw line through micro-batch upserts."""
    staged = run_staging_stream(spark, stream_source_path(data_dir, SALES_LINES), new_work_dir(spark, "staging-stream"))
    return staged.select(*STAGED_NAMES)


def stream_revenue_by_order_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running line counts and net sums per order day and store after the whole stream."""
    return run_revenue_by_order_day_stream(
        spark, stream_source_path(data_dir, SALES_LINES), new_work_dir(spark, "revenue-stream")
    )
