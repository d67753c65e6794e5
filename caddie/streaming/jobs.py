"""Structured Streaming jobs over arriving sales lines and export files.

All three read their input as an unbounded file stream and keep their
progress in a checkpoint folder, so a restart after a stop resumes where the
last committed micro-batch ended and neither loses nor repeats input:

* :func:`ingest_export_stream` parses export lines as they arrive; valid rows
  and quarantined lines go to two exactly-once Parquet file sinks.
* :func:`run_staging_stream` upserts every micro-batch into the staging table by
  sales id.  A row older than the staged row of its id is discarded, so the
  final table does not depend on arrival order or batch split.  Micro-batches
  are applied through a versioned table whose commit records the batch id, so
  a batch replayed after a failure is skipped.
* :func:`revenue_by_order_day_stream` keeps running line counts and net sums
  per (order date, store) in checkpointed state.  No watermark is set, because
  a late row must still count; the state holds one entry per day and store.

Each ``run_*`` helper drives its stream to the end of the available input
(``availableNow``) and returns the resulting table as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caddie.operators.staging import stage_sales
from caddie.plans.loading import StagingTable
from caddie.schema import LOAD_TS, LOADED_SCHEMA
from caddie.sources.export_files import LINE_COLUMNS, PARSED_COLUMNS, classify_export_lines
from caddie.sources.versioned import VersionedTable

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with an explicit schema (never inferred)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- export files


def ingest_export_stream(lines: DataFrame, root: str):
    """Start the two sinks of the ingestion stream under ``root``; returns both queries.

    ``{root}/raw`` receives the loaded rows with the micro-batch time as their
    load time, ``{root}/quarantine`` the rejected lines with their reason.
    """
    classified = classify_export_lines(lines)
    loaded = classified.where(F.col("reason").isNull()).select(
        *PARSED_COLUMNS, F.current_timestamp().cast("timestamp_ntz").alias(LOAD_TS)
    )
    rejected = classified.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")
    queries = []
    for name, df in (("raw", loaded), ("quarantine", rejected)):
        queries.append(
            df.writeStream.format("parquet")
            .option("path", f"{root}/{name}")
            .option("checkpointLocation", f"{root}/_checkpoints/{name}")
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    return queries


def run_ingest_export_stream(
    spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Ingest all export lines available under ``source``; (loaded rows, quarantined lines)."""
    for q in ingest_export_stream(read_stream(spark, source, EXPORT_LINE_SCHEMA, files_per_trigger), root):
        _run(q)
    return spark.read.parquet(f"{root}/raw"), spark.read.parquet(f"{root}/quarantine")


# ---------------------------------------------------------------- staging


def staging_upserter(root: str):
    """A ``foreachBatch`` function merging each micro-batch into the staging table at ``root``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        staging = StagingTable(batch.sparkSession, root)
        last = staging.table.latest_commit()
        if last is not None and last.get("batch_id", -1) >= batch_id:
            return
        staging.merge(stage_sales(batch), batch_id=batch_id)

    return apply


def run_staging_stream(
    spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream all raw lines under ``source`` into the staging table at ``{root}/stg_sales``."""
    stream = read_stream(spark, source, LOADED_SCHEMA, files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(staging_upserter(f"{root}/stg_sales"))
        .option("checkpointLocation", f"{root}/_checkpoints/staging")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return StagingTable(spark, f"{root}/stg_sales").read()


# ---------------------------------------------------------------- running totals


def revenue_by_order_day(lines: DataFrame) -> DataFrame:
    """(order_date, store_name, lines, net) over a stream or a table of raw lines."""
    return lines.groupBy("order_date", "store_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount_net").cast("decimal(22,2)").alias("net")
    )


def totals_writer(root: str):
    """A ``foreachBatch`` function committing the complete running totals after each micro-batch."""

    def write(totals: DataFrame, batch_id: int) -> None:
        table = VersionedTable(totals.sparkSession, root)
        last = table.latest_commit()
        if last is not None and last.get("batch_id", -1) >= batch_id:
            return
        table.commit(totals, batch_id=batch_id)

    return write


def run_revenue_by_order_day_stream(
    spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream all raw lines under ``source`` into running totals per order day and store."""
    totals = revenue_by_order_day(read_stream(spark, source, LOADED_SCHEMA, files_per_trigger))
    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(totals_writer(f"{root}/totals"))
        .option("checkpointLocation", f"{root}/_checkpoints/totals")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return VersionedTable(spark, f"{root}/totals").read(
        T.StructType(
            [
                T.StructField("order_date", T.DateType()),
                T.StructField("store_name", T.StringType()),
                T.StructField("lines", T.LongType()),
                T.StructField("net", T.DecimalType(22, 2)),
            ]
        )
    )
