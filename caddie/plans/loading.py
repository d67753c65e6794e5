"""Load jobs: file ingestion, incremental staging, upserts and star builds.

Every job writes through :class:`caddie.sources.versioned.VersionedTable`, so a
rerun never appends to or overwrites a table in place: it commits a new
version, and a job stopped half-way leaves the last committed version current.
Jobs take a ``warehouse`` folder for their tables; the (spark, data_dir)
functions below use a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caddie.operators.cleaning import DIMENSIONS, clean_text, described_keys, latest_states, line_facts
from caddie.operators.conforming import column_sizes, with_oversized_columns
from caddie.operators.quality import CheckedWriter, run_quality_rules
from caddie.operators.staging import latest_rows_per_key, new_rows, resent_keys, rows_after, stage_sales, upsert, without_outdated
from caddie.operators.star import build_star_from_staged
from caddie.schema import LOAD_TS, LOADED_SCHEMA, RAW_NAMES, SALES_ID, STAGED_NAMES
from caddie.session import new_work_dir
from caddie.sources.export_files import classify_export_lines, read_export_files, read_export_records, rejected_lines
from caddie.sources.tables import (
    SALES_LINES,
    read_export_lines,
    read_quality_rules,
    read_sales_lines,
    read_vat_rates,
    table_path,
)
from caddie.sources.versioned import TableSet, VersionedTable

RAW_TABLE_SCHEMA = T.StructType(LOADED_SCHEMA.fields + [T.StructField("file_name", T.StringType(), True)])
FILE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        *LOADED_SCHEMA.fields,
    ]
)
# Up to so many re-sent sales ids are sent to every task; they take some 150 MB there.
BROADCAST_IDS = 2**20
STAR_TABLES = ["stg_sales", "dim_order", "dim_store", "dim_product", "dim_customer", "dim_date", "fact_sales"]


def _staged_schema(spark: SparkSession):
    return stage_sales(spark.createDataFrame([], LOADED_SCHEMA)).schema


# ---------------------------------------------------------------- staging


def staging_partition() -> Column:
    """The order month of a staged row, ``yyyy-MM`` (NULL without an order date)."""
    return F.date_format(F.col("order_date"), "yyyy-MM")


class StagingTable:
    """The staging table kept current by high-water-mark loads and upserts by sales id.

    Each load keeps the raw rows stamped after the latest stamp already staged
    (the high-water mark, recorded with every commit), prefixes their sales
    ids and merges all pending batches in one pass: for every id the rows of
    its newest batch win.  A restart after a stop starts again from the last
    committed mark, and replaying an applied batch changes nothing because its
    rows are not newer than the mark.

    The table is partitioned by order month.  A sales id contains its order
    date, so all rows of one id live in one partition, and a batch rewrites
    only the months it touches, mostly the latest ones.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)
        self.spark = spark

    def read(self, partitions: list[str | None] | None = None) -> DataFrame:
        return self.table.read(_staged_schema(self.spark), partitions)

    def high_water_mark(self):
        return self._recorded("high_water_mark")

    def _recorded(self, name: str):
        return (self.table.latest_commit() or {}).get(name)

    def folders(self) -> dict[str, str]:
        """The folder of every month's present rows; a change to a month gives it a new one."""
        return dict(self._recorded("partitions") or {})

    def read_folders(self, folders: list[str]) -> DataFrame:
        """The rows of some months as they are, or were, in these folders."""
        schema = _staged_schema(self.spark)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _commit(self, rows: DataFrame, mark: str | None, **metadata) -> dict:
        """Commit months, keeping the later high-water mark and the record of withdrawn periods."""
        metadata = {"withdrawn": self._recorded("withdrawn") or [], **metadata}
        return self.table.commit_partitions(rows, staging_partition(), high_water_mark=self._later_mark(mark), **metadata)

    def _touched(self, rows: DataFrame, checksum: bool = False) -> tuple[list[str | None], str | None, str]:
        """The order months ``rows`` fall in, their greatest stamp and, if asked for, a checksum (one small aggregate)."""
        daily = rows.groupBy("order_date").agg(
            F.max(LOAD_TS).alias("mark"),
            F.count(F.lit(1)).alias("rows"),
            (F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")) if checksum else F.lit(None)).alias("hashes"),
        )
        stats = daily.agg(
            F.collect_set(staging_partition()).alias("months"),
            F.max(F.col("order_date").isNull().cast("int")).alias("undated"),
            F.max("mark").alias("mark"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
            (F.sum("hashes") if checksum else F.lit(None)).alias("hashes"),
        ).first()
        months = list(stats["months"]) + ([None] if stats["undated"] else [])
        mark = None if stats["mark"] is None else stats["mark"].isoformat()
        return months, mark, f"{stats['rows']}:{stats['hashes']}"

    def _later_mark(self, mark: str | None) -> str | None:
        marks = [m for m in (self.high_water_mark(), mark) if m]
        return max(marks) if marks else None

    def replace(self, staged: DataFrame) -> dict:
        """Start the table from already staged rows."""
        _, mark, _ = self._touched(staged)
        return self._commit(staged.select(*STAGED_NAMES), mark)

    def merge(self, staged: DataFrame, **metadata) -> dict:
        """Merge stamped staged rows: for every sales id the rows of its newest stamp remain."""
        rows = staged.where(F.col(LOAD_TS).isNotNull()).select(*STAGED_NAMES)
        months, mark, _ = self._touched(rows)
        if mark is None:
            return self.table.latest_commit() or {}
        lines = self.read(months).unionByName(rows)
        resent = resent_keys(lines).persist()
        few = resent.count() <= BROADCAST_IDS
        commit = self._commit(without_outdated(lines, resent) if few else latest_rows_per_key(lines), mark, **metadata)
        resent.unpersist()
        return commit

    def load(self, raw: DataFrame) -> dict:
        """Stage the raw rows newer than the high-water mark; returns the commit record."""
        mark = self.high_water_mark()
        return self.merge(stage_sales(rows_after(raw, mark)))

    def upsert(self, batch: DataFrame) -> dict:
        """Merge one staged batch by sales id: matching rows replaced, the others inserted.

        The batch's checksum is committed with its rows, so applying the batch
        again right away, as a restarted job does, changes nothing.
        """
        rows = batch.select(*STAGED_NAMES)
        months, mark, checksum = self._touched(rows, checksum=True)
        latest = self.table.latest_commit()
        if latest is not None and latest.get("batch") == checksum:
            return latest
        merged = upsert(self.read(months), rows, SALES_ID)
        return self._commit(merged, mark, batch=checksum)

    def withdraw(self, raw: DataFrame, since: str, until: str) -> DataFrame:
        """Take the loads stamped from ``since`` until before ``until`` out again; returns what that changes.

        ``raw`` holds all raw lines ever loaded.  A staged row of such a load
        goes (``change`` is 'withdrawn').  If the load had replaced older rows
        of its sales id, those come back ('restored') in their latest state
        among the loads that stay.  What later loads brought stays.  The
        high-water mark stays as well, so no later load brings the rows back,
        and withdrawing a period again finds nothing.
        """
        stamp = F.col(LOAD_TS)
        time = lambda value: F.lit(value).cast("timestamp_ntz")
        within = lambda period: (stamp >= time(period[0])) & (stamp < time(period[1]))
        gone = self.read().where(within((since, until)))
        months, newest, _ = self._touched(gone)
        earlier = self._recorded("withdrawn") or []
        # Older loads that are still in force.  An id contains its order date, so its rows are all of one month.
        old = raw.where((stamp < time(since)) & (stamp <= time(self.high_water_mark())))
        old = old.where(staging_partition().isin([m for m in months if m is not None]))
        for period in earlier:
            old = old.where(~within(period))
        ids = gone.select(SALES_ID).distinct()
        back = latest_rows_per_key(stage_sales(old).join(ids, SALES_ID, "left_semi")).select(*STAGED_NAMES)
        path = new_work_dir(self.spark, "withdrawn")
        changes = gone.select(F.lit("withdrawn").alias("change"), *STAGED_NAMES).unionByName(
            back.select(F.lit("restored").alias("change"), *STAGED_NAMES)
        )
        changes.write.parquet(path)
        changes = self.spark.read.schema(changes.schema).parquet(path)
        if newest is not None:
            left = self.read(months).where(~within((since, until)))
            restored = changes.where("change = 'restored'").select(*STAGED_NAMES)
            self._commit(left.unionByName(restored), None, replaced=months, withdrawn=[*earlier, [since, until]])
        return changes


def stage_sales_incremental(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stage all raw lines of ``data_dir`` incrementally into a staging table and return it.

    Loads run in stamp order; the result is the staging state after every
    batch is applied.  A second load over the same input adds nothing.
    """
    root = warehouse or new_work_dir(spark, "staging")
    staging = StagingTable(spark, f"{root}/stg_sales")
    staging.load(read_sales_lines(spark, data_dir))
    return staging.read()


def new_sales_rows(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Raw rows newer than the latest load of the rows staged before ``cutoff``."""
    raw = read_sales_lines(spark, data_dir)
    target = raw.where(F.col(LOAD_TS) < F.lit(cutoff).cast("timestamp_ntz"))
    return new_rows(raw, target)


def upsert_sales(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01 00:00:00", warehouse: str | None = None
) -> DataFrame:
    """Stage the rows before ``cutoff`` as the target, then merge the rest as one batch."""
    staged = stage_sales(read_sales_lines(spark, data_dir))
    cut = F.lit(cutoff).cast("timestamp_ntz")
    root = warehouse or new_work_dir(spark, "upsert")
    staging = StagingTable(spark, f"{root}/stg_sales")
    staging.replace(staged.where(F.col(LOAD_TS) < cut))
    staging.upsert(staged.where(F.col(LOAD_TS) >= cut))
    return staging.read()


# ---------------------------------------------------------------- export files


def ingest_sales_files(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the folder's export files into the raw sales table; returns the typed rows loaded from files.

    Valid lines are stamped and appended, the others quarantined, and files
    loaded before are skipped.
    """
    raw = RawSalesTable(spark, warehouse or new_work_dir(spark, "ingest"))
    raw.load_files(read_export_lines(spark, data_dir))
    return raw.file_lines().where(F.col("reason").isNull()).select("file_name", "line_no", *RAW_NAMES)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_name, line_no, line) of every data line the ingestion rejects."""
    return rejected_lines(read_export_lines(spark, data_dir))


class RawSalesTable:
    """The append-only raw sales table: lines loaded elsewhere, and lines of export files.

    :meth:`load_files` parses the lines of files not loaded yet and appends
    them in one commit: valid ones stamped with one load time, rejected ones
    with their reason.  Files are recognised by name, also those without a
    valid line, so a rerun or a restart after a stop adds nothing twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.base = VersionedTable(spark, f"{root}/raw_sales")
        self.files = VersionedTable(spark, f"{root}/export_lines")

    def file_lines(self) -> DataFrame:
        """Every data line loaded from export files, with its ``reason`` if it was rejected."""
        return self.files.read(FILE_LINES_SCHEMA)

    def read(self) -> DataFrame:
        """All raw sales rows; ``file_name`` is NULL for those that no export file brought."""
        loaded = self.file_lines().where(F.col("reason").isNull()).select(*RAW_TABLE_SCHEMA.names)
        return self.base.read(RAW_TABLE_SCHEMA).select(*RAW_TABLE_SCHEMA.names).unionByName(loaded)

    def quarantine(self) -> DataFrame:
        """The rejected lines: file, line number, raw text and reason."""
        return self.file_lines().where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")

    def adopt(self, path: str) -> None:
        """Start the table from raw lines already loaded elsewhere, read in place."""
        if not self.base.exists():
            self.base.adopt(path, RAW_TABLE_SCHEMA)

    def load_files(self, lines: DataFrame, load_time: datetime | None = None) -> datetime:
        """Append the lines of files not loaded before; returns the load time they are stamped with.

        The load time is just after the latest stamp of the table, so rows that
        arrive later by other ways are still newer than it.
        """
        seen = self.file_lines().select("file_name").distinct()
        fresh = lines.join(seen, "file_name", "left_anti")
        if load_time is None:
            latest = self.read().agg(F.max(LOAD_TS)).first()[0]
            load_time = latest + timedelta(microseconds=1) if latest is not None else datetime.now()
        stamp = F.lit(load_time).cast("timestamp_ntz").alias(LOAD_TS)
        self.files.append(classify_export_lines(fresh).select("*", stamp).select(*FILE_LINES_SCHEMA.names))
        return load_time


def load_multiline_exports(spark: SparkSession, path: str, warehouse: str | None = None) -> DataFrame:
    """Load a folder of CSV files whose quoted fields may hold line breaks; returns the typed rows loaded from it.

    As with :func:`load_export_folder`, valid records are stamped and appended,
    the others quarantined whole, and files loaded before are skipped.
    """
    raw = RawSalesTable(spark, warehouse or new_work_dir(spark, "multiline-load"))
    raw.load_files(read_export_records(spark, path))
    return raw.file_lines().where(F.col("reason").isNull()).select(*RAW_NAMES)


def load_export_folder(spark: SparkSession, path: str, warehouse: str | None = None) -> DataFrame:
    """Load a folder of exported CSV files into the raw sales table and report on every file.

    Returns (file_name, loaded_lines, rejected_lines, amount_net, load_timestamp),
    also for files with a header alone.  Files loaded before are skipped and
    reported as they were loaded.
    """
    raw = RawSalesTable(spark, warehouse or new_work_dir(spark, "export-load"))
    lines = read_export_files(spark, path)
    load_time = raw.load_files(lines)
    valid = F.col("reason").isNull()
    loaded = raw.file_lines().groupBy("file_name").agg(
        F.count_if(valid).alias("loaded_lines"),
        F.count_if(~valid).alias("rejected_lines"),
        F.sum(F.when(valid, F.col("amount_net"))).alias("amount_net"),
        F.max(LOAD_TS).alias(LOAD_TS),
    )
    return lines.select("file_name").distinct().join(loaded, "file_name", "left").select(
        "file_name",
        F.coalesce("loaded_lines", F.lit(0)).cast("bigint").alias("loaded_lines"),
        F.coalesce("rejected_lines", F.lit(0)).cast("bigint").alias("rejected_lines"),
        "amount_net",
        F.coalesce(LOAD_TS, F.lit(load_time).cast("timestamp_ntz")).alias(LOAD_TS),
    )


# ---------------------------------------------------------------- conformed and cleaned lines


def conform_raw_sales(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Hold the raw lines to the declared column sizes and report per column.

    Conforming lines become the typed raw table; a line with an oversized
    value is set apart unchanged, with the names of the columns at fault.
    """
    lines = read_sales_lines(spark, data_dir)
    checked = with_oversized_columns(lines)
    fits = F.size("oversized") == 0
    tables = TableSet(spark, warehouse or new_work_dir(spark, "conformed"))
    tables.write("raw_sales", checked.where(fits).drop("oversized"))
    tables.write("oversized_sales", checked.where(~fits))
    tables.publish()
    return column_sizes(lines)


def clean_sales_star(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Clean the raw lines and publish a star in which each counts once, in its latest state; returns the facts.

    Nothing is published if a dimension repeats a key, or if the facts differ
    from the cleaned lines in number or net total.
    """
    tables = TableSet(spark, warehouse or new_work_dir(spark, "clean-star"))
    lines = tables.write("clean_sales", latest_states(clean_text(read_sales_lines(spark, data_dir))))
    facts = tables.write("fact_sales", line_facts(lines, read_vat_rates(spark, data_dir)))
    for name, (key, columns) in DIMENSIONS.items():
        dimension = tables.write(name, described_keys(lines, key, columns))
        if not dimension.groupBy(*key).count().where("count > 1").isEmpty():
            raise ValueError(f"{name} repeats a key")
    totals = [df.agg(F.count(F.lit(1)), F.sum("amount_net")).first() for df in (lines, facts)]
    if totals[0] != totals[1]:
        raise ValueError(f"cleaned lines and facts differ: {totals[0]} and {totals[1]}")
    tables.publish()
    return facts


def _row_counts(tables: dict[str, DataFrame], names: list[str]) -> DataFrame:
    parts = [tables[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in names]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def build_star_schema(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build staging, five dimensions and the fact from all raw lines; (table_name, row_count)."""
    root = warehouse or new_work_dir(spark, "star")
    staged = stage_sales(read_sales_lines(spark, data_dir))
    tables = TableSet(spark, root)
    star = build_star_from_staged(staged, read_vat_rates(spark, data_dir), tables.write, write_staging=True)
    tables.publish()
    return _row_counts(star.tables(), STAR_TABLES)


DAILY_TABLES = [
    "raw_sales",
    "stg_sales",
    "dim_order",
    "dim_store",
    "dim_product",
    "dim_customer",
    "dim_date",
    "keyed_sales",
    "fact_sales",
]


def daily_sales_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The nightly job: load new export files, stage incrementally, rebuild the star, run the checks.

    Returns one row per table with its row count and the number of declared
    rules on it that fail.  Each load is one commit, and the star and the check
    results are published together, so a restart after a stop gives the same
    tables and readers never see ids of two builds.
    """
    root = warehouse or new_work_dir(spark, "nightly")
    raw = RawSalesTable(spark, root)
    raw.adopt(table_path(data_dir, SALES_LINES))
    raw.load_files(read_export_lines(spark, data_dir))
    staging = StagingTable(spark, f"{root}/stg_sales")
    staging.load(raw.read().select(*LOADED_SCHEMA.names))
    tables = TableSet(spark, f"{root}/star")
    rules = read_quality_rules(spark, data_dir)
    write = CheckedWriter(tables.write, rules)
    star = build_star_from_staged(staging.read(), read_vat_rates(spark, data_dir), write)
    written = {**star.tables(), "raw_sales": raw.read()}
    results = tables.write("quality_results", run_quality_rules(rules, written, write.failures))
    tables.publish()
    failed = results.where(~F.col("passed")).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("failed_checks")
    )
    counts = _row_counts(written, DAILY_TABLES)
    return counts.join(failed, "table_name", "left").select(
        "table_name", "row_count", F.coalesce("failed_checks", F.lit(0)).cast("bigint").alias("failed_checks")
    )
