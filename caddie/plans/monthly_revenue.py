"""A table of gross revenue per month that follows the nightly loads, and a log of what each load changed.

The revenue of a delivery month is a sum, so a load only has to add what it
inserts and take off what it replaces.  :class:`MonthlyRevenue` works out both
for all loads that are pending, from their own rows and the staged rows of the
same sales ids, and writes only the months that these fall in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caddie.operators.staging import rows_after, stage_sales
from caddie.operators.star import gross
from caddie.plans.loading import StagingTable, staging_partition
from caddie.schema import LOAD_TS, SALES_ID
from caddie.session import new_work_dir
from caddie.sources.tables import read_sales_lines, read_vat_rates
from caddie.sources.versioned import NULL_PARTITION, TableSet

MONTH = ["year", "month"]
_MONEY = "decimal(24,2)"
# ``amounts`` counts the lines with an amount: without any, the revenue is NULL, not 0.
_REVENUE_SCHEMA = f"year long, month long, revenue {_MONEY}, amounts long"
_LOG_SCHEMA = f"{LOAD_TS} timestamp_ntz, year long, month long, revenue_before {_MONEY}, revenue_after {_MONEY}"


def _month_name() -> Column:
    return F.when(F.col("year").isNotNull(), F.format_string("%04d-%02d", "year", "month"))


def replaced_and_inserted(staged: DataFrame, pending: DataFrame) -> DataFrame:
    """What applying the loads of ``pending`` in order does to the table ``staged``.

    One row per staged row that a load inserts (``sign`` 1) or deletes
    (``sign`` -1), stamped with that load.  A load deletes the rows of all
    sales ids that it brings; rows without one are never deleted.
    """
    ids = pending.select(SALES_ID).distinct()
    rows = staged.join(ids, SALES_ID, "left_semi").select("*", F.lit(False).alias("new"))
    rows = rows.unionByName(pending.select("*", F.lit(True).alias("new")))
    # One row per id and load, however many lines the id has in it.
    loads = rows.where(F.col(SALES_ID).isNotNull()).select(SALES_ID, LOAD_TS).distinct()
    following = F.lead(LOAD_TS).over(Window.partitionBy(SALES_ID).orderBy(LOAD_TS))
    ended = loads.select(SALES_ID, LOAD_TS, following.alias("until")).where("until IS NOT NULL")
    inserted = rows.where("new").select("*", F.lit(1).alias("sign"))
    deleted = rows.join(ended, [SALES_ID, LOAD_TS]).withColumn(LOAD_TS, F.col("until")).drop("until")
    return inserted.unionByName(deleted.select("*", F.lit(-1).alias("sign"))).drop("new")


class MonthlyRevenue:
    """Monthly revenue of the staging table under ``root``, renewed load by load.

    It follows loads alone: after loads were withdrawn, start it in a new folder.
    """

    def __init__(self, spark: SparkSession, root: str, vat_rates: DataFrame):
        self.spark = spark
        self.vat_rates = vat_rates.select("vat_code", "rate")
        self.staging = StagingTable(spark, f"{root}/stg_sales")
        self.tables = TableSet(spark, f"{root}/revenue")

    def revenue(self) -> DataFrame:
        """Gross revenue per year and month of delivery; lines without a delivery date have a month of NULL."""
        return self._revenue().where("lines > 0").select(*MONTH, "revenue")

    def log(self) -> DataFrame:
        """One row per load and month that it touched, with the month's revenue before and after."""
        return self.tables.read("log", self._empty(_LOG_SCHEMA).schema)

    def _empty(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def _revenue(self) -> DataFrame:
        return self.tables.read("monthly_revenue", self._empty(f"{_REVENUE_SCHEMA}, lines long").schema)

    def load(self, raw: DataFrame) -> None:
        """Stage the raw lines of all loads newer than the last one counted, and renew the months they touch.

        What is counted is published with the staging months it describes.  A
        run stopped between the two tables is therefore made up for from the
        months as they were, and a load that was counted is not counted again.
        """
        published = self.tables.published()
        mark = published.get("mark")
        pending = stage_sales(rows_after(raw, mark).where(F.col(LOAD_TS).isNotNull()))
        months = pending.select(F.coalesce(staging_partition(), F.lit(NULL_PARTITION))).distinct().collect()
        if not months:
            return
        folders = published.get("staging", {})
        staged = self.staging.read_folders([folders[m] for (m,) in months if m in folders])
        events = replaced_and_inserted(staged, pending).join(self.vat_rates, "vat_code", "left")
        amount = gross("amount_net")
        changes = events.groupBy(
            LOAD_TS, F.year("delivery_date").cast("long").alias("year"), F.month("delivery_date").cast("long").alias("month")
        ).agg(
            F.coalesce(F.sum(F.col("sign") * amount), F.lit(0)).cast(_MONEY).alias("added"),
            F.sum(F.when(amount.isNotNull(), F.col("sign")).otherwise(0)).alias("amounts"),
            F.sum("sign").alias("lines"),
        )
        # From here on, one row per load and month.
        path = new_work_dir(self.spark, "revenue-changes")
        changes.write.parquet(path)
        changes = self.spark.read.schema(changes.schema).parquet(path)
        touched = changes.select(_month_name().alias("name")).distinct()
        before = self._revenue().join(touched, _month_name().eqNullSafe(F.col("name")), "left_semi").select(
            F.lit(None).cast("timestamp_ntz").alias(LOAD_TS), *MONTH, F.coalesce("revenue", F.lit(0)).cast(_MONEY).alias("added"), "amounts", "lines"
        )
        in_order = Window.partitionBy(*MONTH).orderBy(F.col(LOAD_TS).asc_nulls_first())
        total = lambda c: F.sum(c).over(in_order)
        states = before.unionByName(changes).select(
            LOAD_TS,
            *MONTH,
            F.when(total("amounts") > 0, total("added")).cast(_MONEY).alias("revenue"),
            total("amounts").alias("amounts"),
            total("lines").alias("lines"),
        )
        log = states.select(LOAD_TS, *MONTH, F.lag("revenue").over(in_order).alias("revenue_before"), F.col("revenue").alias("revenue_after"))
        latest = states.where(F.col(LOAD_TS).isNotNull()).groupBy(*MONTH).agg(
            F.max_by(F.struct("revenue", "amounts", "lines"), LOAD_TS).alias("state")
        )
        newest = changes.agg(F.max(LOAD_TS)).first()[0].isoformat()
        renewed = [r.name or NULL_PARTITION for r in touched.collect()]
        self.tables.write_months("monthly_revenue", latest.select(*MONTH, "state.*"), _month_name(), renewed)
        run = str(published["version"] + 1)
        self.tables.write_months("log", log.where(F.col(LOAD_TS).isNotNull()), F.lit(run), [run])
        self.staging.load(raw)
        self.tables.publish(mark=newest, staging=self.staging.folders())


def refresh_monthly_revenue(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Count all loads of ``data_dir`` into the table of monthly revenue; returns the log of their changes."""
    months = MonthlyRevenue(spark, warehouse or new_work_dir(spark, "monthly-revenue"), read_vat_rates(spark, data_dir))
    months.load(read_sales_lines(spark, data_dir))
    return months.log()
