"""Keeping the star in line with staging, month by month, with stable surrogate ids.

A full rebuild renumbers every dimension and writes every fact again.
:class:`StarRefresh` instead looks at which months of the staging table have
changed since the star was last published, whatever changed them: new loads,
lines re-sent with other details, or loads taken out again.

* Every dimension row knows how many staged lines have its description.  The
  changed months are counted as they were and as they are.  A description that
  no line has any more leaves the dimension, and gets its old id back if it
  returns; a new one gets the next free id.
* Fact lines are written again for the changed months, and for months with
  lines whose store name, email or product gained or lost a description.

The facts therefore equal those of a full rebuild up to the numbering of ids.
All tables are published together with the staging months they describe, so a
stopped refresh leaves the previous star current and the next one takes up all
that was missed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caddie.operators.staging import rows_after, stage_sales
from caddie.operators.star import dim_date, fact_sales, keyed_sales
from caddie.operators.surrogate import dense_ordered_ids
from caddie.plans.loading import StagingTable, staging_partition
from caddie.schema import CUSTOMER_COLUMNS, LOAD_TS, PRODUCT_COLUMNS, STORE_COLUMNS
from caddie.session import new_work_dir
from caddie.sources.tables import read_sales_lines, read_vat_rates
from caddie.sources.versioned import NULL_PARTITION, TableSet

DIMENSIONS = {
    "dim_order": (["order_number"], "order_id"),
    "dim_store": (STORE_COLUMNS, "store_id"),
    "dim_product": (PRODUCT_COLUMNS, "product_id"),
    "dim_customer": (CUSTOMER_COLUMNS, "customer_id"),
}
# What lines are matched on where a dimension can have several rows for it.
LOOKUPS = {
    "dim_store": ["store_name"],
    "dim_product": ["product_label", "product_brand"],
    "dim_customer": ["customer_email"],
}
# How many staged lines have a dimension row's description.
LINES = "lines"


def line_changes(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """By how much the number of lines of each description differs; equal ones are left out."""
    signed = after.select(*columns, F.lit(1).alias(LINES)).unionByName(before.select(*columns, F.lit(-1).alias(LINES)))
    return signed.groupBy(*columns).agg(F.sum(LINES).alias(LINES)).where(F.col(LINES) != 0)


def recount_dimension(known: DataFrame, changes: DataFrame, columns: list[str], id_col: str) -> DataFrame:
    """``known`` with the line counts of ``changes`` added, new descriptions numbered after its highest id."""
    unnumbered = changes.withColumn(id_col, F.lit(None).cast("long"))
    counted = known.unionByName(unnumbered).groupBy(*columns).agg(F.max(id_col).alias(id_col), F.sum(LINES).alias(LINES))
    start = known.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    new = dense_ordered_ids(counted.where(F.col(id_col).isNull()).drop(id_col), columns, id_col)
    numbered = new.withColumn(id_col, F.col(id_col) + start)
    return counted.where(F.col(id_col).isNotNull()).unionByName(numbered).select(id_col, *columns, LINES)


class StarRefresh:
    """A star under ``root`` that follows its staging table."""

    def __init__(self, spark: SparkSession, root: str, vat_rates: DataFrame):
        self.spark = spark
        self.vat_rates = vat_rates
        self.staging = StagingTable(spark, f"{root}/stg_sales")
        self.tables = TableSet(spark, root)

    def refresh(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Apply staged rows (sales id first) as the next batch; returns the published tables.

        Rows that are not newer than what is staged were applied before and are skipped.
        """
        self.staging.merge(rows_after(batch, self.staging.high_water_mark()))
        return self.follow()

    def follow(self) -> dict[str, DataFrame]:
        """Bring dimensions and facts in line with the staging table; returns the published tables."""
        present, described = self.staging.folders(), self.tables.published().get("staging", {})
        changed = [m for m in {**described, **present} if present.get(m) != described.get(m)]
        if changed or not described:
            self._renew(changed, [described[m] for m in changed if m in described], [present[m] for m in changed if m in present])
            self.tables.publish(staging=present)
        return {name: self.read(name) for name in [*DIMENSIONS, "dim_date", "fact_sales"]}

    def read(self, name: str) -> DataFrame:
        """A published table: dimension rows that some staged line has, or the facts."""
        table = self.tables.read(name)
        return table.where(F.col(LINES) > 0).drop(LINES) if LINES in table.columns else table

    def _renew(self, months: list[str], old_folders: list[str], new_folders: list[str]) -> None:
        before, after = self.staging.read_folders(old_folders), self.staging.read_folders(new_folders)

        def recounted(name: str) -> tuple[DataFrame, DataFrame]:
            """The dimension, and the descriptions that it gained or lost."""
            columns, id_col = DIMENSIONS[name]
            fields = [T.StructField(id_col, T.LongType()), *(after.schema[c] for c in columns), T.StructField(LINES, T.LongType())]
            known = self.tables.read(name, T.StructType(fields))
            changes = line_changes(before, after, columns).persist()  # numbering and writing both need them
            whole = self.tables.write(name, recount_dimension(known, changes, columns, id_col))
            changes.unpersist()
            old = known.select(id_col, (F.col(LINES) > 0).alias("was"))
            differs = F.coalesce("was", F.lit(False)) != (F.col(LINES) > 0)
            return whole.where(F.col(LINES) > 0).drop(LINES), whole.join(old, id_col, "left").where(differs)

        with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
            results = dict(zip(DIMENSIONS, pool.map(recounted, DIMENSIONS)))
        dates = lambda df: df.select(F.explode(F.array("order_date", "delivery_date")).alias("date"))
        changes = line_changes(dates(before), dates(after), ["date"])
        known = self.tables.read("dim_date", changes.schema).select("date", LINES)
        counted = known.unionByName(changes).groupBy("date").agg(F.sum(LINES).alias(LINES)).where(F.col(LINES) > 0)
        parts = dim_date(counted.select(F.col("date").alias("order_date"), F.col("date").alias("delivery_date")))
        self.tables.write("dim_date", parts.join(counted, parts["date"].eqNullSafe(counted["date"])).select(parts["*"], LINES))

        # Other months with lines that match more or fewer descriptions than before.
        present = self.staging.folders()
        again = set(months)
        if others := [folder for month, folder in present.items() if month not in again]:
            staged = self.staging.read_folders(others).withColumn("month", F.coalesce(staging_partition(), F.lit(NULL_PARTITION)))
            met = [
                staged.select("month", *key).distinct().join(results[name][1].select(*key).distinct(), key, "left_semi").select("month")
                for name, key in LOOKUPS.items()
            ]
            again |= {r[0] for r in reduce(DataFrame.unionByName, met).distinct().collect()}
        lines = self.staging.read_folders([present[m] for m in sorted(again) if m in present])
        orders, stores, products, customers = (results[name][0] for name in DIMENSIONS)
        facts = fact_sales(keyed_sales(lines, orders, stores, customers, products), self.vat_rates)
        self.tables.write_months("fact_sales", facts, staging_partition(), sorted(again))


def incremental_star_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01 00:00:00", warehouse: str | None = None
) -> DataFrame:
    """Build the star from the lines loaded before ``cutoff``, then refresh it with the later ones.

    Returns (table_name, row_count, new_rows): each table's size after the
    refresh and by how many rows the refresh changed it.
    """
    staged = stage_sales(read_sales_lines(spark, data_dir))
    cut = F.lit(cutoff).cast("timestamp_ntz")
    star = StarRefresh(spark, warehouse or new_work_dir(spark, "star-refresh"), read_vat_rates(spark, data_dir))
    first = {n: df.count() for n, df in star.refresh(staged.where(F.col(LOAD_TS) < cut)).items()}
    second = star.refresh(staged.where(F.col(LOAD_TS) >= cut))
    counts = [
        second[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        .withColumn("new_rows", F.col("row_count") - F.lit(first[n]))
        for n in second
    ]
    return reduce(DataFrame.unionByName, counts)


def withdraw_loads(
    spark: SparkSession,
    data_dir: str,
    since: str = "2025-01-01 00:00:00",
    until: str = "2025-04-01 00:00:00",
    warehouse: str | None = None,
) -> DataFrame:
    """Take the loads of a faulty period out of staging and the star; returns the staged rows that go or come back."""
    raw = read_sales_lines(spark, data_dir)
    star = StarRefresh(spark, warehouse or new_work_dir(spark, "withdraw"), read_vat_rates(spark, data_dir))
    star.staging.load(raw)
    star.follow()
    changes = star.staging.withdraw(raw, since, until)
    star.follow()
    return changes
