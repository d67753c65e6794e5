"""Data-quality checks on built tables.

Single checks return their violations, so an empty result is a pass:

* :func:`check_not_null`     - rows whose column is NULL
* :func:`check_unique`       - non-NULL values seen more than once, with counts
* :func:`check_between`      - rows below a lower (or above an upper) bound; NULLs pass
* :func:`check_relationship` - rows whose non-NULL key has no parent row

:func:`run_quality_rules` runs a table of declared rules and reports one
failure count per rule.  Rules are configuration: the rule table is read to
build the plan, and every count is computed by Spark.  Not-null and range
rules look at one row at a time: a :class:`CheckedWriter` counts their failures
while a table is written, and otherwise those of one table share one scan.  Uniqueness and relationship rules are one
aggregation or anti join each.  A rule that cannot be evaluated (unknown
table or column) reports NULL failures instead of stopping the others.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_kind", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """(value, occurrences) for each non-NULL value of ``col`` held by two or more rows."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1)


def check_between(
    df: DataFrame, col: str, min_value=None, max_value=None, strict: bool = False
) -> DataFrame:
    """Rows whose ``col`` is below ``min_value`` or above ``max_value``; the bounds pass unless ``strict``."""
    c = F.col(col)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c <= F.lit(min_value)) if strict else (c < F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((c >= F.lit(max_value)) if strict else (c > F.lit(max_value)))
    return df.where(F.coalesce(bad, F.lit(False)))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``col`` is absent from ``parent.field``."""
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


ROW_CHECKS = ("not_null", "between")


def _failure_counter(rule: Row) -> Column:
    """How many rows fail a not-null or range rule, as an aggregate named after the rule."""
    c = F.col(rule.column_name)
    if rule.check_kind == "not_null":
        bad = c.isNull()
    elif rule.min_value is None:
        bad = F.lit(False)
    else:
        bad = c < F.lit(Decimal(str(rule.min_value)))
    return F.count_if(F.coalesce(bad, F.lit(False))).alias(f"r{rule.rule_id}")


class CheckedWriter:
    """Writes tables as ``write(name, df)`` does, and counts on the way how many rows fail each not-null and range rule.

    ``failures`` holds the counts by rule id, so checking needs no second scan
    of what was just written.
    """

    def __init__(self, write: Callable[[str, DataFrame], DataFrame], rules: DataFrame):
        self._write = write
        self._rules = rules.where(F.col("check_kind").isin(*ROW_CHECKS)).collect()
        self.failures: dict[int, int] = {}

    def __call__(self, name: str, df: DataFrame) -> DataFrame:
        counters = [_failure_counter(r) for r in self._rules if r.table_name == name and r.column_name in df.columns]
        if not counters:
            return self._write(name, df)
        seen = Observation()
        table = self._write(name, df.observe(seen, *counters))
        self.failures.update({int(rule[1:]): n for rule, n in seen.get.items()})
        return table


def _rule_failures(
    spark: SparkSession, tables: dict[str, DataFrame], rules: list, counted: dict[int, int]
) -> DataFrame:
    """(rule_id, failures) for every rule; NULL failures when a rule cannot be evaluated."""
    parts: list[DataFrame] = []
    unknown: list[int] = []
    scans: dict[str, list] = {}
    if counted:
        parts.append(spark.createDataFrame(list(counted.items()), "rule_id bigint, failures bigint"))
    for r in rules:
        table = tables.get(r.table_name)
        if r.rule_id in counted:
            continue
        if table is None or r.column_name not in table.columns:
            unknown.append(r.rule_id)
        elif r.check_kind in ROW_CHECKS:
            scans.setdefault(r.table_name, []).append(r)
        elif r.check_kind == "unique":
            parts.append(
                check_unique(table, r.column_name).agg(
                    F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                    F.count(F.lit(1)).alias("failures"),
                )
            )
        elif r.check_kind == "relationship":
            parent = tables.get(r.parent_table)
            if parent is None or r.parent_column not in parent.columns:
                unknown.append(r.rule_id)
                continue
            violations = check_relationship(table.select(r.column_name), r.column_name, parent, r.parent_column)
            parts.append(
                violations.agg(
                    F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.count(F.lit(1)).alias("failures")
                )
            )
        else:
            unknown.append(r.rule_id)
    for name, table_rules in scans.items():
        wide = tables[name].agg(*map(_failure_counter, table_rules))
        stacked = F.explode(
            F.array(
                *[
                    F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.col(f"r{r.rule_id}").alias("failures"))
                    for r in table_rules
                ]
            )
        )
        parts.append(wide.select(stacked.alias("_s")).select("_s.rule_id", "_s.failures"))
    if unknown:
        parts.append(
            spark.createDataFrame([(int(i), None) for i in unknown], "rule_id bigint, failures bigint")
        )
    if not parts:
        return spark.createDataFrame([], "rule_id bigint, failures bigint")
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def run_quality_rules(rules: DataFrame, tables: dict[str, DataFrame], counted: dict[int, int] | None = None) -> DataFrame:
    """(rule_id, table_name, column_name, check_kind, failures, passed) for every declared rule.

    ``rules`` has columns rule_id, table_name, column_name, check_kind,
    min_value, parent_table and parent_column.  ``passed`` is true exactly
    when ``failures`` is 0.  ``counted`` gives failures that are known already,
    by rule id, as a :class:`CheckedWriter` collects them.
    """
    spark = rules.sparkSession
    declared = rules.select(
        "rule_id", "table_name", "column_name", "check_kind", "min_value", "parent_table", "parent_column"
    )
    failures = _rule_failures(spark, tables, declared.collect(), counted or {})
    report = declared.select("rule_id", "table_name", "column_name", "check_kind").join(
        failures, "rule_id", "left"
    )
    return report.select(
        F.col("rule_id").cast("bigint"),
        "table_name",
        "column_name",
        "check_kind",
        F.col("failures").cast("bigint"),
        F.coalesce(F.col("failures") == 0, F.lit(False)).alias("passed"),
    ).orderBy("rule_id")


# ----------------------------------------------------------------------------
# Named checks on the staged lines and the star


def duplicate_sales_ids(stg: DataFrame) -> DataFrame:
    """(sales_id, occurrences) of every non-NULL staging id held by two or more rows."""
    return check_unique(stg, "sales_id").orderBy(F.desc("occurrences"), "sales_id")


def null_sales_keys(stg: DataFrame) -> DataFrame:
    """Staged rows lacking an order number or a sales_id, repeats kept."""
    missing = F.col("order_number").isNull() | F.col("sales_id").isNull()
    return stg.where(missing).select("sales_id", "order_number", "order_date", "product_label", "load_timestamp")


def negative_amounts(stg: DataFrame, min_value=0) -> DataFrame:
    """Staged rows whose net total is strictly below ``min_value``; NULL totals pass."""
    return check_between(stg, "amount_net", min_value=min_value).select(
        "sales_id", "order_number", "product_label", "quantity_delivered", "amount_net", "load_timestamp"
    )


_SURROGATES = [
    ("order_id", "dim_order"),
    ("store_id", "dim_store"),
    ("customer_id", "dim_customer"),
    ("product_id", "dim_product"),
]


def orphan_sale_keys(keyed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(column_name, missing_id, lines): surrogate ids of keyed lines absent from their dimension."""
    parts = []
    for col, dim in _SURROGATES:
        orphans = check_relationship(keyed.select(col), col, dims[dim], col)
        parts.append(
            orphans.groupBy(F.col(col).alias("missing_id")).agg(F.count(F.lit(1)).alias("lines"))
            .select(F.lit(col).alias("column_name"), F.col("missing_id").cast("bigint"), "lines")
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def natural_key_conflicts(
    dim_order: DataFrame, dim_store: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """(dimension, key_value, key_brand, versions): lookup keys matching several dimension rows.

    Such a key multiplies every fact line that looks it up.
    """
    def conflicts(df: DataFrame, name: str, value: str, brand: str | None) -> DataFrame:
        keys = [value] + ([brand] if brand else [])
        known = df.where(F.col(value).isNotNull() & (F.col(brand).isNotNull() if brand else F.lit(True)))
        counted = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") > 1)
        return counted.select(
            F.lit(name).alias("dimension"),
            F.col(value).cast("string").alias("key_value"),
            (F.col(brand) if brand else F.lit(None).cast("string")).alias("key_brand"),
            "versions",
        )

    return (
        conflicts(dim_order, "order", "order_number", None)
        .unionByName(conflicts(dim_store, "store", "store_name", None))
        .unionByName(conflicts(dim_customer, "customer", "customer_email", None))
        .unionByName(conflicts(dim_product, "product", "product_label", "product_brand"))
        .orderBy("dimension", F.desc("versions"), "key_value", F.asc_nulls_last("key_brand"))
    )
