"""Removes a site's boilerplate: lines that stand on a large share of its pages.

Frequency is relative to the site.  A menu line on half the pages of a small
site goes, while a sentence that a thousand of a million pages quote stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caddie.llm.expressions import free_name, with_columns_replaced
from caddie.session import new_work_dir


def _line_keys(text: Column) -> Column:
    """A hash of every line without its outer blanks; NULL for a blank line, which is never boilerplate."""
    return F.transform(F.split(text, "\n"), lambda x: F.when(F.trim(x) != "", F.xxhash64(F.trim(x))))


def boilerplate_lines(
    docs: DataFrame, host: str, text: str, max_ratio: float = 0.1, min_repeats: int = 3
) -> DataFrame:
    """One row per site with the hashes of its boilerplate lines: ``host``, ``lines``.

    Pages of equal text count once, so a page copied a thousand times does not
    turn its own sentences into boilerplate.  Two pages may share a
    line by chance, so on a site of any size it must stand on ``min_repeats``
    different pages.  A site has at most (lines per page / ``max_ratio``) such
    lines.
    """
    pages = docs.where(F.col(f"`{host}`").isNotNull() & F.col(f"`{text}`").isNotNull()).select(
        F.col(f"`{host}`").alias("host"), F.xxhash64(f"`{text}`").alias("page"), _line_keys(F.col(f"`{text}`")).alias("keys")
    )
    totals = pages.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    per_line = (
        pages.select("host", "page", F.explode(F.array_distinct("keys")).alias("line"))
        .where(F.col("line").isNotNull())
        .groupBy("host", "line")
        .agg(F.count_distinct("page").alias("with_line"))
        .where(F.col("with_line") >= min_repeats)
    )
    frequent = per_line.join(totals, "host").where(F.col("with_line") > max_ratio * F.col("pages"))
    return frequent.groupBy("host").agg(F.collect_set("line").alias("lines"))


def drop_boilerplate(
    docs: DataFrame,
    host: str = "source",
    text: str = "text",
    max_ratio: float = 0.1,
    min_repeats: int = 3,
    dropped: str = "n_dropped_lines",
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and their number per row in ``dropped``.

    Every row stays, even when no line of it is left (its text is then empty).
    A NULL text stays NULL, and rows without a site are unchanged.  The
    boilerplate is written to the shared checkpoint folder first, so that the
    planner knows its size and broadcasts it only when it is small.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "boilerplate")
    boilerplate_lines(docs, host, text, max_ratio, min_repeats).write.parquet(path)
    site, lines = free_name(docs, "_site"), free_name(docs, "_boilerplate")
    known = spark.read.parquet(path).select(F.col("host").alias(site), F.col("lines").alias(lines))
    joined = docs.join(known, F.col(f"`{host}`") == F.col(site), "left")
    body = F.col(f"`{text}`")
    pairs = F.arrays_zip(F.split(body, "\n").alias("line"), _line_keys(body).alias("key"))
    kept = F.filter(pairs, lambda p: ~F.coalesce(F.array_contains(F.col(lines), p["key"]), F.lit(False)))
    cleaned = F.when(F.col(lines).isNull(), body).otherwise(F.array_join(F.transform(kept, lambda p: p["line"]), "\n"))
    after = free_name(docs, "_cleaned")
    joined = joined.withColumn(after, cleaned)
    count = lambda c: F.when(F.col(lines).isNull() | c.isNull(), F.lit(0)).otherwise(F.size(F.split(c, "\n")))
    left = F.when(F.col(after) == "", F.lit(0)).otherwise(count(F.col(after)))
    n_dropped = F.when(F.col(after) == body, F.lit(0)).otherwise(count(body) - left)
    out = docs.drop(dropped)
    return with_columns_replaced(
        joined.withColumn(dropped, F.coalesce(n_dropped, F.lit(0))), {text: F.col(after)}, out.withColumn(dropped, F.lit(0))
    )
