"""Cuts a table into shards of bounded size by extendible hashing.

A directory has one entry for every value of the first bits of a row's hash,
and several entries can name the same shard.  It starts with one shard for
everything; only a shard that is too large is split, on one more bit, until
each fits.  Adding rows later splits only the shards that overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caddie.llm.expressions import free_name
from caddie.session import new_work_dir

# Bits by which the first directory goes deeper than shards of equal size would need.
SPARE_BITS = 6
HASH_BITS = 64


def entry_of(hash: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash, as text."""
    return F.substring(F.lpad(F.bin(hash), HASH_BITS, "0"), 1, bits)


def directory(sizes: DataFrame, limit: int, least: int, bits: int) -> DataFrame:
    """The directory for rows with ``hash`` and ``bytes`` that is indexed by ``bits`` bits.

    One row per entry in use: its ``entry`` bits, its ``shard`` (the bits that
    all rows of the shard share, ``least`` or more) and whether the shard is
    still ``over`` the limit, as so many bits cannot separate its rows.
    Rows are added up by entry first; the splits are decided on those sums.
    """
    spark = sizes.sparkSession
    root = new_work_dir(spark, "directory")
    sizes.groupBy(entry_of(F.col("hash"), bits).alias("entry")).agg(F.sum("bytes").alias("bytes")).write.parquet(f"{root}/sums")
    sums = spark.read.parquet(f"{root}/sums")
    # A shard of n bits is too large or not; an entry belongs to its first shard that is not.
    levels = sums.select("entry", "bytes", F.explode(F.sequence(F.lit(least), F.lit(bits))).alias("n"))
    level = levels.withColumn("shard", F.substring("entry", F.lit(1), F.col("n")))
    held = level.groupBy("n", "shard").agg(F.sum("bytes").alias("held"))
    fits = level.join(held, ["n", "shard"]).where((F.col("held") <= limit) | (F.col("n") == bits))
    first = fits.groupBy("entry").agg(F.min_by("shard", "n").alias("shard"), F.min_by(F.col("held") > limit, "n").alias("over"))
    first.write.parquet(f"{root}/entries")
    return spark.read.parquet(f"{root}/entries")


def assign_shards(df: DataFrame, key: str, size: Column, limit: int, into: str = "shard") -> DataFrame:
    """``df`` with the shard of each row in ``into``: ``s`` and the bits of its hash that name the shard.

    ``size`` is a row's bytes (NULL counts as none).  Shards that a directory
    of moderate depth leaves too large are split further, on up to all 64 bits.
    Rows of one key, NULL included, share a shard unless they alone exceed
    ``limit``: no bit separates them, so they fill numbered overflow shards.
    A row of more than half the limit then has a shard for itself, which is
    the only way a shard can exceed the limit.
    """
    clean = df.drop(into)
    hashed, weight = free_name(clean, "_hash"), free_name(clean, "_bytes")
    rows = clean.withColumn(hashed, F.xxhash64(f"`{key}`")).withColumn(weight, F.coalesce(size, F.lit(0)).cast("long"))
    entry, shard, over = (free_name(rows, stem) for stem in ("_entry", "_shard", "_over"))
    name = F.concat(F.lit("s"), F.col(shard))

    def placed(rows: DataFrame, least: int, bits: int) -> tuple[DataFrame, DataFrame, bool]:
        """Rows in shards that fit, those in shards that do not, and whether there are any of the latter."""
        entries = directory(rows.select(F.col(hashed).alias("hash"), F.col(weight).alias("bytes")), limit, least, bits)
        known = entries.select(F.col("entry").alias(entry), F.col("shard").alias(shard), F.col("over").alias(over))
        found = rows.withColumn(entry, entry_of(F.col(hashed), bits)).join(known, entry)
        fitting = found.where(~F.col(over)).select(*clean.columns, name.alias(into))
        return fitting, found.where(over).select(*rows.columns, shard), not entries.where("over").isEmpty()

    total = rows.agg(F.coalesce(F.sum(weight), F.lit(0))).first()[0]
    bits = (int(total) // limit).bit_length() + SPARE_BITS
    within, large, more = placed(rows, 0, bits)
    if not more:
        return within
    deeper, alike, more = placed(large.drop(shard), bits + 1, HASH_BITS)
    if not more:
        return within.union(deeper)
    # Rows are numbered as they stand in files, so that a task run again gives the same numbers.
    path = new_work_dir(df.sparkSession, "alike")
    alike.write.parquet(path)
    part, number = free_name(alike, "_part"), free_name(alike, "_number")
    numbered = df.sparkSession.read.schema(alike.schema).parquet(path)
    numbered = numbered.withColumn(part, F.spark_partition_id()).withColumn(number, F.monotonically_increasing_id())
    large_row = F.col(weight) > limit // 2
    before = Window.partitionBy(shard, part, large_row).orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    page = F.floor(F.coalesce(F.sum(weight).over(before), F.lit(0)) / max(limit // 2, 1))
    suffix = F.when(large_row, F.concat(F.lit("r"), F.col(number))).otherwise(F.concat(F.lit("p"), page))
    return within.union(deeper).union(numbered.select(*clean.columns, F.concat_ws("-", name, F.col(part), suffix).alias(into)))


def write_shards(df: DataFrame, path: str, shard: str = "shard") -> DataFrame:
    """Write one folder per shard under ``path``, and read them back as one table.

    There are as many tasks as shards, so what one task holds does not grow with the table.
    """
    name = F.col(f"`{shard}`")
    shards = df.select(name).distinct().count()
    df.repartition(max(shards, 1), name).write.partitionBy(shard).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
