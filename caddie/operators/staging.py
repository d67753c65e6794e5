"""Staging: sales ids, high-water-mark selection and upserts by key.

Staging keeps every raw line and prefixes it with ``sales_id``; it never
cleans or deduplicates.  Incremental loads select rows stamped after the
latest load already staged and merge them by ``sales_id``: a batch replaces
every staged row sharing one of its ids and inserts all its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caddie.functions import sales_id
from caddie.schema import LOAD_TS, RAW_NAMES, SALES_ID


def stage_sales(raw: DataFrame) -> DataFrame:
    """Every raw line, repeats kept, prefixed with its ``sales_id``."""
    return raw.select(sales_id().alias(SALES_ID), *RAW_NAMES, LOAD_TS)


def new_rows(source: DataFrame, target: DataFrame, ts_col: str = LOAD_TS) -> DataFrame:
    """Rows of ``source`` stamped strictly after the latest load of ``target``.

    The latest load is one value, looked up first, so that the comparison
    reaches the file scan.  With an empty target (the first run) every row is
    kept, unstamped ones included; otherwise unstamped rows never qualify.
    """
    mark = target.agg(F.max(ts_col).cast("string")).first()[0]
    return rows_after(source, mark, ts_col)


def rows_after(source: DataFrame, mark: str | None, ts_col: str = LOAD_TS) -> DataFrame:
    """Rows of ``source`` stamped strictly after ``mark``; all rows without a mark."""
    return source if mark is None else source.where(F.col(ts_col) > F.lit(mark).cast("timestamp_ntz"))


def upsert(target: DataFrame, batch: DataFrame, key: str = SALES_ID) -> DataFrame:
    """Target rows whose key the batch does not hold, plus every batch row.

    A NULL key never matches, so such target rows stay.  Repeated rows of the
    batch are all kept.  Rows without a key are added by every application; the
    staging table therefore skips a batch that it has just applied.
    The anti join shuffles on the key; adaptive execution splits a hot key.
    """
    batch_keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    kept = target.join(batch_keys, key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def latest_rows_per_key(staged: DataFrame, key: str = SALES_ID, ts_col: str = LOAD_TS) -> DataFrame:
    """The state left by applying stamped batches in increasing stamp order.

    For each non-NULL key, all rows carrying that key's greatest stamp; plus
    every row with a NULL key.  Unstamped rows are dropped.  Applying batches
    one at a time with :func:`upsert` gives the same rows, so any number of
    pending batches can be merged in one pass.

    The greatest stamp per key comes from a partially aggregated ``groupBy``
    and is joined back on (key, stamp), so a key holding many rows does not
    funnel them through one window task.
    """
    stamped = staged.where(F.col(ts_col).isNotNull())
    keyed = stamped.where(F.col(key).isNotNull())
    latest = keyed.groupBy(key).agg(F.max(ts_col).alias(ts_col))
    winners = keyed.join(latest, [key, ts_col], "left_semi")
    return winners.unionByName(stamped.where(F.col(key).isNull())).select(*staged.columns)


def resent_keys(staged: DataFrame, key: str = SALES_ID, ts_col: str = LOAD_TS) -> DataFrame:
    """The keys that came with more than one stamp, with their greatest one."""
    stamps = staged.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(ts_col).alias(ts_col), F.min(ts_col).alias("first"))
    return stamps.where(F.col("first") < F.col(ts_col)).drop("first")


def without_outdated(staged: DataFrame, resent: DataFrame, key: str = SALES_ID, ts_col: str = LOAD_TS) -> DataFrame:
    """What :func:`latest_rows_per_key` gives, if ``resent`` holds few enough :func:`resent_keys` to send to every task.

    The rows themselves are then not shuffled.
    """
    newer = F.broadcast(resent.select(F.col(key).alias("_key"), F.col(ts_col).alias("_latest")))
    outdated = (F.col(key) == F.col("_key")) & (F.col(ts_col) < F.col("_latest"))
    return staged.where(F.col(ts_col).isNotNull()).join(newer, outdated, "left_anti")
