"""Dense, ordered surrogate keys computed without a single-partition window.

``row_number() OVER (ORDER BY ...)`` without ``PARTITION BY`` moves every row
to one task, which does not survive a dimension that grows with the facts
(one row per order).  Instead the rows are range-partitioned on the sort key,
sorted inside each partition and pinned with a reliable checkpoint, so that
partition contents are fixed.  Each row's position inside its partition plus
the sizes of all earlier partitions gives its global row number.  Only one
count per partition crosses to the small offsets table, whose size is bounded
by the number of partitions.  Ranks and equal-sized buckets (``rank`` and
``ntile`` over a whole table) are derived from these positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caddie.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def _sort_keys(order_cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order_cols]


def ordered_positions(
    df: DataFrame,
    sort_keys: list[Column],
    position_col: str,
    total_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Prefix ``df`` with ``position_col`` numbering its rows 1..n in the order of ``sort_keys``.

    ``sort_keys`` are sort expressions such as ``F.desc_nulls_last("revenue")``;
    they should order the rows totally for the numbering to be reproducible.
    With ``total_col`` every row also carries n, the number of rows, taken from
    the per-partition counts rather than from a second pass over the data.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pinned = df.repartitionByRange(parts, *sort_keys).sortWithinPartitions(*sort_keys).checkpoint(eager=True)

    mid = F.monotonically_increasing_id()
    located = pinned.select(
        F.shiftrightunsigned(mid, _POSITION_BITS).alias("_part"),
        mid.bitwiseAND((1 << _POSITION_BITS) - 1).alias("_pos"),
        *[F.col(c) for c in df.columns],
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    extra = [F.col("_total").cast("bigint").alias(total_col)] if total_col else []
    return located.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(position_col),
        *extra,
        *[F.col(c) for c in df.columns],
    )


def dense_ordered_ids(
    df: DataFrame,
    order_cols: list[str],
    id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Prefix ``df`` with ``id_col`` numbering its rows 1..n in ascending order of ``order_cols``.

    Text sorts in binary (code point) order and NULLs sort last.  The columns
    should order the rows totally (a distinct table sorted on all its
    columns does); then the ids do not depend on how the input was partitioned.
    """
    return ordered_positions(df, _sort_keys(order_cols), id_col, num_partitions=num_partitions)
