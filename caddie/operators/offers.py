"""What to offer each customer next: labels often bought together with theirs.

A customer with many labels meets very many rules, most of which lead to
labels already bought.  So customers are not joined with single rules: each
label keeps its rules as one list, strongest first, and each customer a list
of what they bought.  Lists meet in tiles of bounded size, which give at most
``k`` offers per customer; the best of all tiles remain.  Labels travel as
numbers in the order of their text, so that ties are settled on numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caddie.functions import PERCENT_TYPE
from caddie.functions.ratios import percent_hundredths
from caddie.operators.surrogate import dense_ordered_ids
from caddie.session import new_work_dir

# Most bought labels, and most rules, that meet in one tile (a few dozen MB).
_TILE_BOUGHT, _TILE_RULES = 500_000, 4_000_000
# Rules of one customer that are looked at together.
_STEP = 2**14


def label_rules(baskets: DataFrame, labels: DataFrame, n_orders: int, min_orders: int) -> DataFrame:
    """(because, offers): per label its rules, as a list of (minus, label), strongest first.

    ``baskets`` holds each order's ``labels`` as ascending numbers, ``labels``
    the number of orders of each ``label``.  ``minus`` is the confidence in
    hundredths of a percent, negated.
    """
    first = baskets.select(F.posexplode("labels").alias("at", "x"), "labels")
    later = F.slice("labels", F.col("at") + 2, F.size("labels"))
    together = first.select("x", F.explode(later).alias("y")).groupBy("x", "y").agg(F.count("*").alias("both"))
    directions = F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))
    rules = together.where(F.col("both") >= min_orders).select("both", F.inline(directions))
    for side in "xy":
        rules = rules.join(labels.select(F.col("label").alias(side), F.col("orders").alias(f"n_{side}")), side)
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    better = rules.where(wide("both") * F.lit(n_orders).cast("decimal(19,0)") > wide("n_x") * wide("n_y"))
    rule = F.struct((-percent_hundredths("both", "n_x")).cast("short").alias("minus"), F.col("y").alias("label"))
    return better.groupBy(F.col("x").alias("because")).agg(F.sort_array(F.collect_list(rule)).alias("offers"))


def _best_of_tile(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function giving the ``k`` best offers that a tile's rules have for each of its customers."""

    def best(customers: pa.Table, rules: pa.Table) -> pa.Table:
        offers = rules["offers"].combine_chunks()
        minus, label = (offers.flatten().field(n).to_numpy() for n in ("minus", "label"))
        because = rules["because"].to_numpy()
        bought = customers["labels"].combine_chunks()
        ends, all_bought = np.cumsum(bought.value_lengths().to_numpy()), bought.flatten().to_numpy()
        n_labels = 1 + max((int(a.max()) for a in (label, because, all_bought) if len(a)), default=0)
        stops, starts = np.zeros(n_labels, np.int64), np.zeros(n_labels, np.int64)
        lengths = offers.value_lengths().to_numpy()
        stops[because] = np.cumsum(lengths)
        starts[because] = stops[because] - lengths
        has, none = np.zeros(n_labels, bool), np.empty(0, np.int64)
        rows, found = [], []
        for row, own in enumerate(np.split(all_bought, ends[:-1])):
            has[own] = True
            own = own[starts[own] < stops[own]]
            at, stop, left = starts[own], stops[own], np.full(len(own), k)
            top = np.stack([none, none, none])  # minus, label, because
            while len(own):
                # The next rules of each label; its first k that lead to something new are enough.
                n = np.minimum(stop - at, max(_STEP // len(own), k))
                source = np.repeat(np.arange(len(own)), n)
                place = np.arange(len(source)) + np.repeat(at - np.cumsum(n) + n, n)
                new = np.flatnonzero(~has[label[place]])
                source, place = source[new], place[new]
                nth = np.arange(len(source)) - np.searchsorted(source, source)
                place, of = place[nth < left[source]], source[nth < left[source]]
                top = np.concatenate([top, np.stack([minus[place], label[place], own[of]])], axis=1)
                top = top[:, np.lexsort((top[2], top[0], top[1]))]
                top = top[:, np.diff(top[1], prepend=-1) != 0]
                top = top[:, np.lexsort((top[1], top[0]))[:k]]
                left = left - np.bincount(of, minlength=len(own))
                at = at + n
                more = (at < stop) & (left > 0)
                if top.shape[1] == k:
                    more[more] = minus[at[more]] <= top[0, -1]
                own, at, stop, left = own[more], at[more], stop[more], left[more]
            has[all_bought[ends[row - 1] if row else 0 : ends[row]]] = False
            rows.append(np.full(top.shape[1], row))
            found.append(top)
        top = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
        who = customers["customer_email"].take(pa.array(np.concatenate(rows) if rows else none, pa.int64()))
        return pa.table({"customer_email": who, "minus": top[0], "label": top[1], "because": top[2]})

    return best


def customer_offers(lines: DataFrame, k: int = 5, min_orders: int = 10) -> DataFrame:
    """The ``k`` labels of highest confidence that each customer has not bought, with the label that speaks for them.

    A pair of labels is in no more orders than either label, so only labels of
    ``min_orders`` orders take part.
    """
    spark = lines.sparkSession
    root = new_work_dir(spark, "offers")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    bought = lines.where("order_number IS NOT NULL AND product_label IS NOT NULL")
    n_orders = bought.select("order_number").distinct().count()
    totals = bought.select("order_number", "product_label").distinct().groupBy("product_label").agg(F.count("*").alias("orders"))
    labels = kept(dense_ordered_ids(totals.where(F.col("orders") >= min_orders), ["product_label"], "label"), "labels")
    numbered = bought.select("order_number", F.lower("customer_email").alias("customer_email"), "product_label").join(
        labels.select("product_label", F.col("label").cast("int").alias("label")), "product_label"
    )
    bags = lambda key: numbered.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_set("label")).alias("labels"))
    counted = labels.select(F.col("label").cast("int").alias("label"), "orders")
    rules = kept(label_rules(bags("order_number"), counted, n_orders, min_orders), "rules")
    customers = kept(bags("customer_email"), "customers")

    n_tiles = lambda df, lists, most: -(-(df.agg(F.sum(F.size(lists))).first()[0] or 1) // most)
    down, across = n_tiles(customers, "labels", _TILE_BOUGHT), n_tiles(rules, "offers", _TILE_RULES)
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    tiles = customers.select(dealt("customer_email", down).alias("down"), every(across).alias("across"), "*").groupBy("down", "across")
    met = tiles.cogroup(rules.select(every(down).alias("down"), dealt("because", across).alias("across"), "*").groupBy("down", "across"))
    found = met.applyInArrow(_best_of_tile(k), "customer_email string, minus long, label long, because long")

    best = found.groupBy("customer_email", "label").agg(F.min(F.struct("minus", "because")).alias("best"))
    order = Window.partitionBy("customer_email").orderBy("best.minus", "label")
    first = best.withColumn("offer_rank", F.row_number().over(order)).where(F.col("offer_rank") <= k)
    named = lambda number, name: labels.select(F.col("label").alias(number), F.col("product_label").alias(name))
    return first.select("customer_email", "offer_rank", "label", "best.*").join(named("label", "product_label"), "label").join(
        named("because", "because_label"), "because"
    ).select(
        "customer_email",
        "offer_rank",
        "product_label",
        "because_label",
        (F.col("minus").cast("decimal(20,0)") * F.lit(Decimal("-0.01"))).cast(PERCENT_TYPE).alias("confidence"),
    )
