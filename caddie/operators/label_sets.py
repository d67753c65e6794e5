"""Association rules from sets of labels of any size, for baskets that already hold several."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caddie.functions import lift_from_percents, percent_of_counts
from caddie.session import new_work_dir


def basket_offers(lines: DataFrame, min_orders: int = 10, min_support: float = 1, min_confidence: float = 50, min_lift: float = 1) -> DataFrame:
    """(antecedent, consequent, orders, support, confidence, lift) of rules from two or more labels to one more.

    An order counts once for each label that it holds.  Rules have at least
    ``min_orders`` orders; support, confidence and lift are rounded half up to
    two decimals and strictly above their thresholds.  The label sets frequent
    enough for that come from parallel FP-growth, with their exact counts.
    """
    bought = lines.where("order_number IS NOT NULL AND product_label IS NOT NULL")
    baskets = bought.groupBy("order_number").agg(F.collect_set("product_label").alias("items")).select("items")
    n_orders = baskets.count()
    # The least count whose rounded support is above the threshold.
    hundredths = int(round(100 * min_support)) + 1
    least = max(min_orders, -(-(2 * hundredths - 1) * n_orders // 20000), 1)
    if n_orders < least:
        least = n_orders + 1
    frequent = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(n_orders, 1)), minConfidence=1.0).fit(baskets).freqItemsets
    path = new_work_dir(lines.sparkSession, "label-sets")
    frequent.select(F.array_sort("items").alias("labels"), F.col("freq").alias("n")).where(F.col("n") >= least).write.parquet(path)
    sets = lines.sparkSession.read.parquet(path)
    rules = sets.where(F.size("labels") > 2).select("n", "labels", F.explode("labels").alias("consequent"))
    rules = rules.select(F.array_remove("labels", F.col("consequent")).alias("antecedent"), "consequent", F.col("n").alias("orders"))
    given = sets.select(F.col("labels").alias("antecedent"), F.col("n").alias("given"))
    single = sets.where(F.size("labels") == 1).select(F.get("labels", F.lit(0)).alias("consequent"), F.col("n").alias("own"))
    total = F.lit(n_orders)
    scored = rules.join(given, "antecedent").join(single, "consequent").select(
        "antecedent",
        "consequent",
        "orders",
        percent_of_counts("orders", total).alias("support"),
        percent_of_counts("orders", "given").alias("confidence"),
        percent_of_counts("own", total).alias("own"),
    )
    scored = scored.withColumn("lift", lift_from_percents("confidence", "own")).drop("own")
    return scored.where((F.col("support") > min_support) & (F.col("confidence") > min_confidence) & (F.col("lift") > min_lift))
