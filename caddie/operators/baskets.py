"""Market-basket questions: basket sizes, supports and association rules.

A basket is the set of products sharing an order id.  With

* ``N``      - distinct non-NULL order ids among the facts,
* ``n(X)``   - distinct orders holding a fact of label X,
* ``n(X,Y)`` - distinct orders holding both,

support is ``100 n(X) / N``, confidence of X => Y is ``100 n(X,Y) / n(X)`` and
lift is confidence over the support of Y.  Every rate is rounded half up to
two decimals and every threshold is strict on the rounded value
(:mod:`caddie.functions.ratios`).

All rule queries share one narrow table, one row per (order, label) with the
label's line count and the lowest and highest product id it has in the order.
Lines are first counted per (order, product) with a map-side partial
aggregation, so a hot order or product is already collapsed before any
shuffle, and labels travel as integer keys until the last projection.

Label pairs follow the product ids: two facts with product ids p < q make the
pair (label(p), label(q)).  For two different labels of one order that pair
exists exactly when the lowest id of the first is below the highest id of the
second, and a label pairs with itself when the order holds two of its
products.  Pairs are therefore formed between the distinct labels of an order
(never between its lines) by a self-join on the order id, and counted with a
partial aggregation before the shuffle on the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caddie.functions import half_up_mean, lift_from_percents, percent_of_counts
from caddie.operators.revenue import attach_attributes
from caddie.operators.star import Star

# ----------------------------------------------------------------------------
# Basket sizes


def basket_size(star: Star) -> DataFrame:
    """(order_number, product_count): distinct products per order, largest first.

    Two brands of one label count twice, repeated lines once.
    """
    per_order = star.fact_sales.groupBy("order_id").agg(
        F.count_distinct("product_id").alias("product_count")
    )
    named = attach_attributes(per_order, star, ["order_number"])
    return named.select("order_number", "product_count").orderBy(
        F.desc("product_count"), F.asc_nulls_last("order_number")
    )


def basket_size_avg(star: Star) -> DataFrame:
    """One row: the mean basket size over all orders, not rounded."""
    return basket_size(star).agg(F.avg("product_count").alias("avg_product_count"))


def basket_size_by_month(star: Star) -> DataFrame:
    """(order_number, month, product_count); an order delivered over two months appears twice."""
    dated = attach_attributes(star.fact_sales.select("order_id", "delivery_date", "product_id"), star, ["month"])
    per_order_month = dated.groupBy("order_id", "month").agg(
        F.count_distinct("product_id").alias("product_count")
    )
    named = attach_attributes(per_order_month, star, ["order_number"])
    return named.select("order_number", "month", "product_count").orderBy(
        F.desc("product_count"), F.asc_nulls_last("order_number"), F.asc_nulls_last("month")
    )


def basket_size_avg_by_month(star: Star) -> DataFrame:
    """(month, avg_product_count): mean basket size per delivery month, rounded half up."""
    df = basket_size_by_month(star).groupBy("month").agg(
        half_up_mean(F.sum("product_count"), F.count(F.lit(1))).alias("avg_product_count")
    )
    return df.orderBy(F.desc_nulls_last("avg_product_count"), F.asc_nulls_last("month"))


def basket_size_quantiles(
    star: Star, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """(probability, product_count): approximate basket-size percentiles.

    ``percentile_approx`` keeps a bounded sketch per partition; the rank error
    is at most ``1 / accuracy`` of the number of orders.
    """
    sizes = basket_size(star)
    probs = [float(p) for p in probabilities]
    sketch = sizes.agg(
        F.percentile_approx("product_count", probs, accuracy).alias("_values")
    )
    return sketch.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"), F.col("_values").alias("product_count"))).alias("_z")
    ).select(
        F.col("_z.probability").alias("probability"),
        F.col("_z.product_count").cast("bigint").alias("product_count"),
    )


# ----------------------------------------------------------------------------
# Supports


def order_count(star: Star) -> DataFrame:
    """One row, ``orders``: distinct non-NULL order ids among the facts (N)."""
    return star.fact_sales.agg(F.count_distinct("order_id").alias("orders"))


def _fact_labels(star: Star) -> DataFrame:
    """(order_id, product_id, product_label) of every fact; NULL label when no product matched."""
    facts = star.fact_sales.select("order_id", "product_id")
    return attach_attributes(facts, star, ["product_label"])


def product_support(star: Star) -> DataFrame:
    """(product_label, orders, support): n(X) and its share of all orders, highest first."""
    n_orders = order_count(star).scalar()
    pairs = _fact_labels(star).select("order_id", "product_label").distinct()
    df = pairs.groupBy("product_label").agg(F.count("order_id").alias("orders"))
    df = df.withColumn("support", percent_of_counts("orders", n_orders))
    return df.orderBy(F.desc_nulls_last("support"), F.asc_nulls_last("product_label"))


def approx_label_orders(star: Star, rsd: float = 0.01) -> DataFrame:
    """(product_label, orders, support) with n(X) estimated by HyperLogLog++ and exact N.

    ``rsd`` is the relative standard deviation of each estimate.
    """
    n_orders = order_count(star).scalar()
    df = _fact_labels(star).groupBy("product_label").agg(
        F.approx_count_distinct("order_id", rsd).alias("orders")
    )
    df = df.withColumn("support", percent_of_counts("orders", n_orders))
    return df.orderBy(F.desc_nulls_last("support"), F.asc_nulls_last("product_label"))


# ----------------------------------------------------------------------------
# Order-label table shared by the rule queries


def label_keys(star: Star) -> DataFrame:
    """(product_id, label_key, product_label): each product with an integer key of its label.

    The key is the lowest product id carrying the label (NULL labels form one group).
    """
    products = star.dim_product.select("product_id", "product_label")
    return products.withColumn(
        "label_key", F.min("product_id").over(Window.partitionBy("product_label"))
    )


def order_labels(star: Star) -> DataFrame:
    """(order_id, label_key, lines, products, low_id, high_id) per order and label.

    Facts without an order or product id take no part.
    """
    per_product = (
        star.fact_sales.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    keyed = per_product.join(label_keys(star).select("product_id", "label_key"), "product_id")
    return keyed.groupBy("order_id", "label_key").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("products"),
        F.min("product_id").alias("low_id"),
        F.max("product_id").alias("high_id"),
    )


def label_names(star: Star) -> DataFrame:
    """(label_key, product_label): one row per label."""
    return label_keys(star).select("label_key", "product_label").distinct()


def _name(df: DataFrame, star: Star, key: str, name: str) -> DataFrame:
    names = label_names(star).select(F.col("label_key").alias(key), F.col("product_label").alias(name))
    return df.join(names, key, "left")


# ----------------------------------------------------------------------------
# Rules with one anchor label


def anchor_rules(star: Star, anchor: str) -> DataFrame:
    """(product_label, cooccurrences, lines, anchor_orders) for every label Y bought with ``anchor``.

    ``cooccurrences`` counts anchor orders holding Y, ``lines`` the facts of Y
    in them, ``anchor_orders`` is n(anchor).  Y is never NULL nor the anchor.
    """
    keys = label_keys(star)
    anchor_keys = keys.where(F.col("product_label") == F.lit(anchor)).select("label_key").distinct()
    table = order_labels(star)
    anchor_orders = table.join(anchor_keys, "label_key", "left_semi").select("order_id")
    n_anchor = anchor_orders.agg(F.count(F.lit(1))).scalar()
    others = table.join(anchor_keys, "label_key", "left_anti")
    in_anchor_orders = others.join(anchor_orders, "order_id", "left_semi")
    per_label = in_anchor_orders.groupBy("label_key").agg(
        F.count(F.lit(1)).alias("cooccurrences"), F.sum("lines").cast("bigint").alias("lines")
    )
    named = _name(per_label, star, "label_key", "product_label").where(F.col("product_label").isNotNull())
    return named.select("product_label", "cooccurrences", "lines", n_anchor.alias("anchor_orders"))


def anchor_cooccurrence(star: Star, anchor: str) -> DataFrame:
    """(product_label, cooccurrences): anchor orders holding each other label, most first."""
    df = anchor_rules(star, anchor).select("product_label", "cooccurrences")
    return df.orderBy(F.desc("cooccurrences"), F.asc_nulls_last("product_label"))


def anchor_support(star: Star, anchor: str, min_support: float = 20) -> DataFrame:
    """(product_label, cooccurrences, support): joint support of anchor and Y above ``min_support``."""
    n_orders = order_count(star).scalar()
    df = anchor_rules(star, anchor).select(
        "product_label", "cooccurrences", percent_of_counts("cooccurrences", n_orders).alias("support")
    )
    return df.where(F.col("support") > F.lit(min_support)).orderBy(
        F.desc("support"), F.asc_nulls_last("product_label")
    )


def anchor_confidence(
    star: Star, anchor: str, min_confidence: float = 50, count: str = "lines"
) -> DataFrame:
    """(product_label, cooccurrences, confidence) of anchor => Y above ``min_confidence``.

    ``count='lines'`` divides Y's fact lines in anchor orders by n(anchor), so
    repeated lines and brands all count and confidence can pass 100;
    ``count='orders'`` divides the orders holding Y, the textbook definition.
    """
    numerator = {"lines": "lines", "orders": "cooccurrences"}[count]
    df = anchor_rules(star, anchor).select(
        "product_label",
        "cooccurrences",
        percent_of_counts(numerator, "anchor_orders").alias("confidence"),
    )
    return df.where(F.col("confidence") > F.lit(min_confidence)).orderBy(
        F.desc("confidence"), F.asc_nulls_last("product_label")
    )


def anchor_lift(
    star: Star,
    anchor: str,
    min_item_support: float = 20,
    min_confidence: float = 50,
    min_lift: float = 1,
) -> DataFrame:
    """(product_label, lines, support, confidence, lift) of anchor => Y, highest lift first.

    Support is Y's own support; lift divides the two rounded percentages.
    A support of 0.00 gives no lift and drops the rule.
    """
    supports = product_support(star).select("product_label", "support")
    rules = anchor_rules(star, anchor).join(supports, "product_label")
    df = rules.select(
        "product_label",
        "lines",
        "support",
        percent_of_counts("lines", "anchor_orders").alias("confidence"),
    ).withColumn("lift", lift_from_percents("confidence", "support"))
    kept = (
        (F.col("support") > F.lit(min_item_support))
        & (F.col("confidence") > F.lit(min_confidence))
        & (F.col("lift") > F.lit(min_lift))
    )
    return df.where(kept).orderBy(F.desc("lift"), F.asc_nulls_last("product_label"))


def anchor_lift_all_labels(
    star: Star, min_item_support: float = 20, min_confidence: float = 50, min_lift: float = 1
) -> DataFrame:
    """:func:`anchor_lift` for every non-NULL label as anchor at once.

    Each order's distinct labels are joined with each other on the order id,
    so the work grows with the square of distinct labels per order, not of lines.
    Only labels above ``min_item_support`` can be a consequent, so the Y side
    holds those labels alone.
    """
    table = order_labels(star).select("order_id", "label_key", "lines")
    anchors_per_key = table.groupBy("label_key").agg(F.count(F.lit(1)).alias("anchor_orders"))
    consequents = _restricted(table, frequent_label_keys(star, min_item_support))
    a, b = table.alias("a"), consequents.alias("b")
    pairs = a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.label_key") != F.col("b.label_key")))
    per_pair = pairs.groupBy(F.col("a.label_key").alias("anchor_key"), F.col("b.label_key").alias("label_key")).agg(
        F.sum("b.lines").cast("bigint").alias("lines")
    )
    supports = product_support(star).select("product_label", "support")
    df = (
        per_pair.join(anchors_per_key.withColumnRenamed("label_key", "anchor_key"), "anchor_key")
        .transform(lambda d: _name(d, star, "anchor_key", "anchor"))
        .transform(lambda d: _name(d, star, "label_key", "product_label"))
        .where(F.col("anchor").isNotNull() & F.col("product_label").isNotNull())
        .join(supports, "product_label")
    )
    scored = df.select(
        "anchor",
        "product_label",
        "lines",
        "support",
        percent_of_counts("lines", "anchor_orders").alias("confidence"),
    ).withColumn("lift", lift_from_percents("confidence", "support"))
    kept = (
        (F.col("support") > F.lit(min_item_support))
        & (F.col("confidence") > F.lit(min_confidence))
        & (F.col("lift") > F.lit(min_lift))
    )
    return scored.where(kept).orderBy(
        F.asc_nulls_last("anchor"), F.desc("lift"), F.asc_nulls_last("product_label")
    )


# ----------------------------------------------------------------------------
# Pair rules


def frequent_label_keys(star: Star, min_support: float) -> DataFrame:
    """(label_key) of the labels whose rounded support exceeds ``min_support``.

    A pair is never in more orders than either of its labels and rounding
    keeps that order, so a pair or rule whose support must exceed a threshold
    can only involve such labels.  Their number is bounded by the mean number
    of labels per order times 100 / ``min_support``, whatever the data size.
    """
    frequent = product_support(star).where(F.col("support") > F.lit(min_support)).select(
        F.col("product_label").alias("_label")
    )
    names = label_names(star)
    return names.join(frequent, names["product_label"].eqNullSafe(frequent["_label"]), "left_semi").select(
        "label_key"
    )


def _restricted(table: DataFrame, keys: DataFrame | None) -> DataFrame:
    return table if keys is None else table.join(keys, "label_key", "left_semi")


def pair_counts(
    star: Star,
    self_pairs: bool = True,
    x_keys: DataFrame | None = None,
    y_keys: DataFrame | None = None,
    min_confidence: float | None = None,
) -> DataFrame:
    """(x_key, y_key, cooccurrences): orders holding each label pair formed by product ids p < q.

    ``x_keys`` and ``y_keys`` restrict the labels allowed on each side; they are
    applied to the order-label table before the self-join, so pairs that
    cannot qualify are never formed.  With ``min_confidence`` only pairs whose
    rule X => Y can exceed it are counted: n(X,Y) is at most n(Y), so the
    rounded share pct(n(Y), n(X)) must already exceed it.  That test is a
    condition of the self-join, so failing pairs never reach the aggregation.
    """
    table = order_labels(star)
    a_side, b_side = _restricted(table, x_keys), _restricted(table, y_keys)
    condition = (
        (F.col("a.order_id") == F.col("b.order_id"))
        & (F.col("a.label_key") != F.col("b.label_key"))
        & (F.col("a.low_id") < F.col("b.high_id"))
    )
    if min_confidence is not None:
        counts = label_order_counts(star).select("label_key", F.col("orders").alias("label_orders"))
        a_side, b_side = a_side.join(counts, "label_key"), b_side.join(counts, "label_key")
        condition = condition & (
            percent_of_counts(F.col("b.label_orders"), F.col("a.label_orders")) > F.lit(min_confidence)
        )
    a, b = a_side.alias("a"), b_side.alias("b")
    cross_label = a.join(b, condition).groupBy(
        F.col("a.label_key").alias("x_key"), F.col("b.label_key").alias("y_key")
    ).agg(F.count(F.lit(1)).alias("cooccurrences"))
    if not self_pairs:
        return cross_label
    same_label = (
        _restricted(_restricted(table, x_keys), y_keys)
        .where(F.col("products") >= 2)
        .groupBy("label_key")
        .agg(F.count(F.lit(1)).alias("cooccurrences"))
        .select(F.col("label_key").alias("x_key"), F.col("label_key").alias("y_key"), "cooccurrences")
    )
    if min_confidence is not None:
        # A label paired with itself has a confidence of at most 100.
        same_label = same_label.where(F.lit(100) > F.lit(min_confidence))
    return cross_label.unionByName(same_label)


def _pair_label(x: str = "label_x", y: str = "label_y") -> F.Column:
    return F.concat(F.lit("("), F.col(x), F.lit(", "), F.col(y), F.lit(")"))


def label_pairs(
    star: Star,
    self_pairs: bool = True,
    x_keys: DataFrame | None = None,
    y_keys: DataFrame | None = None,
    min_confidence: float | None = None,
) -> DataFrame:
    """(label_x, label_y, pair, cooccurrences) of every label pair, optionally restricted as in :func:`pair_counts`."""
    counts = pair_counts(star, self_pairs, x_keys, y_keys, min_confidence)
    named = _name(_name(counts, star, "x_key", "label_x"), star, "y_key", "label_y")
    return named.select("label_x", "label_y", _pair_label().alias("pair"), "cooccurrences")


def label_order_counts(star: Star) -> DataFrame:
    """(label_key, orders): orders of the order-label table holding each label."""
    return order_labels(star).groupBy("label_key").agg(F.count(F.lit(1)).alias("orders"))


def top_pairs(star: Star, k: int = 10, probe_labels: int | None = None) -> DataFrame:
    """The k pairs bought together in the most orders; ties by label_x, then label_y.

    Exact in two passes.  The pairs among the ``probe_labels`` most-bought
    labels are real pairs, so the k-th highest count c among them is a lower
    bound on the k-th highest count overall.  A pair is in no more orders than
    either label, so every pair that can still rank in the top k has both
    labels in at least c orders: only those labels are paired in the second
    pass.  When the probe finds fewer than k pairs, every label is paired.
    """
    order = [F.desc("cooccurrences"), F.asc_nulls_last("label_x"), F.asc_nulls_last("label_y")]
    if k <= 0:
        return label_pairs(star).limit(0)
    counts = label_order_counts(star)
    probe = counts.orderBy(F.desc("orders"), "label_key").limit(probe_labels or max(4 * k, 64)).select("label_key")
    found = pair_counts(star, x_keys=probe, y_keys=probe).orderBy(F.desc("cooccurrences")).limit(k)
    bound = found.agg(F.when(F.count("*") == k, F.min("cooccurrences")).otherwise(0)).scalar()
    keys = counts.where(F.col("orders") >= bound).select("label_key")
    return label_pairs(star, x_keys=keys, y_keys=keys).orderBy(*order).limit(k)


def pair_support(star: Star, min_support: float = 20) -> DataFrame:
    """(label_x, label_y, pair, cooccurrences, support) above ``min_support``, highest first."""
    n_orders = order_count(star).scalar()
    frequent = frequent_label_keys(star, min_support)
    df = label_pairs(star, x_keys=frequent, y_keys=frequent).withColumn(
        "support", percent_of_counts("cooccurrences", n_orders)
    )
    return df.where(F.col("support") > F.lit(min_support)).orderBy(
        F.desc("support"), F.asc_nulls_last("label_x"), F.asc_nulls_last("label_y")
    )


def label_supports(star: Star) -> DataFrame:
    """(label_key, label, orders, support): one row per label, with the measures of :func:`product_support`."""
    names, supports = label_names(star), product_support(star).withColumnRenamed("product_label", "label")
    return names.join(supports, names["product_label"].eqNullSafe(supports["label"]), "left").select(
        "label_key", F.col("product_label").alias("label"), "orders", "support"
    )


def _scored_pairs(counts: DataFrame, star: Star) -> DataFrame:
    """Pairs from :func:`pair_counts` with ``label``, ``orders`` and ``support`` of both sides, joined on the label keys."""
    for side in "xy":
        named = label_supports(star).select(
            F.col("label_key").alias(f"{side}_key"), *(F.col(c).alias(f"{c}_{side}") for c in ("label", "orders", "support"))
        )
        counts = counts.join(named, f"{side}_key", "left")
    return counts


def _rules(star: Star, y_keys: DataFrame | None = None, min_confidence: float | None = None) -> DataFrame:
    pairs = _scored_pairs(pair_counts(star, y_keys=y_keys, min_confidence=min_confidence), star)
    return pairs.select("*", _pair_label().alias("pair"), percent_of_counts("cooccurrences", "orders_x").alias("confidence"))


def pair_confidence(star: Star, min_confidence: float = 80) -> DataFrame:
    """One-directional rules X => Y (X the lower product id) above ``min_confidence``, lowest first.

    Pairs whose Y is in too few orders for the threshold are skipped while
    pairing (see :func:`pair_counts`).
    """
    df = _rules(star, min_confidence=min_confidence).select(
        "label_x", "label_y", "pair", "cooccurrences", "orders_x", "confidence"
    )
    return df.where(F.col("confidence") > F.lit(min_confidence)).orderBy(
        F.asc("confidence"), F.asc_nulls_last("label_x"), F.asc_nulls_last("label_y")
    )


def pair_lift(
    star: Star, min_item_support: float = 20, min_confidence: float = 80, min_lift: float = 1
) -> DataFrame:
    """Rules X => Y with Y's support and the lift, filtered on all three, highest lift first.

    Only labels above ``min_item_support`` can be a consequent, so pairs are
    formed with those labels alone on the Y side.
    """
    frequent = frequent_label_keys(star, min_item_support)
    df = _rules(star, y_keys=frequent, min_confidence=min_confidence).withColumn(
        "lift", lift_from_percents("confidence", "support_y")
    )
    kept = (
        (F.col("support_y") > F.lit(min_item_support))
        & (F.col("confidence") > F.lit(min_confidence))
        & (F.col("lift") > F.lit(min_lift))
    )
    return (
        df.where(kept)
        .select("label_x", "label_y", "pair", "cooccurrences", "orders_x", "confidence", "support_y", "lift")
        .orderBy(F.desc("lift"), F.asc_nulls_last("label_x"), F.asc_nulls_last("label_y"))
    )


def pair_rules_both_directions(
    star: Star, min_item_support: float = 20, min_confidence: float = 80, min_lift: float = 1
) -> DataFrame:
    """Rules X => Y and Y => X for every pair of two different labels, with all three measures.

    A rule needs a consequent above ``min_item_support``, so only pairs with
    at least one such label are formed: those whose Y side is frequent, and
    those whose X side is frequent and Y side is not.
    """
    frequent = frequent_label_keys(star, min_item_support)
    infrequent = label_names(star).select("label_key").join(frequent, "label_key", "left_anti")
    counts = pair_counts(star, self_pairs=False, y_keys=frequent).unionByName(
        pair_counts(star, self_pairs=False, x_keys=frequent, y_keys=infrequent)
    )
    pairs = _scored_pairs(counts, star).where(~F.col("label_x").eqNullSafe(F.col("label_y")))

    def directed(a: str, c: str) -> DataFrame:
        return pairs.select(
            F.col(f"label_{a}").alias("antecedent"), F.col(f"label_{c}").alias("consequent"), "cooccurrences",
            F.col(f"orders_{a}").alias("orders_a"), F.col(f"support_{c}").alias("support_c"),
        )

    rules = directed("x", "y").unionByName(directed("y", "x"))
    scored = rules.select(
        "antecedent",
        "consequent",
        "cooccurrences",
        percent_of_counts("cooccurrences", "orders_a").alias("confidence"),
        F.col("support_c").alias("support_consequent"),
    ).withColumn("lift", lift_from_percents("confidence", "support_consequent"))
    kept = (
        (F.col("support_consequent") > F.lit(min_item_support))
        & (F.col("confidence") > F.lit(min_confidence))
        & (F.col("lift") > F.lit(min_lift))
    )
    return scored.where(kept).orderBy(
        F.desc("lift"), F.asc_nulls_last("antecedent"), F.asc_nulls_last("consequent")
    )
