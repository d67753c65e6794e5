"""Forecast of how much of each product a store will order in the next four weeks.

Most products sell a few pieces a month in a store, so the last four weeks say
little about the next: the forecast is a mean over all past four-week periods,
in which older ones weigh less.  How much less is learned from the same past,
by forecasting its latest periods from those before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caddie.session import new_work_dir

PERIOD_DAYS = 28
# Weight of a period relative to the one after it; 1 is the plain mean.
DECAYS = (0.5, 0.7, 0.8, 0.9, 0.95, 0.98, 1.0)
# Latest periods that the choice of the weight is tried on.
TRIALS = 6
KEY = ["store_name", "product_label"]


def _weighted_mean(decay: float, skipped: int, periods: int) -> Column:
    """Mean quantity of the periods from number ``skipped`` back, for a history of ``periods``."""
    ages = max(periods - skipped, 1)
    total = float(ages) if decay == 1 else (1 - decay**ages) / (1 - decay)
    weight = F.pow(F.lit(decay), F.col("period") - skipped)
    return F.sum(F.when(F.col("period") >= skipped, F.col("quantity") * weight).otherwise(0.0)) / total


def learn_decay(history: DataFrame, periods: int) -> float:
    """The weight of :data:`DECAYS` that forecasts the latest periods with the least squared error."""
    trials = range(1, min(TRIALS, periods - 1) + 1)
    if not trials:
        return 1.0
    actual = lambda n: F.sum(F.when(F.col("period") == n - 1, F.col("quantity")).otherwise(0))
    tried = history.groupBy(*KEY).agg(
        *(F.pow(_weighted_mean(d, n, periods) - actual(n), 2).alias(f"e{i}_{n}") for i, d in enumerate(DECAYS) for n in trials)
    )
    errors = tried.agg(*(sum((F.sum(f"e{i}_{n}") for n in trials), F.lit(0.0)) for i in range(len(DECAYS)))).first()
    return DECAYS[min(range(len(DECAYS)), key=lambda i: errors[i])]


def store_demand(facts: DataFrame, start: str) -> DataFrame:
    """(store_name, product_label, expected_quantity, actual_quantity) for the four weeks from ``start``.

    One row per store and label ordered before ``start``.  The forecast uses
    only lines ordered before; what was then ordered stands beside it, 0 if
    nothing was.
    """
    day = F.lit(start).cast("date")
    known = facts.where(F.col("order_date").isNotNull() & F.col("store_name").isNotNull() & F.col("product_label").isNotNull())
    # Number 0 ends the day before ``start``, and -1 is the period to forecast.
    period = F.floor((F.datediff(day, "order_date") - 1) / PERIOD_DAYS).cast("int").alias("period")
    path = new_work_dir(facts.sparkSession, "demand")
    # At most one row per store, label and four weeks goes on from here.
    known.groupBy(*KEY, period).agg(F.coalesce(F.sum("quantity_ordered"), F.lit(0)).alias("quantity")).write.parquet(path)
    demand = facts.sparkSession.read.parquet(path)
    history = demand.where("period >= 0")
    periods = (history.agg(F.max("period")).first()[0] or 0) + 1
    expected = history.groupBy(*KEY).agg(
        F.greatest(_weighted_mean(learn_decay(history, periods), 0, periods), F.lit(0.0)).alias("expected_quantity")
    )
    actual = demand.where("period = -1").select(*KEY, F.col("quantity").alias("actual"))
    return expected.join(actual, KEY, "left").select(
        *KEY, "expected_quantity", F.coalesce("actual", F.lit(0)).cast("long").alias("actual_quantity")
    )
