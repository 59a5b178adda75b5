"""Sales forecast by exponentially weighted averages of weekly sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import store

DECAYS = (0.5, 0.7, 0.8, 0.9, 0.95, 1.0)  # weight of a week relative to the week after it
WEEKS = 4
TRIALS = 9


def weekly_sales(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """``(product_id, age, units)``: units sold per product and week, ``age`` weeks before ``as_of``.

    Cancelled orders and quantities that are missing or not positive are no sales.
    """
    age = F.floor((F.datediff(F.lit(as_of), "order_date") - 1) / 7).cast("int")
    sold = F.col("quantity").isNotNull() & (F.col("quantity") > 0) & ~F.coalesce(
        F.lower(F.trim("status")).isin("cancelled", "canceled"), F.lit(False))
    return (orders.where(sold & F.col("product_id").isNotNull() & (F.col("order_date") < F.lit(as_of)))
            .groupBy("product_id", age.alias("age")).agg(F.sum("quantity").alias("units")))


def _level(decay: float) -> Column:
    """Weighted mean of weekly units since the first sale; weeks without sales count as zero."""
    weeks = F.max("age") + 1
    weight = weeks if decay == 1 else (1 - F.pow(F.lit(decay), weeks)) / (1 - decay)
    return F.sum(F.col("units") * F.pow(F.lit(decay), F.col("age"))) / weight


def choose_decay(weekly: DataFrame) -> float:
    """The decay that would have forecast past sales best, over all products together.

    Each of the last ``TRIALS`` four-week spans is forecast from the weeks before it. Errors are
    squared, as an absolute error favours the median, which is too low for sales that come in bursts,
    and divided by the product's plain average, as sales vary with their size.
    """
    trials = weekly.withColumn("trial", F.explode(F.array([F.lit(t) for t in range(1, TRIALS + 1)])))
    start = F.col("trial") * WEEKS
    key = ["product_id", "trial"]
    forecasts = (trials.where(F.col("age") >= start).withColumn("age", F.col("age") - start)
                 .groupBy(*key).agg(*[_level(d).alias(f"d{i}") for i, d in enumerate(DECAYS)]))
    actual = (trials.where((F.col("age") < start) & (F.col("age") >= start - WEEKS))
              .groupBy(*key).agg(F.sum("units").alias("sold")))
    plain = F.col(f"d{len(DECAYS) - 1}")
    errors = forecasts.join(actual, key, "left").agg(
        *[F.sum(F.pow(WEEKS * F.col(f"d{i}") - F.coalesce("sold", F.lit(0)), 2) / plain).alias(f"d{i}")
          for i in range(len(DECAYS))]).first()
    return min(zip((e if e is not None else 0.0 for e in errors), DECAYS))[1]


def forecast_sales(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """``(product_id, sold_last_weeks, forecast)``: units sold in the last four weeks, and expected
    in the next four, of every product ever sold."""
    weekly = store(weekly_sales(orders, as_of), "weekly-sales")
    decay = choose_decay(weekly)
    return weekly.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("age") < WEEKS, F.col("units"))), F.lit(0)).alias("sold_last_weeks"),
        (WEEKS * _level(decay)).alias("forecast"))
