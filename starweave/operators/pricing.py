"""Pricing orders from the product table and reconciling stored prices and totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import order_total


@dataclass
class PricedOrders:
    priced: DataFrame
    errors: DataFrame


def price_orders(orders: DataFrame, products: DataFrame) -> PricedOrders:
    """Set each order's unit price to its product's price and recompute the total.

    Orders with a NULL or unknown product are not priced; they come back in ``errors``. The
    product side is read for two columns only; the join is many-to-one on a unique key.
    """
    prices = products.select("product_id", F.col("price").alias("_price"))
    matched = orders.join(prices, "product_id", "inner")
    priced = matched.select(
        "order_id", "product_id", "quantity", F.col("_price").alias("unit_price"),
        F.col("unit_price").alias("old_unit_price"),
        order_total(F.col("_price"), F.col("quantity")).alias("total_amount"))
    errors = (orders.join(prices, "product_id", "left_anti")
              .select("order_id", "product_id",
                      F.when(F.col("product_id").isNull(), F.lit("null_product"))
                      .otherwise(F.lit("unknown_product")).alias("error")))
    return PricedOrders(priced, errors)


def price_gaps(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders of a known product whose unit price or total disagree, with exact gaps."""
    prices = products.select("product_id", F.col("price").alias("_price"))
    gaps = orders.join(prices, "product_id", "inner").select(
        "order_id", "product_id",
        (F.col("unit_price") - F.col("_price")).cast("decimal(11,2)").alias("price_gap"),
        (F.col("total_amount") - F.col("unit_price") * F.col("quantity"))
        .cast("decimal(22,2)").alias("total_gap"))
    return gaps.where(_nonzero("price_gap") | _nonzero("total_gap"))


def _nonzero(c: str):
    return F.col(c).isNotNull() & (F.col(c) != 0)
