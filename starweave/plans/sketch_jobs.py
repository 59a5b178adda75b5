"""Bounded-memory summaries of the source order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sketches
from ..sources.files import read_table


def approx_distinct_customers_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per order date."""
    orders = read_table(spark, base_dir, "src_orders")
    return sketches.approx_distinct_by(orders, "order_date", "customer_id")


def order_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per month."""
    orders = read_table(spark, base_dir, "src_orders").where(F.col("order_date").isNotNull())
    q = sketches.approx_quantiles_by(orders, F.date_format("order_date", "yyyy-MM"),
                                     "total_amount")
    return q.select(F.col("g").alias("month"), "q", "value")


def heavy_hitter_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers holding at least one percent of all orders."""
    return sketches.heavy_hitters(read_table(spark, base_dir, "src_orders"), "customer_id", 0.01)
