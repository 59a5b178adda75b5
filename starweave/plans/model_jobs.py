"""Model jobs over the stored warehouse tables of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.forecast import forecast_sales
from ..operators.risk import score_open_orders
from ..sources.files import read_table
from .params import STANDARD_AS_OF


def cancellation_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancellation risk of open orders, learned from delivered and cancelled ones.

    The model runs in a session of its own over the same Spark context: on Spark 4.1 the ML
    transformers cannot be shipped to executors from a session that has already used DataFrame
    observations (as the loads do), and a fresh session has none.
    """
    ml = spark.newSession()
    return score_open_orders(read_table(ml, base_dir, "wh_fact_orders"),
                             read_table(ml, base_dir, "wh_dim_customers"),
                             read_table(ml, base_dir, "wh_dim_products"))


def restock_forecast(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF) -> DataFrame:
    """Every product's stock against its expected sales of the next four weeks.

    ``shortage`` is what the stock falls short by, ``weeks_left`` how long it lasts. A missing or
    negative stock counts as none. Products never sold are expected to stay so.
    """
    sales = forecast_sales(read_table(spark, base_dir, "src_orders"), dt.date.fromisoformat(as_of))
    products = read_table(spark, base_dir, "src_products").select(
        "product_id", "product_name", "supplier_id",
        F.greatest(F.coalesce("stock_quantity", F.lit(0)), F.lit(0)).alias("stock"))
    expected = F.coalesce("forecast", F.lit(0.0))
    return products.join(sales, "product_id", "left").select(
        "product_id", "product_name", "supplier_id", "stock",
        F.coalesce("sold_last_weeks", F.lit(0)).alias("sold_last_weeks"),
        F.round(expected, 2).alias("forecast"),
        F.greatest(F.ceil(expected - F.col("stock")), F.lit(0)).alias("shortage"),
        F.when(expected > 0, F.round(4 * F.col("stock") / expected, 1)).alias("weeks_left"))
