"""Warehouse summaries over the order fact and the two dimensions.

Where a summary joins the fact to a dimension, the fact is first aggregated per dimension key and
only then joined: the join sees one row per key on both sides, so a customer or product holding a
large share of all orders cannot skew it, and the shuffle carries partial aggregates, not orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REVENUE = "decimal(20,2)"


def _revenue(c="total_amount"):
    return F.sum(c).cast(REVENUE)


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Orders, units and revenue per order date (NULL dates left out)."""
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 _revenue().alias("revenue")))


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Orders and revenue per stored product category (NULL category is one group)."""
    per_product = (fact.where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue")))
    joined = per_product.join(products.select("product_id", "category"), "product_id")
    return joined.groupBy("category").agg(F.sum("orders").cast("bigint").alias("orders"),
                                          _revenue("revenue").alias("revenue"))


def supplier_margins(products: DataFrame) -> DataFrame:
    """Products and the spread of stored margins per supplier."""
    return (products.where(F.col("supplier_id").isNotNull())
            .groupBy("supplier_id")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.avg(F.col("profit_margin").cast("double")).alias("avg_margin"),
                 F.min("profit_margin").alias("min_margin"),
                 F.max("profit_margin").alias("max_margin")))


def customer_orders(fact: DataFrame) -> DataFrame:
    """Per customer: order count, revenue, first and last order date."""
    return (fact.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def top_customers(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue; ties by customer id, NULL revenue last.

    Spark plans the ordered limit as a per-partition top-k followed by one small merge, so no
    global sort of all customers happens.
    """
    per_customer = customer_orders(fact).select("customer_id", "revenue", "orders")
    top = per_customer.orderBy(F.col("revenue").desc_nulls_last(),
                               F.col("customer_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc())))
    return ranked.select(F.col("rank").cast("int"), "customer_id", "revenue", "orders")


def top_products_per_category(fact: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the most units within each stored category.

    Units are summed per product before the join. The rank filter lets Spark keep only the top
    rows of each category per partition before the window's shuffle.
    """
    units = (fact.where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units")))
    joined = units.join(products.select("product_id", "category"), "product_id")
    w = Window.partitionBy("category").orderBy(F.col("units").desc_nulls_last(),
                                               F.col("product_id").asc())
    return (joined.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int"), "product_id", "units"))


def status_by_month(fact: DataFrame) -> DataFrame:
    """Orders per month and stored status, statuses exactly as stored."""
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "status")
            .agg(F.count(F.lit(1)).alias("orders")))


def sales_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, orders and revenue per stored customer state."""
    per_customer = (fact.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue")))
    joined = per_customer.join(customers.select("customer_id", "state"), "customer_id")
    return joined.groupBy("state").agg(F.count(F.lit(1)).alias("customers"),
                                       F.sum("orders").cast("bigint").alias("orders"),
                                       _revenue("revenue").alias("revenue"))


def stock_value_by_supplier(products: DataFrame) -> DataFrame:
    """Stock units and exact stock value at cost per supplier (NULL supplier is one group)."""
    value = F.col("cost") * F.col("stock_quantity")
    return products.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("stock_quantity").cast("bigint").alias("stock_units"),
        F.sum(value).cast("decimal(38,2)").alias("stock_value"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers of each first-order month still ordering ``months_since`` months later.

    Orders are first reduced to distinct (customer, month) pairs; the cohort is the smallest
    month of each customer, found by one more aggregation, and joined back on the customer.
    """
    month_index = F.year("order_date") * 12 + F.month("order_date") - 1
    active = (fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", month_index.alias("m")).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    joined = active.join(cohorts, "customer_id")

    def month_text(c):
        return F.format_string("%04d-%02d", F.floor(c / 12).cast("int"),
                               (F.pmod(c, F.lit(12)) + 1).cast("int"))

    return (joined.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .select(month_text(F.col("cohort")).alias("cohort_month"),
                    F.col("months_since").cast("int"), "customers"))


def load_latency_by_day(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long changes wait before the warehouse holds them, per load day.

    For each day of ``etl_timestamp``: rows stamped that day and the approximate median and 95th
    percentile of the hours between a row's ``updated_at`` and its load stamp. Rows without a
    change time, or changed after their stamp (clock skew), are left out of the percentiles but
    counted in ``skewed_rows``.
    """
    hours = F.timestamp_diff("SECOND", F.col("updated_at"), F.col("etl_timestamp")) / 3600.0
    lag = F.when(hours >= 0, hours)
    per_day = fact.groupBy(F.to_date("etl_timestamp").alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("updated_at").isNotNull() & (hours < 0)).alias("skewed_rows"),
        F.percentile_approx(lag, F.array(F.lit(0.5), F.lit(0.95)), accuracy).alias("p"))
    return per_day.select("load_day", "rows", "skewed_rows",
                          F.col("p")[0].alias("median_lag_hours"),
                          F.col("p")[1].alias("p95_lag_hours"))
