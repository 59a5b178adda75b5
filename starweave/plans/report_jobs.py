"""Report jobs over the stored warehouse and source tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports
from ..sources.files import read_table


def _fact(spark, base_dir):
    return read_table(spark, base_dir, "wh_fact_orders")


def daily_order_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily orders, units and revenue from the order fact."""
    return reports.daily_revenue(_fact(spark, base_dir))


DAILY_ORDER_REVENUE_SQL = """
SELECT order_date, count(*) AS orders, sum(quantity) AS units, sum(total_amount) AS revenue
FROM wh_fact_orders WHERE order_date IS NOT NULL GROUP BY order_date
"""


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per stored product category."""
    return reports.revenue_by_category(_fact(spark, base_dir),
                                       read_table(spark, base_dir, "wh_dim_products"))


REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, count(*) AS orders, sum(f.total_amount) AS revenue
FROM wh_fact_orders f JOIN wh_dim_products p ON f.product_id = p.product_id
GROUP BY p.category
"""


def supplier_margin_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products and the spread of stored margins per supplier."""
    return reports.supplier_margins(read_table(spark, base_dir, "wh_dim_products"))


SUPPLIER_MARGIN_SUMMARY_SQL = """
SELECT supplier_id, count(*) AS products, avg(profit_margin::DOUBLE) AS avg_margin,
       min(profit_margin) AS min_margin, max(profit_margin) AS max_margin
FROM wh_dim_products WHERE supplier_id IS NOT NULL GROUP BY supplier_id
"""


def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: orders, revenue, first and last order date."""
    return reports.customer_orders(_fact(spark, base_dir))


CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_id, count(*) AS orders, sum(total_amount) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM wh_fact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def top_customers_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    return reports.top_customers(_fact(spark, base_dir), 10)


TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH c AS (SELECT customer_id, sum(total_amount) AS revenue, count(*) AS orders
           FROM wh_fact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, revenue, orders
FROM c ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 10
"""


def top_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three best-selling products by units in each category."""
    return reports.top_products_per_category(_fact(spark, base_dir),
                                             read_table(spark, base_dir, "wh_dim_products"), 3)


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH u AS (SELECT product_id, sum(quantity) AS units FROM wh_fact_orders
           WHERE product_id IS NOT NULL GROUP BY product_id),
     r AS (SELECT p.category, u.product_id, u.units,
                  row_number() OVER (PARTITION BY p.category
                                     ORDER BY u.units DESC NULLS LAST, u.product_id) AS rank
           FROM u JOIN wh_dim_products p ON u.product_id = p.product_id)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, units FROM r WHERE rank <= 3
"""


def order_status_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly order counts by stored status."""
    return reports.status_by_month(_fact(spark, base_dir))


ORDER_STATUS_BY_MONTH_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, status, count(*) AS orders
FROM wh_fact_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


def state_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, orders and revenue per stored customer state."""
    return reports.sales_by_state(_fact(spark, base_dir),
                                  read_table(spark, base_dir, "wh_dim_customers"))


STATE_SALES_SUMMARY_SQL = """
SELECT c.state, count(DISTINCT f.customer_id) AS customers, count(*) AS orders,
       sum(f.total_amount) AS revenue
FROM wh_fact_orders f JOIN wh_dim_customers c ON f.customer_id = c.customer_id
GROUP BY c.state
"""


def stock_value_by_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock units and value at cost per supplier from the source products."""
    return reports.stock_value_by_supplier(read_table(spark, base_dir, "src_products"))


STOCK_VALUE_BY_SUPPLIER_SQL = """
SELECT supplier_id, count(*) AS products, sum(stock_quantity) AS stock_units,
       sum(cost * stock_quantity) AS stock_value
FROM src_products GROUP BY supplier_id
"""


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cohort retention of ordering customers."""
    return reports.cohort_retention(_fact(spark, base_dir))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id,
                  year(order_date) * 12 + month(order_date) - 1 AS m
           FROM wh_fact_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
     c AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY customer_id)
SELECT printf('%04d-%02d', c.cohort // 12, c.cohort % 12 + 1) AS cohort_month,
       CAST(a.m - c.cohort AS INTEGER) AS months_since, count(*) AS customers
FROM a JOIN c USING (customer_id) GROUP BY 1, 2
"""


def load_latency_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load day, how many hours stored orders waited between change and load."""
    return reports.load_latency_by_day(_fact(spark, base_dir))
