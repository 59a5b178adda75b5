"""Extract jobs over a folder of source tables: change windows, enrichment and hand-over text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.temporal import iso_date_text, iso_timestamp_text
from ..operators.cleanse import conform_to_target as conform, prepare_customers, accepted
from ..operators.extract import (extract_customers, extract_orders, extract_products,
                                 extract_suppliers, incremental_filter, order_by_key,
                                 supplier_enrich as enrich)
from ..schemas import DIM_CUSTOMERS_SPEC, SRC_ORDERS
from ..sources.files import read_table, scan_files, table_path
from .params import STANDARD_AS_OF, STANDARD_RUN_TS


def changed_customers(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF) -> DataFrame:
    """Customers changed since midnight of the day before ``as_of``, columns as stored."""
    return extract_customers(read_table(spark, base_dir, "src_customers"), as_of)


CHANGED_CUSTOMERS_SQL = """
SELECT * FROM src_customers WHERE updated_at >= TIMESTAMP '2024-01-29 00:00:00'
"""


def changed_suppliers(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF) -> DataFrame:
    """Suppliers changed in the window: changes the product load never picks up on its own."""
    return extract_suppliers(read_table(spark, base_dir, "src_suppliers"), as_of)


CHANGED_SUPPLIERS_SQL = """
SELECT * FROM src_suppliers WHERE updated_at >= TIMESTAMP '2024-01-29 00:00:00'
"""


def changed_orders(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF) -> DataFrame:
    """Orders changed in the window, judged by ``updated_at`` and never by ``order_date``."""
    return extract_orders(read_table(spark, base_dir, "src_orders"), as_of)


CHANGED_ORDERS_SQL = """
SELECT * FROM src_orders WHERE updated_at >= TIMESTAMP '2024-01-29 00:00:00'
"""


def changed_products(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF) -> DataFrame:
    """Products changed in the window with their supplier's current name."""
    return extract_products(read_table(spark, base_dir, "src_products"),
                            read_table(spark, base_dir, "src_suppliers"), as_of)


CHANGED_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.supplier_id, p.category, p.price, p.cost,
       p.stock_quantity, p.created_at, p.updated_at, s.supplier_name
FROM src_products p LEFT JOIN src_suppliers s ON p.supplier_id = s.supplier_id
WHERE p.updated_at >= TIMESTAMP '2024-01-29 00:00:00'
"""


def supplier_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product with its supplier's name (many-to-one left join)."""
    return enrich(read_table(spark, base_dir, "src_products"),
                  read_table(spark, base_dir, "src_suppliers"))


SUPPLIER_ENRICH_SQL = """
SELECT p.product_id, p.product_name, p.supplier_id, p.category, p.price, p.cost,
       p.stock_quantity, p.created_at, p.updated_at, s.supplier_name
FROM src_products p LEFT JOIN src_suppliers s ON p.supplier_id = s.supplier_id
"""


def customers_by_key(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF) -> DataFrame:
    """The changed customers sorted by key, as the extract hands them over."""
    return order_by_key(changed_customers(spark, base_dir, as_of), "customer_id")


CUSTOMERS_BY_KEY_SQL = CHANGED_CUSTOMERS_SQL.strip() + " ORDER BY customer_id"


def iso_text_export(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF) -> DataFrame:
    """Changed orders with their date and timestamps rendered as ISO-8601 text."""
    orders = changed_orders(spark, base_dir, as_of)
    return orders.select("order_id", iso_date_text("order_date").alias("order_date"),
                         iso_timestamp_text("created_at").alias("created_at"),
                         iso_timestamp_text("updated_at").alias("updated_at"))


ISO_TEXT_EXPORT_SQL = """
SELECT order_id, strftime(order_date, '%Y-%m-%d') AS order_date,
       regexp_replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '\\.000000$', '') AS created_at,
       regexp_replace(strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%f'), '\\.000000$', '') AS updated_at
FROM src_orders WHERE updated_at >= TIMESTAMP '2024-01-29 00:00:00'
"""


def batch_row_counts(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF) -> DataFrame:
    """Rows each entity's change window extracts; one aggregate pass per source table."""
    parts = []
    for entity in ("customers", "suppliers", "products", "orders"):
        changed = incremental_filter(read_table(spark, base_dir, f"src_{entity}"), as_of)
        parts.append(changed.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(entity).alias("entity"), "rows"))
    return reduce(DataFrame.unionByName, parts)


BATCH_ROW_COUNTS_SQL = """
SELECT 'customers' AS entity, count(*) AS rows FROM src_customers
  WHERE updated_at >= TIMESTAMP '2024-01-29 00:00:00'
UNION ALL SELECT 'suppliers', count(*) FROM src_suppliers
  WHERE updated_at >= TIMESTAMP '2024-01-29 00:00:00'
UNION ALL SELECT 'products', count(*) FROM src_products
  WHERE updated_at >= TIMESTAMP '2024-01-29 00:00:00'
UNION ALL SELECT 'orders', count(*) FROM src_orders
  WHERE updated_at >= TIMESTAMP '2024-01-29 00:00:00'
"""


def conform_customers(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF,
                      run_ts=STANDARD_RUN_TS) -> DataFrame:
    """The accepted, cleansed changed customers in dimension shape, stamped with ``run_ts``."""
    prepared = prepare_customers(changed_customers(spark, base_dir, as_of))
    return conform(accepted(prepared), DIM_CUSTOMERS_SPEC, run_ts)


def negative_amount_audit(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF) -> DataFrame:
    """Changed orders whose negative total the load clamps to zero, with the original amount."""
    orders = changed_orders(spark, base_dir, as_of)
    return orders.where(F.col("total_amount") < 0).select("order_id", "total_amount")


NEGATIVE_AMOUNT_AUDIT_SQL = """
SELECT order_id, total_amount FROM src_orders
WHERE updated_at >= TIMESTAMP '2024-01-29 00:00:00' AND total_amount < 0
"""


def source_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The source order table read in parallel splits with its declared schema."""
    return scan_files(spark, table_path(base_dir, "src_orders"), SRC_ORDERS)


SOURCE_SCAN_SQL = "SELECT * FROM src_orders"
