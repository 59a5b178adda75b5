"""Jobs that apply one column rule to a whole source table, for checking and profiling it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numeric, text
from ..session import store
from ..sources.files import read_table

log = logging.getLogger(__name__)


def phone_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer phone reduced to its Unicode decimal digits."""
    c = read_table(spark, base_dir, "src_customers")
    return c.select("customer_id", "phone", text.phone_digits("phone").alias("phone_digits"))


PHONE_DIGITS_SQL = r"""
SELECT customer_id, phone, regexp_replace(phone, '[^\p{Nd}]', '', 'g') AS phone_digits
FROM src_customers
"""


def phone_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-digit phones as ``(XXX) XXX-XXXX``; others kept; NULL stored as ``'None'``."""
    c = read_table(spark, base_dir, "src_customers")
    return c.select("customer_id", text.phone_format("phone").alias("phone_formatted"))


PHONE_FORMAT_SQL = r"""
WITH d AS (
  SELECT customer_id, coalesce(phone, 'None') AS p,
         regexp_replace(coalesce(phone, 'None'), '[^\p{Nd}]', '', 'g') AS digits
  FROM src_customers)
SELECT customer_id,
       CASE WHEN length(digits) = 10
            THEN '(' || substr(digits, 1, 3) || ') ' || substr(digits, 4, 3) || '-'
                 || substr(digits, 7, 4)
            ELSE p END AS phone_formatted
FROM d
"""


def state_upper(spark: SparkSession, base_dir: str) -> DataFrame:
    """States upper-cased without trimming; NULL stored as ``'NONE'``."""
    c = read_table(spark, base_dir, "src_customers")
    return c.select("customer_id", text.state_upper("state").alias("state_clean"))


# DuckDB upper-cases by the simple mapping; spell out the full mapping of sharp s.
STATE_UPPER_SQL = """
SELECT customer_id, upper(replace(coalesce(state, 'None'), 'ß', 'SS')) AS state_clean
FROM src_customers
"""


def category_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories title-cased with any non-letter starting a word; NULL stored as ``'None'``."""
    p = read_table(spark, base_dir, "src_products")
    return p.select("product_id", text.category_title("category").alias("category_clean"))


CATEGORY_TITLE_SQL = r"""
SELECT product_id,
       array_to_string(list_transform(
           regexp_extract_all(coalesce(category, 'None'),
                              '[\p{Lu}\p{Ll}\p{Lt}]*[^\p{Lu}\p{Ll}\p{Lt}]?'),
           lambda w: concat(upper(w[1]), lower(w[2:]))), '') AS category_clean
FROM src_products
"""


def status_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statuses lower-cased without trimming or checking; NULL stored as ``'none'``."""
    o = read_table(spark, base_dir, "src_orders")
    return o.select("order_id", text.status_lower("status").alias("status_clean"))


# DuckDB lower-cases by the simple mapping; spell out the full mapping of dotted capital I.
STATUS_LOWER_SQL = """
SELECT order_id, lower(replace(coalesce(status, 'None'), 'İ', 'i' || chr(775))) AS status_clean
FROM src_orders
"""


def profit_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's margin percent, rounded as the warehouse has always rounded it."""
    p = read_table(spark, base_dir, "src_products")
    return p.select("product_id", numeric.profit_margin("price", "cost").alias("profit_margin"))


PROFIT_MARGIN_SQL = """
SELECT product_id,
       CASE WHEN price IS NULL OR cost IS NULL THEN NULL
            WHEN price <= 0 THEN 0.0
            ELSE printf('%.2f', ((price::DOUBLE - cost::DOUBLE) / price::DOUBLE) * 100)::DOUBLE
       END AS profit_margin
FROM src_products
"""


def clamp_negative_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order totals with negatives replaced by zero."""
    o = read_table(spark, base_dir, "src_orders")
    return o.select("order_id", "total_amount",
                    numeric.clamp_negative_amount("total_amount").alias("total_clean"))


CLAMP_NEGATIVE_AMOUNT_SQL = """
SELECT order_id, total_amount,
       CASE WHEN total_amount < 0 THEN 0.00::DECIMAL(10,2) ELSE total_amount END AS total_clean
FROM src_orders
"""


def order_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact line totals compared with the stored totals."""
    o = read_table(spark, base_dir, "src_orders")
    line = numeric.order_total("unit_price", "quantity")
    return o.select("order_id", line.alias("line_total"),
                    (line == F.col("total_amount")).alias("total_matches"))


ORDER_TOTAL_SQL = """
WITH t AS (
  SELECT order_id, total_amount,
         CASE WHEN abs(unit_price * quantity) < 100000000
              THEN (unit_price * quantity)::DECIMAL(10,2) END AS line_total
  FROM src_orders)
SELECT order_id, line_total, line_total = total_amount AS total_matches FROM t
"""


def price_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders repriced from their product's current price (orders with a known product).

    The others are listed with their error in the work root; the log names the folder.
    """
    from ..operators.pricing import price_orders
    result = price_orders(read_table(spark, base_dir, "src_orders"),
                          read_table(spark, base_dir, "src_products"))
    errors = store(result.errors, "unpriced-orders")
    if unpriced := errors.count():
        log.warning("%d orders have no product to price them; listed at %s", unpriced,
                    errors.inputFiles()[0].rpartition("/")[0])
    return result.priced


PRICE_LOOKUP_SQL = """
SELECT o.order_id, o.product_id, o.quantity, p.price AS unit_price,
       o.unit_price AS old_unit_price, (p.price * o.quantity)::DECIMAL(10,2) AS total_amount
FROM src_orders o JOIN src_products p ON o.product_id = p.product_id
"""


def price_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose unit price differs from the product's or whose total is not price x qty."""
    from ..operators.pricing import price_gaps
    return price_gaps(read_table(spark, base_dir, "src_orders"),
                      read_table(spark, base_dir, "src_products"))


PRICE_RECONCILIATION_SQL = """
WITH g AS (
  SELECT o.order_id, o.product_id,
         (o.unit_price - p.price)::DECIMAL(11,2) AS price_gap,
         (o.total_amount - o.unit_price * o.quantity)::DECIMAL(22,2) AS total_gap
  FROM src_orders o JOIN src_products p ON o.product_id = p.product_id)
SELECT * FROM g WHERE (price_gap IS NOT NULL AND price_gap <> 0)
                   OR (total_gap IS NOT NULL AND total_gap <> 0)
"""
