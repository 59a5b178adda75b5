"""Data-quality jobs over the source and stored warehouse tables of a folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..operators.validate import foreign_key_check, order_key_check, primary_key_check
from ..sources.files import read_table
from .params import STANDARD_AS_OF

# (entity, source table, warehouse table, key) of the three loaded entities
PAIRS = (("customers", "src_customers", "wh_dim_customers", "customer_id"),
         ("products", "src_products", "wh_dim_products", "product_id"),
         ("orders", "src_orders", "wh_fact_orders", "order_id"))


def stale_supplier_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored products whose supplier has been renamed since they were loaded."""
    return quality.stale_supplier_names(read_table(spark, base_dir, "wh_dim_products"),
                                        read_table(spark, base_dir, "src_suppliers"))


STALE_SUPPLIER_NAMES_SQL = """
SELECT p.product_id, p.supplier_id, p.supplier_name AS stored_name, s.supplier_name AS current_name
FROM wh_dim_products p JOIN src_suppliers s ON p.supplier_id = s.supplier_id
WHERE p.supplier_name IS DISTINCT FROM s.supplier_name
"""


def warehouse_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, orphaned and out-of-date keys of each source/warehouse pair."""
    parts = [quality.reconcile(e, read_table(spark, base_dir, s), read_table(spark, base_dir, w), k)
             for e, s, w, k in PAIRS]
    return reduce(DataFrame.unionByName, parts)


WAREHOUSE_RECONCILIATION_SQL = " UNION ALL ".join(f"""
SELECT '{e}' AS entity,
       count(s.{k}) AS source_rows, count(w.{k}) AS warehouse_rows,
       count(*) FILTER (WHERE s.{k} IS NOT NULL AND w.{k} IS NULL) AS missing,
       count(*) FILTER (WHERE w.{k} IS NOT NULL AND s.{k} IS NULL) AS orphaned,
       count(*) FILTER (WHERE s.updated_at > w.updated_at) AS behind
FROM {s} s FULL OUTER JOIN {w} w ON s.{k} = w.{k}
""" for e, s, w, k in PAIRS)


def missed_changes_report(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF) -> DataFrame:
    """Source changes older than the change window that the warehouse never received."""
    parts = [quality.missed_changes(e, read_table(spark, base_dir, s),
                                    read_table(spark, base_dir, w), k, as_of)
             for e, s, w, k in PAIRS]
    return reduce(DataFrame.unionByName, parts)


MISSED_CHANGES_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{e}' AS entity, s.{k} AS key, s.updated_at AS source_updated_at,
       w.updated_at AS stored_updated_at
FROM {s} s LEFT JOIN {w} w ON s.{k} = w.{k}
WHERE s.updated_at IS NULL
   OR (s.updated_at < TIMESTAMP '2024-01-29 00:00:00'
       AND (w.{k} IS NULL OR w.updated_at IS NULL OR w.updated_at < s.updated_at))
""" for e, s, w, k in PAIRS)


def contact_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How customer phones and states are written."""
    return quality.contact_profile(read_table(spark, base_dir, "src_customers"))


CONTACT_QUALITY_PROFILE_SQL = r"""
WITH c AS (
  SELECT CASE WHEN phone IS NULL THEN 'null' WHEN phone = '' THEN 'empty'
              WHEN length(regexp_replace(phone, '[^\p{Nd}]', '', 'g')) = 10 THEN 'ten_digits'
              ELSE 'other' END AS phone_class,
         CASE WHEN state IS NULL THEN 'null'
              WHEN regexp_matches(state, '^\s*$') THEN 'empty'
              WHEN regexp_matches(state, '^\s*\p{L}{2}\s*$') THEN 'two_letters'
              ELSE 'other' END AS state_class
  FROM src_customers)
SELECT 'phone' AS field, phone_class AS class, count(*) AS rows FROM c GROUP BY 2
UNION ALL
SELECT 'state', state_class, count(*) FROM c GROUP BY 2
"""


def duplicate_customer_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses shared by several customers, ignoring case and surrounding blanks."""
    return quality.duplicate_emails(read_table(spark, base_dir, "src_customers"))


DUPLICATE_CUSTOMER_EMAILS_SQL = r"""
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm,
       count(*) AS customers, min(customer_id) AS first_customer_id
FROM src_customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def customer_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer records of the same person, linked through shared e-mail or phone."""
    return quality.duplicate_groups(read_table(spark, base_dir, "src_customers"))


def changed_attribute_counts(spark: SparkSession, base_dir: str,
                             as_of=STANDARD_AS_OF) -> DataFrame:
    """Per dimension column, how many changed customers really alter the stored value."""
    return quality.changed_attributes(read_table(spark, base_dir, "src_customers"),
                                      read_table(spark, base_dir, "wh_dim_customers"), as_of)


def foreign_key_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose customer or product key points at no source row."""
    return order_key_check(read_table(spark, base_dir, "src_orders"),
                           read_table(spark, base_dir, "src_customers"),
                           read_table(spark, base_dir, "src_products"))


FOREIGN_KEY_CHECK_SQL = """
SELECT o.order_id, 'customer_id' AS key_column, o.customer_id AS key_value
FROM src_orders o WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM src_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT o.order_id, 'product_id', o.product_id
FROM src_orders o WHERE o.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM src_products p WHERE p.product_id = o.product_id)
"""


def supplier_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose supplier key points at no supplier."""
    return foreign_key_check(read_table(spark, base_dir, "src_products"), "product_id",
                             "supplier_id", read_table(spark, base_dir, "src_suppliers"))


SUPPLIER_KEY_CHECK_SQL = """
SELECT p.product_id, p.supplier_id FROM src_products p
WHERE p.supplier_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM src_suppliers s WHERE s.supplier_id = p.supplier_id)
"""


def feed_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order keys repeated within one delivered extract of the change feed, or NULL."""
    return primary_key_check(read_table(spark, base_dir, "order_changes"), "order_id",
                             batch_column="extracted_at")


FEED_KEY_CHECK_SQL = """
SELECT extracted_at, order_id, sum(n)::BIGINT AS copies, count(*) AS distinct_rows
FROM (SELECT extracted_at, order_id, count(*) AS n
      FROM order_changes GROUP BY order_id, customer_id, product_id, quantity, unit_price,
           total_amount, order_date, status, created_at, updated_at, extracted_at)
GROUP BY extracted_at, order_id HAVING sum(n) > 1 OR order_id IS NULL
"""


def _changed_attribute_counts_sql() -> str:
    from .load_jobs import _PHONE_SQL, _STATE_SQL, _WINDOW_SQL, round_sql
    from ..operators.quality import COMPARED_COLUMNS
    diff = {c: f"b.{c} IS DISTINCT FROM s.{c}" for c in COMPARED_COLUMNS}
    joined = "FROM b JOIN wh_dim_customers s ON b.customer_id = s.customer_id"
    parts = [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {d}) AS changed {joined}"
             for c, d in diff.items()]
    parts.append("SELECT 'any', count(*) FILTER (WHERE " + " OR ".join(diff.values())
                 + f") {joined}")
    return f"""
WITH b AS (
  SELECT customer_id, first_name, last_name, email, {_PHONE_SQL} AS phone, address, city,
         {_STATE_SQL} AS state, zip_code, {round_sql("updated_at")} AS updated_at
  FROM src_customers WHERE {_WINDOW_SQL})
""" + " UNION ALL ".join(parts)


CHANGED_ATTRIBUTE_COUNTS_SQL = _changed_attribute_counts_sql()
