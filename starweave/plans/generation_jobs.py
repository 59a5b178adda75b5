"""Jobs that add rows to tables: serial keys, generated orders, appended rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.temporal import ntz_literal
from ..operators.generate import assign_serial_ids as number_rows, generate_orders as generate
from ..sources.files import read_table
from .params import STANDARD_AS_OF, STANDARD_RUN_TS
from .tables import Warehouse


def assign_serial_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """New dimension keys for source customers not yet in the customer dimension, continuing
    after the dimension's largest key in creation order."""
    src = read_table(spark, base_dir, "src_customers")
    dim = read_table(spark, base_dir, "wh_dim_customers")
    new = src.join(dim.select("customer_id"), "customer_id", "left_anti")
    top = dim.agg(F.max("customer_id").alias("m")).first()["m"] or 0
    numbered = number_rows(new.select("customer_id", "created_at"),
                           [F.col("created_at").asc_nulls_last(), F.col("customer_id").asc()],
                           start=top + 1)
    return numbered.select("customer_id", "new_id")


def generate_orders(spark: SparkSession, base_dir: str, n: int = 100_000, seed: int = 7,
                    as_of=STANDARD_AS_OF) -> DataFrame:
    """``n`` seeded random orders over the source customers and priced products."""
    return generate(spark, read_table(spark, base_dir, "src_customers"),
                    read_table(spark, base_dir, "src_products"), n, seed, as_of)


def append_with_serial_ids(warehouse: Warehouse, table: str, rows: DataFrame, key: str,
                           order_by: list, run_ts=STANDARD_RUN_TS,
                           audit_columns=("created_at", "updated_at")) -> DataFrame:
    """Append ``rows`` (without key or audit columns) to ``table``.

    The rows get consecutive keys after the table's largest key, in ``order_by`` order, and the
    run time in their audit columns. Stored files are left as they are; the new rows are added
    as new files.
    """
    stored = warehouse.read(table)
    top = stored.agg(F.max(key).alias("m")).first()["m"] or 0
    numbered = number_rows(rows, order_by, start=top + 1, name=key)
    stamped = numbered.withColumns({c: ntz_literal(run_ts) for c in audit_columns})
    warehouse.append(table, stamped.select(*stored.columns))
    return warehouse.read(table)


ASSIGN_SERIAL_IDS_SQL = """
WITH n AS (SELECT customer_id, created_at FROM src_customers s
           WHERE NOT EXISTS (SELECT 1 FROM wh_dim_customers d
                             WHERE d.customer_id = s.customer_id))
SELECT customer_id,
       (SELECT coalesce(max(customer_id), 0) FROM wh_dim_customers)
         + row_number() OVER (ORDER BY created_at NULLS LAST, customer_id) AS new_id
FROM n
"""
