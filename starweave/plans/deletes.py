"""Carry deletions made in the source into the star.

Upserts alone keep a row for ever that the source has deleted. The source logs the keys of deleted
orders, customers and products; a run removes them from the stored tables without breaking the
fact's references: orders go first, and a customer or product stays while an order left behind
still names it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import DIM_CUSTOMERS_SPEC, DIM_PRODUCTS_SPEC, FACT_ORDERS_SPEC, TargetSpec
from ..session import store
from .tables import RangeWrite
from .workspace import Workspace

log = logging.getLogger(__name__)


def asked_keys(deletes: DataFrame, key: str) -> DataFrame:
    """The distinct keys that the deletion log names in one of its columns."""
    return deletes.select(key).where(F.col(key).isNotNull()).distinct()


def _judge(ws: Workspace, spec: TargetSpec, asked: DataFrame, fact: DataFrame | None) -> DataFrame:
    """``(key, outcome)`` of every key asked for; ``fact`` holds the orders that stay."""
    key = spec.key
    stored = (ws.warehouse.holding(spec, asked).select(key).join(asked, key, "left_semi").distinct()
              .withColumn("_stored", F.lit(True)))
    judged = asked.join(stored, key, "left")
    outcome = F.when(F.col("_stored").isNull(), "absent")
    if fact is not None:
        # Deduplicated before the join, so a customer with a tenth of all orders is one row.
        used = (fact.select(key).join(asked, key, "left_semi").distinct()
                .withColumn("_used", F.lit(True)))
        judged = judged.join(used, key, "left")
        outcome = outcome.when(F.col("_used"), "referenced")
    return judged.select(F.col(key).alias("key"), outcome.otherwise("deleted").alias("outcome"))


def _removal(ws: Workspace, spec: TargetSpec, outcomes: DataFrame) -> RangeWrite | None:
    """The touched key ranges of a table without its deleted keys, written but not switched to."""
    gone = outcomes.where("outcome = 'deleted'").select(F.col("key").alias(spec.key))
    ranges = ws.warehouse.touched_ranges(spec, gone)
    if not ranges:
        return None
    return ws.warehouse.rewrite(spec, ranges, lambda rows: rows.join(gone, spec.key, "left_anti"))


def delete_from_star(ws: Workspace, deletes: DataFrame) -> DataFrame:
    """Remove what ``deletes`` names from all three stored tables.

    Returns ``(entity, key, outcome)`` for every key asked for: ``absent`` if the table doesn't hold
    it, ``referenced`` if remaining orders keep it, else ``deleted``. Outcomes are written before
    anything is removed. All tables are switched, the fact first, or none.
    """
    def judged(spec: TargetSpec, fact: DataFrame | None = None) -> DataFrame:
        asked = store(asked_keys(deletes, spec.key), f"asked-{spec.entity}")
        return store(_judge(ws, spec, asked, fact), f"deleted-{spec.entity}")

    orders = judged(FACT_ORDERS_SPEC)
    gone = orders.where("outcome = 'deleted'").select(F.col("key").alias("order_id"))
    left = (ws.table("fact_orders").select("order_id", "customer_id", "product_id")
            .join(gone, "order_id", "left_anti"))
    outcomes = [(FACT_ORDERS_SPEC, orders), (DIM_CUSTOMERS_SPEC, judged(DIM_CUSTOMERS_SPEC, left)),
                (DIM_PRODUCTS_SPEC, judged(DIM_PRODUCTS_SPEC, left))]
    ws.warehouse.switch_all([(spec, _removal(ws, spec, out)) for spec, out in outcomes])
    parts = [out.select(F.lit(spec.entity).alias("entity"), "key", "outcome")
             for spec, out in outcomes]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def source_deletes_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the whole deletion log to the stored star; one row per key asked for."""
    ws = Workspace.open(spark, base_dir)
    return delete_from_star(ws, ws.source("src_deletes"))


SOURCE_DELETES_LOAD_SQL = """
WITH o AS (SELECT DISTINCT order_id AS key FROM src_deletes WHERE order_id IS NOT NULL),
c AS (SELECT DISTINCT customer_id AS key FROM src_deletes WHERE customer_id IS NOT NULL),
p AS (SELECT DISTINCT product_id AS key FROM src_deletes WHERE product_id IS NOT NULL),
kept AS (SELECT customer_id, product_id FROM wh_fact_orders
         WHERE order_id NOT IN (SELECT key FROM o))
SELECT 'orders' AS entity, key,
       CASE WHEN key IN (SELECT order_id FROM wh_fact_orders) THEN 'deleted' ELSE 'absent' END
         AS outcome
FROM o
UNION ALL
SELECT 'customers', key,
       CASE WHEN key NOT IN (SELECT customer_id FROM wh_dim_customers) THEN 'absent'
            WHEN EXISTS (SELECT 1 FROM kept WHERE kept.customer_id = key) THEN 'referenced'
            ELSE 'deleted' END
FROM c
UNION ALL
SELECT 'products', key,
       CASE WHEN key NOT IN (SELECT product_id FROM wh_dim_products) THEN 'absent'
            WHEN EXISTS (SELECT 1 FROM kept WHERE kept.product_id = key) THEN 'referenced'
            ELSE 'deleted' END
FROM p
"""
