"""Merge customers registered twice in the stored star, for good.

The merged customers leave the dimension and their orders move to the customer that is kept. The map
from merged to kept ids stays in the warehouse, where later loads look: they skip merged customers
and book their orders on the kept id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import chain_merges, find_merges, use_kept_ids
from ..schemas import DIM_CUSTOMERS_SPEC, FACT_ORDERS_SPEC
from ..session import store
from .load_jobs import INITIAL_STAR_SQL
from .loads import MERGED, refresh_warehouse
from .params import STANDARD_RUN_TS
from .workspace import Workspace


def merge_customers(ws: Workspace) -> DataFrame:
    """Merge the stored customers that are the same person.

    Returns ``(customer_id, kept_id, orders_moved)`` of every customer merged away. Dimension, fact
    and map change together or not at all; only key ranges with a merged customer, or an order of
    one, are written.
    """
    wh = ws.warehouse
    merges = store(find_merges(ws.table("dim_customers")), "customer-merges")
    ids = merges.select("customer_id")
    moving = store(ws.table("fact_orders").select("order_id", "customer_id")
                   .join(ids, "customer_id", "left_semi"), "moving-orders")
    moved = moving.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_moved"))
    result = store(merges.join(moved, "customer_id", "left").fillna(0, ["orders_moved"]),
                   "merged-customers")

    writes = []
    for spec, keys, change in (
            (FACT_ORDERS_SPEC, moving, lambda rows: use_kept_ids(rows, merges)),
            (DIM_CUSTOMERS_SPEC, ids, lambda rows: rows.join(ids, "customer_id", "left_anti"))):
        ranges = wh.touched_ranges(spec, keys)
        writes.append((spec, wh.rewrite(spec, ranges, change) if ranges else None))
    all_merges = store(chain_merges(wh.read(MERGED), merges) if wh.exists(MERGED) else merges, "merges")
    take_back = wh.switch_all(writes)
    try:
        wh.replace(MERGED, all_merges)
    except Exception:
        take_back()
        raise
    return result


def customer_merge(spark: SparkSession, base_dir: str, run_ts=STANDARD_RUN_TS) -> DataFrame:
    """Load an empty star from the whole source and merge its duplicate customers."""
    ws = Workspace.open(spark, base_dir, start_empty=True)
    refresh_warehouse(ws, None, run_ts, lookback_days=None)
    return merge_customers(ws)


CUSTOMER_MERGE_SQL = rf"""
WITH {INITIAL_STAR_SQL},
n AS (SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e,
             lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) AS f,
             lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g')) AS l
      FROM src_customers WHERE customer_id IN (SELECT customer_id FROM ca)),
m AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY e, f, l) AS kept_id
      FROM n WHERE e <> '' AND f <> '' AND l <> '')
SELECT customer_id, kept_id,
       (SELECT count(*) FROM oa JOIN src_orders s USING (order_id)
        WHERE s.customer_id = m.customer_id) AS orders_moved
FROM m WHERE customer_id <> kept_id
"""
