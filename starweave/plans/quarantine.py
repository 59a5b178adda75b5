"""A lasting quarantine of rejected orders, and their release.

An order whose customer or product is not loaded yet is rejected. The change window soon moves on,
so without a quarantine the order would be lost for good. Here it is kept, and loaded once what it
points at has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.temporal import ntz_literal
from ..operators.cleanse import REASONS, conform_to_target, prepare_orders
from ..operators.upsert import upsert
from ..schemas import (DIM_CUSTOMERS_SPEC, DIM_PRODUCTS_SPEC, FACT_ORDERS_SPEC,
                       ORDER_QUARANTINE_SPEC)
from ..session import store
from .load_jobs import QUARANTINE_REPORT_SQL, WINDOW_SOURCES, star_counts_sql
from .loads import (LoadResult, build_load, change_window, kept_customers, load_customers, load_products,
                    order_batch, stored_keys)
from .params import STANDARD_AS_OF, STANDARD_RUN_TS
from .tables import RangeWrite, create_tables
from .workspace import Workspace

HELD = ORDER_QUARANTINE_SPEC


def _held_after(ws: Workspace, load: LoadResult, run_ts) -> RangeWrite | None:
    """The quarantine after an order load: its rejects come in, and what it delivered again goes."""
    batch = ws.spark.read.parquet(load.staged_path)
    ranges = ws.warehouse.touched_ranges(HELD, batch)
    if not ranges:
        return None
    new = (batch.where(F.size(REASONS) > 0)
           .withColumns({"reasons": F.col(REASONS), HELD.stamp: ntz_literal(run_ts)})
           .select(*HELD.columns))
    return ws.warehouse.rewrite(HELD, ranges, lambda held: held.join(
        batch.select("order_id"), "order_id", "left_anti").unionByName(new))


def load_orders_holding_rejects(ws: Workspace, as_of, run_ts,
                                lookback_days: int | None = 1) -> LoadResult:
    """The order load, with its rejects kept in the lasting quarantine. Both tables change or none."""
    create_tables(ws.warehouse, [HELD])
    prepared = order_batch(ws, change_window(as_of, lookback_days),
                           stored_keys(ws, DIM_CUSTOMERS_SPEC), stored_keys(ws, DIM_PRODUCTS_SPEC))
    load = build_load(ws, prepared, FACT_ORDERS_SPEC, run_ts)
    ws.warehouse.switch_all([(FACT_ORDERS_SPEC, load.written), (HELD, _held_after(ws, load, run_ts))])
    return load


def release_orders(ws: Workspace, run_ts) -> DataFrame:
    """Judge every quarantined order again and load those without a fault left.

    An order that was loaded since its rejection leaves the quarantine without being loaded, as what
    is held is older. Returns ``(order_id, reason, cleared, released)`` for every reason for which an
    order was held. Fact and quarantine change together or not at all.
    """
    wh = ws.warehouse
    held = store(kept_customers(wh, ws.table(HELD.name)), "held-orders")
    judged = prepare_orders(held, stored_keys(ws, DIM_CUSTOMERS_SPEC),
                            stored_keys(ws, DIM_PRODUCTS_SPEC), carry=("reasons", HELD.stamp))
    loaded = (wh.holding(FACT_ORDERS_SPEC, held).join(held.select("order_id"), "order_id", "left_semi")
              .select("order_id", F.col("etl_timestamp").alias("_loaded_at")))
    superseded = F.coalesce(F.col("_loaded_at") >= F.col(HELD.stamp), F.lit(False))
    judged = store(judged.join(loaded, "order_id", "left").withColumns({
        "_superseded": superseded,
        "_released": ~superseded & (F.size(REASONS) == 0)}), "judged-again")

    free = judged.where("_released")
    leaving = judged.where("_released OR _superseded").select("order_id")
    batch = conform_to_target(free, FACT_ORDERS_SPEC)

    def written(spec, keys: DataFrame, change) -> RangeWrite | None:
        ranges = wh.touched_ranges(spec, keys)
        return wh.rewrite(spec, ranges, change) if ranges else None

    wh.switch_all([
        (FACT_ORDERS_SPEC, written(FACT_ORDERS_SPEC, free, lambda fact: upsert(
            fact, batch, "order_id", run_ts).table)),
        (HELD, written(HELD, leaving, lambda rows: rows.join(leaving, "order_id", "left_anti")))])
    reasons = judged.select("order_id", F.explode("reasons").alias("reason"), REASONS, "_released")
    return reasons.select("order_id", "reason", (~F.array_contains(REASONS, F.col("reason")))
                          .alias("cleared"), F.col("_released").alias("released"))


def quarantine_release(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF,
                       run_ts=STANDARD_RUN_TS, release_ts="2024-01-31 00:00:00") -> DataFrame:
    """Orders are loaded before the dimensions, then both dimensions, then what was held back."""
    ws = Workspace.open(spark, base_dir)
    load_orders_holding_rejects(ws, as_of, run_ts)
    load_customers(ws, as_of, run_ts)
    load_products(ws, as_of, run_ts)
    return release_orders(ws, release_ts)


QUARANTINE_RELEASE_SQL = f"""
WITH {star_counts_sql(*WINDOW_SOURCES)},
q AS (SELECT key, reason FROM ({QUARANTINE_REPORT_SQL}) WHERE entity = 'orders')
SELECT order_id, reason,
       CASE reason WHEN 'unknown_customer' THEN customer_id IN (SELECT k FROM ca)
                   WHEN 'unknown_product' THEN product_id IN (SELECT k FROM pa)
                   ELSE false END AS cleared,
       order_id IN (SELECT k FROM oa) AS released
FROM q JOIN ob ON ob.order_id = q.key
"""
