"""The history of products, and what an order earned at the cost valid when it was sold.

The product dimension overwrites price, cost and supplier with every change, so past margins are
lost. The history keeps each version with the time it was valid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.temporal import ntz_literal
from ..operators.cleanse import accepted, conform_to_target
from ..operators.versions import valid_at, with_validity
from ..schemas import DIM_PRODUCTS_SPEC, PRODUCT_HISTORY_SPEC, VERSIONED
from ..session import store
from ..sources.files import read_table
from .load_jobs import ACCEPTED_PRODUCTS_SQL
from .loads import change_window, product_batch, stage_batch, write_quarantine
from .params import STANDARD_AS_OF, STANDARD_RUN_TS
from .workspace import Workspace

SPEC = PRODUCT_HISTORY_SPEC


def _current(products: DataFrame, valid_from) -> DataFrame:
    """Products as versions that are valid from now on."""
    return products.select(
        "product_id", F.lit(True).alias("is_current"), valid_from.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), *VERSIONED)


def start_history(ws: Workspace) -> None:
    """Create the history from the stored products, each valid since it was last loaded."""
    if not ws.warehouse.exists(SPEC.name):
        ws.warehouse.load_ranged(SPEC, _current(ws.table("dim_products"), F.col("etl_timestamp")))


def record_versions(ws: Workspace, products: DataFrame, run_ts) -> None:
    """Give every product of ``products`` that is new or differs from its current version a new one.

    Only key ranges with such a product are written. Running again adds nothing.
    """
    wh = ws.warehouse
    differs = reduce(lambda a, b: a | b,
                     [~F.col(c).eqNullSafe(F.col(f"_now_{c}")) for c in VERSIONED])
    now = (wh.holding(SPEC, products).where("is_current")
           .select("product_id", F.lit(True).alias("_known"),
                   *[F.col(c).alias(f"_now_{c}") for c in VERSIONED]))
    changed = store(
        _current(products.join(now, "product_id", "left").where(F.col("_known").isNull() | differs),
                 ntz_literal(run_ts)), "product-versions")
    ranges = wh.touched_ranges(SPEC, changed)
    if not ranges:
        return
    ended = changed.select("product_id", F.lit(True).alias("_ended"))

    def extend(stored: DataFrame) -> DataFrame:
        ends = F.col("is_current") & F.col("_ended").isNotNull()
        kept = stored.join(ended, "product_id", "left").withColumns({
            "valid_to": F.when(ends, ntz_literal(run_ts)).otherwise(F.col("valid_to")),
            "is_current": F.col("is_current") & ~ends})
        return kept.drop("_ended").unionByName(changed)

    wh.switch_ranges(SPEC, wh.rewrite(SPEC, ranges, extend))


def load_product_history(ws: Workspace, as_of, run_ts, lookback_days: int | None = 1) -> None:
    """Record the changed products that the product load would accept; rejected ones are
    quarantined with their reasons in the run folder."""
    start_history(ws)
    staged = stage_batch(ws, product_batch(ws, change_window(as_of, lookback_days)),
                         DIM_PRODUCTS_SPEC)
    write_quarantine(ws.spark, staged)
    good = accepted(ws.spark.read.parquet(staged.path))
    record_versions(ws, conform_to_target(good, DIM_PRODUCTS_SPEC), run_ts)


def product_history_load(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF,
                         run_ts=STANDARD_RUN_TS) -> DataFrame:
    """The whole product history after a run, one row per version."""
    ws = Workspace.open(spark, base_dir, tables=("dim_products",))
    load_product_history(ws, as_of, run_ts)
    return ws.table(SPEC.name)


def order_margin_at_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored order with the price, cost and margin of the product version it was sold at.

    An order is sold at its ``created_at``, as ``order_date`` may be back-dated. The stored and the
    source copy of a product are one version each, valid from their ``updated_at``; the source copy
    counts if both begin together. Orders without a version keep their row.
    """
    columns = ["product_id", F.col("updated_at").alias("version_from"), "price", "cost"]
    versions = (read_table(spark, base_dir, "wh_dim_products").select(*columns, F.lit(0).alias("_source"))
                .unionByName(read_table(spark, base_dir, "src_products")
                             .select(*columns, F.lit(1).alias("_source"))))
    orders = read_table(spark, base_dir, "wh_fact_orders").select(
        "order_id", "product_id", "quantity", "total_amount", "created_at")
    sold = valid_at(orders, with_validity(versions, "product_id", "version_from", "_source"),
                    "product_id", "created_at", "version_from")
    margin = F.col("total_amount") - F.col("quantity") * F.col("cost")
    return sold.select("order_id", "product_id", "version_from", "price", "cost",
                       margin.cast("decimal(22,2)").alias("margin"))


PRODUCT_HISTORY_LOAD_SQL = f"""
WITH {ACCEPTED_PRODUCTS_SQL},
m AS (SELECT a.product_id, t.product_id IS NULL
        OR (a.product_name, a.supplier_id, a.supplier_name, a.category, a.price, a.cost,
            a.profit_margin) IS DISTINCT FROM
           (t.product_name, t.supplier_id, t.supplier_name, t.category, t.price, t.cost,
            t.profit_margin) AS changed
      FROM a LEFT JOIN wh_dim_products t ON a.product_id = t.product_id)
SELECT t.product_id, NOT coalesce(m.changed, false) AS is_current, t.etl_timestamp AS valid_from,
       CASE WHEN m.changed THEN TIMESTAMP '2024-01-30 18:00:00' END AS valid_to, t.product_name,
       t.supplier_id, t.supplier_name, t.category, t.price, t.cost, t.profit_margin
FROM wh_dim_products t LEFT JOIN m ON t.product_id = m.product_id
UNION ALL
SELECT a.product_id, true, TIMESTAMP '2024-01-30 18:00:00', NULL, a.product_name, a.supplier_id,
       a.supplier_name, a.category, a.price, a.cost, a.profit_margin
FROM a JOIN m ON a.product_id = m.product_id AND m.changed
"""

ORDER_MARGIN_AT_SALE_SQL = """
WITH v AS (
  SELECT product_id, updated_at, price, cost, 1 AS source FROM src_products
  UNION ALL SELECT product_id, updated_at, price, cost, 0 FROM wh_dim_products),
sold AS (
  SELECT o.order_id, o.product_id, o.quantity, o.total_amount, v.updated_at, v.price, v.cost,
         row_number() OVER (PARTITION BY o.order_id ORDER BY v.updated_at DESC, v.source DESC) AS n
  FROM wh_fact_orders o
  LEFT JOIN v ON v.product_id = o.product_id AND v.updated_at <= o.created_at)
SELECT order_id, product_id, updated_at AS version_from, price, cost,
       (total_amount - quantity * cost)::DECIMAL(22,2) AS margin
FROM sold WHERE n = 1
"""
