"""Daily sales per product category, kept in step with the star.

Summing up the whole order fact after every load would cost as much as the fact is large. Here only
the orders that a load touches are taken out of the stored summary as they were and put in as they
are now, together with the earlier orders of products whose category changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleanse import accepted
from ..schemas import DIM_CUSTOMERS_SPEC, DIM_PRODUCTS_SPEC, FACT_ORDERS_SPEC
from ..session import store
from .load_jobs import ACCEPTED_PRODUCTS_SQL, ORDERS_AFTER_REFRESH_SQL
from .loads import LoadResult, build_star, change_window
from .params import STANDARD_AS_OF, STANDARD_RUN_TS
from .workspace import Workspace

SUMMARY = "sales_summary"
GROUP = ["order_date", "category"]
SALE = ["order_id", "product_id", "order_date", "quantity", "total_amount"]
# The summary's figures. Sums over no value are NULL, so the values behind them are counted too.
TYPES = {"orders": "bigint", "units": "bigint", "revenue": "decimal(20,2)", "n_units": "bigint",
         "n_revenue": "bigint"}


def summarise(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """The figures per day and category of ``sales``, whose ``_sign`` of -1 takes an order out.

    ``categories`` gives the category of a product; orders without one form the NULL group. Sales
    are summed per product first, so a best-seller is a few rows when the category is joined.
    """
    sign, units, revenue = F.col("_sign"), F.col("quantity"), F.col("total_amount")
    per_product = sales.groupBy("product_id", "order_date").agg(
        F.sum(sign).alias("orders"), F.sum(units * sign).alias("units"),
        F.sum(revenue * sign).alias("revenue"),
        F.sum(F.when(units.isNotNull(), sign).otherwise(0)).alias("n_units"),
        F.sum(F.when(revenue.isNotNull(), sign).otherwise(0)).alias("n_revenue"))
    return (per_product.join(categories.select("product_id", "category"), "product_id", "left")
            .groupBy(*GROUP).agg(*[F.sum(c).cast(t).alias(c) for c, t in TYPES.items()]))


def _changes(ws: Workspace, products: LoadResult, orders: LoadResult) -> DataFrame:
    """What a load changes in the summary; the tables must not be switched to it yet."""
    read = ws.spark.read.parquet
    old = ws.table("dim_products").select("product_id", "category")
    loaded = accepted(read(products.staged_path)).select("product_id", "category")
    new = old.join(loaded, "product_id", "left_anti").unionByName(loaded)
    was = old.select("product_id", F.struct("category").alias("_was"))
    moved = store(loaded.join(was, "product_id", "left")
                  .where(~F.col("_was").eqNullSafe(F.struct("category"))).select("product_id"),
                  "moved-products")

    batch = accepted(read(orders.staged_path)).select(*SALE)
    keys = batch.select("order_id")
    before = (ws.warehouse.holding(FACT_ORDERS_SPEC, keys).select(*SALE)
              .join(keys, "order_id", "left_semi"))
    rest = (ws.table("fact_orders").select(*SALE).join(moved, "product_id", "left_semi")
            .join(keys, "order_id", "left_anti"))
    out = summarise(before.unionByName(rest).withColumn("_sign", F.lit(-1)), old)
    back = summarise(batch.unionByName(rest).withColumn("_sign", F.lit(1)), new)
    return out.unionByName(back).groupBy(*GROUP).agg(
        *[F.sum(c).cast(t).alias(c) for c, t in TYPES.items()])


def _apply(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """The summary with its changes, and whether a row is new or one of its figures differs."""
    d = changes.select(*[F.col(c).alias(f"_{c}") for c in (*GROUP, *TYPES)], F.lit(True).alias("_new"))
    s = summary.select(*GROUP, *TYPES, F.lit(True).alias("_old"))
    both = s.join(d, (F.struct(*GROUP).eqNullSafe(F.struct(*[f"_{c}" for c in GROUP]))), "full_outer")
    total = {c: F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0)) for c in TYPES}
    after = {"orders": total["orders"], "n_units": total["n_units"], "n_revenue": total["n_revenue"],
             "units": F.when(total["n_units"] > 0, total["units"]),
             "revenue": F.when(total["n_revenue"] > 0, total["revenue"])}
    same = F.col("_old").isNotNull()
    for c in ("orders", "units", "revenue"):
        same &= F.col(c).eqNullSafe(after[c])
    key = [F.when(F.col("_old"), F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in GROUP]
    return both.select(*key, *[after[c].cast(t).alias(c) for c, t in TYPES.items()],
                       (~same).alias("changed")).where("orders > 0")


def refresh_with_summary(ws: Workspace, as_of, run_ts, lookback_days: int | None = 1) -> None:
    """Load the star and bring the summary in line with it. All tables change, or none."""
    wh = ws.warehouse
    if not wh.exists(SUMMARY):
        wh.replace(SUMMARY, summarise(ws.table("fact_orders").withColumn("_sign", F.lit(1)),
                                      ws.table("dim_products")).withColumn("changed", F.lit(True)))
    results = build_star(ws, change_window(as_of, lookback_days), run_ts)
    summary = store(_apply(wh.read(SUMMARY), _changes(ws, *results[1:])), "sales-summary")
    take_back = wh.switch_all([(DIM_PRODUCTS_SPEC, results[1].written),
                               (DIM_CUSTOMERS_SPEC, results[0].written),
                               (FACT_ORDERS_SPEC, results[2].written)])
    try:
        wh.replace(SUMMARY, summary)
    except Exception:
        take_back()
        raise


def sales_summary_refresh(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF,
                          run_ts=STANDARD_RUN_TS) -> DataFrame:
    """The whole summary after a refresh of the star, with what the refresh changed."""
    ws = Workspace.open(spark, base_dir)
    refresh_with_summary(ws, as_of, run_ts)
    return ws.table(SUMMARY).select(*GROUP, "orders", "units", "revenue", "changed")


def _summary_sql(fact: str, products: str) -> str:
    return f"""SELECT o.order_date, p.category, count(*) AS orders, sum(o.quantity) AS units,
       sum(o.total_amount)::DECIMAL(20,2) AS revenue
FROM {fact} o LEFT JOIN {products} p ON o.product_id = p.product_id GROUP BY ALL"""


SALES_SUMMARY_REFRESH_SQL = f"""
WITH {ORDERS_AFTER_REFRESH_SQL},
{ACCEPTED_PRODUCTS_SQL},
np AS (SELECT product_id, category FROM a
       UNION ALL SELECT product_id, category FROM wh_dim_products
                 WHERE product_id NOT IN (SELECT product_id FROM a)),
old AS ({_summary_sql("wh_fact_orders", "wh_dim_products")}),
new AS ({_summary_sql("refreshed_orders", "np")})
SELECT n.*, NOT (old.orders IS NOT DISTINCT FROM n.orders AND old.units IS NOT DISTINCT FROM n.units
                 AND old.revenue IS NOT DISTINCT FROM n.revenue) AS changed
FROM new n LEFT JOIN old ON n.order_date IS NOT DISTINCT FROM old.order_date
                        AND n.category IS NOT DISTINCT FROM old.category
"""
