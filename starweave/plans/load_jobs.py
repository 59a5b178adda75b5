"""Load jobs over a folder of tables: each returns the warehouse table, or report, after the run.

The warehouse starts as the stored ``wh_*`` tables of the folder (or empty for a first load);
new table versions go to the shared work folder, never into the input folder.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import margin_to_decimal, profit_margin
from ..functions.temporal import ntz_literal
from ..operators.cleanse import quarantine_rows, REASONS
from ..operators.extract import extract_customers, extract_orders, extract_products
from ..operators.upsert import affected_rows, upsert
from ..operators.validate import type_bounds_check as bounds_check
from ..schemas import DIM_CUSTOMERS_SPEC, DIM_PRODUCTS_SPEC, FACT_ORDERS_SPEC
from ..session import store
from ..sources.files import read_table
from .loads import (LoadResult, build_version, change_window, customer_batch, load_customers,
                    load_orders, load_products, order_batch, product_batch, refresh_warehouse,
                    stage_batch, switch, write_quarantine)
from .params import STANDARD_AS_OF, STANDARD_RUN_TS
from .workspace import Workspace

log = logging.getLogger(__name__)

REPORT_SCHEMA = ("table_name string, extracted bigint, rejected bigint, inserted bigint, "
                 "updated bigint, affected bigint, rows_after bigint")


def customers_load(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF,
                   run_ts=STANDARD_RUN_TS) -> DataFrame:
    """Incremental customer load; returns ``dim_customers`` after the run."""
    ws = Workspace.open(spark, base_dir, tables=("dim_customers",))
    load_customers(ws, as_of, run_ts)
    return ws.table("dim_customers")


def products_load(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF,
                  run_ts=STANDARD_RUN_TS) -> DataFrame:
    """Incremental product load; returns ``dim_products`` after the run."""
    ws = Workspace.open(spark, base_dir, tables=("dim_products",))
    load_products(ws, as_of, run_ts)
    return ws.table("dim_products")


def orders_load(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF,
                run_ts=STANDARD_RUN_TS) -> DataFrame:
    """Incremental order load against the stored dimensions; returns ``fact_orders``.

    The dimensions are only read for their keys, straight from the folder.
    """
    ws = Workspace.open(spark, base_dir, tables=("fact_orders",))
    load_orders(ws, as_of, run_ts, customers=read_table(spark, base_dir, "wh_dim_customers"),
                products=read_table(spark, base_dir, "wh_dim_products"))
    return ws.table("fact_orders")


def skip_empty_batch(spark: SparkSession, base_dir: str, as_of="2030-01-01",
                     run_ts="2030-01-01 06:00:00") -> DataFrame:
    """The customer load on a window that selects nothing: it warns and rewrites nothing."""
    return customers_load(spark, base_dir, as_of, run_ts)


def _report(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    rows = [r.as_row() for r in results]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def warehouse_refresh(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF,
                      run_ts=STANDARD_RUN_TS) -> DataFrame:
    """One run of the whole star, dimensions before the fact, with per-table counts."""
    ws = Workspace.open(spark, base_dir)
    return _report(spark, refresh_warehouse(ws, as_of, run_ts))


def warehouse_initial_load(spark: SparkSession, base_dir: str,
                           run_ts=STANDARD_RUN_TS) -> DataFrame:
    """First full load of an empty star from every source row, whatever its change time."""
    ws = Workspace.open(spark, base_dir, start_empty=True)
    results = refresh_warehouse(ws, None, run_ts, lookback_days=None)
    rows = [(r.table_name, r.rows_after, r.rejected) for r in results]
    return spark.createDataFrame(rows, "table_name string, loaded bigint, rejected bigint")


def full_refresh(spark: SparkSession, base_dir: str, run_ts=STANDARD_RUN_TS) -> DataFrame:
    """Replace the whole product dimension with a fresh load of every source product.

    The new content is written to a new version and the table switched to it, so readers see
    the old or the new table, never an empty one.
    """
    ws = Workspace.open(spark, base_dir, tables=("dim_products",))
    staged = stage_batch(ws, product_batch(ws, change_window(None, None)), DIM_PRODUCTS_SPEC)
    write_quarantine(spark, staged)
    switch(ws, [build_version(ws, staged, run_ts, replace_all=True)])
    return ws.table("dim_products")


def supplier_name_refresh(spark: SparkSession, base_dir: str,
                          run_ts=STANDARD_RUN_TS) -> DataFrame:
    """Give every stored product its supplier's current name, and return the dimension.

    A supplier's change never selects its products for the product load, so their copies of its
    name go stale. Only key ranges with a renamed supplier are written. Names too long for the
    column are not taken over; their products are listed in the run folder.
    """
    ws = Workspace.open(spark, base_dir, tables=("dim_products",))
    wh, spec = ws.warehouse, DIM_PRODUCTS_SPEC
    names = ws.source("src_suppliers").select("supplier_id", F.col("supplier_name").alias("_name"),
                                              F.lit(True).alias("_known"))
    fits = F.coalesce(F.length("_name") <= spec.max_lengths["supplier_name"], F.lit(True))
    stale = F.col("_known").isNotNull() & ~F.col("_name").eqNullSafe(F.col("supplier_name"))
    joined = ws.table("dim_products").join(names, "supplier_id", "left")
    too_long = store(joined.where(stale & ~fits).select("product_id", "supplier_id", "_name"),
                     "supplier-name-quarantine")
    if held := too_long.count():
        log.warning("%d products keep their stored supplier name: the new one is too long", held)
    ranges = wh.touched_ranges(spec, joined.where(stale & fits))

    def renew(rows: DataFrame) -> DataFrame:
        return rows.join(names, "supplier_id", "left").withColumns({
            "supplier_name": F.when(stale & fits, F.col("_name")).otherwise(F.col("supplier_name")),
            spec.stamp: F.when(stale & fits, ntz_literal(run_ts)).otherwise(F.col(spec.stamp))})

    if ranges:
        wh.switch_ranges(spec, wh.rewrite(spec, ranges, renew))
    return ws.table("dim_products")


def _window_upsert(spark, base_dir, spec, batch: DataFrame, run_ts) -> DataFrame:
    """Upsert ``batch`` as given into the stored table, rewriting touched ranges.

    The batch is written first, so it is computed once and cannot change between its uses.
    """
    ws = Workspace.open(spark, base_dir, tables=(spec.name,))
    wh = ws.warehouse
    batch = store(batch.select(*spec.batch_columns), f"{spec.name}-batch")
    wh.switch_ranges(spec, wh.rewrite(
        spec, wh.touched_ranges(spec, batch),
        lambda stored: upsert(stored, batch, spec.key, run_ts, keep_on_update=spec.keep_on_update,
                              stamp=spec.stamp).table))
    return ws.table(spec.name)


def upsert_dim_customers(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF,
                         run_ts=STANDARD_RUN_TS) -> DataFrame:
    """The raw changed customers upserted into the dimension, nothing cleansed."""
    batch = extract_customers(read_table(spark, base_dir, "src_customers"), as_of)
    return _window_upsert(spark, base_dir, DIM_CUSTOMERS_SPEC, batch, run_ts)


def upsert_dim_products(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF,
                        run_ts=STANDARD_RUN_TS) -> DataFrame:
    """Changed products with supplier name and stored margin upserted into the dimension."""
    batch = extract_products(read_table(spark, base_dir, "src_products"),
                             read_table(spark, base_dir, "src_suppliers"), as_of)
    batch = batch.withColumn("profit_margin",
                             margin_to_decimal(profit_margin("price", "cost")))
    return _window_upsert(spark, base_dir, DIM_PRODUCTS_SPEC, batch, run_ts)


def upsert_fact_orders(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF,
                       run_ts=STANDARD_RUN_TS) -> DataFrame:
    """The raw changed orders upserted into the fact, foreign keys and dates included."""
    batch = extract_orders(read_table(spark, base_dir, "src_orders"), as_of)
    return _window_upsert(spark, base_dir, FACT_ORDERS_SPEC, batch, run_ts)


def upsert_affected_rows(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF) -> DataFrame:
    """Inserted, updated and affected rows of the changed-customer batch, read from keys only."""
    batch = extract_customers(read_table(spark, base_dir, "src_customers"), as_of)
    return affected_rows(read_table(spark, base_dir, "wh_dim_customers"), batch, "customer_id")


UPSERT_AFFECTED_ROWS_SQL = """
WITH b AS (SELECT customer_id FROM src_customers
           WHERE updated_at >= TIMESTAMP '2024-01-29 00:00:00'),
     f AS (SELECT count(*) FILTER (WHERE d.customer_id IS NULL) AS inserted,
                  count(*) FILTER (WHERE d.customer_id IS NOT NULL) AS updated
           FROM b LEFT JOIN wh_dim_customers d ON b.customer_id = d.customer_id)
SELECT inserted, updated, inserted + 2 * updated AS affected FROM f
"""


def _batches_as_given(spark, base_dir, as_of):
    ws = Workspace(spark, base_dir, None, None)
    dim_c = read_table(spark, base_dir, "wh_dim_customers")
    dim_p = read_table(spark, base_dir, "wh_dim_products")
    changed = change_window(as_of)
    return [(DIM_CUSTOMERS_SPEC, customer_batch(ws, changed)),
            (DIM_PRODUCTS_SPEC, product_batch(ws, changed)),
            (FACT_ORDERS_SPEC, order_batch(ws, changed, dim_c, dim_p))]


def quarantine_report(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF) -> DataFrame:
    """Every changed row of the three loads that cannot be loaded, once per reason."""
    parts = [quarantine_rows(prepared, spec)
             for spec, prepared in _batches_as_given(spark, base_dir, as_of)]
    return reduce(DataFrame.unionByName, parts)


def load_batch_gate(spark: SparkSession, base_dir: str, as_of=STANDARD_AS_OF) -> DataFrame:
    """Whether each entity's batch would load when one bad row fails the whole batch."""
    parts = []
    for spec, prepared in _batches_as_given(spark, base_dir, as_of):
        parts.append(prepared.agg(
            F.count(F.lit(1)).alias("batch_rows"),
            F.count_if(F.size(REASONS) > 0).alias("bad_rows"),
        ).select(F.lit(spec.entity).alias("entity"), "batch_rows", "bad_rows",
                 (F.col("bad_rows") == 0).alias("accepted")))
    return reduce(DataFrame.unionByName, parts)


def type_bounds_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source values the warehouse cannot hold, over all source rows."""
    return bounds_check(read_table(spark, base_dir, "src_customers"),
                        read_table(spark, base_dir, "src_products"),
                        read_table(spark, base_dir, "src_suppliers"),
                        read_table(spark, base_dir, "src_orders"))


# DuckDB text of the rules the loads apply, used by the reference SQL below.
_PHONE_SQL = r"""CASE WHEN length(regexp_replace(coalesce(phone, 'None'), '[^\p{Nd}]', '', 'g')) = 10
  THEN '(' || substr(regexp_replace(phone, '[^\p{Nd}]', '', 'g'), 1, 3) || ') '
       || substr(regexp_replace(phone, '[^\p{Nd}]', '', 'g'), 4, 3) || '-'
       || substr(regexp_replace(phone, '[^\p{Nd}]', '', 'g'), 7, 4)
  ELSE coalesce(phone, 'None') END"""
_STATE_SQL = "upper(replace(coalesce(state, 'None'), 'ß', 'SS'))"
_STATUS_SQL = "lower(replace(coalesce(status, 'None'), 'İ', 'i' || chr(775)))"
_CATEGORY_SQL = r"""array_to_string(list_transform(
  regexp_extract_all(coalesce(category, 'None'), '[\p{Lu}\p{Ll}\p{Lt}]*[^\p{Lu}\p{Ll}\p{Lt}]?'),
  lambda w: concat(upper(w[1]), lower(w[2:]))), '')"""
_MARGIN_SQL = """CASE WHEN price IS NULL OR cost IS NULL THEN NULL WHEN price <= 0 THEN 0.0
  ELSE printf('%.2f', ((price::DOUBLE - cost::DOUBLE) / price::DOUBLE) * 100)::DOUBLE END"""
_WINDOW_SQL = "updated_at >= TIMESTAMP '2024-01-29 00:00:00'"
_RUN_TS_SQL = "TIMESTAMP '2024-01-30 18:00:00'"


def round_sql(c: str) -> str:
    return f"date_trunc('second', {c} + INTERVAL 500 MILLISECOND)"


def _fits(limits: dict) -> str:
    return " AND ".join(f"coalesce(length({c}), 0) <= {n}" for c, n in limits.items())


def _upsert_sql(target: str, key: str, columns: list[str]) -> str:
    """Stored rows outside the accepted batch ``a`` plus the batch with stored creation times."""
    values = []
    for c in columns:
        if c == "created_at":
            values.append(f"CASE WHEN t.{key} IS NOT NULL THEN t.created_at "
                          f"ELSE {round_sql('a.created_at')} END AS created_at")
        elif c == "updated_at":
            values.append(f"{round_sql('a.updated_at')} AS updated_at")
        elif c == "etl_timestamp":
            values.append(f"{_RUN_TS_SQL} AS etl_timestamp")
        else:
            values.append(f"a.{c}")
    return (f"SELECT * FROM {target} s WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.{key} = s.{key})\n"
            f"UNION ALL\nSELECT {', '.join(values)}\n"
            f"FROM a LEFT JOIN {target} t ON a.{key} = t.{key}")


CUSTOMERS_LOAD_SQL = f"""
WITH b AS (
  SELECT customer_id, first_name, last_name, email, {_PHONE_SQL} AS phone, address, city,
         {_STATE_SQL} AS state, zip_code, created_at, updated_at
  FROM src_customers WHERE {_WINDOW_SQL}),
a AS (SELECT * FROM b WHERE {_fits(DIM_CUSTOMERS_SPEC.max_lengths)})
{_upsert_sql("wh_dim_customers", "customer_id", DIM_CUSTOMERS_SPEC.columns)}
"""

# The changed products that can be loaded, as the common table expression ``a``.
ACCEPTED_PRODUCTS_SQL = f"""b AS (
  SELECT p.product_id, p.product_name, p.supplier_id, s.supplier_name,
         {_CATEGORY_SQL} AS category, p.price, p.cost, {_MARGIN_SQL} AS margin,
         p.stock_quantity, p.created_at, p.updated_at
  FROM src_products p LEFT JOIN src_suppliers s ON p.supplier_id = s.supplier_id
  WHERE p.{_WINDOW_SQL}),
a AS (SELECT product_id, product_name, supplier_id, supplier_name, category, price, cost,
             margin::DECIMAL(5,2) AS profit_margin, stock_quantity, created_at, updated_at
      FROM b WHERE price IS NOT NULL AND cost IS NOT NULL AND abs(margin) <= 999.99
        AND {_fits(DIM_PRODUCTS_SPEC.max_lengths)})"""

PRODUCTS_LOAD_SQL = f"""
WITH {ACCEPTED_PRODUCTS_SQL}
{_upsert_sql("wh_dim_products", "product_id", DIM_PRODUCTS_SPEC.columns)}
"""

ORDERS_LOAD_SQL = f"""
WITH b AS (
  SELECT order_id, customer_id, product_id, quantity, unit_price,
         CASE WHEN total_amount < 0 THEN 0.00::DECIMAL(10,2) ELSE total_amount END
           AS total_amount,
         order_date, {_STATUS_SQL} AS status, created_at, updated_at
  FROM src_orders WHERE {_WINDOW_SQL}),
a AS (SELECT * FROM b
      WHERE total_amount IS NOT NULL AND {_fits(FACT_ORDERS_SPEC.max_lengths)}
        AND (customer_id IS NULL
             OR customer_id IN (SELECT customer_id FROM wh_dim_customers))
        AND (product_id IS NULL OR product_id IN (SELECT product_id FROM wh_dim_products)))
{_upsert_sql("wh_fact_orders", "order_id", FACT_ORDERS_SPEC.columns)}
"""

UPSERT_DIM_CUSTOMERS_SQL = f"""
WITH a AS (SELECT * FROM src_customers WHERE {_WINDOW_SQL})
SELECT * FROM wh_dim_customers s
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.customer_id = s.customer_id)
UNION ALL
SELECT a.* EXCLUDE (created_at, updated_at),
       CASE WHEN t.customer_id IS NOT NULL THEN t.created_at ELSE a.created_at END,
       a.updated_at, {_RUN_TS_SQL}
FROM a LEFT JOIN wh_dim_customers t ON a.customer_id = t.customer_id
"""

UPSERT_FACT_ORDERS_SQL = f"""
WITH a AS (SELECT * FROM src_orders WHERE {_WINDOW_SQL})
SELECT * FROM wh_fact_orders s WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.order_id = s.order_id)
UNION ALL
SELECT a.* EXCLUDE (created_at, updated_at),
       CASE WHEN t.order_id IS NOT NULL THEN t.created_at ELSE a.created_at END,
       a.updated_at, {_RUN_TS_SQL}
FROM a LEFT JOIN wh_fact_orders t ON a.order_id = t.order_id
"""

QUARANTINE_REPORT_SQL = f"""
WITH c AS (
  SELECT customer_id AS key, first_name, last_name, email, {_PHONE_SQL} AS phone, address,
         city, {_STATE_SQL} AS state, zip_code
  FROM src_customers WHERE {_WINDOW_SQL}),
p AS (
  SELECT p.product_id AS key, p.product_name, s.supplier_name, {_CATEGORY_SQL} AS category,
         p.price, p.cost, {_MARGIN_SQL} AS margin
  FROM src_products p LEFT JOIN src_suppliers s ON p.supplier_id = s.supplier_id
  WHERE p.{_WINDOW_SQL}),
o AS (
  SELECT order_id AS key, customer_id, product_id, total_amount, {_STATUS_SQL} AS status
  FROM src_orders WHERE {_WINDOW_SQL})
""" + " UNION ALL ".join(
    [f"SELECT 'customers' AS entity, key, 'too_long:{c}' AS reason FROM c WHERE length({c}) > {n}"
     for c, n in DIM_CUSTOMERS_SPEC.max_lengths.items()]
    + ["SELECT 'products', key, 'null_price' FROM p WHERE price IS NULL",
       "SELECT 'products', key, 'null_cost' FROM p WHERE cost IS NULL",
       "SELECT 'products', key, 'margin_out_of_range' FROM p WHERE abs(margin) > 999.99"]
    + [f"SELECT 'products', key, 'too_long:{c}' FROM p WHERE length({c}) > {n}"
       for c, n in DIM_PRODUCTS_SPEC.max_lengths.items()]
    + ["SELECT 'orders', key, 'null_total_amount' FROM o WHERE total_amount IS NULL",
       "SELECT 'orders', key, 'too_long:status' FROM o WHERE length(status) > 20",
       "SELECT 'orders', key, 'unknown_customer' FROM o WHERE customer_id IS NOT NULL AND "
       "customer_id NOT IN (SELECT customer_id FROM wh_dim_customers)",
       "SELECT 'orders', key, 'unknown_product' FROM o WHERE product_id IS NOT NULL AND "
       "product_id NOT IN (SELECT product_id FROM wh_dim_products)"])

CONFORM_CUSTOMERS_SQL = f"""
WITH b AS (
  SELECT customer_id, first_name, last_name, email, {_PHONE_SQL} AS phone, address, city,
         {_STATE_SQL} AS state, zip_code, created_at, updated_at
  FROM src_customers WHERE {_WINDOW_SQL})
SELECT customer_id, first_name, last_name, email, phone, address, city, state, zip_code,
       {round_sql("created_at")} AS created_at, {round_sql("updated_at")} AS updated_at,
       {_RUN_TS_SQL} AS etl_timestamp
FROM b WHERE {_fits(DIM_CUSTOMERS_SPEC.max_lengths)}
"""

UPSERT_DIM_PRODUCTS_SQL = f"""
WITH a AS (
  SELECT p.product_id, p.product_name, p.supplier_id, s.supplier_name, p.category, p.price,
         p.cost, CASE WHEN abs(m) <= 999.99 THEN m::DECIMAL(5,2) END AS profit_margin,
         p.stock_quantity, p.created_at, p.updated_at
  FROM (SELECT *, {_MARGIN_SQL} AS m FROM src_products) p
  LEFT JOIN src_suppliers s ON p.supplier_id = s.supplier_id
  WHERE p.{_WINDOW_SQL})
SELECT * FROM wh_dim_products s WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.product_id = s.product_id)
UNION ALL
SELECT a.* EXCLUDE (created_at, updated_at),
       CASE WHEN t.product_id IS NOT NULL THEN t.created_at ELSE a.created_at END,
       a.updated_at, {_RUN_TS_SQL}
FROM a LEFT JOIN wh_dim_products t ON a.product_id = t.product_id
"""

FULL_REFRESH_SQL = f"""
WITH b AS (
  SELECT p.product_id, p.product_name, p.supplier_id, s.supplier_name,
         {_CATEGORY_SQL} AS category, p.price, p.cost, {_MARGIN_SQL} AS margin,
         p.stock_quantity, p.created_at, p.updated_at
  FROM src_products p LEFT JOIN src_suppliers s ON p.supplier_id = s.supplier_id)
SELECT product_id, product_name, supplier_id, supplier_name, category, price, cost,
       margin::DECIMAL(5,2) AS profit_margin, stock_quantity,
       {round_sql("created_at")} AS created_at, {round_sql("updated_at")} AS updated_at,
       {_RUN_TS_SQL} AS etl_timestamp
FROM b WHERE price IS NOT NULL AND cost IS NOT NULL AND abs(margin) <= 999.99
  AND {_fits(DIM_PRODUCTS_SPEC.max_lengths)}
"""

LOAD_BATCH_GATE_SQL = f"""
WITH q AS ({QUARANTINE_REPORT_SQL}),
bad AS (SELECT entity, count(DISTINCT key) AS bad_rows FROM q GROUP BY entity),
n AS (SELECT 'customers' AS entity, count(*) AS batch_rows FROM src_customers WHERE {_WINDOW_SQL}
      UNION ALL SELECT 'products', count(*) FROM src_products WHERE {_WINDOW_SQL}
      UNION ALL SELECT 'orders', count(*) FROM src_orders WHERE {_WINDOW_SQL})
SELECT n.entity, n.batch_rows, coalesce(bad.bad_rows, 0) AS bad_rows,
       coalesce(bad.bad_rows, 0) = 0 AS accepted
FROM n LEFT JOIN bad USING (entity)
"""

TYPE_BOUNDS_CHECK_SQL = f"""
WITH c AS (
  SELECT customer_id AS key, first_name, last_name, email, {_PHONE_SQL} AS phone, address,
         city, {_STATE_SQL} AS state, zip_code FROM src_customers),
p AS (
  SELECT p.product_id AS key, p.product_name, s.supplier_name, {_CATEGORY_SQL} AS category,
         p.price, p.cost, {_MARGIN_SQL} AS margin
  FROM src_products p LEFT JOIN src_suppliers s ON p.supplier_id = s.supplier_id),
o AS (SELECT order_id AS key, total_amount, {_STATUS_SQL} AS status FROM src_orders)
""" + " UNION ALL ".join(
    [f"SELECT 'customers' AS entity, key, '{c}' AS column_name, 'too_long' AS problem "
     f"FROM c WHERE length({c}) > {n}" for c, n in DIM_CUSTOMERS_SPEC.max_lengths.items()]
    + [f"SELECT 'products', key, '{c}', 'too_long' FROM p WHERE length({c}) > {n}"
       for c, n in DIM_PRODUCTS_SPEC.max_lengths.items()]
    + ["SELECT 'products', key, 'price', 'required_null' FROM p WHERE price IS NULL",
       "SELECT 'products', key, 'cost', 'required_null' FROM p WHERE cost IS NULL",
       "SELECT 'products', key, 'profit_margin', 'out_of_range' FROM p WHERE abs(margin) > 999.99",
       "SELECT 'orders', key, 'status', 'too_long' FROM o WHERE length(status) > 20",
       "SELECT 'orders', key, 'total_amount', 'required_null' FROM o WHERE total_amount IS NULL"])

# What a first full load accepts, as the common table expressions ``ca``, ``pa`` and ``oa``.
INITIAL_STAR_SQL = f"""c AS (
  SELECT customer_id, first_name, last_name, email, {_PHONE_SQL} AS phone, address, city,
         {_STATE_SQL} AS state, zip_code FROM src_customers),
ca AS (SELECT customer_id FROM c WHERE {_fits(DIM_CUSTOMERS_SPEC.max_lengths)}),
p AS (
  SELECT p.product_id, p.product_name, s.supplier_name, {_CATEGORY_SQL} AS category,
         p.price, p.cost, {_MARGIN_SQL} AS margin
  FROM src_products p LEFT JOIN src_suppliers s ON p.supplier_id = s.supplier_id),
pa AS (SELECT product_id FROM p WHERE price IS NOT NULL AND cost IS NOT NULL
         AND abs(margin) <= 999.99 AND {_fits(DIM_PRODUCTS_SPEC.max_lengths)}),
o AS (SELECT order_id, customer_id, product_id, total_amount, {_STATUS_SQL} AS status
      FROM src_orders),
oa AS (SELECT order_id FROM o WHERE total_amount IS NOT NULL AND length(status) <= 20
         AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM ca))
         AND (product_id IS NULL OR product_id IN (SELECT product_id FROM pa)))"""

WAREHOUSE_INITIAL_LOAD_SQL = f"""
WITH {INITIAL_STAR_SQL}
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM ca) AS loaded,
       (SELECT count(*) FROM c) - (SELECT count(*) FROM ca) AS rejected
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM pa),
       (SELECT count(*) FROM p) - (SELECT count(*) FROM pa)
UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM oa),
       (SELECT count(*) FROM o) - (SELECT count(*) FROM oa)
"""

def star_counts_sql(customers: str, products: str, orders: str) -> str:
    """What one load of the given source rows counts per table: extracted, accepted, updated and
    stored before, as the common table expression ``r``."""
    return f"""cb AS (
  SELECT customer_id, first_name, last_name, email, {_PHONE_SQL} AS phone, address, city,
         {_STATE_SQL} AS state, zip_code FROM {customers}),
ca AS (SELECT customer_id AS k FROM cb WHERE {_fits(DIM_CUSTOMERS_SPEC.max_lengths)}),
pb AS (
  SELECT p.product_id, p.product_name, s.supplier_name, {_CATEGORY_SQL} AS category,
         p.price, p.cost, {_MARGIN_SQL} AS margin
  FROM {products} p LEFT JOIN src_suppliers s ON p.supplier_id = s.supplier_id),
pa AS (SELECT product_id AS k FROM pb WHERE price IS NOT NULL AND cost IS NOT NULL
         AND abs(margin) <= 999.99 AND {_fits(DIM_PRODUCTS_SPEC.max_lengths)}),
ob AS (SELECT order_id, customer_id, product_id, total_amount, {_STATUS_SQL} AS status
       FROM {orders}),
oa AS (SELECT order_id AS k FROM ob WHERE total_amount IS NOT NULL AND length(status) <= 20
         AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM wh_dim_customers)
              OR customer_id IN (SELECT k FROM ca))
         AND (product_id IS NULL OR product_id IN (SELECT product_id FROM wh_dim_products)
              OR product_id IN (SELECT k FROM pa))),
r AS (
  SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM cb) AS extracted,
         (SELECT count(*) FROM ca) AS accepted,
         (SELECT count(*) FROM ca WHERE k IN (SELECT customer_id FROM wh_dim_customers))
           AS updated,
         (SELECT count(*) FROM wh_dim_customers) AS stored
  UNION ALL
  SELECT 'dim_products', (SELECT count(*) FROM pb), (SELECT count(*) FROM pa),
         (SELECT count(*) FROM pa WHERE k IN (SELECT product_id FROM wh_dim_products)),
         (SELECT count(*) FROM wh_dim_products)
  UNION ALL
  SELECT 'fact_orders', (SELECT count(*) FROM ob), (SELECT count(*) FROM oa),
         (SELECT count(*) FROM oa WHERE k IN (SELECT order_id FROM wh_fact_orders)),
         (SELECT count(*) FROM wh_fact_orders))"""


# The source rows in the change window, as relations.
WINDOW_SOURCES = tuple(f"(SELECT * FROM src_{t} WHERE {_WINDOW_SQL})"
                       for t in ("customers", "products", "orders"))

# The order fact after a refresh of the star, as the common table expression ``refreshed_orders``.
ORDERS_AFTER_REFRESH_SQL = f"""{star_counts_sql(*WINDOW_SOURCES)},
refreshed_orders AS (
  SELECT product_id, order_date, quantity, total_amount FROM wh_fact_orders
  WHERE order_id NOT IN (SELECT k FROM oa)
  UNION ALL
  SELECT product_id, order_date, quantity, greatest(total_amount, 0) FROM src_orders
  WHERE order_id IN (SELECT k FROM oa))"""

WAREHOUSE_REFRESH_SQL = f"""
WITH {star_counts_sql(*WINDOW_SOURCES)}
SELECT table_name, extracted, extracted - accepted AS rejected, accepted - updated AS inserted,
       updated, accepted - updated + 2 * updated AS affected,
       stored + accepted - updated AS rows_after
FROM r
"""

SKIP_EMPTY_BATCH_SQL = (CUSTOMERS_LOAD_SQL
                        .replace("2024-01-29 00:00:00", "2029-12-31 00:00:00")
                        .replace("2024-01-30 18:00:00", "2030-01-01 06:00:00"))


SUPPLIER_NAME_REFRESH_SQL = """
SELECT p.product_id, p.product_name, p.supplier_id,
       CASE WHEN renamed THEN s.supplier_name ELSE p.supplier_name END AS supplier_name,
       p.category, p.price, p.cost, p.profit_margin, p.stock_quantity, p.created_at, p.updated_at,
       CASE WHEN renamed THEN TIMESTAMP '2024-01-30 18:00:00' ELSE p.etl_timestamp END
         AS etl_timestamp
FROM wh_dim_products p LEFT JOIN src_suppliers s ON p.supplier_id = s.supplier_id,
LATERAL (SELECT s.supplier_id IS NOT NULL AND s.supplier_name IS DISTINCT FROM p.supplier_name
                AND coalesce(length(s.supplier_name), 0) <= 100 AS renamed)
"""
