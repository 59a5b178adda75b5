"""Key, foreign-key and type checks. Each returns its offenders as a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import clamp_negative_amount, profit_margin
from ..functions.text import category_title, phone_format, state_upper, status_lower
from ..schemas import DIM_CUSTOMERS_SPEC, DIM_PRODUCTS_SPEC, FACT_ORDERS_SPEC, MARGIN_LIMIT
from .extract import supplier_enrich


def primary_key_check(df: DataFrame, key: str, batch_column: str | None = None) -> DataFrame:
    """Keys that are NULL or occur more than once (within each batch when ``batch_column`` is
    given), with ``copies`` (rows) and ``distinct_rows`` (different rows among them).

    Two aggregations with map-side combining: identical rows collapse first, then keys. A hot
    key therefore never gathers its rows in one task.
    """
    group = [batch_column, key] if batch_column else [key]
    identical = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = identical.groupBy(*group).agg(F.sum("_n").alias("copies"),
                                            F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where((F.col("copies") > 1) | F.col(key).isNull()).select(
        *group, F.col("copies").cast("bigint"), F.col("distinct_rows").cast("bigint"))


def foreign_key_check(child: DataFrame, child_key: str, fk: str, parent: DataFrame,
                      parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no parent key (a left anti-join); NULL passes."""
    parent_key = parent_key or fk
    parents = parent.select(F.col(parent_key).alias(fk))
    return (child.where(F.col(fk).isNotNull())
            .join(parents, fk, "left_anti")
            .select(F.col(child_key), F.col(fk)))


def order_key_check(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose customer or product key dangles: one row per order and key column."""
    c = foreign_key_check(orders, "order_id", "customer_id", customers).select(
        "order_id", F.lit("customer_id").alias("key_column"),
        F.col("customer_id").alias("key_value"))
    p = foreign_key_check(orders, "order_id", "product_id", products).select(
        "order_id", F.lit("product_id").alias("key_column"),
        F.col("product_id").alias("key_value"))
    return c.unionByName(p)


def _problems(df: DataFrame, entity: str, key: str, checks: list[tuple[str, str, Column]]):
    """Unpivot ``(column_name, problem, condition)`` checks into one row per offence."""
    entries = [F.when(cond, F.struct(F.lit(col).alias("column_name"),
                                     F.lit(problem).alias("problem")))
               for col, problem, cond in checks]
    found = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return (df.select(F.col(key).alias("key"), F.explode(found).alias("p"))
            .select(F.lit(entity).alias("entity"), "key", "p.column_name", "p.problem"))


def _too_long(spec) -> list[tuple[str, str, Column]]:
    return [(c, "too_long", F.length(F.col(c)) > n) for c, n in spec.max_lengths.items()]


def type_bounds_check(customers: DataFrame, products: DataFrame, suppliers: DataFrame,
                      orders: DataFrame) -> DataFrame:
    """Source values the warehouse columns cannot hold, judged as the loads would write them.

    ``too_long`` text, ``required_null`` money and an ``out_of_range`` margin, one row per
    (entity, key, column_name).
    """
    cust = customers.withColumns({"phone": phone_format("phone"), "state": state_upper("state")})
    prod = supplier_enrich(products, suppliers).withColumns(
        {"category": category_title("category"),
         "profit_margin": profit_margin("price", "cost")})
    ords = orders.withColumns({"status": status_lower("status"),
                               "total_amount": clamp_negative_amount("total_amount")})
    parts = [
        _problems(cust, "customers", "customer_id", _too_long(DIM_CUSTOMERS_SPEC)),
        _problems(prod, "products", "product_id", _too_long(DIM_PRODUCTS_SPEC) + [
            ("price", "required_null", F.col("price").isNull()),
            ("cost", "required_null", F.col("cost").isNull()),
            ("profit_margin", "out_of_range", F.abs(F.col("profit_margin")) > MARGIN_LIMIT)]),
        _problems(ords, "orders", "order_id", _too_long(FACT_ORDERS_SPEC) + [
            ("total_amount", "required_null", F.col("total_amount").isNull())]),
    ]
    return reduce(DataFrame.unionByName, parts)
