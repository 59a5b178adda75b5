"""Change-window extracts and the supplier enrichment join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.temporal import change_window_start, ntz_literal


def incremental_filter(df: DataFrame, as_of, column: str = "updated_at",
                       lookback_days: int | None = 1) -> DataFrame:
    """Rows changed at or after midnight ``lookback_days`` before ``as_of``.

    There is no upper bound, so rows stamped in the future pass; a NULL change time never does.
    ``lookback_days=None`` selects every row (a first full load). The bound is a literal, so it
    reaches the Parquet or JDBC scan as a pushed filter.
    """
    if lookback_days is None:
        return df
    return df.where(F.col(column) >= ntz_literal(change_window_start(as_of, lookback_days)))


def supplier_enrich(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add ``supplier_name`` to every product by a many-to-one left join on ``supplier_id``.

    A product without a supplier, or whose supplier is missing, gets NULL. Only two supplier
    columns are read, and the join never drops or repeats a product as supplier ids are unique.
    """
    names = suppliers.select("supplier_id", "supplier_name")
    return products.join(names, "supplier_id", "left").select(*products.columns, "supplier_name")


def extract_customers(customers: DataFrame, as_of, lookback_days: int | None = 1) -> DataFrame:
    return incremental_filter(customers, as_of, lookback_days=lookback_days)


def extract_suppliers(suppliers: DataFrame, as_of, lookback_days: int | None = 1) -> DataFrame:
    return incremental_filter(suppliers, as_of, lookback_days=lookback_days)


def extract_orders(orders: DataFrame, as_of, lookback_days: int | None = 1) -> DataFrame:
    """Changed orders, judged by ``updated_at``; ``order_date`` is never consulted."""
    return incremental_filter(orders, as_of, lookback_days=lookback_days)


def extract_products(products: DataFrame, suppliers: DataFrame, as_of,
                     lookback_days: int | None = 1) -> DataFrame:
    """Changed products with their supplier's current name.

    Only the product's change time counts: a renamed supplier selects nothing.
    """
    return supplier_enrich(incremental_filter(products, as_of, lookback_days=lookback_days),
                           suppliers)


def order_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort an extract by its key, ascending, as a range-partitioned global sort."""
    return df.orderBy(F.col(key).asc())
