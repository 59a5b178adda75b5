"""Cleansing and rejection rules of the three loads.

Each ``prepare_*`` function applies the entity's column rules and attaches ``_reasons``, the array
of reasons why a row cannot be written to its warehouse table (empty when it can). Rules are native
column expressions, so a batch is cleansed and judged in one pass inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import clamp_negative_amount, margin_to_decimal, profit_margin
from ..functions.temporal import ntz_literal, round_to_second
from ..functions.text import category_title, phone_format, state_upper, status_lower
from ..schemas import (DIM_CUSTOMERS_SPEC, DIM_PRODUCTS_SPEC, FACT_ORDERS_SPEC, MARGIN_LIMIT,
                       TargetSpec)
from ..session import store

REASONS = "_reasons"


def _reasons(*checks: Column) -> Column:
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def too_long_checks(spec: TargetSpec) -> list[Column]:
    return [F.when(F.length(F.col(c)) > n, F.lit(f"too_long:{c}"))
            for c, n in spec.max_lengths.items()]


def cleanse_customers(batch: DataFrame) -> DataFrame:
    """Phone as ``(XXX) XXX-XXXX`` when it has ten digits; state upper-cased."""
    return batch.withColumns({"phone": phone_format("phone"), "state": state_upper("state")})


def cleanse_products(batch: DataFrame) -> DataFrame:
    """Title-cased category and the margin, still as a double (``_margin``)."""
    return batch.withColumns({"category": category_title("category"),
                              "_margin": profit_margin("price", "cost")})


def cleanse_orders(batch: DataFrame) -> DataFrame:
    """Lower-cased status and negative totals clamped to zero."""
    return batch.withColumns({"status": status_lower("status"),
                              "total_amount": clamp_negative_amount("total_amount")})


def prepare_customers(batch: DataFrame) -> DataFrame:
    spec = DIM_CUSTOMERS_SPEC
    out = cleanse_customers(batch)
    return out.select(*spec.batch_columns, _reasons(*too_long_checks(spec)).alias(REASONS))


def prepare_products(batch: DataFrame) -> DataFrame:
    """Expects the product batch already enriched with ``supplier_name``."""
    spec = DIM_PRODUCTS_SPEC
    out = cleanse_products(batch)
    checks = [
        F.when(F.col("price").isNull(), F.lit("null_price")),
        F.when(F.col("cost").isNull(), F.lit("null_cost")),
        F.when(F.abs(F.col("_margin")) > MARGIN_LIMIT, F.lit("margin_out_of_range")),
        *too_long_checks(spec),
    ]
    out = out.withColumn("profit_margin", margin_to_decimal("_margin"))
    return out.select(*spec.batch_columns, _reasons(*checks).alias(REASONS))


# Given distinct keys, a table in which each of them is found that exists.
KeyLookup = Callable[[DataFrame], DataFrame]


def known_keys(batch: DataFrame, key: str, dimension: DataFrame | KeyLookup) -> DataFrame:
    """The distinct keys of ``batch`` that ``dimension`` has, as a written table.

    Only the batch's own keys are looked up, and no more than them is written. An aggregation right
    below a join would keep the orders of a frequent customer in one task; a written table lets
    adaptive execution split them.
    """
    asked = batch.select(key).where(F.col(key).isNotNull()).distinct()
    table = dimension if isinstance(dimension, DataFrame) else dimension(asked)
    return store(table.select(key).join(asked, key, "left_semi").distinct(), f"known-{key}")


def prepare_orders(batch: DataFrame, customers: DataFrame | KeyLookup | None,
                   products: DataFrame | KeyLookup | None, carry: tuple = ()) -> DataFrame:
    """Cleanse orders and check both foreign keys against the given dimensions.

    A NULL key passes; a key absent from its dimension is rejected. ``batch`` is read several times,
    so it must be a table that doesn't change meanwhile. ``carry`` columns are kept alongside.
    """
    spec = FACT_ORDERS_SPEC
    out = cleanse_orders(batch)
    checks = [F.when(F.col("total_amount").isNull(), F.lit("null_total_amount")),
              *too_long_checks(spec)]
    for key, dimension, reason in (("customer_id", customers, "unknown_customer"),
                                   ("product_id", products, "unknown_product")):
        if dimension is not None:
            known = known_keys(batch, key, dimension).withColumn(f"_known_{key}", F.lit(True))
            out = out.join(known, key, "left")
            checks.append(F.when(F.col(key).isNotNull() & F.col(f"_known_{key}").isNull(),
                                 F.lit(reason)))
    return out.select(*spec.batch_columns, *carry, _reasons(*checks).alias(REASONS))


def accepted(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.size(REASONS) == 0).drop(REASONS)


def rejected(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.size(REASONS) > 0)


def quarantine_rows(prepared: DataFrame, spec: TargetSpec) -> DataFrame:
    """One row per (entity, key, reason) of every rejected row."""
    return (rejected(prepared)
            .select(F.lit(spec.entity).alias("entity"), F.col(spec.key).alias("key"),
                    F.explode(REASONS).alias("reason")))


def conform_to_target(batch: DataFrame, spec: TargetSpec, run_ts=None) -> DataFrame:
    """Put a batch in the target's column order and types.

    Timestamps are rounded to whole seconds, as the warehouse stores them. With ``run_ts`` the
    load stamp is set to it; otherwise a stamp column already in the batch is kept. Lengths and ranges must have been checked before: casting to a
    shorter text type checks nothing, and an overflowing decimal cast fails the job.
    """
    cols = []
    for f in spec.schema.fields:
        if f.name == spec.stamp:
            if run_ts is not None:
                cols.append(ntz_literal(run_ts).alias(f.name))
            elif f.name in batch.columns:
                cols.append(F.col(f.name).cast(f.dataType))
            continue
        c = F.col(f.name)
        if f.name in ("created_at", "updated_at"):
            c = round_to_second(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return batch.select(*cols)
