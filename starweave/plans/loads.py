"""The incremental loads: extract the change window, cleanse, validate, upsert.

Each load writes its cleansed batch once to the run folder (with the reasons a row is rejected),
which cuts the lineage to the source: validation, counting and the upsert then read that stable
copy, even if the source changes meanwhile or executors are lost. Rejected rows are kept in a
quarantine table of the run. With ``on_error='fail'`` one rejected row fails its whole batch before
anything is written (the strict rule); ``'quarantine'`` loads the accepted rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.cleanse import (REASONS, KeyLookup, accepted, conform_to_target,
                                 prepare_customers, prepare_orders, prepare_products, rejected)
from ..operators.extract import incremental_filter, supplier_enrich
from ..operators.merge import use_kept_ids
from ..operators.upsert import upsert
from ..schemas import DIM_CUSTOMERS_SPEC, DIM_PRODUCTS_SPEC, FACT_ORDERS_SPEC, TargetSpec
from ..session import store
from .tables import RangeWrite, Warehouse
from .workspace import Workspace

log = logging.getLogger(__name__)


class BatchRejected(RuntimeError):
    """A batch holds rows the target cannot take and ``on_error='fail'`` was asked for."""


@dataclass
class StagedBatch:
    """A judged batch as written, and the key ranges that its accepted rows fall in."""

    spec: TargetSpec
    path: str
    extracted: int
    rejected: int
    ranges: list[int]

    @property
    def accepted_rows(self) -> int:
        return self.extracted - self.rejected


@dataclass
class LoadResult:
    table_name: str
    extracted: int
    rejected: int
    inserted: int
    updated: int
    affected: int
    rows_after: int
    written: RangeWrite | None = None
    staged_path: str | None = None
    quarantine_path: str | None = None
    clamped_path: str | None = None

    def as_row(self) -> dict:
        return {c: getattr(self, c) for c in ("table_name", "extracted", "rejected", "inserted",
                                              "updated", "affected", "rows_after")}


# Selects the rows of a source table that a run loads into the warehouse table of the spec.
Selection = Callable[[DataFrame, TargetSpec], DataFrame]


def change_window(as_of, lookback_days: int | None = 1) -> Selection:
    """What changed since midnight ``lookback_days`` before ``as_of``; None selects everything."""
    return lambda source, spec: incremental_filter(source, as_of, lookback_days=lookback_days)


MERGED = "merged_customers"  # the warehouse's map from merged to kept customer ids


def kept_customers(warehouse: Warehouse | None, orders: DataFrame) -> DataFrame:
    """Orders with the kept id in place of a customer's that was merged away."""
    if warehouse is None or not warehouse.exists(MERGED):
        return orders
    return use_kept_ids(orders, warehouse.read(MERGED))


def customer_batch(ws: Workspace, select: Selection) -> DataFrame:
    """Selected customers, cleansed and judged; those merged into another one are left out."""
    changed = select(ws.source("src_customers"), DIM_CUSTOMERS_SPEC)
    if ws.warehouse is not None and ws.warehouse.exists(MERGED):
        changed = changed.join(ws.warehouse.read(MERGED), "customer_id", "left_anti")
    return prepare_customers(changed)


def product_batch(ws: Workspace, select: Selection) -> DataFrame:
    changed = select(ws.source("src_products"), DIM_PRODUCTS_SPEC)
    return prepare_products(supplier_enrich(changed, ws.source("src_suppliers")))


ORIGINAL_TOTAL = "original_total_amount"


def order_batch(ws: Workspace, select: Selection, customers: DataFrame | KeyLookup,
                products: DataFrame | KeyLookup) -> DataFrame:
    """Selected orders, cleansed and judged; the total before clamping rides along.

    They are written before their keys are looked up, so both see the same rows.
    """
    changed = store(kept_customers(ws.warehouse, select(ws.source("src_orders"), FACT_ORDERS_SPEC)),
                    "changed-orders")
    changed = changed.withColumn(ORIGINAL_TOTAL, F.col("total_amount"))
    return prepare_orders(changed, customers, products, carry=(ORIGINAL_TOTAL,))


def write_clamped(spark: SparkSession, staged: StagedBatch) -> str | None:
    """List the orders whose negative total is clamped to zero, with the original amount."""
    if staged.spec.name != FACT_ORDERS_SPEC.name:
        return None
    path = staged.path.replace("_batch-", "_clamped-")
    obs = Observation()
    (spark.read.parquet(staged.path).where(F.col(ORIGINAL_TOTAL) < 0)
     .select("order_id", F.col(ORIGINAL_TOTAL).alias("total_amount"))
     .observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("errorifexists").parquet(path))
    clamped = int(obs.get.get("rows") or 0)
    if clamped:
        log.warning("%s: %d negative totals clamped to 0.00; originals listed at %s",
                    staged.spec.name, clamped, path)
    return path


def stage_batch(ws: Workspace, prepared: DataFrame, spec: TargetSpec) -> StagedBatch:
    """Write the judged batch once; count it, and collect the key ranges its accepted rows
    fall in (at most one value per storage partition), while writing."""
    path = f"{ws.folder}/{spec.name}_batch-{uuid.uuid4().hex[:12]}"
    good = F.size(REASONS) == 0
    obs = Observation()
    prepared.observe(
        obs, F.count(F.lit(1)).alias("extracted"), F.count_if(~good).alias("rejected"),
        F.collect_set(F.when(good, ws.warehouse.key_range(spec))).alias("ranges"),
    ).write.mode("errorifexists").parquet(path)
    m = obs.get
    return StagedBatch(spec, path, int(m.get("extracted") or 0), int(m.get("rejected") or 0),
                       sorted(m.get("ranges") or []))


def write_quarantine(spark: SparkSession, staged: StagedBatch) -> str | None:
    """Keep the rejected rows, with their reasons, in the run folder."""
    if staged.rejected == 0:
        return None
    path = staged.path.replace("_batch-", "_quarantine-")
    rejected(spark.read.parquet(staged.path)).write.mode("errorifexists").parquet(path)
    log.warning("%s: %d of %d changed rows quarantined at %s", staged.spec.name,
                staged.rejected, staged.extracted, path)
    return path


def build_version(ws: Workspace, staged: StagedBatch, run_ts,
                  replace_all: bool = False) -> LoadResult:
    """Write the upserted key ranges as a new version without switching the table to it yet.

    Only the key ranges that the accepted batch touches are read and rewritten; with
    ``replace_all`` the stored content is discarded and the batch alone is the new table.
    """
    spec, wh, spark = staged.spec, ws.warehouse, ws.spark
    exists = wh.exists(spec.name)
    result = LoadResult(spec.name, staged.extracted, staged.rejected, 0, 0, 0, 0,
                        staged_path=staged.path)
    if staged.accepted_rows == 0 and not replace_all:
        log.warning("%s: the batch is empty; the table is left untouched", spec.name)
        result.rows_after = wh.row_count(spec.name) if exists else 0
        return result
    batch = conform_to_target(accepted(spark.read.parquet(staged.path)), spec)
    plans = []

    def change(stored: DataFrame) -> DataFrame:
        plans.append(upsert(stored, batch, spec.key, run_ts, keep_on_update=spec.keep_on_update,
                            stamp=spec.stamp))
        return plans[0].table

    if exists and not replace_all:
        result.written = wh.rewrite(spec, staged.ranges, change)
    else:
        result.written = wh.write_ranges(spec, change(spark.createDataFrame([], spec.schema)))
    counts = plans[0].counts()
    result.inserted, result.updated, result.affected = (
        counts["inserted"], counts["updated"], counts["affected"])
    result.rows_after = wh.rows_after(spec.name, result.written)
    return result


SPECS = {s.name: s for s in (DIM_CUSTOMERS_SPEC, DIM_PRODUCTS_SPEC, FACT_ORDERS_SPEC)}


def switch(ws: Workspace, results: list[LoadResult]) -> None:
    """Point each table at its new version; no version, no change. All tables switch or none."""
    ws.warehouse.switch_all([(SPECS[r.table_name], r.written) for r in results])


def _check(staged: StagedBatch, on_error: str) -> None:
    if on_error == "fail" and staged.rejected:
        raise BatchRejected(f"{staged.spec.name}: {staged.rejected} of {staged.extracted} "
                            f"changed rows cannot be loaded; nothing was written")
    if on_error not in ("fail", "quarantine"):
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")


def build_load(ws: Workspace, prepared: DataFrame, spec: TargetSpec, run_ts,
               on_error: str = "quarantine") -> LoadResult:
    """Stage, judge and upsert one batch into a new version, not yet switched to."""
    staged = stage_batch(ws, prepared, spec)
    _check(staged, on_error)
    result = build_version(ws, staged, run_ts)
    result.quarantine_path = write_quarantine(ws.spark, staged)
    result.clamped_path = write_clamped(ws.spark, staged)
    return result


def run_load(ws: Workspace, prepared: DataFrame, spec: TargetSpec, run_ts,
             on_error: str = "quarantine") -> LoadResult:
    """Stage, judge and upsert one batch, then switch the table to its new version."""
    result = build_load(ws, prepared, spec, run_ts, on_error)
    switch(ws, [result])
    _report(result)
    return result


def _report(result: LoadResult) -> None:
    log.info("%s: extracted %d, rejected %d, inserted %d, updated %d, affected %d, rows %d",
             result.table_name, result.extracted, result.rejected, result.inserted,
             result.updated, result.affected, result.rows_after)


def load_customers(ws: Workspace, as_of, run_ts, on_error: str = "quarantine",
                   lookback_days: int | None = 1) -> LoadResult:
    """Changed customers into ``dim_customers``: phone and state cleansed, lengths checked."""
    return run_load(ws, customer_batch(ws, change_window(as_of, lookback_days)),
                    DIM_CUSTOMERS_SPEC, run_ts, on_error)


def load_products(ws: Workspace, as_of, run_ts, on_error: str = "quarantine",
                  lookback_days: int | None = 1) -> LoadResult:
    """Changed products into ``dim_products`` with supplier name, title-cased category and
    margin; NULL price or cost, an unstorable margin and over-long text are rejected."""
    return run_load(ws, product_batch(ws, change_window(as_of, lookback_days)),
                    DIM_PRODUCTS_SPEC, run_ts, on_error)


def stored_keys(ws: Workspace, spec: TargetSpec) -> KeyLookup:
    """Looks keys up in the warehouse's table of ``spec``."""
    return lambda asked: ws.warehouse.holding(spec, asked)


def load_orders(ws: Workspace, as_of, run_ts, on_error: str = "quarantine",
                lookback_days: int | None = 1, customers: DataFrame | None = None,
                products: DataFrame | None = None) -> LoadResult:
    """Changed orders into ``fact_orders``: status lower-cased, negative totals clamped, both
    dimension keys checked against ``customers`` and ``products`` (the warehouse's by default)."""
    prepared = order_batch(
        ws, change_window(as_of, lookback_days),
        customers if customers is not None else stored_keys(ws, DIM_CUSTOMERS_SPEC),
        products if products is not None else stored_keys(ws, DIM_PRODUCTS_SPEC))
    return run_load(ws, prepared, FACT_ORDERS_SPEC, run_ts, on_error)


def refresh_warehouse(ws: Workspace, as_of, run_ts, on_error: str = "quarantine",
                      lookback_days: int | None = 1) -> list[LoadResult]:
    """One run of the whole star over the change window: all three tables switch, or none."""
    results = build_star(ws, change_window(as_of, lookback_days), run_ts, on_error)
    switch(ws, results)
    for result in results:
        _report(result)
    return results


def build_star(ws: Workspace, select: Selection, run_ts,
               on_error: str = "quarantine") -> list[LoadResult]:
    """New versions of both dimensions, then of the fact against the new dimensions.

    No table is switched yet, so a failure anywhere leaves every table readable and unchanged.
    """
    dims = [build_load(ws, batch(ws, select), spec, run_ts, on_error)
            for batch, spec in ((customer_batch, DIM_CUSTOMERS_SPEC),
                                (product_batch, DIM_PRODUCTS_SPEC))]

    # The refreshed dimensions hold their stored keys plus the accepted batch keys; upserts
    # never remove a key, so the fact is checked against exactly those.
    def keys(spec: TargetSpec, loaded: LoadResult) -> KeyLookup:
        new = accepted(ws.spark.read.parquet(loaded.staged_path)).select(spec.key)
        if not ws.warehouse.exists(spec.name):
            return lambda asked: new
        return lambda asked: ws.warehouse.holding(spec, asked).select(spec.key).unionByName(new)

    prepared = order_batch(ws, select, keys(DIM_CUSTOMERS_SPEC, dims[0]),
                           keys(DIM_PRODUCTS_SPEC, dims[1]))
    return [*dims, build_load(ws, prepared, FACT_ORDERS_SPEC, run_ts, on_error)]
