"""Physical plans: filters reach the scan, no Python evaluation, no cartesian product."""

import contextlib
import io

from starweave.operators.upsert import upsert
from starweave.plans import extract_jobs, load_jobs, report_jobs
from starweave.plans.loads import change_window, customer_batch
from starweave.plans.workspace import Workspace
from starweave.session import store


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_change_window_is_pushed_to_the_scan(spark, data_root):
    plan = _plan(extract_jobs.changed_orders(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at," in plan


def test_projection_is_pruned(spark, data_root):
    plan = _plan(report_jobs.daily_order_revenue(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<quantity:int,total_amount:decimal(10,2),order_date:date>" in plan


def test_load_plan_is_native(spark, data_root):
    ws = Workspace.open(spark, f"{data_root}/sf0.01")
    batch = customer_batch(ws, change_window("2024-01-30"))
    for df in (batch, report_jobs.state_sales_summary(spark, f"{data_root}/sf0.01"),
               load_jobs.quarantine_report(spark, f"{data_root}/sf0.01")):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_small_batch_is_broadcast(spark, data_root):
    target = spark.read.parquet(f"{data_root}/sf0.01/wh_dim_customers.parquet")
    batch = store(target.limit(10).drop("etl_timestamp"), "batch")
    small = _plan(upsert(target, batch, "customer_id", "2024-01-30 18:00:00").table)
    assert "BroadcastHashJoin" in small and "LeftAnti" in small


def test_load_reads_only_touched_ranges(spark, data_root):
    from starweave.schemas import FACT_ORDERS_SPEC
    ws = Workspace.open(spark, f"{data_root}/sf0.001", tables=("fact_orders",),
                        range_widths={"fact_orders": 100})
    ws.warehouse.load_ranged(FACT_ORDERS_SPEC, ws.table("fact_orders"))
    plan = _plan(ws.warehouse.read_ranges(FACT_ORDERS_SPEC, [3, 5]))
    assert "PartitionFilters: [key_range" in plan and "IN (3,5)]" in plan
    assert "key_range=3" in plan  # the catalog hands the scan only the two partitions
