"""The order stream: several micro-batches, a restart and a replay equal one ordered apply."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from starweave.plans.tables import Warehouse
from starweave.schemas import (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDERS, FACT_ORDERS_SPEC,
                               ORDER_CHANGES)
from starweave.streaming.order_stream import (OrderStreamApplier, current_status_counts,
                                              run_order_stream)

X1, X2, X3 = (dt.datetime(2024, 1, 23, h) for h in (0, 6, 12))
U = [dt.datetime(2024, 1, 22, 10, m, 0, 700000) for m in range(6)]
OLD = dt.datetime(2024, 1, 1)


def row(order, cust, status, total, updated, extracted, created=OLD):
    # Made-up feed rows for the test.
    return (order, cust, 1, 1, Decimal("5.00"), None if total is None else Decimal(total),
            dt.date(2024, 1, 20), status, created, updated, extracted)


EXTRACTS = {
    X1: [row(1, 1, "PENDING", "5.00", U[0], X1), row(1, 1, "PENDING", "5.00", U[0], X1),
         row(2, 1, "Pending", "5.00", U[1], X1), row(3, 7, "pending", "5.00", U[1], X1)],
    X2: [row(1, 1, "Shipped", "5.00", U[2], X2), row(1, 1, "Processing", "5.00", U[1], X2),
         row(2, 1, "Pending", None, U[3], X2)],
    X3: [row(1, 1, "delivered", "-1.00", U[0], X3), row(4, 1, "pending", "5.00", U[4], X3)],
}
FACT = [(1, 1, 1, 1, Decimal("5.00"), Decimal("5.00"), dt.date(2024, 1, 20), "none",
         dt.datetime(2023, 12, 1), OLD, OLD),
        (9, 1, 1, 1, Decimal("5.00"), Decimal("5.00"), dt.date(2024, 1, 20), None, OLD, OLD, OLD)]


def _setup(spark, scratch):
    # Two keys per storage partition, so micro-batches rewrite some ranges and keep others.
    wh = Warehouse(spark, f"stream_{abs(hash(scratch)) % 10**8}", f"{scratch}/wh",
                   {"fact_orders": 2})
    wh.load_ranged(FACT_ORDERS_SPEC, spark.createDataFrame(FACT, FACT_ORDERS))
    customers = spark.createDataFrame([(1,) + (None,) * 11], DIM_CUSTOMERS)
    products = spark.createDataFrame([(1,) + (None,) * 11], DIM_PRODUCTS)
    return wh, customers, products


def _land(spark, scratch, x):
    (spark.createDataFrame(EXTRACTS[x], ORDER_CHANGES).coalesce(1).write
     .parquet(f"{scratch}/landing/{x:%Y%m%d%H}"))


def _state(wh):
    return {r["order_id"]: r.asDict() for r in wh.read("fact_orders").collect()}


def test_stream_restart_and_replay(spark, scratch):
    wh, customers, products = _setup(spark, scratch)
    ck, q = f"{scratch}/checkpoint", f"{scratch}/quarantine"
    _land(spark, scratch, X1)
    run_order_stream(spark, wh, f"{scratch}/landing", ck, customers, products, q)
    assert _state(wh)[2]["status"] == "pending"
    _land(spark, scratch, X2)
    _land(spark, scratch, X3)
    applier = run_order_stream(spark, wh, f"{scratch}/landing", ck, customers, products, q)
    assert applier.applied, "the restarted stream picks up the new extracts only"
    state = _state(wh)
    assert set(state) == {1, 2, 4, 9}  # order 3's customer is unknown: quarantined
    # X3 is applied last even though its version of order 1 is older: the last extract wins.
    assert state[1]["status"] == "delivered" and state[1]["total_amount"] == Decimal("0.00")
    assert state[1]["etl_timestamp"] == X3 and state[1]["created_at"] == dt.datetime(2023, 12, 1)
    assert state[1]["updated_at"] == dt.datetime(2024, 1, 22, 10, 0, 1)
    # order 2's X2 row has no total, so the key keeps its X1 state.
    assert state[2]["status"] == "pending" and state[2]["etl_timestamp"] == X1
    assert state[4]["created_at"] == OLD and state[9]["status"] is None
    counts = current_status_counts(wh.read("status_counts"))
    assert {r["status"]: r["orders"] for r in counts.collect()} == Counter(
        r["status"] for r in state.values())
    # Replaying the last micro-batch by hand is recognised and changes nothing.
    replay = OrderStreamApplier(wh, customers, products, q)
    last = replay.last_batch_id()
    replay(spark.read.schema(ORDER_CHANGES).parquet(f"{scratch}/landing/{X3:%Y%m%d%H}"), last)
    assert _state(wh) == state and replay.applied == []


def test_one_micro_batch_equals_many(spark, scratch):
    wh, customers, products = _setup(spark, scratch)
    for x in EXTRACTS:
        _land(spark, scratch, x)
    run_order_stream(spark, wh, f"{scratch}/landing", f"{scratch}/ck", customers, products,
                     f"{scratch}/q")
    state = _state(wh)
    assert state[1]["status"] == "delivered" and state[1]["etl_timestamp"] == X3
    assert state[2]["etl_timestamp"] == X1 and set(state) == {1, 2, 4, 9}
    assert wh.read("fact_orders").groupBy("order_id").count().where(F.col("count") > 1).count() == 0
    assert wh.row_count("fact_orders") == 4
    # One update per extract: order 1 and 2 are new or pending in X1, order 1 ships in X2, order 1
    # is delivered and order 4 arrives in X3.
    updates = {(r.extracted_at, r.status): r.orders for r in
               wh.read("status_counts").where("batch_id >= 0").collect()}
    assert updates == {(X1, "none"): 0, (X1, "pending"): 2, (X2, "pending"): 1, (X2, "shipped"): 1,
                       (X3, "shipped"): 0, (X3, "delivered"): 1, (X3, "pending"): 2}
