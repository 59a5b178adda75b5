"""Load behaviour on a small warehouse folder written by the test."""

import datetime as dt
from decimal import Decimal

import pytest

from starweave.plans import load_jobs
from starweave.plans.loads import BatchRejected, load_customers, refresh_warehouse
from starweave.plans.workspace import Workspace
from starweave.schemas import (DIM_CUSTOMERS, DIM_CUSTOMERS_SPEC, DIM_PRODUCTS_SPEC,
                               FACT_ORDERS_SPEC, SOURCE_SCHEMAS)

W = dt.datetime(2024, 1, 29, 6)
OLD = dt.datetime(2024, 1, 10)

# Made-up customers, suppliers, products and orders for the test.
CUSTOMERS = [
    (1, "Ann", "Lee", "a@x.org", "555.123.4567", "1 Main", "Town", "ny", "10001", OLD, W),
    (2, "Bob", "Ray", "b@x.org", None, "2 Main", "Town", "Massachusetts", "10002", OLD, W),
    (3, "Cy", "Fox", "c@x.org", "123-4567", "3 Main", "Town", None, "10003", OLD, OLD),
    (4, "Di", "Ng", "d@x.org", "(555) 987-6543", "4 Main", "Town", "ca", "10004",
     dt.datetime(2024, 1, 29, 0, 0, 0, 600000), dt.datetime(2024, 1, 29, 7, 0, 0, 500000)),
]
SUPPLIERS = [(1, "Acme", "Al", "555", "x", OLD, OLD)]
PRODUCTS = [
    (1, "Lamp", 1, "home & garden", Decimal("10.00"), Decimal("4.00"), 5, OLD, W),
    (2, "Desk", 9, "e-books", Decimal("1.00"), Decimal("11.00"), 1, OLD, W),
    (3, "Pen", None, None, None, Decimal("1.00"), 1, OLD, W),
]
ORDERS = [
    (1, 1, 1, 2, Decimal("10.00"), Decimal("-20.00"), dt.date(2024, 1, 1), "SHIPPED", OLD, W),
    (2, 4, 2, 1, Decimal("1.00"), Decimal("1.00"), dt.date(2024, 1, 2), None, OLD, W),
    (3, 99, 1, 1, Decimal("10.00"), None, dt.date(2024, 1, 2), "Pending", OLD, W),
]
DIM_C = [(1, "Ann", "Lee", "A@x.org", "None", "1 Main", "Town", "NY", "10001",
          dt.datetime(2023, 1, 1), OLD, OLD)]


def _write(spark, folder):
    tables = {"src_customers": CUSTOMERS, "src_suppliers": SUPPLIERS, "src_products": PRODUCTS,
              "src_orders": ORDERS, "wh_dim_customers": DIM_C, "wh_dim_products": [],
              "wh_fact_orders": [], "order_changes": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")


@pytest.fixture()
def folder(spark, scratch):
    _write(spark, scratch)
    return scratch


def test_customers_load(spark, folder):
    out = {r["customer_id"]: r for r in load_jobs.customers_load(spark, folder).collect()}
    assert set(out) == {1, 4}  # 2 has a state too long for the dimension, 3 is outside the window
    assert out[1]["phone"] == "(555) 123-4567" and out[1]["state"] == "NY"
    assert out[1]["created_at"] == dt.datetime(2023, 1, 1)  # stored creation time kept
    assert out[1]["etl_timestamp"] == dt.datetime(2024, 1, 30, 18)
    assert out[4]["created_at"] == dt.datetime(2024, 1, 29, 0, 0, 1)  # rounded half up
    assert out[4]["updated_at"] == dt.datetime(2024, 1, 29, 7, 0, 1)


def test_failed_batch_leaves_target(spark, folder):
    ws = Workspace.open(spark, folder, tables=("dim_customers",))
    before = sorted(ws.table("dim_customers").collect())
    with pytest.raises(BatchRejected):
        load_customers(ws, "2024-01-30", "2024-01-30 18:00:00", on_error="fail")
    assert sorted(ws.table("dim_customers").collect()) == before


def test_rerun_changes_nothing(spark, folder):
    # One key per storage partition: each load rewrites only the ranges its batch touches.
    ws = Workspace.open(spark, folder, range_widths={"dim_customers": 1, "dim_products": 1,
                                                     "fact_orders": 1})
    first = refresh_warehouse(ws, "2024-01-30", "2024-01-30 18:00:00")
    tables = {t: sorted(ws.table(t).collect()) for t in ("dim_customers", "dim_products",
                                                         "fact_orders")}
    again = refresh_warehouse(ws, "2024-01-30", "2024-01-30 18:00:00")
    assert {t: sorted(ws.table(t).collect()) for t in tables} == tables
    assert [r.rows_after for r in first] == [r.rows_after for r in again]


def test_refresh_counts_and_rules(spark, folder):
    rows = {r["table_name"]: r.asDict() for r in
            load_jobs.warehouse_refresh(spark, folder).collect()}
    assert rows["dim_customers"] == {"table_name": "dim_customers", "extracted": 3,
                                     "rejected": 1, "inserted": 1, "updated": 1,
                                     "affected": 3, "rows_after": 2}
    # product 2: margin -1000 cannot be stored; product 3: NULL price
    assert rows["dim_products"]["rejected"] == 2 and rows["dim_products"]["rows_after"] == 1
    # order 2 points at product 2, rejected above; order 3 has no total and no customer
    assert rows["fact_orders"]["rejected"] == 2 and rows["fact_orders"]["rows_after"] == 1


def test_empty_window_leaves_target(spark, folder):
    stored = sorted(spark.read.parquet(f"{folder}/wh_dim_customers.parquet").collect())
    assert sorted(load_jobs.skip_empty_batch(spark, folder).collect()) == stored


def test_quarantine_reasons(spark, folder):
    # Orders are judged against the stored dimensions, which hold customer 1 and no product.
    got = sorted(tuple(r) for r in load_jobs.quarantine_report(spark, folder).collect())
    assert got == [("customers", 2, "too_long:state"),
                   ("orders", 1, "unknown_product"),
                   ("orders", 2, "unknown_customer"), ("orders", 2, "unknown_product"),
                   ("orders", 3, "null_total_amount"), ("orders", 3, "unknown_customer"),
                   ("orders", 3, "unknown_product"),
                   ("products", 2, "margin_out_of_range"), ("products", 3, "null_price")]


def test_load_rewrites_only_touched_ranges(spark, folder):
    ws = Workspace.open(spark, folder, tables=("dim_customers",),
                        range_widths={"dim_customers": 2})
    ws.warehouse.load_ranged(DIM_CUSTOMERS_SPEC, spark.createDataFrame(
        DIM_C + [(9,) + DIM_C[0][1:]], DIM_CUSTOMERS))
    location = lambda: ws.warehouse.layout("dim_customers")[4]
    untouched = location()
    result = load_customers(ws, "2024-01-30", "2024-01-30 18:00:00")
    assert location() == untouched  # keys 1 and 4 changed; key 9's range was not rewritten
    assert sorted(ws.warehouse.layout("dim_customers")) == [0, 2, 4]
    assert result.rows_after == ws.table("dim_customers").count() == 3


def _files(df):
    return sorted(df.inputFiles())


def test_empty_batch_and_append_write_no_stored_row_again(spark, folder):
    ws = Workspace.open(spark, folder, tables=("dim_customers",))
    stored = _files(spark.read.parquet(f"{folder}/wh_dim_customers.parquet"))
    load_customers(ws, "2030-01-01", "2030-01-01 06:00:00")
    assert _files(ws.table("dim_customers")) == stored
    for n in (2, 3):
        ws.warehouse.append("dim_customers", spark.createDataFrame(
            [(n,) + DIM_C[0][1:]], DIM_CUSTOMERS))
        assert set(stored) < set(_files(ws.table("dim_customers")))
    assert sorted(r.customer_id for r in ws.table("dim_customers").collect()) == [1, 2, 3]


def test_next_run_loads_into_the_same_warehouse(spark, folder):
    first = Workspace.open(spark, folder)
    refresh_warehouse(first, "2024-01-30", "2024-01-30 18:00:00")
    loaded = sorted(first.table("dim_customers").collect())
    again = Workspace.open(spark, folder, warehouse=first.warehouse)
    assert sorted(again.table("dim_customers").collect()) == loaded
    assert [r.inserted for r in refresh_warehouse(again, "2024-01-30", "2024-01-31 00:00:00")] \
        == [0, 0, 0]


@pytest.mark.parametrize("failing", ["ADD PARTITION", "CREATE OR REPLACE VIEW"])
def test_failed_switch_is_taken_back(spark, folder, monkeypatch, failing):
    names = ("dim_customers", "dim_products", "fact_orders")
    ws = Workspace.open(spark, folder, range_widths=dict.fromkeys(names, 1))
    for name, spec in zip(names, (DIM_CUSTOMERS_SPEC, DIM_PRODUCTS_SPEC, FACT_ORDERS_SPEC)):
        ws.warehouse.load_ranged(spec, ws.table(name))
    before = {n: sorted(ws.table(n).collect()) for n in names}
    real, failed = type(spark).sql, []

    def sql(session, text, *args, **kw):
        if "fact_orders" in text and failing in text and not failed:
            failed.append(text)
            raise RuntimeError("catalog is away")
        return real(session, text, *args, **kw)

    monkeypatch.setattr(type(spark), "sql", sql)
    with pytest.raises(RuntimeError, match="catalog is away"):
        refresh_warehouse(ws, "2024-01-30", "2024-01-31 00:00:00")
    assert {n: sorted(ws.table(n).collect()) for n in names} == before


def test_orders_load_lists_clamped_totals(spark, folder):
    from starweave.plans.loads import load_orders
    ws = Workspace.open(spark, folder)
    result = load_orders(ws, "2024-01-30", "2024-01-30 18:00:00")
    clamped = [tuple(r) for r in spark.read.parquet(result.clamped_path).collect()]
    assert clamped == [(1, Decimal("-20.00"))]
