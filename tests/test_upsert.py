"""Upsert semantics on small tables built here."""

import datetime as dt

from hypothesis import given, settings, strategies as st

from starweave.operators.upsert import affected_rows, upsert

T1, T2, T3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
R = dt.datetime(2024, 1, 30, 18)
SCHEMA = "k bigint, city string, created_at timestamp_ntz, updated_at timestamp_ntz, " \
         "etl_timestamp timestamp_ntz"
BATCH = "k bigint, city string, created_at timestamp_ntz, updated_at timestamp_ntz"

TARGET_ROWS = [(1, "A", T1, T1, T1), (2, "A", T1, T1, T1), (3, "A", None, T1, T1),
               (4, "A", T1, T3, T3), (5, "A", T1, T1, T1)]
BATCH_ROWS = [(2, "B", T2, T3), (3, None, T2, T3), (4, "B", T1, T2), (5, "A", T1, T1),
              (6, "B", T2, T2)]
EXPECTED = {1: ("A", T1, T1, T1), 2: ("B", T1, T3, R), 3: (None, None, T3, R),
            4: ("B", T1, T2, R), 5: ("A", T1, T1, R), 6: ("B", T2, T2, R)}


def _run(spark, target, batch):
    plan = upsert(target, batch, "k", R)
    return plan, {r["k"]: tuple(r)[1:] for r in plan.table.collect()}


def test_upsert_cases(spark):
    target = spark.createDataFrame(TARGET_ROWS, SCHEMA)
    batch = spark.createDataFrame(BATCH_ROWS, BATCH)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for most in ("-1", "10m"):  # shuffled and broadcast plans
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
            plan, got = _run(spark, target, batch)
            assert got == EXPECTED
            assert plan.counts() == {"inserted": 1, "updated": 4, "affected": 9}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_upsert_twice_equals_once(spark):
    target = spark.createDataFrame(TARGET_ROWS, SCHEMA)
    batch = spark.createDataFrame(BATCH_ROWS, BATCH)
    once = upsert(target, batch, "k", R).table
    twice = upsert(once, batch, "k", R).table
    assert sorted(once.collect()) == sorted(twice.collect())


def test_affected_rows(spark):
    target = spark.createDataFrame(TARGET_ROWS, SCHEMA)
    batch = spark.createDataFrame(BATCH_ROWS, BATCH)
    assert tuple(affected_rows(target, batch, "k").first()) == (1, 4, 9)


def test_empty_target_and_batch(spark):
    empty_t = spark.createDataFrame([], SCHEMA)
    batch = spark.createDataFrame(BATCH_ROWS, BATCH)
    _, got = _run(spark, empty_t, batch)
    assert set(got) == {2, 3, 4, 5, 6} and all(v[3] == R for v in got.values())
    target = spark.createDataFrame(TARGET_ROWS, SCHEMA)
    _, same = _run(spark, target, spark.createDataFrame([], BATCH))
    assert same == {r[0]: tuple(r[1:]) for r in TARGET_ROWS}


def test_create_tables_once(spark, scratch):
    from starweave.plans.tables import Warehouse, create_tables
    from starweave.schemas import (DIM_CUSTOMERS_SPEC, DIM_PRODUCTS_SPEC, FACT_ORDERS_SPEC,
                                   SRC_ORDERS)
    wh = Warehouse(spark, f"create_{abs(hash(scratch)) % 10**8}", f"{scratch}/wh")
    specs = (DIM_CUSTOMERS_SPEC, DIM_PRODUCTS_SPEC, FACT_ORDERS_SPEC)
    assert create_tables(wh, specs, {"src_orders": SRC_ORDERS}) == [
        "dim_customers", "dim_products", "fact_orders", "src_orders"]
    assert create_tables(wh, specs, {"src_orders": SRC_ORDERS}) == []
    assert wh.read("fact_orders").columns == FACT_ORDERS_SPEC.columns
    assert wh.read("fact_orders").count() == 0 and wh.row_count("fact_orders") == 0


# Made-up small tables: keys 0..7, a text value that may be NULL, and creation times.
_ROWS = st.lists(st.tuples(st.integers(0, 7), st.sampled_from(["a", "b", None]),
                           st.sampled_from([T1, T2, None])),
                 max_size=8, unique_by=lambda r: r[0])


@settings(max_examples=15, deadline=None)
@given(_ROWS, _ROWS)
def test_upsert_matches_dict_model(spark, stored, incoming):
    target = spark.createDataFrame([(k, c, t, T1, T1) for k, c, t in stored], SCHEMA)
    batch = spark.createDataFrame([(k, c, t, T3) for k, c, t in incoming], BATCH)
    expected = {k: (c, t, T1, T1) for k, c, t in stored}
    for k, c, t in incoming:
        kept = expected[k][1] if k in expected else t
        expected[k] = (c, kept, T3, R)
    plan = upsert(target, batch, "k", R)
    rows = plan.table.collect()
    assert len(rows) == len({r["k"] for r in rows})
    assert {r["k"]: tuple(r)[1:] for r in rows} == expected
    again = upsert(plan.table, batch, "k", R).table.collect()
    assert sorted(again) == sorted(rows)
