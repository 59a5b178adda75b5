"""Work on a stored star beyond the six-hourly load, over several runs on a small made-up star.

Tables are stored two keys to a range, so every job leaves some ranges as they are."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from starweave.operators.forecast import forecast_sales
from starweave.operators.versions import valid_at, with_validity
from starweave.plans.catch_up import catch_up
from starweave.plans.customer_merge import merge_customers
from starweave.plans.deletes import delete_from_star
from starweave.plans.loads import load_customers, load_orders, refresh_warehouse
from starweave.plans.product_history import load_product_history
from starweave.plans.quarantine import load_orders_holding_rejects, release_orders
from starweave.plans.sales_summary import refresh_with_summary
from starweave.plans.tables import Warehouse
from starweave.plans.workspace import Workspace
from starweave.schemas import DIM_CUSTOMERS_SPEC, SOURCE_SCHEMAS

OLD, NEW = dt.datetime(2023, 6, 1), dt.datetime(2024, 1, 29, 6)
RUN, NEXT = "2024-01-30 18:00:00", "2024-01-31 00:00:00"
STAR = ("dim_customers", "dim_products", "fact_orders")


# Made-up rows for the tests.
def customer(n, name="Ann", email=None, at=OLD):
    return (n, name, "Lee", email or f"{name}{n}@x.org", "555", "1 Main", "Town", "NY", "1", OLD, at)


def product(n, category="Books", price="10.00", at=OLD):
    return (n, f"P{n}", None, category, Decimal(price), Decimal("4.00"), 5, OLD, at)


def order(n, cust=1, prod=1, total="10.00", at=OLD):
    return (n, cust, prod, 1, Decimal("10.00"), total and Decimal(total), dt.date(2024, 1, 1),
            "pending", OLD, at)


class Star:
    """A source folder that can change, and the warehouse loaded from it."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.n, self.warehouse = spark, folder, 0, None

    def source(self, **tables) -> Workspace:
        """Put new source tables in place and open the same warehouse over them."""
        self.n += 1
        base = f"{self.folder}/{self.n}"
        for name in ("suppliers", "customers", "products", "orders"):
            rows = tables.get(name, [])
            (self.spark.createDataFrame(rows, SOURCE_SCHEMAS[f"src_{name}"]).coalesce(1)
             .write.parquet(f"{base}/src_{name}.parquet"))
        ws = Workspace.open(self.spark, base, start_empty=True, warehouse=self.warehouse,
                            range_widths=dict.fromkeys((*STAR, "product_history", "order_quarantine"), 2))
        self.warehouse = ws.warehouse
        return ws

    def loaded(self, **tables) -> Workspace:
        """A star that holds exactly what the given source tables hold."""
        ws = self.source(**tables)
        refresh_warehouse(ws, None, "2024-01-01 00:00:00", lookback_days=None)
        return ws


@pytest.fixture()
def star(spark, scratch):
    return Star(spark, scratch)


def rows(ws, name):
    return sorted(ws.table(name).collect())


def break_last_switch(spark, monkeypatch, table):
    """Let the catalog fail when ``table`` is about to be switched."""
    real = type(spark).sql

    def sql(session, text, *args, **kw):
        if f".{table} " in text and text.startswith("CREATE OR REPLACE VIEW"):
            monkeypatch.setattr(type(spark), "sql", real)
            raise RuntimeError("catalog is away")
        return real(session, text, *args, **kw)

    monkeypatch.setattr(type(spark), "sql", sql)


def test_deletes_keep_what_orders_still_name(spark, star, monkeypatch):
    ws = star.loaded(customers=[customer(n) for n in range(1, 6)],
                     products=[product(n) for n in range(1, 4)],
                     orders=[order(1), order(2, 2), order(3, 2, 2), order(7, None, None)])
    log = spark.createDataFrame(
        [(1, 1, None, None, NEW), (2, 1, None, None, None), (3, 99, None, None, NEW),
         (4, None, 1, 3, NEW), (5, None, 2, None, NEW), (6, None, 5, 88, NEW), (7,) + (None,) * 4],
        SOURCE_SCHEMAS["src_deletes"])
    before = {t: rows(ws, t) for t in STAR}
    break_last_switch(spark, monkeypatch, "dim_products")
    with pytest.raises(RuntimeError, match="catalog is away"):
        delete_from_star(ws, log)
    assert {t: rows(ws, t) for t in STAR} == before

    expected = {("orders", 1): "deleted", ("orders", 99): "absent", ("customers", 1): "deleted",
                ("customers", 2): "referenced", ("customers", 5): "deleted",
                ("products", 3): "deleted", ("products", 88): "absent"}
    assert {(r.entity, r.key): r.outcome for r in delete_from_star(ws, log).collect()} == expected
    gone = {"dim_customers": {1, 5}, "dim_products": {3}, "fact_orders": {1}}
    assert {t: rows(ws, t) for t in STAR} == {
        t: [r for r in before[t] if r[0] not in gone[t]] for t in STAR}
    assert all(ws.warehouse.row_count(t) == len(rows(ws, t)) for t in STAR)
    again = {k: "absent" if v == "deleted" else v for k, v in expected.items()}
    assert {(r.entity, r.key): r.outcome for r in delete_from_star(ws, log).collect()} == again


def test_history_keeps_ended_versions(star):
    star.loaded(products=[product(1), product(2), product(9)])
    history = lambda ws: [(r.product_id, r.is_current, str(r.valid_from), r.valid_to and str(r.valid_to),
                           r.price) for r in rows(ws, "product_history")]
    changed = [product(1, price="12.00", at=NEW), product(2, at=NEW), product(4, at=NEW)]
    first = [(1, False, "2024-01-01 00:00:00", RUN, 10), (1, True, RUN, None, 12),
             (2, True, "2024-01-01 00:00:00", None, 10), (4, True, RUN, None, 10),
             (9, True, "2024-01-01 00:00:00", None, 10)]
    ws = star.source(products=changed)
    for run in (RUN, NEXT):  # running again adds nothing
        load_product_history(ws, "2024-01-30", run)
        assert history(ws) == first
    ws = star.source(products=[product(1, price="10.00", at=NEW)])
    load_product_history(ws, "2024-01-30", NEXT)
    assert history(ws)[:3] == [first[0], (1, False, RUN, NEXT, 12), (1, True, NEXT, None, 10)]


def test_catch_up_loads_old_changes(star):
    star.loaded(customers=[customer(1), customer(2)], products=[product(1)], orders=[order(1)])
    late = OLD + dt.timedelta(days=1)  # far outside any change window
    ws = star.source(customers=[customer(1), customer(2, "Bea", at=late), customer(3, at=None)],
                     products=[product(1, at=None)], orders=[order(1), order(5, 3), order(6, 77)])
    counts = lambda run: [(r.extracted, r.rejected, r.inserted, r.updated, r.rows_after)
                          for r in catch_up(ws, run)]
    assert counts(RUN) == [(2, 0, 1, 1, 3), (0, 0, 0, 0, 1), (2, 1, 1, 0, 2)]
    assert [r.first_name for r in rows(ws, "dim_customers")] == ["Ann", "Bea", "Ann"]
    assert counts(NEXT) == [(0, 0, 0, 0, 3), (0, 0, 0, 0, 1), (1, 1, 0, 0, 2)]


def test_quarantined_orders_wait_for_their_customer(star):
    star.loaded(customers=[customer(1)], products=[product(1)], orders=[order(1)])
    orders = [order(2, 7, at=NEW), order(3, 8, at=NEW), order(4, 7, total=None, at=NEW), order(5, at=NEW)]
    ws = star.source(orders=orders)
    load_orders_holding_rejects(ws, "2024-01-30", RUN)
    assert [r.order_id for r in rows(ws, "order_quarantine")] == [2, 3, 4]
    assert not any(r.released for r in release_orders(ws, RUN).collect())

    ws = star.source(customers=[customer(7, at=NEW)])
    load_customers(ws, "2024-01-30", RUN)
    assert sorted(release_orders(ws, NEXT).collect()) == [
        (2, "unknown_customer", True, True), (3, "unknown_customer", False, False),
        (4, "null_total_amount", False, False), (4, "unknown_customer", True, False)]
    assert [r.order_id for r in rows(ws, "fact_orders")] == [1, 2, 5]
    assert [r.order_id for r in rows(ws, "order_quarantine")] == [3, 4]

    # A newer version of order 3 gets in through the ordinary load; the held one must not undo it.
    ws = star.source(customers=[customer(8, at=NEW)], orders=[order(3, 8, total="99.00", at=NEW)])
    load_customers(ws, "2024-01-30", NEXT)
    load_orders(ws, "2024-01-30", NEXT)
    release_orders(ws, "2024-01-31 06:00:00")
    assert {r.order_id: r.total_amount for r in rows(ws, "fact_orders")}[3] == 99
    assert [r.order_id for r in rows(ws, "order_quarantine")] == [4]


def test_summary_follows_the_star(star):
    star.loaded(products=[product(1), product(2, "Toys"), product(3)], orders=[
        order(1, None, 1), order(2, None, 1), order(3, None, 2), order(4, None, None), order(5, None, 3)])
    summary = lambda ws: {r.category: (r.orders, r.units, r.revenue, r.changed)
                          for r in ws.table("sales_summary").collect()}
    # Product 3 moves to another category, order 1 to another product; order 3 loses its category's
    # only sale; order 6 is new and has no quantity.
    new = order(6, None, 2, at=NEW)
    ws = star.source(products=[product(3, "Games", at=NEW)], orders=[
        order(1, None, 3, "7.00", at=NEW), order(3, None, None, at=NEW), new[:3] + (None,) + new[4:]])
    refresh_with_summary(ws, "2024-01-30", RUN)
    assert summary(ws) == {"Books": (1, 1, 10, True), "Games": (2, 2, 17, True),
                           "Toys": (1, None, 10, True), None: (2, 2, 20, True)}
    refresh_with_summary(ws, "2024-01-30", RUN)
    assert summary(ws) == {c: (*v[:3], False) for c, v in {
        "Books": (1, 1, 10), "Games": (2, 2, 17), "Toys": (1, None, 10), None: (2, 2, 20)}.items()}


def test_merged_customers_stay_merged(star):
    people = [customer(1, "Ann", "a@x.org"), customer(4, " ANN", "A@X.org "), customer(5, "Ann", "b@x.org"),
              customer(6, "Ann", " "), customer(7, "Ann", " "), customer(9, "ann", "a@x.org")]
    ws = star.loaded(customers=people, products=[product(1)],
                     orders=[order(1, 1), order(2, 4), order(3, 9), order(4, 9), order(5, 5)])
    merged = lambda: sorted(tuple(r) for r in merge_customers(ws).collect())
    assert merged() == [(4, 1, 1), (9, 1, 2)]
    assert merged() == []
    ws = star.source(customers=[customer(9, "ann", "a@x.org", NEW), customer(0, "Ann", "a@x.org", NEW)],
                     orders=[order(3, 9, at=NEW), order(8, 4, at=NEW)])
    refresh_warehouse(ws, "2024-01-30", RUN)
    assert [r.customer_id for r in rows(ws, "dim_customers")] == [0, 1, 5, 6, 7]
    assert [r.customer_id for r in rows(ws, "fact_orders")] == [1, 1, 1, 1, 5, 1]
    assert merged() == [(1, 0, 5)]
    assert {r.customer_id: r.kept_id for r in rows(ws, "merged_customers")} == {1: 0, 4: 0, 9: 0}


def test_version_valid_at_a_time(spark):
    """As-of join against brute force, with one product holding a third of the facts."""
    rng = random.Random(3)
    day = lambda d: OLD + dt.timedelta(days=d)
    versions = [(p, None if rng.random() < 0.1 else day(rng.randrange(20)), rank, f"{p}-{i}")
                for i in range(60) for p, rank in [(rng.randrange(6), i)]]
    facts = [(n, 2 if n % 3 == 0 else rng.choice([None, *range(8)]),
              None if rng.random() < 0.1 else day(rng.randrange(-2, 25))) for n in range(300)]
    v = spark.createDataFrame(versions, "product_id long, since timestamp_ntz, rank int, name string")
    f = spark.createDataFrame(facts, "n long, product_id long, at timestamp_ntz")
    got = {r.n: r.name for r in
           valid_at(f, with_validity(v, "product_id", "since", "rank"), "product_id", "at", "since").collect()}
    expected = {}
    for n, p, at in facts:
        known = [(s, rank, name) for q, s, rank, name in versions if q == p and s and at and s <= at]
        expected[n] = max(known)[2] if known else None
    assert got == expected


def test_many_ranges_switch_in_few_calls(spark, scratch, monkeypatch):
    wh = Warehouse(spark, "many_ranges", f"{scratch}/wh", {"dim_customers": 1})
    table = spark.createDataFrame([(*customer(n), OLD) for n in range(120)], DIM_CUSTOMERS_SPEC.schema)
    wh.load_ranged(DIM_CUSTOMERS_SPEC, table.coalesce(1))
    written = wh.rewrite(DIM_CUSTOMERS_SPEC, range(100), lambda stored: stored.where("customer_id % 2 = 0"))
    seen, real = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql",
                        lambda session, text, *a, **kw: seen.append(text) or real(session, text, *a, **kw))
    reader = wh.read("dim_customers")
    wh.switch_ranges(DIM_CUSTOMERS_SPEC, written)
    assert len(seen) < 12
    assert reader.count() == 120  # whoever opened the table before still reads the old content
    assert wh.read("dim_customers").count() == wh.row_count("dim_customers") == 70


def test_only_asked_keys_are_looked_up(spark, star):
    from starweave.operators.cleanse import known_keys
    ws = star.loaded(customers=[customer(n) for n in range(40)])
    batch = spark.createDataFrame([(5,), (5,), (30,), (77,), (None,)], "customer_id long")
    looked_at = []

    def lookup(asked):
        looked_at.append(ws.warehouse.holding(DIM_CUSTOMERS_SPEC, asked))
        return looked_at[0]

    assert sorted(r.customer_id for r in known_keys(batch, "customer_id", lookup).collect()) == [5, 30]
    assert sorted(r.customer_id for r in looked_at[0].collect()) == [4, 5, 30, 31]  # two key ranges
    plan = looked_at[0]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [key_range" in plan


def test_forecast_beats_the_last_weeks(spark):
    """Noisy steady sales: a longer average must forecast better than the last four weeks."""
    rng = random.Random(1)
    end = dt.date(2024, 1, 30)
    sales = [(p, end - dt.timedelta(days=d), rng.choice([0, 0, 0, 7 * p]), rng.choice(["shipped", None]))
             for p in range(1, 21) for d in range(1, 365)]
    sales += [(1, end - dt.timedelta(days=3), 10_000, " Cancelled"), (None, end, 5, "x"), (2, None, 5, "x"),
              (3, end - dt.timedelta(days=3), -900, "x"), (4, end + dt.timedelta(days=3), 900, "x")]
    orders = spark.createDataFrame(sales, "product_id long, order_date date, quantity int, status string")
    got = {r.product_id: r for r in forecast_sales(orders, end).collect()}
    true = {p: 28 * 7 * p / 4 for p in range(1, 21)}
    assert set(got) == set(true)
    error = {c: sum(abs(got[p][c] - true[p]) / true[p] for p in true) for c in ("forecast", "sold_last_weeks")}
    assert error["forecast"] < 0.7 * error["sold_last_weeks"] and error["forecast"] / 20 < 0.15
