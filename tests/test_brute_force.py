"""Jobs without reference SQL, checked against brute-force Python over the same rows."""

import collections
import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from starweave.operators.generate import assign_serial_ids, generate_orders
from starweave.operators.quality import connected_groups
from starweave.plans import generation_jobs, quality_jobs, sketch_jobs


def _pdf(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").toPandas()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_heavy_hitters_exact(spark, folder):
    orders = _pdf(spark, folder, "src_orders")
    ids = orders["customer_id"].dropna()
    counts = ids.value_counts()
    n = len(ids)
    got = {r["customer_id"]: r["share"]
           for r in sketch_jobs.heavy_hitter_customers(spark, folder).collect()}
    must = {int(k) for k, v in counts.items() if v >= 0.01 * n}
    banned = {int(k) for k, v in counts.items() if v < 0.009 * n}
    assert must <= set(got) and not (banned & set(got))
    for k, share in got.items():
        assert abs(share - counts[k] / n) <= 0.001


def test_distinct_customers_by_day(spark, folder):
    orders = _pdf(spark, folder, "src_orders").dropna(subset=["order_date", "customer_id"])
    exact = orders.groupby("order_date")["customer_id"].nunique()
    got = {r["order_date"]: r["customers"] for r in
           sketch_jobs.approx_distinct_customers_by_day(spark, folder).collect()}
    assert set(got) == set(exact.index)
    close = 0
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n
        close += abs(got[day] - n) <= 0.05 * n
        assert got[day] >= 1
    assert close >= 0.95 * len(exact)


def test_quantiles_rank_error(spark, folder):
    orders = _pdf(spark, folder, "src_orders").dropna(subset=["order_date", "total_amount"])
    orders["month"] = pd.to_datetime(orders["order_date"]).dt.strftime("%Y-%m")
    got = sketch_jobs.order_amount_quantiles(spark, folder).collect()
    assert len(got) == 3 * orders["month"].nunique()
    for r in got:
        values = sorted(float(v) for v in orders.loc[orders["month"] == r["month"], "total_amount"])
        n = len(values)
        assert r["value"] in values
        lo = sum(v < r["value"] for v in values)
        hi = sum(v <= r["value"] for v in values)
        target = r["q"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_duplicate_groups_match_union_find(spark, folder):
    c = _pdf(spark, folder, "src_customers").drop_duplicates("customer_id")
    c = c[c["customer_id"].notna()]
    hubs = collections.defaultdict(list)
    for cid, email, phone in zip(c["customer_id"], c["email"], c["phone"]):
        if isinstance(email, str) and email.strip().lower():
            hubs["e" + email.strip().lower()].append(int(cid))
        if isinstance(phone, str):
            digits = "".join(ch for ch in phone if ch.isdecimal())
            if len(digits) == 10:
                hubs["p" + digits].append(int(cid))
    pairs = [(m[0], x) for m in hubs.values() for x in m[1:]]
    expected = _union_find(pairs, [int(x) for x in c["customer_id"]])
    got = {r["customer_id"]: r["group_id"] for r in
           quality_jobs.customer_duplicate_groups(spark, folder).collect()}
    assert got == expected


def test_connected_groups_long_chain_and_hub(spark):
    n = 2000
    order = list(range(1, n))[::-1]
    chain = list(zip([0, *order], order))
    links = [(c, f"h{i}") for i, pair in enumerate(chain) for c in pair]
    links += [(c, "hub") for c in range(n, 3 * n // 2)]
    nodes = spark.range(3 * n // 2 + 1).withColumnRenamed("id", "customer_id")
    got = {r[0]: r[1] for r in connected_groups(
        nodes, spark.createDataFrame(links, "customer_id bigint, hub string")).collect()}
    assert got == {i: 0 if i < n else n if i < 3 * n // 2 else i for i in range(3 * n // 2 + 1)}


def _norm_status(s):
    s = (s if isinstance(s, str) else "none").strip().lower()
    return "cancelled" if s == "canceled" else s


def test_serial_ids_do_not_depend_on_partitioning(spark):
    rows = [(i, dt.datetime(2024, 1, 1 + i % 5) if i % 7 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "customer_id bigint, created_at timestamp_ntz")
    order = [F.col("created_at").asc_nulls_last(), F.col("customer_id").asc()]
    results = []
    for parts in (1, 3, 17):
        out = assign_serial_ids(df.repartition(parts), order, start=101)
        results.append({r["customer_id"]: r["new_id"] for r in out.collect()})
    assert results[0] == results[1] == results[2]
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or dt.datetime.min, r[0]))
    assert [results[0][r[0]] for r in expected] == list(range(101, 601))


def test_assign_serial_ids_job(spark, folder):
    src = _pdf(spark, folder, "src_customers")
    dim = _pdf(spark, folder, "wh_dim_customers")
    got = {r["customer_id"]: r["new_id"]
           for r in generation_jobs.assign_serial_ids(spark, folder).collect()}
    new = src[~src["customer_id"].isin(dim["customer_id"])]
    assert sorted(got.values()) == list(range(int(dim["customer_id"].max()) + 1,
                                              int(dim["customer_id"].max()) + 1 + len(new)))


def test_generated_orders_repeatable(spark, data_root):
    folder = f"{data_root}/sf0.001"
    c = spark.read.parquet(f"{folder}/src_customers.parquet")
    p = spark.read.parquet(f"{folder}/src_products.parquet")
    a = generate_orders(spark, c.repartition(3), p, 2000, 7, "2024-01-30")
    b = generate_orders(spark, c.repartition(11), p.repartition(5), 2000, 7, "2024-01-30")
    rows = sorted(a.collect())
    assert rows == sorted(b.collect()) and len(rows) == 2000
    prices = {r["product_id"]: r["price"] for r in p.collect()}
    for r in rows:
        assert 1 <= r["quantity"] <= 5 and r["unit_price"] == prices[r["product_id"]]
        assert r["total_amount"] == r["unit_price"] * r["quantity"]
        assert dt.date(2024, 1, 23) <= r["order_date"] <= dt.date(2024, 1, 30)


def test_load_latency_by_day(spark, folder):
    from starweave.plans import report_jobs
    fact = _pdf(spark, folder, "wh_fact_orders").dropna(subset=["etl_timestamp"])
    fact["day"] = pd.to_datetime(fact["etl_timestamp"]).dt.date
    fact["lag"] = (fact["etl_timestamp"] - fact["updated_at"]).dt.total_seconds() / 3600
    got = {r["load_day"]: r for r in report_jobs.load_latency_by_day(spark, folder).collect()}
    assert set(got) == set(fact["day"])
    for day, g in fact.groupby("day"):
        r = got[day]
        assert r["rows"] == len(g) and r["skewed_rows"] == int((g["lag"] < 0).sum())
        lags = sorted(v for v in g["lag"].dropna() if v >= 0)
        if not lags:
            assert r["median_lag_hours"] is None
            continue
        for q, v in ((0.5, r["median_lag_hours"]), (0.95, r["p95_lag_hours"])):
            rank = sum(x <= v + 1e-9 for x in lags)
            assert abs(rank - q * len(lags)) <= 0.01 * len(lags) + 1
