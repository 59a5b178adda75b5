"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("src_suppliers", "src_customers", "src_products", "src_orders", "order_changes", "src_deletes",
          "wh_dim_customers", "wh_dim_products", "wh_fact_orders")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, decimal.Decimal)):
        return ("n", decimal.Decimal(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def _key(row):
    """An order in which equal rows of both engines come to the same place, whatever type a number has."""
    return tuple((v is None, f"{float(v[1]):+.9e}" if v and v[0] == "n" else repr(v)) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) if v is not None else None for v in r) for r in rows), key=_key)


def same_value(a, b, rel=1e-9) -> bool:
    """Whole numbers and decimals must agree exactly; only floating-point numbers have a tolerance."""
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "n" == b[0] and (isinstance(a[1], float) or isinstance(b[1], float)):
        x, y = float(a[1]), float(b[1])
        return math.isnan(x) and math.isnan(y) or math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, what: str = "") -> None:
    left, right = normalise(spark_rows), normalise(duck_rows)
    assert len(left) == len(right), f"{what}: {len(left)} rows from Spark, {len(right)} expected"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"{what}: row width differs: {a} vs {b}"
        for x, y in zip(a, b):
            assert same_value(x, y), f"{what}: row {i} differs:\n  spark {a}\n  duck  {b}"
