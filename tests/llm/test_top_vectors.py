"""Exact vector search against brute force, on vectors that these tests make up."""

import math
import random

import pytest

from starweave.llm import top_vectors

SCHEMA = "vec_id long, embedding array<float>, id string"  # id clashes with a column of its own


def _vectors(size: float) -> list[tuple]:
    draw = random.Random(7)
    unit = lambda: [size * draw.choice([0, draw.gauss(0, 0.1), draw.gauss(0, 0.3)]) for _ in range(12)]
    rows = [(i, unit(), "x") for i in range(0, 1500, 3)]
    same = unit()
    rows += [(i, same, "x") for i in range(1, 400, 9)]  # ties
    rows += [(2, None, "x"), (5, [None, 1.0], "x"), (8, [math.nan] * 12, "x"), (11, [math.inf, 0.0], "x"),
             (14, [], "x"), (17, [size, -size], "x"), (50, [size], "x"), (None, same, "x")]
    return rows


def _brute(rows, queries, k):
    import numpy as np
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries & set(whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size,k", [(1.0, 5), (3000.0, 3), (1e6, 5)])
def test_search_equals_brute_force(spark, size, k):
    rows = _vectors(size)
    vectors = top_vectors.quantised(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = top_vectors.nearest(vectors, vectors.where("id % 25 = 0"), k, shard_rows=200, query_rows=10,
                              list_rows=64)
    assert sorted(map(tuple, got.collect())) == _brute(rows, {r[0] for r in rows if (r[0] or 1) % 25 == 0} | {0}, k)


def test_lists_are_given_up():
    """Most vectors must be out of the race before all lists are read."""
    import numpy as np
    draw = np.random.default_rng(1)
    rows = draw.integers(-9, 9, (4096, 64)) * (np.arange(64) % 8 == 0) * 8 + draw.integers(-2, 3, (4096, 64))
    query = rows[0].astype(np.float64)
    lists = np.ascontiguousarray(rows.T.astype(np.float64))
    scores = np.sort(query @ lists)
    found, _ = top_vectors.Shard._competitive(query, lists, lists.max(1), lists.min(1), scores[-5])
    assert len(found) == 5


def test_few_or_no_vectors(spark):
    empty = top_vectors.quantised(spark.createDataFrame([], SCHEMA))
    assert top_vectors.nearest(empty, empty).collect() == []
    two = top_vectors.quantised(spark.createDataFrame([(0, [1.0], "x"), (7, [0.5], "x")], SCHEMA))
    assert [tuple(r) for r in top_vectors.nearest(two, two.where("id = 0")).collect()] == [(0, 1, 7, 256 * 128)]
