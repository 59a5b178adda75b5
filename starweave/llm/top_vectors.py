"""Exact nearest vectors by inner product, with MaxScore pruning.

The dimensions of a vector are its terms. The vectors are dealt into shards, and a shard keeps the
values of each dimension together, as one posting list; embeddings have a value in nearly every
dimension, so a list is a whole column. For each query, a shard is searched list by list:

* A dimension can add at most its bound to a score: the query's value times the largest or smallest
  value in the list. The dimensions with the least bounds that together stay below the score to beat
  are non-essential: no vector gets in on their account alone.
* The other, essential lists are read in full. A vector stays in the race while its score so far plus
  the bounds of all lists still to come reaches the score to beat, and only for those vectors the
  non-essential lists are looked up, largest bound first.

Shards return their best vectors, and the best of all shards are kept. Nothing is approximate: a
vector is given up only when its bound is below the score of ``k`` others.

Every block of queries meets every shard once; both are of bounded size, whatever the tables hold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import store

SHARD_ROWS, QUERY_ROWS = 65_536, 8_192
LIST_ROWS = 4_096  # vectors whose posting lists are bounded together
PROBES = 8  # non-essential lists looked up between two checks of who is still in the race


def quantised(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
              scale: int = 256) -> DataFrame:
    """``(id, values)`` with every component x as ``floor(scale * x)``.

    Vectors that are missing, or hold a missing or non-finite component, are left out, and so are rows
    without an id.
    """
    x = F.col(f"`{vector_col}`")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(F.col(f"`{id_col}`").isNotNull() & x.isNotNull() & ~odd).select(
        F.col(f"`{id_col}`").alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("values"))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors as rows; missing dimensions of shorter ones are 0."""
    values = table.column("values").combine_chunks()
    if isinstance(values, pa.ChunkedArray):
        values = pa.concat_arrays(values.chunks) if values.num_chunks else pa.array([], values.type)
    lengths = np.diff(values.offsets.to_numpy()) if len(values) else np.zeros(0, int)
    out = np.zeros((len(values), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
    return out


def _width(*tables: pa.Table) -> int:
    return max((pc.max(pc.list_value_length(t.column("values"))).as_py() or 0
                for t in tables if t.num_rows), default=0)


class Shard:
    """Posting lists of some vectors, searched for one query after the other."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, kind: type, list_rows: int = LIST_ROWS):
        self.parts = []
        for i in range(0, len(ids), list_rows):
            lists = np.ascontiguousarray(rows[i:i + list_rows].T.astype(kind))
            self.parts.append((ids[i:i + list_rows], lists, lists.max(axis=1), lists.min(axis=1)))

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own, equal scores by id."""
        top_ids, top_scores = np.zeros(0, np.int64), np.zeros(0, query.dtype)
        for ids, lists, high, low in self.parts:
            to_beat = top_scores[-1] if len(top_scores) == k else None
            found, scores = self._competitive(query, lists, high, low, to_beat)
            other = ids[found] != own
            top_ids = np.concatenate([top_ids, ids[found][other]])
            top_scores = np.concatenate([top_scores, scores[other]])
            if len(top_ids) > 4 * k:  # a cheap cut before sorting; ties with the k-th stay
                keep = top_scores >= np.partition(top_scores, -k)[-k]
                top_ids, top_scores = top_ids[keep], top_scores[keep]
            order = np.lexsort((top_ids, -top_scores))[:k]
            top_ids, top_scores = top_ids[order], top_scores[order]
        return top_ids, top_scores

    @staticmethod
    def _competitive(query, lists, high, low, to_beat) -> tuple[np.ndarray, np.ndarray]:
        """Positions and full scores of the vectors that may reach ``to_beat`` (None: all)."""
        if to_beat is None:
            return np.arange(lists.shape[1]), query @ lists
        bounds = np.maximum(query * high, query * low)
        order = np.argsort(-bounds, kind="stable")
        # rest[i]: the most that the lists from the i-th on can add. A list can also only take away.
        rest = np.append(np.cumsum(bounds[order][::-1].astype(np.float64))[::-1], 0)
        rest += 2.0 ** -40 * (rest[0] + abs(float(to_beat)))  # more than sums of doubles are rounded by
        essential = int(np.argmax(rest < to_beat)) if (rest < to_beat).any() else len(order)
        first = order[:essential]
        scores = query[first] @ lists[first]
        racing = np.flatnonzero(scores + rest[essential] >= to_beat)
        scores = scores[racing]
        for i in range(essential, len(order), PROBES):
            more = order[i:i + PROBES]
            scores = scores + query[more] @ lists[np.ix_(more, racing)]
            still = scores + rest[min(i + PROBES, len(order))] >= to_beat
            racing, scores = racing[still], scores[still]
        return racing, scores


def _exact_kind(queries: np.ndarray, rows: np.ndarray) -> type:
    """The fastest number type that holds every possible score exactly."""
    most = queries.shape[1] * float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0))
    return np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS,
            query_rows: int = QUERY_ROWS, list_rows: int = LIST_ROWS) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query, or all if there are fewer.

    Both tables are ``(id, values)`` as from :func:`quantised`. Vectors that carry the query's id are
    its own and left out. Equal scores are ranked by id. Shorter vectors lack the last dimensions, which
    count as 0. Scores must fit into a bigint. Returns ``query_id, rank, id, score``; a query without any other vector has no row.
    """
    vectors, queries = store(vectors, "vectors"), store(queries, "query-vectors")
    n, tasks = vectors.count(), 4 * vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(1, math.ceil(n / shard_rows), min(tasks, n // 512))
    blocks = max(1, math.ceil(queries.count() / query_rows))
    spread = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = vectors.withColumn("shard", spread(shards)).withColumn("block", every(blocks))
    asked = queries.withColumn("block", spread(blocks)).withColumn("shard", every(shards))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "id": [], "score": []}
        width = _width(left, right)
        if left.num_rows and right.num_rows and width:
            rows, wanted = _matrix(left, width), _matrix(right, width)
            kind = _exact_kind(wanted, rows)
            shard = Shard(left.column("id").to_numpy(), rows, kind, list_rows)
            for own, query in zip(right.column("id").to_pylist(), wanted.astype(kind)):
                ids, scores = shard.best(own, query, k)
                out["query_id"] += [own] * len(ids)
                out["id"] += ids.tolist()
                out["score"] += scores.astype(np.int64).tolist()
        elif left.num_rows and right.num_rows:  # vectors without dimensions: every score is 0
            ids = np.sort(left.column("id").to_numpy())
            for own in right.column("id").to_pylist():
                best = ids[ids != own][:k].tolist()
                out["query_id"] += [own] * len(best)
                out["id"] += best
                out["score"] += [0] * len(best)
        return pa.table({c: pa.array(v, pa.int64()) for c, v in out.items()})

    key = ["shard", "block"]
    found = asked.groupBy(*key), dealt.groupBy(*key)
    best = found[1].cogroup(found[0]).applyInArrow(search, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
