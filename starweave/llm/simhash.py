"""Near-duplicate documents by SimHash fingerprints, searched in vantage-point shards.

Two documents are linked when their 64-bit fingerprints differ in at most ``radius`` bits. A
vantage-point tree alone cannot find such pairs at scale: random fingerprints all lie about 32
bits from any vantage point, so most of them fall within ``radius`` of every boundary. The
fingerprints are therefore dealt by the exact value of each of ``radius + 1`` bit blocks first; a
pair that close agrees on at least one block, so it meets in at least one shard. Within a shard
the Hamming distance to a vantage point partitions the members and the triangle inequality
(``|d(x, v) - d(y, v)| <= d(x, y)``) says which parts can hold a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators.components import connected_components
from ..session import store
from .columns import row_key, utf8, without

BITS = 64
SEED = 42


def _hashes(text: bytes, shingle: int) -> np.ndarray:
    """XXH64 of every shingle of ``text``: lower-cased words joined by one space."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    if len(words) <= shingle:
        return np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    length = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(length + 1) - 1
    start = (end - length).tolist()
    return np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                     for a, b in zip(start, end[shingle - 1:].tolist())], np.uint64)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text: each bit is 1 if set in over half of its shingle hashes."""
    h = _hashes(text, shingle)
    votes = np.zeros(BITS, np.int64)
    for part in range(0, len(h), 1 << 16):
        bits = np.unpackbits(h[part:part + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(h), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: Column, text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """``(key, fp)`` per row: the SimHash of the whole text as a signed 64-bit integer.

    ASCII letters are lower-cased and words are split at ASCII white space; a text of fewer words
    than a shingle has its whole word sequence as its only shingle. NULL and wordless texts have
    fingerprint zero.
    """
    rows = docs.select(key.alias("key"), utf8(text_col).alias("text"))
    schema = StructType([rows.schema["key"], StructField("fp", LongType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")],
                             np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(found.view(np.int64))], names=["key", "fp"])

    return rows.mapInArrow(scan, schema)


class _Groups:
    """Disjoint groups of array positions, merged by links and named by their first member."""

    def __init__(self, n: int):
        self.head = np.arange(n)

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.head[a], self.head[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.head, np.maximum(a, b), np.minimum(a, b))
            while (self.head != self.head[self.head]).any():
                self.head = self.head[self.head]


def _pairs(fp: np.ndarray, a: np.ndarray, b: np.ndarray, radius: int, groups: _Groups) -> None:
    """Merge the groups of all members of ``a`` and ``b`` within ``radius``, piece by piece."""
    for i in range(0, len(a), 1024):
        for j in range(0, len(b), 1024):
            x, y = a[i:i + 1024], b[j:j + 1024]
            near = np.bitwise_count(fp[x][:, None] ^ fp[y][None, :]) <= radius
            p, q = np.nonzero(near)
            groups.merge(x[p], y[q])


def _search(fp: np.ndarray, a: np.ndarray, b: np.ndarray, radius: int, groups: _Groups,
            leaf: int = 512) -> None:
    """Link the members of ``a`` to those of ``b`` by a vantage-point recursion.

    Both sides are split at the median distance to a vantage point. Members on either side of
    that boundary are compared only if the triangle inequality lets them be within ``radius``.
    """
    work = [(a, b)]
    while work:
        a, b = work.pop()
        if not len(a) or not len(b):
            continue
        if len(a) <= leaf or len(b) <= leaf:
            _pairs(fp, a, b, radius, groups)
            continue
        da = np.bitwise_count(fp[a] ^ fp[a[0]]).astype(int)
        db = np.bitwise_count(fp[b] ^ fp[a[0]]).astype(int)
        cut = int(np.median(da))
        edge_a, edge_b = (da > cut - radius) & (da <= cut), (db > cut - radius) & (db <= cut)
        rim_a, rim_b = (da > cut) & (da <= cut + radius), (db > cut) & (db <= cut + radius)
        inner, outer = a[da <= cut], a[da > cut]
        if a is b:
            parts = [(inner, inner), (outer, outer), (a[edge_a], a[rim_a])]
        else:
            parts = [(inner, b[db <= cut]), (outer, b[db > cut]),
                     (a[edge_a], b[rim_b]), (a[rim_a], b[edge_b])]
        if max(len(x) * len(y) for x, y in parts) > 0.9 * len(a) * len(b):
            _pairs(fp, a, b, radius, groups)  # a tight cluster: no vantage point divides it
        else:
            work += parts


def _shard_links(shard: np.ndarray, fp: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(member, first member of its group)`` within runs of equal ``shard`` values."""
    groups = _Groups(len(fp))
    start = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    size = np.diff(np.r_[start, len(fp)])
    small = np.repeat(size <= 64, size)
    for step in range(1, int(size[size <= 64].max(initial=1))):
        i = np.flatnonzero((shard[step:] == shard[:-step]) & small[step:])
        i = i[np.bitwise_count(fp[i] ^ fp[i + step]) <= radius]
        groups.merge(i, i + step)
    for s, n in zip(start[size > 64], size[size > 64]):
        members = np.arange(s, s + n)
        _search(fp, members, members, radius, groups)
    linked = np.flatnonzero(groups.head != np.arange(len(fp)))
    return fp[linked], fp[groups.head[linked]]


def _shards(fps: DataFrame, radius: int, shard_rows: int) -> DataFrame:
    """``(shard, fp)``: every pair within ``radius`` shares at least one shard.

    Members of a block value held by more than ``shard_rows`` fingerprints are parted by their
    distance to a vantage point, and parts that are themselves too large by a hash. A shard then
    holds two parts whose distances differ by at most ``radius``.
    """
    width = BITS // (radius + 1)
    blocks = [F.struct(F.lit(i).alias("block"),
                       F.shiftrightunsigned("fp", i * width).bitwiseAND(
                           F.lit((1 << width) - 1 if width < 63 else -1)).alias("value"))
              for i in range(radius + 1)]
    dealt = fps.select("fp", F.explode(F.array(*blocks)).alias("b")).select(
        F.xxhash64("b.block", "b.value").alias("home"), "fp")
    crowded = store(dealt.groupBy("home").agg(F.count(F.lit(1)).alias("n"),
                                              F.min("fp").alias("vantage"))
                    .where(F.col("n") > shard_rows), "crowded").drop("n")
    if crowded.isEmpty():
        return dealt.withColumnRenamed("home", "shard")
    alone = dealt.join(crowded, "home", "left_anti").withColumnRenamed("home", "shard")
    ringed = dealt.join(crowded, "home").select(
        "home", "fp", F.bit_count(F.col("fp").bitwiseXOR(F.col("vantage"))).alias("ring"))
    rings = store(ringed.groupBy("home", "ring").agg(
        F.ceil(F.count(F.lit(1)) * 2 / shard_rows).alias("parts")), "rings")
    placed = ringed.join(rings, ["home", "ring"]).select(
        "home", "fp", "ring", F.pmod(F.xxhash64("fp"), "parts").alias("part"))
    parts = rings.select("home", "ring", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    other = parts.select("home", F.col("ring").alias("ring2"), F.col("part").alias("part2"))
    near = parts.join(other, "home").where(
        (F.struct("ring", "part") <= F.struct("ring2", "part2"))
        & (F.col("ring2") - F.col("ring") <= radius)).withColumn(
        "shard", F.xxhash64("home", "ring", "part", "ring2", "part2"))
    cells = store(near.select("home", "ring", "part", "shard").union(
        near.select("home", F.col("ring2"), F.col("part2"), "shard")).distinct(), "cells")
    return alone.union(placed.join(cells, ["home", "ring", "part"]).select("shard", "fp"))


def fingerprint_links(fps: DataFrame, radius: int = 3, shard_rows: int = 50_000) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the distinct fingerprints within ``radius`` bits.

    A shard gives each member one link to the first of its group, not all pairs, so large groups
    of near copies cost rows in proportion to their size.
    """
    dealt = _shards(fps, radius, shard_rows).repartition("shard").sortWithinPartitions("shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_shard, held_fp = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(shard: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            a, b = _shard_links(shard, fp, radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)),
                                               pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            shard = np.concatenate([held_shard, batch.column("shard").to_numpy()])
            fp = np.concatenate([held_fp, batch.column("fp").to_numpy().view(np.uint64)])
            if not len(shard):
                continue
            last = np.searchsorted(shard, shard[-1])  # its shard may go on in the next batch
            if last:
                yield links(shard[:last], fp[:last])
            held_shard, held_fp = shard[last:], fp[last:]
        if len(held_shard):
            yield links(held_shard, held_fp)

    return dealt.mapInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 3) -> DataFrame:
    """``(key, id, fp, group_fp, component_id)`` for every row of ``docs``.

    ``group_fp`` names the group of fingerprints reachable by links of at most ``radius``
    differing bits, ``component_id`` is the smallest id in the group (NULL only if all its ids
    are). ``key`` is :func:`~.columns.row_key`. Texts with equal fingerprints, wordless ones
    included, are always in one group; a document without links is its own.
    """
    both = F.struct(F.col(f"`{id_col}`").alias("id"), row_key(id_col, text_col).alias("key"))
    prints = store(fingerprints(docs, both, text_col, shingle)
                   .select("key.key", "key.id", "fp"), "fingerprints")
    firsts = store(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fps")
    links = store(fingerprint_links(firsts.select("fp"), radius).distinct(), "fp-links")
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "fp")
    named = store(firsts.join(groups, "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("group_fp")), "fp-groups")
    smallest = named.groupBy("group_fp").agg(F.min("first_id").alias("component_id"))
    labels = store(named.join(smallest, "group_fp").select("fp", "group_fp", "component_id"),
                   "fp-labels")
    return prints.join(labels, "fp").select("key", "id", "fp", "group_fp", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` that remain when each near-duplicate group keeps its smallest id.

    Of rows that repeat the kept id within a group one stays; a group whose ids are all NULL also
    keeps one row. Columns and texts stay as they are.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, radius)
    first = store(found.where(F.col("id").eqNullSafe(F.col("component_id")))
                  .groupBy("group_fp").agg(F.min("key").alias("_row_key")).select("_row_key"), "kept")
    keyed = docs.withColumn("_row_key", row_key(id_col, text_col))
    return (keyed.join(first, "_row_key", "left_semi").dropDuplicates(["_row_key"])
            .select(*without(docs)))
