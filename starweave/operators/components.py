"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import store

log = logging.getLogger(__name__)


def _contract(links: DataFrame, label: str) -> DataFrame:
    """Point every ``far`` end at the smallest node its ``near`` end knows.

    The minimum per ``near`` node is combined map-side and written out before it is joined, so a
    node that holds a third of all links can be split between tasks.
    """
    least = store(links.groupBy("near").agg(F.min("far").alias("m"))
                  .select("near", F.least("near", "m").alias("least")), f"{label}-least")
    return links.join(least, "near")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``, by its smallest reachable node.

    ``links`` holds undirected links between the values of columns ``a`` and ``b``; NULL ends are
    ignored, repeated links and self-links are harmless (a node with self-links only is its own
    component). Each round hangs all larger neighbours of a node on its smallest one, then all
    smaller neighbours, which shortens a chain by a constant factor whatever the order of its
    ids. It ends when the links are stars around the smallest nodes; links never outnumber the
    input, and no node's neighbours are ever gathered in one place.
    """
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    first = store(ends.distinct(), "links")
    stars = first.where("hi <> lo")
    state, rounds = None, 0
    while True:
        both = stars.select(F.col("hi").alias("near"), F.col("lo").alias("far")).union(
            stars.select(F.col("lo").alias("near"), F.col("hi").alias("far")))
        large = store(_contract(both, "large").where("far > near").select(
            F.col("far").alias("hi"), F.col("least").alias("lo")), "large")
        down = large.select(F.col("hi").alias("near"), F.col("lo").alias("far"))
        hung = _contract(down, "small")
        stars = store(hung.select(F.col("far").alias("hi"), F.col("least").alias("lo"))
                      .union(hung.select(F.col("near").alias("hi"), F.col("least").alias("lo")))
                      .where("hi <> lo").distinct(), "stars")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")),
                        ).first()
        rounds += 1
        log.info("component round %d: %d links", rounds, now[0])
        if tuple(now) == state:
            break
        state = tuple(now)
    roots = first.select(F.col("lo").alias("node")).union(first.select("hi")).distinct()
    return roots.join(stars.select(F.col("hi").alias("node"), "lo"), "node", "left").select(
        "node", F.coalesce("lo", "node").alias("component"))
