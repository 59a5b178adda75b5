"""Keyed upsert of a batch into a table, as DataFrame algebra.

The result is the whole new table: stored rows whose key is not in the batch, unchanged, plus one
row per batch key with the batch values. ``keep_on_update`` columns (``created_at``) keep their
stored value, even NULL, when the key was already stored; the load stamp is the run time for
every batch key, changed or not. ``updated_at`` is not compared, so the last load wins.

Plan shape: the stored table is scanned once in full for the anti-join and once for the key and
the kept columns only. The batch is a written table, so Spark knows its size and broadcasts it only
below its own byte limit; beyond that both sides are shuffled on the key and adaptive execution
splits skewed partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.temporal import ntz_literal


@dataclass
class UpsertPlan:
    table: DataFrame
    observation: Observation

    def counts(self) -> dict:
        m = self.observation.get
        inserted, updated = int(m.get("inserted") or 0), int(m.get("updated") or 0)
        return {"inserted": inserted, "updated": updated, "affected": inserted + 2 * updated}


def upsert(target: DataFrame, batch: DataFrame, key: str, run_ts=None,
           keep_on_update=("created_at",), stamp: str | None = "etl_timestamp") -> UpsertPlan:
    """Plan the upsert of ``batch`` into ``target`` on ``key``.

    ``batch`` holds the target's columns except ``stamp``; its keys must be unique. The
    returned observation yields ``inserted`` and ``updated`` once the table is written.
    """
    columns = target.columns
    keys = batch.select(key)
    kept = target.join(keys, key, "left_anti")
    stored = (target.join(keys, key, "left_semi")
              .select(key, *[F.col(c).alias(f"_stored_{c}") for c in keep_on_update],
                      F.lit(True).alias("_stored")))
    incoming = batch.join(stored, key, "left")
    values = {}
    for c in columns:
        if c == stamp:
            values[c] = ntz_literal(run_ts) if run_ts is not None else F.col(c)
        elif c in keep_on_update:
            values[c] = F.when(F.col("_stored"), F.col(f"_stored_{c}")).otherwise(F.col(c))
        else:
            values[c] = F.col(c)
    observation = Observation()
    incoming = incoming.select(
        *[values[c].cast(target.schema[c].dataType).alias(c) for c in columns],
        F.col("_stored"))
    incoming = incoming.observe(
        observation,
        F.count_if(F.col("_stored").isNull()).alias("inserted"),
        F.count_if(F.col("_stored")).alias("updated")).drop("_stored")
    return UpsertPlan(kept.unionByName(incoming), observation)


def affected_rows(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """What upserting ``batch`` would insert and update, counted the way MySQL reports it.

    Every matched key counts as updated, changed or not, because its load stamp changes; a
    database reports 1 per inserted and 2 per updated row, so ``affected = inserted + 2 x
    updated``. Only the key columns are read; the batch keys are de-duplicated first.
    """
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    known = target.select(key).distinct().withColumn("_stored", F.lit(True))
    flagged = keys.join(known, key, "left")
    return flagged.agg(
        F.count_if(F.col("_stored").isNull()).cast("bigint").alias("inserted"),
        F.count_if(F.col("_stored")).cast("bigint").alias("updated"),
    ).withColumn("affected", F.col("inserted") + 2 * F.col("updated"))
