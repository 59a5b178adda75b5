"""Apply the order change feed to the order fact with Structured Streaming.

Extracts land as Parquet files; a stream reads them with the feed's declared schema and hands
each micro-batch to ``foreachBatch``. The fact table itself is the only state: every micro-batch
is applied as one set-based upsert and a new table version, and the id of the last applied
micro-batch is kept as a table property. A micro-batch replayed after a failure is recognised and
skipped, and applying the same rows twice would give the same table anyway, so a restart neither
loses nor doubles an effect.

Within a micro-batch, which may hold several extracts:

1. each extract keeps, per order, its row with the latest ``updated_at`` (exact repeats once;
   differing rows that tie are resolved by the largest row, so a replay picks the same one);
2. that row is cleansed and judged as the batch load judges it; rejected rows are quarantined
   and leave the key as stored;
3. across extracts the latest extract wins, exactly as applying them one at a time would:
   its values, with ``etl_timestamp`` set to its ``extracted_at``; a key new to the table keeps
   the ``created_at`` of its first accepted extract.

How many orders have each status is kept up to date extract by extract, also where a micro-batch
holds several: the counts table gets, for every extract, the new count of each status it touched.

No watermark is set: a late change must still apply, and no aggregation state is kept.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cleanse import accepted, conform_to_target, prepare_orders, rejected
from ..operators.upsert import upsert
from ..plans.loads import kept_customers
from ..plans.tables import Warehouse
from ..schemas import FACT_ORDERS_SPEC, ORDER_CHANGES
from ..session import store

log = logging.getLogger(__name__)

LAST_BATCH = "stream.last_batch_id"
FEED_COLUMNS = [f.name for f in ORDER_CHANGES.fields]


@dataclass
class OrderStreamApplier:
    """The ``foreachBatch`` function of the order stream."""

    warehouse: Warehouse
    customers: DataFrame
    products: DataFrame
    quarantine_path: str
    fact: str = "fact_orders"
    counts: str | None = "status_counts"
    applied: list = field(default_factory=list)

    def last_batch_id(self, table: str | None = None) -> int:
        """Id of the last micro-batch applied to ``table`` (the fact by default), or -1."""
        table = table or self.fact
        return int(self.warehouse.properties(table).get(LAST_BATCH, -1))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.last_batch_id():
            log.info("micro-batch %d was applied before; skipped", batch_id)
            return
        latest = store(kept_customers(self.warehouse, batch.select(*FEED_COLUMNS))
                       .groupBy("extracted_at", "order_id")
                       .agg(F.max_by(F.struct(*FEED_COLUMNS),
                                     F.struct("updated_at", F.struct(*FEED_COLUMNS))).alias("r"))
                       .select("r.*"), "latest-versions")
        prepared = store(prepare_orders(latest, self.customers, self.products,
                                        carry=("extracted_at",)), "judged-versions")
        self._quarantine(prepared, batch_id)
        good = accepted(prepared)
        final = store(self._final_rows(good), "applied-versions")
        rows = final.count()
        if rows == 0:
            log.warning("micro-batch %d has no acceptable rows", batch_id)
            self._mark(self.fact, batch_id)
            return
        wh, spec = self.warehouse, FACT_ORDERS_SPEC
        ranges = wh.touched_ranges(spec, final)
        # The counts move first, in one step with the id of the batch they include, so a replay
        # after a failure neither skips nor repeats their update.
        if self.counts and self.last_batch_id(self.counts) < batch_id:
            wh.replace(self.counts, self._counts_after(wh.read_ranges(spec, ranges), good, batch_id),
                       properties={LAST_BATCH: batch_id})
        wh.switch_ranges(spec, wh.rewrite(spec, ranges, lambda stored: upsert(
            stored, final, "order_id", None, stamp="etl_timestamp").table))
        self._mark(self.fact, batch_id)
        self.applied.append((batch_id, rows))

    @staticmethod
    def _final_rows(good: DataFrame) -> DataFrame:
        """Net effect of the micro-batch's extracts, in extract order, per order."""
        per_order = good.groupBy("order_id").agg(
            F.max_by(F.struct(*good.columns), "extracted_at").alias("r"),
            F.min_by("created_at", "extracted_at").alias("_first_created"))
        final = (per_order.select("r.*", "_first_created")
                 .withColumn("created_at", F.col("_first_created"))
                 .withColumn("etl_timestamp", F.col("extracted_at")))
        return conform_to_target(final, FACT_ORDERS_SPEC)

    def _quarantine(self, prepared: DataFrame, batch_id: int) -> None:
        """Rejected rows of the micro-batch, replaced as a whole if the batch is replayed."""
        (rejected(prepared).write.mode("overwrite")
         .parquet(f"{self.quarantine_path}/batch_id={batch_id}"))

    def _mark(self, table: str, batch_id: int) -> None:
        self.warehouse.set_properties(table, {LAST_BATCH: batch_id})

    def _counts_after(self, stored: DataFrame, good: DataFrame, batch_id: int) -> DataFrame:
        """The counts table with the new counts after each extract of this micro-batch.

        An accepted version takes its order out of the status it had, in the extract before or in
        the table, and puts it into its own. ``stored`` holds at least the stored rows of its keys.
        """
        known = (self.warehouse.read(self.counts) if self.warehouse.exists(self.counts)
                 else status_counts(self.warehouse.read(self.fact)).select(
                     F.lit(-1).cast("bigint").alias("batch_id"),
                     F.lit(None).cast("timestamp_ntz").alias("extracted_at"), "status", "orders"))
        before = stored.select("order_id", F.struct("status").alias("_stored"))
        turn = Window.partitionBy("order_id").orderBy("extracted_at")
        moves = (good.select("order_id", "extracted_at", "status").join(before, "order_id", "left")
                 .withColumn("_left", F.coalesce(F.lag(F.struct("status")).over(turn), "_stored")))
        changes = moves.select("extracted_at", F.explode(F.array(
            F.struct("status", F.lit(1).alias("d")),
            F.struct(F.col("_left.status").alias("status"),
                     F.when(F.col("_left").isNotNull(), -1).otherwise(0).alias("d")))).alias("m"))
        delta = (changes.where("m.d != 0").groupBy("extracted_at", F.col("m.status").alias("_status"))
                 .agg(F.sum("m.d").alias("d")))
        now = current_status_counts(known)
        so_far = Window.partitionBy("_status").orderBy("extracted_at")
        new = delta.join(now, F.col("status").eqNullSafe(F.col("_status")), "left").select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "extracted_at",
            F.col("_status").alias("status"),
            (F.coalesce("orders", F.lit(0)) + F.sum("d").over(so_far)).alias("orders"))
        return known.unionByName(new)


def current_status_counts(counts: DataFrame) -> DataFrame:
    """Orders per status after the last extract in the counts table; statuses left empty are out."""
    return (counts.groupBy("status")
            .agg(F.max_by("orders", F.struct("batch_id", "extracted_at")).alias("orders"))
            .where("orders > 0"))


def status_counts(fact: DataFrame) -> DataFrame:
    """Orders per stored status (NULL is one group)."""
    return fact.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))


def start_order_stream(spark: SparkSession, landing: str, checkpoint: str,
                       applier: OrderStreamApplier, available_now: bool = True,
                       processing_time: str | None = None):
    """Start the stream over the extract files under ``landing``.

    ``available_now`` processes every landed extract and stops; otherwise the stream polls every
    ``processing_time`` (``'6 hours'`` gives the schedule of the batch job). Each extract must
    land whole in one file (or one folder written at once), so that no micro-batch holds part of
    an extract.
    """
    stream = (spark.readStream.schema(ORDER_CHANGES)
              .option("recursiveFileLookup", "true")
              .parquet(landing))
    writer = (stream.writeStream.foreachBatch(applier)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_order_stream(spark: SparkSession, warehouse: Warehouse, landing: str, checkpoint: str,
                     customers: DataFrame, products: DataFrame, quarantine_path: str,
                     fact: str = "fact_orders", counts: str | None = "status_counts"
                     ) -> OrderStreamApplier:
    """Apply every landed extract to ``fact`` and wait until the stream has caught up."""
    applier = OrderStreamApplier(warehouse, customers, products, quarantine_path, fact, counts)
    query = start_order_stream(spark, landing, checkpoint, applier)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return applier
