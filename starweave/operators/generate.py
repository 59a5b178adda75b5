"""Serial keys and seeded order generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import order_total
from ..functions.temporal import _as_date

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its lower 33 bits

# The five order statuses the sample generator draws from.
ORDER_STATUSES = ("PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED")


def assign_serial_ids(df: DataFrame, order_by: list[Column], start: int = 1,
                      name: str = "new_id") -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in the order ``order_by``, with no gaps.

    ``order_by`` must be a total order (end it with a unique key) so the numbering does not
    depend on how the data is split. The rows are range-partitioned and sorted, each row takes
    its partition and position, per-partition row counts (one small row per partition) give each
    partition's offset, and the offsets are joined back. No window ever spans all rows. The
    sorted rows are checkpointed so that both passes see the same partitions.
    """
    tagged = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    position = F.col("_mid") - F.shiftleft(part, _ROW_BITS)
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    serial = F.lit(start) + F.coalesce(F.col("_off"), F.lit(0)) + position
    return numbered.select(*df.columns, serial.cast("bigint").alias(name))


def _draw(seed: int, tag: str, modulus) -> Column:
    """A uniform draw in ``[0, modulus)`` from a hash of the seed, a column tag and the row id."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), F.col("id"))
    return F.pmod(h, F.lit(modulus) if isinstance(modulus, int) else modulus)


def generate_orders(spark: SparkSession, customers: DataFrame, products: DataFrame, n: int,
                    seed: int, as_of, days: int = 8) -> DataFrame:
    """``n`` random orders over existing customers and priced products, repeatable by seed.

    Each column is a hash of (seed, column, order id), so the rows do not depend on partitioning
    or task order. Customers and products are numbered densely (by key) and a draw picks a
    number; the draws join the numbered keys on that number. Dates span the ``days`` dates up to
    ``as_of``; the unit price is the product's and the total is exact.
    """
    cust = assign_serial_ids(customers.select("customer_id").distinct(),
                             [F.col("customer_id")], 0, "_c")
    prod = assign_serial_ids(products.where(F.col("price").isNotNull())
                             .select("product_id", "price"), [F.col("product_id")], 0, "_p")
    n_cust = cust.count()
    n_prod = prod.count()
    if n_cust == 0 or n_prod == 0:
        raise ValueError("orders need at least one customer and one priced product")
    statuses = F.array(*[F.lit(s) for s in ORDER_STATUSES])
    base = spark.range(1, n + 1).select(
        F.col("id"),
        _draw(seed, "customer", n_cust).alias("_c"),
        _draw(seed, "product", n_prod).alias("_p"),
        (_draw(seed, "quantity", 5) + 1).cast("int").alias("quantity"),
        F.element_at(statuses, (_draw(seed, "status", len(ORDER_STATUSES)) + 1).cast("int"))
        .alias("status"),
        F.date_sub(F.lit(_as_date(as_of)), _draw(seed, "date", days).cast("int"))
        .alias("order_date"))
    joined = base.join(cust, "_c").join(prod, "_p")
    return joined.select(
        F.col("id").alias("order_id"), "customer_id", "product_id", "quantity",
        F.col("price").alias("unit_price"),
        order_total(F.col("price"), F.col("quantity")).alias("total_amount"),
        "order_date", "status")
