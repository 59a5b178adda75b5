"""Source tables read from a relational database in parallel key ranges.

Spark's JDBC source splits the scan into ``num_partitions`` ranges of a numeric key between the
table's smallest and largest key, one query per range, so every row is read exactly once and the
ranges run on different executors. Column types come from the declared schema (``customSchema``)
rather than from the driver's type mapping, and zone-less timestamps stay zone-less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _custom_schema(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest key, computed by the database (one row comes back)."""
    row = (spark.read.format("jdbc").options(**(properties or {}))
           .option("url", url)
           .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
           .load().first())
    return row["lo"], row["hi"]


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType, key: str,
                    num_partitions: int = 64, properties: dict | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` with the declared ``schema``, split into ranges of ``key``.

    Filters and column selections applied to the result are pushed into each range query.
    """
    lo, hi = key_bounds(spark, url, table, key, properties)
    reader = (spark.read.format("jdbc").options(**(properties or {}))
              .option("url", url).option("dbtable", table)
              .option("customSchema", _custom_schema(schema))
              .option("preferTimestampNTZ", "true")
              .option("fetchsize", str(fetch_size)))
    if lo is not None and hi is not None and hi > lo:
        reader = (reader.option("partitionColumn", key).option("lowerBound", str(lo))
                  .option("upperBound", str(hi + 1))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
