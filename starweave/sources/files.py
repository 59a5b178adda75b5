"""Parquet tables read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import SOURCE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema (no inference).

    Tables without a declared schema are read with the schema stored in their files.
    """
    schema = schema or SOURCE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def scan_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table in parallel file splits with a declared schema.

    Spark splits the files into byte ranges of at most ``spark.sql.files.maxPartitionBytes`` and
    reads each exactly once; a split boundary never duplicates or drops a row group.
    """
    return spark.read.schema(schema).parquet(path)
