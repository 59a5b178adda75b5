"""Spark session defaults and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session clock (timestamps are zone-less wall times), adaptive
# execution for runtime join and partition decisions, and skew splitting for hot keys.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "starweave",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write tables and checkpoints.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every executor can
    reach. Only a local-mode session without that setting gets a fresh temporary folder, so tests
    and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="starweave-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder name for one run of a job, unique within the work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, label: str, options: dict | None = None) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder of the work root and return the written table.
    ``options`` go to the Parquet writer.

    Cuts the lineage, so a lost executor costs no recomputation of what came before, and gives
    later joins a plain scan whose true size Spark knows and whose skewed keys it can split.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.options(**(options or {})).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
