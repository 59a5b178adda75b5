"""Bring the warehouse up to date after missed runs.

The six-hourly loads select by a change window of a day or two, so a change that was missed for
longer is never loaded. A catch-up run has no window: it compares source and warehouse row by row
and loads whatever the warehouse lacks, however old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.temporal import round_to_second
from ..schemas import TargetSpec
from ..session import store
from .load_jobs import round_sql, star_counts_sql
from .loads import LoadResult, Selection, build_star, switch
from .params import STANDARD_RUN_TS
from .workspace import Workspace


def not_yet_loaded(ws: Workspace) -> Selection:
    """Source rows that the warehouse lacks or holds in an older version.

    A stored row is older if its ``updated_at`` is earlier than the source's, rounded to the second
    as the warehouse stores it. A stored NULL is earlier than any time, a source NULL later than
    none. Only keys and change times of the two tables are compared; whole rows are read for the
    keys that are found. What is found is written, so the selection stays the same while it is used.
    """
    def select(source: DataFrame, spec: TargetSpec) -> DataFrame:
        key = spec.key
        stored = ws.table(spec.name).select(key, F.col("updated_at").alias("_stored_at"),
                                            F.lit(True).alias("_stored"))
        changed_at = round_to_second("updated_at")
        newer = changed_at.isNotNull() & (F.col("_stored_at").isNull()
                                          | (changed_at > F.col("_stored_at")))
        keys = source.select(key, "updated_at").join(stored, key, "left").where(
            F.col("_stored").isNull() | newer).select(key).distinct()
        return source.join(store(keys, f"missing-{spec.entity}"), key, "left_semi")

    return select


def catch_up(ws: Workspace, run_ts, on_error: str = "quarantine") -> list[LoadResult]:
    """Load every source change that the warehouse lacks, dimensions before the fact; all tables
    are switched, or none."""
    results = build_star(ws, not_yet_loaded(ws), run_ts, on_error)
    switch(ws, results)
    return results


def warehouse_catch_up(spark: SparkSession, base_dir: str,
                       run_times=(STANDARD_RUN_TS, "2024-01-31 00:00:00")) -> DataFrame:
    """Catch up at each of ``run_times`` into the same lasting tables, and report every run.

    As the source stays the same, every run but the first finds only what was rejected before.
    """
    ws = Workspace.open(spark, base_dir)
    rows = [(run, r.table_name, r.extracted, r.rejected, r.inserted, r.updated, r.rows_after)
            for run, run_ts in enumerate(run_times, 1) for r in catch_up(ws, run_ts)]
    return spark.createDataFrame(rows, "run int, table_name string, selected bigint, rejected bigint, "
                                       "inserted bigint, updated bigint, rows_after bigint")


def _selected_sql(source: str, target: str, key: str) -> str:
    return (f"(SELECT s.* FROM {source} s LEFT JOIN {target} t ON s.{key} = t.{key} "
            f"WHERE t.{key} IS NULL OR {round_sql('s.updated_at')} > t.updated_at "
            f"OR (t.updated_at IS NULL AND s.updated_at IS NOT NULL))")


# Nothing changes between the runs, so the second selects exactly what the first rejected.
WAREHOUSE_CATCH_UP_SQL = f"""
WITH {star_counts_sql(_selected_sql("src_customers", "wh_dim_customers", "customer_id"),
                      _selected_sql("src_products", "wh_dim_products", "product_id"),
                      _selected_sql("src_orders", "wh_fact_orders", "order_id"))}
SELECT 1 AS run, table_name, extracted AS selected, extracted - accepted AS rejected,
       accepted - updated AS inserted, updated, stored + accepted - updated AS rows_after
FROM r
UNION ALL
SELECT 2, table_name, extracted - accepted, extracted - accepted, 0, 0, stored + accepted - updated
FROM r
"""
