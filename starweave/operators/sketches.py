"""Bounded-memory summaries of large order tables: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_by(df: DataFrame, group: str, value: str, lg_k: int = 12) -> DataFrame:
    """Estimated distinct ``value`` per ``group`` with an HLL sketch of 2^lg_k registers.

    Each task builds a sketch of a few kilobytes per group and only sketches are shuffled and
    merged. While a group has few values the sketch keeps them as a list and counts them exactly;
    at lg_k=12 the relative standard error beyond that is about 1.6%.
    """
    return (df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
            .groupBy(group)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias("estimate"))
            .select(group, F.greatest(F.col("estimate"), F.lit(1)).cast("bigint")
                    .alias("customers")))


def approx_quantiles_by(df: DataFrame, group_expr, value: str, quantiles=QUANTILES,
                        accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per group; each is a value present in the group whose
    rank is within ``n / accuracy`` of the exact rank."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_group = (df.where(F.col(value).isNotNull())
                 .groupBy(group_expr.alias("g"))
                 .agg(F.percentile_approx(F.col(value).cast("double"), qs, accuracy).alias("v")))
    return per_group.select(
        "g", F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("z")
    ).select("g", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01,
                  max_candidates: int = 200, items_tracked: int = 10_000) -> DataFrame:
    """Keys holding at least ``min_share`` of all non-NULL rows, with their exact share.

    A frequent-items sketch (``approx_top_k``, at most ``items_tracked`` counters per task)
    nominates candidates in one pass; at most ``1 / min_share`` keys can qualify, so
    ``max_candidates`` comfortably holds them all. Only that one summary row, of proven small
    size, reaches the driver. The candidates then become a pushed-down ``IN`` filter and are
    counted exactly in a second pass, so no key is ever grouped in full.
    """
    if max_candidates * min_share < 1.5:
        raise ValueError("max_candidates must exceed 1.5 / min_share")
    rows = df.where(F.col(key).isNotNull()).select(key)
    summary = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.call_function("approx_top_k", F.col(key), F.lit(max_candidates),
                        F.lit(items_tracked)).alias("top")).first()
    n = summary["n"]
    candidates = [t["item"] for t in (summary["top"] or [])]
    counted = (rows.where(F.col(key).isin(candidates))
               .groupBy(key).agg(F.count(F.lit(1)).alias("rows")))
    return (counted.where(F.col("rows") >= F.lit(min_share * n))
            .select(key, (F.col("rows") / F.lit(float(n))).alias("share")))
