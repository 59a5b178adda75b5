"""Versions of a row over time: which one was valid when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import store


def with_validity(versions: DataFrame, key: str, begin: str, rank: str) -> DataFrame:
    """Add ``_until``, when the next version of the same key begins (NULL: still valid).

    Versions without a begin are dropped. Of several that begin at the same moment, the one with
    the highest ``rank`` counts.
    """
    same_moment = Window.partitionBy(key, begin).orderBy(F.col(rank).desc())
    later = Window.partitionBy(key).orderBy(begin)
    return (versions.where(F.col(begin).isNotNull() & F.col(key).isNotNull())
            .withColumn("_place", F.row_number().over(same_moment)).where("_place = 1")
            .withColumn("_until", F.lead(begin).over(later)).drop("_place", rank))


def valid_at(facts: DataFrame, versions: DataFrame, key: str, at: str, begin: str) -> DataFrame:
    """Join to every row of ``facts`` the version of its ``key`` that was valid at time ``at``.

    ``versions`` comes from :func:`with_validity`, so at most one matches; rows without one keep
    NULLs. The versions are written first: Spark then knows their size, broadcasts them only below
    its own limit, and otherwise can split the rows of a frequent key over several tasks.
    """
    known = store(versions.withColumnRenamed(key, "_key"), "versions")
    valid = ((F.col(key) == F.col("_key")) & (F.col(at) >= F.col(begin))
             & (F.col("_until").isNull() | (F.col(at) < F.col("_until"))))
    return facts.join(known, valid, "left").drop("_key", "_until")
