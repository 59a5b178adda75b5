"""Customers registered twice: who is the same person, and which id stands for them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_email
from ..session import store

PERSON = ("email", "first_name", "last_name")


def find_merges(customers: DataFrame) -> DataFrame:
    """``(customer_id, kept_id)`` of every customer that has an earlier registration.

    Two customers are the same person if e-mail, first and last name agree, without regard to case
    and surrounding blanks. One without any of the three matches nobody. The smallest id is kept.
    """
    named = {f"_{c}": normalize_email(c) for c in PERSON}  # trims and lower-cases any text
    known = customers.select("customer_id", *[v.alias(c) for c, v in named.items()]).where(
        reduce(lambda a, b: a & b, [F.col(c) != "" for c in named]))
    # Groups are counted before the join, and written, so a name held by very many customers is one
    # row on one side and can be split on the other.
    people = store(known.groupBy(*named).agg(F.min("customer_id").alias("kept_id"),
                                             F.count(F.lit(1)).alias("n")).where("n > 1"), "people")
    return (known.join(people, list(named)).where(F.col("customer_id") != F.col("kept_id"))
            .select("customer_id", "kept_id"))


def use_kept_ids(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace merged customer ids by the id that was kept; columns stay in order."""
    kept = merges.select("customer_id", F.col("kept_id").alias("_kept_id"))
    return (rows.join(kept, "customer_id", "left")
            .withColumn("customer_id", F.coalesce("_kept_id", "customer_id")).select(*rows.columns))


def chain_merges(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """All merges so far: an id that was merged into one that is now merged itself follows it."""
    onward = new.select(F.col("customer_id").alias("kept_id"), F.col("kept_id").alias("_onward"))
    followed = (earlier.join(onward, "kept_id", "left")
                .select("customer_id", F.coalesce("_onward", "kept_id").alias("kept_id")))
    return followed.unionByName(new)
