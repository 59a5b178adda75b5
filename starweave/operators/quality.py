"""Data-quality reports: reconciliation with the warehouse, stale copies, contact profiles and
duplicate customers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.temporal import change_window_start, ntz_literal, round_to_second
from ..functions.text import normalize_email, phone_digits, phone_format, state_upper, strip_blanks
from ..session import store
from .components import connected_components
from .extract import incremental_filter


def stale_supplier_names(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Stored products whose supplier name differs from the supplier's current name."""
    current = suppliers.select("supplier_id", F.col("supplier_name").alias("current_name"))
    stored = products.where(F.col("supplier_id").isNotNull()).select(
        "product_id", "supplier_id", F.col("supplier_name").alias("stored_name"))
    return (stored.join(current, "supplier_id")
            .where(~F.col("stored_name").eqNullSafe(F.col("current_name")))
            .select("product_id", "supplier_id", "stored_name", "current_name"))


def reconcile(entity: str, source: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Row counts, missing, orphaned and out-of-date keys of one source/warehouse pair.

    One full outer join on the key, reading only the key and ``updated_at`` of each side.
    """
    s = source.select(F.col(key).alias("k"), F.col("updated_at").alias("su"),
                      F.lit(True).alias("in_s"))
    w = stored.select(F.col(key).alias("k"), F.col("updated_at").alias("wu"),
                      F.lit(True).alias("in_w"))
    both = s.join(w, "k", "full_outer")
    return both.agg(
        F.count_if(F.col("in_s")).alias("source_rows"),
        F.count_if(F.col("in_w")).alias("warehouse_rows"),
        F.count_if(F.col("in_s") & F.col("in_w").isNull()).alias("missing"),
        F.count_if(F.col("in_w") & F.col("in_s").isNull()).alias("orphaned"),
        F.count_if(F.col("in_s") & F.col("in_w") & (F.col("su") > F.col("wu"))).alias("behind"),
    ).select(F.lit(entity).alias("entity"), "*")


def missed_changes(entity: str, source: DataFrame, stored: DataFrame, key: str,
                   as_of, lookback_days: int = 1) -> DataFrame:
    """Source changes the change window can no longer select and the warehouse lacks.

    Rows older than the window start whose key is missing from the warehouse or stored with an
    older (or NULL) change time, plus every source row without a change time.
    """
    start = ntz_literal(change_window_start(as_of, lookback_days))
    old = source.where((F.col("updated_at") < start) | F.col("updated_at").isNull()).select(
        F.col(key).alias("key"), F.col("updated_at").alias("source_updated_at"))
    w = stored.select(F.col(key).alias("key"), F.col("updated_at").alias("stored_updated_at"),
                      F.lit(True).alias("_stored"))
    joined = old.join(w, "key", "left")
    missed = (F.col("source_updated_at").isNull() | F.col("_stored").isNull()
              | F.col("stored_updated_at").isNull()
              | (F.col("stored_updated_at") < F.col("source_updated_at")))
    return joined.where(missed).select(F.lit(entity).alias("entity"), "key",
                                       "source_updated_at", "stored_updated_at")


def contact_profile(customers: DataFrame) -> DataFrame:
    """How phone and state values are written: one row per (field, class) with its count."""
    phone = F.col("phone")
    phone_class = (F.when(phone.isNull(), "null").when(phone == "", "empty")
                   .when(F.length(phone_digits(phone)) == 10, "ten_digits").otherwise("other"))
    state = strip_blanks(F.col("state"))
    state_class = (F.when(F.col("state").isNull(), "null").when(state == "", "empty")
                   .when(state.rlike(r"^\p{L}{2}$"), "two_letters").otherwise("other"))
    classes = customers.select(
        F.explode(F.array(F.struct(F.lit("phone").alias("field"), phone_class.alias("class")),
                          F.struct(F.lit("state").alias("field"), state_class.alias("class"))))
        .alias("c"))
    return classes.groupBy("c.field", "c.class").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Normalised e-mail addresses held by two or more customers."""
    return (customers.where(F.col("email").isNotNull())
            .groupBy(normalize_email("email").alias("email_norm"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.min("customer_id").alias("first_customer_id"))
            .where(F.col("customers") >= 2))


def customer_links(customers: DataFrame) -> DataFrame:
    """Edges from each customer to its contact values: normalised e-mail and ten-digit phone."""
    email = normalize_email("email")
    digits = phone_digits("phone")
    by_email = customers.where(email.isNotNull() & (email != "")).select(
        "customer_id", F.concat(F.lit("e:"), email).alias("hub"))
    by_phone = customers.where(F.length(digits) == 10).select(
        "customer_id", F.concat(F.lit("p:"), digits).alias("hub"))
    return by_email.unionByName(by_phone).distinct()


def connected_groups(nodes: DataFrame, links: DataFrame, node: str = "customer_id") -> DataFrame:
    """Connected components of nodes sharing a hub, labelled by their smallest node id.

    Every node is linked to the smallest node of each of its hubs. These smallest nodes are written
    out before they are joined, so a hub shared by a third of all nodes can be split between tasks.
    """
    firsts = store(links.groupBy("hub").agg(F.min(node).alias("first")), "hub-firsts")
    groups = connected_components(links.join(firsts, "hub"), node, "first")
    return nodes.select(node).distinct().join(
        groups.withColumnRenamed("node", node), node, "left").select(
        node, F.coalesce("component", node).alias("group_id"))


def duplicate_groups(customers: DataFrame) -> DataFrame:
    """Customers linked transitively through a shared normalised e-mail or ten-digit phone."""
    return connected_groups(customers.select("customer_id"), customer_links(customers))


COMPARED_COLUMNS = ("first_name", "last_name", "email", "phone", "address", "city", "state",
                    "zip_code", "updated_at")


def changed_attributes(source: DataFrame, stored: DataFrame, as_of) -> DataFrame:
    """Per dimension column, how many changed, already stored customers really alter it.

    The batch is cleansed as the load cleanses it and its ``updated_at`` rounded as the load
    stores it; NULL equals only NULL. ``any`` counts keys with at least one altered column.
    """
    batch = incremental_filter(source, as_of).withColumns(
        {"phone": phone_format("phone"), "state": state_upper("state"),
         "updated_at": round_to_second("updated_at")})
    b = batch.select("customer_id", *[F.col(c).alias(f"b_{c}") for c in COMPARED_COLUMNS])
    s = stored.select("customer_id", *[F.col(c).alias(f"s_{c}") for c in COMPARED_COLUMNS])
    joined = b.join(s, "customer_id")
    diffs = {c: ~F.col(f"b_{c}").eqNullSafe(F.col(f"s_{c}")) for c in COMPARED_COLUMNS}
    any_diff = reduce(lambda a, c: a | c, diffs.values())
    counts = joined.agg(*[F.count_if(d).alias(c) for c, d in diffs.items()],
                        F.count_if(any_diff).alias("any"))
    return counts.unpivot([], [*COMPARED_COLUMNS, "any"], "column_name", "changed").select(
        "column_name", F.col("changed").cast("bigint"))
