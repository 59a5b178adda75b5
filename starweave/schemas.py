"""Declared schemas and load rules of the source and warehouse tables.

Every reader applies these schemas instead of inferring them, so a source that drifts fails at the
scan rather than deep inside a load.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(10, 2)
MARGIN = T.DecimalType(5, 2)
TS = T.TimestampNTZType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


SRC_SUPPLIERS = _fields(
    ("supplier_id", ID), ("supplier_name", T.StringType()), ("contact_name", T.StringType()),
    ("contact_phone", T.StringType()), ("address", T.StringType()),
    ("created_at", TS), ("updated_at", TS))

SRC_CUSTOMERS = _fields(
    ("customer_id", ID), ("first_name", T.StringType()), ("last_name", T.StringType()),
    ("email", T.StringType()), ("phone", T.StringType()), ("address", T.StringType()),
    ("city", T.StringType()), ("state", T.StringType()), ("zip_code", T.StringType()),
    ("created_at", TS), ("updated_at", TS))

SRC_PRODUCTS = _fields(
    ("product_id", ID), ("product_name", T.StringType()), ("supplier_id", ID),
    ("category", T.StringType()), ("price", MONEY), ("cost", MONEY),
    ("stock_quantity", T.IntegerType()), ("created_at", TS), ("updated_at", TS))

SRC_ORDERS = _fields(
    ("order_id", ID), ("customer_id", ID), ("product_id", ID), ("quantity", T.IntegerType()),
    ("unit_price", MONEY), ("total_amount", MONEY), ("order_date", T.DateType()),
    ("status", T.StringType()), ("created_at", TS), ("updated_at", TS))

ORDER_CHANGES = T.StructType(SRC_ORDERS.fields + [T.StructField("extracted_at", TS, True)])

SRC_DELETES = _fields(
    ("delete_id", ID), ("order_id", ID), ("customer_id", ID), ("product_id", ID),
    ("deleted_at", TS))

DIM_CUSTOMERS = T.StructType(SRC_CUSTOMERS.fields + [T.StructField("etl_timestamp", TS, True)])

DIM_PRODUCTS = _fields(
    ("product_id", ID), ("product_name", T.StringType()), ("supplier_id", ID),
    ("supplier_name", T.StringType()), ("category", T.StringType()), ("price", MONEY),
    ("cost", MONEY), ("profit_margin", MARGIN), ("stock_quantity", T.IntegerType()),
    ("created_at", TS), ("updated_at", TS), ("etl_timestamp", TS))

FACT_ORDERS = T.StructType(SRC_ORDERS.fields + [T.StructField("etl_timestamp", TS, True)])


@dataclass(frozen=True)
class TargetSpec:
    """How one warehouse table is loaded.

    ``max_lengths`` are the character limits of the target's text columns; ``required`` columns
    must not be NULL; ``keep_on_update`` columns keep their stored value when a key is updated.
    """

    name: str
    entity: str
    key: str
    schema: T.StructType
    max_lengths: dict = field(default_factory=dict)
    required: tuple = ()
    keep_on_update: tuple = ("created_at",)
    stamp: str = "etl_timestamp"
    # Keys per storage partition: a load rewrites only the key ranges its batch touches.
    range_width: int = 1 << 20

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def batch_columns(self) -> list[str]:
        return [c for c in self.columns if c != self.stamp]


DIM_CUSTOMERS_SPEC = TargetSpec(
    name="dim_customers", entity="customers", key="customer_id", schema=DIM_CUSTOMERS,
    # VARCHAR limits of the customer dimension
    max_lengths={"first_name": 50, "last_name": 50, "email": 100, "phone": 20, "address": 255,
                 "city": 100, "state": 10, "zip_code": 20})

DIM_PRODUCTS_SPEC = TargetSpec(
    name="dim_products", entity="products", key="product_id", schema=DIM_PRODUCTS,
    # VARCHAR limits of the product dimension
    max_lengths={"product_name": 100, "supplier_name": 100, "category": 50},
    required=("price", "cost"))

FACT_ORDERS_SPEC = TargetSpec(
    name="fact_orders", entity="orders", key="order_id", schema=FACT_ORDERS,
    # VARCHAR limit of the order fact
    max_lengths={"status": 20},
    required=("total_amount",))

# The columns whose change gives a product a new version in its history.
VERSIONED = ("product_name", "supplier_id", "supplier_name", "category", "price", "cost",
             "profit_margin")

PRODUCT_HISTORY = T.StructType(
    [DIM_PRODUCTS["product_id"], T.StructField("is_current", T.BooleanType()),
     T.StructField("valid_from", TS), T.StructField("valid_to", TS)]
    + [DIM_PRODUCTS[c] for c in VERSIONED])

PRODUCT_HISTORY_SPEC = TargetSpec(
    name="product_history", entity="products", key="product_id", schema=PRODUCT_HISTORY)

# Orders that could not be loaded, as last delivered, with every reason and the run that says so.
ORDER_QUARANTINE_SPEC = TargetSpec(
    name="order_quarantine", entity="orders", key="order_id", stamp="rejected_at",
    schema=T.StructType(SRC_ORDERS.fields + [T.StructField("reasons", T.ArrayType(T.StringType())),
                                             T.StructField("rejected_at", TS)]))

SOURCE_SCHEMAS = {
    "src_suppliers": SRC_SUPPLIERS,
    "src_customers": SRC_CUSTOMERS,
    "src_products": SRC_PRODUCTS,
    "src_orders": SRC_ORDERS,
    "order_changes": ORDER_CHANGES,
    "src_deletes": SRC_DELETES,
    "wh_dim_customers": DIM_CUSTOMERS,
    "wh_dim_products": DIM_PRODUCTS,
    "wh_fact_orders": FACT_ORDERS,
}

# Margins are stored as DECIMAL(5,2): anything beyond this magnitude cannot be written.
MARGIN_LIMIT = 999.99
