"""A run's view of the source tables and the warehouse it loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import DIM_CUSTOMERS_SPEC, DIM_PRODUCTS_SPEC, FACT_ORDERS_SPEC
from ..session import new_run_folder
from ..sources.files import read_table, table_path
from .tables import Warehouse

# Warehouse table name -> (stored table it starts from in a folder of tables, its load spec).
STORED_TABLES = {
    "dim_customers": ("wh_dim_customers", DIM_CUSTOMERS_SPEC),
    "dim_products": ("wh_dim_products", DIM_PRODUCTS_SPEC),
    "fact_orders": ("wh_fact_orders", FACT_ORDERS_SPEC),
}


class Workspace:
    """Source tables read from ``base_dir`` plus a warehouse in the shared work folder.

    Without a ``warehouse`` to load into, a new one is made. Tables it lacks start as the stored
    ``wh_*`` tables of ``base_dir``, read in place, unless ``start_empty`` is set; loads never write
    into ``base_dir``. A warehouse that is passed again keeps its tables from run to run.
    """

    def __init__(self, spark: SparkSession, base_dir: str, warehouse: Warehouse, folder: str):
        self.spark = spark
        self.base_dir = base_dir
        self.warehouse = warehouse
        self.folder = folder

    @classmethod
    def open(cls, spark: SparkSession, base_dir: str, start_empty: bool = False,
             tables=tuple(STORED_TABLES), range_widths: dict | None = None,
             warehouse: Warehouse | None = None) -> "Workspace":
        warehouse = warehouse or Warehouse.create(spark, "warehouse", range_widths)
        if not start_empty:
            for name in tables:
                stored, spec = STORED_TABLES[name]
                if not warehouse.exists(name):
                    warehouse.adopt(name, table_path(base_dir, stored), spec.schema)
        return cls(spark, base_dir, warehouse, new_run_folder(spark, "run"))

    def source(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def table(self, name: str) -> DataFrame:
        return self.warehouse.read(name)
