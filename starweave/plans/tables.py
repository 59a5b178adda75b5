"""Warehouse tables in the Spark catalog, changed by writing new folders and repointing.

Parquet tables have no MERGE, and overwriting a folder that the same plan reads destroys it.
So new content is always written to a fresh folder first, and only then does the catalog point at
it. A failed write leaves the old content in place. One writer per table is assumed, as with any
scheduled load.

Each table name is a view over a stored table. A stored table is never changed: a load registers a
new one and repoints the view in one catalog call, together with the table's properties, so readers
see all of the old content or all of the new. Several tables are switched one after the other, and
go back together if one of them fails. A stored folder can be adopted as it is: nothing is copied
until a load has rows to write.

Dimension and fact tables written here are partitioned by ``key_range = key div range_width``. A
load reads and rewrites only the key ranges its batch touches; the new stored table takes those from
the new folder and every other range from where it lies. So the data read and written follow the
size of the change, not the size of the table. The catalog is told every range anew, a thousand in a
call. Which folder holds which range is kept in a small table of its own, the *layout*.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import TargetSpec
from ..session import new_run_folder

log = logging.getLogger(__name__)

RANGE = "key_range"
ROW_COUNT = "starweave.rows"
STORED = "starweave.stored"  # the stored tables that a view reads, comma-separated
LAYOUT = "starweave.layout"  # the folder that says where each key range lies
RANGES_PER_CALL = 1000


@dataclass
class RangeWrite:
    """Key ranges written to a new folder that the table does not read yet.

    ``ranges`` are those with rows, ``rows`` their number. They stand in for the stored ranges
    ``replaced``, which hold ``before`` rows; None means the whole table.
    """

    path: str
    ranges: list[int]
    rows: int
    replaced: list[int] | None = None
    before: int = 0


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """A catalog database of external Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, database: str, root: str,
                 range_widths: dict | None = None):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")
        self.range_widths = dict(range_widths or {})
        self._layouts: dict[str, tuple[str, dict[int, str]]] = {}  # by name, with its stored table
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    @classmethod
    def create(cls, spark: SparkSession, label: str = "warehouse",
               range_widths: dict | None = None) -> "Warehouse":
        """A new, empty warehouse in a fresh folder of the work root."""
        root = new_run_folder(spark, label)
        return cls(spark, f"{label}_{uuid.uuid4().hex[:12]}", root, range_widths)

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def properties(self, name: str) -> dict[str, str]:
        """What the table remembers about itself; empty if there is no such table."""
        if not self.exists(name):
            return {}
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        return {r.key: r.value for r in rows if r.key.startswith(("starweave.", "stream."))}

    def set_properties(self, name: str, values: dict) -> None:
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in values.items())
        self.spark.sql(f"ALTER VIEW {self.qualified(name)} SET TBLPROPERTIES ({pairs})")

    def stored(self, name: str) -> list[str]:
        """The qualified stored tables behind ``name``."""
        return [self.qualified(t) for t in self.properties(name)[STORED].split(",")]

    def _point(self, name: str, properties: dict) -> None:
        """Make ``name`` read its stored tables, and set all its properties, in one call."""
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        rows = " UNION ALL ".join(f"SELECT * FROM {self.qualified(t)}"
                                  for t in properties[STORED].split(","))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} "
                       f"TBLPROPERTIES ({pairs}) AS {rows}")

    def _repoint(self, name: str, properties: dict) -> Callable[[], None]:
        """:meth:`_point`, returning how to take it back."""
        before = self.properties(name)
        self._point(name, properties)
        if before:
            return lambda: self._point(name, before)
        return lambda: self.spark.sql(f"DROP VIEW {self.qualified(name)}")

    def _new_table(self, name: str, path: str, schema: T.StructType) -> str:
        table = f"{name}_{uuid.uuid4().hex[:12]}"
        self.spark.catalog.createTable(self.qualified(table), path=path, source="parquet",
                                       schema=schema)
        return table

    def adopt(self, name: str, path: str, schema: T.StructType) -> None:
        """Make an existing, unpartitioned Parquet folder or file the table ``name``, in place."""
        self._point(name, {STORED: self._new_table(name, path, schema)})

    def read(self, name: str) -> DataFrame:
        table = self.spark.table(self.qualified(name))
        return table.drop(RANGE) if RANGE in table.columns else table

    def new_version_path(self, name: str) -> str:
        return f"{self.root}/{name}/v{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"

    # -- unpartitioned tables ------------------------------------------------------------------

    def replace(self, name: str, df: DataFrame, schema: T.StructType | None = None,
                properties: dict | None = None) -> str:
        """Write ``df`` as the new content of the unpartitioned table ``name`` and switch to it and
        to ``properties`` in one step."""
        path = self.new_version_path(name)
        df.write.mode("errorifexists").parquet(path)
        table = self._new_table(name, path, schema or df.schema)
        self._point(name, {**(properties or {}), STORED: table})
        log.info("table %s now at %s", self.qualified(name), path)
        return path

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the unpartitioned table ``name``.

        They go to a folder of their own beside the stored files, which are not written again.
        """
        columns = self.read(name).schema
        first, *added = self.properties(name)[STORED].split(",")
        rows = df.select(*columns.names)
        if added:
            rows.write.insertInto(self.qualified(added[0]))
            self.spark.catalog.refreshTable(self.qualified(added[0]))
            self._point(name, {STORED: f"{first},{added[0]}"})
            return
        path = self.new_version_path(name)
        rows.write.mode("errorifexists").parquet(path)
        self._point(name, {STORED: f"{first},{self._new_table(name, path, columns)}"})

    # -- key-range partitioned tables ----------------------------------------------------------

    def width(self, spec: TargetSpec) -> int:
        return int(self.range_widths.get(spec.name, spec.range_width))

    def key_range(self, spec: TargetSpec, key=None):
        key = F.col(spec.key) if key is None else key
        return F.floor(key / F.lit(self.width(spec))).cast("bigint")

    def is_ranged(self, name: str) -> bool:
        """Whether the table is partitioned by key range yet; adopted ones are not."""
        return self.exists(name) and RANGE in self.spark.table(self.qualified(name)).columns

    def write_ranges(self, spec: TargetSpec, df: DataFrame,
                     ranges: Iterable[int] | None = None) -> RangeWrite:
        """Write ``df`` partitioned by key range to a new folder.

        ``df`` is the new content of the stored key ranges ``ranges``, some of which may end up
        without rows; without them, or while the table is not partitioned yet, it is the new
        content of the whole table.
        """
        replaced = sorted(ranges) if ranges is not None and self.is_ranged(spec.name) else None
        path = self.new_version_path(spec.name)
        obs = Observation()
        ranged = df.select(*spec.columns).withColumn(RANGE, self.key_range(spec))
        # A few touched ranges get one writer each, which keeps their files few and large. For a
        # whole table each task writes its rows range by range.
        ranged = ranged.repartition(RANGE) if replaced else ranged.sortWithinPartitions(RANGE)
        (ranged.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set(RANGE).alias("ranges"))
         .write.mode("errorifexists").partitionBy(RANGE).parquet(path))
        return RangeWrite(path, sorted(obs.get.get("ranges") or []), int(obs.get.get("rows") or 0),
                          replaced)

    def rewrite(self, spec: TargetSpec, ranges: Iterable[int],
                change: Callable[[DataFrame], DataFrame]) -> RangeWrite:
        """Write what ``change`` makes of the stored rows of ``ranges``, without switching to it."""
        ranges = sorted(ranges)
        obs = Observation()
        stored = self.read_ranges(spec, ranges).observe(obs, F.count(F.lit(1)).alias("rows"))
        written = self.write_ranges(spec, change(stored), ranges)
        written.before = int(obs.get.get("rows") or 0)
        return written

    def rows_after(self, name: str, written: RangeWrite) -> int:
        """Rows of the table once it is switched to ``written``."""
        if written.replaced is None:
            return written.rows
        return self.row_count(name) - written.before + written.rows

    def touched_ranges(self, spec: TargetSpec, keys: DataFrame) -> list[int]:
        """The key ranges that ``keys`` fall in: at most one value per storage partition."""
        rows = keys.select(self.key_range(spec).alias("r")).where("r IS NOT NULL").distinct()
        return sorted(row.r for row in rows.collect())

    def layout(self, name: str) -> dict[int, str]:
        """The folder of each key range."""
        properties = self.properties(name)
        table, layout = self._layouts.get(name, (None, None))
        if table != properties[STORED]:
            rows = (self.spark.read.schema("key_range bigint, folder string")
                    .parquet(properties[LAYOUT]).collect())
            layout = {r.key_range: r.folder for r in rows}
            self._layouts[name] = properties[STORED], layout
        return layout

    def switch_ranges(self, spec: TargetSpec, written: RangeWrite) -> Callable[[], None]:
        """Make the table read ``written``; returns how to take that back."""
        layout = {} if written.replaced is None else dict(self.layout(spec.name))
        for r in written.replaced or []:
            layout.pop(r, None)
        layout |= {r: f"{written.path}/{RANGE}={r}" for r in written.ranges}
        table = f"{spec.name}_{uuid.uuid4().hex[:12]}"
        schema = T.StructType(spec.schema.fields + [T.StructField(RANGE, T.LongType())])
        self.spark.sql(f"CREATE TABLE {self.qualified(table)} ({_ddl(schema)}) USING parquet "
                       f"PARTITIONED BY ({RANGE}) LOCATION '{written.path}'")
        ranges = sorted(layout)
        for i in range(0, len(ranges), RANGES_PER_CALL):
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD " + " ".join(
                f"PARTITION ({RANGE}={r}) LOCATION '{layout[r]}'"
                for r in ranges[i:i + RANGES_PER_CALL]))
        kept = f"{written.path}_layout"
        (self.spark.createDataFrame(sorted(layout.items()), "key_range bigint, folder string")
         .coalesce(1).write.parquet(kept))
        undo = self._repoint(spec.name, {
            **self.properties(spec.name), STORED: table, LAYOUT: kept,
            ROW_COUNT: self.rows_after(spec.name, written)})
        self._layouts[spec.name] = table, layout
        log.info("table %s: %d key ranges now under %s", self.qualified(spec.name),
                 len(written.ranges), written.path)
        return undo

    def switch_all(self, writes: Iterable[tuple[TargetSpec, RangeWrite | None]]) -> Callable[[], None]:
        """Switch several tables, in the order given; None leaves a table as it is.

        If one cannot be switched, those before it go back to what they were. Returns how to take
        all of it back.
        """
        undo: list[Callable[[], None]] = []

        def back() -> None:
            for step in reversed(undo):
                step()

        try:
            for spec, written in writes:
                if written is not None:
                    undo.append(self.switch_ranges(spec, written))
        except Exception:
            back()
            raise
        return back

    def read_ranges(self, spec: TargetSpec, ranges: list[int]) -> DataFrame:
        """The stored rows that a write of the given key ranges replaces: those ranges only
        (partition pruning), or all rows while the table is not partitioned by key range."""
        if not self.is_ranged(spec.name):
            return self.read(spec.name)
        table = self.spark.table(self.qualified(spec.name))
        return table.where(F.col(RANGE).isin(list(ranges))).drop(RANGE)

    def holding(self, spec: TargetSpec, keys: DataFrame) -> DataFrame:
        """The stored rows among which all of ``keys`` are found that the table has: only the key
        ranges that they fall in are read."""
        if not self.is_ranged(spec.name):
            return self.read(spec.name)
        return self.read_ranges(spec, self.touched_ranges(spec, keys))

    def load_ranged(self, spec: TargetSpec, df: DataFrame) -> int:
        """Replace the whole content of ``spec``'s table by ``df``; returns the rows written."""
        written = self.write_ranges(spec, df)
        self.switch_ranges(spec, written)
        return written.rows

    def row_count(self, name: str) -> int:
        """Rows of a table. Every load keeps it as a property; it is counted where it is missing."""
        known = self.properties(name).get(ROW_COUNT)
        return int(known) if known is not None else self.read(name).count()


def create_tables(warehouse: Warehouse, specs, sources: dict | None = None) -> list[str]:
    """Create the warehouse tables of ``specs`` (key-range partitioned) and the unpartitioned
    ``sources`` tables (name -> schema) that do not exist yet; returns the names created."""
    created = []
    for spec in specs:
        if not warehouse.exists(spec.name):
            warehouse.load_ranged(spec, warehouse.spark.createDataFrame([], spec.schema))
            created.append(spec.name)
    for name, schema in (sources or {}).items():
        if not warehouse.exists(name):
            warehouse.replace(name, warehouse.spark.createDataFrame([], schema), schema)
            created.append(name)
    return created
