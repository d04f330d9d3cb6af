"""Layer tables: bronze, silver and gold namespaces in a catalog, backed by a folder.

Each table is known as ``<layer>.<name>`` in the session catalog, so it can be
queried by name with SQL. A write wholly replaces the table.

With the default Parquet format every write makes a new folder below
``<root>/<layer>/<name>`` and then points the name at it in one catalog change.
Readers meet either the old table or the new one, a failed write leaves the old
one in place, and a table can be replaced by rows read from itself. Old
folders stay for readers that still use them. A cluster with a transactional
table format in a V2 catalog can pass ``table_format`` (for example
``"iceberg"`` or ``"delta"``) so that replaces go through
``createOrReplace()``; that path needs the format's jars and is not exercised
by the tests here.

Beside the three layers, ``ops`` holds operational tables: rejected rows and
what is kept from change feeds. They are listed only on request.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold")
OPS = "ops"


def check_layer(layer: str) -> str:
    if layer not in (*LAYERS, OPS):
        raise ValueError(f"unknown layer {layer!r}; expected one of {(*LAYERS, OPS)}")
    return layer


class LakeStore:
    """Bronze, silver and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, table_format: str = "parquet", catalog: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_format = table_format
        self.catalog = catalog

    def _qualified(self, layer: str, name: str) -> str:
        prefix = f"{self.catalog}." if self.catalog else ""
        return f"{prefix}{check_layer(layer)}.{name}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{check_layer(layer)}/{name}"

    def ensure_namespace(self, layer: str) -> None:
        """Create the layer's namespace if it does not exist."""
        check_layer(layer)
        if self.catalog:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.catalog}.{layer}")
        else:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Create or wholly replace ``layer.name`` with ``df``; returns the stored table."""
        if self.table_format == "parquet":
            version = self.new_version(layer, name)
            df.write.parquet(version)
            self.point(f"SELECT * FROM parquet.`{version}`", layer, name)
        else:
            self.ensure_namespace(layer)
            df.writeTo(self._qualified(layer, name)).using(self.table_format).createOrReplace()
        return self.read(layer, name)

    def write_together(self, layer: str, tables: Mapping[str, Callable[[], DataFrame]]) -> dict[str, int]:
        """Create or wholly replace tables that don't depend on each other; returns the rows of each.

        Their files are written side by side, so that cores don't wait for the last tasks of each table. The names
        then change in the given order up to the first table that fails, as if each had been written after the other.
        """
        if self.table_format != "parquet":
            return {name: self.write(build(), layer, name).count() for name, build in tables.items()}

        def stage(name: str) -> tuple[str, int]:
            version = self.new_version(layer, name)
            tables[name]().write.parquet(version)
            return version, self.spark.read.parquet(version).count()

        rows = {}
        with ThreadPoolExecutor(len(tables)) as pool:
            for name, staged in {name: pool.submit(stage, name) for name in tables}.items():
                version, rows[name] = staged.result()
                self.point(f"SELECT * FROM parquet.`{version}`", layer, name)
        return rows

    def new_version(self, layer: str, name: str) -> str:
        """A folder for the next version of a Parquet table, which readers don't see before ``point``."""
        return f"{self.path(layer, name)}/{uuid.uuid4().hex}"

    def point(self, query: str, layer: str, name: str) -> None:
        """Let ``layer.name`` stand for the rows of a query over stored files, in one catalog change."""
        self.ensure_namespace(layer)
        qualified = self._qualified(layer, name)
        change = "ALTER" if self.spark.catalog.tableExists(qualified) else "CREATE"
        self.spark.sql(f"{change} VIEW {qualified} AS {query}")

    def read(self, layer: str, name: str) -> DataFrame:
        """The stored table; an unknown layer is an error."""
        return self.spark.table(self._qualified(layer, name))

    def list_tables(self, layer: str | None = None) -> DataFrame:
        """(layer, table_name) of the stored tables, for one layer or all."""
        layers = LAYERS if layer is None else (check_layer(layer),)
        rows = []
        for lay in layers:
            ns = f"{self.catalog}.{lay}" if self.catalog else lay
            if not self.spark.catalog.databaseExists(ns):
                continue
            for t in self.spark.catalog.listTables(ns):
                if not t.isTemporary:
                    rows.append((lay, t.name.lower()))
        return self.spark.createDataFrame(rows, "layer string, table_name string")

    def sql(self, text: str) -> DataFrame:
        """Run SQL over the layer tables (``bronze.orders``, ``gold.daily_revenue`` ...)."""
        return self.spark.sql(text)
