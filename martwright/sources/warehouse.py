"""Warehouse layout with one directory and one catalog namespace per layer."""

import re
from threading import RLock
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.catalog import ensure_namespace
from martwright.sources.files import Folder
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.tables import Table, TableSpec


class Warehouse:
    """Manages the tables under a root directory, named `<prefix><layer>.<table>` in SQL, e.g. `gold.fact_vendas`.

    Set `read_only` when reading while another process may be writing.
    """

    def __init__(
        self, spark: SparkSession, root: str, prefix: str = "", read_only: bool = False
    ):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"A namespace prefix may hold only letters, digits and underscores: {prefix!r}"
            )
        self.spark = spark
        self.root = Folder(spark, root).path
        self.prefix = prefix
        self.read_only = read_only
        self._namespaces: set[str] = set()
        self._tables: dict[TableSpec, Table] = {}
        self._opening, self._locks = RLock(), {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty scratch warehouse with unique namespaces that lasts until the application exits."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"trial_{uuid4().hex[:12]}_",
        )

    def reopened(self) -> Self:
        """Return a new instance of this warehouse with no cached state, as a new process would see it."""
        return type(self)(self.spark, self.root, self.prefix, self.read_only)

    def path(self, layer: str, name: str) -> str:
        """Return the storage path for `name` in the given layer."""
        return f"{self.root}/{layer}/{name}"

    def namespace(self, layer: str) -> str:
        """Return the catalog namespace for a layer, creating it if needed."""
        with self._opening:
            if layer not in self._namespaces:
                ensure_namespace(self.spark, self.prefix + layer, self.path(layer, ""))
                self._namespaces.add(layer)
        return self.prefix + layer

    def table(self, spec: TableSpec) -> Table:
        """Return the current table, creating it empty if missing so initial and later loads share a code path."""
        with self._opening:
            table_lock = self._locks.setdefault(spec, RLock())
        with table_lock:
            if spec in self._tables:
                self._tables[spec].reload()
            else:
                paths = (
                    self.path(spec.layer, spec.name),
                    f"{self.root}/_work/{spec.layer}.{spec.name}",
                )
                self._tables[spec] = Table(
                    self.spark, spec, *paths, self.namespace(spec.layer), self.read_only
                )
            return self._tables[spec]

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists."""
        return Folder(self.spark, self.path(spec.layer, spec.name)).has("")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's current rows. The DataFrame is only valid until they are overwritten."""
        return self.table(spec).read()

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        self.table(spec).replace(df)
        return self.read(spec)
