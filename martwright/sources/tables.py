"""Tables stored as plain Parquet directories, with crash-safe writes.

Spark cannot overwrite files that it is reading, so new data is staged in a work directory, committed with a marker
file, and only then renamed into the table:

    silver/orders_clean/order_month=202402/part-*.parquet
    _work/silver.orders_clean/00000002-5f0c.../complete.json

A write without a commit marker is ignored; one with a marker is rolled forward the next time the table is opened.
Only one writer per table is supported at a time. Replaced partitions are deleted if this process wrote them, and
otherwise retained in the work directory.
"""

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.session import configure
from martwright.sources.catalog import CatalogEntry
from martwright.sources.files import (
    ZSTD_OPTIONS,
    NO_DICTIONARY_OPTIONS,
    NO_SUCCESS_FILE_OPTIONS,
    Folder,
)
from martwright.sources.schemas import Columns, conform, to_ddl, create_empty_df

# Placeholder partition value for unpartitioned tables.
WHOLE_TABLE = 0

WriteMetadata = Mapping[str, int | str]

_MARKER, _KEPT = "complete.json", "replaced"

# Partitions containing only files written by this process, keyed by the path of each table's latest commit.
_OWN_PARTITIONS: dict[str, set[int]] = {}


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by a non-null integer, such as a day or month, whose cardinality does not grow with row count.

    `derive` computes the partition column if it is not in the table schema. With `clustered`, rows are shuffled by
    partition before a write, so that each task does not write a small file to every partition.
    """

    column: str
    derive: Callable[[], Column] | None = None
    clustered: bool = False


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's layer, name, schema, key and partitioning."""

    layer: str
    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None

    def partition(self) -> Column:
        """Return the expression for a row's partition value."""
        if self.partitioning is None:
            return F.lit(WHOLE_TABLE)
        return (
            self.partitioning.derive()
            if self.partitioning.derive
            else F.col(self.partitioning.column)
        )


class UnfinishedWriteError(RuntimeError):
    """Raised when a reader finds a partition swap that is in progress or was interrupted by a writer crash."""


class Table:
    """A Parquet table with its `partitions`, `columns`, and latest commit's version (`stamp`) and metadata (`notes`)."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        work_path: str,
        namespace: str,
        read_only: bool = False,
    ):
        """Open the table, creating an empty one if it does not exist, and sync its catalog entry."""
        self.spark = configure(spark)
        self.spec = spec
        self.name = f"{namespace}.{spec.name}"
        self.folder = Folder(spark, path)
        self._work = Folder(spark, work_path)
        self._read_only = read_only
        self._column = spec.partitioning.column if spec.partitioning else None
        self._entry = CatalogEntry(spark, self.name, self.folder.make(), self._column)
        self._load(self._latest_stamp())

    def reload(self, force: bool = False) -> None:
        """Pick up commits from other writers and roll forward any interrupted commit."""
        if (version := self._latest_stamp()) != self.stamp or force:
            self._entry.reread()
            self._load(version)

    def read(
        self, partition_filter: Callable[[int], bool] = lambda value: True
    ) -> DataFrame:
        """Read the partitions matching `partition_filter`, without listing files in the others.

        The result is valid until a write replaces any of the selected partitions.
        """
        paths = [
            self._path_of(value)
            for value in sorted(self.partitions)
            if partition_filter(value)
        ]
        if not paths:
            return create_empty_df(self.spark, self.columns)
        reader = self.spark.read.schema(to_ddl(self._stored_columns())).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).selectExpr(
            *(f"`{name}`" for name in self.columns)
        )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Cluster rows by partition and sort them by key for better compression, if the table enables clustering.

        Writes do this automatically unless `is_clustered` is set.
        """
        if not (self._column and self.spec.partitioning.clustered):
            return rows
        # Unlike repartition, rebalance splits a partition that is too large for one task.
        rebalanced_df = rows.withColumn(self._column, self.spec.partition()).hint(
            "rebalance", self._column
        )
        return rebalanced_df.sortWithinPartitions(self._column, *self.spec.key).select(
            *rows.columns
        )

    def replace(
        self,
        rows: DataFrame,
        notes: WriteMetadata | None = None,
        adding: Columns | None = None,
        *,
        is_clustered: bool = False,
    ) -> None:
        """Overwrite the table, extending its schema with any columns in `adding`. `rows` may read from this table."""
        self._write(
            rows,
            self.partitions,
            notes,
            {**self.columns, **(adding or {})},
            is_clustered,
        )

    def append(self, rows: DataFrame, notes: WriteMetadata | None = None) -> None:
        """Append rows as new files, leaving existing files unchanged."""
        self._write(rows, (), notes, self.columns)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[int],
        notes: WriteMetadata | None = None,
        *,
        is_clustered: bool = False,
    ) -> None:
        """Drop `partitions` and write `rows` in a single commit. Rows in other partitions are appended."""
        self._write(rows, partitions, notes, self.columns, is_clustered)

    def discard(self) -> None:
        """Truncate the table by dropping every partition."""
        if self.partitions:
            self._write(None, self.partitions, None, self.columns)

    def unused_paths(self) -> list[str]:
        """List obsolete paths left by other runs, for the storage owner to expire.

        An in-progress write is indistinguishable from an abandoned one, so call this only when no writer is active.
        """
        return sorted(
            self._work / name for name in self._work.names() if name != self.stamp
        )

    def _stored_columns(self) -> Columns:
        return {**self.columns, self._column: "int"} if self._column else self.columns

    def _name_of(self, partition: int) -> str:
        return f"{self._column or 'table'}={partition}"

    def _path_of(self, partition: int) -> str:
        return self.folder / (self._name_of(partition) if self._column else "")

    def _latest_stamp(self) -> str:
        versions = sorted(
            (name for name in self._work.names() if name != _KEPT), reverse=True
        )
        return next(
            (version for version in versions if self._work.has(f"{version}/{_MARKER}")),
            "",
        )

    def _load(self, version: str, owned_partitions: Collection[int] = ()) -> None:
        marker = (
            json.loads(self._work.read_text(f"{version}/{_MARKER}")) if version else {}
        )
        if version and self._work.has(f"{version}/new"):
            self._exchange(version, marker["replaces"], owned_partitions)
        self.stamp, self.notes = version, marker.get("notes", {})
        self.columns = {**self.spec.columns, **marker.get("columns", {})}
        names = self.folder.names()
        self.partitions = (
            self._partitions_among(names)
            if self._column
            else {WHOLE_TABLE} if names else set()
        )
        self._entry.describe(self._stored_columns(), self.partitions)

    def _partitions_among(self, names: Collection[str]) -> set[int]:
        values = {name.partition("=")[2] for name in names} - {""}
        if "__HIVE_DEFAULT_PARTITION__" in values:
            raise ValueError(f"Rows for {self.name} have a null {self._column}")
        return set(map(int, values))

    def _write(
        self,
        rows: DataFrame | None,
        replaced_partitions: Collection[int],
        notes: WriteMetadata | None,
        columns: Columns,
        is_clustered: bool = False,
    ) -> None:
        if self._read_only:
            raise PermissionError(f"{self.name} was opened for reading only")
        previous_version = self.stamp
        replaced_partitions = self.partitions.intersection(replaced_partitions)
        version = self._work.claim(
            f"{int(previous_version.partition('-')[0] or 0) + 1:08d}-"
        )
        try:
            staged_partitions = self._stage(
                rows, columns, f"{version}/new", is_clustered
            )
        except Exception:
            self._work.remove(version)
            raise
        marker = {
            "replaces": sorted(replaced_partitions),
            "notes": notes or {},
            "columns": columns,
        }
        self._work.write_text(f"{version}/{_MARKER}", json.dumps(marker))

        owned_partitions = _OWN_PARTITIONS.pop(self._work / previous_version, set())
        remaining_partitions = self.partitions - replaced_partitions
        self._load(version, owned_partitions)
        _OWN_PARTITIONS[self._work / version] = (
            owned_partitions & remaining_partitions
        ) | (staged_partitions - remaining_partitions)
        self._work.remove(f"{version}/old")
        if self._work.has_claimed(previous_version):
            self._work.remove(previous_version)

    def _stage(
        self, rows: DataFrame | None, columns: Columns, name: str, is_clustered: bool
    ) -> set[int]:
        options = (
            NO_SUCCESS_FILE_OPTIONS
            | ZSTD_OPTIONS
            | (NO_DICTIONARY_OPTIONS if self.spec.key else {})
        )
        if rows is None:
            self._work.make(name)
        elif self._column is None:
            path = self._work / f"{name}/{self._name_of(WHOLE_TABLE)}"
            conform(rows, columns).write.options(**options).parquet(path)
        else:
            rows = conform(rows, columns).withColumn(
                self._column, self.spec.partition()
            )
            rows = rows if is_clustered else self.clustered(rows)
            rows.write.options(**options).partitionBy(self._column).parquet(
                self._work / name
            )
        return self._partitions_among(self._work.names(name))

    def _exchange(
        self,
        version: str,
        replaced_partitions: Collection[int],
        owned_partitions: Collection[int],
    ) -> None:
        """Move replaced partitions out of the table and staged files in. Safe to resume at any point."""
        if self._read_only:
            raise UnfinishedWriteError(
                f"{self.name} is being written; try again, or rerun the job that stopped"
            )
        trash_dir = f"{version}/old"
        archive_dir = f"{_KEPT}/{version}"
        moved_partitions = self._partitions_among(
            [*self._work.names(trash_dir), *self._work.names(archive_dir)]
        )
        for value in set(replaced_partitions) - moved_partitions:
            destination_dir = self._work.make(
                trash_dir if value in owned_partitions else archive_dir
            )
            self.folder.move(
                self._path_of(value), f"{destination_dir}/{self._name_of(value)}"
            )
        for value in self._partitions_among(self._work.names(f"{version}/new")):
            self.folder.move_into(
                self._work / f"{version}/new/{self._name_of(value)}",
                self._path_of(value),
            )
        self.folder.make()
        self._work.move(self._work / f"{version}/new", self._work / f"{version}/placed")
