"""Register tables and report views in the Spark SQL catalog.

Tables are registered as external, so catalog statements never delete data files.
"""

from pyspark.sql import SparkSession

from martwright.sources.schemas import Columns, to_ddl

_FOLDER_PROPERTY = "martwright.folder"


def _sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_sql_literal(location)}"
    )


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view. It is not materialized, so it always reflects the underlying tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


class CatalogEntry:
    """The catalog registration of an external table."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        partition_column: str | None,
    ):
        """Load the existing entry, if any. Raise `ValueError` if the name is registered for another location."""
        self._spark = spark
        self._name = name
        self._location = _sql_literal(location)
        self._partition = partition_column
        self._columns: set[str] = set()
        self._partitions: set[int] = set()
        if spark.catalog.tableExists(name):
            if (
                dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
                    _FOLDER_PROPERTY
                )
                != location
            ):
                raise ValueError(
                    f"The catalog already has a table {name} that is stored somewhere else"
                )
            self.reread()

    def reread(self) -> None:
        """Reload the registered columns and partitions to pick up external changes."""
        self._spark.catalog.refreshTable(self._name)
        self._columns = set(self._spark.table(self._name).columns)
        if self._partition:
            partition_rows = self._spark.sql(f"SHOW PARTITIONS {self._name}").collect()
            self._partitions = {int(row[0].partition("=")[2]) for row in partition_rows}

    def describe(self, columns: Columns, partitions: set[int]) -> None:
        """Sync the table's columns and partitions to the catalog. Rewritten partitions stay registered throughout."""
        if not self._columns:
            partition_by = (
                f"PARTITIONED BY ({self._partition})" if self._partition else ""
            )
            self._spark.sql(
                f"CREATE TABLE {self._name} ({to_ddl(columns)}) USING parquet {partition_by} LOCATION {self._location} "
                f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {self._location})"
            )
        elif new_columns := {
            column: dtype
            for column, dtype in columns.items()
            if column not in self._columns
        }:
            self._alter(f"ADD COLUMNS ({to_ddl(new_columns)})")
        else:
            self._spark.catalog.refreshTable(self._name)
        if self._partition and (new_partitions := partitions - self._partitions):
            self._alter(
                f"ADD IF NOT EXISTS {' '.join(map(self._spec, new_partitions))}"
            )
        if self._partition and (dropped_partitions := self._partitions - partitions):
            self._alter(
                f"DROP IF EXISTS {', '.join(map(self._spec, dropped_partitions))}"
            )
        self._columns, self._partitions = set(columns), set(partitions)

    def _spec(self, partition: int) -> str:
        return f"PARTITION ({self._partition} = {partition})"

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self._name} {clause}")
