"""Helpers for schemas declared as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Columns = Mapping[str, str]


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns declared in its schema."""


def text_columns(*names: str) -> dict[str, str]:
    """Declare nullable string columns."""
    return dict.fromkeys(names, "string")


def to_ddl(columns: Columns) -> str:
    """Format the schema as a DDL string for readers and `CREATE TABLE`."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def require_columns(df: DataFrame, columns: Columns, source_name: str) -> None:
    """Raise if a declared column is missing, since the Parquet reader would silently fill it with nulls."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the declared columns: {', '.join(missing)}"
        )


def conform(df: DataFrame, columns: Columns) -> DataFrame:
    """Select the declared columns by name, in schema order, and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items())
    )


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    return (
        spark.range(1)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items())
        )
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, columns: Columns, rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting a Python worker."""
    structs = [
        F.struct(
            *(
                F.lit(value).cast(columns[name]).alias(name)
                for name, value in zip(columns, row, strict=True)
            )
        )
        for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))
