"""Table and column profiling for data quality checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.money import or_zero
from martwright.functions.text import trim_and_lower
from martwright.operators.joins import union_all
from martwright.sources.schemas import create_literal_df

ROW_COUNT = "row_count"


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and its total null and empty values across all string columns."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        string_cols = [
            F.col(column) for column, dtype in df.dtypes if dtype == "string"
        ]
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias(ROW_COUNT),
            sum(
                (F.count_if(column.isNull()) for column in string_cols), F.lit(0)
            ).alias("null_cells"),
            sum((F.count_if(column == "") for column in string_cols), F.lit(0)).alias(
                "empty_cells"
            ),
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each combination of values, including nulls and without normalization."""
    return df.groupBy(*columns).agg(F.count("*").alias(ROW_COUNT))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their counts."""
    return value_counts(df, keys).where(F.col(ROW_COUNT) > 1)


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """Return the top `k` rows by `measure`, ranked from 1 in `place`. Ties are broken by ascending key, nulls first."""
    order_by = [F.desc(measure), *keys]
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )


def mark_top_k(
    df: DataFrame, measure: str, keys: Sequence[str], k: int, flag_col: str
) -> DataFrame:
    """Add a boolean column that flags the `top_k` rows. Only those `k` keys are broadcast."""
    top_keys = (
        df.orderBy(F.desc(measure), *keys)
        .limit(k)
        .select(F.struct(*keys).alias("_leader"))
    )
    joined = df.join(F.broadcast(top_keys), F.struct(*keys) == F.col("_leader"), "left")
    return joined.withColumn(flag_col, F.col("_leader").isNotNull()).drop("_leader")


def distinct_keys(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return each distinct key value, including null, with its first and last seen times."""
    time_bounds = F.min(time_col).alias("first_seen"), F.max(time_col).alias(
        "last_seen"
    )
    return df.groupBy(F.col(key).alias("key_value")).agg(*time_bounds)


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, blank, padded and exact distinct counts and the maximum length per text column in a single scan.

    Aggregates by value, then by normalized value, then by column, so no task processes an entire column.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    # Zero-count null placeholders keep every column in the profile even if the table is empty.
    placeholders = create_literal_df(
        df.sparkSession,
        {"column_name": "string", "value": "string", ROW_COUNT: "bigint"},
        [(column, None, 0) for column in columns],
    )
    value, trimmed = F.col("value"), F.trim("value")

    def count_rows_where(condition: Column) -> Column:
        return or_zero(F.sum(F.when(condition, F.col(ROW_COUNT))))

    counts = {
        ROW_COUNT: F.sum(ROW_COUNT),
        "null_count": count_rows_where(value.isNull()),
        "blank_count": count_rows_where(trimmed == ""),
        "padded_count": count_rows_where((trimmed != "") & (trimmed != value)),
        "distinct_count": F.count(value),
    }
    normalized_stats = (
        value_counts(unpivoted, ["column_name", "value"])
        .unionByName(placeholders)
        .groupBy("column_name", trim_and_lower(value).alias("folded"))
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    return normalized_stats.groupBy("column_name").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.count("folded").alias("distinct_folded"),
        F.max("max_length").alias("max_length"),
    )
