"""Heavy hitters and quantiles from Spark's mergeable sketches. Only the sketches are shuffled, never the rows."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.sources.scratch import materialize

# Sketches are merged in this many groups first, so that no task has to merge one from every input partition.
_MERGE_GROUPS = 64

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

# Number of decimal digits that a double can hold without losing precision.
_DOUBLE_DIGITS = 15


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values, including null, that account for at least `min_share` of the rows, with estimated counts.

    The count error is less than 10% of that threshold, so no qualifying value is missed and none below 80%
    of the threshold is reported.
    """
    # A sketch that tracks m values has a count error below 6 / m of its rows, including for values it omits.
    capacity = ceil(6 / (0.1 * min_share))
    total_rows = df.count()
    values = df.select(
        F.col(column).alias("value"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
    )
    sketches = values.groupBy("group").agg(
        F.expr(f"approx_top_k(value, {capacity}, {capacity})").alias("frequent")
    )
    return (
        sketches.select(F.inline("frequent"))
        .groupBy(F.col("item").alias("key_value"))
        .agg(
            F.sum("count").alias("estimated_rows"),
            F.lit(total_rows).cast("bigint").alias("table_rows"),
        )
        .where(F.col("estimated_rows") >= 0.9 * min_share * total_rows)
    )


def estimate_quantiles(
    df: DataFrame, period_col: str, value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the `count` and named approximate quantiles of a decimal column, per calendar period and overall.

    The overall row has a null period. Each quantile is a value that occurs in its group. Null values are ignored.
    """
    amount = F.col(value_col)
    dtype = df.schema[value_col].dataType
    null_period = F.lit(None).cast(df.schema[period_col].dataType)
    values = df.where(amount.isNotNull()).select(
        F.explode(F.array(period_col, null_period)).alias(period_col), amount
    )
    # The null placeholder is not counted, but guarantees an overall row even if the input is empty.
    placeholder = df.sparkSession.range(0, 1, 1, 1).select(
        null_period, F.lit(None).cast(dtype)
    )
    quantiles = F.percentile_approx(
        amount.cast("double"), list(probabilities.values()), _RANK_ACCURACY
    )
    stats = materialize(
        values.union(placeholder)
        .groupBy(period_col)
        .agg(F.count(amount).alias("count"), quantiles.alias("near"))
    )
    estimates = {name: F.col("near")[i] for i, name in enumerate(probabilities)}

    precision_limit = 10 ** (_DOUBLE_DIGITS - dtype.scale)
    if stats.where(F.exists("near", lambda q: F.abs(q) >= precision_limit)).isEmpty():
        return stats.select(
            period_col,
            "count",
            *(q.cast(dtype).alias(name) for name, q in estimates.items()),
        )
    # The sketch uses doubles, which lose precision for very large decimals, so look up the original values.
    joined = values.select(F.col(period_col).alias("_period"), amount).join(
        F.broadcast(stats), F.col("_period").eqNullSafe(F.col(period_col))
    )
    original_values = [
        F.min(F.when(amount.cast("double") == q, amount)).alias(name)
        for name, q in estimates.items()
    ]
    return joined.groupBy(period_col, "count").agg(*original_values)
