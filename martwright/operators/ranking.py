"""Exact ranks and order statistics that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.sequences import Sequences, sum_after, sum_before


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, ranked from 1 in `place`.

    Spark also applies row number limits of up to 1000 before the shuffle, so each input partition shuffles
    at most `k` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def _value_positions(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """For each key and distinct value, count the key's rows `below` that value, `at` it, and in `total`."""
    counts = df.groupBy(key, value_col).agg(F.count("*").alias("at"))
    running = Sequences.of(counts, [key], [value_col]).add(
        below=sum_before(F.col("at")), above=sum_after(F.col("at"))
    )
    return running.rows.withColumn(
        "total", F.col("below") + F.col("at") + F.col("above")
    )


def median_per_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the lower `median` and the count (`total`) of each key's non-null values."""
    positions = _value_positions(df.where(F.col(value_col).isNotNull()), key, value_col)
    is_median = (2 * F.col("below") < F.col("total")) & (
        F.col("total") <= 2 * (F.col("below") + F.col("at"))
    )
    return positions.where(is_median).select(
        key, F.col(value_col).alias("median"), "total"
    )


def with_rank_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a score from 1 to `levels` for each measure, based on the fraction of rows with a strictly smaller value.

    Ties get the same score. Only each score's lower threshold is collected, so the input rows are neither
    sorted nor joined. The measures must be numeric and non-null.
    """
    values = df.select(
        *(value.alias(name) for name, value in measures.items())
    ).unpivot([], None, "measure", "value")
    scored = _value_positions(values, "measure", "value").withColumn(
        "score", F.expr(f"1 + below * {levels} div total")
    )
    thresholds = (
        scored.groupBy("measure", "score").agg(F.min("value").alias("start")).collect()
    )

    def build_score(name: str) -> Column:
        eligible_scores = [
            F.when(measures[name] >= row.start, row.score)
            for row in thresholds
            if row.measure == name
        ]
        return F.array_max(F.array(F.lit(1), *eligible_scores))

    return df.withColumns({name: build_score(name) for name in measures})
