"""Date spine generation for a calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_bounds(df: DataFrame, date_col: str, default: tuple[date, date]) -> DataFrame:
    """Return one row with the `first_day` and `last_day` of a date column, or `default` if it has no dates."""
    return df.agg(
        F.coalesce(F.min(date_col), F.lit(default[0])).alias("first_day"),
        F.coalesce(F.max(date_col), F.lit(default[1])).alias("last_day"),
    )


def build_date_spine(
    df: DataFrame, date_col: str, default: tuple[date, date]
) -> DataFrame:
    """Return one row per `day` from the minimum to the maximum of a date column, inclusive.

    Four-digit years cap the result at 3.7 million rows, regardless of input size.
    """
    return date_bounds(df, date_col, default).select(
        F.explode(F.sequence("first_day", "last_day")).alias("day")
    )
